"""Web archives: write pages as WARC records, and read records back from byte ranges.

Archives are read in splits. Every task reports each place where a record may begin and
where that record says the next one begins. Following these links from the start of a
file by pointer jumping keeps the true records, whatever a payload contains.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import ensure_checkpoint_dir, work_dir

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
#: The digits of base 32 as Spark writes them, and as archives do.
DIGITS, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
FIELDS = "record_id string, record_type string, refers_to string, target_uri string, payload_bytes long, payload_digest string"
FIELD_NAMES = [field.split()[0] for field in FIELDS.split(", ")]
FIELD_TYPES = [pa.string()] * 4 + [pa.int64(), pa.string()]


def payload_digest(payload: Column) -> Column:
    """Bare upper-case base32 SHA-1 of a text's UTF-8 bytes."""
    digest = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digest, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*parts), DIGITS, BASE32)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write one record per row of ``pages (page_id, url, html)`` to WARC files in a new ``folder``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the largest id is
    a response and the others revisit it. A null html is an empty payload; a null url gives
    no target. Rows that repeat an id are alike; rows without an id are responses.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", payload_digest(payload).alias("digest"), F.octet_length(payload).alias("bytes")).where(F.col("bytes") >= least_bytes)
    newest = known.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    copies = known.join(newest, "digest").where("page_id < refers_to").select("page_id", "refers_to").distinct()
    copies.write.parquet(f"{folder}-copies")  # so that Spark knows the size before it plans the join

    uri = F.regexp_replace("url", r"[\x00-\x20\x7F]", "")
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">\r\n"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    again = F.col("refers_to").isNotNull()
    block = F.concat(F.lit(HTTP), F.octet_length("payload").cast("string"), F.lit(END), F.when(again, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit(MAGIC), line("WARC-Type", F.when(again, "revisit").otherwise("response")), F.lit("WARC-Record-ID: "), urn(F.col("page_id")),
        F.lit("WARC-Date: 1970-01-01T00:00:00Z\r\n"), F.coalesce(line("WARC-Target-URI", uri), F.lit("")),
        F.when(again, F.concat(F.lit("WARC-Refers-To: "), urn(F.col("refers_to")))).otherwise(""),
        F.lit("WARC-Payload-Digest: sha1:"), payload_digest(F.col("payload")), F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("block").cast("string"), F.lit(END), F.col("block"), F.lit(END[:-1]),
    )
    rows = pages.select("page_id", "url", payload.alias("payload")).join(spark.read.parquet(f"{folder}-copies"), "page_id", "left")
    rows.withColumn("block", block).select(record.alias("value")).write.option("lineSep", END[-1]).text(folder)


def _parsed(record: bytes) -> tuple[int | None, tuple]:
    """Bytes from after the magic to the next record, and the fields if all of them are there."""
    head, found, rest = record.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n"))}
    if not found or not re.fullmatch(rb"\d{1,18}", fields.get(b"content-length", b"")):
        return None, ()
    length = int(fields[b"content-length"])
    size = len(head) + 4 + length + 4
    if len(record) != size or not rest.endswith(b"\r\n\r\n"):
        return size, ()
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    kind = fields.get(b"warc-type", b"").decode("utf-8", "replace")
    if kind == "revisit":
        stated = re.search(rb"(?i)\ncontent-length: *(\d+)", http)
        n_bytes, digest = int(stated[1]) if stated else None, fields.get(b"warc-payload-digest", b"").decode().removeprefix("sha1:")
    else:
        n_bytes, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    text = lambda name: fields[name].decode("utf-8", "replace") if name in fields else None
    return size, (text(b"warc-record-id"), kind, text(b"warc-refers-to"), text(b"warc-target-uri"), n_bytes, digest)


def _chunks(batches: Iterator[pa.RecordBatch], magic: bytes) -> Iterator[list[tuple[str, int, int, bytes]]]:
    """``file, split, nth, value`` of each text between two places of the magic, some at a time.

    A record follows the end of a line. Where the magic stands elsewhere, such as at the end of
    a header's URL, no record can begin, so the texts on both sides are put together again.
    """
    rows, held, size = [], None, 0
    for batch in batches:
        for file, split, value in zip(*(batch[c].to_pylist() for c in ("file", "split", "value")), strict=True):
            same = held is not None and held[:2] == (file, split)
            if same and held[3] and not held[3].endswith(b"\r\n"):
                held = (*held[:3], held[3] + magic + value)
                continue
            if held is not None:
                rows.append(held)
                size += len(held[3])
            held = (file, split, held[2] + 1 if same else 0, value)
            if size > 1 << 24 or len(rows) == 4096:
                yield rows
                rows, size = [], 0
    yield rows if held is None else [*rows, held]


def _candidates(magic: bytes):
    """Every place after the magic, counted from the split's first line, and where its record's successor is."""
    names = ["file", "split", "nth", "at", "next", "span", "whole", *FIELD_NAMES]
    schema = pa.schema(list(zip(names, [pa.string(), *[pa.int64()] * 5, pa.bool_(), *FIELD_TYPES], strict=True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = 0
        for chunks in _chunks(batches, magic):
            rows = []
            for file, split, nth, record in chunks:
                at = at if nth else 0
                size, fields = _parsed(record)
                span = len(record) + len(magic)
                rows.append((file, split, nth, at, None if size is None else at + size + len(magic), span, bool(fields), *(fields or (None,) * len(names))))
                at += span
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=False)) for r in rows], schema)

    return run


def _exits(table: pa.Table) -> pa.Table:
    """For each place of one split, the first place beyond the split that its chain leads to."""
    at, to, end = table["at"].to_pylist(), table["next"].to_pylist(), table["end"][0].as_py()
    leads: dict[int, int | None] = {}
    for place, onward in sorted(zip(at, to, strict=True), reverse=True):
        leads[place] = onward if onward is None or onward >= end else leads.get(onward)
    return pa.table({"file": table["file"], "at": table["at"], "next": pa.array([leads[x] for x in at], pa.int64())})


def _followed(table: pa.Table) -> pa.Table:
    """The places of one split on the chain from the place where it is entered."""
    onward = dict(zip(table["at"].to_pylist(), table["next"].to_pylist(), strict=True))
    place, met = table["entry"][0].as_py(), []
    while place in onward:
        met.append(place)
        place = onward[place]
    return pa.table({"file": pa.array([table["file"][0].as_py()] * len(met), pa.string()), "at": pa.array(met, pa.int64())})


def _joined(magic: str):
    """The fields of a record whose payload contains the magic, from its parts."""

    def join(table: pa.Table) -> pa.Table:
        parts = sorted(zip(table["at"].to_pylist(), table["value"].to_pylist(), strict=True))
        _, fields = _parsed(magic.encode().join(v for _, v in parts))
        return pa.table({n: pa.array([f], t) for n, f, t in zip(FIELD_NAMES, fields or (None,) * 6, FIELD_TYPES, strict=True)})

    return join


def reachable(links: DataFrame) -> DataFrame:
    """``file, at`` of every place that a chain of ``links (file, at, next)`` from the file's first place meets."""
    ensure_checkpoint_dir(links.sparkSession)
    met = links.groupBy("file").agg(F.min("at").alias("at")).checkpoint()
    places = links.select("file", F.col("at").alias("next"))
    jumps = links.join(places, ["file", "next"]).select("file", "at", "next").checkpoint()
    while not jumps.isEmpty():
        met = met.union(met.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))).distinct().checkpoint()
        onward = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("after"))
        jumps = jumps.join(onward, ["file", "next"]).select("file", "at", F.col("after").alias("next")).checkpoint()
    return met


def read_archives(spark: SparkSession, folder: str, version: str = "1.1") -> DataFrame:
    """One row per record of the WARC files in ``folder``, all of the same ``version``, 1.0 or 1.1.

    Files whose names end in ``.gz`` are unpacked, each by one task; others are read in splits.
    A file that does not begin with a record of that version raises an error.

    Returns ``record_id, record_type, refers_to, target_uri, payload_bytes,
    payload_digest``, the last two measured on the payload itself, or as stated for a
    revisit. A chain ends at a damaged header or at the end of the file.
    """
    magic = f"WARC/{version}\r\n"
    if len(magic) != len(MAGIC):
        raise ValueError(f"unknown version {version!r}")
    chunks = spark.read.option("lineSep", magic).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.col("value").cast("binary").alias("value")
    )
    names = "file string, split long, nth long, at long, next long, span long, whole boolean"
    seen = chunks.mapInArrow(_candidates(magic.encode()), f"{names}, {FIELDS}").checkpoint()
    other = seen.where((F.col("split") == 0) & (F.col("nth") == 0) & (F.col("span") > len(magic))).select("file").first()
    if other:
        raise ValueError(f"{other[0]} does not begin with a WARC/{version} record")
    splits = seen.groupBy("file", "split").agg(F.sum("span").alias("span"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file", "split", F.coalesce(F.sum("span").over(earlier), F.lit(0)).alias("first"), "span")
    placed = seen.drop("span").join(starts, ["file", "split"]).withColumn("at", F.col("at") + F.col("first")).where("at > 0")
    placed = placed.withColumn("next", F.col("next") + F.col("first")).withColumn("end", F.col("first") + F.col("span"))

    # A split is crossed in one step, so the pointers to jump over are as many as splits.
    links = placed.select("file", "split", "at", "next", "end")
    crossed = links.groupBy("file", "split").applyInArrow(_exits, "file string, at long, next long")
    entries = links.join(reachable(crossed), ["file", "at"]).groupBy("file", "split").agg(F.min("at").alias("entry"))
    true = links.join(entries, ["file", "split"]).groupBy("file", "split").applyInArrow(_followed, "file string, at long")

    marked = placed.join(true.withColumn("true", F.lit(True)), ["file", "at"], "left")
    order = Window.partitionBy("file").orderBy("at")
    owner = F.last(F.when(F.col("true"), F.struct("at", "whole")), ignorenulls=True).over(order)
    parts = marked.select("file", "split", "nth", "at", owner.alias("owner")).where("not owner.whole")
    broken = work_dir(spark, "archive-parts")
    parts.select("file", "split", "nth", "at", F.col("owner.at").alias("record")).write.parquet(broken)
    records = marked.where(F.col("true") & F.col("whole")).select(*FIELD_NAMES)
    if spark.read.parquet(broken).isEmpty():
        return records
    numbered = chunks.mapInArrow(_numbered(magic.encode()), "file string, split long, nth long, value binary")
    return records.union(
        numbered.join(spark.read.parquet(broken), ["file", "split", "nth"]).groupBy("file", "record").applyInArrow(_joined(magic), FIELDS).where("record_type is not null")
    )


def _numbered(magic: bytes):
    schema = pa.schema([("file", pa.string()), ("split", pa.int64()), ("nth", pa.int64()), ("value", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in _chunks(batches, magic):
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, c, strict=True)) for c in chunks], schema)

    return run


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record reads after a round trip through WARC files."""
    archives = work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    number = lambda c: F.regexp_extract(c, r"urn:page:(-?\d+)", 1).try_cast("long")
    return read_archives(spark, archives).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )
