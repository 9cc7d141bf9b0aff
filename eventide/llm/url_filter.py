"""Allow or block URLs by pattern rules, without running every rule on every URL.

Each rule is filed under the rarest of the literal tokens that any URL it matches must
contain. A URL's own tokens fetch its candidate rules, and only those run their regular
expression.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters that separate tokens; letters, digits and everything beyond ASCII belong to tokens.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host followed by path; ``tokens`` are whole tokens of any match.

    Of several matching rules the highest ``rank`` decides, then the longest name.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...] = ()
    rank: int = 0


def site_rule(verdict: str, site: str, rank: int = 1) -> UrlRule:
    """A rule for ``host/path-prefix``: that host and all its subdomains, paths that start so."""
    host, _, path = site.partition("/")
    whole = f"{host}/{path}"
    # The last token may go on in the URL unless a separator ends it.
    sure = re.split(BREAKS, whole if re.search(BREAKS + r"\Z", whole) else re.sub(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+\Z", "", whole))
    return UrlRule(whole, verdict, rf"^(?:[^/]*\.)?{re.escape(whole)}", tuple(t.lower() for t in sure if t), rank)


#: Page kinds that hold no running text; applied where no site rule fits.
PAGE_RULES = (
    UrlRule("login pages", "block", r"/(?i:login)(?:/|$)", ("login",)),
    UrlRule("shopping carts", "block", r"/(?i:cart)(?:/|$)", ("cart",)),
    UrlRule("casino hosts", "block", r"^[^/]*\b(?i:casino)\b", ("casino",)),
    UrlRule("media files", "block", r"\.(?i:jpe?g|png|gif|mp4|zip|exe)$"),
)
SITE_RULES = (
    site_rule("allow", "org/"),
    site_rule("block", "example.org/es/"),
    site_rule("block", "example.org/en/1"),
    site_rule("allow", "com/fr/"),
    site_rule("block", "com/de/"),
)


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, ASCII lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A(?:(?!://).)*+://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A(?:(?!://).)*+://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(text: Column) -> Column:
    """Distinct lower-case tokens, and the empty token that files rules without a literal one."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.translate(text, UPPER, LOWER), BREAKS)))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], page_id: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row; ``rule`` is null where none matches.

    Null URLs and those without ``://`` have an empty host and path and get ``default``.
    Rows are judged once per distinct host and path; repeated rows stay repeated.
    """
    spark = pages.sparkSession
    seen = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    seen = seen.withColumn("target", F.concat("host", "path"))
    by_target = seen.select("target").distinct()
    fetched = by_target.select("target", F.explode(_tokens(F.col("target"))).alias("token"))

    book = spark.createDataFrame(
        [(r.name, r.verdict, r.pattern, r.rank, list(r.tokens) or [""]) for r in rules],
        "rule string, verdict string, pattern string, rank int, tokens array<string>",
    )
    filed = book.select("rule", "verdict", "pattern", "rank", F.explode("tokens").alias("token"))
    counts = fetched.join(filed.select("token").distinct(), "token").groupBy("token").count()
    index = filed.join(counts, "token", "left").groupBy("rule", "verdict", "pattern", "rank").agg(
        F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token")
    )
    matched = fetched.join(index, "token").where(F.expr("target rlike pattern"))
    best = matched.groupBy("target").agg(F.max(F.struct("rank", F.length("rule").alias("chars"), "rule", "verdict")).alias("best"))
    site = F.when(F.col("best.rank") > 0, F.col("best.rule"))
    return seen.join(best, "target", "left").select(
        "page_id", "host", "path", site.alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"), F.col("best.rule").alias("matched"),
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL by the site rules, then by the page-kind rules."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"), SITE_RULES + PAGE_RULES)
