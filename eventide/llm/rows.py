"""Numbered rows, for operators that must tell rows apart where ids are null or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import work_dir


def numbered_rows(docs: DataFrame) -> DataFrame:
    """``row, doc``: each row of ``docs`` as a struct, under a number that no other row has.

    The rows are written once, so every later read finds the same numbers.
    """
    folder = work_dir(docs.sparkSession, "numbered-rows")
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))
    numbered.write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.schema(numbered.schema).parquet(folder)
