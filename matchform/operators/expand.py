"""Re-expanding pre-aggregated rows into one row per original copy.

Heavy groups of identical rows are collapsed before a shuffle (a partial
aggregate counts them); where the copies must come back, each compact row is
emitted ``n`` times.  A row with a very large count is first cut into chunks
spread round robin over tasks, so no single task generates a whole hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies generated by one chunk row.
DEFAULT_CHUNK = 1_000_000


def repeat_rows(df: DataFrame, count_col: str, index_col: str = "_copy", chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Emit each row ``count_col`` times, numbering the copies 1..n in ``index_col``."""
    n = F.col(count_col).cast("long")
    small = df.where((n >= 1) & (n <= chunk)).withColumn(index_col, F.explode(F.sequence(F.lit(1).cast("long"), n)))
    starts = (
        df.where(n > chunk)
        .withColumn("_chunk_start", F.explode(F.sequence(F.lit(1).cast("long"), n, F.lit(chunk).cast("long"))))
    )
    # An explicit partition count keeps adaptive execution from merging the
    # few, tiny chunk rows back into one task.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = starts.repartition(tasks, "_chunk_start", count_col)
    large = starts.withColumn(
        index_col,
        F.explode(F.sequence(F.col("_chunk_start"), F.least(F.col("_chunk_start") + F.lit(chunk - 1), n))),
    ).drop("_chunk_start")
    return small.unionByName(large)
