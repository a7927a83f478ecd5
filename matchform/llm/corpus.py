"""What the corpus operations share: reading tables, cutting lineage and the word rule."""

from __future__ import annotations

import gc
import time

from pyspark.sql import DataFrame, SparkSession

from matchform.session import checkpoint_root
from matchform.sources.tables import read_named

# A word is a run of characters other than the ASCII white space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents: doc_id, text, lang, source, n_chars."""
    return read_named(spark, tables_dir, "documents")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, where any executor can reread it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of steps whose results are settled.

    It does so once the driver has collected the step's objects as garbage.  With
    little memory in use that can come after the job, whose steps would then
    hold disk space all together.
    """
    gc.collect()
    # The JVM hears of objects that Python dropped up to a second later, and keeps them until then.
    time.sleep(1.5)
    spark.sparkContext._jvm.System.gc()
