"""Removing lines that occurred before: long ones on their own, short ones in runs.

A short line such as a heading or a bracket recurs by chance, so it counts only
together with a neighbour.  Long lines are hashed alone, and other lines with
each of their neighbours; all but the first of each hash are repeats.  A longer
run is covered by these, each of which occurred where the run did.  Later occurrences are deleted, the first
one stays.

All steps are DataFrame operations on hashes of lines; only the last one, which
cuts the lines out, moves texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchform.llm.corpus import documents, settled

# Characters from which on a line is deleted even if its neighbours are new.
LONG_LINE = 20


def _marks(lines: DataFrame) -> DataFrame:
    """What is looked up: ``mark`` (a hash), ``doc``, ``start`` and ``end`` of each long line and other pair of lines not both blank."""

    def pair(line: Column, i: Column) -> Column:
        after = F.get("hashes", i + 1)
        mark = F.xxhash64(F.coalesce(line, F.lit(0)), F.coalesce(after, F.lit(0)))
        both_long = F.get("long", i) & F.get("long", i + 1)
        there = (i + 1 < F.size("hashes")) & (line.isNotNull() | after.isNotNull()) & ~both_long
        return F.when(there, F.struct(mark.alias("mark"), i.alias("start"), (i + 1).alias("end")))

    def alone(line: Column, i: Column) -> Column:
        return F.when(F.get("long", i), F.struct(line.alias("mark"), i.alias("start"), i.alias("end")))

    each = F.concat(F.transform("hashes", pair), F.transform("hashes", alone))
    marks = F.filter(each, lambda mark: mark.isNotNull())
    return lines.select("doc", F.explode(marks).alias("found")).select("doc", "found.*")


def _kept_ranges(lines: DataFrame) -> DataFrame:
    """For each document that repeats something: the ranges of lines that stay before its last repeat, and that one's end."""
    marks = _marks(lines)
    first = marks.groupBy("mark").agg(F.min(F.struct("doc", "start")).alias("first"), F.count(F.lit(1)).alias("times"))
    repeats = (
        marks.join(first.where("times > 1"), "mark")
        .where("doc != first.doc or start != first.start")
        .select("doc", "start", "end")
    )
    before = Window.partitionBy("doc").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    gaps = repeats.withColumn("from", F.coalesce(F.max("end").over(before), F.lit(-1)) + 1)
    gap = F.when(F.col("start") > F.col("from"), F.struct("from", (F.col("start") - F.col("from")).alias("length")))
    return gaps.groupBy("doc").agg(F.sort_array(F.collect_list(gap)).alias("gaps"), F.max("end").alias("last"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that occurred before, and ``removed_lines``, their number.

    "Before" means in a document with a smaller id (null first) or further up
    in the same one.  Every line of 20 characters or more that occurred before
    goes, and so does every run of two or more lines of any length.  Lines are
    compared exactly; runs of blank lines are no repeats.  A text that is all
    repeats becomes empty and a null text stays null.  Rows equal in id and
    text count as one document and are treated alike.
    """
    doc = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))
    split = F.split(F.col(text_col), "\n", -1)
    hashes = F.transform(split, lambda line: F.when(F.trim(line) != "", F.xxhash64(line)))
    long = F.transform(split, lambda line: F.length(F.trim(line)) >= LONG_LINE)
    eligible = F.col(text_col).contains("\n") | (F.length(text_col) >= LONG_LINE)
    lines = settled(docs.where(eligible).select(doc.alias("doc"), hashes.alias("hashes"), long.alias("long")).distinct())
    kept = _kept_ranges(lines).select(
        F.col("doc.id").alias("_id"), F.col("doc.hash").alias("_hash"), F.col("gaps").alias("_gaps"), F.col("last").alias("_last")
    )
    joined = docs.join(kept, F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_hash")), "left")
    cut = joined.withColumn("_lines", F.when(F.col("_last").isNotNull(), split))
    parts = F.flatten(F.transform("_gaps", lambda gap: F.slice("_lines", gap["from"] + 1, gap["length"])))
    rest = F.slice("_lines", F.col("_last") + 2, F.size("_lines"))
    stays = F.concat(parts, rest)
    text = F.when(F.col("_last").isNull(), F.col(text_col)).otherwise(F.array_join(stays, "\n"))
    removed = F.when(F.col("_last").isNull(), F.lit(0)).otherwise(F.size("_lines") - F.size(stays))
    columns = [text.alias(c) if c == text_col else docs[c] for c in docs.columns if c != "removed_lines"]
    return cut.select(*columns, removed.alias("removed_lines"))


def repeated_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that earlier documents have, and how many lines went."""
    return without_repeated_lines(documents(spark, tables_dir)).select("doc_id", "text", "removed_lines")
