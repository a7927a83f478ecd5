"""What each of several document filters costs, in every order they can run in.

Every document is tested once against all filters; the outcome is a mask with
one bit for each filter it fails.  Documents with the same mask fare alike under
any order, so counts per source and mask are all that the orders need.

One filter drops repeated texts, which takes a look at the whole table.  Most
texts of a corpus are unique, and a counting Bloom filter shows it without
moving them: every task counts the hashes of its texts in numbered slots, the
counts are added up, and a text with a slot that was met only once cannot occur
twice.  The other texts are grouped in full to find the smallest id of each, so
a false alarm costs some traffic and never changes a result.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm.corpus import documents, settled
from matchform.sources.tables import read_named

# The filters, one letter each; bit i of a mask belongs to the i-th.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
ORDERS = ["".join(order) for order in permutations(FILTERS)]

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = r"[#$%&*|]"

# Slots for each row, and bounds on all of them.  One bit of each slot goes to every task, 32 MB at most;
# in a fuller sketch more unique texts look repeated and are grouped like these.
SLOTS_PER_ROW = 16
SLOT_BITS = (16, 28)
# Bits in one value of Spark's bitmap functions.
BITMAP_BITS = 8 * 4096


def failures_in_text(text: Column) -> Column:
    """Mask of the filters that a text fails by itself: few words, few distinct ones, many capitals, symbols."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    capitals = F.char_length(text) - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    fails = {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        "C": 100 * capitals.cast("long") > MAX_CAPITALS_PERCENT * F.char_length(text),
        "D": text.rlike(SYMBOLS),
    }
    return sum((F.when(fail, 1 << FILTERS.index(name)).otherwise(0) for name, fail in fails.items()), F.lit(0))


def repeated_slots(hashes: DataFrame, slot_bits: int) -> np.ndarray:
    """Bitmap (bytes, lowest bit first) of the slots that the values of a ``hash`` column meet more than once.

    The counts are added up within the tasks first, so a value that very many rows share is no burden.
    """
    counts = hashes.select(F.explode(F.array(*_slots(F.col("hash"), slot_bits))).alias("slot")).groupBy("slot").count()
    # Spark's bitmap functions number from 1.
    number = F.col("slot") + 1
    bitmaps = (
        counts.where("count > 1")
        .groupBy(F.bitmap_bucket_number(number).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    )
    result = np.zeros((max(1, (1 << slot_bits) // BITMAP_BITS), BITMAP_BITS // 8), np.uint8)
    for row in bitmaps.toLocalIterator():
        result[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return result.ravel()


def _slots(hash_: Column, slot_bits: int) -> list[Column]:
    """The two slots of a 64-bit hash, from separate halves of it."""
    last = F.lit((1 << slot_bits) - 1).cast("long")
    return [hash_.bitwiseAND(last), F.shiftrightunsigned(hash_, 32).bitwiseAND(last)]


def with_possible_repeats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a ``hash`` of the text and ``maybe_repeated``, false only where no other row has the same text."""
    hashed = docs.withColumn("hash", F.xxhash64(text_col))
    wanted = (SLOTS_PER_ROW * docs.count()).bit_length()
    slot_bits = min(max(wanted, SLOT_BITS[0]), SLOT_BITS[1])
    met_twice = docs.sparkSession.sparkContext.broadcast(repeated_slots(hashed.select("hash"), slot_bits))

    @F.pandas_udf("boolean")
    def all_met_twice(first: pd.Series, second: pd.Series) -> pd.Series:
        bits = [met_twice.value[slots >> 3] >> (slots & 7) & 1 for slots in (first.to_numpy(), second.to_numpy())]
        return pd.Series((bits[0] & bits[1]).astype(bool))

    return hashed.withColumn("maybe_repeated", all_met_twice(*_slots(F.col("hash"), slot_bits)))


def with_failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the mask of failed filters (``failed``) for every row of ``docs``.

    A text is repeated if a row with a smaller id has the same; rows without an
    id come last, and equal rows do not count against each other.  A null text is empty.
    """
    docs = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    checked = with_possible_repeats(docs)
    marked = settled(checked.select("doc_id", "source", "hash", "maybe_repeated", failures_in_text(F.col("text")).alias("failed")))
    firsts = (
        checked.where("maybe_repeated")
        .groupBy("text", "hash")
        .agg(F.min("doc_id").alias("first_id"))
        .select("first_id", F.col("hash").alias("first_hash"))
    )
    is_first = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("hash") == F.col("first_hash"))
    repeats = marked.where("maybe_repeated").join(firsts, is_first, "left")
    repeated = F.when(F.col("first_hash").isNull(), F.col("failed") + REPEATED).otherwise(F.col("failed"))
    unique = marked.where("NOT maybe_repeated").select("doc_id", "source", "failed")
    return unique.unionByName(repeats.select("doc_id", "source", repeated.alias("failed")))


def order_costs(tallies: DataFrame) -> DataFrame:
    """A row for every part, order and step, from rows ``part, failed, n, good, toxic`` with counts per mask.

    ``left_n[s]`` counts the documents that fail none of the filters in the set
    ``s``.  What a step removes is the difference between the sets before and after it.
    """
    sets = range(1 << len(FILTERS))

    def left(count: str) -> Column:
        return F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(F.lit(s)) == 0, F.col(count)).otherwise(0)) for s in sets])

    def over_filters(value) -> Column:
        """An array with the sum over all masks of ``value(bit)`` for every filter."""
        return F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(F.lit(1 << i)) != 0, value(1 << i)).otherwise(0)) for i in range(len(FILTERS))])

    # Of the filters that a document fails, each comes first in an equal share of the orders.
    share = F.col("n") * F.lit(len(ORDERS)) / F.bit_count("failed")
    parts = tallies.groupBy("part").agg(
        *[left(count).alias(f"left_{count}") for count in ("n", "good", "toxic")],
        over_filters(lambda bit: F.col("n")).alias("fails"),
        over_filters(lambda bit: F.when(F.col("failed") == bit, F.col("n")).otherwise(0)).alias("fails_only"),
        over_filters(lambda bit: share.cast("long")).alias("shapley"),
    )
    steps = parts.withColumn("filter_order", F.explode(F.lit(ORDERS))).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))
    )
    place = F.instr(F.lit(FILTERS), F.substring("filter_order", F.col("step"), F.lit(1))) - 1

    def up_to(last: Column) -> Column:
        """The set of the filters that come first in the order, as many as ``last``."""
        return sum((F.when(F.instr("filter_order", name) <= last, 1 << i).otherwise(0) for i, name in enumerate(FILTERS)), F.lit(0))

    steps = steps.withColumns({"place": place, "before": up_to(F.col("step") - 1), "after": up_to(F.col("step"))})
    after = F.col("after")

    def removed(count: str) -> Column:
        return F.get(f"left_{count}", F.col("before")) - F.get(f"left_{count}", after)

    return steps.select(
        "part",
        "filter_order",
        "step",
        F.get("left_n", after).alias("kept"),
        removed("n").alias("removed"),
        (F.get("fails", F.col("place")) - removed("n")).alias("redundant"),
        F.get("fails_only", F.col("place")).alias("unique_fails"),
        removed("good").alias("good_lost"),
        removed("toxic").alias("toxic_lost"),
        F.get("shapley", F.col("place")).alias("shapley"),
    )


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For every source, order of the filters and step: what is kept, removed, and lost of labelled documents.

    ``shapley`` adds up what a step's filter removes over all orders.  A null
    source is the empty one.  A document is good or toxic if any of its labels
    says so.  An empty table gives no rows.
    """
    said = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"),
    )
    tallies = (
        with_failures(docs)
        .join(said, "doc_id", "left")
        .groupBy(F.coalesce("source", F.lit("")).alias("part"), "failed")
        .agg(F.count(F.lit(1)).alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")])
    )
    return order_costs(tallies)


def filter_audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters on length, repetition, capitals, symbols and repeated texts remove from each source, in all orders."""
    return filter_audit(documents(spark, tables_dir), read_named(spark, tables_dir, "labels"))
