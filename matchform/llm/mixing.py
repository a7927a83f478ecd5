"""Mixing the sources of a corpus to target weights, sharded so that every shard holds the same mix.

A source is a stream of blocks.  A seeded hash of the document id puts each
document at a place in its source, and equal ranges of places are blocks, so
any run of blocks is a random draw without replacement.  The mix takes the
stream from its start up to the source's target, and around again for a target
above the source's size.

Which blocks go to which output shard is settled by a splitting tree: the
source counts of a range of shards are divided between its two halves by a
multivariate hypergeometric draw, down to single shards.  Every shard gets its
exact number of blocks, no block goes to two, and the sources in a shard vary
as in a full shuffle.  Only per-source and per-block sums reach the driver;
their number is set by parameters, not by the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchform.llm.corpus import WORD_PATTERN, documents, settled

# Weights of the sources in code point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
# Words of the whole mix against the words of the corpus.
SHARE = 1.5
# No source is taken more often than this.
MAX_PASSES = 2.0
SHARDS = 64
BLOCKS = 16_384
SEED = 17
# Places a document can have in its source; block borders are whole numbers of these.
PLACES = 1 << 40
# The table of sources goes to every task, so its length is checked.
MAX_SOURCES = 100_000


def capped_targets(sizes: np.ndarray, weights: np.ndarray, total: float, most: float = MAX_PASSES) -> np.ndarray:
    """Shares of ``total`` by weight, none above ``most`` times its size; the excess is shared out again by weight."""
    caps = most * sizes
    targets = np.zeros(len(sizes))
    open_ = caps > 0
    while open_.any():
        level = (total - targets[~open_].sum()) * weights[open_] / weights[open_].sum()
        over = level > caps[open_]
        if not over.any():
            targets[open_] = level
            break
        full = np.flatnonzero(open_)[over]
        targets[full] = caps[full]
        open_[full] = False
    return targets


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (columns) in each shard (rows); rows have equal sums, give or take one."""
    result = np.zeros((shards, len(quotas)), np.int64)
    ends = np.arange(shards + 1) * int(quotas.sum()) // shards
    open_ = [(0, shards, quotas.astype(np.int64))]
    while open_:
        low, high, counts = open_.pop()
        if high - low == 1:
            result[low] = counts
            continue
        middle = (low + high) // 2
        draw = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(
            counts, int(ends[middle] - ends[low]), method="marginals"
        )
        open_ += [(low, middle, draw), (middle, high, counts - draw)]
    return result


def _placed(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """``docs`` with the word count and the place of every row."""
    return docs.withColumns(
        {
            "_words": F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD_PATTERN)), F.lit(0)).cast("long"),
            "_place": F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(PLACES)),
            "_source": F.col(source_col),
        }
    )


def _with_source(placed: DataFrame, sources: list[tuple], schema: str) -> DataFrame:
    """``placed`` joined to a table with one row per source, which starts with its name."""
    table = placed.sparkSession.createDataFrame(sources, f"_name string, {schema}")
    return placed.join(F.broadcast(table), F.col("_source").eqNullSafe(F.col("_name"))).drop("_name")


def _last_places(blocked: DataFrame, cuts: list[tuple]) -> dict:
    """Where each source's words run out: its place, the words there and those of them taken.

    ``cuts`` names one block per source and the words taken in it, so only
    these blocks' documents are put in order.
    """
    upto = F.sum("words").over(Window.partitionBy("_source").orderBy("_place"))
    by_place = (
        _with_source(blocked, cuts, "last_block long, left long")
        .where("_block = last_block")
        .groupBy("_source", "left", "_place")
        .agg(F.sum("_words").alias("words"))
        .withColumn("taken", F.col("left") - upto + F.col("words"))
        .where("taken >= 0 and taken < words")
    )
    return {row["_source"]: (row["_place"], row["words"], row["taken"]) for row in by_place.collect()}


def plan_mix(placed: DataFrame, weights: tuple, share: float, shards: int, blocks: int, seed: int) -> list[tuple]:
    """What the mix takes of each source, from the table of (_source, _words, _place).

    One tuple per source: its name, words, target, places per block, blocks,
    full passes, then the place where its last pass ends with the words there
    and those of them taken, and the end of each shard's run of blocks.
    """
    totals = placed.groupBy("_source").agg(F.sum("_words").alias("words")).take(MAX_SOURCES + 1)
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources to mix")
    if not totals:
        return []
    totals = sorted(totals, key=lambda row: (row["_source"] is None, (row["_source"] or "").encode()))
    names = [row["_source"] for row in totals]
    sizes = np.array([row["words"] for row in totals], float)
    targets = capped_targets(sizes, np.resize(np.array(weights, float), len(sizes)), share * sizes.sum())
    counts = np.maximum(1, np.rint(blocks * sizes / max(1.0, sizes.sum()))).astype(int).tolist()
    widths = [-(-PLACES // count) for count in counts]

    blocked = _with_source(placed, list(zip(names, widths)), "width long").withColumn(
        "_block", F.floor(F.col("_place") / F.col("width"))
    )
    sums: dict = {name: [] for name in names}
    for row in blocked.groupBy("_source", "_block").agg(F.sum("_words").alias("words")).collect():
        sums[row["_source"]].append((row["_block"], row["words"]))

    passes = np.floor(targets / np.maximum(sizes, 1)).astype(int).tolist()
    cuts = []
    for name, size, target, full in zip(names, sizes, targets, passes):
        left, last = round(target - full * size), 0
        for block, words in sorted(sums[name]):
            last = block
            if left < words:
                break
            left -= words
        cuts.append((name, last, int(left)))
    ends = _last_places(blocked, cuts)

    quotas = np.array([full * count + last + 1 for full, count, (_, last, _) in zip(passes, counts, cuts)])
    shard_ends = np.cumsum(split_quotas(quotas, shards, seed), axis=0).T.tolist()
    return [
        (name, int(size), float(target), width, count, full, *ends.get(name, (0, 1, 0)), run)
        for name, size, target, width, count, full, run in zip(
            names, sizes, targets, widths, counts, passes, shard_ends
        )
    ]


def mix_sources(
    docs: DataFrame,
    weights: tuple = WEIGHTS,
    share: float = SHARE,
    shards: int = SHARDS,
    blocks: int = BLOCKS,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` with what the mix takes of every row.

    Adds ``size`` (words), ``source_size`` and ``target`` (words of the row's
    source and how many of them the mix wants), ``taken`` (words taken,
    repeats counted) and ``copies``, an array of (``shard``, ``words``) with
    one element each time the document is taken; columns of these names are
    replaced.  All copies are whole but at most one document per source, where
    the target runs out; rows with equal ids share a place and are cut alike.
    ``weights`` go to the sources in code point order, null last, and repeat.
    A null text has no words.  An empty table gives an empty result.
    """
    placed = _placed(docs, id_col, text_col, source_col, seed)
    draws = plan_mix(settled(placed.select("_source", "_words", "_place")), weights, share, shards, blocks, seed)
    mixed = _with_source(
        placed,
        draws,
        "_size long, _target double, _width long, _blocks long, _passes long, "
        "_last_place long, _last_words long, _last_taken long, _shard_ends array<long>",
    )
    block = F.floor(F.col("_place") / F.col("_width"))

    def copy(number, words):
        position = number * F.col("_blocks") + block
        return F.struct(
            F.size(F.filter("_shard_ends", lambda end: end <= position)).alias("shard"), words.alias("words")
        )

    more = (
        F.when(F.col("_place") < F.col("_last_place"), F.col("_words"))
        .when(
            F.col("_place") == F.col("_last_place"),
            F.floor(F.col("_words") * F.col("_last_taken") / F.col("_last_words")),
        )
        .otherwise(F.lit(0))
        .cast("long")
    )
    numbers = F.sequence(F.lit(0).cast("long"), F.col("_passes"))
    words = lambda number: F.when(number < F.col("_passes"), F.col("_words")).otherwise(more)
    added = {
        "size": F.col("_words"),
        "source_size": F.col("_size"),
        "target": F.col("_target"),
        "taken": F.col("_passes") * F.col("_words") + more,
        "copies": F.filter(F.transform(numbers, lambda n: copy(n, words(n))), lambda taken: taken["words"] > 0),
    }
    kept = [F.col(name) for name in docs.columns if name not in added]
    return mixed.select(*kept, *[value.alias(name) for name, value in added.items()])


def mixed_documents(docs: DataFrame, seed: int = SEED, text_col: str = "text", **options) -> DataFrame:
    """The mix itself: a row of ``docs`` for each time it is taken, dealt out to shards and shuffled within each.

    The document at which a source's target runs out is cut after the last
    word taken; a document without words is not taken.
    """
    taken = mix_sources(docs.withColumn("_row", F.struct(*docs.columns)), seed=seed, text_col=text_col, **options)
    rows = taken.select("_row", F.col("size").alias("_size"), F.explode("copies").alias("_copy"))
    words = F.regexp_extract_all(F.col(text_col), F.lit(rf"\s*{WORD_PATTERN}"), F.lit(0))
    first = F.array_join(F.slice(words, F.lit(1), F.col("_copy.words").cast("int")), "")
    text = F.when(F.col("_copy.words") < F.col("_size"), first).otherwise(F.col(text_col))
    return (
        rows.select("_row.*", "_size", "_copy")
        .withColumn(text_col, text)
        .repartition("_copy.shard")
        .sortWithinPartitions("_copy.shard", F.rand(seed))
        .select(docs.columns)
    )


def source_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of 150% of the corpus, weighted 5, 2, 1 by source, draws of every document, and into which ``shards``."""
    drawn = F.aggregate("copies", F.lit(0).cast("long"), lambda total, copy: total + copy["words"])
    return mix_sources(documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", drawn.alias("taken"), F.col("copies.shard").alias("shards")
    )
