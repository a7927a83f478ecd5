"""Near-duplicate documents by SuperMinHash: texts that share most of their word shingles.

A signature holds, for each of its registers, the smallest value that any
shingle of the text puts there.  Every shingle visits the registers in a random
order of its own, and the values grow from visit to visit.  As soon as all
registers of a text are filled, later visits can't change them and are skipped,
which for most texts is after one or two.  A register agrees between two texts
as often as their shingles do, with less variance than independent hashes give.

Texts that agree in all registers of some band meet in a bucket.  There each one
is gathered around the smallest id if their signatures are alike enough, which
takes one row for each and not one for each pair.  Links are then confirmed on
the full sets of shingles among the texts around one centre, and the documents
that confirmed links connect form the result.  A pair that is connected already
needs no comparison, so a group of very similar copies takes about one for each.
Large groups are compared in blocks, by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm.components import connected_components
from matchform.llm.corpus import documents, settled
from matchform.plans.common import land
from matchform.session import work_dir

SHINGLE_WORDS = 3
# Least share of common shingles, in percent of the union.
SHARED_PERCENT = 85

REGISTERS = 128
BAND_REGISTERS = 8
# The registers are cut into bands in several random orders, so that a pair has many chances to meet.
BAND_ORDERS = 4
# Two texts that share enough agree in 109 registers on average; fewer than this happen once in millions of pairs.
LEAST_AGREEING = 88
# Shingles whose registers are filled at once, and about how many texts and characters a block of a large group holds.
CHUNK_SHINGLES = 1 << 16
BLOCK_TEXTS = 2048
BLOCK_CHARS = 1 << 24

_random = np.random.default_rng(23)
BANDS = np.concatenate([_random.permutation(REGISTERS).reshape(-1, BAND_REGISTERS) for _ in range(BAND_ORDERS)])
_FACTORS = _random.integers(1 << 62, size=BANDS.shape, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_EMPTY = np.iinfo(np.uint64).max


def _mixed(values: np.ndarray) -> np.ndarray:
    """A random-looking permutation of all 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text; with fewer words, of all of them as one."""
    words = (text or "").encode().lower().split()
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    count = len(words) - SHINGLE_WORDS + 1
    joined = np.zeros(count, np.uint64)
    for place in range(SHINGLE_WORDS):
        joined = _mixed(joined + hashes[place : place + count])
    return np.unique(joined)


def _filled_registers(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of some sets, a row each; none may be empty."""
    registers = np.full((len(sets), REGISTERS), _EMPTY, np.uint64)
    flat = registers.ravel()
    owner, shingles = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
    for visit in range(REGISTERS):
        if visit:
            unfilled = (registers == _EMPTY).any(axis=1)[owner]
            owner, shingles = owner[unfilled], shingles[unfilled]
            if not len(owner):
                break
        draw = _mixed(shingles + np.uint64((visit + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        # The next register of a shingle's order is drawn from those that it has not visited.
        chosen = visit + ((draw & np.uint64(0xFFFFFFFF)) % np.uint64(REGISTERS - visit)).astype(np.int64)
        rows = np.arange(len(owner))
        if visit == 0:
            register = chosen
        else:
            if visit == 1:
                orders = np.tile(np.arange(REGISTERS, dtype=np.uint8), (len(owner), 1))
                orders[rows, before[unfilled]] = 0
            else:
                orders = orders[unfilled]
            register = orders[rows, chosen].astype(np.int64)
            orders[rows, chosen] = orders[rows, visit]
        before = chosen
        np.minimum.at(flat, owner * REGISTERS + register, (draw >> np.uint64(32)) + np.uint64(visit << 32))
    return registers


def registers_of(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of any number of non-empty sets, filled for a bounded number of shingles at a time."""
    result, chunk, shingles = [], [], 0
    for one in sets:
        if chunk and shingles + len(one) > CHUNK_SHINGLES:
            result.append(_filled_registers(chunk))
            chunk, shingles = [], 0
        chunk.append(one)
        shingles += len(one)
    return np.concatenate([*result, _filled_registers(chunk)]) if chunk else np.zeros((0, REGISTERS), np.uint64)


def _short(registers: np.ndarray) -> np.ndarray:
    """Two bytes of each register, enough to see how many agree."""
    return _mixed(registers).astype(np.uint16)


def _rows(signatures: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint16).reshape(-1, REGISTERS)


def with_signature(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``mark``: the size and a key of each text's shingle set, its signature and its buckets.

    Texts without words have size 0 and the other fields null.
    """

    @F.pandas_udf("n_shingles long, set_key binary, signature binary, buckets array<long>")
    def mark(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = [shingle_set(text) for text in texts]
            registers = registers_of([s for s in sets if len(s)])
            short = _short(registers)
            buckets = _mixed((registers[:, BANDS] * _FACTORS).sum(axis=2)).astype(np.int64)
            row = iter(range(len(registers)))
            marks = []
            for s in sets:
                at = next(row) if len(s) else None
                key = xxhash.xxh3_128_digest(s.tobytes())
                marks.append((0, None, None, None) if at is None else (len(s), key, short[at].tobytes(), buckets[at]))
            yield pd.DataFrame(marks, columns=["n_shingles", "set_key", "signature", "buckets"])

    return docs.withColumn("mark", mark(F.col(text_col)))


def gathered(sets: DataFrame) -> DataFrame:
    """The sets around each ``centre`` that may have links with it or with each other: ``centre, set_id, signature``.

    ``sets`` has ``set_id``, ``signature`` and ``buckets``.  The centre of a
    bucket is its smallest id, so a bucket gives no more rows than it has sets.
    """
    spark = sets.sparkSession
    met = sets.select("set_id", F.explode("buckets").alias("bucket"))
    least = met.groupBy("bucket").agg(F.min("set_id").alias("centre"), F.max("set_id").alias("last")).where("centre < last")
    # Most buckets hold one set.  The others are stored, so that Spark knows how few they are before it joins them.
    shared = land(least.drop("last"), f"{work_dir(spark, 'near_duplicates')}/shared_buckets")
    pairs = met.join(shared, "bucket").where("set_id != centre").select("set_id", "centre").distinct()

    @F.pandas_udf("int")
    def agreeing(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series((_rows(one) == _rows(other)).sum(axis=1))

    signatures = sets.select("set_id", "signature")
    centres = signatures.select(F.col("set_id").alias("centre"), F.col("signature").alias("centre_signature"))
    alike = settled(
        pairs.join(signatures, "set_id").join(centres, "centre").where(agreeing("signature", "centre_signature") >= LEAST_AGREEING)
    )
    own = alike.select("centre", F.col("centre").alias("set_id"), F.col("centre_signature").alias("signature")).distinct()
    return alike.select("centre", "set_id", "signature").unionByName(own)


def links_within(ids: np.ndarray, sets: list[np.ndarray], signatures: np.ndarray, parts: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of ``ids`` that connect all sets which links between them connect.

    If the sets are from two parts, only pairs from one to the other are compared.
    """
    sizes, group, linked = np.array([len(s) for s in sets]), np.arange(len(sets)), []
    two_parts = parts.min() != parts.max()
    for one in range(len(sets) - 1):
        later = np.arange(one + 1, len(sets))
        near_size = 100 * np.minimum(sizes[later], sizes[one]) >= SHARED_PERCENT * np.maximum(sizes[later], sizes[one])
        later = later[near_size & (group[later] != group[one]) & (not two_parts or parts[later] != parts[one])]
        agreeing = (signatures[later] == signatures[one]).sum(axis=1)
        later = later[np.argsort(-agreeing, kind="stable")][: (agreeing >= LEAST_AGREEING).sum()]
        for other in later:
            if group[other] == group[one]:
                continue
            common = len(np.intersect1d(sets[one], sets[other], assume_unique=True))
            if 100 * common >= SHARED_PERCENT * (sizes[one] + sizes[other] - common):
                linked.append((ids[one], ids[other]))
                group[group == group[other]] = group[one]
    return linked


def confirmed_links(texts: DataFrame) -> DataFrame:
    """Links (``node``, ``other``) that hold on the full sets, from ``centre``, ``set_id``, ``signature`` and ``text``.

    The sets around one centre are compared with each other.  A group too large for one task is cut into parts, and each task compares two of them.
    """
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum(F.char_length("text")) / BLOCK_CHARS))
    sizes = texts.groupBy("centre").agg(blocks.alias("blocks"))
    cut = texts.join(sizes, "centre").withColumn("part", F.pmod(F.xxhash64("set_id"), "blocks"))
    dealt = cut.withColumn("facing", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    keys = ["centre", F.least("part", "facing").alias("low"), F.greatest("part", "facing").alias("high")]

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_set(text) for text in block["text"]]
        found = links_within(block["set_id"].to_numpy(), sets, _rows(block["signature"]), block["part"].to_numpy())
        return pd.DataFrame(found, columns=["node", "other"])

    return dealt.groupBy(*keys).applyInPandas(compare, "node long, other long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``component_id`` is the smallest id among all documents reachable over
    links, and ``kept`` marks that document.  Texts without words have no links.
    Rows that share an id are versions of one document.  A row without an id
    belongs to documents with equal shingles; if there are none it is kept, with
    a null component.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    marked = settled(with_signature(docs).select("doc_id", "mark.*"))
    filled = marked.where("n_shingles > 0")
    firsts = settled(filled.groupBy("set_key").agg(F.min("doc_id").alias("set_id")))
    named = firsts.where("set_id IS NOT NULL")
    is_first = (filled["doc_id"] == named["set_id"]) & (filled["set_key"] == named["set_key"])
    sets = filled.join(named, is_first).select("set_id", "signature", "buckets")
    texts = docs.join(gathered(sets), F.col("doc_id") == F.col("set_id")).drop("doc_id")
    roots = connected_components(confirmed_links(texts))
    components = firsts.join(roots, F.col("set_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("root", "set_id").alias("component_id")
    )
    linked = filled.join(components, "set_key").select("doc_id", "n_shingles", "component_id")
    alone = marked.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    result = linked.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    return result.withColumnRenamed("doc_id", id_col)


def near_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near duplicates, which share at least 85% of their three-word shingles."""
    return near_duplicate_groups(documents(spark, tables_dir))
