"""Compressing vectors to short codes: every part of a vector becomes the number of a similar part in a codebook.

The codebooks are fitted by Lloyd's rounds: assign every part to its nearest
entry, then move the entries to the means.  Most of the comparisons are saved
by two trees, one over the parts that a task holds and one over the entries.
Each node keeps the box around its points.  Both trees are descended together,
and a pair of nodes is dropped as soon as another entry is nearer to all of the
node's parts than this pair can be.  A node of parts with one entry left goes
to it whole, with sums taken when the tree was built.  Only leaves that stay
undecided are compared part by part.

All coordinates are whole numbers, so results are exact and do not depend on
how the table is dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm.corpus import settled
from matchform.sources.tables import read_named

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Parts in a leaf, at most.
LEAF = 16
# Whole numbers up to this size have squared distances that fit 64 bits, with room for the number of an entry.
LARGEST = 1 << 22


class BoxTree:
    """A balanced tree over points; every level halves the nodes of the level above where they are widest.

    ``order`` sorts the points so that each node is a range of them.  Per level
    there are ``starts`` of the ranges (with the end of the last), boxes from
    ``low`` to ``high``, and the ``sums`` of the points.
    """

    def __init__(self, points: np.ndarray, leaf: int):
        count = len(points)
        depth = max(0, (-(-count // leaf) - 1).bit_length())
        self.order = np.arange(count)
        self.starts, self.low, self.high, self.sums = [], [], [], []
        for level in range(depth + 1):
            starts = np.arange((1 << level) + 1) * count >> level
            sorted_ = points[self.order]
            self.starts.append(starts)
            self.low.append(np.minimum.reduceat(sorted_, starts[:-1]))
            self.high.append(np.maximum.reduceat(sorted_, starts[:-1]))
            self.sums.append(np.add.reduceat(sorted_, starts[:-1]))
            if level < depth:
                node = np.repeat(np.arange(1 << level), np.diff(starts))
                widest = (self.high[-1] - self.low[-1]).argmax(axis=1)
                self.order = self.order[np.lexsort((sorted_[np.arange(count), widest[node]], node))]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges one after the other, and for each the range it is from."""
    sizes = ends - starts
    source = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[source], source


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of every point (ties: the first one), and the number and sum of each entry's points."""
    nearest = np.zeros(len(points), np.int64)
    counts, sums = np.zeros(len(entries), np.int64), np.zeros_like(entries)
    if not len(points):
        return nearest, counts, sums
    mine, theirs = BoxTree(points, LEAF), BoxTree(entries, 1)
    deepest, single = len(mine.starts) - 1, len(theirs.starts) - 1
    entry_of = theirs.order[theirs.starts[single][:-1]]
    level = at = 0
    node, group = np.zeros(1, np.int64), np.zeros(1, np.int64)
    while len(node):
        low, high = mine.low[level][node], mine.high[level][node]
        entry_low, entry_high = theirs.low[at][group], theirs.high[at][group]
        gap = np.maximum(np.maximum(entry_low - high, low - entry_high), 0)
        reach = (np.maximum(entry_high - low, high - entry_low) ** 2).sum(axis=1)
        # Pairs are in order of their nodes.  No point is further from its entry than the least reach of its node.
        first = np.flatnonzero(np.diff(node, prepend=-1))
        sizes = np.diff(first, append=len(node))
        limit = np.repeat(np.minimum.reduceat(reach, first), sizes)
        kept = (gap**2).sum(axis=1) <= limit
        node, group = node[kept], group[kept]
        if at == single:
            # Against the entry with the least reach, the others are judged where the box lies most in their favour.
            entry = entries[entry_of[group]]
            first = np.flatnonzero(np.diff(node, prepend=-1))
            sizes = np.diff(first, append=len(node))
            ranked = np.lexsort((reach[kept], node))[first]
            rival = np.repeat(entry[ranked], sizes, axis=0)
            towards = 2 * (entry - rival)
            favour = np.maximum(mine.low[level][node] * towards, mine.high[level][node] * towards).sum(axis=1)
            kept = favour >= (entry**2 - rival**2).sum(axis=1)
            node, group = node[kept], group[kept]
            alone = (np.diff(node, prepend=-1) != 0) & (np.diff(node, append=-1) != 0)
            whole, entry = node[alone], entry_of[group[alone]]
            starts, ends = mine.starts[level][whole], mine.starts[level][whole + 1]
            np.add.at(counts, entry, ends - starts)
            np.add.at(sums, entry, mine.sums[level][whole])
            places, source = _ranges(starts, ends)
            nearest[mine.order[places]] = entry[source]
            node, group = node[~alone], group[~alone]
            if level == deepest:
                break
        if at < single:
            # Ranges of entries can be empty in the last level, if their number is no power of two.
            node, group = np.repeat(node, 2), (2 * group[:, None] + [0, 1]).ravel()
            at += 1
            filled = theirs.starts[at][group] < theirs.starts[at][group + 1]
            node, group = node[filled], group[filled]
        if level < deepest:
            node, group = np.concatenate([2 * node, 2 * node + 1]), np.tile(group, 2)
            order = np.argsort(node, kind="stable")
            node, group = node[order], group[order]
            level += 1
    if len(node):
        places, source = _ranges(mine.starts[level][node], mine.starts[level][node + 1])
        point, entry = mine.order[places], entry_of[group[source]]
        ranked = ((points[point] - entries[entry]) ** 2).sum(axis=1) * len(entries) + entry
        best = np.full(len(points), np.iinfo(np.int64).max)
        np.minimum.at(best, point, ranked)
        open_ = np.flatnonzero(best < np.iinfo(np.int64).max)
        nearest[open_] = best[open_] % len(entries)
        np.add.at(counts, nearest[open_], 1)
        np.add.at(sums, nearest[open_], points[open_])
    return nearest, counts, sums


def whole_numbers(vectors: pd.Series) -> np.ndarray:
    """The vectors' parts in whole numbers, as an array of vectors, parts and components."""
    scaled = np.floor(SCALE * np.stack(vectors.to_numpy()).astype(np.float64))
    if np.abs(scaled).max() > LARGEST:
        raise ValueError(f"components must lie within {LARGEST // SCALE} of zero")
    return scaled.astype(np.int64).reshape(len(vectors), PARTS, -1)


def usable_vectors(embeddings: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """The rows whose vector is there and holds finite numbers only."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return embeddings.where(F.col(vector_col).isNotNull() & finite & (F.size(vector_col) > 0))


def _moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every entry at the mean of its parts, rounded down."""
    width = codebooks.shape[2]
    names = [f"sum{i}" for i in range(width)]

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, sums = np.zeros(codebooks.shape[:2], np.int64), np.zeros_like(codebooks)
        for batch in batches:
            if len(batch):
                parts = whole_numbers(batch.iloc[:, 0])
                for i, entries in enumerate(codebooks):
                    _, n, total = nearest_entries(parts[:, i], entries)
                    counts[i] += n
                    sums[i] += total
        part, entry = np.nonzero(counts)
        yield pd.DataFrame({"part": part, "entry": entry, "n": counts[part, entry]} | dict(zip(names, sums[part, entry].T)))

    schema = "part long, entry long, n long, " + ", ".join(f"{name} long" for name in names)
    totals = vectors.mapInPandas(tally, schema).groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ("n", *names)])
    moved = codebooks.copy()
    for part, entry, n, *total in totals.collect():  # at most one row for each entry of each codebook
        moved[part, entry] = np.array(total) // n
    return moved


def fitted_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> np.ndarray | None:
    """Codebooks (part, entry, component) fitted to all ``vectors``; None if there are none.

    They start from the parts of the vectors with the smallest ids.
    """
    first = vectors.select(id_col, vector_col).orderBy(F.col(id_col).asc_nulls_last(), vector_col).limit(ENTRIES).collect()
    if not first:
        return None
    codebooks = np.ascontiguousarray(whole_numbers(pd.Series([row[1] for row in first])).swapaxes(0, 1))
    for _ in range(ROUNDS):
        codebooks = _moved(vectors.select(vector_col), codebooks)
    return codebooks


def compressed_vectors(
    embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """The code of every usable vector, with what the compression loses.

    Returns the id, ``code`` (two hex digits a part), ``error`` (squared
    distance between vector and code in whole numbers), ``label_error`` (summed
    over all vectors with the same label, nulls together) and
    ``codebooks_sha256``, a hash of all entries.  Vectors that are null, empty
    or hold null or non-finite components are left out.  The others must have
    one length, a multiple of the number of parts, and components within
    16,384 of zero.  Repeated rows are kept.
    """
    usable = usable_vectors(embeddings.select(id_col, vector_col, label_col), vector_col)
    codebooks = fitted_codebooks(usable, id_col, vector_col)
    if codebooks is None:
        codebooks = np.zeros((PARTS, 0, 0), np.int64)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                parts = whole_numbers(batch[vector_col])
                codes = np.stack([nearest_entries(parts[:, i], entries)[0] for i, entries in enumerate(codebooks)], axis=1)
                error = ((parts - codebooks[np.arange(PARTS), codes]) ** 2).sum(axis=(1, 2))
                texts = [row.tobytes().hex() for row in codes.astype(np.uint8)]
                yield pd.DataFrame({"id": batch[id_col], "label": batch[label_col], "code": texts, "error": error})

    kinds = dict(usable.dtypes)
    schema = f"id {kinds[id_col]}, label {kinds[label_col]}, code string, error long"
    coded = settled(usable.mapInPandas(encode, schema))
    lost = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    text = ",".join(map(str, codebooks.ravel().tolist()))
    return coded.join(lost, F.col("label").eqNullSafe(F.col("same"))).select(
        F.col("id").alias(id_col),
        "code",
        "error",
        "label_error",
        F.lit(hashlib.sha256(text.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def vector_codes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored embeddings as codes of 16 bytes, with their errors."""
    return compressed_vectors(read_named(spark, tables_dir, "embeddings"))
