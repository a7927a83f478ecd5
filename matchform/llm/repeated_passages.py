"""Passages of 50 words and more that recur in other documents, exactly or nearly, by compact windows.

Under a random order of word shingles, all stretches of a text whose smallest
shingle is the same form a compact window: they contain that shingle and stay
between its nearest smaller neighbours.  Windows are the nodes of the Cartesian
tree over the shingle hashes, and only the nodes long enough to hold a passage
are kept, about one for every 25 words.  Two passages of similarity s share
their smallest shingle under a share s of the orders.

Windows of all texts are filed by smallest shingle, and a text is compared with
the first document of each of its windows if they meet under enough orders.  So
a passage in very many documents costs one row for each.

That first document may have only a short part of the passage, or too different
a variant, and hide a later one that has it all.  Windows that no found passage
holds are therefore filed again, by every stretch of them that is long enough:
under one half of the stretch, word for word, with the shingle at its other end.
Texts that share less than a passage don't meet there, however many they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchform.llm.corpus import documents, release_shuffles, settled

PASSAGE_WORDS = 50
SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Random orders of the shingles, and how many must agree on a passage.
ORDERS = 4
AGREEING = 2
# So few pairs of documents go to every task, and only the texts that they name are moved.
FEW_PAIRS = 200_000
LENGTH = PASSAGE_WORDS - SHINGLE_WORDS + 1
_KEYS = np.random.default_rng(23).integers(1 << 62, size=(ORDERS, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each run of five words; ASCII letters are lower-cased."""
    digests = b"".join(map(xxhash.xxh3_64_digest, (text or "").encode().lower().split()))
    words = np.frombuffer(digests, ">u8").astype(np.uint64)
    count = len(words) - SHINGLE_WORDS + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    hashes = np.zeros(count, np.uint64)
    for i in range(SHINGLE_WORDS):
        hashes = (hashes ^ words[i : i + count]) * _KEYS[0, 0]
        hashes ^= hashes >> np.uint64(29)
    return hashes


def _sliding(pick: np.ufunc, values: np.ndarray) -> np.ndarray:
    """``pick`` (minimum or maximum) over every stretch of ``LENGTH`` values."""
    width = 1
    while 2 * width <= LENGTH:
        values, width = pick(values[:-width], values[width:]), 2 * width
    return pick(values[: len(values) - (LENGTH - width)], values[LENGTH - width :]) if width < LENGTH else values


def compact_windows(values: np.ndarray) -> list[tuple[int, int, int]]:
    """(first, smallest, last) index of every window of at least ``LENGTH`` values; equal smallest values share one.

    A value has such a window exactly if it is the smallest of some stretch of
    ``LENGTH``, and so do the smaller values that end its window.  Only these
    few values are put into the Cartesian tree, from left to right.
    """
    if len(values) < LENGTH:
        return []
    edge = np.zeros(LENGTH - 1, values.dtype)
    most = _sliding(np.maximum, np.concatenate([edge, _sliding(np.minimum, values), edge]))
    chosen = np.flatnonzero(values == most)
    windows: list[tuple[int, int, int]] = []
    path: list[list[int]] = []  # value, first index of its window, its first and its latest place
    for at, value in zip(chosen.tolist(), values[chosen].tolist()):
        while path and path[-1][0] > value:
            _, first, smallest, _ = path.pop()
            windows.append((first, smallest, at - 1))
        if path and path[-1][0] == value:
            path[-1][3] = at
        else:
            path.append([value, path[-1][3] + 1 if path else 0, at, at])
    return windows + [(first, smallest, len(values) - 1) for _, first, smallest, _ in path]


def passage_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Compact windows of all texts: ``smallest`` shingle, ``doc``, number of the ``order`` and ``at``, the shingle's place.

    They are stored as lists by text, which take a quarter of the room of single rows.
    """

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc"], batch["text"]):
                hashes, parts = shingle_hashes(text), []
                if len(hashes) < LENGTH:
                    continue
                for order, (mask, factor) in enumerate(_KEYS):
                    values = (hashes ^ mask) * factor
                    values ^= values >> np.uint64(32)
                    found = np.array(compact_windows(values), np.int64)
                    smallest = values[found[:, 1]].view(np.int64)
                    parts.append((smallest, np.full(len(found), order, np.int8), found[:, 1].astype(np.int32)))
                rows.append((doc, *map(np.concatenate, zip(*parts))))
            yield pd.DataFrame(rows, columns=["doc", "smallest", "order", "at"])

    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    lists = settled(rows.mapInPandas(windows, "doc long, smallest array<long>, order array<byte>, at array<int>"))
    return lists.select("doc", F.inline(F.arrays_zip("smallest", "order", "at")))


def stretch_marks(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Two hashes for each stretch of ``LENGTH`` shingles that holds one of ``places``: a half and the other half's far end."""
    count, half = len(hashes) - LENGTH + 1, LENGTH // 2
    if count < 1:
        return np.zeros(0, np.uint64)
    # A stretch starts at most LENGTH - 1 before a place that it holds.
    opened = np.bincount(np.clip(places - LENGTH + 1, 0, count), minlength=count + 1)
    closed = np.bincount(np.clip(places + 1, 0, count), minlength=count + 1)
    starts = np.flatnonzero(np.cumsum(opened - closed)[:count])
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * (hashes >> np.uint64(32) | np.uint64(1)))])
    middle, end = starts + half, starts + LENGTH
    left = (total[middle] - total[starts]) * _KEYS[1, 0] ^ hashes[end - 1]
    right = (total[end] - total[middle]) * _KEYS[2, 0] ^ hashes[starts]
    return np.unique(np.concatenate([left, right]))


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    left, right = np.unique(left), np.unique(right)
    common = len(np.intersect1d(left, right, assume_unique=True))
    return common / (len(left) + len(right) - common)


def shared_passages(hashes: np.ndarray, other: np.ndarray) -> list[tuple[int, int, int, float]]:
    """(first, last, first in the other, similarity) of the passages that two texts share, in shingles.

    A passage is a stretch with so many shingles of the other text that the
    sets of both sides are similar enough; one in which they are not after all
    is cut in two and looked at again.
    """
    order = np.argsort(other, kind="stable")
    found = np.minimum(np.searchsorted(other, hashes, sorter=order), len(other) - 1)
    place = order[found]
    same = other[place] == hashes
    # With equally many shingles on either side, sets of this similarity have 2s / (1 + s) of them in common.
    gain = np.where(same, 1.0, -2 * SIMILARITY / (1 - SIMILARITY))
    passages, open_ = [], [(0, len(hashes))]
    while open_:
        low, high = open_.pop()
        if high - low < LENGTH or same[low:high].sum() < SIMILARITY * LENGTH:
            continue
        # The best stretch that is long enough and has common shingles at both ends.
        total = np.concatenate([[0], np.cumsum(gain[low:high])])
        starts = np.where(same[low:high], total[:-1], np.inf)[: high - low - LENGTH + 1]
        gains = np.where(same[low + LENGTH - 1 : high], total[LENGTH:] - np.minimum.accumulate(starts), -np.inf)
        if gains.max() < 0:
            continue
        end = int(gains.argmax())
        first, last = low + int(starts[: end + 1].argmin()), low + end + LENGTH - 1
        inside = np.arange(first, last + 1)[same[first : last + 1]]
        # The other side lies at the usual distance or, in a text that repeats itself, where its shingles first occur.
        shift = int(np.median(place[inside] - inside))
        sides = [(max(0, first + shift), last + shift), (int(place[inside].min()), int(place[inside].max()))]
        similarity, begin = max((_jaccard(hashes[first : last + 1], other[a : b + 1]), a) for a, b in sides)
        open_ += [(low, first), (last + 1, high)]
        if similarity >= SIMILARITY:
            passages.append((first, last, begin, similarity))
        else:
            widest = int(np.diff(inside).argmax())
            open_ += [(first, int(inside[widest]) + 1), (int(inside[widest + 1]), last + 1)]
    return sorted(passages)


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The passages that each ``doc`` of ``pairs`` shares with its ``holder``; ``texts`` has ``id`` and ``text``."""
    if pairs.count() <= FEW_PAIRS:
        named = pairs.select(F.explode(F.array("doc", "holder")).alias("id")).distinct()
        texts = texts.join(F.broadcast(named), "id", "left_semi")
    both = (
        pairs.join(texts.withColumnRenamed("text", "own_text"), F.col("doc") == F.col("id"))
        .drop("id")
        .join(texts.withColumnRenamed("text", "holder_text"), F.col("holder") == F.col("id"))
        .drop("id")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, other = None, np.zeros(0, np.uint64)
        for batch in batches:
            rows = []
            for doc, holder, own_text, text in batch.itertuples(index=False):
                if text != before:  # rows of one holder come one after the other
                    before, other = text, shingle_hashes(text)
                hashes = shingle_hashes(own_text)
                if len(other) and len(hashes):
                    for first, last, begin, similarity in shared_passages(hashes, other):
                        rows.append((doc, first, last + SHINGLE_WORDS - 1, holder, begin, similarity))
            yield pd.DataFrame(rows, columns=["doc", "start", "end", "holder", "begin", "similarity"])

    return both.mapInPandas(compare, "doc long, start int, end int, holder long, begin int, similarity double")


def _met(filed: DataFrame, mark: str) -> DataFrame:
    """The rows of ``filed`` whose ``mark`` several documents have, with the ``holder``, the first of these."""
    groups = filed.groupBy(mark).agg(F.min("doc").alias("holder"), F.max("doc").alias("latest"))
    return filed.join(groups.where("holder < latest").drop("latest"), mark)


def _hidden_pairs(shared: DataFrame, found: DataFrame, texts: DataFrame) -> DataFrame:
    """Further pairs to compare: texts that meet in a stretch around windows that no passage of ``found`` holds."""
    span = F.struct("start", (F.col("end") - SHINGLE_WORDS + 1).alias("end"), (F.col("similarity") == 1).alias("equal"))
    spans = found.groupBy("doc").agg(F.collect_set(span).alias("spans"))
    # A passage leaves windows under several orders close to each other; one alone comes from a shorter text.
    near = Window.partitionBy("doc").orderBy("at").rangeBetween(1 - LENGTH, LENGTH - 1)
    several = shared.withColumn("several", F.min("order").over(near) < F.max("order").over(near)).where("several")
    # Around a window deep inside an exact repeat, a document is no different from the first one, which stays.
    held = F.exists("spans", lambda span: F.col("at").between(span["start"], span["end"]))
    deep = F.exists("spans", lambda span: span["equal"] & F.col("at").between(span["start"] + LENGTH, span["end"] - LENGTH))
    known = several.join(spans, "doc", "left").select(
        "smallest", "doc", "holder", "at", F.coalesce(held, F.lit(False)).alias("held"), F.coalesce(deep, F.lit(False)).alias("deep")
    )
    known = settled(known.where("not deep"))
    open_ = known.where("holder < doc and not held")
    # Documents whose own windows are held can still be the first to have another's passage.
    around = known.join(open_.select("smallest").distinct(), "smallest", "left_semi")
    places = around.groupBy(F.col("doc").alias("id")).agg(F.collect_set("at").alias("places"))

    def marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [stretch_marks(shingle_hashes(text), at).view(np.int64) for at, text in zip(batch["places"], batch["text"])]
            yield pd.DataFrame({"doc": batch["id"], "marks": found})

    filed = settled(places.join(texts, "id").select("id", "places", "text").mapInPandas(marks, "doc long, marks array<long>"))
    release_shuffles(filed.sparkSession)
    return _met(filed.select("doc", F.explode("marks").alias("mark")), "mark").where("holder < doc").select("doc", "holder").distinct()


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each passage that an earlier document has too, with its place there.

    Returns ``id_col``, ``start_word`` and ``end_word`` (from 0, inclusive),
    ``first_<id_col>`` and ``first_start_word`` (the document with the
    smallest id found to hold it, and where) and ``similarity``, the Jaccard
    similarity of both sides' five-word shingles, at least 0.8.  Null or short
    texts and rows without an id have no passages; repeats within a document
    and between rows of the same id do not count.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    shared = settled(_met(passage_windows(docs, id_col, text_col), "smallest"))
    release_shuffles(docs.sparkSession)
    pairs = (
        shared.where("holder < doc")
        .groupBy("doc", "holder")
        .agg(F.expr("bit_or(shiftleft(1, `order`))").alias("orders"))
        .where(F.bit_count("orders") >= AGREEING)
        .drop("orders")
    )
    pairs = settled(pairs)
    found = settled(_compared(pairs, texts))
    release_shuffles(docs.sparkSession)
    hidden = settled(_hidden_pairs(shared, found, texts).join(pairs, ["doc", "holder"], "left_anti"))
    release_shuffles(docs.sparkSession)
    passages = found.unionByName(settled(_compared(hidden, texts)))
    release_shuffles(docs.sparkSession)

    # A passage can be found in more than one earlier document: the first of them stays.
    places = passages.groupBy("doc").agg(F.collect_set(F.struct("start", "end", "holder")).alias("places"))
    first = ~F.exists(
        "places",
        lambda place: (place["holder"] < F.col("holder")) & (place["start"] <= F.col("start")) & (place["end"] >= F.col("end")),
    )
    names = [id_col, "start_word", "end_word", f"first_{id_col}", "first_start_word", "similarity"]
    return passages.join(places, "doc").where(first).drop("places").distinct().toDF(*names)


def repeated_passages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All passages of 50 words and more that documents share with earlier ones."""
    return repeated_passages(documents(spark, tables_dir))
