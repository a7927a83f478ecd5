"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in at most two bits.

Fingerprints are compared through an inverted index on byte positions.  Two
fingerprints within two bits of each other differ in at most two of their
eight bytes, so they share at least six bytes at the same positions.  The
index therefore lists fingerprints under every choice of six positional
bytes; whoever shares no list with another fingerprint falls below the
guaranteed number of matches and is out.  A list can hold no more than 65,536
distinct fingerprints, since only two bytes vary in it.

Candidates are verified without forming all pairs of a list, which matters
for a large group of slightly edited copies.  Two values are within two bits
of each other exactly if some value is within one bit of both.  Every
candidate is filed under itself and its 64 one-bit neighbours, and those that
meet (65 at most) are linked to the smallest of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm.components import connected_components
from matchform.llm.corpus import documents, settled

HASH_SEED = 42
MAX_BITS = 2
BYTES = 8
# Shingles whose bits are counted at once, so that a text of any length needs little memory.
BLOCK = 1 << 15


def simhash(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of a text; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        part = words[start : min(start + BLOCK, n) + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = 3, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the signed 64-bit SimHash of each whole text.

    ASCII letters are lower-cased and words joined by single spaces.  Shingles
    count as often as they occur; a text of fewer words is one shingle.
    """

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(text, shingle_words) for text in texts], dtype="int64")

    return docs.withColumn(name, fingerprints(F.col(text_col)))


def near_links(fingerprints: DataFrame) -> DataFrame:
    """Links (``node``, ``other``) that join all values of the column at most two bits apart.

    Values that are linked here or through a chain of such links are exactly
    those that a comparison of all pairs would join.
    """
    values = fingerprints.select(F.col(fingerprints.columns[0]).alias("value")).distinct()
    masks = []
    for kept in combinations(range(BYTES), BYTES - MAX_BITS):
        mask = sum(0xFF << (8 * position) for position in kept)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    listed = values.select(
        "value",
        F.posexplode(F.array(*[F.col("value").bitwiseAND(F.lit(mask)) for mask in masks])).alias("positions", "shared"),
    )
    candidates = (
        listed.groupBy("positions", "shared")
        .agg(F.collect_list("value").alias("values"))
        .where(F.size("values") > 1)
        .select(F.explode("values").alias("value"))
        .distinct()
    )
    flips = [0] + [1 << bit for bit in range(63)] + [-(1 << 63)]
    met = (
        candidates.select(
            "value", F.explode(F.array(*[F.col("value").bitwiseXOR(F.lit(flip)) for flip in flips])).alias("near")
        )
        .groupBy("near")
        .agg(F.collect_list("value").alias("values"))
        .where(F.size("values") > 1)
    )
    return (
        met.select(F.explode("values").alias("node"), F.array_min("values").alias("other"))
        .where("node != other")
        .distinct()
    )


def near_copy_groups(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` (signed 64-bit) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id among all documents reachable over
    links of at most two differing bits.  Null and empty texts have
    fingerprint 0 and are linked like any other.  Rows without an id get a
    component but never name one; it is null if none of its rows has an id.
    """
    marked = settled(with_fingerprint(docs.select(id_col, text_col), shingle_words, text_col).drop(text_col))
    own = marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    roots = connected_components(near_links(own.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    rooted = own.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(id_col, "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id.

    Equal rows count as one.  Rows that share an id but differ are versions of
    one document and stay or go together; rows without an id all stay.
    """
    groups = near_copy_groups(docs.where(F.col(id_col).isNotNull()), shingle_words, id_col, text_col)
    kept = groups.select(F.col("component_id").alias(id_col)).distinct()
    stay = docs.join(kept, id_col, "left_semi").select(docs.columns).dropDuplicates()
    return stay.unionByName(docs.where(F.col(id_col).isNull()))


def near_copies_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash over three-word shingles, as 16 hex digits, and its group of near copies."""
    groups = near_copy_groups(documents(spark, tables_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
