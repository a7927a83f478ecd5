"""Approximate nearest neighbours by cross-polytope hashing.

Random signs and Hadamard transforms rotate the vectors; a vector's bucket in a
table is the signed axis it lies nearest to.  A query looks into the buckets of
its several nearest axes in every table, and all vectors found there are
compared with it exactly.  Queries that find too few are compared with all
vectors instead.

Buckets know directions only, while a long vector can win from further away.
Vectors are therefore filed in bands of similar length, and every query looks
into every band.  A band of few vectors has none very near to a query, so it is
compared whole.

Of equal vectors only the smallest ids can be among the nearest, so no bucket
holds more copies of a vector than there are neighbours to find; buckets that
are large for other reasons are searched in parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchform.llm.corpus import settled
from matchform.sources.tables import read_named

NEIGHBOURS = 20
TABLES = 6
PROBES = 20
ROTATIONS = 3
SEED = 11
# Vectors of a bucket that are compared at once, and of those compared with every query.
PART_ROWS = 20_000
WHOLE_PART_ROWS = 2_000
# Greatest length in a band against the smallest, and up to how many vectors it is compared whole:
# with fewer, a query's buckets would hardly hold as many as it has neighbours.
BAND = 1.1
WHOLE_ROWS = 200
# The cell of all vectors that are compared with every query, and the band of these.
WHOLE = -1


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Orthonormal Hadamard transform of each row; the row length is a power of two."""
    width, half = rows.shape[1], 1
    while half < width:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        rows, half = rows.reshape(len(rows), width), 2 * half
    return rows / np.sqrt(width)


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` signed axes nearest to each vector, nearest first, after the rotation of ``table``."""
    width = 1 << (vectors.shape[1] - 1).bit_length()
    signs = np.random.default_rng([SEED, table]).choice([-1.0, 1.0], (ROTATIONS, width))
    turned = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    for sign in signs:
        turned = hadamard(turned * sign)
    return np.argsort(np.hstack([-turned, turned]), axis=1, kind="stable")[:, :count]


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _filed(vectors: DataFrame, probes: int, bands: list[int] | None = None) -> DataFrame:
    """A row (``cell``, ``vec_id``, ``vector``) for each bucket of each vector: in its own ``band``, or in all ``bands``."""

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            rows = _matrix(batch["vector"])
            unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
            for table in range(TABLES):
                axes = nearest_axes(unit, table, probes)
                copies = batch.loc[batch.index.repeat(axes.shape[1])]
                for band in [copies["band"].to_numpy()] if bands is None else bands:
                    cells = ((band * TABLES + table) << 20) + axes.ravel()
                    yield copies.assign(cell=cells)[["cell", "vec_id", "vector"]]

    return vectors.mapInPandas(file, "cell long, vec_id long, vector array<float>")


def _search(base: DataFrame, queries: DataFrame, count: int, bands: list[int]) -> DataFrame:
    """(``query``, ``vec_id``, ``score``): the best ``count`` rows of ``base`` found for each of ``queries``, itself included.

    ``bands`` are those searched by direction; all other rows of ``base`` have the band ``WHOLE``.
    """
    whole = F.lit(WHOLE).cast("long").alias("cell")
    filed = base.where(F.col("band") == WHOLE).select(whole, "vec_id", "vector")
    asked = queries.select(whole, "vec_id", "vector")
    if bands:
        filed = filed.unionByName(_filed(base.where(F.col("band") != WHOLE), 1))
        asked = asked.unionByName(_filed(queries, PROBES, bands))
    sizes = filed.groupBy("cell").count().collect()  # at most one row per band, table and signed axis
    rows = [(row["cell"], -(-row["count"] // (WHOLE_PART_ROWS if row["cell"] == WHOLE else PART_ROWS))) for row in sizes]
    parts = queries.sparkSession.createDataFrame(rows, "cell long, parts long")
    asked = asked.join(F.broadcast(parts), "cell").select(
        "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "vec_id", "vector"
    )
    filed = filed.join(F.broadcast(parts), "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")).drop("parts")

    def best(found: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        result = []
        if len(found) and len(asking):
            ids, vectors = found["vec_id"].to_numpy(), _matrix(found["vector"])
            order = np.argsort(ids)
            ids, vectors = ids[order], vectors[order]
            for query, vector in zip(asking["vec_id"], _matrix(asking["vector"])):
                # Summed in the same order for every row, so that equal vectors tie exactly.
                scores = np.einsum("nd,d->n", vectors, vector)
                if len(scores) > count:
                    least = np.partition(scores, -count)[-count]
                    kept = np.flatnonzero(scores >= least)
                    kept = kept[np.argsort(-scores[kept], kind="stable")][:count]
                else:
                    kept = np.arange(len(scores))
                result.append(pd.DataFrame({"query": query, "vec_id": ids[kept], "score": scores[kept]}))
        return pd.concat(result) if result else pd.DataFrame({"query": [], "vec_id": [], "score": []})

    found = filed.groupBy("cell", "part").cogroup(asked.groupBy("cell", "part"))
    found = found.applyInPandas(best, "query long, vec_id long, score double")
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    # One shuffle by query serves both steps: a vector can be found in several tables.
    once = found.repartition("query").groupBy("query", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= count).drop("rank")


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``count`` nearest rows of ``vectors`` found for each row of ``queries``, by largest inner product.

    Both tables have a unique ``id_col`` and a ``vector_col``; a query is not
    its own neighbour.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id.  Vectors that are null, zero, of
    another than the most frequent dimension, or hold null or non-finite
    components take no part.
    """

    def usable(table: DataFrame) -> DataFrame:
        whole = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = table.where(F.col(id_col).isNotNull() & whole & F.exists(F.col(vector_col), lambda x: x != 0))
        return rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<float>").alias("vector"))

    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    kinds = usable(vectors).groupBy(F.size("vector").alias("width"))
    kinds = kinds.agg(F.count(F.lit(1)).alias("rows"), F.max(squares).alias("most"))
    kind = kinds.orderBy(F.desc("rows"), "width").first()
    result = "query_id long, rank int, vec_id long, score double"
    if kind is None:
        return vectors.sparkSession.createDataFrame([], result)

    fits = F.size("vector") == kind["width"]
    copies = Window.partitionBy("vector").orderBy("vec_id")
    base = usable(vectors).where(fits).withColumn("copy", F.row_number().over(copies))
    band = F.floor(F.log(F.lit(kind["most"]) / squares) / (2 * np.log(BAND))).cast("long")
    base = settled(base.where(F.col("copy") <= count + 1).drop("copy").withColumn("band", band))
    sizes = base.groupBy("band").count().where(F.col("count") > WHOLE_ROWS)
    bands = [row["band"] for row in sizes.collect()]  # their number is limited by the range of floats
    base = base.withColumn("band", F.when(F.col("band").isin(bands), F.col("band")).otherwise(WHOLE))
    asked = usable(queries).where(fits)
    distinct = settled(asked.groupBy("vector").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "vector"))

    found = settled(_search(base, distinct, count + 1, bands))
    enough = found.groupBy("query").count().where(F.col("count") > count).select(F.col("query").alias("vec_id"))
    short = settled(distinct.join(enough, "vec_id", "left_anti"))
    if not short.isEmpty():
        all_found = _search(base.withColumn("band", F.lit(WHOLE)), short, count + 1, [])
        found = found.join(short.select(F.col("vec_id").alias("query")), "query", "left_anti").unionByName(all_found)

    same = distinct.select(F.col("vec_id").alias("query"), "vector")
    each = asked.join(same, "vector").select(F.col("vec_id").alias("query_id"), "query")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        each.join(found, "query")
        .where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def neighbours_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every embedding whose id is divisible by 20."""
    vectors = read_named(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
