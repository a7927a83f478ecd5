"""Quality and language models on held-out rows, and their odd inputs."""

from __future__ import annotations

import numpy as np
from matchform.llm.language import language_report, ngram_counts, predicted_language, train
from matchform.llm.quality import accepted_documents, isotonic, quality_report
from pyspark.sql import functions as F

from tests.llm.rows import no_documents, odd_documents, prose


def test_quality_of_held_out_documents(spark, data_root):
    found = quality_report(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = found.where("held_out").join(labels, "doc_id").toPandas()
    assert (rows["predicted"] == rows["quality"]).mean() > 0.97
    assert rows["score"].between(0, 1).all()


def test_isotonic_pools_violators():
    assert isotonic(np.array([0.0, 1, 0, 1]), np.array([1, 1, 3, 1])).tolist() == [0, 0.25, 0.25, 1]


def test_quality_of_odd_rows(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(8)] + [(3, None, None)], "doc_id long, quality int, toxic int")
    assert accepted_documents(docs, labels).columns == docs.columns
    assert accepted_documents(docs, labels.limit(0)).count() == docs.count()
    assert accepted_documents(no_documents(spark), labels).count() == 0


def test_language_of_held_out_documents(spark, sf001):
    rows = language_report(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    assert rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_rows(spark):
    docs = odd_documents(spark)
    found = docs.select("text", predicted_language(F.col("text"), *train(docs)).alias("p")).select("text", "p.*").collect()
    assert all((r["lang"] == "und") == (not any(map(str.isalpha, r["text"] or ""))) for r in found)
    nothing = train(no_documents(spark))
    assert {r[0] for r in docs.select(predicted_language(F.col("text"), *nothing)["lang"]).collect()} == {"und"}


def test_blocks_change_counts_at_their_borders_only(monkeypatch):
    text = prose(6, 2000)
    whole = ngram_counts(text)
    assert whole.sum() == 3 * (len(text) + 2) - 3
    monkeypatch.setattr("matchform.llm.language.BLOCK", 1000)
    assert abs(ngram_counts(text) - whole).sum() <= 16 * (len(text) // 1000)
