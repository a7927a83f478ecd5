"""The corpus pipeline from end to end, on stored, odd and empty tables."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest

from tests.llm.rows import no_documents, odd_documents

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_stored_documents_end_up_in_full_sequences(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001).toPandas()
    stored = {r["doc_id"] for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id").collect()}
    assert set(packed["doc_id"]) <= stored and packed["doc_id"].nunique() > len(stored) / 4
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        ends = (sequence["offset"] + sequence["length"]).tolist()
        assert sequence["offset"].tolist() == [0, *ends[:-1]] and ends[-1] <= 2048


@pytest.mark.parametrize("rows", [odd_documents, no_documents])
def test_odd_and_empty_tables(spark, tmp_path, rows):
    docs = rows(spark).select(COLUMNS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(3, 1, 0), (4, 0, 0), (5, 1, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert (packed.count() > 0) == (docs.count() > 0)
