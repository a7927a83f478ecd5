"""Mixes against their targets, and the splitting tree against its quotas."""

from __future__ import annotations

import numpy as np
import pytest
from matchform.llm.mixing import capped_targets, mix_sources, mixed_documents, source_mix_report, split_quotas

from tests.llm.rows import no_documents, odd_documents, prose


def test_excess_goes_to_the_others_by_weight():
    assert capped_targets(np.array([10.0, 100, 100]), np.array([5.0, 2, 1]), 210).tolist() == pytest.approx([20, 380 / 3, 190 / 3])
    assert capped_targets(np.zeros(2), np.ones(2), 0).tolist() == [0, 0]


def test_every_shard_gets_its_blocks():
    quotas = np.array([1000, 300, 7, 0])
    shards = split_quotas(quotas, 13, seed=1)
    assert shards.sum(axis=0).tolist() == quotas.tolist()
    assert np.ptp(shards.sum(axis=1)) <= 1
    assert np.abs(shards[:, 0] - 1000 / 13).max() < 25


def test_sources_meet_their_targets(spark):
    rows = [(i, prose(i, 5 + i * 7 % 90, 3), f"s{i % 5}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(docs, shards=8, blocks=100).toPandas()
    assert len(mix) == 400 and (mix["taken"] <= 2 * mix["size"]).all()
    for _, own in mix.groupby("source"):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 1
        assert own["source_size"].iloc[0] == own["size"].sum()
    assert mix["taken"].sum() == pytest.approx(1.5 * mix["size"].sum(), abs=5)
    again = mix_sources(docs.repartition(3), shards=8, blocks=100).toPandas()
    assert mix.set_index("doc_id")["taken"].to_dict() == again.set_index("doc_id")["taken"].to_dict()

    taken = mixed_documents(docs, shards=8, blocks=100).toPandas()
    words = taken["text"].str.split().str.len().groupby(taken["doc_id"]).sum()
    assert words.to_dict() == {i: n for i, n in zip(mix["doc_id"], mix["taken"]) if n}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert mix_sources(docs).count() == docs.count()
    assert mixed_documents(docs).columns == docs.columns
    assert mixed_documents(docs).count() > 0
    assert mix_sources(no_documents(spark)).count() == mixed_documents(no_documents(spark)).count() == 0


def test_the_report_counts_what_is_drawn(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = source_mix_report(spark, folder).collect()
    mixed = mix_sources(spark.read.parquet(f"{folder}/documents.parquet")).collect()
    assert {r["doc_id"]: r["taken"] for r in rows} == {r["doc_id"]: r["taken"] for r in mixed}
    assert all(len(r["shards"]) <= 2 and bool(r["shards"]) == (r["taken"] > 0) for r in rows)
    assert len({shard for r in rows for shard in r["shards"]}) > 32
