"""The next document of each row, over range borders and repeated ids."""

from __future__ import annotations

from matchform.llm.edit_fingerprints import edit_fingerprints_report, with_next

from tests.llm.rows import no_documents


def test_every_row_has_one_next_row(spark):
    rows = [(i, f"{i}-{copy}") for i in range(60) for copy in range(1 + (i % 4 == 0) * 2)] + [(59, "59-9"), (0, "0-0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = sorted((-r["doc_id"], r["text"], r["next_text"]) for r in with_next(docs, ["text"], ranges=7).collect())
    order = sorted((-i, text) for i, text in rows)
    assert [(i, text) for i, text, _ in found] == order
    following = [text for _, text in order[1:] + order[:1]]
    assert sorted((i, text, after) for (i, text), after in zip(order, following)) == found


def test_tables_without_rows(spark, tmp_path):
    no_documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    assert edit_fingerprints_report(spark, str(tmp_path)).count() == 0
