"""Repeated lines and passages, and edit fingerprints, against plain versions."""

from __future__ import annotations

import hashlib
import re
import time

import numpy as np
from matchform.llm import repeated_passages as passages
from matchform.llm.edit_fingerprints import edit_fingerprints_report, likeness, order_minhash
from matchform.llm.repeated_lines import without_repeated_lines
from matchform.llm.repeated_passages import LENGTH, compact_windows, repeated_passages
from pyspark.sql import functions as F

from tests.llm.rows import no_documents, odd_documents, prose


def lines_left(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in without_repeated_lines(docs).orderBy("doc_id").collect()]


def test_later_runs_of_lines_go(spark):
    run = "one line\nsecond line\nthird line\nfourth line"
    texts = [f"start\n{run}\nend", f"{run}", f"a\n{run}\nb\nsecond line\nc", f"x\n{run}\ny\n{run}\nz", "one line", None, ""]
    assert lines_left(spark, texts) == [texts[0], "", "a\nb\nsecond line\nc", "x\ny\nz", "one line", None, ""]


def test_only_earlier_runs_count_and_all_long_ones_do(spark):
    rng = np.random.default_rng(8)
    texts = ["\n".join(f"line {n}" for n in rng.integers(0, 25, rng.integers(1, 30))) for _ in range(60)]
    left = lines_left(spark, texts)
    seen: set = set()
    for text, rest in zip(texts, left):
        lines, kept = text.split("\n"), rest.split("\n") if rest else []
        must, may = set(), set()
        for size, marks in ((2, may), (3, must)):
            own = set()
            for i in range(len(lines) - size + 1):
                run = tuple(lines[i : i + size])
                if run in seen or run in own:
                    marks.update(range(i, i + size))
                own.add(run)
            seen |= own
        assert len(lines) - len(may) <= len(kept) <= len(lines) - len(must)


def test_runs_go_whatever_surrounds_their_first_lines_elsewhere(spark):
    groups = [[f"a{n}\nb{n}\nother", f"a{n}\nb{n}\nc{n}", f"a{n}\nb{n}\nc{n}", f"x\nb{n}\nc{n}\ny{n}"] for n in range(12)]
    left = [[f"a{n}\nb{n}\nother", f"c{n}", "", f"x\ny{n}"] for n in range(12)]
    assert lines_left(spark, sum(groups, [])) == sum(left, [])


def test_long_lines_go_on_their_own_and_short_ones_stay(spark):
    line = "All of this may be copied freely."
    texts = [f"a\n{line}\nb", f"c\n{line}\nd", line, "a", f"{line}\n{line}\ne", f"b\na\n{line}"]
    assert lines_left(spark, texts) == [texts[0], "c\nd", "", "a", "e", "b"]


def test_windows_are_those_of_the_definition():
    rng = np.random.default_rng(0)
    for size, values in ((LENGTH - 1, 1 << 60), (LENGTH, 1 << 60), (900, 1 << 60), (300, 4)):
        row = rng.integers(1, values, size).astype(np.uint64)
        expected = set()
        for at in range(size):
            first = at - next((i for i, v in enumerate(row[:at][::-1]) if v < row[at]), at)
            last = at + next((i for i, v in enumerate(row[at + 1 :]) if v < row[at]), size - at - 1)
            if last - first + 1 >= LENGTH:
                expected.add((first, last))
        assert {(first, last) for first, _, last in compact_windows(row)} == expected


def test_planted_passages_are_found_and_others_left_alone(spark):
    passage = prose(999, 60)
    near = passage.split()
    near[30] = "changed"
    texts = {i: prose(i, 150) for i in range(30)}
    texts |= {40 + i: f"{prose(100 + i, 80)} {passage} {prose(200 + i, 70)}" for i in range(12)}
    texts[60] = f"{prose(300, 50)} {' '.join(near + prose(999, 110).split()[60:])}"
    texts[61] = prose(999, 110)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = repeated_passages(docs).collect()
    assert {r["doc_id"] for r in rows} == {*range(41, 52), 60, 61}
    for r in rows:
        if 41 <= r["doc_id"] < 52:
            assert (r["first_doc_id"], r["start_word"], r["end_word"], r["similarity"]) == (40, 80, 139, 1.0)


def test_earlier_variants_do_not_hide_a_passage(spark):
    rows = []
    for n in range(40):
        passage = prose(5000 + n, 55)
        variant = passage.split()
        variant[18] = variant[36] = "changed"
        for i, middle in enumerate((" ".join(variant), passage, passage)):
            rows.append((3 * n + i, f"{prose(6000 + 3 * n + i, 60)} {middle} {prose(7000 + 3 * n + i, 60)}"))
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    exact = {(r["doc_id"], r["first_doc_id"]) for r in found if r["similarity"] == 1}
    assert exact == {(3 * n + 2, 3 * n + 1) for n in range(40)}


def test_texts_that_share_less_than_a_passage_are_not_compared_in_pairs(spark, monkeypatch):
    compared = []
    plain = passages._compared
    monkeypatch.setattr(passages, "_compared", lambda pairs, texts: compared.append(pairs.count()) or plain(pairs, texts))
    footer, whole = prose(900, 40), prose(901, 51)
    rows = [(i, f"{prose(1000 + i, 60)} {footer}") for i in range(150)]
    # Two later documents go on alike after the common text.
    rows += [(i, f"{prose(1000 + i, 60)} {footer} {whole[:120]} {prose(2000 + i, 30)}") for i in (150, 151)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["first_doc_id"]) for r in found} == {(151, 150)}
    assert sum(compared) < 2 * len(rows)


def test_finished_steps_leave_no_shuffle_files(spark):
    def held():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        names = re.findall(r"shuffle_(\d+)_", files.mkString(" "))
        return {int(name) for name in names}

    before = held()
    rows = [(i, f"{prose(i, 60)} {prose(500 + i % 7, 60)}") for i in range(40)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    until = time.monotonic() + 20
    while held() - before and time.monotonic() < until:
        time.sleep(0.2)
    assert not held() - before
    assert {r["doc_id"] for r in found.collect()} == set(range(7, 40))


def test_equal_texts_have_equal_fingerprints_and_edits_show(spark):
    text = prose(7, 400)
    words = text.split()
    edited = " ".join(words[:380] + words[:20])
    shuffled = " ".join(np.random.default_rng(1).permutation(words))
    rows = [(text, text), (text, edited), (text, shuffled), (text, prose(8, 400)), (None, ""), ("a b a b a b", "a b a b a b")]
    marks = spark.createDataFrame(rows, "a string, b string").select(
        likeness(order_minhash(F.col("a")), order_minhash(F.col("b"))).alias("near")
    )
    same, close, mixed, other, empty, short = [r["near"] for r in marks.collect()]
    assert same == empty == short == 1 and close > 0.7 and mixed < 0.1 and other == 0


def test_edited_texts_take_their_end_from_the_next_document(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = [(r["doc_id"], r["text"] or "") for r in spark.read.parquet(f"{folder}/documents.parquet").orderBy(F.desc("doc_id")).collect()]
    found = {r["doc_id"]: r for r in edit_fingerprints_report(spark, folder).collect()}
    for (doc, text), (_, after) in zip(texts, texts[1:] + texts[:1]):
        third = len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        assert found[doc]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()


def test_odd_rows(spark):
    docs = odd_documents(spark)
    cut = without_repeated_lines(docs)
    assert cut.columns == [*docs.columns, "removed_lines"] and cut.count() == docs.count()
    assert {(r["doc_id"], r["first_doc_id"]) for r in repeated_passages(docs).collect()} == {(6, 5)}
    assert docs.select(order_minhash(F.col("text")).alias("m")).where("m is null").count() == 0
    empty = no_documents(spark)
    assert without_repeated_lines(empty).count() == repeated_passages(empty).count() == 0
