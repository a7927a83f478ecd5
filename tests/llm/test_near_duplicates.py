"""Near duplicates against a comparison of all pairs of texts."""

from __future__ import annotations

import numpy as np
import pytest
from matchform.llm import near_duplicates
from matchform.llm.near_duplicates import near_duplicate_groups, registers_of, shingle_set

from tests.llm.rows import no_documents, odd_documents, prose
from tests.llm.test_near_copies import roots


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def plain_groups(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    linked = [
        (a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    return {i: (len(sets[i]), root) for i, root in roots(list(texts), linked).items()}


def edited(rng, text, edits):
    words = text.split()
    for at in rng.integers(0, len(words), edits):
        words[at] = "".join(rng.choice(list("abcdef"), 6))
    return " ".join(words)


def families(seed):
    """Random texts, each with copies that have a few or many words changed, in no order."""
    rng = np.random.default_rng(seed)
    texts = []
    for family in range(12):
        base = prose(100 * seed + family, int(rng.integers(3, 200)))
        texts += [edited(rng, base, int(rng.integers(0, 2 + len(base.split()) // 20))) for _ in range(int(rng.integers(1, 45)))]
    return {int(i): texts[n] for n, i in enumerate(rng.permutation(len(texts)))}


def groups_of(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, set_id string").repartition(4)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(docs).collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_all_pairs(spark, seed):
    texts = families(seed)
    assert groups_of(spark, texts) == plain_groups(texts)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 7)
    texts = families(3)
    assert groups_of(spark, texts) == plain_groups(texts)


def test_registers_agree_as_often_as_shingles_are_shared():
    rng = np.random.default_rng(1)
    for size in (4, 60, 3000):
        shares = []
        for _ in range(60):
            values = rng.integers(0, 1 << 62, 2 * size).astype(np.uint64)
            one, other = registers_of([values[: size + size // 2], values[size // 2 :]])
            shares.append((one == other).mean())
        assert abs(np.mean(shares) - 0.5) < 0.03


def test_registers_do_not_depend_on_the_other_texts():
    sets = [shingle_set(prose(i, n)) for i, n in enumerate([3, 70_000, 9, 400, 800, 30_000, 1, 2])]
    assert (registers_of(sets) == np.concatenate([registers_of([s]) for s in sets])).all()


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    found = {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None}
    assert found == {i: 5 if i == 6 else i for i in range(10)}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
    assert near_duplicate_groups(no_documents(spark)).count() == 0
