"""Near copies against a comparison of all pairs, and components against a plain search."""

from __future__ import annotations

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from matchform.llm.components import connected_components
from matchform.llm.near_copies import first_of_each_group, near_copy_groups, near_links, simhash

from tests.llm.rows import no_documents, odd_documents, prose


def plain_simhash(text, shingle=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def roots(values, linked):
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from(["a", "B", "the", "é", "x1"]), max_size=12).map(" ".join))
def test_fingerprint_equals_its_definition(text):
    assert simhash(text, 3) % (1 << 64) == plain_simhash(text)


def test_long_texts_are_counted_in_blocks():
    text = prose(4, 40_000)
    assert simhash(text, 3) % (1 << 64) == plain_simhash(text)


def test_links_reach_what_all_pairs_reach(spark):
    rng = np.random.default_rng(3)
    values = {0, (1 << 63) - 1, -(1 << 63)}
    for centre in rng.integers(-(1 << 62), 1 << 62, 12).tolist():
        for _ in range(12):  # a walk of small steps: long chains of near values
            centre ^= 1 << int(rng.integers(0, 62))
            centre ^= 1 << int(rng.integers(0, 62)) if rng.random() < 0.7 else 7 << 20
            values.add(centre)
    values = sorted(values)
    near = [(a, b) for a in values for b in values if bin((a ^ b) % (1 << 64)).count("1") <= 2]
    links = near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == roots(values, near)


def test_components_of_chains_and_stars(spark):
    linked = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 200), (301, 300), (300, 301)]
    nodes = {n for link in linked for n in link}
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(linked, "a long, b long")).collect()}
    assert {n: found.get(n, n) for n in nodes} == roots(nodes, linked)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    groups = near_copy_groups(docs).collect()
    assert len(groups) == docs.count()
    component = {r["doc_id"]: r["component_id"] for r in groups if r["doc_id"] is not None}
    assert component[0] == component[1] == component[2] == component[9] == 0  # no words: fingerprint 0
    assert component[5] == component[6] == 5
    kept = first_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == [0, 3, 4, 5, 7, 8] and ids.count(None) == 2
    assert near_copy_groups(no_documents(spark)).count() == first_of_each_group(no_documents(spark)).count() == 0
