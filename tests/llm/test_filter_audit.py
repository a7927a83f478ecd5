"""The filter audit against running the filters one after the other."""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np
from matchform.llm.filter_audit import filter_audit, repeated_slots, with_possible_repeats

from tests.llm.rows import no_documents, odd_documents, prose

LABELS = "doc_id long, quality int, toxic int"


def fails(text, smaller_ids_texts):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": text in smaller_ids_texts,
    }


def plain_audit(docs, labels):
    """One filter after the other in all orders, as (part, order, step) -> the other columns."""
    last = float("inf")
    rows = []
    for d in docs:
        own = last if d["doc_id"] is None else d["doc_id"]
        smaller = {o["text"] or "" for o in docs if (last if o["doc_id"] is None else o["doc_id"]) < own}
        rows.append((d["source"] or "", fails(d["text"] or "", smaller), *labels.get(d["doc_id"], (0, 0))))
    result = {}
    for part in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [r for r in left if r[1][name]]
                left = [r for r in left if not r[1][name]]
                total[name] += len(gone)
                result[part, order, step] = [
                    len(left), len(gone), sum(r[1][name] for r in own) - len(gone),
                    sum(r[1][name] and sum(r[1].values()) == 1 for r in own),
                    sum(r[2] for r in gone), sum(r[3] for r in gone),
                ]
        for (p, order, step), values in result.items():
            if p == part:
                values.append(total[order[step - 1]])
    return {key: tuple(values) for key, values in result.items()}


def audited(docs, labels):
    rows = filter_audit(docs, labels).collect()
    assert len(rows) == len({tuple(r[:3]) for r in rows})
    return {tuple(r[:3]): tuple(r[3:]) for r in rows}


def test_equals_running_the_filters_in_every_order(spark):
    rng = np.random.default_rng(8)
    texts = [prose(i, int(rng.integers(1, 90))) for i in range(40)]
    texts += [t.upper()[:30] + t for t in texts[:9]] + [t + " $5" for t in texts[5:14]] + [" ".join(t.split()[:7] * 9) for t in texts[:9]]
    rows = [(i, texts[j], "en", f"s{j % 3}", 0, "", 0, 0) for i, j in enumerate(rng.integers(0, len(texts), 150).tolist())]
    docs = spark.createDataFrame(rows, no_documents(spark).schema)
    labels = {i: (int(i % 2), int(i % 5 == 0)) for i in range(0, 150, 3)}
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()], LABELS)
    assert audited(docs, table) == plain_audit(docs.collect(), labels)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(3, 1, None), (3, 0, 1), (None, 1, 1), (5, None, None)], LABELS)
    assert audited(docs, labels) == plain_audit(docs.collect(), {3: (1, 1)})
    assert audited(no_documents(spark), labels) == {}


def test_sketch_clears_only_unique_texts(spark):
    texts = [str(i) for i in range(3000)] + [str(i) for i in range(0, 3000, 10)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r["text"]: r["maybe_repeated"] for r in with_possible_repeats(docs).collect()}
    assert all(found[str(i)] for i in range(0, 3000, 10))
    assert sum(found.values()) < 330
    # Even a sketch far too small misses no repeat.
    full = repeated_slots(docs.selectExpr("xxhash64(text) AS hash"), 3)
    assert full[0] == 255
