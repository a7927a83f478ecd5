"""Small made-up document tables for the corpus tests."""

from __future__ import annotations

import numpy as np

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, rank int, class int"


def prose(seed: int, words: int, lines: int = 1) -> str:
    """Random words of random letters, the same for the same seed."""
    rng = np.random.default_rng(seed)
    made = ["".join(rng.choice(list("abcdefghijklmnoprstuvw"), rng.integers(2, 9))) for _ in range(words)]
    return "\n".join(" ".join(part) for part in np.array_split(made, lines))


def odd_documents(spark):
    """Nulls in every column, empty, blank and very long texts, repeated rows, and columns with clashing names."""
    texts = [None, "", "  \n\t ", "one", "Two words.", prose(1, 60, 6), prose(1, 60, 6), prose(2, 30_000, 40), "ß Ünï", "\n\n\n\n"]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i != 4 else None, len(t or ""), "x", 1, 2) for i, t in enumerate(texts)]
    rows += [rows[5], (None, prose(3, 20), "en", "s1", 5, None, None, None), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
