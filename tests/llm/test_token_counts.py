"""Token counts against a unigram tokenizer with the same vocabulary."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from matchform.llm.token_counts import PieceCounter, token_count
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tests.llm.rows import odd_documents

# Many equal sums, so that ties decide.
PIECES = {"▁": -2.0, "a": -2.0, "b": -2.0, "c": -3.0, "▁a": -3.0, "ab": -4.0, "bc": -4.0, "abc": -6.0, "▁ab": -5.0, "ca": -5.0, "▁▁": -4.0}


@settings(max_examples=300, deadline=None)
@given(st.text("abc ", max_size=24))
def test_counts_equal_the_tokenizers(text):
    plain = Tokenizer(models.Unigram([("<unk>", 0.0), *PIECES.items()], 0, False))
    expected = len(plain.encode("▁" + text.replace(" ", "▁")).tokens) if text else 0
    assert PieceCounter(PIECES).count(text) == expected


def test_unknown_characters_count_by_bytes():
    assert PieceCounter(PIECES).count("aé\na") == 1 + 2 + 1 + 1


def test_odd_rows(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = odd_documents(spark).select("text", token_count(F.col("text"), file).alias("n")).collect()
    assert all((r["n"] == 0) == (not r["text"]) for r in rows)
