"""Packing: every token lies in one place, ids are the tokenizer's own, and little room is wasted."""

from __future__ import annotations

import os
import sys
import tracemalloc
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from matchform.llm.packing import CACHED_CHARACTERS, WordEncoder, cut_texts, packed_documents, packing_patterns
from tokenizers import Tokenizer

from tests.llm.rows import no_documents, odd_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PLAIN, WORDS = Tokenizer.from_file(FILE), WordEncoder(FILE)


def test_word_by_word_equals_whole_texts(sf001):
    import duckdb

    texts = [r[0] for r in duckdb.execute(f"SELECT text FROM '{sf001}/documents.parquet' LIMIT 200").fetchall()]
    texts += ["", " ", "It's  Σίσυφος İstanbul é ǅ x y\tz\r\n<|endoftext|> a<|endoftext|>.b 12.5% x́.", "J̌. ''s ... !a!", "The end.<|endoftext|> END<|endoftext|>, a<|b|>"]
    texts += ["\u0958. \ufb2a, x\u0958.", "\x0b a.\x0bb,\u00a0c. \x00"]  # the first two letters normalize to a letter and a mark
    plain = Tokenizer.from_file(FILE)
    expected = [plain.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in WordEncoder(FILE).encode(texts)] == expected


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(list("aIZ9İıßΣςé.,!'-_ \n") + ["\u0307", "\u0301", "ﬁ", "Ǆ", "中", "…"]), max_size=14).map("".join))
def test_any_characters_give_the_ids_of_the_tokenizer(text):
    expected = PLAIN.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(WORDS.encode([text])[0], "<u4").tolist() == expected


def test_words_of_letters_are_not_handled_one_by_one():
    words = ["".join(letters) for letters in product("abcdefghijklmnopqrst", repeat=3)]
    text = " ".join([*words, *(word.title() + "," for word in words)])
    steps = Counter()
    sys.setprofile(lambda frame, event, argument: steps.update([event]))
    try:
        ids = WORDS.encode([text])[0]
    finally:
        sys.setprofile(None)
    assert np.frombuffer(ids, "<u4").tolist() == PLAIN.encode(text, add_special_tokens=False).ids
    assert steps.total() < len(words) / 4


def test_a_batch_of_long_texts_is_never_split_as_a_whole():
    texts = [f"{number} " + "some words " * 2500 for number in range(100)]
    batch = pa.RecordBatch.from_pydict({"_id": list(range(100)), "_text": texts})
    list(cut_texts(iter([batch.slice(0, 1)]), FILE, 2048))  # loads the tokenizer
    tracemalloc.start()
    tokens = {}
    for part in cut_texts(iter([batch]), FILE, 2048):
        for row in part.to_pylist():
            tokens[row["_id"]] = tokens.get(row["_id"], 0) + row["length"]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert tokens == {number: len(PLAIN.encode(text).ids) + 1 for number, text in enumerate(texts)}
    assert peak < 15e6  # the words of all texts take 30 MB


def test_known_words_are_bounded_by_their_length():
    encoder = WordEncoder(FILE)
    for number in range(5):
        encoder.encode([str(number) + "ab" * (CACHED_CHARACTERS // 4)])
    assert sum(map(len, encoder.words)) < 2 * CACHED_CHARACTERS


def test_patterns_hold_all_pieces_in_few_bins():
    rng = np.random.default_rng(2)
    for pieces in (0, 1, 30, 5000):
        counts = np.bincount(rng.integers(0, 64, pieces), minlength=64)
        plan = packing_patterns(counts)
        assert (sum((times * pattern for times, pattern in plan), np.zeros(64, int)) == counts).all()
        assert all(pattern @ np.arange(1, 65) <= 64 for _, pattern in plan)
        if pieces == 5000:
            assert sum(times for times, _ in plan) <= 1.01 * (counts @ np.arange(1, 65)) / 64 + 1


def test_odd_rows_lie_gapless_in_sequences(spark):
    docs = odd_documents(spark)
    packed = packed_documents(docs, FILE).toPandas()
    plain = Tokenizer.from_file(FILE)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.where("doc_id is not null").collect()}
    for row in packed.dropna(subset=["doc_id"]).itertuples():
        ids = plain.encode(texts[row.doc_id], add_special_tokens=False).ids + [1]
        part = np.array(ids[row.start : row.start + row.length], "<u4").tobytes()
        assert (row.doc_tokens, row.ids_crc32) == (len(ids), zlib.crc32(part))
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 2048
    assert packed_documents(no_documents(spark), FILE).count() == 0
