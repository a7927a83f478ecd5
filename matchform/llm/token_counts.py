"""Token counts of documents under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each
character; dynamic programming carries the best score up to there and the
number of pieces that reaches it.  Ties fall as in the tokenizer's own search:
of equally good ways to reach a position, the one whose last piece starts first
stays.  Spaces only begin pieces, so words are independent and each distinct
word is counted once per task.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm.corpus import documents

SPACE = "▁"
# How much worse than the worst piece a character outside the vocabulary is.
UNKNOWN_PENALTY = 10.0
RANK_OFFSET = 10.0
CACHED_WORDS = 500_000


class PieceCounter:
    """Counts the pieces of texts; ``pieces`` maps each piece of the vocabulary to its score.

    A character without a piece counts as one token for each of its UTF-8 bytes.
    """

    def __init__(self, pieces: dict[str, float]):
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("a piece has a space behind other characters")
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self.single = {piece for piece in pieces if len(piece) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.known: dict[str, int] = {}

    def count_pieces(self, text: str) -> int:
        """Pieces of the best segmentation of a text in which spaces are written as in the vocabulary."""
        scores, counts = [0.0], [0]
        matches = self.automaton.iter(text)
        end, found = next(matches, (-1, None))
        for at, character in enumerate(text):
            best, count = None, 0
            options = []
            while end == at:
                options.append(found)
                end, found = next(matches, (-1, None))
            if character not in self.single:
                options.append((1, self.unknown))
            for length, score in sorted(options, reverse=True):  # the longest first
                score += scores[at + 1 - length]
                if best is None or score > best:
                    best, count = score, counts[at + 1 - length]
                    count += 1 if length > 1 or character in self.single else len(character.encode())
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def count(self, text: str | None) -> int:
        """Tokens of a text, to which a space is put in front; 0 for a null or empty one."""
        if not text:
            return 0
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        known, total = self.known, 0
        for number, line in enumerate(text.split("\n")):
            words = line.replace(SPACE, " ").split(" ")
            # Each word begins with its space, but for the first of a later line.
            words[1 if number else 0 :] = [f" {word}" for word in words[1 if number else 0 :]]
            if number:
                words.append("\n")
            if " " in words:  # spaces in a row may share a piece
                words = self._joined(words)
            for word in words:
                tokens = known.get(word)
                if tokens is None:
                    tokens = known[word] = self.count_pieces(word.replace(" ", SPACE))
                total += tokens
        return total

    @staticmethod
    def _joined(words: list[str]) -> list[str]:
        result, spaces = [], ""
        for word in words:
            if word == " ":
                spaces += word
            else:
                if spaces and not word.startswith(" "):
                    result.append(spaces)
                    spaces = ""
                result.append(spaces + word)
                spaces = ""
        return result + [spaces] * bool(spaces)


@lru_cache(maxsize=1)
def counter(model_file: str) -> PieceCounter:
    """A counter for the pieces of a sentencepiece model whose stored scores are merge ranks, below 0.

    The probability of a piece is taken to fall with its rank by the
    Zipf-Mandelbrot law, which makes the ranks a unigram vocabulary.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    skipped = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    ranks = {model.id_to_piece(i): -model.get_score(i) for i in ids if not any(kind(i) for kind in skipped)}
    total = sum(1 / (rank + RANK_OFFSET) for rank in ranks.values())
    return PieceCounter({piece: -math.log((rank + RANK_OFFSET) * total) for piece, rank in ranks.items()})


def token_count(text: Column, model_file: str) -> Column:
    """Number of tokens of each whole text; ``model_file`` is read on the executors."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = counter(model_file)
        for texts in batches:
            yield pd.Series([pieces.count(text) for text in texts], dtype="int64")

    return count(text)


def token_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens under the vocabulary of ``TOKENIZER_DIR``'s sentencepiece model."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return documents(spark, tables_dir).select("doc_id", token_count(F.col("text"), model_file).alias("tokens"))
