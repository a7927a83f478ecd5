"""Packing tokenized documents into training sequences of one length, by cutting-stock column generation.

A document longer than a sequence fills whole sequences; what remains of each
document is a piece to pack.  The lengths of the pieces form a histogram with
a bounded number of classes.  A linear program over packing patterns (how many
pieces of each class share a sequence) finds the fewest sequences for that
histogram: its columns are generated on demand, a knapsack dynamic program
pricing them.  Whole repeats of the patterns are kept, the rest is filled
greedily, and the pieces of each class, ranked by document id, take the places
that the patterns have for their class.

The program sees only the histogram, so it costs the same for any number of
documents.  Ranking and laying out run as distributed windows over narrow rows.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchform.llm.corpus import documents, settled

SEQUENCE_TOKENS = 2048
END_ID = 1
# Pieces are sorted into length classes of this many tokens; a sequence wastes half of it per piece on average.
CLASS_TOKENS = 8
# The program stops when this near to its optimum.
GAP = 5e-4
# Ranges into which the pieces of one class are dealt for ranking.
RANK_BUCKETS = 512
# A task keeps the token ids of words with this many characters in all, and splits about this many bytes of texts at once.
CACHED_CHARACTERS = 2_000_000
TEXT_BYTES = 2_000_000
# Punctuation between a letter or digit and white space, which is tokenized on its own.  Left out are characters of special
# tokens and contractions (<|endoftext|>, 's), and letters that can end in a mark once they are normalized and small.
LAST_PUNCTUATION = r"([A-Z0-9\p{Ll}])([!#$%&*+,\-./:;=?@\\^_`~]+)(\s|$)"


class LetterEncoder:
    """Token ids of words that are lower-case letters only, for a whole column of words in one call.

    Such words need neither normalization nor splitting, only the merges of
    the byte-pair vocabulary, which tiktoken runs several times faster.  There
    the end of a word, which is part of its last token, is a zero byte.
    """

    def __init__(self, vocabulary: dict[str, int]):
        import tiktoken

        # Tokens are written in printable characters: bytes that have none take the characters from 256 on, in order.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [byte for byte in range(256) if byte not in printable]
        byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
        ranks, self.closing = {}, np.zeros(len(vocabulary), bool)
        for token, number in vocabulary.items():
            if not token.startswith("<|"):
                self.closing[number] = token.endswith("</w>")
                letters = bytes(byte_of[character] for character in token.removesuffix("</w>"))
                ranks[letters + b"\0" * bool(self.closing[number])] = number
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: pa.StringArray) -> pa.ListArray:
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "\0")[0].as_py()
        ids = self.merges.encode_to_numpy(joined + "\0")
        ends = np.flatnonzero(self.closing[ids]) + 1
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids, pa.uint32()))


class WordEncoder:
    """Token ids of texts, word by word: the tokenizer drops white space, so words are independent of each other.

    Texts are split and put together again as Arrow columns.  Each different
    word of a call is encoded once, and only those that are not letters
    throughout are handled one at a time.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.letters = LetterEncoder(self.tokenizer.get_vocab())
        self.words: dict[str, bytes] = {}
        self.characters = 0

    def _other(self, words: list[str]) -> pa.ListArray:
        """Token ids of words of any characters, from the table of known words or the tokenizer."""
        if self.characters > CACHED_CHARACTERS:
            self.words.clear()
            self.characters = 0
        new = [word for word in words if word not in self.words]
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.words.update((word, array("I", e.ids).tobytes()) for word, e in zip(new, encoded))
        self.characters += sum(map(len, new))
        found = [self.words[word] for word in words]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<u4")))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed little-endian 32-bit ids of each text."""
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(pa.array(texts, pa.string()), LAST_PUNCTUATION, r"\1 \2\3"))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary

        # Small letters are what the merges take.  The dotted capital I is the one letter that turns into more than a letter.
        plain = pc.utf8_is_alpha(words)
        accented = pc.and_not(plain, pc.string_is_ascii(words))
        normal = [is_normalized("NFC", word) and "İ" not in word for word in words.filter(accented).to_pylist()]
        plain = pc.replace_with_mask(plain, accented, pa.array(normal, pa.bool_()))
        letters = self.letters.encode(pc.utf8_lower(words.filter(plain)))
        known = pa.concat_arrays([letters, self._other(words.filter(pc.invert(plain)).to_pylist())])

        is_plain = plain.to_numpy(zero_copy_only=False)
        place = np.where(is_plain, np.cumsum(is_plain) - 1, len(letters) + np.cumsum(~is_plain) - 1)
        tokens = known.take(pa.array(place[coded.indices.to_numpy()]))
        ends = (4 * tokens.offsets.to_numpy().astype(np.int64)[split.offsets.to_numpy()]).tolist()
        packed = tokens.flatten().to_numpy().tobytes()
        return [packed[start:end] for start, end in pairwise(ends)]


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    # Spark runs a task on every core already; more threads would only hold more memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(tokenizer_file)


def cut_texts(batches: Iterator[pa.RecordBatch], tokenizer_file: str, capacity: int) -> Iterator[pa.RecordBatch]:
    """Pieces of the token ids of ``_text`` for batches of ``_id`` and ``_text``.

    A batch is taken up in parts of about ``TEXT_BYTES``, since split texts need many times the memory of whole ones.
    """
    encoder, end = _encoder(tokenizer_file), np.array([END_ID], "<u4").tobytes()
    for batch in batches:
        keys, texts = batch.column("_id"), batch.column("_text")
        part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // TEXT_BYTES
        firsts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
        for first, after in zip(firsts, [*firsts[1:], len(batch)]):
            rows = []
            some = texts.slice(first, after - first).to_pylist()
            for row, ids in enumerate(encoder.encode([text or "" for text in some]), first):
                ids += end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at : at + 4 * capacity]
                    rows.append((row, at // 4, len(piece) // 4, len(ids) // 4, piece))
            at_row, *columns = zip(*rows)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(at_row)), *map(pa.array, columns, kinds)], ["_id", "start", "length", "doc_tokens", "ids"]
            )


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's token ids with an end id behind them, cut into pieces of at most ``capacity``.

    Returns ``id_col``, ``start`` (the document's ids before the piece),
    ``length``, ``doc_tokens`` and ``ids`` (packed little-endian 32-bit).  A
    null or empty text is one piece holding the end id.  ``tokenizer_file``
    is read on the executors.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return cut_texts(batches, tokenizer_file, capacity)

    kind = docs.schema[id_col].dataType.simpleString()
    inputs = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    pieces = inputs.mapInArrow(cut, f"_id {kind}, start long, length long, doc_tokens long, ids binary")
    return pieces.withColumnRenamed("_id", id_col)


def _best_pattern(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable multiset of classes whose sizes (1, 2, ...) fit into len(prices), by dynamic programming."""
    room = len(prices)
    value, last = np.zeros(room + 1), np.zeros(room + 1, int)
    for used in range(1, room + 1):
        options = value[used - 1 :: -1][:used] + prices[:used]
        last[used] = options.argmax()
        value[used] = options[last[used]]
    pattern, left = np.zeros(room, int), room
    while left > 0:
        pattern[last[left]] += 1
        left -= last[left] + 1
    return value[room], pattern


def packing_patterns(counts: np.ndarray, gap: float = GAP) -> list[tuple[int, np.ndarray]]:
    """How to pack ``counts[i]`` pieces of size i + 1 into bins of size len(counts): (repeats, pieces by class) pairs.

    All repeats together hold exactly ``counts``.
    """
    room, used = len(counts), np.flatnonzero(counts)
    if not len(used):
        return []
    # Slightly uneven demands: with ties the simplex steps could go round in circles.
    demand = counts[used] + np.random.default_rng(0).uniform(0, 0.01, len(used))
    # Start with bins of a single class; the inverse of the basis is kept up to date column by column.
    columns = np.diag(room // (used + 1)).astype(float)
    inverse = np.diag(1 / np.diag(columns))
    repeats = inverse @ demand
    for _ in range(40 * len(used)):
        prices = np.zeros(room)
        prices[used] = inverse.sum(axis=0)
        value, pattern = _best_pattern(np.maximum(prices, 0))
        if value <= 1 + gap:
            break
        pattern[prices <= 0] = 0  # these only filled up the room
        entering = inverse @ pattern[used]
        ratios = np.where(entering > 1e-9, repeats / np.maximum(entering, 1e-9), np.inf)
        leaving = int(ratios.argmin())
        step = ratios[leaving]
        repeats = np.maximum(repeats - step * entering, 0)
        repeats[leaving] = step
        columns[:, leaving] = pattern[used]
        row = inverse[leaving] / entering[leaving]
        inverse -= np.outer(entering, row)
        inverse[leaving] = row

    left, plan = counts.astype(int).copy(), []
    for times, column in sorted(zip(repeats, columns.T), key=lambda p: -p[0]):
        pattern = np.zeros(room, int)
        pattern[used] = np.rint(column).astype(int)
        held = pattern > 0
        times = min(int(times + 1e-6), int((left[held] // pattern[held]).min()))
        if times:
            plan.append((times, pattern))
            left -= times * pattern
    while left.any():  # what the whole repeats left over: largest pieces first
        pattern, free = np.zeros(room, int), room
        for k in np.flatnonzero(left)[::-1]:
            pattern[k] = min(left[k], free // (k + 1))
            free -= pattern[k] * (k + 1)
        held = pattern > 0
        times = int((left[held] // pattern[held]).min())
        plan.append((times, pattern))
        left -= times * pattern
    return plan


def _ranked(pieces: DataFrame, id_col: str) -> DataFrame:
    """``pieces`` with their ``rank`` from 0 within each class, in which no task orders a whole class."""
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64(id_col), F.lit(RANK_BUCKETS)))
    before = Window.partitionBy("class").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("class", "bucket").agg(F.count(F.lit(1)).alias("rows"))
    starts = starts.select("class", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("class", "bucket").orderBy(id_col, "start", "doc_tokens")
    numbered = dealt.withColumn("number", F.row_number().over(inside) - 1)
    ranked = numbered.join(starts, ["class", "bucket"])
    return ranked.withColumn("rank", F.col("first") + F.col("number")).drop("first", "number", "bucket")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id") -> DataFrame:
    """``pieces`` (``id_col``, ``start``, ``length``, ``doc_tokens`` and any more) with a ``sequence_id`` and ``offset``.

    Pieces of a sequence lie one behind the other from offset 0 and hold at
    most ``capacity`` tokens.  ``capacity`` must be a multiple of 8.
    """
    pieces = settled(pieces.withColumn("class", F.ceil(F.col("length") / CLASS_TOKENS).cast("int")))
    counts = np.zeros(capacity // CLASS_TOKENS, np.int64)
    for row in pieces.groupBy("class").count().collect():
        counts[row["class"] - 1] = row["count"]

    # A row for each pattern and class in it: ranks from `low` on take `each` places in every repeat.
    places, sequences, ranks = [], 0, np.zeros(len(counts), np.int64)
    for times, pattern in packing_patterns(counts):
        for k in np.flatnonzero(pattern):
            low = int(ranks[k])
            ranks[k] += times * pattern[k]
            places.append((int(k) + 1, low, int(ranks[k]), int(pattern[k]), sequences))
        sequences += times
    schema = "_class int, low long, high long, each long, first_sequence long"
    table = pieces.sparkSession.createDataFrame(places, schema)

    # At most one row per class and pattern, whatever the number of pieces: small enough for every task.
    at = (F.col("class") == F.col("_class")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    placed = (
        _ranked(pieces, id_col)
        .join(F.broadcast(table), at)
        .withColumn("sequence_id", F.col("first_sequence") + F.floor((F.col("rank") - F.col("low")) / F.col("each")))
    )
    before = (
        Window.partitionBy("sequence_id")
        .orderBy(F.desc("class"), "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset")
    return placed.select(*[c for c in pieces.columns if c != "class"], "sequence_id", offset)


def packed_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each piece of ``docs`` lies in the packed sequences, with the CRC-32 of its packed token ids."""
    pieces = token_pieces(docs, tokenizer_file, id_col=id_col, text_col=text_col)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), id_col=id_col)


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens of the tokenizer in ``TOKENIZER_DIR``."""
    return packed_documents(documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
