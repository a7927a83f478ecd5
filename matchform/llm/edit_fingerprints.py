"""Document fingerprints by order MinHash, which tell how far two texts are apart in edits.

A text is a sequence of word pairs, each numbered by how often it has occurred
so far.  A hash of pair and number deals these into a fixed number of classes,
and in each class the two with the smallest hashes are chosen.  Their hashes
are joined in the order in which they stand in the text: a component of the
fingerprint changes when one of its pairs is edited, and also when the two
change places.

Everything is an array expression on one row; no text leaves its task.  All
steps are linear in the number of words but for two sorts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchform.llm.corpus import WORD_PATTERN, documents

# Classes are the upper bits of a hash, the position of the pair its lower ones.
CLASS_BITS = 6
POSITION_BITS = 24
POSITION_MASK = (1 << POSITION_BITS) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _with_position(hash_: Column, position: Column) -> Column:
    return hash_.bitwiseAND(F.lit(~POSITION_MASK)).bitwiseOR(position.cast("long").bitwiseAND(F.lit(POSITION_MASK)))


def _starts(values: Column, key: Callable[[Column], Column]) -> Column:
    """Indexes at which the key of a sorted, non-empty array changes, 0 included."""
    return F.filter(
        F.sequence(F.lit(0), F.size(values) - 1),
        lambda i: (i == 0) | (key(F.get(values, i)) != key(F.get(values, i - 1))),
    )


def _numbered(pairs: Column) -> Column:
    """Hashes of (pair, occurrence number), each with its position, from the sorted hashes of the pairs."""
    pair = lambda value: F.shiftright(value, POSITION_BITS)

    def runs(starts: Column) -> Column:
        def run(start: Column, number: Column) -> Column:
            end = F.coalesce(F.get(starts, number + 1), F.size(pairs))
            return F.transform(
                F.slice(pairs, start + 1, end - start),
                lambda value, occurrence: _with_position(F.xxhash64(pair(value), occurrence), value),
            )

        return F.flatten(F.transform(starts, run))

    return _let(_starts(pairs, pair), runs)


def _components(chosen: Column) -> Column:
    """One value per class that has pairs: the class above a 32-bit hash of its two smallest, in text order."""
    class_of = lambda value: F.shiftright(value, 64 - CLASS_BITS)
    position = lambda value: value.bitwiseAND(F.lit(POSITION_MASK))
    content = lambda value: F.shiftright(value, POSITION_BITS)

    def component(start: Column) -> Column:
        first, second = F.get(chosen, start), F.get(chosen, start + 1)
        paired = class_of(first) == class_of(second)
        joined = (
            F.when(~F.coalesce(paired, F.lit(False)), F.xxhash64(content(first)))
            .when(position(first) <= position(second), F.xxhash64(content(first), content(second)))
            .otherwise(F.xxhash64(content(second), content(first)))
        )
        number = (class_of(first) + (1 << (CLASS_BITS - 1))).cast("long")
        return F.shiftleft(number, 32).bitwiseOR(joined.bitwiseAND(F.lit(0xFFFFFFFF)))

    return F.transform(_starts(chosen, class_of), component)


def order_minhash(text: Column) -> Column:
    """The fingerprint of a whole text: up to 64 ordered values; none for a null text or one without words."""
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))

    def of_words(words: Column) -> Column:
        pairs = F.transform(words, lambda word, i: _with_position(F.xxhash64(word, F.get(words, i + 1)), i))
        numbered = _let(F.sort_array(pairs), _numbered)
        return F.when(F.size(words) > 0, _let(F.sort_array(numbered), _components))

    return F.coalesce(_let(words, of_words), F.array().cast("array<bigint>"))


def likeness(left: Column, right: Column) -> Column:
    """Share of equal components of two fingerprints, from 0 to 1; two without components are alike."""
    most = F.greatest(F.size(left), F.size(right))
    return F.when(most == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(left, right)) / most)


def as_text(fingerprint: Column) -> Column:
    """Hexadecimal digits, ten for each component."""
    return F.array_join(F.transform(fingerprint, lambda value: F.lower(F.lpad(F.hex(value), 10, "0"))), "")


def with_next(docs: DataFrame, columns: list[str], id_col: str = "doc_id", ranges: int | None = None) -> DataFrame:
    """``docs`` with ``next_<column>`` of the row with the next smaller id; the row behind the smallest is the largest.

    Ids are cut into ranges of about equal numbers of rows, four for each
    shuffle partition unless ``ranges`` says otherwise, so that no task sorts
    more than its ranges.  Only the first row of each range is fetched from
    elsewhere.  Rows with equal ids follow each other in the order of
    ``columns``.  Ids must not be null.
    """
    spark = docs.sparkSession
    ranges = ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(docs.approxQuantile(id_col, [i / ranges for i in range(1, ranges)], 0.2 / ranges)))
    borders = F.array(*[F.lit(int(cut)) for cut in cuts]).cast("array<bigint>")
    ranged = docs.withColumn("_range", F.size(F.filter(borders, lambda cut: cut < F.col(id_col))))

    # The largest id of each range follows the smallest id of the range above, and of the lowest one if there is none.
    tops = [row for row in ranged.groupBy("_range").agg(F.max(id_col)).orderBy("_range").collect()]
    above = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}
    heads = ranged.where(F.col(id_col).isin(list(above))).select(
        F.col(id_col).alias("_head"), *[F.col(c).alias(f"_head_{c}") for c in columns]
    )
    asked = spark.createDataFrame(list(above.items()) or [], "_top long, _range long")
    heads = heads.join(F.broadcast(asked), F.col("_head") == F.col("_top")).drop("_top")
    # Several rows can have the largest id of a range: the first of them is the next one.
    heads = heads.withColumn("_nth", F.row_number().over(Window.partitionBy("_range").orderBy("_head", *heads.columns[1:-1])))
    heads = heads.where("_nth = 1").drop("_head", "_nth")

    down = Window.partitionBy("_range").orderBy(F.desc(id_col), *columns)
    led = ranged.select("*", F.lead(F.struct(*columns)).over(down).alias("_next"))
    joined = led.join(heads.withColumn("_range", F.col("_range").cast("int")), "_range", "left")
    follows = [
        F.when(F.col("_next").isNull(), F.col(f"_head_{c}")).otherwise(F.col(f"_next.{c}")).alias(f"next_{c}")
        for c in columns
    ]
    return joined.select(*docs.columns, *follows)


def edit_fingerprints_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited text whose last third comes from the next document.

    ``near_edited`` and ``near_next`` are the likeness of a document's
    fingerprint to its edited text's and to the next document's.
    """
    docs = documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = docs.withColumn("mark", order_minhash(F.col("text")))
    size = F.char_length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - third), F.substring("next_text", F.lit(1), third))
    both = with_next(marked, ["text", "mark"]).select(
        "doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), "mark", "next_mark"
    )
    compared = both.withColumn("edited_mark", order_minhash(F.col("edited")))
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("mark")).alias("fingerprint"),
        as_text(F.col("edited_mark")).alias("edited_fingerprint"),
        likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"),
        likeness(F.col("mark"), F.col("next_mark")).alias("near_next"),
    )
