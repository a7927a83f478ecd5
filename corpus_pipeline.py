"""Turns the stored documents into packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir), works on all that the stage before
it kept, and returns documents again; the last one returns the places of all
token pieces in the sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm.corpus import documents
from matchform.llm.mixing import mixed_documents
from matchform.llm.near_copies import first_of_each_group
from matchform.llm.packing import packed_documents
from matchform.llm.quality import accepted_documents
from matchform.llm.repeated_lines import without_repeated_lines
from matchform.session import work_dir
from matchform.sources.tables import read_named


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date with the text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return accepted_documents(docs, read_named(spark, tables_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete lines that an earlier document has; the documents stay."""
    return _measured(without_repeated_lines(docs).select(docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every group whose fingerprints are at most two bits apart."""
    return first_of_each_group(docs)


def mix_sources_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source as often as the mix wants it: a document can go, stay or come twice."""
    return _measured(mixed_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay the tokens of all documents out in sequences of 2048."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("repeated_lines", drop_repeated_lines),
    ("near_copies", keep_one_of_near_copies),
    ("mix", mix_sources_to_weights),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written to the shared folder and read by the next."""
    folder = work_dir(spark, "corpus_pipeline")
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
