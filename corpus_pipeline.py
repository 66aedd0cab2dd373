"""From raw documents to tokens for training, in five stages.

Each stage works on all documents that the one before it kept and is written to
Parquet, so a lost executor costs at most one stage.  All but the last return the
columns of the documents table.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from keyflux.llm.byte_pairs import encode_texts, tokenizer_file
from keyflux.llm.exact_copies import drop_copies
from keyflux.llm.mixing import LANGUAGE_SHARES, by_language, mix_documents
from keyflux.llm.near_copies import drop_near_copies
from keyflux.llm.quality import keep_good
from keyflux.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier trained on the labels table does not reject."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of close fingerprints."""
    return drop_near_copies(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of scarce languages repeated until each language has its share of tokens."""
    return mix_documents(docs, by_language(docs), LANGUAGE_SHARES)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the byte offsets that decoding uses."""
    return encode_texts(docs, tokenizer_file())


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_documents),
    ("near copies", without_near_copies),
    ("language mix", mixed_documents),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result stays in the shared checkpoint folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="keyflux-")
    folder = f"{folder.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
