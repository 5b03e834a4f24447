"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, written as Parquet in the checkpoint folder,
so that a lost executor or a failed stage never sends the job back to the start.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from logsift.llm import credentials, language, packing, quality, simhash
from logsift.sources.storage import run_folder
from logsift.sources.tables import load_table

#: Tokens in a training sequence, and the id that ends a document.
CAPACITY, END_ID = 1024, 2


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, and those far from every language that ``lang`` names."""
    return language.drop_unknown_languages(docs, language.fit_languages(docs))


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality.drop_poor_texts(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return credentials.mask_credentials(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn documents into training sequences: every piece with its token ids and its place.

    The ``ids`` of a sequence's pieces, joined in the order of ``offset``, are the sequence.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_whole_pieces(packing.token_pieces(docs, tokenizer, END_ID, CAPACITY), CAPACITY)


STAGES = [
    ("language identification", keep_known_languages),
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces with their token ids."""
    docs, root = load_table(spark, folder, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
