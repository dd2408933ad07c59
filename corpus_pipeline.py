"""Training corpus from raw documents, in four stages.

Each stage takes what the one before has kept, stored as Parquet, and all but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promptlens.llm.language import in_known_language, train_language_model
from promptlens.llm.mixing import mixed_documents
from promptlens.llm.near_duplicates import drop_near_duplicates
from promptlens.llm.queries import PIECE_MODEL, held_out, tokenizer_file
from promptlens.llm.sentence_pieces import encode_pieces
from promptlens.llm.store import stored
from promptlens.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language: those without text or letters, and those that
    fit two languages alike. The rest stay as they are."""
    return in_known_language(docs, train_language_model(docs.where(~held_out())))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group that shares 80% of its five-word shingles."""
    return drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until each source has its share of all words."""
    return mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text of the mix as SentencePiece ids, ready for training."""
    return encode_pieces(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", without_near_duplicates),
    ("source mixing", mixed_sources),
    ("sentencepiece encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
