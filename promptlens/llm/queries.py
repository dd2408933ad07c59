"""The operators applied to the tables of a data folder."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlens.llm.language import identify_languages, train_language_model
from promptlens.llm.licenses import find_licenses, notice_table
from promptlens.llm.line_duplicates import keep_bitmaps, kept_text
from promptlens.llm.mixing import mix_sources
from promptlens.llm.near_duplicates import near_duplicate_groups
from promptlens.llm.nearest_vectors import nearest_vectors
from promptlens.llm.page_text import extract_main_text
from promptlens.llm.sentence_pieces import encode_pieces
from promptlens.llm.token_alignment import link_support
from promptlens.llm.token_counts import count_tokens
from promptlens.llm.vector_duplicates import similar_vector_groups
from promptlens.llm.warc import read_archives, write_archives
from promptlens.session import new_work_dir
from promptlens.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def held_out(id_col: str = "doc_id") -> F.Column:
    """The quarter of all documents from which the language model never learns."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents of which 85% of all five-word shingles are common."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), percent=85)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.98."""
    return similar_vector_groups(read_table(spark, data_dir, "embeddings"), cosine=0.98)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(read_table(spark, data_dir, "documents"), notice_table(spark))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest of all embeddings for every fiftieth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs, train_language_model(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the 50k byte-level vocabulary."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file(BYTE_TOKENIZER).decode())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of all sources takes."""
    mix = mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"),
                      "source", "shards")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether they decode to it."""
    return encode_pieces(read_table(spark, data_dir, "documents"), tokenizer_file(PIECE_MODEL))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it is read back from WARC archives that hold equal payloads once."""
    folder = new_work_dir(spark, "warc")
    return read_archives(write_archives(read_table(spark, data_dir, "pages"), folder), folder)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that three or more documents hold, as a bitmap and the digest of what stays."""
    kept = keep_bitmaps(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(kept_text("text", "keep"), 256).alias("kept_sha256"), "keep")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of the byte-level and the SentencePiece vocabulary line up in every document."""
    found = link_support(read_table(spark, data_dir, "documents"), tokenizer_file(BYTE_TOKENIZER).decode(),
                         tokenizer_file(PIECE_MODEL), groups_as=lambda groups: sha256(groups.encode()).hexdigest() if groups else "")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
