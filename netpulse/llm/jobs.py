"""The operators applied to the tables of a data folder.

Each function takes a SparkSession and the folder and returns one row per
document or page, or per piece of one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.llm import (
    host_quality,
    language,
    language_model,
    mixing,
    multiset_hash,
    ngram_join,
    packing,
    pii,
    simhash,
    token_counts,
    warc,
    whitening,
)
from netpulse.session import run_dir
from netpulse.sources.tables import read_table

MAX_TOKENS = 4096


def _tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _page_id(record: str) -> Column:
    return F.regexp_extract(record, "[0-9-]+", 0).cast("long")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether it, and its host, are good enough to keep."""
    return host_quality.judge_documents(read_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mixture that weighs sources by their flattened size."""
    return mixing.mix_order(read_table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, equal payloads once, and report the records read back from the archives."""
    folder = f"{run_dir(spark, 'archives')}/pages"
    pages = read_table(spark, data_dir, "pages")
    warc.write_archives(pages.select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload")), folder)
    return warc.read_archives(spark, folder, with_payload=False).select(
        _page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        _page_id("refers_to").alias("refers_to"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    counted = token_counts.token_counts(read_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 2048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(docs, _tokenizer("byte_bpe_50k.json"), order=packing.FILE_ORDER)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return pii.personal_data(read_table(spark, data_dir, "documents"))


def _part(parts: int) -> Column:
    """Number of the part, out of ``parts``, that a document falls into by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three of four parts of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    references = language.sample_references(docs.where(_part(4) != 2).select("lang", "text"))
    found = language.identify_languages(docs, references)
    return found.select("doc_id", (_part(4) == 2).alias("held_out"), "lang_pred", "score")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from six of seven parts of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (_part(7) != 2).alias("train"))
    found = language_model.score_texts(docs, "train")
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return found.select("doc_id", (_part(7) == 2).alias("held_out"), *columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    text = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return found.select("doc_id", text.alias("fingerprint"), "component_id")


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's multiset fingerprint against that of an edited text and of the next document."""
    return multiset_hash.edit_comparison(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's place along the first 16 principal components, each with a variance of one."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))


def connected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document among those linked by nearly equal sets of four-word shingles."""
    found = ngram_join.connected_texts(read_table(spark, data_dir, "documents"))
    return found.withColumnRenamed("n_grams", "n_shingles")
