"""Named queries: each runs one operator over its whole table and returns its digest."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergrid.llm import (
    decontamination, fingerprints, html_text, language_id, lexical_search, license_scan, nearest_vectors, personal_data, quality, sentencepieces,
    simhash_dedup, token_blocks,
)
from ordergrid.session import state_dir

#: Documents scored below this are rejected.
LEAST_QUALITY = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _digest(values: str | Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, from its text, markup and host."""
    return language_id.identify_languages(_table(spark, folder, "pages"), _table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of which items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("bigint").alias("n_items"),
        _digest(F.array_sort("hit_items")).alias("items_sha256"), decontamination.is_contaminated().alias("contaminated"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document and whether it is good enough to keep."""
    scored = quality.score_quality(_table(spark, folder, "documents").select("doc_id", "text"))
    return scored.select("doc_id", "quality", "label_votes", (F.col("quality") >= LEAST_QUALITY).alias("keep"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in documents."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = html_text.extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as compressed token files and reports what is read back from them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    state = state_dir(spark, "tokens")
    token_blocks.tokenize(_table(spark, folder, "documents").select("doc_id", "text"), definition, end_id=1).select("doc_id", "ids").write.parquet(f"{state}/ids")
    token_blocks.write_token_blocks(spark.read.parquet(f"{state}/ids"), f"{state}/files", vocabulary=49_408)
    back = token_blocks.read_token_blocks(spark, f"{state}/files")
    return back.select("doc_id", "start", F.size("ids").cast("bigint").alias("n_tokens"), "ids_crc32")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the fixed patterns, and all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.transform("pattern_spans", lambda span: F.substring_index(span, ":", 1))
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, _digest("pattern_spans").alias("base_sha256"), F.array_join("pii_spans", ",").alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    found = simhash_dedup.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, distance=2)
    return found.select("doc_id", fingerprints.as_hex("simhash").alias("fingerprint"), "component_id")


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document and the text that they decode to, as digests, with the bytes that the pieces cover."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = sentencepieces.encode_pieces(docs, sentencepieces.read_model(), decode=True)
    return found.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), _digest(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), F.coalesce(F.array_max("piece_ends"), F.lit(0)).cast("bigint").alias("covered_bytes"),
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_vectors.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that rank highest for the text of each benchmark item."""
    return lexical_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)
