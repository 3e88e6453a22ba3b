"""Turns raw documents into training tokens, stage by stage.

Every stage takes documents with any further columns, whatever their names, and
all but the last return the same columns. Null and empty texts have no quality,
so the first stage drops them. Rows that repeat an id are judged one by one, and
an empty table passes through.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergrid.llm import decontamination, personal_data, quality, sentencepieces, simhash_dedup
from ordergrid.llm.queries import LEAST_QUALITY
from ordergrid.session import state_dir


def _apart(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` after ``work`` on ids and texts; other columns are set aside, so that no name can clash with those that ``work`` adds."""
    others = [f"`{c}`" for c in docs.columns if c not in ("doc_id", "text")]
    if not others:
        return work(docs).select("doc_id", "text")
    done = work(docs.select("doc_id", "text", F.struct(*others).alias("__others")))
    return done.select("doc_id", "text", "__others.*").select([f"`{c}`" for c in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of low quality."""
    return _apart(docs, lambda texts: quality.score_quality(texts).where(F.col("quality") >= LEAST_QUALITY))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return _apart(docs, lambda texts: simhash_dedup.keep_one_per_group(texts, shingle_words=3, distance=2))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold benchmark passages in at least a twentieth of their words."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _apart(docs, lambda texts: decontamination.find_passages(texts, items).where(~decontamination.is_contaminated()))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts the kind of data in the place of each piece of personal data."""
    clean = _apart(docs, lambda texts: personal_data.find_personal_data(texts, redacted=True))
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select([f"`{c}`" for c in docs.columns])


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each text, with the bytes that each piece stands for and the digest of the text that the ids decode to."""
    encoded = sentencepieces.encode_pieces(docs, sentencepieces.read_model(), decode=True)
    return encoded.select("doc_id", "lang", "source", "ids", "piece_starts", "piece_ends", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality", keep_good_texts),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_texts),
    ("personal data", redact_personal_data),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written and read again by the next."""
    state = state_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{state}/{number}")
        docs = spark.read.parquet(f"{state}/{number}")
    return docs
