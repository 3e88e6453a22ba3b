"""Language of web pages: text, declared language and host each give evidence, joined by Bayes' rule."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergrid.llm.columns import add_columns
from ordergrid.session import ensure_checkpoint_dir

BUCKETS = 8192
#: Two or three letters, so there are fewer than 19,000 different codes.
ROOT = re.compile(rb"<html\b[^>]*+", re.I)
DECLARED = re.compile(rb"\blang\s*=\s*[\"']?([A-Za-z]{2,3})", re.I)
#: What is no text; anything left open runs to the end of the page.
MARKUP = re.compile(rb"(?is)<(script|style)\b.*?(?:</\1\s*+>|\Z)|<!--.*?(?:-->|\Z)|<[^>]*+(?:>|\Z)|&#?\w++;")
#: Neighbouring trigrams overlap, so each counts for this share of an independent one.
TRIGRAM_WEIGHT = 1 / 3


def trigram_counts(text: bytes) -> np.ndarray:
    """Counts of hashed byte trigrams of the lower-cased text."""
    b = np.frombuffer(b" " + text.lower() + b" ", np.uint8).astype(np.int64)
    return np.bincount((b[:-2] * 961 + b[1:-1] * 31 + b[2:] * 7919) % BUCKETS, minlength=BUCKETS)


def language_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in order, and log probabilities of trigrams by language, counted over all labelled texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                counts = trigram_counts(text.as_py().encode())
                totals[lang] = totals[lang] + counts if lang in totals else counts
        for lang, counts in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * BUCKETS), pa.array(np.arange(BUCKETS)), pa.array(counts)], ["lang", "bucket", "n"])

    labelled = docs.select("lang", "text").where("lang is not null and text is not null")
    rows = labelled.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect()
    languages = sorted({r.lang for r in rows})
    counts = np.full((len(languages), BUCKETS), 0.5)
    place = {lang: i for i, lang in enumerate(languages)}
    for r in rows:
        counts[place[r.lang], r.bucket] += r.n
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def identify_languages(pages: DataFrame, docs: DataFrame, strength: float = 10.0) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``declared``, ``language`` and its ``probability`` for every page.

    Trigram likelihoods come from the labelled ``docs``. How far a declared
    language can be trusted is counted over all pages. A host's prior is drawn
    towards that of its address suffix and this towards the prior of all pages,
    each with ``strength`` pages' weight; a page's own text doesn't count in its
    host's prior. Missing html, address or declaration gives no evidence.
    Without labelled documents the language is null; of equally likely ones, the first
    by name is taken. Repeated pages are pages of their own, and no pages give no rows.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    languages, model = language_model(docs)
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def score(found: list[bytes]) -> list:
        declared = [m[1].decode().lower() if (m := next(filter(None, (DECLARED.search(r[0]) for r in ROOT.finditer(p))), None)) else None for p in found]
        texts = [b" ".join(MARKUP.sub(b" ", p).split()) for p in found]
        return [declared, [(shared.value @ trigram_counts(t) * TRIGRAM_WEIGHT).tolist() if t else [0.0] * len(shared.value) for t in texts]]

    n = len(languages)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))
    scored = add_columns(pages.select("page_id", "url", "html"), "html", {"declared": "string", "scores": "array<double>"}, score).drop("html")
    scored = scored.withColumns({"host": host, "guess": F.when(F.array_max("scores") < 0, F.array_position("scores", F.array_max("scores")).cast("int"))}).checkpoint()
    if not languages:
        return scored.select("page_id", "url", "host", "declared", F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"))

    counts = F.array(*[F.count_if(F.col("guess") == i + 1) for i in range(n)])
    added = F.array(*[F.sum(F.col("counts")[i]) for i in range(n)])
    total = lambda c: F.aggregate(c, F.lit(0).cast("double"), lambda a, x: a + x)
    smooth = lambda c, prior: F.zip_with(c, prior, lambda x, p: (x + strength * p) / (total(c) + strength))
    by_host = scored.groupBy("host").agg(counts.alias("counts")).withColumn("suffix", F.substring_index("host", ".", -1))
    by_suffix = by_host.groupBy("suffix").agg(added.alias("counts"))
    whole = [x or 0 for x in by_suffix.agg(added).first()[0]]
    overall = F.array(*[F.lit((x + 1) / (sum(whole) + n)) for x in whole])
    priors = by_host.join(by_suffix.select("suffix", smooth(F.col("counts"), overall).alias("suffix_prior")), "suffix").select("host", "counts", "suffix_prior")
    priors = priors.checkpoint()  # read back, so that the join below can split the pages of a very large host
    trust = scored.where("declared is not null").groupBy("declared").agg(counts.alias("declared_counts"))
    likely = F.transform("declared_counts", lambda x, i: F.log((x + 0.5) / (F.get(F.array(*[F.lit(float(x)) for x in whole]), i) + 1.0)))

    own = lambda i: F.when(F.col("guess") == i + 1, 1.0).otherwise(0.0)
    others = F.transform("counts", lambda x, i: x - own(i))
    joined = scored.join(priors, "host", "left").join(F.broadcast(trust.select("declared", likely.alias("declared_log"))), "declared", "left")
    joined = joined.withColumn("prior", smooth(others, F.col("suffix_prior")))
    logs = F.transform("scores", lambda s, i: s + F.log(F.get("prior", i)) + F.coalesce(F.get("declared_log", i), F.lit(0.0)))
    result = joined.withColumn("logs", logs).withColumn("top", F.array_max("logs"))
    language = F.get(F.array(*[F.lit(x) for x in languages]), (F.array_position("logs", F.col("top")) - 1).cast("int"))
    probability = 1 / F.aggregate("logs", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))
    return result.select("page_id", "url", "host", "declared", language.alias("language"), probability.alias("probability"))
