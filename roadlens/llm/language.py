"""Language of web pages by fusing evidence from the text, the markup, the address and the host.

A character n-gram model gives the likelihood of a page's text in every language. From these,
grouped aggregation over all pages learns how each language shows in declared markup languages and
in address suffixes, and how languages are spread over hosts. A host's prior is smoothed towards
its domain's, and that towards the prior of all pages. Bayes' rule combines the four.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.samples import sample_texts
from roadlens.operators.joins import broadcast_if_small
from roadlens.operators.materialize import materialize

BUCKETS = 1 << 16
HIDDEN_PARTS = re.compile(r"<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^>]*>?", re.DOTALL | re.IGNORECASE)
#: Neighbouring n-grams overlap, so their joint likelihood counts as that of fewer, independent ones.
INDEPENDENT = 0.2
SMOOTHING = 10.0


def gram_buckets(text: str) -> np.ndarray:
    """Hash buckets of the byte trigrams of a text in lower case."""
    data = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    return ((data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * np.uint32(2654435761) >> np.uint32(16)).astype(np.int64)


def train_text_model(texts: list[str], languages: list[str]) -> tuple[list[str], np.ndarray]:
    """Languages in order, and the log probability of every bucket (bucket, language)."""
    names = sorted(set(languages))
    counts = np.full((BUCKETS, len(names)), 0.1)
    for text, language in zip(texts, languages):
        counts[:, names.index(language)] += np.bincount(gram_buckets(text), minlength=BUCKETS)
    return names, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def fit_text_model(df: DataFrame, key: str, text: str, language: str, sample: int = 300) -> tuple[list[str], np.ndarray]:
    """Train on at most ``sample`` texts of each language, chosen by a hash of ``key``."""
    rows = sample_texts(df, key, text, language, sample)
    return train_text_model([r[0] for r in rows], [r[1] for r in rows])


def _text_evidence(batches: Iterator[pa.RecordBatch], model: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        evidence = []
        for html in batch.column("html").to_pylist():
            grams = gram_buckets(unescape(HIDDEN_PARTS.sub(" ", html or "")))
            evidence.append((model[grams].sum(axis=0) * INDEPENDENT).astype(float).tolist())
        yield pa.RecordBatch.from_arrays(
            [*batch.drop_columns(["html"]).columns, pa.array(evidence, pa.list_(pa.float64()))],
            names=[*[n for n in batch.schema.names if n != "html"], "evidence"],
        )


def _posterior(logs: Column) -> Column:
    """Probabilities from unnormalised logarithms."""
    scaled = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(scaled, lambda x: x / F.aggregate(scaled, F.lit(0.0), lambda a, b: a + b))


def _sums(pages: DataFrame, keys: list[str], languages: int, name: str) -> DataFrame:
    """Expected pages of each language per group of ``keys``."""
    sums = [F.sum(F.get("p", F.lit(i))).alias(f"_{i}") for i in range(languages)]
    return pages.groupBy(*keys).agg(*sums).select(*keys, F.array(*[f"_{i}" for i in range(languages)]).alias(name))


def _share(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)


def identify_languages(
    df: DataFrame, key: str, url: str, html: str, languages: list[str], model: np.ndarray
) -> DataFrame:
    """``key``, ``host``, ``declared``, ``text_lang``, ``lang`` and ``probability`` of every page.

    ``text_lang`` is the choice from the text alone. Missing evidence (no address, no declared
    language, no text) leaves the decision to the rest; a page without any gets the most frequent
    language. A model without languages gives NULL ones. Rows with equal keys are pages of their own.
    """
    count = len(languages)
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[a-zA-Z]+://([^/:?#]*)", 1))
    declared = F.regexp_extract(F.coalesce(F.col(html), F.lit("")), r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1)
    if not count:
        none = [F.lit(None).cast(kind).alias(name) for name, kind in (("text_lang", "string"), ("lang", "string"), ("probability", "double"))]
        return df.select(key, host.alias("host"), F.lower(declared).alias("declared"), *none)
    found = df.select(F.col(key).alias("id"), host.alias("host"), F.lower(declared).alias("declared"), F.col(html).alias("html"))
    found = found.withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1))
    key_type = df.schema[key].dataType.simpleString()
    schema = f"id {key_type}, host string, declared string, domain string, suffix string, evidence array<double>"
    read = found.mapInArrow(partial(_text_evidence, model=model), schema)
    pages = materialize(read.withColumn("p", _posterior(F.col("evidence"))))

    totals = _sums(pages, [], count, "overall").first()[0]
    overall = F.array(*[F.lit(float(x or 0) + 1.0) for x in totals])
    overall = F.transform(overall, lambda x: x / _share(overall))

    def smoothed(counts: Column, towards: Column) -> Column:
        return F.zip_with(counts, towards, lambda n, prior: (n + SMOOTHING * prior) / (_share(counts) + SMOOTHING))

    domains = _sums(pages, ["domain"], count, "_domain").select("domain", smoothed(F.col("_domain"), overall).alias("_prior"))
    hosts = _sums(pages, ["host", "domain"], count, "_host").join(domains, "domain")
    hosts = materialize(hosts.select("host", smoothed(F.col("_host"), F.col("_prior")).alias("host_prior")))
    logs = F.zip_with("evidence", "host_prior", lambda e, prior: e + F.log(prior))
    fused = pages.join(broadcast_if_small(hosts), "host")
    for sign in ("declared", "suffix"):
        # Probability of the sign given each language; a missing sign says nothing.
        seen = _sums(pages.filter(F.col(sign) != ""), [sign], count, "_n")
        likely = seen.select(
            sign, F.transform("_n", lambda n, i: F.log((n + 0.5) / (F.get(F.array(*[F.lit(float(x or 0)) for x in totals]), i) + 1.0))).alias(f"{sign}_log")
        )
        fused = fused.join(broadcast_if_small(materialize(likely)), sign, "left")
        silent = F.array(*[F.lit(0.0)] * count)
        logs = F.zip_with(logs, F.coalesce(f"{sign}_log", silent), lambda a, b: a + b)
    names = F.array(*[F.lit(x) for x in languages])
    fused = fused.withColumn("_final", _posterior(logs))

    def best(p: Column) -> Column:
        return F.get(names, F.array_position(p, F.array_max(p)).cast("int") - 1)

    return fused.select(
        F.col("id").alias(key), "host", "declared", best(F.col("p")).alias("text_lang"),
        best(F.col("_final")).alias("lang"), F.array_max("_final").alias("probability"),
    )
