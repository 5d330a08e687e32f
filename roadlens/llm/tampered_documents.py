"""Documents checked against the manifest after a seventh of them was tampered with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.manifest import build_manifest, fold, prove_rows, row_digest, steps_digest
from roadlens.llm.queries import read


def verify_tampered_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents still lead to the corpus's root digest once some claim one character more."""
    docs = read(spark, sf_dir, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0

    def digest(n_chars):
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    leaves = docs.select(
        "doc_id", "lang", digest(F.col("n_chars")).alias("leaf"), F.when(tampered, digest(F.col("n_chars") + 1)).alias("claimed")
    )
    proven = prove_rows(build_manifest(leaves, "lang", "doc_id", "leaf"))
    folded = proven.withColumn("folded_root", fold(F.coalesce("claimed", "leaf"), F.col("steps")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", steps_digest(F.col("steps")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
