"""Fingerprints of documents and of edited copies made from their neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.fingerprints import compare_versions
from roadlens.llm.neighbours import with_next_lower
from roadlens.llm.queries import read


def edit_documents(docs: DataFrame) -> DataFrame:
    """Replace the last third of each text by the beginning of the next one, in falling id order."""
    rows = with_next_lower(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id")
    down = Window.partitionBy("_bucket").orderBy("_ghost", F.col("doc_id").desc())
    both = rows.select("*", F.char_length("text").alias("n"), F.coalesce(F.lead("text").over(down), F.lit("")).alias("next"))
    third = F.floor(F.col("n") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n") - third), F.substring("next", F.lit(1), third))
    return both.select("_bucket", "_ghost", "doc_id", F.col("n").cast("long").alias("n_chars"), "text", edited.alias("edited"))


def fingerprint_edited_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How alike each document is to its edited copy and to the next document."""
    edited = edit_documents(read(spark, sf_dir, "documents"))
    hashed = edited.withColumn("sha", F.unhex(F.sha2(F.col("edited").cast("binary"), 256)))
    compared = compare_versions(hashed, "doc_id", "text", "edited", ["n_chars", "sha"])
    return compared.select(
        "doc_id", "n_chars", F.lower(F.hex("sha")).alias("edited_sha256"), "fingerprint",
        F.col("version_fingerprint").alias("edited_fingerprint"), F.col("near_version").alias("near_edited"), "near_next",
    )
