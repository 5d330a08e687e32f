"""From raw documents to packed training sequences, stage by stage.

Every stage takes what the one before it kept; ``run`` writes each result as Parquet and reads it
again, so a failure costs one stage at most and no lineage spans two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from roadlens.llm import mixing, ngram_join, packing, suffix_dedup, toxicity
from roadlens.llm.queries import is_held_out, length_domain, read, word_tokenizer
from roadlens.operators.joins import broadcast_if_small
from roadlens.operators.materialize import materialize
from roadlens.session import scratch_folder

TOXIC_FROM = 0.3
REPEATED_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose worst window scores below ``TOXIC_FROM``; those without text stay."""
    known = read(spark, sf_dir, "labels").filter(~is_held_out(F.col("doc_id")))
    network = toxicity.fit(docs, known, "doc_id", "text", "toxic")
    return docs.filter(toxicity.toxicity_score(F.col("text"), network) < TOXIC_FROM)


def number_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``row``, a unique number, ``text`` and all other columns as ``rest``.

    Packed away, the other columns cannot clash with those that an operator adds. Unique integer
    ids serve as the numbers. Where ids clash, are NULL or no integers, they cannot tell rows apart;
    new numbers are then stored with the documents, since they must not change between two reads.
    """
    rest = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("rest")
    if isinstance(docs.schema["doc_id"].dataType, IntegralType):
        unclear = docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL")
        if unclear.isEmpty():
            return docs.select(F.col("doc_id").cast("long").alias("row"), "text", rest)
    stored = f"{scratch_folder(spark, 'numbered-rows')}/rows"
    docs.select(F.monotonically_increasing_id().alias("row"), "text", rest).write.parquet(stored)
    return spark.read.parquet(stored)


def unpack(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own columns again, in their order."""
    return rows.select(*[F.col("text") if c == "text" else F.col(f"rest.`{c}`") for c in columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the least number, of every group linked by similar texts."""
    rows = number_rows(spark, docs)
    linked = ngram_join.link_similar_texts(rows, "row", "text")
    copies = materialize(linked.filter("component_id <> row").select("row"))
    return unpack(rows.join(broadcast_if_small(copies), "row", "left_anti"), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of ``REPEATED_BYTES`` bytes that occur twice; emptied ones go."""
    rows = number_rows(spark, docs)
    cut = suffix_dedup.remove_repeated_passages(rows, "row", "text", REPEATED_BYTES, as_text=True)
    left = cut.filter((F.col("n_removed") == 0) | (F.trim("kept") != ""))
    if "n_chars" in docs.columns:
        length = F.char_length("kept").cast(docs.schema["n_chars"].dataType)
        shorter = F.when(F.col("n_removed") > 0, length).otherwise(F.col("rest.n_chars"))
        left = left.withColumn("rest", F.col("rest").withField("n_chars", shorter))
    return unpack(left.withColumnRenamed("kept", "text"), docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with those of scarce domains, languages and sources repeated once more."""
    rows = docs.select("text", F.col("doc_id").alias("row"), F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("rest"))
    levels = {"domain": length_domain(F.col("text")), "lang": F.col("rest.lang"), "source": F.col("rest.source")}
    tokens = mixing.word_count(F.col("text"))
    mixed = mixing.mix_sources(rows, "row", levels, tokens, budget_share=1.1, temper=0.7, max_epochs=2, keep_all=True)
    return unpack(mixed, docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents placed in training sequences of 4096 tokens."""
    return packing.pack_documents(docs, "doc_id", "text", word_tokenizer(), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    folder = scratch_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
