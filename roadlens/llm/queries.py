"""The operators applied to the whole tables of a data folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import html_text, language, licenses, mixing, ngram_join, packing, sharding, suffix_dedup, topk, toxicity, whitening


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by sharing at least 85 percent of their four-word shingles."""
    return ngram_join.link_similar_texts(read(spark, root, "documents"), "doc_id", "text", words=4, percent=85)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur twice."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    cut = suffix_dedup.remove_repeated_passages(docs, "doc_id", "text", passage=400)
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def word_tokenizer() -> str:
    """File of the word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every token of every document lies in training sequences of 4096 tokens."""
    pieces = packing.pack_documents(read(spark, root, "documents"), "doc_id", "text", word_tokenizer(), end_id=2)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Place every document in one of the shards; row counts differ by one at most."""
    docs = read(spark, root, "documents").select(
        "doc_id",
        sharding.text_size(F.col("text")).alias("size"),
        sharding.text_crc32(F.col("text")).alias("text_crc32"),
    )
    return sharding.shard_rows(docs, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def length_domain(text: Column) -> Column:
    """Notes, articles or books, by length: the top level of the mixing tree."""
    length = F.coalesce(F.char_length(text), F.lit(0))
    return F.when(length < 1000, "notes").when(length < 10000, "articles").otherwise("books")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """A mix of half the corpus's tokens: languages at set weights, sources evened out."""
    levels = {"domain": length_domain(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}
    mixed = mixing.mix_sources(
        read(spark, root, "documents"),
        "doc_id",
        levels,
        mixing.word_count(F.col("text")),
        budget_share=0.5,
        weights={
            "domain": {"notes": 0.2, "articles": 0.6, "books": 0.2},
            "lang": {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2},
        },
        temper=0.5,
    )
    return mixed.select("doc_id", length_domain(F.col("text")).alias("domain"), "lang", "source", "epoch", "mixed_tokens")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents, with its coverage and place."""
    return licenses.scan_licenses(read(spark, root, "documents"), "doc_id", "text")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best other vectors by inner product for every hundredth embedding."""
    is_query = F.col("vec_id") % 100 == 0
    return topk.top_by_inner_product(read(spark, root, "embeddings"), "vec_id", "embedding", is_query, k=10)


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every web page; the text model learns from the labelled documents."""
    languages, model = language.fit_text_model(read(spark, root, "documents"), "doc_id", "text", "lang")
    return language.identify_languages(read(spark, root, "pages"), "page_id", "url", "html", languages, model)


def is_held_out(key: Column) -> Column:
    """A quarter of the rows, by the CRC-32 of their id as text, is kept for testing."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, from a network that never saw the held-out quarter."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    known = read(spark, root, "labels").filter(~is_held_out(F.col("doc_id")))
    network = toxicity.fit(docs, known, "doc_id", "text", "toxic")
    scored = docs.withColumn("score", toxicity.toxicity_score(F.col("text"), network))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def whitened_embeddings(spark: SparkSession, root: str, components: int = 16) -> DataFrame:
    """Every embedding along the directions of greatest variance, scaled to unit variance."""
    vectors = read(spark, root, "embeddings").select("vec_id", "embedding")
    fitted = whitening.fit_whitening(vectors, "embedding", components)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None:
        return spark.createDataFrame([], schema)
    explained = F.array(*[F.lit(float(share)) for share in fitted.explained])
    rows = whitening.whiten_vectors(vectors, "embedding", fitted)
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article on every web page, without the page's furniture."""
    pages = html_text.extract_main_text(read(spark, root, "pages"), "url", "html", "text")
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
