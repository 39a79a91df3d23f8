"""The corpus operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm import decontamination, language_id, license_scan, line_dedup, near_duplicates, ngram_lm, sharding, source_mix, substring_dedup, vector_search, whitening
from chorus.llm.tables import load


def fold(parts: int) -> Column:
    """The part of `parts` that a document belongs to when some are held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that three or more documents share, as a digest."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    kept = line_dedup.without_lines(docs, line_dedup.shared_lines(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The known licences that each document is or states."""
    return license_scan.license_matches(load(spark, tables_dir, "documents"), license_scan.licence_digests(spark))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of 150 % of the corpus takes."""
    return source_mix.mix_sources(load(spark, tables_dir, "documents"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, copies together."""
    placed = sharding.kd_shards(load(spark, tables_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without passages of 20 or more words that occurred earlier, as a digest."""
    kept = substring_dedup.without_repeats(load(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score under a language model that learns from six sevenths of them."""
    docs = load(spark, tables_dir, "documents")
    scored, _ = ngram_lm.fit_and_score(docs, fold(7) != 2)
    return scored.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near copies (five-word shingles, Jaccard 0.8) and its number of links."""
    return near_duplicates.near_duplicates(load(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 embeddings nearest to every fiftieth one, in units of 1/256."""
    vectors = load(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.when(
            F.isnan(x) | (F.abs(x) == float("inf")), F.lit(None)).otherwise(F.floor(256 * x.cast("double"))).cast("double")).alias("vector"))
    found = vector_search.nearest(vectors, vectors.filter("id % 50 = 0"), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, predicted by machines that learn from three quarters of them."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(docs.filter(fold(4) != 2))
    return language_id.identify(docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that stands in a document, reworded ones included."""
    return decontamination.leaks(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's coordinates on the 32 strongest components, in standard deviations.

    Embeddings count in units of 1/64; the offset keeps all units positive.
    """
    finite = F.expr("embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    units = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("long") + 1_000_000)
    vectors = load(spark, tables_dir, "embeddings").filter(finite).select(F.col("vec_id").alias("id"), units.alias("vector"))
    return whitening.whiten(vectors, k=32).withColumnRenamed("id", "vec_id")
