"""Queries that run each corpus operator with its production settings on the tables in a folder.

The tables are Parquet files or folders: `documents` (doc_id, text, lang, source, n_chars), `pages`
(page_id, url, html) and `benchmark` (item_id, text). Long output values are reported as digests.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import (
    decontamination,
    language_model,
    licences,
    packing,
    quality,
    simhash,
    site_templates,
    substrings,
    urls,
)
from feedloom.sources.inputs import Inputs

FOLDS, HELD_OUT_FOLD = 5, 1
URL_RULES = (
    urls.Rule(urls.ALLOW, "com", "/"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)
# Below this size per core, Spark reads a table in so few tasks that repartitioning is worth the shuffle.
_BYTES_PER_CORE = 2 << 20


def read_reference_sql(name: str) -> str:
    """Read a DuckDB reference query from this module's folder, used to validate results expressible in SQL."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a full corpus table, repartitioning small tables for parallelism."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    is_small = Inputs(spark, folder).is_smaller(name, _BYTES_PER_CORE)
    return df.repartition(spark.sparkContext.defaultParallelism) if is_small else df


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models trained on 80% of the corpus."""
    docs_df = read_table(spark, folder, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    model = language_model.fit(docs_df.filter(~is_held_out))
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    return language_model.score(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and the CRC-32 of its token ids."""
    pieces_df = packing.tokenise_into_pieces(read_table(spark, folder, "documents"))
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words repeating an earlier 20-gram and the digest of the remaining text."""
    deduplicated_df = substrings.remove_duplicate_spans(
        read_table(spark, folder, "documents")
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicates(read_table(spark, folder, "documents"))
    return groups_df.withColumn(
        "fingerprint", simhash.fingerprint_to_hex("fingerprint")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, tokeniser fertility, filter result and outlier metrics."""
    return quality.apply_quality_rules(read_table(spark, folder, "documents")).select(
        "doc_id",
        *quality.COUNT_COLUMNS,
        "base_failed",
        "kept",
        "script",
        *quality.TOLERANCES,
        F.array_join("outside", ",").alias("outside"),
    )


def licence_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's declared licences, comma-separated, and the most restrictive family among them."""
    findings_df = licences.scan_licences(read_table(spark, folder, "documents"))
    return findings_df.withColumn("licences", F.array_join("licences", ","))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = site_templates.extract_main_text(read_table(spark, folder, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars, "n_template_blocks")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents contaminated with benchmark passages, returning one row per document and matched item."""
    return decontamination.detect_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed, using `URL_RULES` and falling back to its path template."""
    return urls.filter_urls(read_table(spark, folder, "pages"), URL_RULES)
