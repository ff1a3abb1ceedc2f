"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. Every stage drops rows with a null id, and
empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import (
    decontamination,
    packing,
    quality,
    queries,
    secret_scan,
    simhash,
)
from feedloom.llm.tasks import materialise
from feedloom.session import build_session
from feedloom.sources.scratch import scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or blank text."""
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the document with the smallest id.

    Rows sharing an id are deduplicated by smallest text hash, so the chosen text is independent of partitioning.
    """
    canonical_ids = (
        simhash.find_near_duplicates(docs)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        materialise(canonical_ids), "doc_id", "left_semi"
    )
    return (
        rows.groupBy("doc_id")
        .agg(F.min_by("row", F.xxhash64("row.text")).alias("row"))
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    contaminated = decontamination.detect_contamination(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )
    return docs.filter("doc_id IS NOT NULL").join(
        materialise(contaminated.select("doc_id")), "doc_id", "left_anti"
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets and update `n_chars`. Documents without secrets are unchanged."""
    return secret_scan.redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their CRC-32, and its training sequence position."""
    return packing.pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each result as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit("usage: corpus_pipeline.py TABLES_FOLDER NEW_OUTPUT_FOLDER")
    with scratch_scope():
        packing.build_sequences(
            run(build_session("feedloom-corpus"), sys.argv[1])
        ).write.parquet(sys.argv[2])
