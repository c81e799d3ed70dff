"""From raw documents to packed training sequences: five stages, each written to shared storage.

``run`` applies the stages in turn. A stage takes the documents that the one
before it kept; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import decontamination, exact_dedup, jobs, near_dedup, packing
from shelfcast.llm.shared import documents, fresh_folder, rows_with_ids


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    scores = jobs.toxicity_scores(docs, jobs.table(spark, sf_dir, "labels"))
    return rows_with_ids(docs, scores.where("predicted = 0"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text; afterwards no ``doc_id`` occurs twice with the same text."""
    found = exact_dedup.deduplicate(docs, fresh_folder(spark, "exact_dedup"))
    ids = found.groupBy("doc_id").agg(F.count("*").alias("rows"), F.bool_or("kept").alias("kept")).where("kept")
    once = rows_with_ids(docs, ids.where("rows = 1"))
    # Rows that share an id are told apart by their texts.
    repeated = rows_with_ids(docs, ids.where("rows > 1")).withColumn("digest", exact_dedup.sha256(F.coalesce("text", F.lit(""))))
    kept = repeated.join(found.where("kept").select("doc_id", "digest").distinct(), ["doc_id", "digest"], "left_semi")
    return once.unionByName(kept.dropDuplicates(["doc_id", "digest"]).select(docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return rows_with_ids(docs, near_dedup.near_duplicates(docs).where("doc_id = component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    leaks = decontamination.leaks(docs, jobs.table(spark, sf_dir, "benchmark"))
    return rows_with_ids(docs, docs.select("doc_id").join(leaks.select("doc_id"), "doc_id", "left_anti"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, packed into training sequences."""
    return packing.pack(docs, jobs.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        path = fresh_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
