"""Jobs that apply the text operators to a folder of input tables, each ``job(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (
    archives, decontamination, exact_dedup, language_id, line_dedup, manifest, near_dedup, packing, perplexity, secret_scan, toxicity,
    vector_dedup, whitening,
)
from shelfcast.llm.shared import documents, fresh_folder

TOXIC_SCORE = 0.7
#: Text of neighbouring rows of a file that the language model scores together, about.
BLOCK_BYTES = 24 << 20


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(parts: int) -> Column:
    """A document's part of 0 to ``parts - 1``, for holding some out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def boilerplate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that many sources share, and how many lines went."""
    return line_dedup.remove_boilerplate(documents(spark, root))


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences.

    ``tokenizer`` defaults to the lower-casing word vocabulary in the folder that TOKENIZER_DIR names.
    """
    pieces = packing.pack(documents(spark, root), tokenizer or default_tokenizer())
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group of exact copies."""
    found = exact_dedup.deduplicate(documents(spark, root), fresh_folder(spark, "exact_dedup"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"), "keep_locator")


def perplexity_filter(spark: SparkSession, root: str) -> DataFrame:
    """Every document's perplexity under a model of the trusted documents, and whether it is low enough to stay."""
    docs = documents(spark, root).select("*", "_metadata")
    size = docs.agg(F.avg(F.octet_length("text"))).first()[0] or 1
    return perplexity.quality(docs, table(spark, root, "labels"), text_block(size))


def text_block(average: float, limit: int = BLOCK_BYTES) -> Column:
    """The block of a row that was read with its ``_metadata``: neighbours in a file, with about ``limit`` bytes of text.

    Texts of over four times the ``average`` size lie in blocks of their own
    kind, of fewer rows the longer they are. So a run of long texts makes many
    blocks, and none but that of a single text exceeds four times the limit.
    """
    length = F.coalesce(F.octet_length("text"), F.lit(0))
    longest = F.when(length > 4 * average, F.pow(F.lit(2.0), F.ceil(F.log2(length)))).otherwise(F.lit(float(average)))
    rows = F.greatest(F.floor(F.lit(limit) / longest), F.lit(1))
    return F.xxhash64("_metadata.file_path", rows, F.floor(F.col("_metadata.row_index") / rows))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to web archives, equal payloads once, and list the records that are read back."""
    records = archives.with_references(table(spark, root, "pages"))
    written = archives.write_packages(records, fresh_folder(spark, "page_archives"))
    return archives.read_packages(written).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "intact")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, predicted from its text by a model that three quarters of the documents train."""
    docs = documents(spark, root)
    found = language_id.identify(docs, language_id.train(docs.where(fold(4) != 2)))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted``, by a model that the labels of two thirds of the documents train."""
    model = toxicity.train(docs, labels.where(fold(3) != 1))
    return toxicity.score(docs, model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score and whether it counts as toxic."""
    return toxicity_scores(documents(spark, root), table(spark, root, "labels"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document the smallest id of its group of near copies; that document stays."""
    found = near_dedup.near_duplicates(documents(spark, root))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how many secrets of each kind it holds and where they stand."""
    found = secret_scan.scan(documents(spark, root), fresh_folder(spark, "secret_ledger"))
    kinds = F.transform("spans", lambda s: s["kind"])
    count = {r.kind: F.size(kinds) - F.size(F.array_remove(kinds, r.kind)) for r in secret_scan.RULES}
    spans = F.concat_ws(",", F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])))
    return found.select("doc_id", *[n.cast("bigint").alias(f"n_{kind}") for kind, n in count.items()],
                        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of a benchmark item that a document holds, also with some words replaced."""
    return decontamination.leaks(documents(spark, root), table(spark, root, "benchmark"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every document's leaf and proof in a Merkle tree, after a trial in which a fifth of the texts are altered."""
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = manifest.manifest(documents(spark, root), tampered)
    return found.select("doc_id", "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's place on the first four principal components, scaled to variance 1.

    ``deviation`` is null where it has no room in 64 bits.
    """
    found = whitening.whiten(table(spark, root, "embeddings"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    return found.select("vec_id", "n", F.expr("try_cast(deviation as bigint)").alias("deviation"), "identity_error", parts).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("part.whitened").alias("whitened"),
        F.col("part.explained").alias("explained"), "identity_error")


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For every vector its number of near copies and the smallest id of its group; that vector stays."""
    found = vector_dedup.near_duplicate_vectors(table(spark, root, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
