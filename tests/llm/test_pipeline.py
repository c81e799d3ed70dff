"""The corpus pipeline: every stage takes effect and clean documents arrive."""

from pyspark.sql import functions as F

import corpus_pipeline
from shelfcast.llm import jobs


def test_stages_keep_clean_documents_and_drop_the_others(spark, sf_mid):
    docs = jobs.documents(spark, sf_mid)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_mid)
        assert kept.columns == docs.columns
        kept = kept.checkpoint()
        before, after = docs.count(), kept.count()
        assert 0.75 * before <= after < before, name
        docs = kept
    assert docs.groupBy("text").count().where("count > 1").isEmpty()
    packed = corpus_pipeline.pack_sequences(spark, docs, sf_mid)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_repeated_rows_leave_one_row(spark, odd_dir):
    docs = jobs.documents(spark, odd_dir)
    docs = docs.unionByName(docs.limit(20))
    kept = corpus_pipeline.drop_exact_copies(spark, docs, odd_dir)
    texts = docs.where("doc_id is not null").select(F.coalesce("text", F.lit("")).alias("text")).distinct().count()
    assert kept.count() == kept.select(F.coalesce("text", F.lit(""))).distinct().count() <= texts


def test_the_whole_pipeline_packs_documents_without_leaks(spark, sf_small):
    pieces = corpus_pipeline.run(spark, sf_small)
    assert 0 < pieces.select("doc_id").distinct().count() < jobs.documents(spark, sf_small).count()
    assert pieces.groupBy("doc_id").agg(F.sum(F.octet_length("ids") / 4).alias("n"), F.max("doc_tokens").alias("all")).where("n <> all").isEmpty()
