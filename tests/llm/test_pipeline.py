"""The stages of the corpus pipeline, one after the other."""

from __future__ import annotations

import corpus_pipeline

from reelrank.llm.tables import stored


def test_stages_keep_their_promises(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, medium_dir), "test-stage")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.8 * counts[0]
    assert docs.where("n_chars != length(text)").count() == 0
    packed = stored(corpus_pipeline.STAGES[-1][1](spark, docs, medium_dir), "test-stage")
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_no_documents_pass_through_all_stages(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, medium_dir), "test-stage")
    assert docs.count() == 0


def test_columns_of_any_name_pass_and_repeated_rows_share_their_fate(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").limit(150)
    named = docs.withColumnsRenamed({"source": "a.`b", "n_chars": "removed_lines"}).withColumn("runs", docs.doc_id)
    kept = named.union(named)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, kept, medium_dir), "test-stage")
        assert kept.columns == named.columns
        assert {row["count"] for row in kept.groupBy("doc_id").count().collect()} == {2}
    assert kept.where("removed_lines is null or runs != doc_id").isEmpty()
