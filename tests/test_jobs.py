"""Whole jobs checked against their own building blocks: stored lists, stored versions, streams."""

from __future__ import annotations

from pyspark.sql import functions as F

from comparing import as_multiset
from reelrank.operators import forms, model, ratings, topk
from reelrank.plans import reports, storage
from reelrank.sources import tables


def test_load_or_ingest_reports_raw_counts_when_nothing_is_stored(spark, small_dir):
    report = {r.table_name: r.row_count for r in storage.dataset_load_or_ingest(spark, small_dir).collect()}
    assert report == {
        "movies": tables.movies(spark, small_dir).count(),
        "ratings": tables.ratings(spark, small_dir).count(),
    }


def test_version_save_reads_back_every_row(spark, small_dir):
    saved = storage.ratings_version_save(spark, small_dir)
    assert saved.schema == tables.ratings(spark, small_dir).schema
    assert as_multiset(saved.collect()) == as_multiset(tables.ratings(spark, small_dir).collect())


def test_fold_in_recommendations_rank_the_folded_vectors(spark, small_dir):
    got = reports.fold_in_recommendations(spark, small_dir)
    folded = model.fold_in(
        ratings.training_input(tables.ratings(spark, small_dir)),
        tables.user_factors(spark, small_dir),
        tables.item_factors(spark, small_dir),
    ).select(F.col("userID").alias("id"), "features")
    want = topk.recommend(folded, tables.item_factors(spark, small_dir))
    key = ["userID", "rank", "score"]
    assert as_multiset(got.select(*key).collect()) == as_multiset(want.select(*key).collect())
    stored = {r.id for r in tables.user_factors(spark, small_dir).select("id").collect()}
    assert not stored & {r.userID for r in got.select("userID").distinct().collect()}
