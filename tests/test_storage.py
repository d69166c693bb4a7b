"""CSV ingest, the versioned store, and the load-or-ingest start-up step."""

from __future__ import annotations

import pytest

from comparing import as_multiset
from reelrank.plans import storage
from reelrank.sources import ingest, tables
from reelrank.sources.tables import SchemaMismatch, conform
from reelrank.sources.versions import VersionStore
from reelrank.schemas import RATINGS_SCHEMA

MOVIES_CSV = """movieId,title,genres
1,Harbour Lights (1995),Drama|Romance
2,"Long Road, The (1998)",Adventure
3,"Say ""When"", Joe (2001)",Comedy
4,Harbour Lights (1995),Documentary
5,Été indien (2004),
x,Broken id,Drama
"""

RATINGS_CSV = """userId,movieId,rating,timestamp
1,1,4.0,1000
1,2,3.5,1001
1,4,2.0,1002
2,1,5.0,1003
2,1,5.0,1003
2,3,1.0,1004
7,99,3.0,1005
"""


def write(tmp_path, name, text):
    path = tmp_path / name
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_csv_reads_quotes_and_turns_bad_values_into_null(spark, tmp_path):
    movies = ingest.read_movies_csv(spark, write(tmp_path, "movies.csv", MOVIES_CSV))
    got = {r.movieID: (r.title, r.genres) for r in movies.collect()}
    assert got[3] == ('Say "When", Joe (2001)', "Comedy")
    assert got[2][0] == "Long Road, The (1998)"
    assert got[5] == ("Été indien (2004)", None)
    assert got[None] == ("Broken id", "Drama")
    assert movies.count() == 6


def test_csv_header_must_match_schema_ignoring_case(spark, tmp_path):
    bad = write(tmp_path, "bad.csv", "user,movie,rating,timestamp\n1,1,4.0,1\n")
    with pytest.raises(Exception):
        ingest.read_ratings_csv(spark, bad).collect()


def test_conform_maps_by_name_ignoring_case_and_nulls_overflow(spark):
    raw = spark.createDataFrame(
        [(3000000000, 5, 4.5, 10), (7, None, None, None)], "USERID bigint, movieid bigint, Rating float, timestamp int"
    )
    rows = conform(raw, RATINGS_SCHEMA).collect()
    assert [tuple(r) for r in rows] == [(None, 5, 4.5, 10), (7, None, None, None)]
    with pytest.raises(SchemaMismatch):
        conform(raw.drop("Rating"), RATINGS_SCHEMA)


def test_versions_never_overwrite_and_readers_take_newest_complete(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path / "store"))
    ratings = ingest.read_ratings_csv(spark, write(tmp_path, "r.csv", RATINGS_CSV))
    movies = ingest.read_movies_csv(spark, write(tmp_path, "m.csv", MOVIES_CSV))
    dataset = ingest.load_or_ingest(store, lambda: movies, lambda: ratings)
    assert dataset.ratings_version == 1
    once = ingest.save_ratings(dataset)
    twice = ingest.save_ratings(once)
    assert (once.ratings_version, twice.ratings_version) == (2, 3)
    assert as_multiset(twice.ratings.collect()) == as_multiset(ratings.collect())
    # The first version is still readable while later ones exist.
    assert store.read("ratings", 1).count() == 7
    # A folder without the completion marker is ignored by readers.
    (tmp_path / "store" / "ratings" / "version=000009").mkdir()
    assert store.latest("ratings") == 3


def test_only_a_missing_table_is_rebuilt(spark, small_dir, tmp_path):
    store = VersionStore(spark, str(tmp_path / "store"))
    first = storage.open_dataset(spark, small_dir, store)
    # Rows added to the stored ratings must survive a later open.
    extra = first.ratings.limit(3).withColumn("timestamp", first.ratings["timestamp"] * 0 - 1)
    saved = ingest.save_ratings(first, first.ratings.unionByName(extra))
    reopened = storage.open_dataset(spark, small_dir, store)
    assert reopened.ratings_version == saved.ratings_version
    assert reopened.ratings.count() == first.ratings.count() + 3
    report = {r.table_name: r.row_count for r in reopened.report().collect()}
    assert report == {"movies": tables.movies(spark, small_dir).count(), "ratings": first.ratings.count() + 3}


def test_ingest_jobs_keep_every_row(spark, small_dir):
    raw = tables.read_table(spark, small_dir, tables.MOVIE_CATALOG)
    stored = storage.movie_catalog_ingest(spark, small_dir)
    assert as_multiset(stored.collect()) == as_multiset(raw.collect())
    raw_r = tables.read_table(spark, small_dir, tables.MOVIE_RATINGS)
    stored_r = storage.movie_ratings_ingest(spark, small_dir)
    assert as_multiset(stored_r.collect()) == as_multiset(raw_r.collect())


def test_read_all_treats_versions_without_files_as_nothing_yet(spark, tmp_path):
    from pyspark.sql import functions as F

    store = VersionStore(spark, str(tmp_path / "store"))
    empty = spark.range(0).select(F.col("id").alias("k"), F.lit(1).alias("part"))
    store.write_partitioned(empty, "t", ["part"], {"batch_id": 0})
    assert store.read_all("t") is None
    rows = spark.range(3).select(F.col("id").alias("k"), F.lit(2).alias("part"))
    store.write_partitioned(rows, "t", ["part"], {"batch_id": 1})
    assert sorted(r.k for r in store.read_all("t").collect()) == [0, 1, 2]
