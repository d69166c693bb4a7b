"""Appends that write only new rows, merged and compared versions, models updated in place of a refit, exports and erasure."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from comparing import as_multiset
from reelrank.operators import forms, ratings, sizing
from reelrank.plans import storage
from reelrank.sources import tables
from reelrank.sources.versions import count_changes


def test_a_second_append_writes_only_new_rows(spark, small_dir):
    raw, store = tables.forms(spark, small_dir), storage.new_store(spark, "test-appends")
    first = storage.open_dataset(spark, small_dir, store)
    once, added = storage.append_forms(first, raw.where("form_id % 2 = 0"))
    twice, more = storage.append_forms(once, raw)
    again, none = storage.append_forms(twice, raw)
    wanted = forms.ratings_append(first.ratings, forms.accepted(forms.form_ratings_parse(raw)))
    assert as_multiset(twice.ratings.collect()) == as_multiset(wanted.collect()) == as_multiset(again.ratings.collect())
    assert added.count() > 0 and more.count() > 0 and none.count() == 0
    # The second append shares all folders of the first one and adds one with the new rows.
    assert store.parts("ratings", twice.ratings_version) == [*store.parts("ratings", once.ratings_version), twice.ratings_version]
    changes = store.changes("ratings", once.ratings_version, twice.ratings_version)
    assert as_multiset(changes.drop("change").collect()) == as_multiset(more.collect()) and {row.change for row in changes.collect()} == {1}


def test_merging_small_versions_changes_no_row(spark, small_dir):
    store, typed = storage.new_store(spark, "test-merge"), tables.ratings(spark, small_dir)
    pieces = store.append_each(typed.withColumn("half", typed["userID"] % 5), "t", "half")
    before = store.read("t")
    half = store.read("t", pieces[1])
    # A merge that stopped halfway leaves a folder without a marker.
    typed.limit(3).write.parquet(store.path("t", pieces[-1] + 1))
    merged = store.compact("t")
    meta = store.meta("t", merged)
    assert merged == pieces[-1] + 2 and meta["files_before"] >= len(pieces) > meta["files_after"] == store.files("t", merged) == 1
    assert count_changes(typed, store.read("t")).isEmpty() and count_changes(typed, before).isEmpty()
    assert half.count() < typed.count() and store.compact("t") == merged


def test_an_upsert_rewrites_only_the_buckets_of_its_users(spark, small_dir):
    raw, logged, table = tables.forms(spark, small_dir), tables.ratings(spark, small_dir), storage.CURRENT_ENTRIES_TABLE
    parsed = forms.form_ratings_parse(raw)
    entries = forms.form_entries(parsed, raw)
    users = [row.userID for row in entries.select("userID").distinct().orderBy("userID").limit(3).collect()]
    few = entries["userID"].isin(users)
    store = storage.new_store(spark, "test-buckets")
    first = storage.upsert_entries(store, forms.logged_entries(logged), bucket_rows=500)
    second = storage.upsert_entries(store, entries.where(few))
    before, after = ({*store.folders(table, version)} for version in (first, second))
    assert len(before) > 8 and 1 <= len(after - before) <= 3 and store.files(table, second) == len(after)
    assert all(folder.startswith(store.path(table, second)) for folder in after - before)
    changed = store.changes(table, first, second)
    assert {row.userID for row in changed.select("userID").distinct().collect()} <= {*users}

    third = storage.upsert_entries(store, entries.where(~few | few.isNull()))
    wanted = as_multiset(forms.ratings_latest_upsert(logged, parsed, raw).collect())
    assert as_multiset(forms.entry_ratings(store.read(table, third)).collect()) == wanted
    # The same forms again, and the log after the forms, change nothing; earlier versions stay readable.
    again = storage.upsert_entries(store, entries)
    late = storage.upsert_entries(store, forms.logged_entries(logged))
    assert store.changes(table, third, again).isEmpty() and store.changes(table, third, late).isEmpty()
    assert store.read(table, first).count() == ratings.valid(logged).select("userID", "movieID").distinct().count()
    assert store.compact(table) == late
    with pytest.raises(ValueError):
        store.drop(table, first)  # later versions share its buckets


def test_an_upsert_shuffles_only_the_rows_of_its_users(spark, monkeypatch):
    def entries(rows):
        return forms.logged_entries(spark.createDataFrame(rows, "userID int, movieID int, rating float, timestamp int"))

    store, table = storage.new_store(spark, "test-few-users"), storage.CURRENT_ENTRIES_TABLE
    storage.upsert_entries(store, entries([(user, movie, 3.0, 10) for user in range(300) for movie in range(3)]), bucket_rows=100)
    grouped, latest = [], forms.latest_entries
    monkeypatch.setattr(forms, "latest_entries", lambda rows: grouped.append(rows.count()) or latest(rows))
    newer = entries([(7, 1, 5.0, 11), (7, 1, 4.0, 11), (7, 2, 1.0, 9), (8, 9, 2.0, None), (900, 1, 1.0, 1)])
    merged = storage.upsert_entries(store, newer)
    assert grouped == [3 + 3 + 5]
    found = {(row.userID, row.movieID): row.rating for row in forms.entry_ratings(store.read(table, merged)).collect()}
    assert found == {(user, movie): 3.0 for user in range(300) for movie in range(3)} | {(7, 1): 5.0, (8, 9): 2.0, (900, 1): 1.0}
    # With very many users all rows are compared, to the same end.
    monkeypatch.setattr(forms, "MAX_BROADCAST_ROWS", 1)
    assert store.changes(table, merged, storage.upsert_entries(store, newer)).isEmpty() and grouped[1] > 100


def test_each_bucket_is_written_by_a_task_of_its_own(spark):
    store = storage.new_store(spark, "test-bucket-tasks")
    rows = spark.range(4000).selectExpr("id", "cast(id % 40 as int) as bucket")
    version = store.replace_buckets(rows, "t", [*range(40)])
    # Files are named after the task that wrote them.
    assert len({row[0] for row in store.read("t", version).selectExpr("regexp_extract(input_file_name(), 'part-([0-9]+)', 1)").distinct().collect()}) == 40


def test_replaced_buckets_can_become_empty(spark):
    store = storage.new_store(spark, "test-empty-buckets")
    rows = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (4, 2)], "a int, bucket int")
    store.replace_buckets(rows, "t", [0, 1, 2])
    store.replace_buckets(rows.where("a = 2"), "t", [1, 2])
    assert sorted(row.a for row in store.read("t").collect()) == [1, 2]
    store.replace_buckets(rows.limit(0), "t", [0, 1])
    assert store.read("t").isEmpty() and store.read("t").columns == ["a"]
    with pytest.raises(ValueError):
        store.replace_buckets(rows, "t", [0])


def test_changes_count_repeats_nulls_and_nans(spark):
    schema = "a int, b float"
    old = spark.createDataFrame([(1, 1.0)] * 3 + [(2, None), (None, float("nan")), (3, 3.0)], schema)
    new = spark.createDataFrame([(1, 1.0), (2, None), (None, float("nan")), (None, float("nan"))], schema)
    assert as_multiset(count_changes(old, new).collect()) == as_multiset([(1, 1.0, -2), (None, float("nan"), 1), (3, 3.0, -1)])
    assert as_multiset(count_changes(new, old).selectExpr("a", "b", "-change").collect()) == as_multiset(count_changes(old, new).collect())


def test_larger_versions_are_grouped_by_more_tasks(spark, small_dir, monkeypatch):
    store, table = storage.new_store(spark, "test-grouping"), "ratings"
    dataset = storage.open_dataset(spark, small_dir, store)
    monkeypatch.setattr(sizing, "TASK_ROWS", 500)
    appended, _ = storage.append_forms(dataset, tables.forms(spark, small_dir))
    distinct = store.parts(table, appended.ratings_version)[0]
    assert store.files(table, distinct) > 8  # the session's number of shuffle partitions
    changes = store.changes(table, dataset.ratings_version, appended.ratings_version)
    assert changes.rdd.getNumPartitions() > 8
    # Rows are dealt once, before any task groups them.
    plan = changes._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange") :]
    assert as_multiset(changes.collect()) == as_multiset(count_changes(dataset.ratings, appended.ratings).collect())


def test_dealt_rows_count_as_equal_as_before(spark):
    # Made up for the test: both zeros, NaN and NULL, and one row many times.
    old = spark.createDataFrame([(1, 0.0), (1, -0.0), (2, float("nan")), (None, None)] + [(3, 1.0)] * 500, "a int, b float")
    new = spark.createDataFrame([(1, -0.0), (2, float("nan")), (None, None), (None, None), (3, 1.0)], "a int, b float")
    wanted = as_multiset([(1, 0.0, -1), (None, None, 1), (3, 1.0, -499)])
    assert as_multiset(count_changes(old, new, parts=16).collect()) == as_multiset(count_changes(old, new).collect()) == wanted


def test_erased_users_are_gone_from_every_table(spark, small_dir):
    report = {row.table_name: row for row in storage.erase_users(spark, small_dir).collect()}
    for name, column in ((tables.MOVIE_RATINGS, "userID"), (tables.SAVED_USER_FACTORS, "id"), (tables.RATING_FORMS, "userID"), (tables.API_REQUESTS, "user_id")):
        ids = [row[0] for row in tables.read_table(spark, small_dir, name).select(column).collect()]
        gone = [i for i in ids if i is not None and i % 100 == 0]
        assert tuple(report[name])[1:] == (len(set(gone)), len(gone), len(ids) - len(gone))


def test_only_own_versions_can_be_dropped(spark):
    store = storage.new_store(spark, "test-drop")
    first = store.write(spark.range(3), "t")
    with pytest.raises(ValueError):
        type(store)(spark, store.root).drop("t", first)
    second = store.append(spark.range(2), "t")
    with pytest.raises(ValueError):
        store.drop("t", first)  # the second version builds on it
    assert store.read("t", second).count() == 5


def test_submitters_ratings_are_enough_for_an_append(spark, small_dir, monkeypatch):
    # Made up for the test: forms without a user, and with an id that is too large for the ratings.
    user = F.when(F.col("form_id") % 5 == 0, None).when(F.col("form_id") % 5 == 1, 2**40).otherwise(F.col("userID"))
    raw, store = tables.forms(spark, small_dir).withColumn("userID", user), storage.new_store(spark, "test-submitters")
    once, _ = storage.append_forms(storage.open_dataset(spark, small_dir, store), raw.where("form_id % 2 = 0"))
    known = storage.submitters_ratings(once, raw)
    assert 0 < known.count() < once.ratings.count() and not known.where("userID is null").isEmpty()
    results = []
    for own in (None, known):
        _, added = storage.append_forms(once, raw, own)
        results.append((as_multiset(added.collect()), as_multiset(store.read(storage.NEW_USERS_TABLE).collect())))
    assert results[0] == results[1] and all(results[0])
    monkeypatch.setattr(storage, "MAX_BROADCAST_ROWS", 1)
    assert storage.submitters_ratings(once, raw).count() == once.ratings.count()
