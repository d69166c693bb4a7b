"""Jobs that ingest, validate and save the movies and ratings tables.

Every job here writes versions into a ``VersionStore``. Run over a data
folder, a job uses a new store below the session's checkpoint folder, so its
result is read back from what it just wrote; library callers pass their own
lasting store to the functions in ``sources.ingest`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import forms, ratings
from reelrank.operators.sizing import MAX_BROADCAST_ROWS, row_count_at_most
from reelrank.schemas import FORM_TIMESTAMP, MOVIES_SCHEMA, RATINGS_SCHEMA
from reelrank.session import fresh_dir, store_root
from reelrank.sources import csv_lines, ingest, tables
from reelrank.sources.versions import BUCKET, VersionStore, count_changes

TRAINING_TABLE = "training"
QUARANTINE_TABLE = "quarantine"
REJECTED_PAIRS_TABLE = "rejected_pairs"
NEW_USERS_TABLE = "new_users"
SUBMITTERS_RATINGS_TABLE = "submitters_ratings"
CURRENT_RATINGS_TABLE = "current_ratings"
CURRENT_ENTRIES_TABLE = "current_entries"
REFUSED_FILES_TABLE = "refused_files"

#: Rows that a bucket of the current ratings holds at most when the table is first written: some 50 MB.
BUCKET_ROWS = 5_000_000


def new_store(spark: SparkSession, name: str) -> VersionStore:
    return VersionStore(spark, fresh_dir(spark, name))


def open_dataset(spark: SparkSession, data_dir: str, store: VersionStore) -> ingest.Dataset:
    """The stored movies and ratings of ``store``, ingesting missing ones from ``data_dir``."""
    return ingest.load_or_ingest(
        store,
        lambda: tables.read_table(spark, data_dir, tables.MOVIE_CATALOG),
        lambda: tables.read_table(spark, data_dir, tables.MOVIE_RATINGS),
    )


def movie_catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the raw catalogue, store it as a new version and read it back."""
    store = new_store(spark, "movie-catalog-ingest")
    _, stored = ingest.ingest_movies(store, tables.read_table(spark, data_dir, tables.MOVIE_CATALOG))
    return stored


def movie_ratings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the raw rating log, store it as a new version and read it back."""
    store = new_store(spark, "movie-ratings-ingest")
    _, stored = ingest.ingest_ratings(store, tables.read_table(spark, data_dir, tables.MOVIE_RATINGS))
    return stored


def _csv_scan(spark: SparkSession, data_dir: str, name: str, schema, store: VersionStore | None = None) -> DataFrame:
    lines, store = tables.read_table(spark, data_dir, name), store or new_store(spark, name.replace("_", "-"))
    checked = csv_lines.headers(lines, schema)
    checked = store.read("headers", store.write(checked, "headers"))
    store.write(checked.where("not accepted").select("file_id", "header"), REFUSED_FILES_TABLE)
    return csv_lines.parse_lines(lines, checked, schema)


def movies_csv_scan(spark: SparkSession, data_dir: str, store: VersionStore | None = None) -> DataFrame:
    """The catalogue's CSV exports as typed rows; files with another header are refused and listed in the store."""
    return _csv_scan(spark, data_dir, tables.MOVIE_CSV_LINES, MOVIES_SCHEMA, store)


def ratings_csv_scan(spark: SparkSession, data_dir: str, store: VersionStore | None = None) -> DataFrame:
    """The rating log's CSV exports as typed rows; files with another header are refused and listed in the store."""
    return _csv_scan(spark, data_dir, tables.RATING_CSV_LINES, RATINGS_SCHEMA, store)


def dataset_load_or_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open both tables in the lasting store of ``data_dir``, ingesting a missing one, and report their row counts."""
    return open_dataset(spark, data_dir, VersionStore(spark, store_root(spark, data_dir))).report()


def ratings_version_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the current ratings as a new version and return them read back."""
    dataset = open_dataset(spark, data_dir, new_store(spark, "ratings-save"))
    return ingest.save_ratings(dataset).ratings


def ratings_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every rating row; store accepted rows for training and the rest in quarantine."""
    store = new_store(spark, "ratings-validate")
    labelled = ratings.with_status(tables.ratings(spark, data_dir))
    store.write(ratings.training_input(labelled), TRAINING_TABLE)
    store.write(labelled.where(labelled.status != "accepted"), QUARANTINE_TABLE)
    return labelled


def distinct_ratings(dataset: ingest.Dataset) -> ingest.Dataset:
    """The dataset with its ratings as a set. This takes a full write once, as appends keep them so."""
    store, version = dataset.store, dataset.ratings_version
    if store.meta(ingest.RATINGS_TABLE, version).get("distinct"):
        return dataset
    parts = store.grouping_tasks(store.folders(ingest.RATINGS_TABLE, version))
    rows = dataset.ratings.repartition(parts, *RATINGS_SCHEMA.fieldNames())
    return ingest.at_version(dataset, store.write(rows.distinct(), ingest.RATINGS_TABLE, {"distinct": True}))


def append_ratings(dataset: ingest.Dataset, entered: DataFrame, known: DataFrame | None = None) -> tuple[ingest.Dataset, DataFrame]:
    """Append rating rows made from forms to the dataset's ratings, as a set; return the new dataset and the rows added.

    Only rows that are new are written. ``known`` holds the ratings of all users in ``entered``, if the caller has them at hand.
    """
    dataset = distinct_ratings(dataset)
    added = forms.new_form_ratings(dataset.ratings if known is None else known, entered)
    version = dataset.store.append(added, ingest.RATINGS_TABLE, {"distinct": True})
    return ingest.at_version(dataset, version), added_rows(dataset.store, version)


def added_rows(store: VersionStore, version: int) -> DataFrame:
    """The ratings that ``version`` itself added, without those of earlier versions."""
    return store.spark.read.schema(RATINGS_SCHEMA).parquet(store.path(ingest.RATINGS_TABLE, version))


def submitters_ratings(dataset: ingest.Dataset, raw_forms: DataFrame) -> DataFrame:
    """The ratings of the users who sent forms, in a small table of their own; all ratings if such users are very many."""
    users = raw_forms.select(F.col("userID").try_cast("int").alias("user")).distinct()
    if row_count_at_most(users, MAX_BROADCAST_ROWS) > MAX_BROADCAST_ROWS:
        return dataset.ratings
    # Forms without a usable id make ratings without a user.
    own = dataset.ratings.join(F.broadcast(users), F.col("userID").eqNullSafe(F.col("user")), "left_semi")
    return dataset.store.read(SUBMITTERS_RATINGS_TABLE, dataset.store.write(own, SUBMITTERS_RATINGS_TABLE))


def append_forms(dataset: ingest.Dataset, raw_forms: DataFrame, known: DataFrame | None = None) -> tuple[ingest.Dataset, DataFrame]:
    """Append the accepted pairs of ``raw_forms`` to the dataset's ratings as a new version.

    Stores the rejected pairs and the ids of submitters unknown before the
    append. Returns the new dataset and the rows that were added. With the
    submitters' ratings as ``known``, the other ratings are not read.
    """
    parsed = forms.form_ratings_parse(raw_forms)
    store = dataset.store
    store.write(forms.rejected(parsed), REJECTED_PAIRS_TABLE)
    store.write(forms.new_user_ids(raw_forms, dataset.ratings if known is None else known), NEW_USERS_TABLE)
    return append_ratings(dataset, forms.accepted(parsed), known)


def ratings_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set union of the ratings and the accepted form ratings, saved as a new version."""
    dataset = open_dataset(spark, data_dir, new_store(spark, "ratings-append"))
    appended, _ = append_forms(dataset, tables.forms(spark, data_dir))
    return appended.ratings


def ratings_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the appended form ratings changed: each row that occurs more or less often than before, and by how many times."""
    dataset = open_dataset(spark, data_dir, new_store(spark, "ratings-changes"))
    appended, _ = append_forms(dataset, tables.forms(spark, data_dir))
    return dataset.store.changes(ingest.RATINGS_TABLE, dataset.ratings_version, appended.ratings_version)


def version_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings that were stored month by month, merged into few files; how many before and after is kept in the version's marker."""
    store = new_store(spark, "ratings-compaction")
    timed = F.when(F.col("timestamp") != FORM_TIMESTAMP, F.timestamp_seconds("timestamp"))
    month = F.substring(F.date_from_unix_date(F.floor(F.unix_seconds(timed) / 86_400).cast("int")).cast("string"), 1, 7)
    store.append_each(tables.ratings(spark, data_dir).withColumn("month", month), ingest.RATINGS_TABLE, "month")
    return store.read(ingest.RATINGS_TABLE, store.compact(ingest.RATINGS_TABLE))


def ratings_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current rating per user and movie after merging form ratings, saved as a new version."""
    store = new_store(spark, "ratings-upsert")
    raw_forms = tables.forms(spark, data_dir)
    merged = forms.ratings_latest_upsert(
        tables.ratings(spark, data_dir), forms.form_ratings_parse(raw_forms), raw_forms
    )
    return store.read(CURRENT_RATINGS_TABLE, store.write(merged, CURRENT_RATINGS_TABLE))


def upsert_entries(store: VersionStore, entries: DataFrame, bucket_rows: int = BUCKET_ROWS) -> int:
    """Merge rating entries into the store's current ratings, one for each user and movie; return the new version.

    Users are dealt into buckets, of up to about ``bucket_rows`` rows when the table is first written. Later calls read and write only
    the buckets of the users in ``entries``. In whatever order or however often entries come, the result is the same.
    """
    latest = store.latest(CURRENT_ENTRIES_TABLE)
    buckets = -(-entries.count() // bucket_rows) or 1 if latest is None else store.meta(CURRENT_ENTRIES_TABLE, latest)["dealt"]
    bucket = F.pmod(F.xxhash64("userID"), F.lit(buckets)).cast("int")
    if latest is None:
        touched, merged = [*range(buckets)], forms.latest_entries(entries)
    else:
        touched = sorted(row[0] for row in entries.select(bucket).distinct().collect())
        merged = forms.merged_entries(store.read_buckets(CURRENT_ENTRIES_TABLE, latest, touched), entries)
    return store.replace_buckets(merged.withColumn(BUCKET, bucket), CURRENT_ENTRIES_TABLE, touched, {"dealt": buckets})


def ratings_bucket_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current rating per user and movie, kept in buckets of users: the logged ratings first, then the forms, which rewrite only their users' buckets."""
    store, raw_forms = new_store(spark, "ratings-buckets"), tables.forms(spark, data_dir)
    upsert_entries(store, forms.logged_entries(tables.ratings(spark, data_dir)))
    merged = upsert_entries(store, forms.form_entries(forms.form_ratings_parse(raw_forms), raw_forms))
    return forms.entry_ratings(store.read(CURRENT_ENTRIES_TABLE, merged))


def dataset_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write movies and ratings as CSV files that the ingest reads back; return ``dataset`` and ``record``, the text of each row.

    Fails if the files don't give the same rows when they are read back.
    """
    folder, records = fresh_dir(spark, "csv-export"), []
    for name, table, read in (
        (ingest.MOVIES_TABLE, tables.movies(spark, data_dir), ingest.read_movies_csv),
        (ingest.RATINGS_TABLE, tables.ratings(spark, data_dir), ingest.read_ratings_csv),
    ):
        ingest.write_csv(table, f"{folder}/{name}")
        changed = count_changes(table, read(spark, f"{folder}/{name}")).limit(1).collect()
        if changed:
            raise ValueError(f"the CSV files of {name} in {folder} read back differently: {changed[0]}")
        records.append(table.select(F.lit(name).alias("dataset"), csv_lines.record(table).alias("record")))
    return records[0].unionByName(records[1])


def erase_users(spark: SparkSession, data_dir: str, asked: Column | None = None) -> DataFrame:
    """Delete the users who asked for it from stored copies of every table that names users; report what went.

    ``asked`` is a condition on column ``user``. By default those whose id is divisible by 100 count, as no table holds such
    requests. A copy's earlier version goes once the new one is complete and holds none of these users.
    """
    store, report = new_store(spark, "erase-users"), []
    gone = F.coalesce(F.col("user") % 100 == 0 if asked is None else asked, F.lit(False))
    for name, column in ((tables.MOVIE_RATINGS, "userID"), (tables.SAVED_USER_FACTORS, "id"), (tables.RATING_FORMS, "userID"), (tables.API_REQUESTS, "user_id")):
        copied = store.write(tables.read_table(spark, data_dir, name), name)
        rows = store.read(name, copied).withColumn("user", F.col(column))
        cleaned = store.write(rows.where(~gone).drop("user"), name)
        # The new version is counted by itself, to confirm what it holds.
        left = store.read(name, cleaned).withColumn("user", F.col(column)).agg(F.count(F.lit(1)), F.count(F.when(gone, 1))).first()
        removed = rows.where(gone).agg(F.countDistinct("user"), F.count(F.lit(1))).first()
        if left[1]:
            raise ValueError(f"{left[1]} rows of erased users are left in {name}")
        store.drop(name, copied)
        report.append((name, removed[0], removed[1], left[0]))
    return spark.createDataFrame(report, "table_name string, users_removed bigint, rows_removed bigint, rows_left bigint")
