"""Streaming jobs over the request log: answering recommend requests and route counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.times import utc_day
from reelrank.operators import catalog, topk, visits
from reelrank.operators.sizing import broadcast_if_small
from reelrank.sources import tables
from reelrank.sources.versions import VersionStore
from reelrank.streaming.incremental import PART, IncrementalAggregate, in_parts, partitions_of
from reelrank.streaming.runner import lasting_store, run_batches, stream_table

ANSWERS = "recommend_answers"
BATCH = "batch_id"
WINDOW = "5 minutes"
SESSION_SCHEMA = "user_id bigint, session_start timestamp, session_end timestamp, requests bigint"

ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("movieID", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("score", T.FloatType()),
    ]
)


class RecommendAnswers:
    """Answers each recommend request once from stored, titled recommendations."""

    def __init__(self, store: VersionStore, titled: DataFrame):
        self.store = store
        self.titled = titled.select(
            F.col("userID").cast(T.LongType()).alias("user_id"), "rank", "movieID", "title", "score"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        if store.committed(ANSWERS, batch_id=batch_id):
            return
        asked = (
            batch.where((F.col("route") == "recommend") & F.col("user_id").isNotNull())
            .select("request_id", "user_id", utc_day("requested_at").alias(PART))
            .dropDuplicates(["request_id"])
        )
        answered = store.read_all(ANSWERS)
        if answered is not None:
            # Rows logged twice, even in different batches, are answered once.
            # Copies share their request time, so only this batch's days of
            # answers are read (the answers are partitioned by request day).
            answered = answered.where(in_parts(partitions_of(asked)))
            keys = broadcast_if_small(asked.select("request_id"))
            seen = answered.select("request_id").join(keys, "request_id", "left_semi").distinct()
            asked = asked.join(seen, "request_id", "left_anti")
        answers = broadcast_if_small(asked).join(self.titled, "user_id").select(*ANSWER_SCHEMA.fieldNames(), PART)
        store.write_partitioned(answers, ANSWERS, [PART], {BATCH: batch_id})

    def result(self, spark: SparkSession) -> DataFrame:
        rows = self.store.read_all(ANSWERS)
        if rows is None:
            return spark.createDataFrame([], ANSWER_SCHEMA)
        return rows.select(*ANSWER_SCHEMA.fieldNames())


def recommend_requests_stream(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Answer every recommend request of the request log, read as a stream, exactly once."""
    from reelrank.plans.modeling import import_saved_model, recommend, store_recommendations

    store = lasting_store(spark, "recommend-stream", data_dir, tables.API_REQUESTS)
    source = import_saved_model(spark, data_dir, store)
    titled = topk.with_titles(recommend(source), catalog.movie_titles(tables.movies(spark, data_dir)))
    stored = store_recommendations(store, titled, source, "recommended_titles")
    sink = RecommendAnswers(store, stored)
    stream = stream_table(spark, data_dir, tables.API_REQUESTS, max_files_per_trigger)
    run_batches(stream, sink.apply, f"{store.root}/_checkpoints/recommend_requests")
    return sink.result(spark)


def request_facts(batch: DataFrame) -> DataFrame:
    """One fact per request: its route and five-minute window of request time."""
    return batch.select(
        "request_id",
        "route",
        "user_id",
        F.window("requested_at", WINDOW).start.alias("window_start"),
    )


def window_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy("window_start", "route").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("user_id").alias("users")
    )


def route_window_counts(spark: SparkSession, request_stream: DataFrame, store: VersionStore) -> DataFrame:
    """Consume ``request_stream`` into exact per-route five-minute counts."""
    counts = IncrementalAggregate(
        store,
        "route_windows",
        ["request_id"],
        ["window_start", "route"],
        window_totals,
        lambda f: utc_day(f["window_start"]),
    )
    run_batches(
        request_stream,
        lambda batch, batch_id: counts.apply(request_facts(batch), batch_id),
        f"{store.root}/_checkpoints/route_windows",
    )
    return counts.result().select("window_start", "route", "requests", "users")


def route_counts_windowed_stream(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Requests and distinct users per route and five-minute window, from the log as a stream."""
    store = lasting_store(spark, "route-windows", data_dir, tables.API_REQUESTS)
    stream = stream_table(spark, data_dir, tables.API_REQUESTS, max_files_per_trigger)
    return route_window_counts(spark, stream, store)


def user_sessions(spark: SparkSession, request_stream: DataFrame, store: VersionStore) -> DataFrame:
    """Consume ``request_stream`` into sessions per user.

    What is kept up to date are the sessions within a user's day. A late row only changes those of its own day, whatever it
    joins or splits there, and days are joined when the result is read. So no row is ever too late.
    """
    visited = IncrementalAggregate(store, "visits", ["request_id"], ["user_id", "day"], visits.day_sessions, lambda f: f["day"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        known = batch.where(F.col("user_id").isNotNull())
        visited.apply(known.select("request_id", "user_id", "requested_at", utc_day("requested_at").alias("day")), batch_id)

    run_batches(request_stream, apply, f"{store.root}/_checkpoints/visits")
    found = visited.result()
    return spark.createDataFrame([], SESSION_SCHEMA) if found is None else visits.whole_sessions(found)


def session_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Visits per user from the request log as a stream: first and last request, and how many there were."""
    store = lasting_store(spark, "sessions", data_dir, tables.API_REQUESTS)
    return user_sessions(spark, stream_table(spark, data_dir, tables.API_REQUESTS, max_files_per_trigger), store)
