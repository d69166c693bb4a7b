"""Streaming jobs: several micro-batches, restarts and repeated log rows give the batch result."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from comparing import as_multiset
from reelrank.operators import forms, requests
from reelrank.plans import reports
from reelrank.sources import tables
from reelrank.sources.versions import VersionStore
from reelrank.streaming import requests_stream


def split_log(source: str, target, name: str, parts: int):
    """Copy a table as ``parts`` files (one micro-batch each); the last repeats a few early rows."""
    table = pq.read_table(source)
    target.mkdir()
    step = max(1, table.num_rows // parts)
    for i in range(parts):
        piece = table.slice(i * step, step if i < parts - 1 else table.num_rows)
        if i == parts - 1:
            piece = pa.concat_tables([piece, table.slice(0, 5)])
        pq.write_table(piece, str(target / f"{name}-{i:03d}.parquet"))
    return str(target)


def test_recommend_stream_answers_each_request_once(spark, small_dir):
    got = requests_stream.recommend_requests_stream(spark, small_dir)
    want = reports.recommend_route_titles(spark, small_dir)
    asked = requests.on_route(tables.requests(spark, small_dir), "recommend").select("request_id", "user_id").distinct()
    want = asked.join(want, "user_id").select("request_id", "user_id", "rank", "movieID", "title", "score")
    assert as_multiset(got.collect()) == as_multiset(want.collect())


def test_recommend_answers_after_an_empty_batch_and_across_days(spark, tmp_path):
    from datetime import datetime

    # Requests and recommendations are made up for the test.
    titled = spark.createDataFrame(
        [(1, 1, 10, "A", 2.0), (1, 2, 11, "B", 1.0), (2, 1, 12, "C", 3.0)],
        "userID int, rank int, movieID int, title string, score float",
    )
    schema = "request_id bigint, user_id bigint, route string, method string, requested_at timestamp"
    day1, day2 = datetime(2024, 1, 1, 23, 59), datetime(2024, 1, 2, 0, 1)
    batches = [
        [(1, 1, "home", "GET", day1)],
        [(2, 1, "recommend", "GET", day1), (3, 2, "recommend", "GET", day2), (4, 9, "recommend", "GET", day2)],
        [(2, 1, "recommend", "GET", day1), (5, 2, "recommend", "GET", day1), (6, None, "recommend", "GET", day2)],
    ]
    sink = requests_stream.RecommendAnswers(VersionStore(spark, str(tmp_path / "store")), titled)
    for batch_id, rows in enumerate(batches):
        sink.apply(spark.createDataFrame(rows, schema), batch_id)
    sink.apply(spark.createDataFrame(batches[2], schema), 2)
    got = as_multiset(sink.result(spark).collect())
    want = as_multiset(
        [
            (2, 1, 1, 10, "A", 2.0),
            (2, 1, 2, 11, "B", 1.0),
            (3, 2, 1, 12, "C", 3.0),
            (5, 2, 1, 12, "C", 3.0),
        ]
    )
    assert got == want
