"""Visits, their peak, returning users and the last recommendation, against plain loops over made-up requests."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest

from comparing import as_multiset
from reelrank.operators import visits
from reelrank.operators.requests import unique_requests
from reelrank.sources import tables
from reelrank.sources.versions import VersionStore
from reelrank.streaming import requests_stream

START = datetime(2025, 1, 1, 22, 0, tzinfo=timezone.utc)
REQUESTS = "request_id bigint, user_id bigint, route string, method string, requested_at timestamp"


@pytest.fixture(scope="module")
def log(spark):
    """Requests around midnight, many at one moment or exactly half an hour apart, some logged twice."""
    draw = random.Random(5)
    rows = [(i, draw.choice([None, 1, 1, 1, 2, 3, 4]), draw.choice(["recommend", "home"]), draw.choice(["GET", "POST"]), START + timedelta(minutes=draw.choice([5, 10]) * draw.randrange(600))) for i in range(260)]
    return rows, spark.createDataFrame(rows + rows[::9], REQUESTS).repartition(5)


def plain_sessions(rows) -> list[tuple]:
    by_user = defaultdict(list)
    for _, user, _, _, at in rows:
        if user is not None:
            by_user[user].append(at)
    found = []
    for user, times in by_user.items():
        for at in sorted(times):
            if found and found[-1][0] == user and at - found[-1][2] <= timedelta(minutes=30):
                found[-1] = (user, found[-1][1], at, found[-1][3] + 1)
            else:
                found.append((user, at, at, 1))
    return found


def bare(rows) -> list[tuple]:
    return [tuple(x.replace(tzinfo=None) if isinstance(x, datetime) else x for x in row) for row in rows]


def test_sessions_and_their_peak(log):
    rows, requests = log
    wanted = bare(plain_sessions(rows))
    found = visits.sessions(requests)
    assert sorted(map(tuple, found.collect())) == sorted(wanted)
    peaks = {}
    minutes = [START.replace(tzinfo=None) + timedelta(minutes=k) for k in range(-120, 7000)]
    for minute in minutes:
        active = sum(a <= minute <= b for _, a, b, _ in wanted)
        if active and active > peaks.get(minute.date(), (0,))[0]:
            peaks[minute.date()] = (active, minute)
    assert sorted(map(tuple, visits.peak_concurrent_sessions(found).collect())) == sorted((day, *peak) for day, peak in peaks.items())


def test_a_stream_of_late_and_repeated_requests_gives_the_same_sessions(spark, log, tmp_path):
    rows, requests = log
    for part in range(3):  # each file is one batch; rows come in any order
        requests.where(f"request_id % 3 = {part}").unionByName(requests.limit(4)).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    store = VersionStore(spark, str(tmp_path / "store"))
    for _ in range(2):  # the second run finds nothing new
        stream = spark.readStream.schema(REQUESTS).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
        assert sorted(map(tuple, requests_stream.user_sessions(spark, stream, store).collect())) == sorted(bare(plain_sessions(rows)))


def test_forms_find_the_last_request_before_them(spark, log):
    rows, requests = log
    draw = random.Random(7)
    forms = [(i, draw.choice([1, 2, 3, 9]), START + timedelta(minutes=5 * draw.randrange(-10, 1300))) for i in range(150)]
    table = spark.createDataFrame([(*form, ["1", "2"], form[2]) for form in forms + forms[:20]], "form_id bigint, userID bigint, submitted_at timestamp, fields array<string>, received_at timestamp")
    wanted = []
    for form_id, user, at in forms:
        before = max(((t, i) for i, u, route, _, t in rows if u == user and route == "recommend" and t < at), default=(None, None))
        wanted.append((form_id, user, at, before[1], before[0]))
    assert as_multiset(visits.form_last_recommendation(table, requests).collect()) == as_multiset(bare(wanted))


def test_subtotals_of_traffic(spark, small_dir, log):
    for requests in (log[1], tables.requests(spark, small_dir)):
        rows = unique_requests(requests, "user_id", "route", "method", "requested_at").collect()
        wanted = defaultdict(lambda: [0, set()])
        for row in rows:
            values = (row.requested_at.date(), row.route, row.method)
            for level in range(8):
                group = wanted[tuple(value if level >> k & 1 else None for k, value in enumerate(values))]
                group[0] += 1
                group[1] |= {row.user_id} - {None}
        found = {(row.day, row.route, row.method): row for row in visits.traffic_cube(requests).collect()}
        assert found.keys() == wanted.keys()
        for group, (count, users) in wanted.items():
            assert found[group].requests == count and abs(found[group].approx_users - len(users)) <= max(1, 0.05 * len(users))


def test_returning_users(log):
    rows, requests = log
    weeks = defaultdict(set)
    for _, user, _, _, at in rows:
        if user is not None:
            weeks[user].add(at.date() - timedelta(days=at.weekday()))
    wanted = []
    for first in {min(own) for own in weeks.values()}:
        cohort = [own for own in weeks.values() if min(own) == first]
        for week in set().union(*cohort):
            users = sum(week in own for own in cohort)
            wanted.append((first, (week - first).days // 7, users, len(cohort), users / len(cohort)))
    assert isinstance(wanted[0][0], date)
    assert as_multiset(visits.request_retention(requests).collect()) == as_multiset(wanted)
