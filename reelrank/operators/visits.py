"""Visits in the request log: sessions per user, how many go on at once, who returns, and what came before a rating form.

One account can send a large share of all requests. So nothing here orders all rows of a user in one task: rows are
first reduced within a user's day, or within a minute, and only these few results are put in order per user or day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.times import utc_day
from reelrank.operators.forms import unique_forms
from reelrank.operators.requests import on_route, unique_requests
from reelrank.operators.sketches import LOG_BUCKETS

#: A longer pause than this between two requests ends a session.
PAUSE = "interval 30 minutes"


def _joined(spans: DataFrame, *groups: str) -> DataFrame:
    """Spans of a group that follow each other within ``PAUSE`` as one: from its first start to its last end, requests added up.

    Spans of one group must not overlap.
    """
    order = Window.partitionBy(*groups).orderBy("session_start", "session_end")
    late = F.col("session_start") > F.lag("session_end").over(order) + F.expr(PAUSE)
    number = F.sum(F.coalesce(late, F.lit(False)).cast("int")).over(order)
    return (
        spans.withColumn("number", number)
        .groupBy(*groups, "number")
        .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("requests").alias("requests"))
        .drop("number")
    )


def day_sessions(requests: DataFrame) -> DataFrame:
    """``user_id, day`` and the sessions within each UTC day; ``requests`` has one row per request."""
    moments = requests.groupBy("user_id", utc_day("requested_at").alias("day"), "requested_at").agg(F.count(F.lit(1)).alias("requests"))
    return _joined(moments.withColumn("session_start", F.col("requested_at")).withColumnRenamed("requested_at", "session_end"), "user_id", "day")


def whole_sessions(by_day: DataFrame) -> DataFrame:
    """Sessions from those within days, of which a user has 48 a day at most."""
    return _joined(by_day, "user_id").select("user_id", "session_start", "session_end", "requests")


def sessions(requests: DataFrame) -> DataFrame:
    """``user_id, session_start, session_end, requests`` of every visit; a request logged twice counts once."""
    return whole_sessions(day_sessions(unique_requests(requests.where(F.col("user_id").isNotNull()), "user_id", "requested_at")))


def _midnight(day: Column) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86_400)


def peak_concurrent_sessions(visits: DataFrame) -> DataFrame:
    """Per UTC day with an active session: the largest number active at one moment, and the first such moment.

    Sessions that run past midnight count as starting there. Starts and ends are added up within each minute, and then over the
    minutes of a day, so the running count never puts a whole day's moments in one task.
    """
    first, last = utc_day("session_start"), utc_day("session_end")
    days = visits.select("session_start", "session_end", F.explode(F.sequence(first, last)).alias("day"))
    starts = days.select("day", F.greatest("session_start", _midnight(F.col("day"))).alias("at"), F.lit(0).alias("kind"))
    ends = visits.select(last.alias("day"), F.col("session_end").alias("at"), F.lit(1).alias("kind"))
    step = F.when(F.col("kind") == 0, 1).otherwise(-1)
    # At one moment, starts count before ends, because a session is still active when it ends.
    moments = starts.unionByName(ends).groupBy("day", F.date_trunc("minute", "at").alias("minute"), "at", "kind").agg(F.sum(step).alias("change"))
    minutes = moments.groupBy("day", "minute").agg(F.sum("change").alias("change"))
    before = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = minutes.select("day", "minute", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    running = F.sum("change").over(Window.partitionBy("day", "minute").orderBy("at", "kind"))
    active = moments.withColumn("running", running).join(carried, ["day", "minute"]).where("kind = 0").select("day", "at", (F.col("running") + F.col("carried")).alias("active"))
    peak = F.max(F.struct("active", (-F.unix_micros("at")).alias("early")))
    return active.groupBy("day").agg(peak.alias("peak")).select("day", F.col("peak.active").alias("peak_sessions"), F.timestamp_micros(-F.col("peak.early")).alias("peak_at"))


PEAK_CONCURRENT_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT request_id, user_id, requested_at AS t FROM api_requests WHERE user_id IS NOT NULL),
g AS (SELECT *, coalesce(t > lag(t) OVER (PARTITION BY user_id ORDER BY t) + INTERVAL 30 MINUTE, false)::INT AS fresh FROM r),
n AS (SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY t) AS k FROM g),
s AS (SELECT min(t) AS a, max(t) AS b FROM n GROUP BY user_id, k),
d AS (SELECT CAST(timezone('UTC', a) AS DATE) + CAST(i AS INTEGER) AS day, a, b FROM s,
      range(0, 1 + date_diff('day', CAST(timezone('UTC', a) AS DATE), CAST(timezone('UTC', b) AS DATE))) AS x(i)),
m AS (SELECT DISTINCT day, greatest(a, timezone('UTC', CAST(day AS TIMESTAMP))) AS t FROM d),
c AS (SELECT day, t, (SELECT count(*) FROM s WHERE a <= t AND b >= t) AS n FROM m)
SELECT day, max(n) AS peak_sessions, arg_max(t, (n, -epoch_us(t))) AS peak_at FROM c GROUP BY day
"""


def request_retention(requests: DataFrame) -> DataFrame:
    """Per week in which users first came, and week since: how many of them made a request then, and their share.

    Weeks begin on Monday, UTC. A user's weeks are gathered in one set, so users are counted without a second distinct pass.
    """
    day = F.unix_date(utc_day("requested_at"))
    weeks = requests.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.collect_set(F.floor((day + 3) / 7).cast("int")).alias("weeks"))
    visits = weeks.select(F.array_min("weeks").alias("first"), F.explode("weeks").alias("week"))
    users = visits.groupBy("first", "week").agg(F.count(F.lit(1)).alias("users"))
    everyone = F.max("users").over(Window.partitionBy("first"))  # all of them came in their first week
    return users.withColumn("cohort_users", everyone).select(
        F.date_from_unix_date(F.col("first") * 7 - 3).alias("cohort_week"),
        (F.col("week") - F.col("first")).alias("weeks_since"),
        "users",
        "cohort_users",
        (F.col("users") / F.col("cohort_users")).alias("share"),
    )


REQUEST_RETENTION_SQL = """
WITH r AS (SELECT DISTINCT user_id, date_trunc('week', timezone('UTC', requested_at))::DATE AS week FROM api_requests WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(week) AS first FROM r GROUP BY 1),
n AS (SELECT first, count(*) AS everyone FROM c GROUP BY 1)
SELECT first AS cohort_week, CAST(date_diff('day', first, week) // 7 AS INTEGER) AS weeks_since,
       count(*) AS users, any_value(everyone) AS cohort_users, count(*) / any_value(everyone) AS share
FROM r JOIN c USING (user_id) JOIN n USING (first) GROUP BY first, week
"""


def form_last_recommendation(forms: DataFrame, requests: DataFrame) -> DataFrame:
    """Each form with the last recommend request that its user made before it, or NULLs.

    Forms and requests are put in order within a user's day. Where that day has no earlier request, the last one of the
    days before counts, which is carried forward over one row per user and day.
    """
    asked = unique_requests(on_route(requests, "recommend").where(F.col("user_id").isNotNull()), "user_id", "requested_at")
    asked = asked.select(F.col("user_id").alias("userID"), F.col("requested_at").alias("at"), F.lit(1).alias("kind"), F.lit(None).cast("bigint").alias("form_id"), F.struct("requested_at", "request_id").alias("request"))
    sent = unique_forms(forms).select("userID", F.col("submitted_at").alias("at"), F.lit(0).alias("kind"), "form_id", F.lit(None).cast(asked.schema["request"].dataType).alias("request"))
    # A request at the very moment of a form comes after it; of several at one moment, the greatest id comes last.
    events = asked.unionByName(sent).withColumn("day", utc_day("at"))
    within = Window.partitionBy("userID", "day").orderBy("at", "kind", "request.request_id").rowsBetween(Window.unboundedPreceding, 0)
    days = events.groupBy("userID", "day").agg(F.max("request").alias("latest"))
    earlier = Window.partitionBy("userID").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("userID", "day", F.last("latest", ignorenulls=True).over(earlier).alias("carried"))
    found = events.withColumn("request", F.last("request", ignorenulls=True).over(within)).where("kind = 0").join(carried, ["userID", "day"])
    request = F.coalesce("request", "carried")
    return found.select("form_id", "userID", F.col("at").alias("submitted_at"), request["request_id"].alias("request_id"), request["requested_at"].alias("requested_at"))


FORM_LAST_RECOMMENDATION_SQL = """
WITH f AS (SELECT DISTINCT form_id, userID, submitted_at FROM rating_forms),
r AS (SELECT DISTINCT request_id, user_id, requested_at FROM api_requests WHERE route = 'recommend')
SELECT form_id, userID, submitted_at, arg_max(request_id, (requested_at, request_id)) AS request_id, max(requested_at) AS requested_at
FROM f LEFT JOIN r ON user_id = userID AND requested_at < submitted_at GROUP BY 1, 2, 3
"""


def traffic_cube(requests: DataFrame) -> DataFrame:
    """Requests and approximate users at every level of day, route and method; a dimension summed over is NULL.

    The log is read once. It shrinks to one row with a sketch of its users for each finest combination, and all subtotals come
    from merging those.
    """
    finest = unique_requests(requests, "requested_at", "route", "method", "user_id").groupBy(utc_day("requested_at").alias("day"), "route", "method").agg(
        F.count(F.lit(1)).alias("requests"), F.hll_sketch_agg("user_id", F.lit(LOG_BUCKETS)).alias("users")
    )
    users = F.hll_sketch_estimate(F.hll_union_agg("users"))
    return finest.cube("day", "route", "method").agg(F.sum("requests").alias("requests"), F.coalesce(users, F.lit(0)).cast("bigint").alias("approx_users"))
