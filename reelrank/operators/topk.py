"""Top-k movies per user from latent factor tables.

Scores are dot products of a user's and a movie's vectors (double-precision
products and sum, rounded once to FLOAT). Each user's k best movies are kept,
best first, ties broken by the smaller movieID, so results are deterministic.
Movies a user has rated can be left out.

Few movies can be among the best of users whose vectors point the same way.
So users are range-partitioned by direction, and each task splits its users
into ever narrower groups: for a group, the least and greatest possible score
of every movie follow from the bounds of the group's directions, and a movie
that k others surely beat is dropped for all of them, mostly together with the
movies near it. Only the movies left are scored. This skips no movie that could be listed, and its work grows far slower
than users x movies. The movie vectors are broadcast in pieces of bounded size;
with more than one piece, a ``row_number`` window merges each user's lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.operators.sizing import broadcast_if_small
from reelrank.schemas import TOP_K

TOPK_SCHEMA = T.StructType(
    [
        T.StructField("userID", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("movieID", T.IntegerType()),
        T.StructField("score", T.FloatType()),
    ]
)

# Movies broadcast at once, about 20 bytes each.
PIECE_ROWS = 4_000_000
# Users that a task takes together, and the rated movies that they may bring along.
USERS_AT_ONCE = 65_536
SEEN_AT_ONCE = 8_000_000
# Movies with one box around their vectors.
BOX = 32
# A group is scored as it is once it has few users, few boxes of movies left, or so few pairs of both that splitting it takes longer.
GROUP_USERS = 16
GROUP_BOXES = 8
GROUP_PAIRS = 8192
# Scores held at once.
SCORES_AT_ONCE = 2_000_000
# Room for rounding in the bounds, as a part of the longest movie vector: scores that round to the same FLOAT are ties.
ROUNDING = 1e-5
# Shorter user vectors give scores below the precision of FLOAT, so that their direction doesn't settle the order.
SHORTEST = 1e-25


def select_top(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Column indices and scores of each row's ``k`` largest finite scores, best first.

    Columns are assumed to be in ascending movieID order, so among equal
    scores the smaller column (movieID) comes first. ``-inf`` marks an
    excluded movie; it is never selected. Returns arrays of shape (rows, k)
    with column -1 where a row has fewer than ``k`` candidates.
    """
    n_rows, n_cols = scores.shape
    k_eff = min(k, n_cols)
    cols_out = np.full((n_rows, k), -1, dtype=np.int64)
    vals_out = np.full((n_rows, k), -np.inf, dtype=np.float32)
    if k_eff == 0 or n_rows == 0:
        return cols_out, vals_out
    # One integer orders by score, then by column: the bits of a FLOAT sort like its value once negative ones are flipped.
    scores = scores.astype(np.float32, copy=False) + np.float32(0)  # -0 becomes 0
    bits = scores.view(np.int32)
    keys = np.where(bits < 0, bits ^ 0x7FFFFFFF, bits).astype(np.int64) << 32
    keys += 0xFFFFFFFF - np.arange(n_cols, dtype=np.int64)
    if k_eff < n_cols:
        keys = np.partition(keys, n_cols - k_eff, axis=1)[:, n_cols - k_eff :]
    cols = 0xFFFFFFFF - (np.sort(keys, axis=1)[:, ::-1] & 0xFFFFFFFF)
    vals = np.take_along_axis(scores, cols, axis=1)
    cols[~np.isfinite(vals)] = -1
    cols_out[:, :k_eff] = cols
    vals_out[:, :k_eff] = vals
    return cols_out, vals_out


def _vectors(column: pa.ChunkedArray | pa.Array, rank: int) -> np.ndarray:
    """A column of lists of ``rank`` numbers as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), rank)


class Catalogue:
    """Movies ready to be ranked for groups of users. Vectors that stand side by side should be near each other.

    Each run of ``BOX`` movies has a box around its vectors, so most movies are dropped with their whole box.
    """

    def __init__(self, ids: np.ndarray, features: np.ndarray):
        usable = np.isfinite(features).all(axis=1)
        self.ids, self.features = ids[usable], features[usable]
        self.coarse = self.features.astype(np.float32, copy=False)
        starts = np.arange(0, len(self.ids), BOX)
        low = np.minimum.reduceat(self.features, starts, axis=0).astype(np.float32) if len(starts) else np.zeros((0, features.shape[1]), dtype=np.float32)
        high = np.maximum.reduceat(self.features, starts, axis=0).astype(np.float32) if len(starts) else low
        self.middle, self.half = (low + high) / 2, (high - low) / 2
        self.slack = ROUNDING * math.sqrt((np.maximum(np.abs(low), np.abs(high)) ** 2).sum(axis=1).max(initial=0.0))

    def members(self, boxes: np.ndarray) -> np.ndarray:
        places = (boxes[:, None] * BOX + np.arange(BOX)).ravel()
        return places[places < len(self.ids)]

    def best(self, users: np.ndarray, k: int, seen: np.ndarray, seen_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Movie ids and scores (-inf: none) of each user's ``k`` best; user i has rated ``seen[seen_start[i]:seen_start[i + 1]]``."""
        movies = np.zeros((len(users), k), dtype=np.int64)
        scores = np.full((len(users), k), -np.inf, dtype=np.float32)
        if len(self.ids) == 0:
            return movies, scores
        n_seen = np.diff(seen_start)
        length = np.sqrt((users**2).sum(axis=1))
        directions = (users / np.maximum(length, SHORTEST)[:, None]).astype(np.float32)

        def score(group: np.ndarray, left: np.ndarray) -> None:
            left = left[np.argsort(self.ids[left], kind="stable")]
            ids, features = self.ids[left], self.features[left].astype(np.float64).T
            step = max(1, SCORES_AT_ONCE // len(left))
            for rows in (group[i : i + step] for i in range(0, len(group), step)):
                found = (users[rows] @ features).astype(np.float32)
                counts = n_seen[rows]
                if counts.any():
                    owner = np.repeat(np.arange(len(rows)), counts)
                    first = np.cumsum(counts) - counts
                    rated = seen[np.arange(counts.sum()) + np.repeat(seen_start[rows] - first, counts)]
                    at = np.minimum(np.searchsorted(ids, rated), len(ids) - 1)
                    hit = ids[at] == rated
                    found[owner[hit], at[hit]] = -np.inf
                cols, scores[rows] = select_top(found, k)
                movies[rows] = ids[cols]

        zero = np.flatnonzero(length == 0)
        if len(zero):
            # All scores of a zero vector are equal, so the smallest ids are its best.
            by_id = np.argsort(self.ids, kind="stable")
            for wanted in np.unique(n_seen[zero]):
                score(zero[n_seen[zero] == wanted], by_id[: k + wanted])
        short = np.flatnonzero((length > 0) & (length < SHORTEST))
        if len(short):
            score(short, np.arange(len(self.ids)))
        groups = [(np.flatnonzero(length >= SHORTEST), np.arange(len(self.middle)))]
        while groups:
            group, boxes = groups.pop()
            if len(group) == 0:
                continue
            low, high = directions[group].min(axis=0), directions[group].max(axis=0)
            centre, reach = (low + high) / 2, (high - low) / 2
            wanted = k + int(n_seen[group].max())
            middle, half = self.middle[boxes], self.half[boxes]
            most = middle @ centre + half @ (np.abs(centre) + reach) + np.abs(middle) @ reach
            # What the movies of the most promising boxes reach for every user of the group, the others must be able to reach.
            tried = wanted // BOX + 8
            if tried < len(boxes):
                vectors = self.coarse[self.members(boxes[np.argpartition(most, -tried)[-tried:]])]
                least = vectors @ centre - np.abs(vectors) @ reach
                bar = np.partition(least, -wanted)[-wanted] - self.slack
                boxes = boxes[most >= bar]
            if len(group) > GROUP_USERS and len(boxes) > GROUP_BOXES and len(group) * len(boxes) > GROUP_PAIRS:
                cut = len(group) // 2
                order = np.argpartition(directions[group, np.argmax(reach)], cut)
                groups += [(group[order[:cut]], boxes), (group[order[cut:]], boxes)]
                continue
            left = self.members(boxes)
            if wanted < len(left):
                vectors = self.coarse[left]
                middle, spread = vectors @ centre, np.abs(vectors) @ reach
                bar = np.partition(middle - spread, -wanted)[-wanted] - self.slack
                left = left[middle + spread >= bar]
            score(group, left)
        return movies, scores


def _ranked(batches: list[pa.RecordBatch], catalogue: Catalogue, k: int, rank: int) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches)
    ids, users = table["id"].to_numpy(), _vectors(table["features"], rank).astype(np.float64)
    seen, seen_start = np.zeros(0, dtype=np.int64), np.zeros(len(ids) + 1, dtype=np.int64)
    if "seen" in table.column_names:
        lists = table["seen"].combine_chunks()
        seen = lists.flatten().to_numpy(zero_copy_only=False)
        seen_start[1:] = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    # Users without a usable vector have no scores.
    usable = np.isfinite(users).all(axis=1)
    users[~usable] = 0
    movies, scores = catalogue.best(users, k, seen, seen_start)
    keep = np.isfinite(scores) & usable[:, None]
    columns = [np.repeat(ids, k).reshape(-1, k), np.tile(np.arange(1, k + 1), (len(ids), 1)), movies]
    arrays = [pa.array(column[keep].astype(np.int32)) for column in columns]
    return pa.RecordBatch.from_arrays([*arrays, pa.array(scores[keep])], names=TOPK_SCHEMA.fieldNames())


def nearness_key(features: str, rank: int, scale: F.Column | None = None) -> F.Column:
    """A number that is mostly near for near vectors: the leading bits of their entries, interleaved.

    Entries are divided by ``scale``, or by the vector's length, so that only its direction counts.
    """
    entries = min(rank, 12)
    bits = min(10, 60 // max(1, entries))
    values = [F.col(features)[i].cast(T.DoubleType()) for i in range(entries)]
    if scale is None:
        scale = F.sqrt(reduce(lambda total, x: total + x * x, values, F.lit(0.0)))
    middle = 2 ** (bits - 1)
    steps = [F.coalesce(F.floor(F.try_divide(x, scale) * (middle - 0.01) + middle).try_cast(T.LongType()), F.lit(0)) for x in values]
    places = [(step, bit) for bit in reversed(range(bits)) for step in steps]
    parts = [
        F.shiftleft(F.shiftright(step, bit).bitwiseAND(F.lit(1)), len(places) - 1 - i) for i, (step, bit) in enumerate(places)
    ]
    return reduce(lambda total, x: total + x, parts, F.lit(0).cast(T.LongType()))


def recommend(
    user_factors: DataFrame,
    item_factors: DataFrame,
    k: int = TOP_K,
    rated: DataFrame | None = None,
    rank: int | None = None,
) -> DataFrame:
    """``userID, rank, movieID, score``: each user's ``k`` best movies, best first.

    ``user_factors`` and ``item_factors`` are ``id, features`` tables. Every
    user gets ``min(k, candidates)`` rows. ``rated`` (``userID, movieID``),
    when given, removes each user's rated movies from their candidates.
    """
    spark = user_factors.sparkSession
    if rank is None:
        first = item_factors.select(F.size("features").alias("n")).limit(1).collect()
        rank = int(first[0]["n"]) if first else 0
    n_users, n_items = user_factors.count(), item_factors.count()
    if n_users == 0 or n_items == 0:
        return spark.createDataFrame([], TOPK_SCHEMA)
    users = user_factors.select(F.col("id").cast(T.IntegerType()).alias("id"), "features")
    with_seen = rated is not None
    if with_seen:
        # A user's rated set is bounded by the catalogue size.
        seen = (
            rated.where(F.col("movieID").isNotNull())
            .groupBy(F.col("userID").alias("id"))
            .agg(F.collect_set("movieID").alias("seen"))
        )
        users = users.join(seen, "id", "left")
    slots = spark.sparkContext.defaultParallelism
    parts = max(math.ceil(n_users / USERS_AT_ONCE), min(slots, math.ceil(n_users / 4096)))
    users = users.repartitionByRange(parts, nearness_key("features", rank))

    def best_of(piece: DataFrame) -> DataFrame:
        movies = piece.orderBy(nearness_key("features", rank, F.lit(longest))).toArrow()
        held = spark.sparkContext.broadcast((movies["id"].to_numpy(), _vectors(movies["features"], rank)))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            catalogue, waiting, n_rows, n_seen = None, [], 0, 0
            for batch in batches:
                catalogue = catalogue or Catalogue(*held.value)
                waiting.append(batch)
                n_rows += batch.num_rows
                n_seen += len(batch["seen"].flatten()) if with_seen else 0
                if n_rows >= USERS_AT_ONCE or n_seen >= SEEN_AT_ONCE:
                    yield _ranked(waiting, catalogue, k, rank)
                    waiting, n_rows, n_seen = [], 0, 0
            if n_rows:
                yield _ranked(waiting, catalogue, k, rank)

        return users.mapInArrow(run, TOPK_SCHEMA)

    items = item_factors.select(F.col("id").cast(T.IntegerType()).alias("id"), "features")
    longest = items.agg(F.max(F.array_max(F.transform("features", F.abs)))).first()[0]
    n_pieces = math.ceil(n_items / PIECE_ROWS)
    if n_pieces == 1:
        return best_of(items)
    piece_of = F.pmod(F.xxhash64("id"), F.lit(n_pieces))
    scored = reduce(DataFrame.unionByName, [best_of(items.where(piece_of == i)) for i in range(n_pieces)])
    best = Window.partitionBy("userID").orderBy(F.col("score").desc(), F.col("movieID").asc())
    return (
        scored.withColumn("rank", F.row_number().over(best).cast(T.IntegerType()))
        .where(F.col("rank") <= k)
        .select("userID", "rank", "movieID", "score")
    )


def nested(recommendations: DataFrame) -> DataFrame:
    """``userID, recommendations``: a user's rows as an ordered ARRAY<STRUCT<movieID, rating>>."""
    ranked = F.array_sort(F.collect_list(F.struct("rank", "movieID", F.col("score").alias("rating"))))
    return recommendations.groupBy("userID").agg(
        F.transform(ranked, lambda x: F.struct(x["movieID"].alias("movieID"), x["rating"].alias("rating"))).alias(
            "recommendations"
        )
    )


def coverage(recommendations: DataFrame) -> DataFrame:
    """``movieID, n_users, n_first``: users holding each movie in their list, and at rank 1."""
    return recommendations.groupBy("movieID").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count(F.when(F.col("rank") == 1, 1)).alias("n_first"),
    )


def similar_movies(item_factors: DataFrame, k: int = TOP_K) -> DataFrame:
    """``movieID, rank, similar_movieID, similarity``: the ``k`` movies at the least angle to each movie.

    The top-k runs over vectors of length one, where a dot product is the cosine. A movie may be among its
    own candidates, so one more is taken. Movies whose features are all zero have no direction and are left out.
    """
    features = F.transform("features", lambda x: x.cast(T.DoubleType()))
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    unit = (
        item_factors.select("id", features.alias("features"))
        .withColumn("length", length)
        .where("length > 0")
        .select("id", F.transform("features", lambda x: x / F.col("length")).alias("features"))
    )
    near = recommend(unit, unit, k + 1).where("userID != movieID").select(F.col("userID").alias("id"), "movieID")
    other = broadcast_if_small(unit.select(F.col("id").alias("movieID"), F.col("features").alias("other")))
    cosine = F.aggregate(F.zip_with("features", "other", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    order = Window.partitionBy("id").orderBy(F.col("similarity").desc(), "movieID")
    return (
        near.join(unit, "id")
        .join(other, "movieID")
        .withColumn("similarity", cosine)
        .withColumn("rank", F.row_number().over(order).cast(T.IntegerType()))
        .where(F.col("rank") <= k)
        .select(F.col("id").cast(T.IntegerType()).alias("movieID"), "rank", F.col("movieID").alias("similar_movieID"), "similarity")
    )


def with_titles(recommendations: DataFrame, titles: DataFrame) -> DataFrame:
    """Recommendations with the movie's title (``movieID, title``), NULL when unlisted."""
    return recommendations.join(titles, "movieID", "left")


_SCORES_SQL = """
SELECT CAST(u.id AS INTEGER) AS userID, CAST(m.id AS INTEGER) AS movieID,
       CAST(list_sum([CAST(u.features[i] AS DOUBLE) * CAST(m.features[i] AS DOUBLE)
                      FOR i IN range(1, len(u.features) + 1)]) AS FLOAT) AS score
FROM saved_user_factors u, saved_item_factors m
"""

# Ties are broken by the smaller movieID, as ``recommend`` does.
RECOMMEND_ALL_USERS_SQL = f"""
SELECT userID, CAST(rank AS INTEGER) AS rank, movieID, score FROM (
  SELECT *, row_number() OVER (PARTITION BY userID ORDER BY score DESC, movieID) AS rank
  FROM ({_SCORES_SQL})) WHERE rank <= 5
"""

RECOMMEND_UNRATED_SQL = f"""
SELECT userID, CAST(rank AS INTEGER) AS rank, movieID, score FROM (
  SELECT *, row_number() OVER (PARTITION BY userID ORDER BY score DESC, movieID) AS rank
  FROM ({_SCORES_SQL}) s
  WHERE NOT EXISTS (SELECT 1 FROM movie_ratings r WHERE r.userID = s.userID AND r.movieID = s.movieID))
WHERE rank <= 5
"""

RECOMMENDATION_COVERAGE_SQL = f"""
SELECT movieID, count(*) AS n_users, count(*) FILTER (WHERE rank = 1) AS n_first
FROM ({RECOMMEND_ALL_USERS_SQL}) GROUP BY movieID
"""

RECOMMEND_ROUTE_TITLES_SQL = f"""
WITH t AS (SELECT CAST(movieID AS INTEGER) AS movieID, min(title) AS title FROM movie_catalog
           WHERE movieID IS NOT NULL GROUP BY 1)
SELECT CAST(r.userID AS BIGINT) AS user_id, r.rank, r.movieID, t.title, r.score
FROM ({RECOMMEND_ALL_USERS_SQL}) r LEFT JOIN t ON r.movieID = t.movieID
WHERE r.userID IN (SELECT user_id FROM api_requests WHERE route = 'recommend')
"""
