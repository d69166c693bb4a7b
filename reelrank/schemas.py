"""Fixed schemas of the movie and rating tables, and the model's parameters.

The raw exports may carry wider integer types (BIGINT ids) or differently
cased column names; the ingest jobs map them onto these schemas by name,
ignoring case, and turn values that do not fit into NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movieID", T.IntegerType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("genres", T.StringType(), True),
    ]
)

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("userID", T.IntegerType(), True),
        T.StructField("movieID", T.IntegerType(), True),
        T.StructField("rating", T.FloatType(), True),
        T.StructField("timestamp", T.IntegerType(), True),
    ]
)

FACTORS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType(), True),
        T.StructField("features", T.ArrayType(T.FloatType(), True), True),
    ]
)

RECOMMENDATION_STRUCT = T.StructType(
    [
        T.StructField("movieID", T.IntegerType(), True),
        T.StructField("rating", T.FloatType(), True),
    ]
)

# Timestamp value that marks a rating entered through the rating form.
FORM_TIMESTAMP = -1

# Number of recommendations served per user.
TOP_K = 5

# Training parameters of the factor model: rank 4, 5 iterations,
# regularisation 0.01 (scaled by each id's rating count), fixed seed.
ALS_PARAMS = {
    "rank": 4,
    "maxIter": 5,
    "regParam": 0.01,
    "seed": 42,
    "numUserBlocks": 10,
    "numItemBlocks": 10,
    "implicitPrefs": False,
    "nonnegative": False,
}

# Genre text that means "no genre" in the catalogue.
NO_GENRES = "(no genres listed)"
