"""Size checks that guard broadcast joins.

A side is broadcast only after counting that it is below a row bound; the
count stops at the bound (``limit``), so the check costs at most that many
rows of work. Above the bound the join is left to the planner: a shuffled
join, split by adaptive execution where one key is hot.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a dimension table (catalogue titles, item factors) that may be
# copied to every executor: ~100 bytes a row keeps this under ~200 MB.
MAX_BROADCAST_ROWS = 2_000_000
# Rows that a task groups at once, with some hundred bytes of memory for each.
TASK_ROWS = 1_000_000
# Bytes of a rating in stored files, estimated low, so that a task rather gets too few rows than too many.
STORED_ROW_BYTES = 5


def row_count_at_most(df: DataFrame, bound: int) -> int:
    """``min(df.count(), bound + 1)``, reading no more than ``bound + 1`` rows."""
    return df.limit(bound + 1).count()


def broadcast_if_small(df: DataFrame, bound: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``bound`` rows, else ``df`` as is."""
    if row_count_at_most(df, bound) <= bound:
        return F.broadcast(df)
    return df


def partitions_for(rows: int, slots: int) -> int:
    """Partitions of at most about ``TASK_ROWS`` for ``rows``; fewer rows use up to ``slots``."""
    return max(math.ceil(rows / TASK_ROWS), min(slots, math.ceil(10 * rows / TASK_ROWS)), 1)
