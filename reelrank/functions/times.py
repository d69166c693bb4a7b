"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DAY_MICROS = 86_400_000_000
_HOUR_MICROS = 3_600_000_000


def _col(ts: Column | str) -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date (DATE) of a TIMESTAMP."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / _DAY_MICROS).cast(T.IntegerType()))


def utc_hour_start(ts: Column | str) -> Column:
    """The TIMESTAMP of the start of the UTC hour holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / _HOUR_MICROS) * _HOUR_MICROS)
