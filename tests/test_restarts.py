"""Stored versions, streams and models when jobs run again."""

from __future__ import annotations

import os
import shutil

import pytest

from reelrank.operators import forms, ratings
from reelrank.plans.storage import new_store
from reelrank.sources import fs


def test_version_numbers_have_no_end(spark):
    store = new_store(spark, "test-many-versions")
    spark.range(1).write.parquet(store.path("t", 999_999))
    fs.write_text(spark, f"{store.path('t', 999_999)}/_COMMITTED", "{}")
    assert store.write(spark.range(2), "t") == 1_000_000
    assert store.read("t").count() == 2
    assert store.write(spark.range(3), "t") == 1_000_001
