"""Exact per-group aggregates kept up to date from micro-batches.

Structured Streaming's own aggregation cannot count distinct values, and its
windows are only final once a watermark passes them. These reports need
exact distinct counts and must take late rows into their own windows
whatever their delay. So each micro-batch:

1. reduces its rows to *facts*, one per unique key (a request or form id),
   drops keys already recorded, and appends the rest as a new version of an
   append-only fact table;
2. recomputes the aggregate of every group the new facts touch, from all
   facts of those groups only, and appends those rows, tagged with the
   batch id, to an append-only result table.

The current result is the newest rows of each group. Both steps are keyed by
batch id, so a batch replayed after a restart reuses what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.operators.sizing import broadcast_if_small
from reelrank.sources.versions import VersionStore

BATCH = "batch_id"
PART = "part"


def partitions_of(facts: DataFrame) -> list[str]:
    """The distinct partition values of one batch's facts, as text.

    Partitions are coarse (days), so a batch touches few of them; the list
    comes to the driver to become a static filter the scan can prune with.
    """
    return [r[0] for r in facts.select(F.col(PART).cast(T.StringType())).distinct().collect()]


def in_parts(parts: list[str]) -> F.Column:
    """Rows whose partition value is one of ``parts`` (compared as text, whatever type was inferred)."""
    text = F.col(PART).cast(T.StringType())
    wanted = text.isin([p for p in parts if p is not None])
    return wanted | text.isNull() if None in parts else wanted


class IncrementalAggregate:
    def __init__(
        self,
        store: VersionStore,
        name: str,
        key: list[str],
        groups: list[str],
        aggregate: Callable[[DataFrame], DataFrame],
        partition: Callable[[DataFrame], F.Column] | None = None,
    ):
        self.store = store
        self.partition = partition
        self.facts_table = f"{name}_facts"
        self.result_table = f"{name}_result"
        self.key = key
        self.groups = groups
        self.aggregate = aggregate

    def apply(self, facts: DataFrame, batch_id: int) -> None:
        """Take one micro-batch's facts (any repeats) into the fact and result tables."""
        store = self.store
        if store.committed(self.result_table, batch_id=batch_id):
            return
        version = store.find(self.facts_table, batch_id=batch_id)
        if version is None:
            # The batch is parsed once, though several steps below read its facts.
            unique = facts.dropDuplicates(self.key)
            new = batch = unique.withColumn(PART, self._part(unique)).persist()
            seen = store.read_all(self.facts_table)
            if seen is not None:
                # Copies of a key are equal rows, so they share a partition:
                # only this batch's partitions are read, and in them only
                # this batch's keys are looked up.
                seen = seen.where(in_parts(partitions_of(new)))
                keys = new.select(*self.key)
                known = seen.select(*self.key).join(broadcast_if_small(keys), self.key, "left_semi")
                new = new.join(known, self.key, "left_anti")
            new = new.withColumn(BATCH, F.lit(batch_id))
            try:
                if new.isEmpty():
                    # Nothing new: no group changes (a replay finds nothing either).
                    return
                version = store.write_partitioned(new, self.facts_table, [PART], {BATCH: batch_id})
            finally:
                batch.unpersist()
        added = store.read(self.facts_table, version)
        # Facts are partitioned by a coarse function of the group (a day): the
        # recount reads only the partitions this batch touched (a static
        # filter, so the scan prunes the others), then only its groups.
        touched = broadcast_if_small(added.select(*self.groups, PART).distinct())
        everything = store.read_all(self.facts_table).where(in_parts(partitions_of(added)))
        updated = self.aggregate(everything.join(touched, [*self.groups, PART], "left_semi"))
        store.write(updated.withColumn(BATCH, F.lit(batch_id)), self.result_table, {BATCH: batch_id})

    def _part(self, facts: DataFrame) -> F.Column:
        return self.partition(facts) if self.partition is not None else F.lit(0)

    def result(self) -> DataFrame | None:
        """The current aggregate: what the last batch to touch it wrote for each group, or None before any batch."""
        rows = self.store.read_all(self.result_table)
        if rows is None:
            return None
        newest = Window.partitionBy(*self.groups).orderBy(F.col(BATCH).desc())
        return (
            rows.withColumn("_n", F.rank().over(newest))
            .where(F.col("_n") == 1)
            .drop("_n", BATCH)
        )
