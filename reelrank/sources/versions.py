"""A versioned table store on plain Parquet folders.

Parquet has no transactions, so a table is never overwritten in place. Each
save writes a new folder ``<root>/<table>/version=<number>``; only after Spark's
write has succeeded is a ``_COMMITTED`` marker written beside the data,
holding small JSON metadata (for a model: its rank, training parameters and
the ratings version it was fitted on). Readers take the newest folder that has
the marker, so a failed or running write is never read, and saving while a
job still reads the previous version loses nothing. One writer per table is
assumed.

A version need not hold its whole table. Small additions are versions of their own, whose marker lists the
earlier folders that belong to the table as well (``parts``). ``compact`` merges such parts into one version with
few files. The folders it replaces stay where they are, since jobs may still read them.

A table can also be kept in buckets, numbered from 0. Its versions share all buckets that they have in common, so a change
to few buckets writes only these anew (``replace_buckets``), and the marker tells which version each one was written by.

The root must be storage every executor can reach; ``session.store_root``
takes it from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import json
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.operators.sizing import STORED_ROW_BYTES, partitions_for
from reelrank.sources import fs

MARKER = "_COMMITTED"
_VERSION_DIR = re.compile(r"^version=(\d+)$")
VERSION = "version"
PARTS = "parts"
BUCKET, BUCKETS = "bucket", "buckets"
#: Size that merged files aim at.
FILE_BYTES = 256 << 20


def count_changes(old: DataFrame, new: DataFrame, parts: int | None = None) -> DataFrame:
    """Rows that stand more or less often in ``new`` than in ``old``, with ``change``, by how many times.

    ``parts`` is the number of tasks that the rows are dealt to before they are counted. By default, Spark chooses.
    """
    names = new.columns
    marked = [side.select(*names, F.lit(sign).cast("bigint").alias("change")) for side, sign in ((old, -1), (new, 1))]
    rows = marked[0].unionByName(marked[1])
    if parts is not None:
        rows = rows.repartition(parts, *names)
    return rows.groupBy(*names).agg(F.sum("change").alias("change")).where("change != 0")


class VersionStore:
    """Versioned Parquet tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Complete versions never change, so each marker is looked up and read once.
        self._markers: dict[tuple[str, int], dict | None] = {}
        self._written: set[tuple[str, int]] = set()

    def _table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def versions(self, table: str) -> list[int]:
        """Numbers of the complete versions of ``table``, oldest first."""
        out = []
        for name in fs.list_dirs(self.spark, self._table_dir(table)):
            m = _VERSION_DIR.match(name)
            if m is None:
                continue
            key = (table, int(m.group(1)))
            if key in self._markers or fs.exists(self.spark, f"{self._table_dir(table)}/{name}/{MARKER}"):
                self._markers.setdefault(key, None)
                out.append(key[1])
        return sorted(out)

    def path(self, table: str, version: int) -> str:
        return f"{self._table_dir(table)}/{VERSION}={version:06d}"

    def latest(self, table: str) -> int | None:
        found = self.versions(table)
        return found[-1] if found else None

    def _next_number(self, table: str) -> int:
        # Count failed (unmarked) attempts too, so a new write never reuses their folder.
        numbers = [
            int(m.group(1))
            for m in (_VERSION_DIR.match(n) for n in fs.list_dirs(self.spark, self._table_dir(table)))
            if m
        ]
        return max(numbers, default=0) + 1

    def write(self, df: DataFrame, table: str, meta: dict | None = None) -> int:
        """Write ``df`` as the next version of ``table`` and mark it complete."""
        return self.write_partitioned(df, table, [], meta)

    def write_partitioned(
        self, df: DataFrame, table: str, partition_by: list[str], meta: dict | None = None
    ) -> int:
        """As ``write``, with the version's files partitioned by ``partition_by`` columns."""
        version = self._next_number(table)
        target = self.path(table, version)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        self._commit(table, version, meta or {})
        return version

    def append(self, df: DataFrame, table: str, meta: dict | None = None) -> int:
        """A new version of ``table`` with the rows of the newest one and those of ``df``, of which only the latter are written."""
        latest = self.latest(table)
        parts = [] if latest is None else self.parts(table, latest)
        return self.write(df, table, {**(meta or {}), PARTS: [*parts, self._next_number(table)]})

    def append_each(self, df: DataFrame, table: str, by: str, meta: dict | None = None) -> list[int]:
        """As one ``append`` for each value of column ``by``, all written by a single job.

        The pieces become part of the table one after the other, so a stop halfway leaves a state with some of them.
        """
        values = sorted((row[0] for row in df.select(by).distinct().collect()), key=lambda value: (value is not None, value))
        first, latest = self._next_number(table), self.latest(table)
        numbers = F.lit(None).cast("string")
        for k, value in enumerate(values):
            numbers = F.when(F.col(by).eqNullSafe(F.lit(value)), f"{first + k:06d}").otherwise(numbers)
        pieces = df.withColumn(VERSION, numbers).drop(by).repartition(VERSION)
        pieces.write.mode("append").partitionBy(VERSION).parquet(self._table_dir(table))
        parts = [] if latest is None else self.parts(table, latest)
        for version in range(first, first + len(values)):
            parts = [*parts, version]
            self._commit(table, version, {**(meta or {}), PARTS: parts})
        return list(range(first, first + len(values)))

    def parts(self, table: str, version: int) -> list[int]:
        """Versions whose folders together make up ``version`` of ``table``."""
        return self.meta(table, version).get(PARTS, [version])

    def folders(self, table: str, version: int) -> list[str]:
        """The folders whose files make up a version."""
        buckets = self.meta(table, version).get(BUCKETS)
        if buckets is None:
            return [self.path(table, part) for part in self.parts(table, version)]
        return [f"{self.path(table, writer)}/{BUCKET}={bucket}" for bucket, writer in buckets.items()]

    def files(self, table: str, version: int) -> int:
        """Number of data files behind a version."""
        return sum(fs.size(self.spark, folder)[0] for folder in self.folders(table, version))

    def grouping_tasks(self, folders: list[str]) -> int:
        """Number of tasks to deal the rows of ``folders`` to, so that each can group its share in memory.

        Nearly every row is a group of its own, so tasks that read large files would hold too many groups if they combined them first.
        """
        size = sum(fs.size(self.spark, folder)[1] for folder in folders)
        return partitions_for(size // STORED_ROW_BYTES, self.spark.sparkContext.defaultParallelism)

    def replace_buckets(self, df: DataFrame, table: str, replaced: list[int], meta: dict | None = None) -> int:
        """A new version of ``table`` in which the rows of ``df`` take the place of those in the buckets ``replaced``.

        Column ``bucket`` of ``df`` holds one of these numbers; it isn't a column of the table. Only these buckets are written, each
        by a task of its own. One that ``df`` has no rows for is empty from then on.
        """
        latest, version = self.latest(table), self._next_number(table)
        buckets = {} if latest is None else dict(self.meta(table, latest)[BUCKETS])
        # By hash, a task would get several buckets while others get none.
        df.repartitionById(max(replaced, default=0) + 1, BUCKET).write.mode("errorifexists").partitionBy(BUCKET).parquet(self.path(table, version))
        for bucket in map(str, replaced):
            buckets.pop(bucket, None)
        prefix = f"{BUCKET}="
        written = [name.removeprefix(prefix) for name in fs.list_dirs(self.spark, self.path(table, version)) if name.startswith(prefix)]
        if not set(written) <= set(map(str, replaced)):
            raise ValueError(f"rows of {table!r} are in buckets that are not to be replaced: {sorted(set(written) - set(map(str, replaced)))[:5]}")
        schema = df.drop(BUCKET).schema.json()
        self._commit(table, version, {**(meta or {}), BUCKETS: buckets | dict.fromkeys(written, version), "schema": schema})
        return version

    def read_buckets(self, table: str, version: int, wanted: list[int] | None = None) -> DataFrame:
        """The rows in the buckets ``wanted`` of a version, by default in all of them."""
        meta = self.meta(table, version)
        own = meta[BUCKETS] if wanted is None else {str(k): meta[BUCKETS][str(k)] for k in wanted if str(k) in meta[BUCKETS]}
        schema = T.StructType.fromJson(json.loads(meta["schema"]))
        if not own:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path(table, writer)}/{BUCKET}={bucket}" for bucket, writer in own.items()])

    def compact(self, table: str, file_bytes: int = FILE_BYTES) -> int:
        """Merge the parts of the newest version into a new one with files of about ``file_bytes``; return its number.

        Its marker keeps the metadata and adds the number of files before and after. One that is a single part already stays,
        and so does one in buckets, each of which is a file of its own.
        """
        latest = self.latest(table)
        if latest is None:
            raise FileNotFoundError(f"no complete version of {table!r} under {self.root}")
        if BUCKETS in self.meta(table, latest):
            return latest
        parts = self.parts(table, latest)
        sizes = [fs.size(self.spark, self.path(table, part)) for part in parts]
        before, wanted = sum(n for n, _ in sizes), -(-sum(size for _, size in sizes) // file_bytes)
        if before <= max(wanted, 1):
            return latest
        version = self._next_number(table)
        # Without a shuffle: each task reads several whole files and writes one.
        self.read(table, latest).coalesce(max(wanted, 1)).write.mode("errorifexists").parquet(self.path(table, version))
        after = fs.size(self.spark, self.path(table, version))[0]
        meta = {key: value for key, value in self.meta(table, latest).items() if key != PARTS}
        self._commit(table, version, {**meta, "merged": latest, "files_before": before, "files_after": after})
        return version

    def changes(self, table: str, old: int, new: int) -> DataFrame:
        """Rows that stand more or less often in version ``new`` than in ``old``, with ``change``, by how many times.

        NULL equals NULL and NaN equals NaN. Folders that both versions share are not read.
        """
        before, after = self.folders(table, old), self.folders(table, new)
        schema = self.read(table, new).schema
        sides = [[folder for folder in own if folder not in other] for own, other in ((before, {*after}), (after, {*before}))]
        rows = [self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema) for paths in sides]
        # Most rows are in both versions and share a group, so half as many tasks will do.
        return count_changes(*rows, parts=-(-self.grouping_tasks(sides[0] + sides[1]) // 2))

    def drop(self, table: str, version: int) -> None:
        """Delete a version that this object wrote itself and that no other one builds on."""
        others = [folder for other in self.versions(table) if other != version for folder in self.folders(table, other)]
        if (table, version) not in self._written or any(f"{folder}/".startswith(f"{self.path(table, version)}/") for folder in others):
            raise ValueError(f"version {version} of {table!r} is still needed or was written by another job")
        fs.delete(self.spark, self.path(table, version))
        self._markers.pop((table, version), None)

    def _commit(self, table: str, version: int, meta: dict) -> None:
        fs.write_text(self.spark, f"{self.path(table, version)}/{MARKER}", json.dumps(meta, sort_keys=True))
        self._written.add((table, version))

    def meta(self, table: str, version: int) -> dict:
        found = self._markers.get((table, version))
        if found is None:
            found = json.loads(fs.read_text(self.spark, f"{self.path(table, version)}/{MARKER}"))
            self._markers[table, version] = found
        return found

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """A version of ``table`` (the newest complete one by default)."""
        if version is None:
            version = self.latest(table)
        if version is None:
            raise FileNotFoundError(f"no complete version of {table!r} under {self.root}")
        if BUCKETS in self.meta(table, version):
            return self.read_buckets(table, version)
        parts = self.parts(table, version)
        if parts == [version]:
            return self.spark.read.parquet(self.path(table, version))
        reader = self.spark.read.option("basePath", self._table_dir(table))
        return reader.parquet(*[self.path(table, part) for part in parts]).drop(VERSION)

    def find(self, table: str, **wanted) -> int | None:
        """Newest complete version whose metadata has all ``wanted`` items."""
        for version in reversed(self.versions(table)):
            meta = self.meta(table, version)
            if all(meta.get(k) == v for k, v in wanted.items()):
                return version
        return None

    def read_all(self, table: str) -> DataFrame | None:
        """All complete versions of an append-only ``table`` as one DataFrame, or None."""
        paths = [self.path(table, v) for v in self.versions(table)]
        if not paths:
            return None
        # Version folders are named like partitions, so versions that are
        # themselves partitioned read back as one table.
        reader = self.spark.read.option("basePath", self._table_dir(table))
        try:
            return reader.parquet(*paths).drop(VERSION)
        except AnalysisException as exc:
            # A partitioned write of no rows leaves no data files; when every
            # version is such, nothing has been recorded yet.
            if exc.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return None
            raise

    def committed(self, table: str, **wanted) -> bool:
        """Whether a complete version of ``table`` has all ``wanted`` metadata items."""
        return self.find(table, **wanted) is not None
