"""Versioned Parquet tables. Each overwrite or upsert adds a numbered version; existing files are immutable.

A failed job therefore leaves the last committed version readable, and a job can read a table while writing its
next version.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from roadtick.session import empty_table
from roadtick.sources.folders import Folder

BUCKET_SECONDS = 600

# For each key, the latest version takes precedence. Within a version, a live row overrides a tombstone.
_PRECEDENCE_SQL = "2 * version + int(live)"


def _last_version(names: Sequence[str]) -> int:
    return int(names[-1].partition("-")[0]) if names else -1


class SnapshotTable:
    """A table written as full snapshots. Older snapshots are no longer read and can be deleted at any time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new snapshot and return a DataFrame that reads from it."""
        name = f"{_last_version(self.folder.names()) + 1:012d}-full"
        self.folder.commit(name, df)
        return self.spark.read.schema(df.schema).parquet(self.folder.child(name))

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        names = self.folder.names()
        if not names:
            raise FileNotFoundError(f"No table has been built at {self.folder.path}.")
        return self.spark.read.parquet(self.folder.child(names[-1]))


class _VersionRange(NamedTuple):
    """A folder containing versions ``first`` through ``last`` at compaction level ``level``."""

    last: int
    level: int
    first: int

    def __str__(self) -> str:
        return f"{self.last:012d}-{self.level:03d}-{self.first:012d}"


class KeyedTable:
    """A merge-on-read table with one row per key. Upsert cost scales with the changed rows, not the table size.

    An upsert writes only its own rows, and reads select the latest row per key. Once a compaction level has
    ``compact_every`` folders, the next upsert compacts them, so both read and write amplification grow
    logarithmically with the number of upserts.

    ``second`` is a SQL expression for a time in seconds, which must be constant per key. If it is set, rows are
    partitioned into ten-minute buckets, and reads can be limited to specific buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 16,
        second: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).fieldNames()
        self.keys = list(keys)
        self.compact_every = compact_every
        self._bucket = f"bigint(floor(({second or 0}) / {BUCKET_SECONDS})) AS bucket"

    def version(self) -> int:
        """Return the latest version number, or -1 if nothing has been written."""
        return _last_version(self.folder.names())

    def buckets_of(self, df: DataFrame) -> set[int]:
        """Return the distinct time buckets of the rows in ``df``."""
        return {
            bucket for (bucket,) in df.selectExpr(self._bucket).distinct().collect()
        }

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Delete the ``removed`` rows, then upsert ``df``, in one atomic commit.

        Streaming jobs pass their batch ID as ``version``. Versions at or below the current one are skipped.
        """
        active, superseded = self._spans()
        latest_version = active[0].last if active else -1
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        entries = df.selectExpr(*self.columns, f"{version}L AS version", "true AS live")
        if removed is not None:
            entries = entries.union(
                removed.selectExpr(*self.columns, f"{version}L", "false")
            )

        level = 0
        while (
            sum(version_range.level == level for version_range in active)
            >= self.compact_every
        ):
            level += 1
        if to_compact := [
            version_range for version_range in active if version_range.level < level
        ]:
            entries = self._newest(entries.unionByName(self._entries(to_compact)))
            entries = entries.filter("live") if to_compact == active else entries
        new_range = _VersionRange(
            version, level, to_compact[-1].first if to_compact else latest_version + 1
        )
        self.folder.commit(
            str(new_range),
            entries.selectExpr("*", self._bucket),
            partition_by=["bucket"],
        )
        # Defer cleanup by one compaction so that in-flight reads have time to finish.
        for version_range in superseded if to_compact else []:
            self.folder.free(str(version_range))

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given ``buckets``."""
        return (
            self._newest(self._entries(self._spans()[0], buckets))
            .filter("live")
            .select(self.columns)
        )

    def leftovers(self) -> list[str]:
        """List folders superseded by compaction. Those from earlier processes must be deleted by their owner."""
        return sorted(map(str, self._spans()[1]))

    def _spans(self) -> tuple[list[_VersionRange], list[_VersionRange]]:
        """Return the active and superseded version ranges, newest first."""
        active, superseded = [], []
        for version_range in (
            _VersionRange(*map(int, name.split("-")))
            for name in reversed(self.folder.names())
        ):
            (
                superseded
                if active and version_range.last >= active[-1].first
                else active
            ).append(version_range)
        return active, superseded

    def _entries(
        self,
        version_ranges: Sequence[_VersionRange],
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        schema = f"{self.schema}, version bigint, live boolean"
        folder_names = set(map(str, version_ranges))
        paths = [
            self.folder.child(f"{name}/bucket={bucket}")
            for name, bucket in (
                bucket_dir.split("/bucket=")
                for bucket_dir in self.folder.names("[0-9]*/bucket=*")
            )
            if name in folder_names and (buckets is None or int(bucket) in buckets)
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )

    def _newest(self, entries: DataFrame) -> DataFrame:
        value_cols = ", ".join(
            [
                *(name for name in self.columns if name not in self.keys),
                "version",
                "live",
            ]
        )
        latest = entries.groupBy(self.keys).agg(
            expr(f"max_by(struct({value_cols}), {_PRECEDENCE_SQL}) AS newest")
        )
        return latest.select(*self.keys, "newest.*")
