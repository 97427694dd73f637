"""Stores for positions, link statistics and rejected messages."""

import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from roadtick import model
from roadtick.functions.clock import DAY_SECONDS, as_utc, timestamp_literal
from roadtick.session import empty_table, estimate_size_bytes
from roadtick.sources.folders import Folder

# Supported file formats and the options each needs for a lossless round trip.
FILE_FORMATS = {
    "parquet": {},
    "orc": {},
    "json": {},
    "csv": {
        "escape": '"',
        "multiLine": "true",
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

_REWRITE_PREFIX = "commit=rewrite-"
_TARGET_FILE_BYTES = 128 << 20


class Partitioning(NamedTuple):
    """The name, data type and SQL expression of a store's partition column."""

    name: str
    kind: str
    value: str


def list_rewrite_commits(folder: Folder) -> list[str]:
    """List the commits that supersede data from other commits."""
    return folder.names(f"{_REWRITE_PREFIX}*")


def partition_of(piece: str) -> str:
    """Extract the partition value, as a string, from a path returned by ``Store.pieces``."""
    return piece.partition("/")[2].partition("=")[2]


def in_full_files(rows: DataFrame) -> DataFrame:
    """Coalesce rows from small files so they are written as a few large files, without a shuffle."""
    return rows.coalesce(1 + estimate_size_bytes(rows) // _TARGET_FILE_BYTES)


class Store:
    """An append-oriented table that is created on the first append.

    For file formats, ``path`` is a folder and each append atomically adds one ``commit=`` subfolder. A *piece*
    is one partition of one commit. Maintenance writes a commit that lists the pieces it supersedes, so it is also
    atomic, doesn't affect other days, and can run concurrently with appends. Run only one maintenance job at a time.

    Other formats are delegated to their Spark connector with ``options``. For ``mongodb``, these specify the
    connection, database and collection, and ``path`` is ``None``. Connector stores don't support maintenance.
    """

    partitioning: Partitioning | None = None

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        schema: str,
        store_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        if store_format in FILE_FORMATS and path is None:
            raise ValueError(f"A {store_format} store needs a path.")
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).fieldNames()
        self.format = store_format
        self.options = {**FILE_FORMATS.get(store_format, {}), **(options or {})}
        self.folder = Folder(spark, path) if store_format in FILE_FORMATS else None

    def create(self) -> None:
        """Create an empty store if it doesn't exist."""
        if self.folder is not None:
            self.folder.create()

    def append(
        self, rows: DataFrame, commit_id: str | None = None, note: Mapping | None = None
    ) -> bool:
        """Append ``rows`` and return whether they were written. File stores skip a duplicate ``commit_id``.

        IDs must end in a dash and an increasing number. Maintenance retains only each writer's latest ID.
        """
        if self.folder is None:
            rows.select(self.columns).write.save(
                self.path, format=self.format, mode="append", **self.options
            )
            return True
        return self._commit(
            f"commit={commit_id or f'append-{uuid.uuid4().hex}'}", rows, note
        )

    def read(self, pieces: Sequence[str] | None = None) -> DataFrame:
        """Read all rows, or only the given ``pieces``. Raise ``FileNotFoundError`` if the store doesn't exist."""
        return self._scan(pieces).select(self.columns)

    def stream(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Stream appended rows. Rewrite commits are skipped, so let consumers catch up before running maintenance."""
        options = dict(self.options)
        if self.folder is None:
            return self.spark.readStream.load(
                self.path, format=self.format, schema=self.schema, **options
            )
        self.create()
        if max_bytes_per_batch:
            options["maxBytesPerTrigger"] = str(max_bytes_per_batch)
        df = self.spark.readStream.load(
            self.folder.path,
            format=self.format,
            schema=self.schema,
            recursiveFileLookup=True,
            **options,
        )
        return df.filter(~col("_metadata.file_path").contains(f"/{_REWRITE_PREFIX}"))

    def pieces(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the relative paths of the active pieces, optionally filtered by partition."""
        superseded = self._superseded()
        active = (piece for piece in self._written_pieces() if piece not in superseded)
        return [
            piece
            for piece in active
            if partitions is None or partition_of(piece) in partitions
        ]

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        return {
            value
            for (value,) in rows.selectExpr(f"string({self.partitioning.value})")
            .distinct()
            .collect()
        }

    def replace(self, rows: DataFrame, pieces: Sequence[str] | None = None) -> None:
        """Overwrite the given ``pieces``, or the whole store, with ``rows``.

        Superseded files are cleaned up only if this process wrote them; ``leftovers`` lists the rest.
        """
        self.create()
        metadata = {"supersedes": self.pieces() if pieces is None else list(pieces)}
        self._commit(f"{_REWRITE_PREFIX}{uuid.uuid4().hex}", rows, metadata)
        for piece in self.leftovers():
            self.folder.free(piece)

        # Retain an empty commit if its metadata supersedes files still on disk, or to detect a retried append.
        # List commits before pieces so that a concurrent commit is not mistaken for an empty one.
        commits = self.folder.names("commit=*")
        written = set(self._written_pieces())
        retained = {piece.partition("/")[0] for piece in written}
        retained |= {
            name
            for name in list_rewrite_commits(self.folder)
            if written.intersection(self.folder.note(name)["supersedes"])
        }
        retained |= set(
            {
                name.rpartition("-")[0]: name
                for name in commits
                if not name.startswith(_REWRITE_PREFIX)
            }.values()
        )
        for name in set(commits) - retained:
            self.folder.free(name)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        pieces: Sequence[str] | None = None,
    ) -> None:
        """Rewrite the given ``pieces``, or the whole store, by applying ``transform`` to their rows."""
        pieces = self.pieces() if pieces is None else pieces
        self.replace(transform(self.read(pieces)), pieces)

    def compact(self) -> None:
        """Compact each partition that has multiple appends. Rows are unchanged and compacted at most once."""
        appended = [
            piece for piece in self.pieces() if not piece.startswith(_REWRITE_PREFIX)
        ]
        append_counts = Counter(map(partition_of, appended))
        if to_compact := [
            piece for piece in appended if append_counts[partition_of(piece)] > 1
        ]:
            self.rewrite(in_full_files, to_compact)

    def leftovers(self) -> list[str]:
        """List superseded pieces still on disk. They are no longer read, so their owner can delete them."""
        return sorted(self._superseded().intersection(self._written_pieces()))

    def _commit(self, name: str, rows: DataFrame, note: Mapping | None) -> bool:
        partition_cols = (
            {self.partitioning.name: expr(self.partitioning.value)}
            if self.partitioning
            else {}
        )
        rows = rows.select(self.columns).withColumns(partition_cols)
        return self.folder.commit(
            name, rows, self.format, self.options, list(partition_cols), note
        )

    def _written_pieces(self) -> list[str]:
        return self.folder.names(
            f"commit=*/{self.partitioning.name}=*" if self.partitioning else "commit=*"
        )

    def _superseded(self) -> set[str]:
        if self.folder is None:
            raise ValueError(f"A {self.format} store is kept up with its own tools.")
        if not self.folder.exists():
            raise FileNotFoundError(f"There is no store at {self.folder.path}.")
        return {
            piece
            for name in list_rewrite_commits(self.folder)
            for piece in self.folder.note(name)["supersedes"]
        }

    def _scan(self, pieces: Sequence[str] | None = None) -> DataFrame:
        if self.folder is None:
            return self.spark.read.load(
                self.path, format=self.format, schema=self.schema, **self.options
            )
        schema = f"{self.schema}, commit string"
        if self.partitioning:
            schema += f", {self.partitioning.name} {self.partitioning.kind}"
        if paths := [
            self.folder.child(piece)
            for piece in (self.pieces() if pieces is None else pieces)
        ]:
            return self.spark.read.load(
                paths, self.format, schema, basePath=self.folder.path, **self.options
            )
        if any(not name.startswith("commit=") for name in self.folder.names()):
            raise FileNotFoundError(
                f"{self.folder.path} holds something other than a store."
            )
        return empty_table(self.spark, schema)


class RawStore(Store):
    """Store for position reports, partitioned by UTC day so that time range queries can prune partitions."""

    partitioning = Partitioning(
        "day",
        "date",
        f"date_from_unix_date(int(floor(unix_seconds(time) / {DAY_SECONDS})))",
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        store_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        schema: str = model.POSITION_SCHEMA,
    ):
        super().__init__(spark, path, schema, store_format, options)

    def between(self, start: datetime, end: datetime) -> DataFrame:
        """Return rows with a time between ``start`` and ``end``, inclusive."""
        df = self._scan().filter(
            col("time").between(timestamp_literal(start), timestamp_literal(end))
        )
        if self.folder is not None:
            df = df.filter(col("day").between(as_utc(start).date(), as_utc(end).date()))
        return df.select(self.columns)


class StatsStore(Store):
    """Store for partial link aggregates: one row per link, elapsed second and micro-batch until compacted.

    Files are partitioned by day of the run so that range queries can prune partitions.
    """

    partitioning = Partitioning("run_day", "bigint", f"floor(time / {DAY_SECONDS})")

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        store_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        schema: str = model.LINK_STATS_SCHEMA,
    ):
        super().__init__(spark, path, schema, store_format, options)

    def between(self, start_second: int, end_second: int) -> DataFrame:
        """Return rows within an inclusive range of elapsed seconds."""
        df = self._scan().filter(col("time").between(start_second, end_second))
        if self.folder is not None:
            df = df.filter(
                col("run_day").between(
                    start_second // DAY_SECONDS, end_second // DAY_SECONDS
                )
            )
        return df.select(self.columns)
