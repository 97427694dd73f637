"""Run Arrow kernels on executors with bounded memory, and checkpoint between them to truncate lineage."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import roadtick
from roadtick.session import settings
from roadtick.sources.folders import Folder
from roadtick.sources.workspace import materialize, new_scratch_path

# Kernels need tens of bytes of working memory per input byte.
BATCH_BYTES = 1 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_to: WeakSet[SparkContext] = WeakSet()


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage, read it back, and clean up its upstream shuffle files."""
    with settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)


def map_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Sequence],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``kernel``, which returns the columns of ``schema``, to record batches of about ``BATCH_BYTES``.

    Rows are never split. Each batch is copied several times off-heap on its way to Python, so the session's batch
    size limit is set to ``BATCH_BYTES`` unless already configured. It stays set because the result is evaluated lazily.
    """
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch, 2 * BATCH_BYTES):
                yield record_batch(kernel(chunk), output_schema)
        _release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame,
    keep: Sequence[str],
    input_cols: Sequence[Column],
    kernel: Callable[..., Sequence],
    schema: str,
) -> DataFrame:
    """Return the ``keep`` columns followed by the ``schema`` columns from ``kernel(*input_cols)``, for each input row.

    A computed column replaces a ``keep`` column with the same name.
    """
    computed_schema = StructType.fromDDL(schema)
    passthrough_cols = [
        name for name in keep if name.lower() not in computed_schema.names
    ]
    projected = df.select(
        *passthrough_cols,
        *[column.alias(f"_input_{i}") for i, column in enumerate(input_cols)],
    )
    n_passthrough = len(passthrough_cols)

    def apply_kernel(batch: pa.RecordBatch) -> list:
        return [*batch.columns[:n_passthrough], *kernel(*batch.columns[n_passthrough:])]

    return map_batches(
        projected,
        apply_kernel,
        StructType([*projected.schema.fields[:n_passthrough], *computed_schema]),
    )


def arrow_schema(schema: StructType | str) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, casting each to its type in ``schema``."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per SparkContext, so they don't need it installed."""
    sc = spark.sparkContext
    package_dir = Path(roadtick.__file__).parent
    if sc in _shipped_to or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    folder = Folder(spark, new_scratch_path(spark, "library"))
    sc.addPyFile(folder.write_file(f"{Path(folder.path).name}.zip", buffer.getvalue()))
    _shipped_to.add(sc)


def _release_unused_memory() -> None:
    """Release unused allocator memory. Workers are reused across jobs and would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    # Releasing the system pool trims the C heap, which NumPy allocates from.
    pa.system_memory_pool().release_unused()


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > max_bytes:
        midpoint = batch.num_rows // 2
        yield from _split_batch(batch.slice(0, midpoint), max_bytes)
        yield from _split_batch(batch.slice(midpoint), max_bytes)
    elif batch.num_rows:
        yield batch
