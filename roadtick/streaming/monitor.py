"""Monitoring tools for the topic and the running ingest job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.streaming import StreamingQuery

from roadtick.operators.messages import as_lines, decode_schemaless, from_lines
from roadtick.sources.stores import Store
from roadtick.streaming.runner import DEFAULT_INTERVAL, start_file_sink, start_query

PREVIEW_SCHEMA = "batch_id bigint, section string, link string, content string"


class MessagePrinter:
    """Writes each valid JSON message as one untruncated line to text files in ``folder`` or to the console.

    Console output is fetched one partition at a time and includes the whole batch unless limited by ``max_lines``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        to_console: bool = False,
        max_lines: int | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.to_console = to_console
        self.max_lines = max_lines

    def start(
        self, messages: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint."""
        writer = as_lines(messages).writeStream
        if self.to_console:
            writer = writer.foreachBatch(self._print)
        else:
            writer = writer.format("text").option("path", f"{self.folder}/lines")
        return start_query(self.spark, writer, f"{self.folder}/checkpoint", interval)

    def read(self) -> DataFrame:
        """Read back the lines written to the folder so far."""
        return from_lines(self.spark.read.text(f"{self.folder}/lines").toDF("line"))

    def _print(self, lines: DataFrame, batch_id: int) -> None:
        for (line,) in (
            lines if self.max_lines is None else lines.limit(self.max_lines)
        ).toLocalIterator():
            print(line)


class TopicTap:
    """Writes every JSON object on the topic to a Parquet table without enforcing a payload schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, messages: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint."""
        decoded = decode_schemaless(messages)
        return start_file_sink(
            decoded, f"{self.folder}/messages", f"{self.folder}/checkpoint", interval
        )

    def read(self) -> DataFrame:
        """Return the messages written to the table so far."""
        return self.spark.read.schema("seq bigint, fields map<string, string>").parquet(
            f"{self.folder}/messages"
        )


@dataclass(frozen=True)
class BatchPreview:
    """An ingest ``watch`` callback that previews each batch's first positions and top link stats by vehicle count.

    The rows are printed, or appended to ``store`` as JSON strings for display in a dashboard.
    """

    n_rows: int = 5
    store: Store | None = None

    def __call__(self, batch_id: int, positions: DataFrame, stats: DataFrame) -> None:
        sections = {
            "raw": positions.orderBy("seq").limit(self.n_rows),
            "aggregated": stats.drop("batch_id")
            .orderBy(desc("vcount"), "link", "time")
            .limit(self.n_rows),
        }
        if self.store is None:
            for section, df in sections.items():
                print(f"Batch {batch_id}, {section}:")
                df.show(self.n_rows)
            return
        content_expr = "to_json(struct(*), map('timeZone', 'UTC')) AS content"
        raw, aggregated = (
            df.selectExpr(
                f"{batch_id}L AS batch_id",
                f"'{section}' AS section",
                "link",
                content_expr,
            )
            for section, df in sections.items()
        )
        self.store.append(raw.union(aggregated), f"{batch_id:012d}")
