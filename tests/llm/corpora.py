"""Helpers for building test corpora. All generated text is synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadtick.llm.queries import load_sql_definition
from roadtick.llm.tables import SCHEMAS
from roadtick.llm.tasks import arrow_schema
from tests.compare import assert_rows, collect_rows

# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "row key line lines place size count n_words n_tokens spans kept reason host path verdict part point".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo the and ing er on at".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(n_words: int, seed: object) -> str:
    """Generate ``n_words`` random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_word_edits(text: str, n_edits: int, seed: object) -> str:
    """Apply ``n_edits`` random word deletions, substitutions or insertions to the text."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for position in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        new_word = make_random_text(1, (seed, position))
        words[position : position + 1] = rng.choice(
            [[], [new_word], [new_word, words[position]]]
        )
    return " ".join(words)


LONG_TEXT = make_random_text(60_000, "long")
# Null, empty and very long texts, one long word, a duplicate row, a duplicate id and a null id.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\n"),
    (4, LONG_TEXT),
    (5, "x" * 20_000),
    (6, make_random_text(80, "twice")),
    (6, make_random_text(80, "twice")),
    (7, make_random_text(80, "one text")),
    (7, make_random_text(80, "another text")),
    (None, make_random_text(80, "no id")),
    (-8, "Größe 東京 🚚\x00 a▁b\u00a0c <s>"),
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame coalesced to two partitions, with a column added for each of ``CONFLICTING_COLUMNS``."""
    pa_schema = arrow_schema(schema)
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        )
    )
    return df.coalesce(2).withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)``; other schema fields are null."""
    return table(spark, rows, SCHEMAS["documents"])


def assert_matches_definition(
    result_df: DataFrame, data_dir: str, query_name: str
) -> None:
    """Assert that the result matches the query's SQL definition, run in DuckDB, on the columns the SQL returns."""
    connection = duckdb.connect()
    for view in SCHEMAS:
        connection.execute(f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'")
    expected = pa.table(connection.sql(load_sql_definition(query_name)))
    assert_rows(result_df.select(expected.column_names), collect_rows(expected))
