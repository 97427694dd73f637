"""Predefined jobs that run each corpus operator, with its production settings, on a directory of tables."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from roadtick.llm import decontamination, pii, quality, sentence_pieces
from roadtick.llm.html_extraction import extract_main_text
from roadtick.llm.jaccard_join import jaccard_join
from roadtick.llm.line_dedup import deduplicate_lines
from roadtick.llm.piece_codec import PieceCodec
from roadtick.llm.tables import read_corpus_table
from roadtick.llm.token_counts import LongestMatchCounter, count_tokens
from roadtick.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from roadtick.llm.vocabularies import (
    MULTILINGUAL_RANKS,
    PIECE_MODEL,
    get_tokenizer_path,
)

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a Jaccard threshold of 0.8."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedy longest-match subword tokens in each document."""
    counter = LongestMatchCounter.from_piece_model(
        get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), counter)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the closest matching item."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_leaks(documents, benchmark)


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids with BPE dropout and check whether they decode to its text."""
    codec = PieceCodec(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return sentence_pieces.encode(
        read_corpus_table(spark, data_dir, "documents"), codec
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line in the corpus."""
    return deduplicate_lines(read_corpus_table(spark, data_dir, "documents"))


def quality_verdicts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's base counts, tokenizer metrics and quality filter result."""
    meter = quality.FertilityMeter(
        *[
            get_tokenizer_path(name, tokenizer_dir)
            for name in (PIECE_MODEL, MULTILINGUAL_RANKS)
        ]
    )
    return quality.evaluate_quality(
        read_corpus_table(spark, data_dir, "documents"), meter
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to a model trained on their labels."""
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's serialized PII spans, with counts and a SHA-256 digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return pii.detect_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ],
        sha2(serialize_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def load_sql_definition(name: str) -> str:
    """Load the DuckDB query in ``sql/<name>.sql``, which defines a job's result as far as SQL can express it."""
    return (files("roadtick.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
