"""From raw documents to token ids: quality rules, line dedup, near duplicates, decontamination and encoding.

Run it with ``spark-submit corpus_pipeline.py TABLES OUTPUT``, where the folder ``TABLES`` holds ``documents.parquet``
and ``benchmark.parquet`` and the environment variable ``TOKENIZER_DIR`` names the folder of the tokenizer files.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from roadtick.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    quality,
    sentence_pieces,
)
from roadtick.llm.piece_codec import PieceCodec
from roadtick.llm.tables import read_corpus_table
from roadtick.llm.tasks import checkpoint
from roadtick.llm.vocabularies import (
    MULTILINGUAL_RANKS,
    PIECE_MODEL,
    get_tokenizer_path,
)
from roadtick.session import build_session
from roadtick.sources.workspace import release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or per-language thresholds, including null and empty texts."""
    meter = quality.FertilityMeter(
        get_tokenizer_path(PIECE_MODEL), get_tokenizer_path(MULTILINGUAL_RANKS)
    )
    return quality.drop_low_quality(docs, meter)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, then drop documents with no words left.

    Documents with null text are kept.
    """
    return line_dedup.drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Rows with no id or no words are not clustered."""
    return jaccard_join.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``. Null and empty texts are kept."""
    return decontamination.drop_leaks(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with SentencePiece token ids, using merge dropout. Null text yields null ids."""
    passthrough_cols = [
        name for name in ("doc_id", "lang", "source") if name in docs.columns
    ]
    return sentence_pieces.encode(
        docs, PieceCodec(get_tokenizer_path(PIECE_MODEL)), keep=passthrough_cols
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = checkpoint(stage(spark, docs, sf_dir))
        release(previous)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
