"""Bitmap-prefiltered joins that select or drop a small subset of wide rows by key without shuffling the majority."""

from pyspark.sql import DataFrame

from roadtick.operators.bitmaps import BITMAP_WORDS, bitmap_join

_WORDS = BITMAP_WORDS


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches, using all columns of ``keys`` as the join key.

    Rows with equal keys go to the same output. Each output scans ``rows``, which is cheaper than a shuffle.
    The false positive rate grows with the number of keys: about one in seven for ten million keys.
    """
    return _bitmap_filter(rows, keys, "left_semi"), _bitmap_filter(
        rows, keys, "left_anti"
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have a match in ``keys``, joining on all of its columns."""
    return _bitmap_filter(rows, keys, "left_semi").join(keys, keys.columns, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have no match in ``keys``, joining on all of its columns."""
    candidates, unmatched = prefilter_by_keys(rows, keys)
    return unmatched.unionByName(candidates.join(keys, keys.columns, "left_anti"))


def select_by_keys(
    rows: DataFrame, include_keys: DataFrame, exclude_keys: DataFrame
) -> DataFrame:
    """Return the rows whose key is in ``include_keys``.

    ``exclude_keys`` must contain all other keys in ``rows``. Only rows that may match both sets are shuffled.
    """
    return anti_join(_bitmap_filter(rows, include_keys, "left_semi"), exclude_keys)


def _bitmap_filter(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    return bitmap_join(rows, keys, keys.columns, how, _WORDS)
