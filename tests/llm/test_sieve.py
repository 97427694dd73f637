"""Test that prefiltered joins match plain joins, regardless of the prefilter's false positive rate."""

import pytest

from roadtick.llm import sieve
from tests.compare import assert_rows, collect_rows

KEYS = [(key,) for key in range(0, 300, 7)]


@pytest.fixture
def rows(spark):
    """Return two rows for each of 300 keys, plus two rows with a null key."""
    return spark.range(602).selectExpr("if(id < 600, id % 300, null) AS key")


@pytest.fixture
def keys(spark):
    return spark.range(0, 300, 7).toDF("key")


@pytest.mark.parametrize("words", [1, sieve._WORDS])
def test_semi_join_and_anti_join_are_exact(rows, keys, words, monkeypatch):
    monkeypatch.setattr(sieve, "_WORDS", words)
    assert_rows(sieve.semi_join(rows, keys), 2 * KEYS)
    assert_rows(
        sieve.anti_join(rows, keys),
        [row for row in collect_rows(rows) if row not in KEYS],
    )


def test_prefilter_has_no_false_positives_for_small_key_set(rows, keys):
    candidates_df, unmatched_df = sieve.prefilter_by_keys(rows, keys)
    assert_rows(candidates_df, 2 * KEYS)
    assert unmatched_df.count() == 602 - 2 * len(KEYS)


@pytest.mark.parametrize("words", [1, sieve._WORDS])
def test_select_by_keys_is_exact_given_included_and_excluded_keys(
    spark, rows, keys, words, monkeypatch
):
    monkeypatch.setattr(sieve, "_WORDS", words)
    assert_rows(
        sieve.select_by_keys(
            rows.dropna(), keys, spark.range(300).toDF("key").subtract(keys)
        ),
        2 * KEYS,
    )
