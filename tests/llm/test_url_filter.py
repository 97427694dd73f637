"""Tests for URL rule matching and the character n-gram model on unseen hosts. All URLs are synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from roadtick.llm import queries
from roadtick.llm.tables import SCHEMAS
from roadtick.llm.url_filter import (
    ALLOW,
    BLOCK,
    MarkovModel,
    Rule,
    TrainingConfig,
    apply_rules,
    filter_urls,
    fit_url_model,
)
from tests.compare import assert_rows
from tests.llm.corpora import assert_matches_definition, table

WORDS = {
    ALLOW: "news library garden science recipes museum".split(),
    BLOCK: "casino pills jackpot xxx bets".split(),
}


def pages(spark, urls):
    return table(spark, enumerate(urls), SCHEMAS["pages"])


def test_sample_matches_sql_definition_and_every_page_has_verdict(spark, sample_dir):
    verdicts = queries.url_verdicts(spark, sample_dir)
    assert_matches_definition(
        verdicts.where("verdict IN ('allow', 'block')"),
        sample_dir,
        "deciding_url_rules",
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.com/en/A?x=/fr/": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://awww.example.com/en/#top": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "://net/fr/x://y": ("net", "/fr/x://y", "net/fr/", BLOCK),
        "http://É.com?q=/en/": ("É.com", "", None, None),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    expected = [(i, *row) for i, row in enumerate(cases.values())]
    assert_rows(apply_rules(pages(spark, cases), queries.URL_RULES), expected)


def test_smoothed_probabilities_sum_to_one_in_seen_and_unseen_contexts():
    model = MarkovModel({"a": 3, "b": 1, "ab": 1, "aa": 2, "aab": 1})
    for context in ("aa", "ba", "zz"):
        assert sum(
            model.probability(context + chr(code)) for code in range(256)
        ) == pytest.approx(1)
    assert (
        model.probability("aab")
        > model.probability("bab")
        > model.probability("zzb")
        > model.probability("zzz")
    )


def test_model_trained_on_rule_labels_classifies_unmatched_hosts(spark):
    rng = random.Random(0)

    def make_url(verdict, suffix):
        first, second, third = rng.sample(WORDS[verdict], 3)
        return f"http://{first}-{second}{rng.randrange(999)}.{suffix}/{third}"

    labels = rng.choices([ALLOW, BLOCK], k=300)
    urls = [make_url(verdict, "org") for verdict in labels] + [
        make_url(ALLOW, "a") for _ in range(900)
    ]
    pages_df = pages(spark, urls + [make_url(BLOCK, "b") for _ in range(200)])
    rules = [Rule(ALLOW, "a", "/"), Rule(BLOCK, "b", "/")]
    model = fit_url_model(
        apply_rules(pages_df, rules), TrainingConfig(max_examples=400)
    )
    predictions = (
        filter_urls(pages_df, rules, model)
        .where("rule IS NULL")
        .orderBy("page_id")
        .toPandas()
    )
    assert (predictions.verdict == labels).mean() >= 0.98
    assert predictions.block_chance.mean() == pytest.approx(
        labels.count(BLOCK) / len(labels), abs=0.05
    )


def test_model_retains_rare_ngrams_with_large_vocabulary(spark):
    rng = random.Random(0)
    alphabet = [chr(0x4E00 + i) for i in range(500)]
    rows = [
        ("", "".join(rng.choices(alphabet, k=100)), verdict)
        for verdict in (ALLOW, BLOCK) * 1200
    ]
    labelled_df = spark.createDataFrame(
        rows, "host string, path string, verdict string"
    )
    model = fit_url_model(labelled_df)

    train_rows = labelled_df.where(
        f"pmod(xxhash64(path), {1 << 40}) % 5 != 0"
    ).collect()
    ngram_count = 0
    for verdict, class_model in ((ALLOW, model.allowed), (BLOCK, model.blocked)):
        padded = [
            "\x02" * 4 + row.path + "\x03"
            for row in train_rows
            if row.verdict == verdict
        ]
        ngrams, transition_counts = [
            text[i : i + 5] for text in padded for i in range(101)
        ], defaultdict(Counter)
        for ngram in ngrams:
            for start in range(5):
                transition_counts[ngram[start:-1]][ngram[-1]] += 1
        ngram_count += sum(map(len, transition_counts.values()))
        for ngram in rng.sample(ngrams, 200):
            expected = 1 / 256
            for counts in (
                transition_counts[ngram[start:-1]] for start in range(4, -1, -1)
            ):
                expected = (counts[ngram[-1]] + len(counts) * expected) / (
                    counts.total() + len(counts)
                )
            assert class_model.probability(ngram) == pytest.approx(expected)
    assert ngram_count > 700_000


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "http://a.org/" + "x" * 200_000),
        *[(3, "http://a.net/es/")] * 2,
    ]
    actual = filter_urls(
        table(spark, rows, SCHEMAS["pages"]), queries.URL_RULES
    ).select("page_id", "verdict")
    assert_rows(actual, [(None, ALLOW), (1, ALLOW), (2, ALLOW), (3, BLOCK), (3, BLOCK)])
    assert_rows(filter_urls(pages(spark, []), queries.URL_RULES), [])
