"""Rule-based URL filtering, with a fallback character n-gram model trained on the rules' verdicts."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract,
    sequence,
    struct,
    translate,
    when,
    xxhash64,
)

from roadtick.llm.arrays import as_objects, run_start_mask
from roadtick.llm.tasks import checkpoint, map_batches, map_rows
from roadtick.sources.workspace import release

ALLOW, BLOCK = "allow", "block"

_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_FOLDS = 5


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a lowercase host and its subdomains, limited to the path prefix ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TrainingConfig:
    """Model order and training sample size."""

    #: Maximum context length, in characters.
    order: int = 4
    #: Approximate limit on distinct addresses sampled per verdict. One fifth are held out for calibration.
    max_examples: int = 200_000


class MarkovModel:
    """A variable-order character Markov model with Witten-Bell smoothing.

    Each observed context is interpolated with the next shorter one, whose weight grows with the number of distinct
    characters seen after the context. Rare n-grams are not pruned. There may be many millions, so n-grams and
    contexts are stored as sorted arrays of 64-bit hashes.
    """

    def __init__(self, counts: Mapping[str, int]):
        context_hashes = _hash_texts(ngram[:-1] for ngram in counts)
        self._index(
            _hash_texts(counts), context_hashes, np.fromiter(counts.values(), np.int64)
        )

    @classmethod
    def of_hashes(
        cls, ngram_hashes: np.ndarray, context_hashes: np.ndarray, counts: np.ndarray
    ) -> "MarkovModel":
        """Build a model from the hashes, context hashes and counts of distinct n-grams."""
        model = cls({})
        model._index(ngram_hashes, context_hashes, counts)
        return model

    def probability(self, ngram: str) -> float:
        """Return the probability of an n-gram's last character given the preceding characters."""
        return float(self.probabilities([ngram])[0])

    def probabilities(self, ngrams: Sequence[str]) -> np.ndarray:
        """Return the conditional probability of each n-gram's last character. N-grams must have equal length."""
        estimates, active = np.full(len(ngrams), _UNSEEN_CHAR_PROBABILITY), np.arange(
            len(ngrams)
        )
        for start in reversed(range(len(ngrams[0]) if ngrams else 0)):
            indices, found = _lookup_hashes(
                self._contexts,
                _hash_texts(ngrams[i][start:-1] for i in active.tolist()),
            )
            active, totals, n_distinct = (
                active[found],
                self._totals[indices],
                self._kinds[indices].astype(float),
            )
            indices, found = _lookup_hashes(
                self._grams, _hash_texts(ngrams[i][start:] for i in active.tolist())
            )
            counts = np.zeros(len(active))
            counts[found] = self._counts[indices]
            estimates[active] = (counts + n_distinct * estimates[active]) / (
                totals + n_distinct
            )
        return estimates

    def _index(
        self, ngrams: np.ndarray, contexts: np.ndarray, counts: np.ndarray
    ) -> None:
        order = np.argsort(contexts)
        starts = np.flatnonzero(run_start_mask(contexts[order]))
        self._contexts, self._kinds = contexts[order[starts]], _downcast_counts(
            np.diff(starts, append=len(order))
        )
        self._totals = _downcast_counts(
            np.add.reduceat(counts[order], starts, dtype=np.int64)
        )
        order = np.argsort(ngrams)
        self._grams, self._counts = ngrams[order], _downcast_counts(counts[order])


@dataclass(frozen=True)
class UrlModel:
    """Markov models of allowed and blocked addresses, with logistic calibration of their log-likelihood ratio."""

    allowed: MarkovModel
    blocked: MarkovModel
    order: int
    slope: float = 1.0
    intercept: float = 0.0

    def scores(self, addresses: Sequence[str]) -> np.ndarray:
        """Return each address's blocked-to-allowed log-likelihood ratio, in nats per character."""
        ngrams_per_address = [_grams(address, self.order) for address in addresses]
        distinct_ngrams = list(set().union(*ngrams_per_address))
        ratios = self.blocked.probabilities(
            distinct_ngrams
        ) / self.allowed.probabilities(distinct_ngrams)
        log_ratios = dict(zip(distinct_ngrams, map(log, ratios.tolist())))
        return np.array(
            [
                sum(map(log_ratios.get, ngrams)) / len(ngrams)
                for ngrams in ngrams_per_address
            ]
        )

    def block_chances(self, scores: np.ndarray) -> np.ndarray:
        """Convert each score to the calibrated probability that the rules would block the address."""
        return _sigmoid(self.slope * scores + self.intercept)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``page_id``, ``host``, ``path`` and the matching ``rule`` and ``verdict`` (null if none) for each row.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    follows it, up to a ``?`` or ``#``. Both are empty if ``url`` is null or has no ``://``. The longest matching
    rule takes precedence, with ties going to the first one listed.
    """
    pattern = "://([^/?#]*)([^?#]*)"
    host, path = (
        coalesce(regexp_extract("url", pattern, group), lit("")) for group in (1, 2)
    )
    host = translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    matched_rule = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        rule_struct = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        matched_rule = matched_rule.when(is_match, rule_struct)
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    return parsed.withColumn("fitting", matched_rule).select(
        *parsed.columns, "fitting.*"
    )


def fit_url_model(
    labelled: DataFrame, config: TrainingConfig = TrainingConfig()
) -> UrlModel:
    """Fit a model on rows with ``host``, ``path`` and ``verdict`` columns, deduplicated by address and verdict.

    If either verdict has no examples, the classes cannot be distinguished and the model blocks nothing.
    """
    valid = labelled.filter(col("verdict").isin(ALLOW, BLOCK))
    examples = checkpoint(
        valid.select(
            concat("host", "path").alias("address"),
            (col("verdict") == BLOCK).alias("blocked"),
        ).distinct()
    )
    totals = dict(examples.groupBy("blocked").count().collect())
    if len(totals) < 2:
        return UrlModel(MarkovModel({}), MarkovModel({}), config.order)

    # Weight examples by their inverse sampling rate so that calibration uses the true class proportions.
    allowed_weight, blocked_weight = (
        max(totals[blocked] / config.max_examples, 1.0) for blocked in (False, True)
    )
    hash_bucket = pmod(xxhash64("address"), lit(1 << 40))
    sample = examples.withColumn(
        "weight", when(col("blocked"), blocked_weight).otherwise(allowed_weight)
    )
    sample = sample.filter(hash_bucket * col("weight") < 1 << 40)
    model = _count_ngrams(sample.filter(hash_bucket % _FOLDS != 0), config)
    scored = _with_scores(
        sample.filter(hash_bucket % _FOLDS == 0), model, ["blocked", "weight"]
    )
    histogram = (
        scored.groupBy(F.round("score", 3), "blocked", "weight").count().collect()
    )
    release(examples)
    return UrlModel(
        model.allowed,
        model.blocked,
        config.order,
        *_fit_platt_scaling(sorted(histogram)),
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Return the ``apply_rules`` output with a ``verdict``, model ``score`` and ``block_chance`` for every row.

    An address that matches no rule is blocked if its probability exceeds ``block_threshold``. If ``model`` is
    omitted, one is fitted on the pages labelled by the rules. A null or malformed ``url`` is treated as an empty
    address. Duplicate rows and null IDs are processed normally, and other columns are ignored.
    """
    labelled = apply_rules(pages, rules)
    with_address = labelled.withColumn("address", concat("host", "path"))
    scored = _with_scores(
        with_address, model or fit_url_model(labelled), labelled.columns
    )
    predicted = when(col("block_chance") > block_threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", coalesce("verdict", predicted))


def _grams(address: str, order: int) -> list[str]:
    """Return an n-gram with ``order`` characters of context for each character and for the end marker."""
    padded = _START * order + address + _END
    return [padded[start : start + order + 1] for start in range(len(address) + 1)]


def _hash_texts(texts: Iterable[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, map(str.encode, texts)), np.uint64)


def _lookup_hashes(
    sorted_hashes: np.ndarray, query_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching hashes in ``sorted_hashes`` and in ``query_hashes``."""
    indices = sorted_hashes.searchsorted(query_hashes)
    found = np.flatnonzero(indices < len(sorted_hashes))
    found = found[sorted_hashes[indices[found]] == query_hashes[found]]
    return indices[found], found


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _count_ngrams(examples: DataFrame, config: TrainingConfig) -> UrlModel:
    def count_batch(batch: pa.RecordBatch) -> list:
        counts_by_class = Counter(), Counter()
        for address, blocked in zip(
            as_objects(batch["address"]), as_objects(batch["blocked"])
        ):
            counts_by_class[blocked].update(_grams(address, config.order))
        ngrams = list(counts_by_class[0] | counts_by_class[1])
        return [
            ngrams,
            *[[counts[ngram] for ngram in ngrams] for counts in counts_by_class],
        ]

    def pack(batch: pa.RecordBatch) -> list:
        ngrams = as_objects(batch["gram"])
        hashes = [_hash_texts(ngrams), _hash_texts(ngram[:-1] for ngram in ngrams)]
        columns = []
        for name in ("allowed", "blocked"):
            counts = batch[name].to_numpy().astype(np.uint64)
            columns.append([np.column_stack([*hashes, counts])[counts > 0].tobytes()])
        return columns

    totals = (
        map_batches(
            examples.select("address", "blocked"),
            count_batch,
            "gram string, allowed long, blocked long",
        )
        .withColumn("start", explode(sequence(lit(1), lit(config.order + 1))))
        .groupBy(expr("substr(gram, start) AS gram"))
        .agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
    )
    packed = checkpoint(map_batches(totals, pack, "allowed binary, blocked binary"))
    bufs = [bytearray(), bytearray()]
    for row in packed.toLocalIterator():
        for buf, chunk in zip(bufs, row):
            buf.extend(chunk)
    release(packed)
    models = [
        MarkovModel.of_hashes(*np.frombuffer(bufs.pop(0), np.uint64).reshape(-1, 3).T)
        for _ in (ALLOW, BLOCK)
    ]
    return UrlModel(*models, config.order)


def _with_scores(df: DataFrame, model: UrlModel, keep: Sequence[str]) -> DataFrame:
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def score_batch(addresses: pa.Array) -> list:
        scores = broadcast_model.value.scores(as_objects(addresses))
        return [scores, broadcast_model.value.block_chances(scores)]

    return map_rows(
        df, keep, [col("address")], score_batch, "score double, block_chance double"
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_platt_scaling(
    histogram: Sequence[tuple[float, bool, float, int]],
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept by Newton's method. Smoothed targets keep both finite."""
    if len({blocked for _, blocked, _, _ in histogram}) < 2:
        return 1.0, 0.0
    scores, blocked, weights, counts = map(np.array, zip(*histogram))
    targets = np.where(
        blocked, 1 - 1 / (counts[blocked].sum() + 2), 1 / (counts[~blocked].sum() + 2)
    )
    features, weights = (
        np.column_stack([scores, np.ones(len(scores))]),
        weights * counts / (weights * counts).sum(),
    )

    def log_loss(params: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ params) - targets * (features @ params)
        )

    params, improvement = np.zeros(2), 1.0
    while improvement > 1e-12:
        probabilities = _sigmoid(features @ params)
        hessian = features.T * (
            weights * probabilities * (1 - probabilities)
        ) @ features + 1e-12 * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (weights * (targets - probabilities))
        )
        next_params = min(
            (params + step / 2**halvings for halvings in range(30)), key=log_loss
        )
        params, improvement = next_params, log_loss(params) - log_loss(next_params)
    return float(params[0]), float(params[1])
