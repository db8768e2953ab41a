"""URL filtering with allow/block rules, falling back to a trained model when no rule matches.

The model is a logistic regression on hashed character n-grams of the host and the path.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from ledgerscope.llm.arrays import explode_indices
from ledgerscope.llm.blocks import map_blocks
from ledgerscope.llm.expressions import coalesce_empty

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NGRAM_LENGTHS = (3, 4, 5)

_NUM_ITERATIONS = 200
_LEARNING_RATE = 0.05
_MOMENTUM = 0.9


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is 'allow' or 'block', not {self.verdict!r}")

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """One weight per hash bucket. The last bucket is set for every URL and holds the intercept."""

    weights: np.ndarray

    def block_score(self) -> Column:
        """Return the probability that a URL should be blocked, given its ``host`` and ``path``."""

        def predict(_: pa.StringArray, buckets: pa.ListArray) -> pa.DoubleArray:
            row_indices = explode_indices(buckets.value_lengths().to_numpy())[0]
            return pa.array(
                _predict_probabilities(
                    self.weights[buckets.flatten().to_numpy()], row_indices
                )
            )

        features = _hash_features(len(self.weights) - 1)
        return map_blocks(predict, "double", concat("host", "path"), features)


def train_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 50_000,
    num_buckets: int = 1 << 18,
    l2_penalty: float = 3e-5,
) -> UrlModel:
    """Fit the model on at most ``max_examples`` rows of ``url`` and ``blocked``, sampled by hash.

    Rows with a null URL or label are ignored. If no rows remain, every URL scores 0.5.
    """
    examples = (
        labelled_urls.dropna(subset=["url", "blocked"])
        .orderBy(xxhash64("url"), "blocked")
        .limit(max_examples)
        .select(*_extract_host_and_path(), col("blocked").cast("double"))
        .select(_hash_features(num_buckets).alias("slots"), "blocked")
        .toArrow()
    )
    row_indices = explode_indices(pc.list_value_length(examples["slots"]).to_numpy())[0]
    active_buckets, col_indices = np.unique(
        pc.list_flatten(examples["slots"]).to_numpy(), return_inverse=True
    )
    weights = np.zeros(num_buckets + 1, np.float32)
    weights[active_buckets] = _fit_logistic_regression(
        row_indices, col_indices, examples["blocked"].to_numpy(), l2_penalty
    )
    return UrlModel(weights)


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    The longest matching rule applies, with ties going to the first listed. If no rule matches, a
    URL is blocked when the model's ``block_score`` exceeds the threshold.

    A URL that is null or lacks ``://`` has an empty host and path, and a URL without a host is
    blocked. Every row is evaluated independently on its full host and path, including duplicates
    and rows with a null id. Other columns are ignored.
    """
    parsed = pages.select("page_id", *_extract_host_and_path())
    scored = parsed.withColumns(
        {"fit": _match_longest_rule(rules), "block_score": model.block_score()}
    )
    should_block = (col("host") == "") | (col("block_score") > threshold)
    verdict = coalesce("fit.verdict", when(should_block, "block").otherwise("allow"))
    return scored.select(
        *parsed.columns, "fit.rule", verdict.alias("verdict"), "block_score"
    )


def _extract_host_and_path() -> list[Column]:
    host, path = (
        regexp_extract(coalesce_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return [
        translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()).alias("host"),
        path.alias("path"),
    ]


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule:string, verdict:string>"))


def _hash_features(num_buckets: int) -> Column:
    def hash_ngrams(column: str, length: int) -> Column:
        padded = concat(lit("^"), lower(column), lit("$"))
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))"), 1)
        return transform(
            ngrams, lambda ngram: pmod(F.hash(lit(column), ngram), num_buckets)
        )

    buckets = [
        hash_ngrams(column, length)
        for column in ("host", "path")
        for length in _NGRAM_LENGTHS
    ]
    return array_append(array_distinct(concat(*buckets)), num_buckets)


def _predict_probabilities(
    feature_weights: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -np.bincount(row_indices, feature_weights)))


def _fit_logistic_regression(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit ridge logistic regression on a sparse binary (COO) matrix using AdaGrad with momentum."""
    weights, velocity, squared_gradient_sum = np.zeros(
        (3, col_indices.max(initial=-1) + 1)
    )
    for _ in range(_NUM_ITERATIONS):
        errors = (
            _predict_probabilities(weights[col_indices], row_indices) - labels
        ) / len(labels)
        gradient = np.bincount(col_indices, errors[row_indices]) + l2_penalty * weights
        squared_gradient_sum += gradient**2
        velocity = _MOMENTUM * velocity + gradient / np.sqrt(
            squared_gradient_sum + 1e-12
        )
        weights -= _LEARNING_RATE * velocity
    return weights
