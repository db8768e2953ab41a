"""Column expression helpers for text and arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    greatest,
    lit,
    size,
    transform,
    xxhash64,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body``.

    Spark otherwise re-evaluates an expression at every reference, and per element inside a lambda.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def coalesce_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def shingle_hashes(words: Column, width: int) -> Column:
    """Return a 64-bit hash of each ``width``-word shingle, in order.

    ``words`` is evaluated multiple times.
    """
    first_words = F.slice(words, 1, greatest(size(words) - (width - 1), lit(0)))
    return transform(
        first_words,
        lambda word, i: xxhash64(
            word, *[words[i + offset] for offset in range(1, width)]
        ),
    )
