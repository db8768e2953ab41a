"""Rule-based quality filtering: a table of thresholds, compiled into one Spark projection."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from ledgerscope.llm.expressions import let, coalesce_empty, shingle_hashes

# The most common function words in English, French, German and Spanish.
STOP_WORDS = """
    a and are as at be by for from have in is it not of on that the this to was with
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    als auf das dem den der die ein eine für im ist mit nicht sich und von zu
    al con del el es las lo los no para por se su una y
""".split()

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class Rule:
    """A range check on the metric ``measure``, optionally divided by the metric ``per``.

    The bounds are inclusive. A ratio with a zero denominator passes.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float = 0
    at_most: float = float("inf")

    def fails(self, metrics: Column) -> Column:
        """Return whether the given struct of text metrics violates the rule."""
        value = try_divide(
            metrics[self.measure], metrics[self.per] if self.per else lit(1)
        )
        return coalesce(~value.between(self.at_least, self.at_most), lit(False))


# Base rules are the minimum requirements for usable text. Prose rules separate prose from junk.
BASE_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5),
)
PROSE_RULES = (
    Rule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("capitals", "n_capitals", per="word_chars", at_most=0.3),
    Rule("digits", "n_digits", per="word_chars", at_most=0.3),
    Rule("stop_words", "n_stop_words", per="n_words", at_least=0.04),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.4),
    Rule("short_lines", "n_words", per="n_lines", at_least=3),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("cut_off_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = BASE_RULES + PROSE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, text metrics, ``failed_rules`` names and ``kept`` flag.

    Words are delimited by ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts
    lines that duplicate an earlier line. ``n_repeat_words`` counts the words covered by trigrams
    that occur more than once.

    Every row is evaluated independently and without truncation, including duplicates and rows with
    a null id. A null text is treated as empty, so all its metrics are 0. Other columns are ignored.
    """

    def evaluate_rules(metrics: Column) -> Column:
        checks = [when(rule.fails(metrics), rule.name) for rule in rules]
        failed_rules = array_compact(array(*checks).cast("array<string>"))
        return struct(metrics.alias("measures"), failed_rules.alias("failed_rules"))

    result = let(
        _compute_text_metrics(coalesce_empty("text"), stop_words), evaluate_rules
    )
    return docs.select("doc_id", result.alias("verdict")).select(
        "doc_id",
        "verdict.measures.*",
        "verdict.failed_rules",
        (size("verdict.failed_rules") == 0).alias("kept"),
    )


def _compute_text_metrics(text: Column, stop_words: Sequence[str]) -> Column:
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def count_chars(pattern: str) -> Column:
        return length(concat_ws("", regexp_extract_all(text, lit(f"{pattern}+"), 0)))

    def ends_with_ellipsis(line: Column) -> Column:
        return rtrim(line).endswith("...") | rtrim(line).endswith("…")

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_digits": count_chars("[0-9]"),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"\A\s*[-*•]\s"))
            ),
            "n_ellipsis_lines": size(F.filter(lines, ends_with_ellipsis)),
        }
        return struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    all_words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting the n-grams by hash makes duplicates adjacent, which keeps this cheap for long texts.
    """
    ngrams = transform(
        shingle_hashes(words, _REPEAT_NGRAM_SIZE),
        lambda ngram_hash, position: struct(
            ngram_hash.alias("hash"), position.alias("at")
        ),
    )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        repeats = F.filter(
            sorted_ngrams,
            lambda ngram, index: (
                get(sorted_ngrams, index - 1)["hash"] == ngram["hash"]
            )
            | (get(sorted_ngrams, index + 1)["hash"] == ngram["hash"]),
        )
        positions = transform(
            repeats,
            lambda ngram: array(*[ngram["at"] + i for i in range(_REPEAT_NGRAM_SIZE)]),
        )
        return size(array_distinct(flatten(positions)))

    return let(sort_array(ngrams), count_covered_words)
