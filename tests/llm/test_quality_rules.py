"""Tests for quality rules against a pure Python reference implementation."""

from collections import Counter
from random import Random

from ledgerscope.llm.quality_rules import Rule, apply_quality_rules
from tests.compare import executed_plan, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def expected_metrics(text: str) -> tuple:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_indices = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def test_metrics_match_python_reference():
    rng = Random(1)
    random_texts = ["".join(rng.choices("ab#🙂  \n\v", k=n)) for n in range(120)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a",
        "a a a a",
        "ab c d a bc d",
        generate_text(1, 40_000) * 2,
    ]
    docs = with_clashing_columns(
        documents([*enumerate(texts), (3, "one"), (None, "no id")])
    )
    expected = [
        (n, *expected_metrics(text or ""))
        for n, text in [*enumerate(texts), (3, "one")]
    ]
    actual = rows_of(apply_quality_rules(docs), "doc_id", *METRIC_COLUMNS)
    assert actual == [(None, *expected_metrics("no id")), *sorted(expected)]


def test_each_low_quality_text_fails_expected_rule():
    words = generate_text(1, 200).split()
    four_word_lines = [" ".join(words[i : i + 4]) for i in range(0, 200, 4)]
    failing_text_by_rule = {
        "too_short": generate_text(1, 49),
        "repeated_phrases": f"{generate_text(1, 30)} " * 2,
        "word_length": " ".join(word * 4 for word in words),
        "symbols": " | ".join(words),
        "capitals": generate_text(1, 200).upper(),
        "digits": " 123456 ".join(words),
        "stop_words": " ".join(word for word in words if len(word) > 3),
        "repeated_lines": generate_text(1, 200) + "\nagain" * 3,
        "short_lines": "\n".join(words),
        "bullet_lines": "\n- ".join(four_word_lines),
        "cut_off_lines": "...\n".join(four_word_lines),
    }
    result_df = apply_quality_rules(
        documents(enumerate([generate_text(1, 50), *failing_text_by_rule.values()]))
    )
    clean_row, *failing_rows = rows_of(result_df, "doc_id", "kept", "failed_rules")
    assert clean_row == (0, True, [])
    for rule_name, (_, is_kept, failed_rules) in zip(
        failing_text_by_rule, failing_rows, strict=True
    ):
        assert not is_kept and rule_name in failed_rules


def test_rules_run_in_single_stage_without_udfs(spark, tmp_path):
    documents([(1, "a b"), (2, "a b c")]).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    result_df = apply_quality_rules(docs, [Rule("long", "n_words", at_most=2)])
    assert rows_of(result_df, "doc_id", "kept") == [(1, True), (2, False)]
    plan = executed_plan(result_df)
    assert not any(node in plan for node in ("Exchange", "Python", "Generate"))
    assert plan.count("sort_array") == 1
    assert apply_quality_rules(documents([]), []).isEmpty()
