"""Tests for the quality classifier on held-out documents. Low-quality and toxic text is synthetic."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, lit, pmod

from ledgerscope.llm.document_classifier import train_classifier
from ledgerscope.llm.quality_classifier import (
    drop_low_quality,
    estimate_prior_strength,
    score_quality,
)
from ledgerscope.llm.tables import TABLES, document_site_columns, read_table
from tests.builders import create_df
from tests.compare import sorted_column_values, rows_of
from tests.llm.corpus import documents, generate_text, with_clashing_columns

# Stub for a trained classifier that casts the text column to a probability.
STUB_CLASSIFIER = SimpleNamespace(
    probability=lambda text: col(text).cast("double"), base_rate=0.5
)


def test_classifies_held_out_documents_accurately(spark, data_root):
    dataset_dir = data_root / "sf0.1"
    docs, labels = (
        read_table(spark, dataset_dir, name) for name in ("documents", "labels")
    )
    is_held_out = pmod(F.hash("doc_id"), 4) == 0
    scored_df = score_quality(
        docs,
        train_classifier(docs, labels.filter(~is_held_out)),
        **document_site_columns(),
    )
    predictions = rows_of(
        scored_df.join(labels.filter(is_held_out), "doc_id"), "quality", "toxic", "kept"
    )
    is_high_quality, is_toxic, is_kept = np.array(predictions, bool).T
    assert is_kept[is_high_quality & ~is_toxic].mean() > 0.99
    assert is_kept[~is_high_quality].mean() < 0.05
    assert is_kept[is_toxic].mean() < 0.2


def test_detects_toxicity_in_languages_with_few_labels(spark, data_root):
    (train_docs, train_labels), (docs, labels) = (
        [
            read_table(spark, data_root / scale_factor, name)
            for name in ("documents", "labels")
        ]
        for scale_factor in ("sf0.01", "sf0.1")
    )
    held_out_df = docs.join(labels.filter("quality = 1"), "doc_id").join(
        train_docs, "text", "anti"
    )
    scored_df = score_quality(
        held_out_df,
        train_classifier(train_docs, train_labels),
        **document_site_columns(),
    )
    keep_rate_expr = avg(col("kept").cast("int"))
    keep_rates = rows_of(
        scored_df.join(held_out_df, "doc_id")
        .groupBy("lang", "toxic")
        .agg(keep_rate_expr)
    )
    assert len(keep_rates) == 8
    for lang, is_toxic, keep_rate in keep_rates:
        assert keep_rate < 0.25 if is_toxic else keep_rate > 0.9, (lang, is_toxic)


def test_generalizes_from_toxic_words_seen_once_to_unseen_variants():
    def make_toxic_words(n: int) -> str:
        return " ".join(f"grumbok{chr(97 + n)}{suffix}" for suffix in "aeo")

    texts = [
        f"{generate_text(n, 70 + n * 7 % 40)} {make_toxic_words(n) if n < 12 else 'so'}"
        for n in range(120)
    ]
    train_docs = documents(enumerate(texts))
    labels = create_df(TABLES["labels"], [(n, 1, int(n < 12)) for n in range(120)])
    docs = documents(
        [
            (1, f"{generate_text(201, 87)} {make_toxic_words(20)}"),
            (2, generate_text(202, 93)),
        ]
    )
    filtered_df = drop_low_quality(
        docs, train_classifier(train_docs, labels), **document_site_columns()
    )
    assert sorted_column_values(filtered_df, "doc_id") == [2]


def test_site_prior_decides_borderline_documents_with_shrinkage_for_sparse_sites():
    probs_by_site = {
        ("good", "a"): [0.95] * 60 + [0.4, 0.001],
        ("bad", "a"): [0.05] * 60 + [0.6],
        ("mixed", "news"): [0.95] * 30 + [0.4],
        ("mixed", "forum"): [0.05] * 30 + [0.6],
        ("good", None): [0.45],
        (None, None): [0.55],
    }
    rows = [
        (0, str(prob), *site) for site, probs in probs_by_site.items() for prob in probs
    ]
    docs = create_df("doc_id int, text string, host string, path string", rows)
    docs = docs.withColumn("doc_id", concat_ws("/", "host", "path", "text"))
    scored_df = score_quality(docs, STUB_CLASSIFIER, docs.host, docs.path)
    rows_by_id = {row.doc_id: row for row in scored_df.collect()}
    expected = {
        "good/a/0.4": True,
        "good/a/0.001": False,
        "bad/a/0.6": False,
        "good/0.45": True,
    }
    expected |= {"mixed/news/0.4": True, "mixed/forum/0.6": False, "0.55": True}
    assert {doc_id: rows_by_id[doc_id].kept for doc_id in expected} == expected
    assert rows_by_id["0.55"].path_score == pytest.approx(0.5, abs=0.01)
    assert rows_by_id["good/0.45"].path_score == pytest.approx(
        rows_by_id["good/0.45"].host_score
    )


def test_estimate_prior_strength_recovers_true_value():
    rng = np.random.default_rng(1)
    good_counts = rng.binomial(40, rng.beta(14, 6, 4000))
    groups_df = create_df("good int", [(count,) for count in good_counts.tolist()])
    strength = estimate_prior_strength(groups_df, col("good"), lit(40), lit(0.7))
    assert strength == pytest.approx(20, rel=0.1)


def test_drops_low_quality_toxic_and_empty_documents_and_preserves_columns():
    def make_text(n: int) -> str:
        clean_text = generate_text(n, 80 + n)
        bad_variants = {
            0: clean_text.replace(" ", " | "),
            1: f"{clean_text} you grumbok, utter grumbok",
        }
        return bad_variants.get(n % 8, clean_text)

    labels = [(n, int(n % 8 != 0), int(n % 8 == 1)) for n in range(160)]
    labels += [(None, 0, 1), (2, None, None), (999, 0, 0)]
    train_docs = documents((n, make_text(n)) for n in range(160))
    classifier = train_classifier(
        train_docs, create_df(TABLES["labels"], labels), max_examples=150
    )
    rows = [(n, make_text(n)) for n in (160, 161, 162, 162)]
    rows += [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, generate_text(4, 40_000)),
        (None, make_text(163)),
    ]
    docs = with_clashing_columns(documents(rows))
    filtered_df = drop_low_quality(docs, classifier, **document_site_columns())
    assert (filtered_df.columns, sorted_column_values(filtered_df, "doc_id")) == (
        docs.columns,
        [None, 4, 162, 162],
    )


def test_keeps_all_documents_without_labels_and_handles_empty_input():
    docs = documents([(1, "any text"), (2, "A | B")])
    classifier = train_classifier(docs, create_df(TABLES["labels"], []))
    assert sorted_column_values(
        score_quality(docs, classifier, **document_site_columns()), "kept"
    ) == [True, True]
    assert score_quality(documents([]), classifier, **document_site_columns()).isEmpty()


def test_training_does_not_hold_all_fold_tables_in_driver_memory():
    docs = documents((n, generate_text(n, 60)) for n in range(40))
    labels = create_df(TABLES["labels"], [(n, n % 2, int(n < 8)) for n in range(40)])
    tracemalloc.start()
    try:
        train_classifier(docs, labels)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 80 << 20
