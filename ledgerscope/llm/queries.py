"""Queries that apply each corpus operator to a full dataset table with default settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    octet_length,
    sort_array,
)

from ledgerscope.llm.decontamination import find_benchmark_copies
from ledgerscope.llm.document_classifier import train_classifier
from ledgerscope.llm.expressions import coalesce_empty
from ledgerscope.llm.html_extraction import extract_main_text
from ledgerscope.llm.identity import with_composite_ids, restore_doc_ids
from ledgerscope.llm.licenses import scan_licenses
from ledgerscope.llm.near_duplicates import near_duplicate_classes
from ledgerscope.llm.packing import pack_documents
from ledgerscope.llm.quality_classifier import score_quality
from ledgerscope.llm.quality_rules import BASE_RULES, apply_quality_rules
from ledgerscope.llm.repeated_passages import remove_repeated_passages
from ledgerscope.llm.tables import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    document_site_columns,
    read_corpus,
    read_table,
)
from ledgerscope.llm.token_counts import (
    max_prefix_length,
    add_prefix_token_counts,
    total_tokens,
)
from ledgerscope.llm.tokenizing import tokenizer_path
from ledgerscope.llm.url_examples import generate_example_urls
from ledgerscope.llm.url_filter import UrlRule, filter_urls, train_url_model
from ledgerscope.scale.joins import shuffle_join

TOKEN_LIMIT = 512
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document."""
    return scan_licenses(read_corpus(spark, data_dir))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document, or piece of a long document, a position in a 4096-token sequence."""
    return pack_documents(
        read_corpus(spark, data_dir), tokenizer_path(PACKING_TOKENIZER)
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text metrics, ``kept`` flag and failed rules."""
    base_rule_names = lit([rule.name for rule in BASE_RULES])
    return apply_quality_rules(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        "failed_rules",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and how many characters fit the token limit."""
    docs = read_corpus(spark, data_dir)
    return add_prefix_token_counts(docs, tokenizer_path(COUNTING_TOKENIZER)).select(
        "doc_id",
        octet_length(coalesce_empty("text")).cast("bigint").alias("n_bytes"),
        total_tokens().alias("n_tokens"),
        (total_tokens() > TOKEN_LIMIT).alias("over_limit"),
        max_prefix_length(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark items it contains."""
    docs = with_composite_ids(read_table(spark, data_dir, "documents"))
    matches = find_benchmark_copies(docs, read_table(spark, data_dir, "benchmark"))
    matches_by_doc = matches.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.min("edits").alias("fewest_edits"),
    )
    return restore_doc_ids(
        shuffle_join(docs.select("doc_id"), matches_by_doc, "doc_id")
    ).select(
        "doc_id",
        col("item_ids").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        "fewest_edits",
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, falling back to the model if no rule matches."""
    model = train_url_model(generate_example_urls(spark))
    return filter_urls(read_table(spark, data_dir, "pages"), model, URL_RULES)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and whether it is the canonical document."""
    classes = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return classes.withColumn("kept", col("doc_id") == col("class_id"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that already appear in an earlier document."""
    num_removed = aggregate(
        "removed_spans.words", lit(0).cast("bigint"), lambda acc, n: acc + n
    )
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", num_removed.alias("n_removed_words"), "removed_spans"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being neither junk nor toxic, and its ``kept`` flag."""
    docs = read_table(spark, data_dir, "documents")
    classifier = train_classifier(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, classifier, **document_site_columns())
