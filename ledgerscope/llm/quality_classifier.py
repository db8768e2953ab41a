"""Document quality scoring with hierarchical empirical Bayes, combining text and site signals.

Each path's proportion of good documents is shrunk towards its host's, and each host's towards the
corpus mean. The amount of shrinkage is estimated from the variance between hosts and between
paths. A document's posterior odds are its path's odds times the classifier's likelihood ratio for
its text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, try_divide

from ledgerscope.llm.document_classifier import DocumentClassifier
from ledgerscope.llm.identity import with_composite_ids, restore_doc_ids
from ledgerscope.scale.joins import join_back
from ledgerscope.scale.scratch import materialize

# Bounds on the prior strength, expressed as a pseudo-count of documents.
_MIN_PRIOR_STRENGTH = 2.0
_MAX_PRIOR_STRENGTH = 1e6
_MAX_PROBABILITY = 1 - 1e-9


def score_quality(
    docs: DataFrame,
    classifier: DocumentClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, posterior quality ``score`` and ``kept`` flag.

    ``text_score`` is the classifier's probability for the text alone. ``host_score`` and
    ``path_score`` are leave-one-out posterior proportions of good documents, so a document's own
    evidence is not counted twice. All site statistics come from grouped sums over every row.

    A text that is null or has no words scores 0, and the threshold is inclusive. A null host or
    path is treated as a regular group. Every row is scored in full and contributes to its site,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    site_columns = [host.alias("host"), path.alias("path")]
    text_probability = classifier.probability("text").alias("text_score")
    scored = materialize(docs.select("doc_id", *site_columns, text_probability))
    path_stats = materialize(
        scored.groupBy("host", "path").agg(
            count("*").alias("path_docs"), F.sum("text_score").alias("path_good")
        )
    )
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            F.sum("path_docs").alias("host_docs"), F.sum("path_good").alias("host_good")
        )
    )
    num_docs, num_good = host_stats.agg(F.sum("host_docs"), F.sum("host_good")).first()
    corpus_mean = lit(
        _posterior_mean(
            num_good or 0, num_docs or 0, classifier.base_rate, _MIN_PRIOR_STRENGTH
        )
    )

    host_good, host_docs, path_good, path_docs, text_score = map(
        col, ("host_good", "host_docs", "path_good", "path_docs", "text_score")
    )
    host_strength = estimate_prior_strength(
        host_stats, host_good, host_docs, corpus_mean
    )
    site_stats = materialize(join_back(path_stats, host_stats, "host", null_safe=True))
    host_mean = _posterior_mean(host_good, host_docs, corpus_mean, host_strength)
    paths_with_siblings = site_stats.filter(path_docs < host_docs)
    path_strength = estimate_prior_strength(
        paths_with_siblings, path_good, path_docs, host_mean
    )

    host_score = _posterior_mean(
        host_good - text_score, host_docs - 1, corpus_mean, host_strength
    )
    path_score = _posterior_mean(
        path_good - text_score, path_docs - 1, host_score, path_strength
    )
    posterior_odds = (
        _odds(path_score) * _odds(text_score) / _odds(lit(classifier.base_rate))
    )
    score = posterior_odds / (1 + posterior_odds)
    return join_back(scored, site_stats, ["host", "path"], null_safe=True).select(
        "doc_id",
        (score >= threshold).alias("kept"),
        score.alias("score"),
        text_score,
        host_score.alias("host_score"),
        path_score.alias("path_score"),
    )


def drop_low_quality(
    docs: DataFrame,
    classifier: DocumentClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Drop the documents that ``score_quality`` rejects, preserving all columns.

    Rows with the same id and text are all dropped if any of them is rejected. Different texts with
    the same or a null ``doc_id`` are evaluated separately.
    """
    docs = with_composite_ids(docs)
    rejected = score_quality(docs, classifier, host, path, threshold).filter(
        ~col("kept")
    )
    return restore_doc_ids(join_back(docs, rejected.select("doc_id"), "doc_id", "anti"))


def estimate_prior_strength(
    groups: DataFrame, num_good: Column, num_docs: Column, prior_mean: Column
) -> float:
    """Estimate the strength of a beta prior around ``prior_mean`` by the method of moments.

    The result is a pseudo-count of documents. The prior is strong if groups differ no more than
    expected by chance, and weak if each group is almost entirely good or entirely bad.
    """
    variance = prior_mean * (1 - prior_mean)
    excess_variance = (num_good - num_docs * prior_mean) ** 2 - num_docs * variance
    correlation = groups.agg(
        try_divide(F.sum(excess_variance), F.sum(variance * num_docs * (num_docs - 1)))
    )
    intraclass_correlation = max(
        correlation.first()[0] or 0, 1 / (_MAX_PRIOR_STRENGTH + 1)
    )
    return max(1 / intraclass_correlation - 1, _MIN_PRIOR_STRENGTH)


def _posterior_mean(num_good, num_docs, prior_mean, prior_strength: float):
    return (num_good + prior_strength * prior_mean) / (num_docs + prior_strength)


def _odds(probability: Column) -> Column:
    clipped = least(probability, lit(_MAX_PROBABILITY))
    return clipped / (1 - clipped)
