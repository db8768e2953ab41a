"""Operators for the organization, engagement and analysis hierarchy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, lit, when

from ledgerscope.functions.ids import entity_id
from ledgerscope.functions.links import (
    DEFAULT_BASE_URL,
    build_link,
    link_host,
    linked_result_id,
)
from ledgerscope.operators.runs import first_per_key
from ledgerscope.scale.joins import lookup

ENGAGEMENT_NAME_COLUMNS = ("organization_name", "engagement_name")


def get_earliest_analyses(analyses: DataFrame) -> DataFrame:
    """Return the earliest analysis for each engagement."""
    return first_per_key(analyses, ["engagement_id"], ["created_at", "analysis_id"])


def get_sole_analyses(analyses: DataFrame) -> DataFrame:
    """Return the analyses of engagements that have exactly one analysis."""
    single_analysis_df = (
        analyses.groupBy("engagement_id").count().filter(col("count") == 1)
    )
    return lookup(analyses, single_analysis_df, "engagement_id", "semi")


def attach_context(
    df: DataFrame, analyses: DataFrame, engagements: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the ``engagement_id`` and ``organization_id`` of each row's analysis.

    ``label`` is the hierarchy's name path, or null if the analysis or engagement is unknown.
    """
    analysis_dim = analyses.select("analysis_id", "analysis_name", "engagement_id")
    engagement_dim = engagements.select(
        "engagement_id", "organization_id", *ENGAGEMENT_NAME_COLUMNS
    )
    joined_df = lookup(df.drop("engagement_id"), analysis_dim, "analysis_id", how)
    joined_df = lookup(joined_df, engagement_dim, "engagement_id", how)
    name_cols = [*ENGAGEMENT_NAME_COLUMNS, "analysis_name"]
    label = when(col("organization_id").isNotNull(), concat_ws(" / ", *name_cols))
    return joined_df.withColumn("label", label).drop(*name_cols)


def build_links(
    df: DataFrame, view: str, base_url: str = DEFAULT_BASE_URL, column: str = "link"
) -> DataFrame:
    """Add a link to a page of the review application, built from each row's IDs."""
    return df.withColumn(column, build_link(view, base_url))


def parse_links(df: DataFrame, column: str = "analysis_url") -> DataFrame:
    """Add ``host`` and ``analysis_result_id`` columns parsed from each row's URL."""
    url = col(column)
    return df.withColumns(
        {"host": link_host(url), "analysis_result_id": linked_result_id(url)}
    )


def get_or_create(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the existing rows plus one incoming row per new key, flagged as ``created``."""
    new_df = lookup(
        incoming.dropDuplicates(list(key)),
        existing.select(*key).distinct(),
        key,
        "anti",
    )
    return existing.withColumn("created", lit(False)).unionByName(
        new_df.withColumn("created", lit(True)), allowMissingColumns=True
    )


def resolve_engagements(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Resolve IDs for every existing or incoming pair of organization and engagement names.

    Existing IDs take precedence. A new engagement is matched to an organization by name, and the
    organization is created if needed. Adds the flags ``organization_created`` and
    ``engagement_created``.
    """
    # Salt new IDs with the row count so that reusing a renamed entity's old name gives a new ID.
    id_salt = lit(existing.count())
    organizations = existing.groupBy("organization_name").agg(
        F.min("organization_id").alias("known_id")
    )
    engagements = get_or_create(
        first_per_key(existing, ENGAGEMENT_NAME_COLUMNS, ["engagement_id"]),
        incoming.dropna(subset=ENGAGEMENT_NAME_COLUMNS),
        ENGAGEMENT_NAME_COLUMNS,
    )
    organization_name, engagement_name = map(col, ENGAGEMENT_NAME_COLUMNS)
    new_organization_id = entity_id("organization", id_salt, organization_name)
    new_engagement_id = entity_id(
        "engagement", id_salt, organization_name, engagement_name
    )
    resolved_df = lookup(engagements, organizations, "organization_name").withColumns(
        {
            "organization_id": coalesce(
                "organization_id", "known_id", new_organization_id
            ),
            "engagement_id": coalesce("engagement_id", new_engagement_id),
            "organization_created": isnull("known_id"),
        }
    )
    return resolved_df.withColumnRenamed("created", "engagement_created").drop(
        "known_id"
    )
