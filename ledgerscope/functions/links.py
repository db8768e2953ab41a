"""Build review application URLs from IDs and extract IDs from those URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    split,
)

DEFAULT_BASE_URL = "https://review.example"

# Each view maps to its (path segment, ID column) pairs and a URL suffix.
_ORGANIZATION = (("organization", "organization_id"),)
_ENGAGEMENT = (*_ORGANIZATION, ("engagement", "engagement_id"))
_RESULT = (*_ENGAGEMENT, ("analysis", "analysis_result_id"))
VIEWS = {
    "organization": (_ORGANIZATION, ""),
    "engagement": (_ENGAGEMENT, ""),
    "analysis_list": (_ENGAGEMENT, "/analysis-list"),
    "result": (_RESULT, ""),
    "risk_overview": (_RESULT, "/analyze/risk-overview?"),
}

# Matches an HTTP(S) URL without whitespace. Group 1 captures the host and group 2 the path.
_URL_PATTERN = (
    r"(?U)\A(?=\S*\z)https?://(?:[^/?#]*@)?(\[[^/?#@\]]+\]|[^/?#@:]+)(?::[^/?#@]*)?"
    r"(/[^?#]*)?(?:[?#].*)?\z"
)


def build_link(view: str, base_url: str = DEFAULT_BASE_URL) -> Column:
    """Build the URL for one of ``VIEWS`` from the row's ID columns, or null if any ID is null."""
    levels, suffix = VIEWS[view]
    path = [part for name, column in levels for part in (lit(f"/{name}/"), col(column))]
    return concat(lit(f"{base_url.rstrip('/')}/app"), *path, lit(suffix))


def link_host(url: Column) -> Column:
    """Extract the lowercase host without user info or port, or null for an invalid URL."""
    return nullif(lower(regexp_extract(url, _URL_PATTERN, 1)), lit(""))


def extract_path_segment_after(url: Column, name: str) -> Column:
    """Return the path segment after the first one equal to ``name``, or null if there is none."""
    segments = split(regexp_extract(url, _URL_PATTERN, 2), "/")
    position = nullif(array_position(segments, name), lit(0))
    return nullif(get(segments, position.cast("int")), lit(""))


def linked_result_id(url: Column) -> Column:
    """Extract the result ID from a URL. Despite its name, ``/analysis/`` precedes a result ID."""
    return extract_path_segment_after(url, "analysis")
