"""Identifiers for new organizations, engagements, results and tasks."""

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, sha2, substring, to_json


def entity_id(entity_type: str, *natural_key: Column) -> Column:
    """Hash an entity's natural key into a deterministic 24-character hex ID.

    Unlike a random ID or a counter, it is stable across task retries and job reruns.
    """
    parts = array(lit(entity_type), *[part.cast("string") for part in natural_key])
    return substring(sha2(to_json(parts), 256), 1, 24)
