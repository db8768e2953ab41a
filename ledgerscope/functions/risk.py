"""Risk score thresholds and conversions. Scores are integers in hundredths of a percent."""

from pyspark.sql import Column
from pyspark.sql.functions import when

MEDIUM_RISK = 1500
HIGH_RISK = 3000
MAX_RISK = 10000


def risk_percent(risk: Column) -> Column:
    """Convert a risk score to an exact percentage, e.g. 3000 to 30.00."""
    return (risk.cast("decimal(12,0)") / 100).cast("decimal(12,2)")


def risk_band(risk: Column) -> Column:
    """Classify a risk score as LOW, MEDIUM or HIGH, preserving nulls."""
    return (
        when(risk >= HIGH_RISK, "HIGH")
        .when(risk >= MEDIUM_RISK, "MEDIUM")
        .when(risk.isNotNull(), "LOW")
    )
