"""Models trained on line-level risk scores from an external scoring service."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_arrays,
)

from ledgerscope.functions.risk import MAX_RISK
from ledgerscope.learning.features import (
    prepare_model_input,
    extract_line_features,
    build_feature_stages,
)
from ledgerscope.operators.indicators import Indicator
from ledgerscope.operators.ledger import LINE_KEY, LINE_KEY_ROWID_FIRST
from ledgerscope.operators.scoring import score_lines
from ledgerscope.scale.scratch import materialize


def learn_service_risk(
    ledger: DataFrame, service_lines: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Train on lines dated before the cutoff and predict service risk for lines on or after it.

    ``service_lines`` provides the labels, keyed by analysis and rowid. The model is saved to
    ``model_path``, which must not exist yet, for use by ``estimate_service_risk``. If there is no
    training data, no model is saved and all predictions are 0.
    """
    labels = service_lines.select(*LINE_KEY, col("risk").alias("service_risk"))
    lines = extract_line_features(ledger, *LINE_KEY, "effective_date").dropDuplicates(
        LINE_KEY_ROWID_FIRST
    )
    lines = materialize(lines.join(labels, LINE_KEY_ROWID_FIRST, "left"))
    train_df = lines.filter(
        (col("effective_date") < cutoff) & isnotnull("service_risk")
    )
    inference_df = lines.filter(col("effective_date") >= cutoff)
    if train_df.isEmpty():
        predictions = inference_df.withColumn("predicted_risk", lit(0.0))
    else:
        # The normal-equation solver needs one pass; light regularization handles collinearity.
        regression = LinearRegression(
            labelCol="service_risk", solver="normal", regParam=1.0
        )
        model = Pipeline(stages=[*build_feature_stages(), regression]).fit(
            prepare_model_input(train_df)
        )
        model.save(str(model_path))
        predictions = _predict_risk(model, inference_df)
    return predictions.select("rowid", "analysis_id", "service_risk", "predicted_risk")


def estimate_service_risk(ledger: DataFrame, model_path: str) -> DataFrame:
    """Predict the service risk of each ledger line using a saved model, without retraining."""
    lines = extract_line_features(ledger, *LINE_KEY).distinct()
    return _predict_risk(PipelineModel.load(str(model_path)), lines).select(
        *LINE_KEY, "predicted_risk"
    )


def fit_indicator_weights(
    ledger: DataFrame, service_lines: DataFrame, indicators: Sequence[Indicator]
) -> DataFrame:
    """Fit indicator weights and an intercept to the service's risk scores by least squares.

    Spark aggregates X^T X and X^T y over all lines, where X holds the indicator flags and y the
    risk scores. The resulting normal equations are solved on the driver.
    """
    names = [indicator.name for indicator in indicators]
    targets = service_lines.filter(isnotnull("risk")).select(
        *LINE_KEY, col("risk").alias("target")
    )
    train_df = score_lines(ledger, indicators).join(targets, LINE_KEY_ROWID_FIRST)
    totals_by_flags = train_df.groupBy(*names).agg(
        count("*").alias("lines"), F.sum("target").alias("risks")
    )
    terms = [lit(1), *[col(name).cast("int") for name in names]]
    xtx, xty = totals_by_flags.agg(
        array(*[array(*[F.sum(a * b * col("lines")) for b in terms]) for a in terms]),
        array(*[F.sum(term * col("risks")) for term in terms]),
    ).first()

    weights = [None] * len(terms)
    example_count = xtx[0][0] or 0
    if example_count:
        weights = np.linalg.lstsq(np.array(xtx, float), xty, rcond=None)[0].tolist()
    weight_map = map_from_arrays(
        lit(["intercept", *names]), lit(weights).cast("array<double>")
    )
    return ledger.sparkSession.range(1, numPartitions=1).select(
        explode(weight_map).alias("term", "weight"),
        lit(example_count).cast("bigint").alias("examples"),
    )


def _predict_risk(model: PipelineModel, lines: DataFrame) -> DataFrame:
    clipped_risk = least(greatest("prediction", lit(0.0)), lit(float(MAX_RISK)))
    return model.transform(prepare_model_input(lines)).withColumn(
        "predicted_risk", clipped_risk
    )
