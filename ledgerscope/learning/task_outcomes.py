"""Predict review task outcomes from past decisions to help prioritize tasks."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit

from ledgerscope.learning.features import (
    prepare_model_input,
    extract_line_features,
    build_feature_stages,
)
from ledgerscope.operators.tasks import with_line_risk
from ledgerscope.scale.joins import join_back
from ledgerscope.scale.scratch import materialize
from ledgerscope.schemas import CONFIRMED, DISMISSED, RESULT_ID

_RISK_FEATURES = ("risk", "risk_unknown")


def predict_task_outcomes(
    tasks: DataFrame, ledger: DataFrame, line_results: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the confirmation probability of each line task created on or after the cutoff.

    Trains a logistic regression on line features and risk, labelled with earlier task outcomes.
    Unless the training data has both classes, every task gets the Laplace-smoothed confirmation
    rate instead.
    """
    tasks = tasks.filter(isnotnull("row_id")).select(
        "task_id",
        "status",
        RESULT_ID,
        "row_id",
        col("created_at").cast("date").alias("day"),
    )
    lines = ledger.withColumnRenamed("rowid", "row_id")
    task_lines = join_back(lines, tasks.select("row_id").distinct(), "row_id", "semi")
    features_df = join_back(
        with_line_risk(tasks, line_results),
        extract_line_features(task_lines, "row_id").distinct(),
        "row_id",
    )
    features_df = materialize(features_df.withColumn("risk_unknown", isnull("risk")))
    features_df = prepare_model_input(features_df, _RISK_FEATURES)

    is_training_row = (col("day") < cutoff) & col("status").isin(CONFIRMED, DISMISSED)
    label = (col("status") == CONFIRMED).cast("double")
    train_df = features_df.filter(is_training_row).withColumn("label", label)
    inference_df = features_df.filter(col("day") >= cutoff)
    example_count, confirmed_count = train_df.agg(
        count("*"), count_if(label == 1)
    ).first()
    if 0 < confirmed_count < example_count:
        regression = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4)
        model = Pipeline(
            stages=[*build_feature_stages(_RISK_FEATURES), regression]
        ).fit(train_df)
        inference_df = model.transform(inference_df)
        probability = vector_to_array(col("probability"))[1]
    else:
        probability = lit((confirmed_count + 1) / (example_count + 2))
    return inference_df.select(
        "task_id", "status", probability.alias("confirm_probability")
    )
