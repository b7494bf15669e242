"""Forecast a patient's next lab value to help identify anomalous results."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expm1,
    first,
    greatest,
    lag,
    lead,
    least,
    lit,
    log1p,
    when,
)

from carestrata.functions.categories import map_values
from carestrata.functions.labs import has_standard_unit
from carestrata.functions.numbers import clamp
from carestrata.functions.patients import tokenize_id
from carestrata.reports.labs import compute_daily_levels
from carestrata.sources.scratch import materialize

# A step is a difference in ln(1 + level). Clamping keeps sentinel values from skewing the fit.
MAX_STEP = 1.0
FEATURES = ("to_previous", "to_mean", "first_rise", "is_early", "constant")
RIDGE_PENALTY = 1.0


def forecast_next_lab(labs: DataFrame, as_of: date) -> DataFrame:
    """Predict the latest level per patient and standard test from at least two prior levels.

    The baseline is the median of the previous three levels, or the previous level if there are
    only two. A ridge regression per test predicts the residual. The latest observation of each
    series is held out from training.
    """
    is_standard = has_standard_unit(col("test_name"), col("unit"))
    examples = materialize(
        _build_step_examples(
            compute_daily_levels(labs.filter(is_standard & (col("lab_date") <= as_of)))
        )
    )
    weights_by_test = _fit_ridge_weights(examples.filter(~col("is_last")))
    corrections = {
        test: sum(
            col(name) * weight for name, weight in zip(FEATURES, weights, strict=True)
        )
        for test, weights in weights_by_test.items()
    }
    correction = map_values(col("test_name"), corrections, 0.0)
    log_prediction = col("anchor") + clamp(correction, -MAX_STEP, MAX_STEP)
    return examples.filter("is_last").select(
        tokenize_id(col("patient_id_raw")).alias("patient_token"),
        "test_name",
        col("lab_date").alias("target_date"),
        col("level").alias("actual"),
        "previous",
        greatest(expm1(log_prediction), lit(0.0)).alias("predicted"),
    )


def _fit_ridge_weights(examples: DataFrame) -> dict[str, list[float]]:
    """Fit ridge regression weights per test, aggregating the normal equations in a single pass."""
    products = [F.sum(col(a) * col(b)) for a in FEATURES for b in (*FEATURES, "label")]
    weights = {}
    for test, *sums in examples.groupBy("test_name").agg(*products).collect():
        equations = np.reshape(sums, (len(FEATURES), -1))
        gram = equations[:, :-1] + RIDGE_PENALTY * np.eye(len(FEATURES))
        weights[test] = np.linalg.solve(gram, equations[:, -1]).tolist()
    return weights


def _build_step_examples(levels: DataFrame) -> DataFrame:
    """Build lag features and a residual ``label`` for each observation from the third onward."""
    window = Window.partitionBy("patient_id_raw", "test_name").orderBy("lab_date")
    prior_window = window.rowsBetween(Window.unboundedPreceding, -1)
    value = col("value")
    prior_count = col("days_before")
    anchor = col("anchor")
    history = levels.withColumn("value", log1p("level")).withColumns(
        {
            **{f"back_{n}": lag(value, n).over(window) for n in (1, 2, 3)},
            "previous": lag("level").over(window),
            "is_last": lead("lab_date").over(window).isNull(),
            "days_before": count("*").over(prior_window),
            # Exclude the first observation: it predates therapy and poorly predicts later levels.
            "sum_on_therapy": F.sum(value).over(prior_window)
            - first(value).over(prior_window),
        }
    )
    lag_1, lag_2, lag_3 = lags = [col(f"back_{n}") for n in (1, 2, 3)]
    median = lag_1 + lag_2 + lag_3 - greatest(*lags) - least(*lags)

    def clamp_diff(start: Column, end: Column) -> Column:
        return clamp(end - start, -MAX_STEP, MAX_STEP)

    return (
        history.filter(prior_count >= 2)
        .withColumn("anchor", coalesce(median, lag_1))
        .select(
            *levels.columns,
            "previous",
            "is_last",
            anchor,
            clamp_diff(anchor, value).alias("label"),
            clamp_diff(anchor, lag_1).alias("to_previous"),
            clamp_diff(anchor, col("sum_on_therapy") / (prior_count - 1)).alias(
                "to_mean"
            ),
            when(prior_count == 2, clamp_diff(lag_2, lag_1))
            .otherwise(0.0)
            .alias("first_rise"),
            (prior_count == 2).cast("double").alias("is_early"),
            lit(1.0).alias("constant"),
        )
    )
