"""Population-level lab statistics and trends over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnan,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lag,
    lit,
    max_by,
    min_by,
    quarter,
    stddev_samp,
    trunc,
    when,
    xxhash64,
)

from carestrata.domain import LAB_FLAGS
from carestrata.functions.dates import month_index
from carestrata.functions.labs import is_in_target
from carestrata.functions.numbers import is_finite
from carestrata.functions.patients import tokenize_id
from carestrata.operators.joins import lookup_join
from carestrata.operators.quantiles import exact_quantiles
from carestrata.operators.sizing import materialize_if_large

WHISKER_LENGTH = 1.5

# Sketch sizes give a 0.8% standard error for distinct counts and ~0.2% rank error for quantiles.
HLL_LG_CONFIG_K = 14
KLL_SKETCH_SIZE = 1600
ESTIMATED_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def lab_trends(lab_facts: DataFrame) -> DataFrame:
    """Compute quarterly statistics and target rates by test, unit, therapy category and state."""
    segment_cols = ["test_name", "unit", "hrt_category", "state"]
    in_target_count = count_if("is_in_therapeutic_target")
    trends = lab_facts.groupBy(
        _quarter_start().alias("lab_quarter_start"), *segment_cols
    ).agg(
        count("*").alias("lab_count"),
        count_distinct("patient_token").alias("unique_patients"),
        avg("result_value").alias("avg_result_value"),
        F.min("result_value").alias("min_result_value"),
        F.max("result_value").alias("max_result_value"),
        stddev_samp("result_value").alias("stddev_result_value"),
        in_target_count.alias("in_target_count"),
        *(
            count_if(col("flag") == flag).alias(f"{flag.lower()}_count")
            for flag in LAB_FLAGS
        ),
        (in_target_count / count("*")).alias("therapeutic_target_rate"),
        avg("deviation_from_target_midpoint").alias("avg_deviation_from_target"),
    )
    quarter_col, *other_cols = trends.columns
    return trends.select(
        quarter_col,
        F.year(quarter_col).cast("long").alias("lab_year"),
        quarter(quarter_col).cast("long").alias("lab_quarter_num"),
        *other_cols,
    )


def approx_lab_trends(labs: DataFrame) -> DataFrame:
    """Estimate distinct patients and percentiles per test and unit, by quarter, year and overall.

    A single scan builds HLL and KLL sketches per quarter, which are merged for longer periods.
    """
    quarterly_sketches = (
        _filter_valid_results(labs)
        .groupBy("test_name", "unit", _quarter_start().alias("start"))
        .agg(
            count("*").alias("lab_count"),
            hll_sketch_agg(xxhash64("patient_id_raw"), HLL_LG_CONFIG_K).alias(
                "patients"
            ),
            kll_sketch_agg_double("result_value", KLL_SKETCH_SIZE).alias("values"),
        )
    )
    year = F.year("start").cast("string")
    periods = array(concat(year, lit("-Q"), quarter("start")), year, lit("all"))
    merged_sketches = (
        quarterly_sketches.withColumn("period", explode(periods))
        .groupBy("test_name", "unit", "period")
        .agg(
            F.sum("lab_count").alias("lab_count"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
            kll_merge_agg_double("values", KLL_SKETCH_SIZE).alias("values"),
        )
    )
    estimates = {
        name: kll_sketch_get_quantile_double("values", lit(probability))
        for name, probability in ESTIMATED_PERCENTILES.items()
    }
    return merged_sketches.withColumns(estimates).drop("values")


def lab_flag_distribution(raw_labs: DataFrame) -> DataFrame:
    """Compute the count and mean of raw lab results by test and flag. The mean ignores NaN."""
    value = col("result_value").cast("double")
    return raw_labs.groupBy("test_name", "flag").agg(
        count("*").alias("result_count"),
        F.round(avg(when(~isnan(value), value)), 2).alias("avg_value"),
    )


def lab_box_plots(lab_facts: DataFrame) -> DataFrame:
    """Compute exact quartiles, min, max and outliers by quarter, test, unit and HRT category."""
    group_cols = ["quarter_start", "test_name", "unit", "hrt_category"]
    histogram = materialize_if_large(
        _filter_valid_results(lab_facts)
        .withColumn("quarter_start", _quarter_start())
        .groupBy(*group_cols, col("result_value").alias("value"))
        .count()
    )
    quartiles = exact_quantiles(
        histogram, group_cols, {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    whisker = (col("q3") - col("q1")) * WHISKER_LENGTH
    is_outlier = ~col("value").between(col("q1") - whisker, col("q3") + whisker)
    return (
        lookup_join(histogram, quartiles, group_cols, null_safe=True)
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("lab_count"),
            F.min("value").alias("min_value"),
            *(F.min(name).alias(name) for name in ("q1", "median", "q3")),
            F.max("value").alias("max_value"),
            F.sum(when(is_outlier, col("count")).otherwise(0)).alias("outlier_count"),
        )
    )


def target_attainment_trend(lab_facts: DataFrame) -> DataFrame:
    """Compute quarterly hormone in-target rates, with previous-quarter and trailing-year rates."""
    quarterly_counts = (
        lab_facts.dropna(subset=["therapeutic_target_low", "lab_date"])
        .filter(col("patient_token").isNotNull())
        .groupBy("test_name", "hrt_category", _quarter_start().alias("quarter_start"))
        .agg(
            count("*").alias("lab_count"),
            count_if("is_in_therapeutic_target").alias("hits"),
        )
    )
    month_window = Window.partitionBy("test_name", "hrt_category").orderBy(
        month_index(col("quarter_start"))
    )

    def compute_rolling_rate(
        start_quarter_offset: int, end_quarter_offset: int
    ) -> Column:
        frame = month_window.rangeBetween(
            3 * start_quarter_offset, 3 * end_quarter_offset
        )
        return F.sum("hits").over(frame) / F.sum("lab_count").over(frame)

    return quarterly_counts.withColumns(
        {
            "target_rate": col("hits") / col("lab_count"),
            "previous_rate": compute_rolling_rate(-1, -1),
            "trailing_year_rate": compute_rolling_rate(-3, 0),
        }
    ).drop("hits")


def compute_daily_levels(labs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the mean finite value per patient, test and day as ``level``.

    ``extra_cols`` are additional columns to keep. They must depend only on the test.
    """
    return (
        _filter_valid_results(labs)
        .groupBy("patient_id_raw", "test_name", "lab_date", *extra_cols)
        .agg(avg("result_value").alias("level"))
    )


def lab_trajectories(labs: DataFrame) -> DataFrame:
    """Summarise first and last level, days to target and relapses per patient and hormone."""
    bound_cols = ["therapeutic_target_low", "therapeutic_target_high"]
    day = col("lab_date")
    on_target = col("on_target")
    test_window = Window.partitionBy("patient_id_raw", "test_name").orderBy(day)
    trajectories = (
        compute_daily_levels(labs.filter(col(bound_cols[0]).isNotNull()), *bound_cols)
        .withColumn("on_target", is_in_target(col("level"), *map(col, bound_cols)))
        .withColumn("is_relapse", ~on_target & lag(on_target).over(test_window))
        .groupBy("patient_id_raw", "test_name")
        .agg(
            count("*").alias("test_days"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            min_by("level", day).alias("first_level"),
            max_by("level", day).alias("last_level"),
            datediff(F.min(when(on_target, day)), F.min(day))
            .cast("long")
            .alias("days_to_target"),
            count_if("is_relapse").alias("relapses"),
        )
    )
    token = tokenize_id(col("patient_id_raw")).alias("patient_token")
    return trajectories.select(token, "*").drop("patient_id_raw")


def _filter_valid_results(labs: DataFrame) -> DataFrame:
    return labs.filter(col("lab_date").isNotNull() & is_finite(col("result_value")))


def _quarter_start() -> Column:
    return trunc("lab_date", "quarter")
