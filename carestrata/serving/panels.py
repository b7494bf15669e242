"""UI panels for a selected patient: the summary card and the latest lab results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, rint, when

from carestrata.functions.categories import map_values
from carestrata.functions.numbers import format_one_decimal, whole_number_text
from carestrata.functions.text import fill_template
from carestrata.operators.joins import lookup_join
from carestrata.operators.ranking import top_n_per_group

HISTORY_LENGTH = 20

# Display formats for policies, flags and results.
POLICY_BADGES = {"Protected": "green", "Neutral": "yellow", "Restricted": "red"}
DEFAULT_POLICY_BADGE = "white"
FLAG_ICONS = {"Normal": "✅", "High": "🔴", "Low": "🟠"}
DEFAULT_FLAG_ICON = "—"
LAB_LINE_TEMPLATE = "{test_name}: {value} {unit} {icon} {flag}{target}"
TARGET_NOTE_TEMPLATE = " [{verdict}: {low}–{high}]"


def filter_by_tokens(df: DataFrame, requests: DataFrame | list[str]) -> DataFrame:
    """Keep the rows whose ``patient_token`` appears in ``requests``.

    A list of tokens, e.g. from a single UI request, becomes a filter that supports Parquet pushdown.
    """
    if not isinstance(requests, DataFrame):
        return df.filter(col("patient_token").isin(requests))
    tokens = requests.select("patient_token").distinct()
    return lookup_join(df, tokens, "patient_token", "left_semi")


def build_summary_cards(mart: DataFrame) -> DataFrame:
    """Build summary cards from the mart, with formatted tenure and MRR and a policy badge colour."""
    dollars = whole_number_text(col("mrr"), half_even=True)
    return mart.fillna(0, subset=["completed_90d", "no_shows_90d"]).select(
        "patient_token",
        "gender_identity",
        "hrt_category",
        "hrt_regimen",
        "age_years",
        "age_band",
        "state",
        "policy_status",
        "subscription_status",
        "plan_type",
        "mrr",
        "tenure_months",
        "completed_90d",
        "no_shows_90d",
        "latest_lab_date",
        fill_template("{tenure_months} mo").alias("tenure_text"),
        fill_template("${dollars}", dollars=dollars).alias("mrr_text"),
        map_values(col("policy_status"), POLICY_BADGES, DEFAULT_POLICY_BADGE).alias(
            "policy_badge"
        ),
    )


def get_lab_history(lab_facts: DataFrame, n: int = HISTORY_LENGTH) -> DataFrame:
    """Return the ``n`` latest results per known patient, breaking date ties by test name."""
    tiebreakers = [desc(name) for name in ("lab_id", "result_value", "unit", "flag")]
    matched_labs = lab_facts.filter(col("patient_token").isNotNull())
    latest = top_n_per_group(
        matched_labs,
        ["patient_token"],
        [desc("lab_date"), "test_name", *tiebreakers],
        n,
    )
    return latest.select(
        "patient_token",
        "position",
        "lab_id",
        "test_name",
        "result_value",
        "unit",
        "flag",
        "is_in_therapeutic_target",
        "therapeutic_target_low",
        "therapeutic_target_high",
        "lab_date",
    )


def lab_panel_lines(history: DataFrame) -> DataFrame:
    """Format a display line for the latest result per patient and test in :func:`get_lab_history`."""
    with_test_name = history.filter(col("test_name").isNotNull())
    latest = top_n_per_group(
        with_test_name, ["patient_token", "test_name"], ["position"], 1, "_place"
    )
    target_note = fill_template(
        TARGET_NOTE_TEMPLATE,
        verdict=when(col("is_in_therapeutic_target"), "IN TARGET").otherwise(
            "OUT OF TARGET"
        ),
        low=rint("therapeutic_target_low").cast("long"),
        high=rint("therapeutic_target_high").cast("long"),
    )
    line = fill_template(
        LAB_LINE_TEMPLATE,
        value=format_one_decimal(col("result_value"), half_even=True),
        unit=coalesce("unit", lit("")),
        icon=map_values(col("flag"), FLAG_ICONS, DEFAULT_FLAG_ICON),
        flag=coalesce("flag", lit("")),
        target=coalesce(target_note, lit("")),
    )
    return latest.select(
        "patient_token",
        "test_name",
        line.alias("line"),
        col("lab_date").alias("collected_on"),
    )
