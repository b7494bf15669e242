"""Column expressions for patients and subscriptions."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, sha2, substring, when

from carestrata.domain import FEMINISING, MASCULINISING, NO_HRT
from carestrata.functions.categories import bucketize
from carestrata.functions.dates import calendar_month_diff, calendar_year_diff
from carestrata.functions.text import fill_template

DISPLAY_ID_LENGTH = 8

# Reporting bands, keyed by exclusive upper bound.
AGE_BANDS = {25: "18-24", 35: "25-34", 45: "35-44", 55: "45-54"}
OLDEST_AGE_BAND = "55+"
TENURE_COHORTS = {3: "0-3 months", 6: "3-6 months", 12: "6-12 months", 24: "1-2 years"}
LONGEST_TENURE_COHORT = "2+ years"


def tokenize_id(patient_id: Column) -> Column:
    """Pseudonymise an ID as its deterministic, unsalted SHA-256 hash in lowercase hex."""
    return sha2(patient_id.cast("string"), 256)


def display_id(token: Column) -> Column:
    """Return the token prefix displayed to providers."""
    return substring(token, 1, DISPLAY_ID_LENGTH)


def patient_label(token: Column, gender: Column, state: Column) -> Column:
    """Build the display label for the patient selector."""
    return fill_template(
        "ID: {id} | {gender} | {state}",
        id=display_id(token),
        gender=gender,
        state=state,
    )


def age_years(birth_date: Column, as_of: date) -> Column:
    """Return the age the patient reaches in the calendar year of ``as_of``."""
    return calendar_year_diff(birth_date, lit(as_of))


def age_band(age: Column) -> Column:
    """Bucket an age for reporting. Minors map to the first band and nulls to the last."""
    return bucketize(age, AGE_BANDS, OLDEST_AGE_BAND)


def hrt_category(regimen: Column) -> Column:
    """Derive the therapy category from the hormone in the regimen. Estradiol takes precedence."""
    return (
        when(regimen.contains("Estradiol"), FEMINISING)
        .when(regimen.contains("Testosterone"), MASCULINISING)
        .otherwise(NO_HRT)
    )


def tenure_months(start: Column, end: Column, as_of: date) -> Column:
    """Return subscription tenure in calendar months, using ``as_of`` when ``end`` is null."""
    return calendar_month_diff(start, coalesce(end, lit(as_of)))


def tenure_cohort(months: Column) -> Column:
    """Bucket a tenure into a reporting cohort. Nulls map to the last cohort."""
    return bucketize(months, TENURE_COHORTS, LONGEST_TENURE_COHORT)


def annualise_mrr(mrr: Column) -> Column:
    """Convert monthly recurring revenue (MRR) to annual recurring revenue (ARR)."""
    return mrr * 12


def is_churned(status: Column) -> Column:
    """Check whether a subscription was canceled; never null."""
    return status.eqNullSafe("Canceled")
