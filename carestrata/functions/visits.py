"""Column expressions for clinical visits."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# Maps each outcome flag column to its visit status.
OUTCOME_FLAGS = {
    "is_completed": "Completed",
    "is_no_show": "No-Show",
    "is_canceled": "Canceled",
}


def visit_flags(status: Column) -> list[Column]:
    """Return one non-null boolean column per visit outcome."""
    return [
        status.eqNullSafe(value).alias(flag) for flag, value in OUTCOME_FLAGS.items()
    ]


def visit_category(visit_type: Column) -> Column:
    """Map a visit type to its care category."""
    return (
        when(visit_type == "Intake", "Onboarding")
        .when(visit_type.contains("HRT"), "HRT Management")
        .when(visit_type == "Mental Health", "Behavioural Health")
        .when(visit_type == "Urgent", "Urgent Care")
        .otherwise("Administrative")
    )
