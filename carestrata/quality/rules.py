"""Column-level data quality rules for the warehouse, defined as data that callers can customise."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from carestrata import domain

UNIQUE = "unique"
NOT_NULL = "not_null"
ACCEPTED_VALUES = "accepted_values"


@dataclass(frozen=True)
class Rule:
    """A check on one model column. ``accepted`` holds the values allowed by ``accepted_values``."""

    model: str
    column: str
    kind: str
    accepted: tuple[str, ...] = ()

    def __post_init__(self):
        if self.kind not in (UNIQUE, NOT_NULL, ACCEPTED_VALUES):
            raise ValueError(f"unknown kind of rule: {self.kind}")


def define_rules(
    model: str,
    unique: Sequence[str] = (),
    not_null: Sequence[str] = (),
    accepted: Mapping[str, Sequence[str]] | None = None,
) -> tuple[Rule, ...]:
    """Build the uniqueness, not-null and accepted-values rules for a model."""
    return (
        *(Rule(model, column, UNIQUE) for column in unique),
        *(Rule(model, column, NOT_NULL) for column in not_null),
        *(
            Rule(model, column, ACCEPTED_VALUES, tuple(values))
            for column, values in (accepted or {}).items()
        ),
    )


def group_rules_by_model(rules: Iterable[Rule], *kinds: str) -> dict[str, list[Rule]]:
    """Deduplicate rules and group them by model, optionally filtering to the given ``kinds``."""
    rules_by_model: dict[str, list[Rule]] = {}
    for rule in dict.fromkeys(rules):
        if not kinds or rule.kind in kinds:
            rules_by_model.setdefault(rule.model, []).append(rule)
    return rules_by_model


BRONZE_RULES = (
    *define_rules(
        "bronze_patients",
        unique=["patient_id"],
        not_null=[
            "patient_id",
            "state",
            "gender_identity",
            "birth_date",
            "start_date",
            "is_active",
        ],
    ),
    *define_rules(
        "bronze_subscriptions",
        unique=["subscription_id"],
        not_null=["subscription_id", "patient_id", "plan_type", "status", "mrr"],
        accepted={
            "plan_type": domain.PLAN_TYPES,
            "status": domain.SUBSCRIPTION_STATUSES,
        },
    ),
    *define_rules(
        "bronze_lab_results",
        unique=["lab_id"],
        not_null=[
            "lab_id",
            "patient_id",
            "date",
            "test_name",
            "result_value",
            "unit",
            "flag",
        ],
        accepted={
            "test_name": [test.name for test in domain.LAB_TESTS],
            "flag": domain.LAB_FLAGS,
        },
    ),
    *define_rules(
        "bronze_clinical_visits",
        unique=["visit_id"],
        not_null=[
            "visit_id",
            "patient_id",
            "provider_id",
            "date",
            "visit_type",
            "status",
        ],
        accepted={"visit_type": domain.VISIT_TYPES, "status": domain.VISIT_STATUSES},
    ),
)

SILVER_RULES = (
    *define_rules(
        "silver_patients",
        unique=["patient_token", "patient_id_raw"],
        not_null=[
            "patient_token",
            "patient_id_raw",
            "state",
            "hrt_category",
            "age_years",
        ],
        accepted={"hrt_category": domain.HRT_CATEGORIES},
    ),
    *define_rules(
        "silver_subscriptions",
        unique=["subscription_id"],
        not_null=["subscription_id", "patient_id_raw", "mrr", "is_churned"],
    ),
    *define_rules(
        "silver_lab_results",
        unique=["lab_id"],
        not_null=["lab_id", "patient_id_raw", "result_value"],
    ),
    *define_rules(
        "silver_clinical_visits",
        unique=["visit_id"],
        not_null=["visit_id", "patient_id_raw"],
    ),
)

GOLD_AND_MART_RULES = (
    *define_rules(
        "dim_patient",
        unique=["patient_token", "patient_id_raw"],
        not_null=["patient_token", "patient_id_raw", "state", "gender_identity"],
        accepted={"hrt_category": domain.HRT_CATEGORIES},
    ),
    *define_rules(
        "fact_lab_results",
        unique=["lab_id"],
        not_null=["lab_id", "patient_token", "result_value"],
        accepted={"flag": domain.LAB_FLAGS},
    ),
    *define_rules(
        "fact_visits", unique=["visit_id"], not_null=["visit_id", "patient_token"]
    ),
    *define_rules(
        "dim_state_policy",
        not_null=["state"],
        accepted={"policy_status": domain.POLICY_STATUSES},
    ),
    *define_rules(
        "patient_context_mart",
        unique=["patient_token"],
        not_null=["patient_token", "rag_context_text", "state"],
    ),
)

ALL_RULES = (*BRONZE_RULES, *SILVER_RULES, *GOLD_AND_MART_RULES)
