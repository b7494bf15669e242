"""Source table schemas. All columns are nullable so that invalid rows reach the quality checks."""

_CHART_SCHEMA = {
    "patient_id": "string",
    "state": "string",
    "gender_identity": "string",
    "hrt_regimen": "string",
    "birth_date": "date",
    "start_date": "date",
    "is_active": "boolean",
}

SCHEMAS: dict[str, dict[str, str]] = {
    "patients": _CHART_SCHEMA,
    "subscriptions": {
        "subscription_id": "string",
        "patient_id": "string",
        "plan_type": "string",
        "status": "string",
        "mrr": "double",
        "start_date": "date",
        "end_date": "date",
    },
    "lab_results": {
        "lab_id": "string",
        "patient_id": "string",
        "date": "date",
        "test_name": "string",
        "result_value": "float",
        "unit": "string",
        "flag": "string",
        "received_at": "timestamp_ntz",
    },
    "clinical_visits": {
        "visit_id": "string",
        "patient_id": "string",
        "provider_id": "string",
        "date": "date",
        "visit_type": "string",
        "status": "string",
        "received_at": "timestamp_ntz",
    },
    "patient_updates": {
        "update_id": "bigint",
        "changed_at": "timestamp_ntz",
        "change_kind": "string",
        **_CHART_SCHEMA,
    },
    "state_policy": {
        "state": "string",
        "policy_status": "string",
        "restriction_type": "string",
        "effective_date": "date",
        "expiry_date": "date",
        "notes": "string",
    },
    "policy_reports": {
        "report_id": "bigint",
        "state": "string",
        "policy_status": "string",
        "restriction_type": "string",
        "observed_on": "date",
    },
    "guideline_pages": {"source": "string", "page": "int", "text": "string"},
    "guideline_passages": {
        "passage_id": "bigint",
        "source": "string",
        "page": "int",
        "text": "string",
        "embedding": "array<float>",
    },
    "questions": {
        "question_id": "bigint",
        "patient_token": "string",
        "question": "string",
        "asked_at": "timestamp_ntz",
        "embedding": "array<float>",
        "name_marks": "array<struct<entity:string,start_pos:int,end_pos:int>>",
    },
    "pii_terms": {"term": "string", "entity": "string"},
}

FEEDS = ("patients", "subscriptions", "lab_results", "clinical_visits")
"""The tables that the clinic's systems deliver every day."""

ARRIVAL_TIME_COLUMN = "received_at"
"""Stamped on labs and visits when they arrive; it is not part of the record itself."""


def required_columns(table: str) -> list[str]:
    """Return the columns required in every file. The rest are needed only by jobs that use them."""
    optional = (
        {"embedding", "name_marks"} if table == "questions" else {ARRIVAL_TIME_COLUMN}
    )
    return [name for name in SCHEMAS[table] if name not in optional]


def schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in SCHEMAS[table].items())


def record_columns(table: str) -> list[str]:
    """Return a table's columns in schema order, excluding the arrival timestamp."""
    return [name for name in SCHEMAS[table] if name != ARRIVAL_TIME_COLUMN]


def id_column(table: str) -> str:
    """Return the column expected to uniquely identify a record."""
    return record_columns(table)[0]
