"""Clean test data for one synthetic patient, with a hand-computed expected summary."""

from datetime import date, datetime

AS_OF = date(2024, 12, 31)

EXPECTED_SUMMARY = (
    "Patient 6b86b273: Trans Woman, age 28, state: CO (Protected). "
    "HRT: Feminising HRT (Estradiol Monotherapy). "
    "Subscription: Active (Annual, $83/mo, 14 months tenure). "
    "Last labs (2024-09-15): Estradiol 162 pg/mL [IN THERAPEUTIC TARGET 100-200], "
    "Potassium 4.1 mmol/L [Normal — outside target], "
    "Testosterone 60.3 ng/dL [Normal — outside target]. "
    "Visits last 90 days: 1 completed, 1 no-shows."
)


def make_patient(**overrides) -> dict:
    return {
        "patient_id": "1",
        "state": "CO",
        "gender_identity": "Trans Woman",
        "hrt_regimen": "Estradiol Monotherapy",
        "birth_date": date(1996, 6, 15),
        "start_date": date(2023, 10, 31),
        "is_active": True,
    } | overrides


def make_subscription(**overrides) -> dict:
    return {
        "subscription_id": "s1",
        "patient_id": "1",
        "plan_type": "Annual",
        "status": "Active",
        "mrr": 82.5,
        "start_date": date(2023, 10, 31),
    } | overrides


def lab(lab_id: str | None, **overrides) -> dict:
    return {
        "lab_id": lab_id,
        "patient_id": "1",
        "date": date(2024, 9, 15),
        "test_name": "Estradiol",
        "result_value": 162.0,
        "unit": "pg/mL",
        "flag": "Normal",
        "received_at": datetime(2024, 9, 16),
    } | overrides


def visit(visit_id: str, visit_date: date, **overrides) -> dict:
    return {
        "visit_id": visit_id,
        "patient_id": "1",
        "provider_id": "d1",
        "date": visit_date,
        "visit_type": "Follow-up HRT",
        "status": "Completed",
        "received_at": datetime(2024, 10, 3),
    } | overrides


def tables() -> dict[str, list[dict]]:
    return {
        "patients": [make_patient()],
        "subscriptions": [make_subscription()],
        "lab_results": [
            lab("l1", date=date(2024, 6, 1), result_value=90.0),
            lab("l2"),
            lab("l3", test_name="Testosterone", result_value=60.25, unit="ng/dL"),
            lab("l4", test_name="Potassium", result_value=4.1, unit="mmol/L"),
        ],
        "clinical_visits": [
            visit("v1", date(2024, 10, 1)),
            visit("v2", date(2024, 10, 2)),
            visit("v3", date(2025, 1, 10), status="No-Show"),
        ],
        "state_policy": [
            {
                "state": "CO",
                "policy_status": "Neutral",
                "expiry_date": date(2022, 12, 31),
            },
            {
                "state": "CO",
                "policy_status": "Protected",
                "effective_date": date(2023, 1, 1),
            },
        ],
    }
