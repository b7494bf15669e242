"""Edge-case tests for the reports, using small synthetic inputs and hand-computed results."""

import math
from datetime import date, timedelta

import pytest

from carestrata.quality.queries import layer_row_reconciliation
from carestrata.reports import queries
from tests.clinic import AS_OF, lab, make_patient, make_subscription, visit
from tests.support import assert_same_rows, token, write_sources

FEMINISING = "Feminising HRT"


@pytest.fixture
def report(spark, tmp_path):
    return lambda query, **tables: query(spark, write_sources(tmp_path, **tables))


def test_lab_trends_group_unmatched_patients_and_null_dates_separately(report):
    labs = [
        lab("a", date=date(2024, 1, 1), result_value=100.0),
        lab("a", date=date(2024, 3, 31), result_value=300.0, flag="High"),
        lab(
            "b",
            date=date(2024, 4, 1),
            result_value=200.0,
            flag="high",
            patient_id="stranger",
        ),
        lab(
            "c",
            date=None,
            test_name="Potassium",
            unit="mmol/L",
            result_value=3.0,
            flag="Low",
        ),
    ]
    estradiol = ("Estradiol", "pg/mL")
    potassium = ("Potassium", "mmol/L")
    group_keys = [
        (date(2024, 1, 1), 2024, 1, *estradiol, FEMINISING, "CO"),
        (date(2024, 4, 1), 2024, 2, *estradiol, None, None),
        (None, None, None, *potassium, FEMINISING, "CO"),
    ]
    measures = [
        (2, 1, 200.0, 100.0, 300.0, math.sqrt(20_000), 1, 1, 1, 0, 0.5, 50.0),
        (1, 0, 200.0, 200.0, 200.0, None, 1, 0, 0, 0, 1.0, 50.0),
        (1, 1, 3.0, 3.0, 3.0, None, 0, 0, 0, 1, 0.0, None),
    ]
    assert_same_rows(
        report(queries.lab_trends, patients=[make_patient()], lab_results=labs),
        [key + values for key, values in zip(group_keys, measures, strict=True)],
    )


def test_subscription_health_counts_every_cancellation_per_patient(report):
    canceled = {"status": "Canceled", "start_date": date(2024, 1, 31)}
    subscriptions = [
        make_subscription(**canceled, end_date=date(2024, 4, 1), mrr=100.0),
        make_subscription(**canceled, end_date=date(2024, 6, 30), mrr=None),
        make_subscription(**canceled, end_date=date(2024, 3, 31), mrr=10.0),
    ]
    patients = [make_patient(), make_patient(patient_id="unbilled")]
    demographics = ("CO", "Trans Woman", FEMINISING)
    month = date(2023, 10, 1)
    canceled_key = (*demographics, "Annual", "Canceled", month)
    assert_same_rows(
        report(
            queries.subscription_health, patients=patients, subscriptions=subscriptions
        ),
        [
            (*canceled_key, "0-3 months", 1, 0, 1, 10.0, 120.0, 10.0, 2.0, 1.0),
            (*canceled_key, "3-6 months", 1, 0, 2, 100.0, 1200.0, 100.0, 4.0, 2.0),
            (
                *demographics,
                None,
                None,
                month,
                "2+ years",
                1,
                0,
                0,
                None,
                None,
                None,
                None,
                0.0,
            ),
        ],
    )


def test_retention_counts_subscription_ending_on_month_end_as_churned_that_month(
    report,
):
    start = date(2024, 10, 31)
    end_dates = [
        start,
        date(2024, 11, 1),
        date(2024, 12, 31),
        date(2025, 1, 1),
        date(2024, 10, 30),
    ]
    subscriptions = [
        make_subscription(start_date=start, end_date=end) for end in end_dates
    ]
    subscriptions += [
        make_subscription(plan_type=None, start_date=day) for day in end_dates[2:4]
    ]
    assert_same_rows(
        report(queries.cohort_retention, subscriptions=subscriptions),
        [
            ("Annual", date(2024, 10, 1), 0, 4, 3, 0.75),
            ("Annual", date(2024, 10, 1), 1, 4, 2, 0.5),
            ("Annual", date(2024, 10, 1), 2, 4, 1, 0.25),
            (None, date(2024, 12, 1), 0, 1, 1, 1.0),
        ],
    )


def test_mrr_movement_includes_months_without_changes_and_ignores_invalid_amounts(
    report,
):
    subscriptions = [
        make_subscription(
            start_date=date(2024, 9, 30), end_date=date(2024, 11, 30), mrr=100.0
        ),
        make_subscription(
            start_date=date(2024, 9, 1), end_date=date(2024, 9, 1), mrr=10.0
        ),
        make_subscription(
            start_date=date(2024, 12, 31), end_date=date(2025, 1, 1), mrr=math.nan
        ),
        make_subscription(start_date=date(2024, 1, 2), end_date=date(2024, 1, 1)),
        make_subscription(start_date=date(2025, 1, 1)),
    ]
    assert_same_rows(
        report(queries.mrr_movement, subscriptions=subscriptions),
        [
            (date(2024, 9, 1), 2, 110.0, 1, 10.0, 1, 100.0),
            (date(2024, 10, 1), 0, 0.0, 0, 0.0, 1, 100.0),
            (date(2024, 11, 1), 0, 0.0, 1, 100.0, 0, 0.0),
            (date(2024, 12, 1), 1, 0.0, 0, 0.0, 1, 0.0),
        ],
    )


def test_lab_period_is_due_on_its_last_day(report):
    enrollment_date = AS_OF - timedelta(days=5 * 91 - 1)
    patients = [
        make_patient(start_date=enrollment_date),
        make_patient(start_date=date(2020, 1, 1), is_active=False),
        make_patient(patient_id="one day short", start_date=AS_OF - timedelta(days=89)),
        make_patient(patient_id="never came", start_date=AS_OF - timedelta(days=90)),
        make_patient(patient_id="inactive", is_active=False),
    ]
    labs = [
        lab("a", date=enrollment_date + timedelta(days=days))
        for days in (-1, 91, 181, 5 * 91)
    ]
    assert_same_rows(
        report(queries.lab_schedule_adherence, patients=patients, lab_results=labs),
        [
            (token("1"), 5, 1, 0.2, 3),
            (token("one day short"), 0, 0, None, 0),
            (token("never came"), 1, 0, 0.0, 1),
        ],
    )


def test_followup_window_includes_day_30(report):
    first = date(2024, 1, 1)
    second = date(2024, 1, 31)
    third = date(2024, 3, 2)
    last = AS_OF
    labs = [
        lab("a", date=day, flag="High") for day in (first, first, second, third, None)
    ]
    labs += [
        lab("b", date=last, test_name="Potassium", flag=flag) for flag in ("Low", "low")
    ]
    visits = [visit("v", third), visit("w", second, status="No-Show")]
    assert_same_rows(
        report(queries.abnormal_lab_followup, lab_results=labs, clinical_visits=visits),
        [
            (token("1"), "Estradiol", first, third, second, 61, True),
            (token("1"), "Estradiol", second, third, third, 31, False),
            (token("1"), "Estradiol", third, third, None, 0, True),
            (token("1"), "Potassium", last, None, None, None, False),
        ],
    )


def test_lab_trajectories_use_daily_means(report):
    levels = [
        (1, 50),
        (3, 50),
        (3, 250),
        (4, 201),
        (5, 300),
        (6, 200),
        (7, 99),
        (8, math.inf),
    ]
    labs = [
        lab("a", date=date(2024, 1, day), result_value=float(level))
        for day, level in levels
    ]
    labs += [
        lab("b", test_name=name, result_value=56.0)
        for name in ("Testosterone", "Potassium")
    ]
    lab_date = date(2024, 9, 15)
    assert_same_rows(
        report(queries.lab_trajectories, lab_results=labs),
        [
            (
                token("1"),
                "Estradiol",
                6,
                date(2024, 1, 1),
                date(2024, 1, 7),
                50.0,
                99.0,
                2,
                2,
            ),
            (token("1"), "Testosterone", 1, lab_date, lab_date, 56.0, 56.0, None, 0),
        ],
    )


def test_target_attainment_windows_use_calendar_quarters_not_row_offsets(report):
    levels = {
        date(2023, 1, 1): [150.0, 150.0, 150.0, 0.0],
        date(2023, 12, 31): [0.0],
        date(2024, 1, 1): [150.0],
    }
    labs = [
        lab("a", date=day, result_value=value)
        for day in levels
        for value in levels[day]
    ]
    labs.append(lab("b", patient_id="stranger"))
    assert_same_rows(
        report(
            queries.target_attainment_trend, patients=[make_patient()], lab_results=labs
        ),
        [
            ("Estradiol", FEMINISING, date(2023, 1, 1), 4, 0.75, None, 0.75),
            ("Estradiol", FEMINISING, date(2023, 10, 1), 1, 0.0, None, 0.6),
            ("Estradiol", FEMINISING, date(2024, 1, 1), 1, 1.0, 0.0, 0.5),
        ],
    )


def test_visit_is_counted_once_when_policies_overlap(report):
    periods = [
        ("Protected", 2, 20),
        ("Neutral", 10, 11),
        ("Restricted", 10, 10),
        (None, 25, 26),
    ]
    policies = [
        {
            "state": "CO",
            "policy_status": status,
            "effective_date": date(2024, 1, start_day),
            "expiry_date": date(2024, 1, end_day),
        }
        for status, start_day, end_day in periods
    ]
    visits = [visit("v", date(2024, 1, day)) for day in (1, 2, 10, 11, 20, 21, 25)]
    visits += [visit("w", date(2024, 1, 12), status="No-Show"), visit("x", None)]
    visits.append(visit("y", date(2024, 1, 12), patient_id="stranger"))
    tables = {
        "patients": [make_patient()],
        "clinical_visits": visits,
        "state_policy": policies,
    }
    quarter = date(2024, 1, 1)
    assert_same_rows(
        report(queries.visits_by_policy_in_force, **tables),
        [
            (quarter, "CO", "Protected", 3, 2, 1, 1),
            (quarter, "CO", "Restricted", 1, 1, 0, 1),
            (quarter, "CO", "Neutral", 1, 1, 0, 1),
            (quarter, "CO", "Unknown policy", 3, 3, 0, 1),
            (quarter, None, "Unknown policy", 1, 1, 0, 0),
        ],
    )


def test_census_counts_patient_in_each_state_but_once_in_total(report):
    patients = [
        make_patient(),
        make_patient(state=None),
        make_patient(patient_id="left", is_active=False),
    ]
    state_groupings = [
        ("state", None, None),
        ("state+hrt_category", FEMINISING, None),
        ("state+subscription_status", None, "Active"),
        ("state+hrt_category+subscription_status", FEMINISING, "Active"),
    ]
    assert_same_rows(
        report(
            queries.patient_census,
            patients=patients,
            subscriptions=[make_subscription()],
        ),
        [
            ("total", None, None, None, 1),
            ("hrt_category", None, FEMINISING, None, 1),
            ("subscription_status", None, None, "Active", 1),
            ("hrt_category+subscription_status", None, FEMINISING, "Active", 1),
            *(
                (name, state, *rest, 1)
                for name, *rest in state_groupings
                for state in ("CO", None)
            ),
        ],
    )


def test_providers_with_equal_workloads_share_a_rank(report):
    month_start = date(2024, 1, 1)
    month_end = date(2024, 1, 31)
    not_completed = ("No-Show", "Canceled", "Scheduled")
    visits = [
        *(visit("v", month_start, provider_id="a") for _ in range(2)),
        visit("v", month_start, provider_id="b"),
        visit("v", month_end, provider_id="b", patient_id="2"),
        *(
            visit("v", month_end, provider_id="c", status=status)
            for status in not_completed
        ),
        visit("v", date(2024, 2, 1), provider_id="c"),
        visit("v", month_start, provider_id=None),
    ]
    assert_same_rows(
        report(queries.provider_utilisation, clinical_visits=visits),
        [
            ("a", month_start, 2, 2, 0, 0, 1, 1, 2.0, 1),
            ("b", month_start, 2, 2, 0, 0, 2, 2, 1.0, 1),
            ("c", month_start, 3, 0, 1, 1, 0, 0, None, 3),
            ("c", date(2024, 2, 1), 1, 1, 0, 0, 1, 1, 1.0, 1),
        ],
    )


def test_reconciliation_accounts_for_dropped_rows_unmatched_rows_and_join_fanout(
    report,
):
    patients = [
        make_patient(),
        make_patient(),
        make_patient(patient_id="unbilled"),
        make_patient(patient_id=None),
    ]
    patients.append(make_patient(patient_id="not enrolled", start_date=None))
    labs = [
        lab("a"),
        lab("b", patient_id="not enrolled"),
        lab(None),
        lab("c", result_value=-1.0),
    ]
    subscriptions = [make_subscription()] * 3 + [
        make_subscription(subscription_id=None)
    ]
    tables = {"patients": patients, "subscriptions": subscriptions, "lab_results": labs}
    assert_same_rows(
        report(layer_row_reconciliation, **tables),
        [
            ("patients", 5, 1, 1, 3, 1, 4, 7),
            ("lab_results", 4, 1, 1, 2, 1, 5, 7),
            ("clinical_visits", 0, 0, 0, 0, 0, 0, 0),
        ],
    )
