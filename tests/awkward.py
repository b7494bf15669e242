"""Small edge-case source tables with nulls, duplicates, ties, hot keys and extreme values.

All names, numbers and texts are synthetic test data.
"""

import math
import random
from datetime import date, datetime, timedelta

from carestrata import domain
from tests.support import token

HOT_PATIENT_ID = "p0"

# The tokens for these two ids share the same eight-character prefix.
COLLIDING_IDS = ["c17439", "c24164"]
PATIENT_IDS = [*(f"p{n}" for n in range(40)), "", "P1", "é😀", *COLLIDING_IDS]
STATES = ["CA", "CO", "NY", "TX", "ca", " TX", "", "😀", "～"]
BIRTH_YEARS = [1900, 1969, 1970, 1980, 1990, 1999, 2000, 2030]
EDGE_CASE_DATES = [
    date(1900, 1, 1),
    date(1970, 1, 1),
    date(2024, 2, 29),
    date(2024, 6, 30),
    date(2024, 9, 24),
    date(2024, 9, 25),
    date(2024, 10, 1),
    date(2024, 10, 2),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2031, 5, 5),
]
TERMS = [
    ("Ann", "PERSON"),
    ("Ann", "PERSON"),
    ("Ann", "LOCATION"),
    ("Ann Arbor", "LOCATION"),
    ("Arbor Lee", "PERSON"),
    ("Lee", "PERSON"),
    ("Lee", "NRP"),
    ("Zoë-Mae", "PERSON"),
    ("St. Olm (West)", "LOCATION"),
    ("pg", "PERSON"),
    (" mg", "LOCATION"),
    ("IU", "NRP"),
    ("CO", "PERSON"),
    ("CO", "LOCATION"),
    ("555", "PERSON"),
    ("AB1234567 Row", "LOCATION"),
    ("😀", "NRP"),
    ("", "PERSON"),
    (None, "PERSON"),
    ("spring", None),
    ("summer", "DATE_TIME"),
]
FRAGMENTS = [
    *(term for term, _ in TERMS if term),
    *"ann Annie éAnn Ann² _Ann_ 148 pg/mL {patient_context} %s $1 \\ 𝒜 estradiol dosing".split(),
    *"ann.lee@clinic.test a@b.co@c.example x@y.z1 é.Ann+1@mail.example.é a@b.c-d.ef2 @".split(),
    *"555-010-0199 555.010.0199 555-010.0199 1555-010-0199 555-010-0199@post.example".split(),
    *"900-12-3456 900-12-3456-01-02 AB1234567 ABC1234567 2024-13-45 01/02/2003 ٩٠٠-١٢-٣٤٥٦".split(),
    "+1 555-010-0199",
    "x+1 (555) 010-0199",
]


def random_text(rng: random.Random, num_fragments: int) -> str:
    separators = [" ", " ", " ", "", ".", "-", "\n", ", ", "_"]
    return "".join(
        rng.choice(FRAGMENTS) + rng.choice(separators) for _ in range(num_fragments)
    )


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def random_date() -> date:
        regular_date = date(2023, 9, 1) + timedelta(days=7 * rng.randrange(72))
        return rng.choice(EDGE_CASE_DATES) if rng.random() < 0.2 else regular_date

    def random_timestamp() -> datetime:
        days = rng.choice([0, 9, -1, 3, -24, -25, -200, -400])
        return datetime(2024, 12, 25) + timedelta(
            days=days, microseconds=rng.choice([0, -1])
        )

    def random_patient_id() -> str:
        return (
            HOT_PATIENT_ID
            if rng.random() < 1 / 3
            else rng.choice([*PATIENT_IDS[4:], "stranger"])
        )

    def add_noise(
        rows: list[dict], *non_null_cols: str, duplicates: bool = True
    ) -> list[dict]:
        noisy_rows = [
            {
                k: v if k in non_null_cols or rng.random() > 0.06 else None
                for k, v in row.items()
            }
            for row in rows
        ]
        noisy_rows += rng.choices(
            noisy_rows, k=len(noisy_rows) // 8 if duplicates else 0
        )
        return rng.sample(noisy_rows, len(noisy_rows))

    def random_patient(patient_id: str) -> dict:
        return {
            "patient_id": patient_id,
            "state": rng.choice(STATES),
            "gender_identity": rng.choice(
                ["Trans Woman", "Non-binary", "Trans Man", "", "😀", "～"]
            ),
            "hrt_regimen": rng.choice(
                [
                    "Estradiol",
                    "Testosterone + Estradiol",
                    "Testosterone",
                    "",
                    random_text(rng, 4),
                ]
            ),
            "birth_date": date(rng.choice(BIRTH_YEARS), 12, 31),
            "start_date": random_date(),
            "is_active": rng.random() < 0.8,
        }

    def random_embedding() -> list[float | None] | None:
        # Integer-valued components produce many exact distance ties.
        valid = [float(rng.randrange(-1, 2)) for _ in range(32)]
        invalid = [
            [],
            valid[:31],
            *([bad, *valid[1:]] for bad in (None, math.nan, -math.inf)),
        ]
        return rng.choices(
            [valid, [1.0] * 32, [0.0] * 32, rng.choice(invalid)], [10, 6, 1, 3]
        )[0]

    def random_policy() -> dict:
        return {
            "state": rng.choice([*STATES[:4], "WY"]),
            "policy_status": rng.choice(
                [*domain.POLICY_STATUSES, "Protected", "Under Review"]
            ),
            "restriction_type": rng.choice([None, None, None, "Waiting period"]),
        }

    def random_page_text() -> str:
        parts = [
            "estradiol dosing. ",
            "sleep " * 30,
            "\n",
            "\n\n",
            "\r\n",
            "😀" * 400,
            "x" * 1000,
        ]
        return "".join(
            rng.choices([*parts, "\xa0", "\f", "\x1c"], k=rng.choice([0, 1, 5, 60]))
        )

    values = [
        0.0,
        -0.1,
        0.05,
        3.5,
        4.1,
        55.0,
        60.25,
        60.75,
        100.0,
        162.0,
        200.0,
        200.5,
        9.99999e7,
    ]
    patients = [
        random_patient(id_)
        for id_ in [*PATIENT_IDS[:-2], HOT_PATIENT_ID, HOT_PATIENT_ID, "p5"]
    ]
    subscriptions = [
        {
            "subscription_id": f"s{rng.randrange(120)}",
            "patient_id": patient_id,
            "plan_type": rng.choice([*domain.PLAN_TYPES * 3, "monthly"]),
            "status": rng.choice(
                [*domain.SUBSCRIPTION_STATUSES, "Active", "Active", "active"]
            ),
            "mrr": rng.choice([99.0, 82.5, 83.5, -49.5, -0.25, 0.0, 2.5e9, 74.25]),
            "start_date": random_date(),
            "end_date": rng.choice([None, random_date()]),
        }
        for patient_id in [*PATIENT_IDS[2:], *[HOT_PATIENT_ID] * 3, "p6", "stranger"]
    ]
    subscriptions[7].update(mrr=math.nan, status="Past Due")
    subscriptions[8].update(mrr=math.inf, status="Active", plan_type="Trial")
    labs = [
        {
            "lab_id": f"l{rng.randrange(1200)}",
            "patient_id": random_patient_id(),
            "date": random_date(),
            "test_name": rng.choice([test.name] * 9 + ["estradiol", "β-Carotene", ""]),
            "result_value": rng.choice(
                [*values, math.nan, math.inf, *rng.sample(range(300), 9)]
            ),
            "unit": rng.choice([test.unit] * 9 + ["", "µg/L"]),
            "flag": rng.choice([*domain.LAB_FLAGS * 3, "normal"]),
            "received_at": random_timestamp(),
        }
        for test in rng.choices(domain.LAB_TESTS, k=700)
    ]
    visits = [
        {
            "visit_id": f"v{rng.randrange(500)}",
            "patient_id": random_patient_id(),
            "provider_id": rng.choice(["d1", "d1", "d2", "d3", ""]),
            "date": random_date(),
            "visit_type": rng.choice([*domain.VISIT_TYPES * 2, "HRT Intake", "urgent"]),
            "status": rng.choice(
                [*domain.VISIT_STATUSES * 2, "Completed", "Scheduled"]
            ),
            "received_at": random_timestamp(),
        }
        for _ in range(260)
    ]
    updates = [
        {
            "update_id": i,
            "changed_at": datetime(2025, 1, rng.randint(1, 7)),
            "change_kind": rng.choice(["upsert", "upsert", "delete", "UPSERT"]),
            **random_patient(
                rng.choice([*PATIENT_IDS[:14], "new 1", "new 2", "new 3"])
            ),
        }
        for i in range(60)
    ]
    policies = [
        {
            **random_policy(),
            "effective_date": date(2023, 9, 1) + timedelta(days=70 * rng.randrange(5)),
            "expiry_date": rng.choice([None, random_date(), random_date()]),
            "notes": rng.choice(
                ['say "no", twice', "two\nlines", " back\\slash\\ ", "", "a\r\nb"]
            ),
        }
        for _ in range(16)
    ]
    reports = [
        {"report_id": i, **random_policy(), "observed_on": random_date()}
        for i in range(200)
    ]
    reports += [{**reports[0], "report_id": -1, "state": "VT"}]
    pages = [
        {"source": source, "page": page, "text": random_page_text()}
        for source in [
            "old.pdf",
            "_guide (révisé) 100%+.pdf",
            "a/b:c*.gz",
            "",
            "long " * 60,
        ]
        for page in rng.sample(range(20), 5)
    ]
    pages += [{"source": "withdrawn.pdf", "page": 3, "text": " \n"}]
    passages = [
        {
            "passage_id": 1000 - 7 * i,
            "source": rng.choice(["old.pdf", "Old.pdf", "withdrawn.pdf"]),
            "page": rng.choice([None, 0, 1, 2, 3]),
            "text": random_text(rng, rng.randrange(5)),
            "embedding": random_embedding(),
        }
        for i in range(90)
    ]
    questions = [
        {
            "question_id": 3 * i - 50,
            "patient_token": rng.choice(
                [token(random_patient_id())] * 9 + [token("p7").upper(), ""]
            ),
            "question": rng.choices(
                [
                    random_text(rng, 9),
                    *("", " \t\r\n", "\xa0", "Ann?"),
                    random_text(rng, 20) + " " * 4000,
                ],
                [30, 1, 1, 1, 12, 1],
            )[0],
            "asked_at": random_timestamp(),
            "embedding": random_embedding(),
            "name_marks": rng.choice(
                [
                    None,
                    [],
                    [
                        {
                            "entity": "PERSON",
                            "start_pos": 0,
                            "end_pos": rng.choice([3, 0, 999]),
                        }
                    ],
                ]
            ),
        }
        for i in range(130)
    ]
    return {
        "patients": add_noise(patients)
        + [random_patient(id_) for id_ in COLLIDING_IDS],
        "subscriptions": add_noise(subscriptions),
        "lab_results": add_noise(labs, "received_at"),
        "clinical_visits": add_noise(visits, "received_at"),
        "patient_updates": add_noise(updates, "update_id", "changed_at", "change_kind"),
        "state_policy": add_noise(policies),
        "policy_reports": add_noise(reports, "report_id"),
        "guideline_pages": add_noise(pages, "source", "page", duplicates=False),
        "guideline_passages": passages,
        "questions": add_noise(questions, "question_id", "asked_at", duplicates=False),
        "pii_terms": [{"term": term, "entity": entity} for term, entity in TERMS],
    }
