from datetime import date, datetime
from random import Random
from uuid import UUID

import pytest

from tests import clinic
from tests.support import token, write_sources


@pytest.fixture(scope="session")
def clinic_folder(spark, tmp_path_factory) -> str:
    """Write synthetic source tables for 400 patients with 30 lab results each."""
    rng = Random(0)

    def new_id() -> str:
        return str(UUID(int=rng.getrandbits(128)))

    def random_embedding() -> list[float]:
        return [rng.gauss() for _ in range(32)]

    patient_ids = [new_id() for _ in range(400)]
    question_defaults = {
        "question": "Is the dose right?",
        "asked_at": datetime(2024, 12, 1),
    }
    return write_sources(
        tmp_path_factory.mktemp("clinic"),
        patients=[clinic.make_patient(patient_id=pid) for pid in patient_ids],
        subscriptions=[
            clinic.make_subscription(subscription_id=new_id(), patient_id=pid)
            for pid in patient_ids
        ],
        lab_results=[clinic.lab(new_id(), patient_id=pid) for pid in patient_ids * 30],
        clinical_visits=[
            clinic.visit(new_id(), date(2024, 11, 1), patient_id=pid)
            for pid in patient_ids
        ],
        state_policy=clinic.tables()["state_policy"],
        questions=[
            question_defaults
            | {
                "question_id": n,
                "patient_token": token(pid),
                "embedding": random_embedding(),
            }
            for n, pid in enumerate(patient_ids)
        ],
        guideline_passages=[
            {
                "passage_id": n,
                "source": "a",
                "page": n,
                "text": f"Rule {n}",
                "embedding": random_embedding(),
            }
            for n in range(10)
        ],
    )
