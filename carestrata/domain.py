"""Clinical domain constants: lab tests, categorical values and time thresholds."""

from dataclasses import dataclass
from datetime import date

EXTRACT_DATE = date(2024, 12, 31)
"""Default as-of date for the predefined queries."""

RECENT_DAYS = 90
"""Lookback window for recent visits; a patient with no lab result in this window is overdue."""

PANEL_INTERVAL_DAYS = 91
"""Expected number of days between a patient's lab panels."""

LATE_AFTER_DAYS = 30
"""A result or visit is late if it is received more than this many days after its event date."""


@dataclass(frozen=True)
class LabTest:
    """A lab test with its standard unit, reference range and, for hormones, therapeutic target."""

    name: str
    unit: str
    normal: tuple[float, float] | None
    target: tuple[float, float] | None = None


# Standard lab panel. The targets are for feminising therapy but are applied to every patient.
LAB_TESTS = (
    LabTest("Estradiol", "pg/mL", normal=(50.0, 300.0), target=(100.0, 200.0)),
    LabTest("Testosterone", "ng/dL", normal=(30.0, 900.0), target=(0.0, 55.0)),
    LabTest("Hemoglobin", "g/dL", normal=(11.5, 17.5)),
    LabTest("Potassium", "mmol/L", normal=(3.5, 5.5)),
)

# Therapy categories, derived from a patient's regimen.
FEMINISING = "Feminising HRT"
MASCULINISING = "Masculinising HRT"
NO_HRT = "No HRT / Other"
HRT_CATEGORIES = (FEMINISING, MASCULINISING, NO_HRT)

# Accepted values for categorical source columns.
PLAN_TYPES = ("Monthly", "Annual")
SUBSCRIPTION_STATUSES = ("Active", "Canceled", "Past Due")
LAB_FLAGS = ("Normal", "High", "Low")
VISIT_TYPES = ("Intake", "Follow-up HRT", "Mental Health", "Urgent", "Lab Review")
VISIT_STATUSES = ("Completed", "No-Show", "Canceled")
POLICY_STATUSES = ("Protected", "Neutral", "Restricted")

UNKNOWN_POLICY = "Unknown policy"
