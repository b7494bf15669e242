"""Tests for PII detection and redaction. All names and numbers are synthetic."""

import sys
import unicodedata

import numpy as np
import pytest

from carestrata.operators.frames import create_local_df
from tests import awkward


@pytest.fixture
def terms(spark):
    return create_local_df(spark, awkward.TERMS, "term string, entity string")


def test_isalnum_matches_unicode_letter_and_number_categories():
    characters = map(chr, range(sys.maxunicode + 1))
    assert all(c.isalnum() == (unicodedata.category(c)[0] in "LN") for c in characters)
