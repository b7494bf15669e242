"""Regex-based generators of candidate PII spans.

The patterns run in linear time and constant stack space, even on long runs of digits or letters:
quantifiers are possessive, and a match can only begin at the start of a run.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    flatten,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from carestrata.llm.common.arrays import exclusive_scan, bind_once

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

_CONTEXT_CHARS = 40


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from a string."""
    return regexp_replace(value, "[^0-9]+", "")


def _always_valid(value: Column) -> Column:
    return lit(True)


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _has_phone_length(value: Column) -> Column:
    return length(extract_digits(value)).between(10, 15)


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    def is_valid(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), weight_digit)
        total = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return when(length(digits).between(14, 19), total % 10 == 0).otherwise(False)

    return bind_once(extract_digits(value), is_valid)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost, non-overlapping matches of a pattern.

    A match from a ``base`` generator that passes its ``check`` is treated as PII regardless of the
    model score. For all other matches, the check result is just one of the model's features.
    """

    kind: str
    pattern: str
    check: Callable[[Column], Column] = _always_valid
    base: bool = False


_EMAIL_LOCAL_PART = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_DOMAIN_LABEL = r"[A-Za-z0-9-]++"
_AT_PATTERN = r"(?: ?[\[({]at[\])}] ?| at | @ )"
_DOT_PATTERN = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
_CARD_GROUPS = r"\d{4}(?:(?:[ .-]?\d{4}){3}|[ -]?\d{6}[ -]?\d{5})"
_COUNTRY_CODE = r"(?:\+\d{1,3}[ .-]?|1[ .-])"
_PHONE_GROUPS = r"(?:\(\d{2,4}\)|\d{3,4})(?:[ .-]?\d{3,4}){2}"

# Each key is a cheap prefilter regex; its generators run only on texts that match it.
CANDIDATE_GENERATORS = {
    "@": [
        CandidateGenerator(
            "email",
            rf"{_EMAIL_LOCAL_PART}@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
            base=True,
        )
    ],
    r"[ \[({](?i:at[\])}]|dot[ \])}]|@ )": [
        CandidateGenerator(
            "email",
            rf"(?i){_EMAIL_LOCAL_PART}{_AT_PATTERN}{_DOMAIN_LABEL}(?:{_DOT_PATTERN}{_DOMAIN_LABEL})++",
        )
    ],
    "[0-9]": [
        CandidateGenerator(
            "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets, base=True
        ),
        CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _passes_luhn, base=True),
        CandidateGenerator(
            "phone", r"\+[0-9][ ().0-9-]+[0-9]", _has_phone_length, base=True
        ),
        CandidateGenerator(
            "ip", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?!\w)"
        ),
        CandidateGenerator("card", rf"(?<!\d){_CARD_GROUPS}(?!\d)", _passes_luhn),
        CandidateGenerator(
            "phone",
            rf"(?<![\w+]){_COUNTRY_CODE}?{_PHONE_GROUPS}(?!\w)",
            _has_phone_length,
        ),
        CandidateGenerator("ssn", r"(?<![\w-])\d{3}[ -]?\d{2}[ -]?\d{4}(?![\w-])"),
        CandidateGenerator(
            "iban", r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?(?!\w)"
        ),
        CandidateGenerator(
            "secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)[\w+/-]{20,}+={0,2}"
        ),
    ],
}


def candidates(text: Column) -> Column:
    """Return all candidate spans in a non-null text.

    Each candidate has a ``kind``, a ``start`` and exclusive ``end`` in code points, the matched
    ``value``, ``checked`` (passed validation) and ``base`` flags, and the context ``before`` and
    ``after`` the match.
    """
    searches = []
    for prefilter, generators in CANDIDATE_GENERATORS.items():
        group_searches = array(
            *(_find_matches(text, generator) for generator in generators)
        )
        searches.append(when(text.rlike(prefilter), group_searches).otherwise(array()))
    matched_searches = F.filter(concat(*searches), lambda search: search.isNotNull())
    return flatten(transform(matched_searches, _placed))


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return a generator's matches and the unmatched text around them, or null if none match."""

    def build_result(values: Column) -> Column:
        result = struct(
            lit(generator.kind).alias("kind"),
            lit(generator.base).alias("base"),
            values.alias("values"),
            transform(values, generator.check).alias("checks"),
            split(text, generator.pattern).alias("gaps"),
        )
        return when(size(values) > 0, result)

    return bind_once(regexp_extract_all(text, lit(generator.pattern), 0), build_result)


def _placed(search: Column) -> Column:
    """Build candidates, deriving offsets from cumulative lengths as Spark does not return them."""
    values = search["values"]
    checks = search["checks"]
    gaps = search["gaps"]

    def build_candidates(gap_offsets: Column) -> Column:
        def build_candidate(value: Column, i: Column) -> Column:
            start = gap_offsets[i] + length(gaps[i])
            return struct(
                search["kind"].alias("kind"),
                start.alias("start"),
                (start + length(value)).alias("end"),
                value.alias("value"),
                checks[i].alias("checked"),
                (search["base"] & checks[i]).alias("base"),
                substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
                substring(gaps[i + 1], 1, _CONTEXT_CHARS).alias("after"),
            )

        return transform(values, build_candidate)

    segment_lengths = transform(
        values, lambda value, i: length(gaps[i]) + length(value)
    )
    return bind_once(exclusive_scan(segment_lengths), build_candidates)
