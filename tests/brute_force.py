"""Brute-force reference implementations of operations that are hard to express in SQL."""

import math
import re
import unicodedata
from bisect import bisect
from datetime import timedelta
from functools import cache

import numpy as np

_DIGIT_FORMS = {
    "PHONE_NUMBER": [
        prefix + form
        for prefix in ("", "+1 ")
        for form in ("###-###-####", "###.###.####", "(###) ###-####")
    ],
    "US_SSN": ["###-##-####"],
    "DATE_TIME": ["####-##-##", "##/##/####"],
}
_PATTERNS = {
    entity: re.compile(
        "|".join(re.escape(form).replace(r"\#", "[0-9]") for form in forms)
    )
    for entity, forms in _DIGIT_FORMS.items()
} | {
    "MEDICAL_LICENSE": re.compile("[A-Z][A-Z][0-9]{7}"),
    "EMAIL_ADDRESS": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"),
}
_DICTIONARY_ENTITIES = ("PERSON", "LOCATION", "NRP")
_STATE_CODES = "CO CA TX FL NY WA OR MN IL MA CT NJ MD VT ME RI HI NM NV DE DC".split()
_PROFILE_FILTERS = {
    "everything": lambda entity, text: True,
    "clinical": lambda entity, text: entity not in ("DATE_TIME", "LOCATION")
    and text not in [*"pg ng mL dL mmol mg mcg IU g".split(), *_STATE_CODES],
    "strict": lambda entity, text: text.strip(" ")
    not in "pg ng mL dL mEq IU mcg mg".split(),
    "unfiltered": lambda entity, text: entity != "NRP",
}


def term_set(terms: list[dict]) -> frozenset[tuple[str, str]]:
    return frozenset((row["term"], row["entity"]) for row in terms)


@cache
def spans(text: str | None, terms: frozenset, profile: str = "everything") -> list:
    """Find non-overlapping PII spans by testing substrings with no adjacent letter or number."""
    text = text or ""
    is_alnum = [unicodedata.category(character)[0] in "LN" for character in text]
    starts = [i for i in range(len(text)) if i == 0 or not is_alnum[i - 1]]
    ends = [i for i in range(1, len(text) + 1) if i == len(text) or not is_alnum[i]]
    candidates = []
    for start in starts:
        for end in ends[bisect(ends, start) :]:
            substring = text[start:end]
            if substring.count(" ") > 3:
                break
            entities = [
                entity
                for entity in _DICTIONARY_ENTITIES
                if (substring, entity) in terms
            ]
            entities += [
                entity
                for entity, regex in _PATTERNS.items()
                if regex.fullmatch(substring)
            ]
            candidates += [
                (start, end, e)
                for e in entities
                if _PROFILE_FILTERS[profile](e, substring)
            ]
    selected = []
    for start, end, entity in sorted(
        candidates, key=lambda c: (c[0], c[0] - c[1], c[2])
    ):
        if all(
            end <= other_start or other_end <= start
            for other_start, other_end, _ in selected
        ):
            selected.append((start, end, entity))
    return selected


def scrub(text: str | None, terms: frozenset, profile: str = "clinical") -> tuple:
    pii_spans = spans(text, terms, profile)
    for start, end, entity in reversed(pii_spans):
        text = f"{text[:start]}<{entity}>{text[end:]}"
    return text, len(pii_spans)


def chunk_text(
    text: str, size=1000, overlap=150, separators=("\n\n", "\n", ". ", " ")
) -> list[str]:
    """Recursively split text into overlapping chunks, applying the chunking rule literally."""
    sep_index = next(
        (i for i, separator in enumerate(separators) if separator in text), None
    )
    pieces, fallback_seps = [text], ()
    if sep_index is not None:
        first, *rest = text.split(separators[sep_index])
        pieces, fallback_seps = [
            first,
            *(separators[sep_index] + part for part in rest),
        ], separators[sep_index + 1 :]
    chunks, buffer = [], []

    def emit_chunk():
        chunk = re.sub(r"\A[^\S\x1c-\x1f]+|[^\S\x1c-\x1f]+\Z", "", "".join(buffer))
        chunks.extend([chunk] if chunk else [])

    for piece in pieces:
        if len(piece) >= size:
            emit_chunk()
            buffer.clear()
            can_split = any(separator in piece for separator in fallback_seps)
            chunks += (
                chunk_text(piece, size, overlap, fallback_seps)
                if can_split
                else [piece]
            )
            continue
        if len("".join(buffer) + piece) > size:
            emit_chunk()
            while len("".join(buffer)) > overlap or len("".join(buffer) + piece) > size:
                del buffer[0]
        buffer.append(piece)
    emit_chunk()
    return chunks


def chunk_pages(pages: list[dict]) -> list[tuple]:
    return [
        (page["source"], page["page"], index, text)
        for page in pages
        for index, text in enumerate(chunk_text(page["text"] or ""))
    ]


def get_valid_vectors(rows: list[dict], key: str) -> dict[int, np.ndarray]:
    return {
        row[key]: np.array(row["embedding"], dtype=np.float64)
        for row in rows
        if len(row["embedding"] or ()) == 32
        and all(
            value is not None and math.isfinite(value) for value in row["embedding"]
        )
    }


def find_nearest_neighbours(
    queries: dict, items: dict, k: int, skip_self: bool = False
) -> list[tuple]:
    """Return (query id, rank, item id, squared distance) rows from an exhaustive k-NN search."""
    ids = np.array(sorted(items))
    matrix = np.array([items[item_id] for item_id in ids])
    neighbours = []
    for query_id, vector in queries.items():
        distances = ((matrix - vector) ** 2).sum(axis=1)
        top_indices = [i for i in np.argsort(distances, kind="stable")[: k + 1]]
        top_indices = [
            i for i in top_indices if not (skip_self and ids[i] == query_id)
        ][:k]
        for rank, i in enumerate(top_indices, 1):
            neighbours.append((query_id, rank, ids[i].item(), distances[i].item()))
    return neighbours


def build_policy_history(policies: list[dict], reports: list[dict]) -> list[tuple]:
    """Build the SCD Type 2 policy history by applying reports sequentially."""
    history = [{**row, "report_id": None} for row in policies]
    daily_reports = {}
    for report in sorted(reports, key=lambda report: report["report_id"]):
        state, day = report["state"], report["observed_on"]
        start_dates = {
            row["effective_date"] for row in policies if row["state"] == state
        } - {None}
        if None not in (state, day, report["policy_status"]) and all(
            day > s for s in start_dates
        ):
            daily_reports[day, state] = report
    tracked_cols = ("policy_status", "restriction_type")
    for (day, state), report in sorted(daily_reports.items()):
        current = [
            row for row in history if row["state"] == state and not row["expiry_date"]
        ]
        if len(current) != 1 or any(current[0][c] != report[c] for c in tracked_cols):
            for row in current:
                row["expiry_date"] = day - timedelta(days=1)
            history.append({**report, "effective_date": day, "expiry_date": None})
    output_cols = ("state", *tracked_cols, "effective_date", "expiry_date")
    return [
        (*(row[c] for c in output_cols), not row["expiry_date"], row["report_id"])
        for row in history
    ]


def area_under_roc(scores: list[float], labels: list[bool]) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    score_diffs = scores[labels][:, None] - scores[~labels]
    return float((score_diffs > 0).mean() + (score_diffs == 0).mean() / 2)
