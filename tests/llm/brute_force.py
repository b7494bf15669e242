"""Brute-force reference implementations of the exact corpus operators, used as test oracles."""

import re
from collections import Counter, defaultdict
from itertools import combinations

_BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def ngrams(tokens: list[str], width: int) -> list[tuple]:
    return [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = words(lowercase_ascii(text))
    return set(ngrams(tokens, min(width, len(tokens)))) if tokens else set()


def near_duplicate_groups(
    texts: list, width: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    """Return (index, shingle count, lowest index in its connected component) for each text."""
    shingle_sets = [shingles(text, width) for text in texts]
    groups = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return [(i, len(shingle_sets[i]), groups[i]) for i in range(len(texts))]


def jaccard_join(
    texts: list, width: int = 5, threshold_pct: int = 75
) -> tuple[list, list]:
    """Return (index, shingle count, class id, match count) per text, and matching class pairs."""
    shingle_sets = [shingles(text, width) for text in texts]
    class_ids = [shingle_sets.index(s) if s else i for i, s in enumerate(shingle_sets)]
    match_counts, pairs = Counter(), []
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        union_size = len(shingle_sets[a] | shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * union_size:
            match_counts.update((a, b))
            if (class_ids[a], class_ids[b]) == (a, b):
                pairs.append((a, b, overlap, overlap / union_size))
    return [
        (i, len(s), class_ids[i], match_counts[i]) for i, s in enumerate(shingle_sets)
    ], pairs


def remove_repeated_ngrams(texts: list, width: int) -> list[list[str]]:
    """Return the words of each text that are not covered by any repeated n-gram."""
    tokenized = [words(text) for text in texts]
    counts = Counter(ngram for tokens in tokenized for ngram in ngrams(tokens, width))
    deduplicated = []
    for tokens in tokenized:
        starts = [
            i for i, ngram in enumerate(ngrams(tokens, width)) if counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        deduplicated.append(
            [word for i, word in enumerate(tokens) if i not in removed_positions]
        )
    return deduplicated


def contamination(texts: list, benchmark_items: list[tuple], width: int) -> list[tuple]:
    """Return (word count, contaminated word positions, matched item ids) for each text."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        for ngram in ngrams(tokenize(text), max(1, min(width, len(tokenize(text))))):
            item_ids_by_ngram[ngram].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    results = []
    for tokens in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start, ngram in enumerate(ngrams(tokens, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (len(tokens), sorted(matched_positions), sorted(matched_ids - {None}))
        )
    return results


def find_base_pii_spans(text: str | None) -> list[tuple]:
    """Return (PII type, start, end) for each base regex match that passes validation."""
    spans = [
        (pii_type, match.start(), match.end())
        for pii_type, pattern in _BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def _is_valid(pii_type: str, value: str) -> bool:
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if pii_type == "card":
        doubled = [2 * digit - 9 if digit > 4 else 2 * digit for digit in digits[1::2]]
        return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0
    return pii_type == "email" or 10 <= len(digits) <= 15
