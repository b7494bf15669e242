"""Labeling functions and finer-grained classifier features, computed in one pass over the text."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from carestrata.llm.common.batches import apply_arrow_udf
from carestrata.llm.common.buffers import find_sequence_indices
from carestrata.llm.toxicity.lexicons import split_lowercase_words, iter_matching_terms

# Phrases and writing styles associated with abuse, in RE2 syntax.
PATTERNS = {
    "name_calling": (
        r"(?i)\byou(?:'re| are)? (?:such an?|nothing but|a complete|an utter|piece of)\b"
    ),
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:(?:will|gonna|going to) (?:kill|hurt|find|destroy) you|kill yourself)\b",
    "masked_word": r"[A-Za-z][*$#]+[A-Za-z]",
    "shouting": r"(?:\b[A-Z]{3,}\W+){4}",
    "ranting": r"[!?]{3}",
}

EVIDENCE_SCHEMA = "ballot bigint, features array<int>"

# A lexicon's vote starts at 0 and adds 1 for each of: any hit, multiple hits, and high hit density.
NUM_VOTE_LEVELS = 4
_HIGH_DENSITY_THRESHOLD = 0.01
# Every vote combination is counted, and the counts must fit in the memory of a single process.
_MAX_VOTE_COMBINATIONS = 1 << 20
# Each threshold on hit count or hit density (hits per word) becomes a binary classifier feature.
_HIT_THRESHOLDS = (1, 2, 3, 4, 6, 10)
_DENSITY_THRESHOLDS = (0.001, 0.002, 0.004, 0.007, 0.01, 0.015, 0.025)


class LabelingFunctions:
    """One labeling function per lexicon, one for all lexicons combined, and one per pattern."""

    def __init__(
        self, lexicons: Mapping[str, Sequence[str]], patterns: Mapping[str, str]
    ):
        self.names = [*lexicons, "all_lexicons", *patterns]
        self.choices = [NUM_VOTE_LEVELS] * (len(lexicons) + 1) + [2] * len(patterns)
        if math.prod(self.choices) > _MAX_VOTE_COMBINATIONS:
            raise ValueError("too many voters: merge some lexicons or patterns")
        self._patterns = list(patterns.values())
        self._terms = sorted({term for terms in lexicons.values() for term in terms})
        membership = [
            np.isin(self._terms, terms) for terms in (*lexicons.values(), self._terms)
        ]
        self._members = np.array(membership, bool)
        n_thresholds = len(_HIT_THRESHOLDS) + len(_DENSITY_THRESHOLDS)
        self.n_features = (
            len(self._terms) + len(membership) * n_thresholds + len(patterns)
        )

    def evidence(self, text: Column) -> Column:
        """Return a struct of ``ballot`` (all votes encoded as one integer) and ``features`` indices."""
        return apply_arrow_udf(self.read, EVIDENCE_SCHEMA, text)

    def votes(self, ballots: np.ndarray) -> np.ndarray:
        """Decode ballots into a vote matrix with one column per labeling function."""
        return np.stack(np.unravel_index(ballots, self.choices), axis=1).astype(np.int8)

    def read(self, texts: pa.Array) -> list:
        """Compute the fields of :meth:`evidence` for a batch of texts."""
        words = split_lowercase_words(texts)
        encoded = pc.dictionary_encode(words.values)
        vocabulary = pa.array(self._terms, pa.string())
        matches = [
            pc.index_in(terms, vocabulary)
            for terms in iter_matching_terms(encoded.dictionary)
        ]
        most_specific_match = pc.coalesce(*reversed(matches)).take(encoded.indices)
        hit_positions = np.flatnonzero(most_specific_match.is_valid())
        doc_ids = find_sequence_indices(hit_positions, words.bounds)
        word_ids = encoded.indices.to_numpy()[hit_positions]

        # A word that matches several terms counts as one hit for each lexicon containing any of them.
        in_lexicon = np.zeros((len(self._members), len(hit_positions)), bool)
        for match in matches:
            term_ids = match.fill_null(-1).to_numpy()[word_ids]
            in_lexicon[:, term_ids >= 0] |= self._members[:, term_ids[term_ids >= 0]]
        hits = np.array(
            [np.bincount(doc_ids[mask], minlength=len(texts)) for mask in in_lexicon]
        )
        density = hits / np.maximum(words.counts, 1)
        pattern_votes = [
            np.asarray(pc.match_substring_regex(texts, pattern))
            for pattern in self._patterns
        ]
        lexicon_votes = np.minimum(hits, 2) + (density >= _HIGH_DENSITY_THRESHOLD)
        ballots = np.ravel_multi_index([*lexicon_votes, *pattern_votes], self.choices)

        indicators = [hits >= threshold for threshold in _HIT_THRESHOLDS] + [
            density >= threshold for threshold in _DENSITY_THRESHOLDS
        ]
        indicator_ids, indicator_doc_ids = np.nonzero(
            np.vstack([*indicators, *pattern_votes])
        )
        feature_ids = np.concatenate(
            (most_specific_match.drop_null(), len(self._terms) + indicator_ids)
        )
        doc_feature_pairs = np.unique(
            np.concatenate((doc_ids, indicator_doc_ids)) * self.n_features + feature_ids
        )
        offsets = np.searchsorted(
            doc_feature_pairs, np.arange(len(texts) + 1) * self.n_features
        )
        features = pa.array(doc_feature_pairs % self.n_features, pa.int32())
        return [ballots, pa.ListArray.from_arrays(offsets, features)]
