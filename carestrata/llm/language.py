"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram *binds* its letters: each vector is rotated
by its position, and the three are multiplied. A text *bundles* its trigrams by adding their
vectors, and a language bundles its texts. The predicted language is the one whose prototype has the
highest cosine similarity with the text (Joshi, Halseth and Kanerva, "Language geometry using random
indexing", 2016).

Trigrams are deduplicated per text, so that a repeated word cannot dominate its vector. Letter
vectors are hashes of code points, so every script is supported. They are bit-packed: a set bit
represents -1, and multiplication is XOR.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, posexplode, sqrt, struct

from carestrata.llm.common.batches import (
    apply_arrow_udf,
    text_or_empty,
    with_struct_fields,
)
from carestrata.llm.common.buffers import sizes_to_offsets, splitmix64
from carestrata.llm.common.families import (
    FULL_WEIGHT,
    family_id_column,
    find_large_families,
    compute_text_weights,
)
from carestrata.operators.frames import column

UNDETERMINED = "und"

_WORD_BITS = 64
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
# The maximum number of vectors whose bit counts fit in a uint8.
_BUNDLE_ROWS = 255
# Limit the trigram vectors held in memory at once, since some scripts rarely repeat a trigram.
_CHUNK_BYTES = 256 << 10
_BIND_BATCH_SIZE = 1 << 16
# The full `min_score` threshold applies to texts with at least this many trigrams.
_MIN_INFORMATIVE_TRIGRAMS = 100


@dataclass(frozen=True)
class HypervectorEncoder:
    """Encodes text as hypervectors with the given dimensionality and seed."""

    dimensions: int = 4096
    seed: int = 0

    def __post_init__(self):
        if self.dimensions % _WORD_BITS or self.dimensions < 3 * _WORD_BITS:
            raise ValueError(
                f"dimensions must be a multiple of {_WORD_BITS}, and at least three"
            )

    def trigrams(self, text: str) -> np.ndarray:
        """Return the distinct trigrams of a text, each as three code points packed into a uint64.

        The text is lower-cased and padded, and each run of non-word characters becomes one space.
        """
        padded = f" {unicodedata.normalize('NFC', text).lower()} "
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        categories = self._kinds[code_points]
        if not (categories == ord("L")).any():
            return np.empty(0, np.uint64)
        in_word = (categories == ord("L")) | (categories == ord("M"))
        keep_mask = np.concatenate(([True], in_word[1:] | in_word[:-1]))
        code_points = np.where(in_word, code_points, _SPACE)[keep_mask].astype(
            np.uint64
        )
        bigrams = code_points[:-2] << _CODE_POINT_BITS | code_points[1:-1]
        trigrams = np.sort(bigrams << _CODE_POINT_BITS | code_points[2:])
        return trigrams[np.concatenate(([True], trigrams[1:] != trigrams[:-1]))]

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the vector of each trigram as a row of packed bits."""
        word_indices = np.arange(self.dimensions // _WORD_BITS, dtype=np.uint64)
        seeds = splitmix64(word_indices + np.uint64(self.seed << 32))
        vectors = np.zeros((len(trigrams), len(word_indices)), "<u8")
        for position in range(3):
            code_points = trigrams >> (position * _CODE_POINT_BITS) & (
                (1 << _CODE_POINT_BITS) - 1
            )
            letters, inverse = np.unique(code_points, return_inverse=True)
            vectors ^= np.roll(splitmix64(letters[:, None] ^ seeds), position, axis=1)[
                inverse
            ]
        return vectors.view(np.uint8)

    def bundle(
        self, vectors: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the sum of bit-packed vectors, optionally weighted."""
        negative_counts = np.zeros(self.dimensions, np.int64)
        for start in range(0, len(vectors), _BUNDLE_ROWS):
            rows = slice(start, start + _BUNDLE_ROWS)
            bits = np.unpackbits(vectors[rows], axis=1)
            if weights is None:
                negative_counts += bits.sum(axis=0, dtype=np.uint8)
            else:
                negative_counts += np.einsum("r,rd->d", weights[rows], bits)
        return (
            len(vectors) if weights is None else weights.sum()
        ) - 2 * negative_counts

    def bundle_texts(self, texts: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the texts' vectors, binding each distinct trigram only once."""
        trigram_arrays, weighted_counts = [], []
        for weight in np.unique(weights):
            group_trigrams = [
                self.trigrams(texts[i].as_py())
                for i in np.flatnonzero(weights == weight)
            ]
            trigrams, counts = pc.value_counts(
                pa.chunked_array(group_trigrams)
            ).flatten()
            trigram_arrays.append(trigrams.to_numpy())
            weighted_counts.append(counts.to_numpy() * weight)
        trigrams, inverse = np.unique(
            np.concatenate(trigram_arrays), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate(weighted_counts)).astype(np.int64)
        total = np.zeros(self.dimensions, np.int64)
        for start in range(0, len(trigrams), _BIND_BATCH_SIZE):
            rows = slice(start, start + _BIND_BATCH_SIZE)
            total += self.bundle(self.bind(trigrams[rows]), counts[rows])
        return total

    @cached_property
    def _kinds(self) -> np.ndarray:
        """Lookup table from code point to the first letter of its Unicode category."""
        categories = "".join(
            map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
        )
        return np.frombuffer(categories.encode(), np.uint8)[::2].copy()


@dataclass(frozen=True)
class LanguageProfiles:
    """The known languages in ascending order, each with a unit-length prototype vector."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    space: HypervectorEncoder

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        space: HypervectorEncoder = HypervectorEncoder(),
        *,
        label: str = "lang",
        text: str = "text",
        max_languages: int = 1000,
    ) -> Self:
        """Fit one prototype per language. Rows with a null label or no letters are skipped.

        Duplicates of a text share a capped weight, so that they cannot dominate a prototype.
        Tasks emit one vector per language and batch, so no text is shuffled. The prototypes must
        fit in each task's memory, so more than ``max_languages`` languages raise a ``ValueError``.
        """
        examples = docs.select(column(label).cast("string"), text_or_empty(text))
        examples = examples.toDF("language", "text").dropna(subset="language")
        families = examples.select(
            "language", family_id_column(col("text")).alias("family")
        )
        large_families = (
            find_large_families(families, "language")
            .limit(max_languages * FULL_WEIGHT)
            .toArrow()
        )
        if len(large_families) == max_languages * FULL_WEIGHT:
            raise ValueError(f"{label} has more than {max_languages} values")

        def bundle_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for language in pc.unique(batch["language"]):
                    texts = batch["text"].filter(pc.equal(batch["language"], language))
                    weights = compute_text_weights(
                        texts,
                        large_families.filter(
                            pc.equal(large_families["language"], language)
                        ),
                    )
                    if (vector := space.bundle_texts(texts, weights)).any():
                        yield pa.record_batch(
                            {"language": [language], "vector": [vector]}
                        )

        components = (
            examples.mapInArrow(bundle_batches, "language string, vector array<bigint>")
            .select("language", posexplode("vector").alias("axis", "value"))
            .groupBy("language", "axis")
            .agg(F.sum("value").alias("value"))
            .limit(max_languages * space.dimensions + 1)
            .toArrow()
            .sort_by([("language", "ascending"), ("axis", "ascending")])
        )
        if len(components) > max_languages * space.dimensions:
            raise ValueError(f"{label} has more than {max_languages} values")
        vectors = (
            components["value"].to_numpy().reshape(-1, space.dimensions).astype(float)
        )
        languages = tuple(pc.unique(components["language"]).to_pylist())
        return cls(
            languages, vectors / np.linalg.norm(vectors, axis=1, keepdims=True), space
        )

    def identify(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Add ``lang_pred``, its cosine similarity (0 to 1) as ``score``, and ``n_trigrams``.

        Ties go to the first language. A text that is null or has no letters gets ``und`` and a
        score of 0, as does every text if no language is known. Each row is classified independently
        on its full text. Existing columns with these three names are replaced and all others are
        preserved. Empty input gives an empty result.
        """
        schema = "lang_pred string, score double, n_trigrams bigint"
        predict = partial(
            _predict_languages, self.space, self.languages, self.prototypes
        )
        prediction = apply_arrow_udf(
            predict, schema, text_or_empty(text), chunk_bytes=_CHUNK_BYTES
        )
        return with_struct_fields(docs, prediction)

    def keep_recognised(
        self, docs: DataFrame, min_score: float = 0.1, *, text: str = "text"
    ) -> DataFrame:
        """Return the rows of ``docs``, unchanged, that are written in a known language.

        Drops texts that have no letters or score below ``min_score``, such as unknown scripts and
        random characters. Very short texts inherently score lower, so their threshold is scaled
        down with the square root of the trigram count. If no language is known, the threshold does
        not apply and every text containing a letter is kept.
        """
        scored = self.identify(
            docs.select(struct("*").alias("row"), column(text).alias("text"))
        )
        n_trigrams = col("n_trigrams")
        length_factor = sqrt(least(n_trigrams / _MIN_INFORMATIVE_TRIGRAMS, lit(1.0)))
        threshold = min_score * length_factor if self.languages else 0
        is_recognised = (n_trigrams > 0) & (col("score") >= threshold)
        return scored.filter(is_recognised).select("row.*")


def _predict_languages(
    space: HypervectorEncoder,
    languages: tuple[str, ...],
    prototypes: np.ndarray,
    texts: pa.Array,
) -> list:
    trigram_arrays = [space.trigrams(text.as_py()) for text in texts]
    sizes = np.array([len(trigrams) for trigrams in trigram_arrays])
    encoded = pc.dictionary_encode(np.concatenate(trigram_arrays))
    vectors = space.bind(encoded.dictionary.to_numpy())
    trigram_ids = encoded.indices.to_numpy()
    predictions = [UNDETERMINED] * len(texts)
    scores = np.zeros(len(texts))
    offsets = sizes_to_offsets(sizes)
    for i in np.flatnonzero(sizes) if languages else ():
        text_vector = space.bundle(
            vectors[trigram_ids[offsets[i] : offsets[i + 1]]]
        ).astype(float)
        similarities = np.einsum("ld,d->l", prototypes, text_vector) / np.linalg.norm(
            text_vector
        )
        predictions[i], scores[i] = languages[similarities.argmax()], similarities.max()
    return [predictions, scores.clip(0, 1), sizes]
