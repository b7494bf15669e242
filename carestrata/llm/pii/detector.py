"""Train the PII span classifier and use it to detect and redact spans."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    desc,
    exists,
    explode,
    format_string,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from carestrata.llm.common.arrays import exclusive_scan, extract_spans, bind_once
from carestrata.llm.common.batches import text_or_empty
from carestrata.llm.common.storing import store
from carestrata.llm.pii.boosting import BoostedTrees
from carestrata.llm.pii.candidates import PII_KINDS, candidates
from carestrata.llm.pii.features import features
from carestrata.operators.frames import column

_NUM_FOLDS = 3
_UNCALIBRATED_THRESHOLD = 0.5
# Thresholds are chosen from a score histogram; rounding limits it to 10,001 rows per kind.
_SCORE_DIGITS = 4


@dataclass(frozen=True)
class PiiDetector:
    """PII detector that combines boosted trees with a score threshold for each kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        annotated_df: DataFrame,
        *,
        recall_weight: float = 2.0,
        max_feature_sets: int = 100_000,
    ) -> Self:
        """Train on rows of ``text`` and ground-truth ``spans``, each with a kind, start and end.

        A candidate is positive if it exactly matches a span. Rows with null spans are ignored. Two
        thirds of the texts form the training set: their candidates are counted by feature vector,
        and the ``max_feature_sets`` most frequent vectors are collected to the driver. All
        candidates from the held-out texts are used to pick the threshold that maximizes each kind's
        F-beta score, with ``recall_weight`` as beta.
        """
        texts_df = annotated_df.select(
            text_or_empty("text").alias("text"), "spans"
        ).dropna()
        held_out = (pmod(xxhash64("text"), lit(_NUM_FOLDS)) == 0).alias("held_out")
        candidates_df = texts_df.select(
            held_out, "spans", explode(candidates(col("text"))).alias("it")
        )
        candidate = col("it")

        def matches_candidate(span: Column) -> Column:
            same_offsets = (span["start"] == candidate["start"]) & (
                span["end"] == candidate["end"]
            )
            return same_offsets & (span["kind"] == candidate["kind"])

        label = exists("spans", matches_candidate).alias("right")
        features_df = candidates_df.select(
            "held_out", "it.kind", features(candidate).alias("bits"), label
        )
        count_aggs = [count_if("right").alias("positives"), count("*").alias("total")]
        counts_df = store(
            features_df.groupBy("held_out", "kind", "bits").agg(*count_aggs)
        )

        train_df = counts_df.filter("NOT held_out").orderBy(desc("total"), "bits")
        train_rows = train_df.select("bits", "positives", "total").take(
            max_feature_sets
        )
        trees = BoostedTrees.fit(*np.array(train_rows, np.int64).reshape(-1, 3).T)

        score = F.round(trees.probability(col("bits")), _SCORE_DIGITS).alias("score")
        sum_aggs = (F.sum(name).alias(name) for name in ("positives", "total"))
        histogram = (
            counts_df.filter("held_out").groupBy("kind", score).agg(*sum_aggs).collect()
        )
        by_kind = {
            kind: [row for row in histogram if row.kind == kind] for kind in PII_KINDS
        }
        return cls(
            trees,
            {
                kind: _select_threshold(rows, recall_weight)
                for kind, rows in by_kind.items()
            },
        )

    def spans(self, text: Column) -> Column:
        """Return the PII spans in a text, sorted by start and then kind. Null text yields no spans.

        Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``score``, and
        a ``base`` flag. Base spans are always kept, even if they overlap. Any other span must score
        above its kind's threshold and must not be nested inside another span.
        """
        thresholds = create_map(*map(lit, chain(*self.thresholds.items())))

        def score_candidate(candidate: Column) -> Column:
            score = bind_once(features(candidate), self.trees.probability).alias(
                "score"
            )
            fields = (
                candidate[name].alias(name) for name in ("kind", "start", "end", "base")
            )
            return struct(*fields, score)

        valid_text = coalesce(make_valid_utf8(text), lit(""))
        scored = transform(bind_once(valid_text, candidates), score_candidate)
        accepted = F.filter(
            scored,
            lambda span: span["base"] | (span["score"] > thresholds[span["kind"]]),
        )
        pruned = bind_once(
            _sort_widest_first(accepted),
            lambda spans: _drop_nested_spans(spans, lambda span: span["base"]),
        )
        kinds = lit(list(PII_KINDS))
        return _sort_spans(
            pruned, lambda span: [span["start"], array_position(kinds, span["kind"])]
        )

    def detect(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Add or replace a ``pii`` column containing the :meth:`spans` of each full text.

        Requires no shuffle. Duplicate rows and other columns are preserved, and empty input
        produces empty output. Null or empty text yields an empty array.
        """
        return docs.withColumn("pii", self.spans(column(text)))

    def redact(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Replace the PII in each text with tags such as ``<EMAIL>``. Nulls are preserved."""
        spans = self.spans(column(text))
        valid_text = make_valid_utf8(column(text))
        return docs.withColumn(
            text,
            bind_once(spans, lambda bound_spans: redact_spans(valid_text, bound_spans)),
        )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in a text with a tag. Nested spans do not get their own tag."""

    def replace_with_tags(outer_spans: Column) -> Column:
        starts = concat(array(lit(0)), outer_spans["end"]).alias("start")
        ends = concat(outer_spans["start"], array(length(text))).alias("end")
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )
        tags = transform(
            outer_spans["kind"], lambda kind: format_string("<%s>", upper(kind))
        )
        segments = zip_with(
            extract_spans(text, gaps), tags, lambda gap, tag: concat_ws("", gap, tag)
        )
        return array_join(segments, "")

    outermost = bind_once(
        _sort_widest_first(spans),
        lambda sorted_spans: _drop_nested_spans(sorted_spans, lambda span: lit(False)),
    )
    return when(size(spans) > 0, bind_once(outermost, replace_with_tags)).otherwise(
        text
    )


def _sort_widest_first(spans: Column) -> Column:
    return _sort_spans(spans, lambda span: [span["start"], -span["end"], ~span["base"]])


def _drop_nested_spans(
    sorted_spans: Column, always_keep: Callable[[Column], Column]
) -> Column:
    """Drop spans that end at or before an earlier span's end, unless ``always_keep`` is true."""

    def filter_spans(max_prior_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: always_keep(span) | (span["end"] > max_prior_ends[i]),
        )

    return bind_once(exclusive_scan(sorted_spans["end"], greatest), filter_spans)


def _sort_spans(spans: Column, sort_keys: Callable[[Column], list[Column]]) -> Column:
    keyed_spans = transform(
        spans, lambda span: struct(*sort_keys(span), span.alias("span"))
    )
    return sort_array(keyed_spans)["span"]


def _select_threshold(histogram: list[Row], recall_weight: float) -> float:
    """Return the threshold that maximizes the F-beta score, midway between the adjacent scores."""
    if not any(row.positives for row in histogram):
        return _UNCALIBRATED_THRESHOLD
    negated_scores, bin_indices = np.unique(
        [-row.score for row in histogram], return_inverse=True
    )
    true_positives = np.bincount(
        bin_indices, [row.positives for row in histogram]
    ).cumsum()
    predicted_positives = np.bincount(
        bin_indices, [row.total for row in histogram]
    ).cumsum()
    best_idx = np.argmax(
        true_positives / (recall_weight**2 * true_positives[-1] + predicted_positives)
    )
    return float(-np.append(negated_scores, 0.0)[best_idx : best_idx + 2].mean())
