"""Derive probabilistic labels from votes and train a linear document classifier on them."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    exp,
    from_json,
    lit,
    posexplode,
    when,
    xxhash64,
)

from carestrata.llm.common.batches import (
    apply_arrow_udf,
    text_or_empty,
    with_struct_fields,
)
from carestrata.llm.common.families import (
    FULL_WEIGHT,
    compute_family_ids,
    family_id_column,
    add_family_weights,
)
from carestrata.llm.common.storing import store
from carestrata.llm.toxicity.label_model import LabelModel
from carestrata.llm.toxicity.lexicons import SEED_LEXICONS, learn_lexicons
from carestrata.llm.toxicity.voters import EVIDENCE_SCHEMA, PATTERNS, LabelingFunctions
from carestrata.operators.frames import column, create_local_df, union_all
from carestrata.operators.joins import lookup_join

# Toxicity probability of the featureless pseudo-document that is always added to the training data.
_BASE_RATE = 0.01
_REGULARIZATION = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """The labeling functions, their fitted label model, and the classifier's feature weights."""

    voters: LabelingFunctions
    label_model: LabelModel
    weights: list[float]
    intercept: float

    def score(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Add a toxicity ``score`` column between 0 and 1. See :func:`score_toxicity`."""
        evidence = self.voters.evidence(text_or_empty(text))
        return docs.withColumn("score", self.probability(evidence["features"]))

    def probability(self, features: Column) -> Column:
        """Return the predicted probability for an array of feature indices."""
        weights = from_json(lit(json.dumps(self.weights)), "array<double>")
        margin = aggregate(
            features, lit(self.intercept), lambda acc, index: acc + weights[index]
        )
        return F.round(1 / (1 + exp(-margin)), 6)

    @classmethod
    def fit(cls, labeling_functions: LabelingFunctions, evidence_df: DataFrame) -> Self:
        """Fit the model on each row's ``ballot``, ``features`` and nullable ``toxic`` label.

        The total weight of the rows in a ``family`` is capped. Otherwise the label model would
        mistake many duplicates of one text, which all get the same votes, for one of its two classes.
        """
        spark = evidence_df.sparkSession
        toxic, weight = col("toxic"), col("weight")
        label_conditions = {
            "unlabelled": toxic.isNull(),
            "clean": ~toxic,
            "toxic": toxic,
        }
        count_exprs = (
            (F.sum(when(condition, weight).otherwise(0)) / FULL_WEIGHT).alias(name)
            for name, condition in label_conditions.items()
        )
        counts_df = store(
            add_family_weights(evidence_df, "toxic")
            .groupBy("ballot", "features")
            .agg(*count_exprs)
        )

        ballot_counts = (
            counts_df.groupBy("ballot")
            .sum(*label_conditions)
            .toArrow()
            .sort_by("ballot")
        )
        ballots, unlabelled, *labelled = (
            values.to_numpy() for values in ballot_counts.columns
        )
        label_model = LabelModel.fit(
            labeling_functions.votes(ballots), unlabelled, np.array(labelled)
        )
        posterior_rows = zip(
            ballots,
            label_model.posterior(labeling_functions.votes(ballots)),
            strict=True,
        )
        posteriors_df = create_local_df(
            spark, list(posterior_rows), "ballot bigint, posterior double"
        )

        expected_toxic = col("unlabelled") * col("posterior")
        soft_counts_df = lookup_join(counts_df, posteriors_df, "ballot").select(
            "features",
            col("clean") + col("unlabelled") - expected_toxic,
            toxic + expected_toxic,
        )
        return cls(
            labeling_functions,
            label_model,
            *_fit_logistic_regression(soft_counts_df, labeling_functions.n_features),
        )


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    lexicons: Mapping[str, Sequence[str]] = SEED_LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    examples_per_label: int = 10_000,
) -> tuple[DataFrame, ToxicityModel]:
    """Return each row's ``key`` and ``score`` between 0 and 1, along with the fitted model.

    ``labels`` optionally marks keys as toxic (1) or clean (0). Labels with a null value or key are
    ignored, and a key with conflicting labels is treated as toxic. Up to ``examples_per_label``
    documents per label are used to learn two additional lexicons. The label model and the
    classifier are trained on all documents.

    A score depends only on the text, so duplicate rows get the same score. A null or empty text
    scores the same as any text that triggers no labeling function, and long texts are not
    truncated. Rows with null keys are scored too, other columns are ignored, and empty input gives
    empty output.
    """
    texts_df = docs.select(column(key).alias("key"), text_or_empty(text).alias("text"))
    if labels is None:
        labels = texts_df.limit(0).select(col("key").alias(key), lit(0).alias(label))
    valid_labels_df = (
        labels.select(column(key), column(label).cast("boolean"))
        .toDF("key", "toxic")
        .dropna()
    )
    deduped_labels_df = store(
        valid_labels_df.groupBy("key").agg(F.max("toxic").alias("toxic"))
    )

    learned_lexicons = learn_lexicons(
        _sample_training_examples(texts_df, deduped_labels_df, examples_per_label)
    )
    labeling_functions = LabelingFunctions({**lexicons, **learned_lexicons}, patterns)
    schema = f"{EVIDENCE_SCHEMA}, family bigint"
    evidence_col = apply_arrow_udf(
        lambda texts: [*labeling_functions.read(texts), compute_family_ids(texts)],
        schema,
        col("text"),
    )
    evidence_df = store(with_struct_fields(texts_df, evidence_col).drop("text"))
    model = ToxicityModel.fit(
        labeling_functions, lookup_join(evidence_df, deduped_labels_df, "key")
    )
    return (
        evidence_df.select("key", model.probability(col("features"))).toDF(
            key, "score"
        ),
        model,
    )


def _sample_training_examples(
    texts_df: DataFrame, labels_df: DataFrame, examples_per_label: int
) -> DataFrame:
    """Sample labelled texts deterministically by key hash.

    The sample is deduplicated to one text per family and label. Otherwise every word of a heavily
    duplicated toxic text would look abusive.
    """
    sort_cols = [xxhash64("key"), col("key")]
    sampled_labels_df = union_all(
        labels_df.filter(col("toxic") == is_toxic)
        .orderBy(*sort_cols)
        .limit(examples_per_label)
        for is_toxic in (False, True)
    )
    examples_df = texts_df.join(broadcast(sampled_labels_df), "key").withColumn(
        "family", family_id_column(col("text"))
    )
    return examples_df.groupBy("family", "toxic").agg(F.min("text").alias("text"))


def _fit_logistic_regression(
    soft_counts_df: DataFrame, n_features: int
) -> tuple[list[float], float]:
    """Fit weights and an intercept from the clean and toxic row counts of each feature set."""
    schema = "features array<int>, clean double, toxic double"
    prior_df = create_local_df(
        soft_counts_df.sparkSession, [([], 1 - _BASE_RATE, _BASE_RATE)], schema
    )
    training_df = store(
        prior_df.union(soft_counts_df).select(
            col("features").cast("array<string>").alias("names"),
            posexplode(array("clean", "toxic")).alias("label", "weight"),
        )
    )
    total_weight = training_df.agg(F.sum("weight")).first()[0]
    vocabulary = list(map(str, range(n_features)))
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "names", "features")
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_REGULARIZATION / total_weight,
        standardization=False,
        maxIter=40,
    )
    model = regression.fit(vectorizer.transform(training_df.filter(col("weight") > 0)))
    return model.coefficients.toArray().tolist(), model.intercept
