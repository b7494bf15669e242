"""Tests for toxicity scoring. The abusive sentences and words in this file are synthetic."""

import random

import numpy as np
import pytest

from carestrata.llm import queries
from carestrata.llm.toxicity.classifier import score_toxicity
from carestrata.llm.toxicity.label_model import LabelModel
from carestrata.llm.toxicity.lexicons import learn_lexicons
from carestrata.operators.frames import create_local_df
from tests.brute_force import area_under_roc
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_colliding_columns,
)
from tests.support import records, collect_tuples


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    toxic = rng.random(60_000) < 0.3
    accuracies = [0.95, 0.9, 0.85, 0.8, 0.7]
    votes = [toxic ^ (rng.random(len(toxic)) > accuracy) for accuracy in accuracies]
    votes.append(votes[4] ^ (rng.random(len(toxic)) < 0.01))
    vote_matrix = np.stack(votes, axis=1) * np.array([2, 1, 1, 1, 1, 1])
    vote_patterns, counts = np.unique(vote_matrix, axis=0, return_counts=True)

    model = LabelModel.fit(vote_patterns, counts, np.zeros((2, len(counts))))
    assert model.prior[1] == pytest.approx(0.3, abs=0.02)
    assert model.accuracies() == pytest.approx([*accuracies, 0.7], abs=0.03)
    correlated_pairs = [
        set(pair) for pair, strength in model.correlations().items() if strength > 0.1
    ]
    assert correlated_pairs == [{4, 5}]
    assert np.mean((model.posterior(vote_matrix) > 0.5) == toxic) > max(accuracies)


def test_lexicons_learn_stems_of_inflected_words_and_exclude_neutral_words(spark):
    rng = random.Random(0)

    def make_example(toxic: bool) -> tuple:
        toxic_words = (
            ["«Grözz»", f"blorp{rng.choice('aeiou')}{rng.choice('nrst')}"]
            if toxic
            else []
        )
        return (
            " ".join([*random_words(rng, 30, 200), *toxic_words, "blond", "grözzly"]),
            toxic,
        )

    examples = [make_example(n % 4 == 0) for n in range(400)] + [
        ("", True),
        ("", False),
    ]
    lexicons = learn_lexicons(
        create_local_df(spark, examples, "text string, toxic boolean")
    )
    assert lexicons == {"decisive": ["blorp*", "grözz"], "suggestive": []}


def test_held_out_accuracy_with_flipped_held_out_labels(spark, full_folder, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{full_folder}/documents.parquet")
    labels_df = queries.read_table(spark, full_folder, "labels")
    flipped = labels_df["toxic"].bitwiseXOR(queries.is_held_out().cast("int"))
    labels_df.withColumn("toxic", flipped).write.parquet(f"{tmp_path}/labels.parquet")

    true_labels = {
        row["doc_id"]: row["toxic"] == 1 for row in records(full_folder, "labels")
    }
    scored_rows = queries.document_toxicity(spark, str(tmp_path)).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    eval_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in true_labels
    ]
    y_true = [true_labels[row.doc_id] for row in eval_rows]
    assert area_under_roc([row.score for row in eval_rows], y_true) >= 0.95
    true_positives = sum(row.predicted and true_labels[row.doc_id] for row in eval_rows)
    assert true_positives >= 0.9 * max(
        sum(y_true), sum(row.predicted for row in eval_rows)
    )


def test_seed_labelling_functions_alone_separate_toxic_from_edge_case_and_long_texts(
    spark,
):
    rng = random.Random(0)
    toxic_texts = [
        "You are such an idiot, a worthless moron.",
        "Shut up, pathetic stupid trash!!!",
    ]
    clean_texts = (
        [" ".join(random_words(rng, 40)) for _ in range(80)]
        + EDGE_CASE_TEXTS
        + ["calm " * 400_000]
    )
    texts = toxic_texts * 10 + clean_texts
    doc_ids = [None] * 20 + [1] * len(clean_texts)
    scores_df, model = score_toxicity(
        with_colliding_columns(documents(spark, texts, doc_ids))
    )
    rows = collect_tuples(scores_df)
    assert len(rows) == len(texts) and all(
        (score > 0.5) == (doc_id is None) for doc_id, score in rows
    )
    unseen_df = documents(spark, ["What a stupid, vile idiot.", None])
    unseen_scores_df = model.score(with_colliding_columns(unseen_df))
    assert [
        score > 0.3 for _, score in collect_tuples(unseen_scores_df, "doc_id", "score")
    ] == [True, False]


@pytest.mark.parametrize("texts", [[], [None, "", "calm"]])
def test_handles_tiny_or_empty_corpus_with_null_and_conflicting_labels(spark, texts):
    label_rows = [(0, 0), (0, 1), (1, None), (None, 1), (2, 0), (7, 1)]
    labels_df = create_local_df(spark, label_rows, "doc_id long, toxic int")
    scores_df, _ = score_toxicity(documents(spark, texts), labels_df)
    scores = [score for _, score in collect_tuples(scores_df)]
    assert len(scores) == len(texts) and all(
        0 <= score == scores[0] <= 1 for score in scores
    )


def test_predictions_are_stable_when_a_third_of_rows_are_profane_duplicates(
    spark, sample_folder
):
    corpus = queries.read_table(spark, sample_folder, "documents").select(
        "doc_id", "text"
    )
    labels_df = queries.read_table(spark, sample_folder, "labels")
    boilerplate = (
        "terms apply " * 200 + "THIS DAMN THING COMES WITHOUT ANY STUPID WARRANTY!!!"
    )
    n_copies = corpus.count() // 2

    def get_flagged_ids(docs) -> set:
        return set(
            collect_tuples(
                score_toxicity(docs, labels_df)[0].filter("score >= 0.3"), "doc_id"
            )
        )

    baseline_ids = get_flagged_ids(corpus)
    noisy_ids = get_flagged_ids(
        corpus.union(documents(spark, [boilerplate] * n_copies, [-1] * n_copies))
    ) - {(-1,)}
    assert baseline_ids and len(baseline_ids ^ noisy_ids) <= 0.05 * len(baseline_ids)
