import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from carestrata.llm import queries
from carestrata.llm.language import HypervectorEncoder, LanguageProfiles
from carestrata.operators.frames import create_local_df
from tests.llm.support import documents, with_colliding_columns
from tests.support import records, collect_tuples

HYPERSPACE = HypervectorEncoder()
GREEK_TEXT = (
    "Η γλώσσα αυτού του κειμένου δεν υπάρχει στα παραδείγματα, "
    "και έτσι κανένα πρότυπο δεν του μοιάζει."
)


def make_labelled_df(spark, rows: list[tuple]):
    return create_local_df(spark, rows, "lang string, text string")


def profile(text: str) -> np.ndarray:
    return HYPERSPACE.bundle(HYPERSPACE.bind(HYPERSPACE.trigrams(text)))


def cosine(a: np.ndarray, b: np.ndarray) -> float:
    return a @ b / np.linalg.norm(a) / np.linalg.norm(b)


def test_profiles_depend_on_letter_order_but_ignore_case_punctuation_and_repeats():
    assert np.array_equal(profile("Café, CAFE\u0301!! 12 café"), profile("café café"))
    assert abs(cosine(profile("drawer"), profile("reward"))) < 0.06
    assert cosine(profile("abcdefgh"), profile("abcdexyz")) == pytest.approx(
        0.5, abs=0.06
    )


def test_bundling_packed_bits_equals_adding_signed_vectors():
    vectors = HYPERSPACE.bind(np.arange(700, dtype=np.uint64))
    weights = np.arange(700)
    signed = 1 - 2 * np.unpackbits(vectors, axis=1).astype(int)
    assert np.array_equal(HYPERSPACE.bundle(vectors), signed.sum(axis=0))
    assert np.array_equal(HYPERSPACE.bundle(vectors, weights), weights @ signed)


def test_held_out_accuracy(spark, sample_folder):
    true_labels = {
        row["doc_id"]: row["lang"] for row in records(sample_folder, "documents")
    }
    rows = queries.document_languages(spark, sample_folder).collect()
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    lang = when(queries.is_held_out(), "secret").otherwise("open")
    docs = spark.range(40).toDF("doc_id").withColumns({"lang": lang, "text": lang})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    predictions = collect_tuples(
        queries.document_languages(spark, str(tmp_path)), "held_out", "lang_pred"
    )
    assert set(predictions) == {(False, "open"), (True, "open")}


def test_handles_ties_texts_without_letters_and_invalid_examples(spark):
    examples = [(lang, "same") for lang in ("b", "a", "a", None)] + [
        ("c", None),
        ("d", "1"),
    ]
    profiles = LanguageProfiles.fit(
        with_colliding_columns(make_labelled_df(spark, examples))
    )
    assert profiles.languages == ("a", "b")
    texts = ["same", None, "", "12 + 3 😀 \u0301", " " * 2_000_000 + "same"]
    predictions_df = profiles.identify(
        with_colliding_columns(documents(spark, texts, [None, 1, 1, 2, 3]))
    )
    rows = collect_tuples(
        predictions_df.select("doc_id", "lang_pred", F.round("score", 6))
    )
    assert rows == [
        (None, "a", 1),
        (1, "und", 0),
        (1, "und", 0),
        (2, "und", 0),
        (3, "a", 1),
    ]


def test_empty_training_set_predicts_undetermined_and_keeps_texts_with_letters(spark):
    profiles = LanguageProfiles.fit(make_labelled_df(spark, []))
    assert collect_tuples(
        profiles.identify(documents(spark, ["text"])), "lang_pred"
    ) == [("und",)]
    assert collect_tuples(
        profiles.keep_recognised(documents(spark, ["text", "42"]))
    ) == [(0, "text")]
    assert profiles.identify(documents(spark, [])).isEmpty()


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2 values"):
        LanguageProfiles.fit(
            make_labelled_df(spark, [(lang, lang) for lang in "abc"]), max_languages=2
        )


def test_filter_keeps_corpus_and_drops_unknown_scripts(spark, sample_folder):
    corpus = queries.read_table(spark, sample_folder, "documents")
    unrecognised_df = documents(
        spark, [GREEK_TEXT, "这段文字不属于任何已知的语言" * 9, "404", None], [-1] * 4
    )
    docs = with_colliding_columns(
        corpus.select("doc_id", "text").union(unrecognised_df)
    )
    filtered_df = LanguageProfiles.fit(corpus).keep_recognised(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_tuples(filtered_df, "doc_id", "score") == [
        (doc_id, "mine") for (doc_id,) in collect_tuples(corpus, "doc_id")
    ]


def test_prototypes_are_stable_when_a_third_of_rows_are_mislabelled_duplicates(
    spark, sample_folder
):
    rows = [(row["lang"], row["text"]) for row in records(sample_folder, "documents")]
    english_text = next(
        text for lang, text in rows if lang == "en" and 800 < len(text) < 2000
    )
    baseline = LanguageProfiles.fit(make_labelled_df(spark, rows))
    noisy = LanguageProfiles.fit(
        make_labelled_df(spark, rows + [("es", english_text)] * (len(rows) // 2))
    )
    assert min(map(cosine, baseline.prototypes, noisy.prototypes)) > 0.999
