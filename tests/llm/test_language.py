"""Tests for language identification on held-out texts and edge cases."""

from random import Random

from carelake.llm import queries
from carelake.llm.language import fit_language_model, identify_language
from tests.llm.corpus import SYLLABLES, documents, generate_text
from tests.support import collect_sorted_rows


def test_classifies_unseen_and_edge_case_texts(spark):
    rng = Random(0)
    train_rows = [
        (n, generate_text(rng, 40, language), language)
        for n in range(20)
        for language in SYLLABLES
    ]
    model = fit_language_model(
        documents(
            spark,
            [*train_rows, (1, None, "none"), (2, "42", "digits"), (3, "ka", None)],
        )
    )
    assert model.languages == sorted(SYLLABLES)

    mixed_language_text = (
        generate_text(rng, 30_000, "north") + " " + generate_text(rng, 90_000, "east")
    )
    expected = {generate_text(rng, 12, language): language for language in SYLLABLES}
    expected |= {
        mixed_language_text: "east",
        "KATOR VEK": "north",
        None: "und",
        "": "und",
        " 12 … 🙂": "und",
    }
    predictions = identify_language(
        documents(spark, [(None, text, "south") for text in expected] * 2), model
    ).collect()
    assert len(predictions) == 2 * len(expected)
    for row in predictions:
        assert row.lang_pred == expected[row.text]
        assert row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1


def test_breaks_language_ties_alphabetically(spark):
    docs_df = documents(spark, [(1, "kator", "b"), (2, "kator", "a")])
    assert (
        collect_sorted_rows(
            identify_language(docs_df, fit_language_model(docs_df)),
            "lang_pred",
            "score",
        )
        == [("a", 0.5)] * 2
    )


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, []))
    assert identify_language(documents(spark, []), model).count() == 0
    assert collect_sorted_rows(
        identify_language(documents(spark, [(1, "kator")]), model), "lang_pred", "score"
    ) == [("und", 0.0)]


def test_held_out_accuracy_on_sample_corpus(spark, data_dirs):
    labels_df = queries.load_corpus_table(
        spark, data_dirs["sf0.01"], "documents"
    ).select("doc_id", "lang")
    predictions_df = (
        queries.language_id(spark, data_dirs["sf0.01"])
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert predictions_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97
