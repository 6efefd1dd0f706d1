import numpy as np
import pytest
from pyspark.sql.functions import lit

from ledgerloom.llm.language import (
    LanguageModel,
    fit_language_model,
    filter_by_language_score,
    with_language,
)
from ledgerloom.sources.tables import create_small_df
from tests.llm.corpus import (
    SYLLABLES,
    assert_keeps_rows_and_columns,
    documents,
    edge_case_rows,
    generate_text,
)


def make_labelled_df(spark, rows):
    return create_small_df(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (language, generate_text(seed, 60, language))
        for language in SYLLABLES
        for seed in range(30)
    ]
    rows += [("south", generate_text(seed)) for seed in range(100, 1100)]
    rows += [("north", generate_text(0, 60, "north"))] * 20 + [
        (None, generate_text(1)),
        ("digits", "123"),
        ("nothing", None),
    ]
    return fit_language_model(
        make_labelled_df(spark, rows), texts_per_language=40, landmarks=60
    )


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ["east", "north", "south"]


@pytest.mark.parametrize(
    "filler",
    [generate_text(0, 60, "north"), "123", None],
    ids=["copies", "digits", "nulls"],
)
def test_uninformative_rows_do_not_skew_training_sample(spark, filler):
    train_df = make_labelled_df(
        spark,
        [
            (language, generate_text(seed, 60, language))
            for language in SYLLABLES
            for seed in range(10)
        ],
    )
    filler_df = spark.range(100_000).select(lit("north"), lit(filler).cast("string"))
    baseline_model, noisy_model = (
        fit_language_model(df, texts_per_language=10)
        for df in (train_df, train_df.union(filler_df))
    )
    assert noisy_model.languages == baseline_model.languages
    np.testing.assert_allclose(noisy_model.weights, baseline_model.weights, atol=1e-3)


def test_classifies_unseen_texts_of_any_length(spark, model):
    cases = [
        (language, n_words)
        for language in SYLLABLES
        for n_words in (3, 10, 100, 3000)
        for _ in range(10)
    ]
    texts = [
        generate_text(5000 + seed, n_words, language).title()
        for seed, (language, n_words) in enumerate(cases)
    ]
    result_rows = (
        with_language(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in result_rows] == [language for language, _ in cases]
    assert all(0.5 < row.score <= 1 for row in result_rows)


def test_prediction_does_not_truncate_long_text(model):
    assert (
        model.predict([("ma " * 100_000 + generate_text(1, 200, "east")).encode()])[0][
            0
        ]
        == "east"
    )


def test_scores_are_independent_of_batching(model):
    texts = [generate_text(seed, 5).encode() for seed in range(70)]
    assert model.predict(texts) == [model.predict([text])[0] for text in texts]


def test_ties_resolve_to_first_language(model):
    assert LanguageModel(["a", "b"], np.zeros_like(model.weights[:, :2])).predict(
        [b"text"]
    ) == [("a", 0.0)]


def test_edge_case_rows_without_letters_are_undetermined(spark, model):
    rows = [*edge_case_rows(), (1, "12 + 34 = 46 😀")]
    result_df = with_language(documents(spark, rows), model)
    result_rows = result_df.collect()
    assert_keeps_rows_and_columns(result_df, result_rows, rows)
    for row in result_rows:
        assert (row.lang_pred != "und") == any(map(str.isalpha, row.text or ""))
        assert 0 <= row.score <= (row.lang_pred != "und")


def test_filters_out_text_in_unseen_script(spark, model):
    docs_df = documents(
        spark,
        enumerate(
            [
                generate_text(7),
                "这是一段用别的文字写成的话，模型从来没有见过。",
                None,
                "42",
            ]
        ),
    )
    filtered_df = filter_by_language_score(docs_df, model, 0.2)
    assert filtered_df.columns == docs_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [0]


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_model = fit_language_model(
        make_labelled_df(spark, [(None, generate_text(1))])
    )
    assert with_language(documents(spark, [(1, generate_text(1))]), empty_model).select(
        "lang_pred", "score"
    ).first() == ("und", 0)
    filtered_df = filter_by_language_score(
        documents(spark, [(1, generate_text(1)), (2, "42")]), empty_model, 0.2
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]
