import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import queries
from shelfcast.llm.language import codewords, fit_language_model, identify_languages
from tests.compare import collect_dicts, stored
from tests.llm.corpus import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    make_conflicting_columns,
    documents,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    langs = [*SYLLABLES] * 30
    texts = [generate_text(seed, 40, lang) for seed, lang in enumerate(langs)]
    return fit_language_model(
        documents(
            spark, [*texts, None, "123", "abc"], lang=[*langs, "north", "digits", None]
        ),
        20,
    )


def predict_languages(spark, model, texts: list) -> list[dict]:
    return collect_dicts(
        identify_languages(documents(spark, texts), model).orderBy("doc_id")
    )


@pytest.mark.parametrize("count", [2, 3, 4, 6, 7, 16, 40])
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(count):
    code = codewords(count)
    distances = (code[:, None] != code[None]).sum(axis=2)[np.triu_indices(count, 1)]
    assert distances.min() * 2 >= code.shape[1]
    assert (np.abs(code.sum(axis=0)) < count).all()


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in stored(sample_dir, "documents")}
    rows = collect_dicts(queries.document_languages(spark, sample_dir))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert len(rows) == len(labels) and 0.2 < len(is_correct) / len(rows) < 0.3
    assert np.mean(is_correct) > 0.98
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_classifies_many_languages(spark):
    def make_text(lang: int, seed: int) -> str:
        letters = random.Random(lang).sample("abcdefghijklmnopqrstuvwxyz", 9)
        return "".join(random.Random(seed).choices([*letters, " "], k=300))

    langs = list(range(12)) * 10
    train_df = documents(
        spark,
        [make_text(lang, seed) for seed, lang in enumerate(langs)],
        lang=[str(lang) for lang in langs],
    )
    predictions = predict_languages(
        spark,
        fit_language_model(train_df),
        [make_text(lang, 1000 + lang) for lang in range(12)],
    )
    assert [row["lang_pred"] for row in predictions] == [
        str(lang) for lang in range(12)
    ]


def test_decoding_corrects_single_inverted_classifier(model):
    texts = pa.array([generate_text(500, 30, lang) for lang in model.languages])
    for bit in range(model.codewords.shape[1]):
        weights = model.weights.copy()
        weights[bit] *= -1
        corrupted_model = replace(model, weights=weights)
        assert corrupted_model.decode(corrupted_model.margins(texts))[0].tolist() == [
            0,
            1,
            2,
            3,
        ]


def test_evenly_mixed_text_is_ambiguous_and_ties_resolve_to_first_language(
    spark, model
):
    mixed_text = f"{generate_text(1, 300, 'north')} {generate_text(2, 355, 'west')}"
    mixed, monolingual = predict_languages(
        spark, model, [mixed_text, generate_text(3, 30, "west")]
    )
    assert (
        mixed["ambiguous"]
        and mixed["lang_pred"] in ("north", "west")
        and not monolingual["ambiguous"]
    )
    nearest, score = replace(model, trust=np.ones(model.trust.shape)).decode(
        np.zeros((1, 7))
    )
    assert (nearest[0], score[0]) == (0, 0)


def test_prediction_uses_full_text(spark, model):
    assert (
        predict_languages(
            spark,
            model,
            [generate_text(1, 20_000, "west") + generate_text(2, 200_000, "east")],
        )[0]["lang_pred"]
        == "east"
    )


def test_texts_without_letters_are_undetermined_and_excluded_from_training(
    spark, model
):
    assert model.languages == sorted(SYLLABLES)
    predictions = predict_languages(spark, model, [None, "", "12 + 3 😀"])
    assert [(row["lang_pred"], row["score"]) for row in predictions] == [("und", 0)] * 3


def test_handles_empty_input_and_single_language(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert predict_languages(spark, empty_model, []) == []
    assert predict_languages(spark, empty_model, ["word"])[0]["lang_pred"] == "und"
    assert (
        predict_languages(
            spark, fit_language_model(documents(spark, ["a"], lang=["one"])), ["word"]
        )[0]["lang_pred"]
        == "one"
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, model):
    docs_df = documents(
        spark,
        [generate_text(9, 20, "south")] * 2,
        ids=[None, None],
        score=["old", "old"],
        **make_conflicting_columns(2),
    )
    rows = collect_dicts(identify_languages(docs_df, model))
    assert (
        rows[0] == rows[1]
        and rows[0]["lang_pred"] == "south"
        and rows[0]["score"] > 0.5
    )
    assert_conflicting_columns_preserved(rows)
