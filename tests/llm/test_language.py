"""Test the string kernel against an n-gram set reference, and held-out language ID accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tableprep.llm.language import (
    LanguageModel,
    filter_by_language,
    spectrum_kernel,
    spectrum,
    with_language,
)
from tableprep.llm.queries import language_predictions
from tableprep.session import create_small_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import rows, source, values

SYLLABLES = {"aa": "ka lo mi ne su", "bb": "sch ei un ka ü", "cc": "да ни то ка ро"}
TRAINING_DATA = [
    (lang, generate_text(seed, 25, syllables))
    for lang, syllables in SYLLABLES.items()
    for seed in range(12)
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    ignored = [TRAINING_DATA[0], (None, "no language"), ("dd", None), ("dd", "123")]
    input_rows = [
        (i, text, lang, None) for i, (lang, text) in enumerate(TRAINING_DATA + ignored)
    ]
    return LanguageModel.fit(
        with_extra_columns(
            create_small_df(spark, input_rows, DOCUMENT_SCHEMA), "rank", "count"
        )
    )


def reference_kernel(left: list[str], right: list[str]) -> np.ndarray:
    def extract_ngrams(text: str) -> set[bytes]:
        data = f" {text.lower()}   ".replace("\n", " ").encode()
        return {data[i : i + n] for i in range(len(data) - 3) for n in (1, 2, 3, 4)}

    left_ngrams = [*map(extract_ngrams, left)]
    right_ngrams = [*map(extract_ngrams, right)]
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in right_ngrams]
            for a in left_ngrams
        ]
    )


def test_kernel_counts_shared_distinct_ngrams():
    texts = ["", "a", "Abab abab", "bab\nÜber", "日本語", generate_text(1, 3000)]
    spectra = spectrum(pa.array(texts))
    assert spectrum_kernel(spectra, spectra) == pytest.approx(
        reference_kernel(texts, texts)
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(model):
    texts = [text for _, text in TRAINING_DATA]
    new_texts = ["kalo nesu", "schei ka", "дани mi"]
    targets = [[lang == label for label in SYLLABLES] for lang, _ in TRAINING_DATA]
    dual_coefs = np.linalg.solve(
        reference_kernel(texts, texts) + 0.01 * np.eye(len(texts)), targets
    )
    assert model.languages == list(SYLLABLES)
    assert model.responses(pa.array(new_texts)) == pytest.approx(
        reference_kernel(new_texts, texts) @ dual_coefs
    )


def test_handles_edge_case_long_and_duplicate_texts(spark, model):
    long_mixed_text = "ka " * 20_000 + generate_text(50, 2000, SYLLABLES["cc"])
    docs = with_extra_columns(
        documents(spark, [*EDGE_CASE_TEXTS, long_mixed_text, long_mixed_text]),
        "lang_pred",
        "score",
    )
    actual = with_language(docs, model).collect()
    assert [row.doc_id for row in actual if row.lang_pred == "und"] == [0, 1, 2, 3, 6]
    assert all(0 <= row.lang_score <= (row.lang_pred != "und") for row in actual)
    assert [(row.lang_pred, row.score) for row in actual[-2:]] == [("cc", "extra")] * 2


def test_filter_keeps_requested_languages_and_all_columns(spark, model):
    docs = documents(
        spark,
        [
            *(generate_text(77, 8, syllables) for syllables in SYLLABLES.values()),
            None,
            "42",
        ],
    )
    assert filter_by_language(docs, model).collect() == docs.collect()[:3]
    assert values(filter_by_language(docs, model, languages=["bb"]), "doc_id") == [1]


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = LanguageModel.fit(documents(spark, []))
    predictions = with_language(documents(spark, ["word"]), empty_model)
    assert rows(predictions.select("lang_pred", "lang_score")) == [("und", 0)]
    assert values(
        filter_by_language(documents(spark, ["word", "42", None]), empty_model),
        "doc_id",
    ) == [0]
    assert with_language(documents(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    actual = (
        language_predictions(spark, data_dir)
        .toPandas()
        .merge(source(data_dir, "documents"))
    )
    assert list(actual.held_out) == [
        zlib.crc32(b"%d" % i) % 5 == 0 for i in actual.doc_id
    ]
    assert (actual.lang_pred == actual.lang)[actual.held_out].mean() > 0.97
