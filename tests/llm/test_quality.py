"""Test quality counts against a pure-Python reference, and filtering by per-group thresholds."""

from collections import Counter

from tableprep.llm.quality import (
    Thresholds,
    assess_quality,
    drop_low_quality,
    with_quality_counts,
)
from tableprep.llm.queries import quality_verdicts
from tableprep.session import create_small_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_extra_columns,
    words,
)
from tests.support import assert_rows_equal, get_physical_plan, source, values

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def plain_counts(text: str | None) -> list:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    return [
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    ]


def test_counts_match_reference_on_edge_case_and_long_texts(spark):
    boundary_text = "a b c d e " * 2 + generate_text(1, 40)
    repetitive_texts = [
        "a " * 5,
        "a " * 6,
        "a b c d e x a b c d e",
        "a b c d e A b c d e",
        boundary_text,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "<b>#1</b> & $5",
        generate_text(2, 30_000) + " " + generate_text(2, 50),
    ]
    actual = collect_by_id(with_quality_counts(documents(spark, texts)))
    assert [[actual[i][name] for name in COUNT_COLUMNS] for i in actual] == [
        *map(plain_counts, texts)
    ]
    assert not actual[texts.index(boundary_text)].base_failed


def test_same_text_passes_in_one_source_and_fails_in_another(spark):
    def make_tabular_text(seed: int) -> str:
        return generate_text(seed, 60).replace(" ", "| ")

    input_rows = [(i, generate_text(i, 60), "en", "news") for i in range(200)]
    input_rows += [(200 + i, make_tabular_text(i), "en", None) for i in range(40)]
    input_rows += [
        (300, make_tabular_text(0), "en", "news"),
        (301, make_tabular_text(0), "en", "rare"),
    ]
    input_rows += [(302, make_tabular_text(0), None, "")]
    input_rows += [
        (303, generate_text(0, 60), "xx", "rare"),
        (None, generate_text(0, 60), None, None),
        input_rows[0],
    ]
    quality_df = assess_quality(create_small_df(spark, input_rows, DOCUMENT_SCHEMA))
    assert quality_df.count() == len(input_rows)
    failed_signals = {
        row.doc_id: row.failed_signals for row in quality_df.where("NOT kept").collect()
    }
    assert failed_signals == dict.fromkeys([300, 301, 302], ["symbols"])


def test_preserves_extra_columns_when_thresholds_use_shuffle_join(spark, as_if_large):
    docs = documents(spark, [generate_text(0, 20)] * 40 + [None])
    counts_df = with_quality_counts(
        with_extra_columns(docs, "group", "limits", "own", "words", "n_words", "kept")
    )
    actual = collect_by_id(Thresholds.fit(counts_df).judge(counts_df))
    assert [i for i, row in actual.items() if not row.kept] == [40]
    extra_values = {
        (row.group, row.limits, row.own, row.words) for row in actual.values()
    }
    assert extra_values == {("extra",) * 4}


def test_filter_returns_passing_rows_unchanged(spark):
    passing_rows = [
        (i % 3 or None, generate_text(i, 60), "en", None) for i in [*range(40), 1]
    ]
    failing_rows = [
        (1, text, "en", None)
        for text in (None, "", generate_text(0, 60).replace(" ", "| "))
    ]
    docs = with_extra_columns(
        create_small_df(spark, passing_rows + failing_rows, DOCUMENT_SCHEMA),
        "kept",
        "n_words",
        "document",
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df, [row + ("extra",) * 3 for row in passing_rows])


def test_handles_input_without_usable_text(spark):
    assert drop_low_quality(documents(spark, [])).collect() == []
    assert assess_quality(documents(spark, [])).collect() == []
    assert values(assess_quality(documents(spark, [None, ""])), "kept") == [False] * 2


def test_filters_low_quality_documents_from_sample_corpus(spark, data_dir):
    quality_df = quality_verdicts(spark, data_dir)
    assert not any(
        operator in get_physical_plan(quality_df)
        for operator in ("Python", "Arrow", "NestedLoop")
    )
    actual = quality_df.toPandas().merge(source(data_dir, "documents"))
    assert actual[COUNT_COLUMNS].values.tolist() == [*map(plain_counts, actual.text)]
    labelled = actual[~actual.base_failed].merge(source(data_dir, "labels"))
    retention_rate = labelled.groupby("quality").kept.mean()
    assert retention_rate[1] > 0.97 and retention_rate[0] < 0.2
