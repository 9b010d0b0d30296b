"""Test toxicity lexicon matching, obfuscated spellings, exception phrases and fitting from labels."""

import math
import zlib

import pyarrow as pa
import pytest

from tableprep.llm.queries import toxicity_scores
from tableprep.llm.toxicity import Lexicon, drop_toxic, with_toxicity
from tableprep.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import source, values

# The insults and their deliberately obfuscated spellings in this file are synthetic test data.
LEXICON = Lexicon(
    {"idiot": 2.0, "loser": 1.5, "trash": 1.0, "shut up": 0.5, "sass": 0.25}
)
LABEL_SCHEMA = "doc_id bigint, toxic int"


def lexicon_weight(text: str) -> float:
    (scores,) = LEXICON.score_texts([pa.array([text])])
    return round(-math.log(1 - scores[0].as_py()), 6)


@pytest.mark.parametrize(
    "text",
    [
        "IDIOT!!",
        "1d10t",
        "id!ot",
        "іdіоt",
        "ιdιοt",
        "ｉｄｉｏｔ",
        "id​iot",
        "@idiot",
        "an idiot$$$",
    ],
)
def test_matches_obfuscated_spellings(text):
    assert lexicon_weight(text) == 2


def test_matches_only_whole_words_and_phrases():
    assert lexicon_weight("1oser, l0ser and tr@$h") == 4
    assert lexicon_weight("Shut\n  up") == 0.5
    assert lexicon_weight("closer idiotic trashy, shut upstairs") == 0
    assert (lexicon_weight("room 5455"), lexicon_weight("s455")) == (0, 0.25)


def test_exception_phrase_suppresses_only_matches_within_its_span():
    assert lexicon_weight("take out the trash, the TRASH-can is idiot proof") == 0
    assert lexicon_weight("trash trash can trash") == 2


def test_long_texts_are_scored_by_density_without_truncation():
    assert lexicon_weight(generate_text(1, 99) + " idiot") == 2
    assert lexicon_weight(generate_text(1, 99_999) + " idiot") == 0.002


def test_handles_edge_case_texts_duplicates_and_column_name_collisions(spark):
    docs = with_extra_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "idiot", "idiot"]), "toxicity", "score"
    )
    scores = values(with_toxicity(docs, LEXICON), "toxicity")
    assert scores == pytest.approx([0] * len(EDGE_CASE_TEXTS) + [1 - math.exp(-2)] * 2)
    assert drop_toxic(docs, LEXICON).collect() == docs.collect()[:-2]
    assert drop_toxic(documents(spark, []), LEXICON).collect() == []


def test_fit_learns_toxic_terms_but_not_cooccurring_words(spark):
    insults = ["blorg", "snarf"]
    toxic_texts = [
        f"{generate_text(i, 40)} {insults[i % 2]} {'bystander' * (i < 4)}"
        for i in range(40)
    ]
    texts = [*toxic_texts, *(generate_text(i, 40) for i in range(200)), None]
    labels = [(i, int(i < 40)) for i in range(len(texts))] + [
        (0, 1),
        (50, None),
        (None, 1),
    ]
    docs = with_extra_columns(documents(spark, texts), "toxic", "word")
    lexicon = Lexicon.fit(
        docs.union(docs), create_small_df(spark, labels, LABEL_SCHEMA)
    )
    assert {term for term, weight in lexicon.weights.items() if weight > 1} == {
        "biorg",
        "snarf",
    }
    new_docs = documents(spark, ["you BL0RG", "a bystander", generate_text(999, 50)])
    assert values(drop_toxic(new_docs, lexicon), "doc_id") == [1, 2]


def test_fit_without_labels_yields_zero_toxicity(spark):
    docs = documents(spark, ["idiot"])
    lexicon = Lexicon.fit(docs, create_small_df(spark, [], LABEL_SCHEMA), exceptions=[])
    assert values(with_toxicity(docs, lexicon), "toxicity") == [0]


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    actual = (
        toxicity_scores(spark, corpus_dir)
        .toPandas()
        .merge(source(corpus_dir, "labels"))
    )
    assert list(actual.held_out) == [
        zlib.crc32(b"%d" % i) % 3 == 1 for i in actual.doc_id
    ]
    flagged_rate = actual[actual.held_out].groupby("toxic").predicted.mean()
    assert flagged_rate[1] > 0.9 and flagged_rate[0] < 0.01
    # Some low-quality documents are labelled toxic even though they no longer contain an insult.
    assert (
        actual.query("held_out and toxic == 1 and quality == 1").predicted.mean() > 0.97
    )
