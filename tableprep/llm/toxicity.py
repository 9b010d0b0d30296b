"""Score text toxicity with a weighted lexicon that is robust to obfuscated spellings.

Texts and terms are normalized the same way, mapping homoglyphs and leetspeak to canonical letters.
A single Aho-Corasick pass then matches all terms and exception phrases. The weights of matches
outside exception phrases are summed per hundred words, and the score is ``1 - exp(-sum)``.
"""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.llm.tasks import (
    make_broadcast_udf,
    map_batches,
    map_partitions,
    text_slices,
)
from tableprep.llm.text import doc_id, text_or_empty
from tableprep.session import materialize

TOXICITY_THRESHOLD = 0.7
# Term rates are normalized per this many words. Shorter texts are treated as having this length.
UNIT_WORDS = 100

# Allowlist of benign phrases that contain a potentially insulting word.
ALLOWED_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "no stupid questions",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
)

# Map Cyrillic and Greek homoglyphs to Latin letters. "l" also maps to "i", because "1" can
# substitute for either letter.
_HOMOGLYPHS = (
    str.maketrans("авекмнорстухѕіјԁԛԝһ", "abekmhopctyxsijdqwh")
    | str.maketrans("αβεικνορτυχωΗΜΝΥΖ", "abeikvoptuxwhmnyz")
    | str.maketrans("ıɡl", "igi")
)
# Leetspeak substitutions for digits and symbols inside a word.
_LEET_DIGITS = str.maketrans("01345789", "oieastbg")
_LEET_SYMBOLS = str.maketrans("@$!", "asi")
_LEET_PATTERN = re.compile(r"[0-9@$!]+")

_FIT_ITERATIONS = 300
_FIT_STEP_SIZE = 0.15
_MIN_WEIGHT = 0.01


class _NormalizationTable(dict):
    """A ``str.translate`` table that lazily computes and caches each character's mapping."""

    def __missing__(self, code: int) -> str:
        category = unicodedata.category(chr(code))
        if category[0] in "LMN":
            self[code] = (
                chr(code).translate(_HOMOGLYPHS).casefold().translate(_HOMOGLYPHS)
            )
        else:
            self[code] = "" if category == "Cf" else " "
        return self[code]


_NORMALIZATION_TABLE = _NormalizationTable()


def _decode_leetspeak(run: re.Match) -> str:
    """Decode digits adjacent to a letter, and symbols unless they act as punctuation."""
    text = run.string
    start = run.start()
    end = run.end()
    follows_letter = text[start - 1 : start].isalpha()
    precedes_letter = text[end : end + 1].isalpha()
    if precedes_letter:
        prefix = "" if follows_letter else " "
        return prefix + (run[0] if follows_letter else run[0].lstrip("@!")).translate(
            _LEET_DIGITS | _LEET_SYMBOLS
        )
    return run[0].translate(_LEET_DIGITS) if follows_letter else run[0]


def normalize_words(text: str) -> list[str]:
    """Tokenize text into normalized words.

    Folds case, homoglyphs and leetspeak, and strips invisible characters and punctuation.
    """
    decoded = _LEET_PATTERN.sub(_decode_leetspeak, unicodedata.normalize("NFKC", text))
    return decoded.translate(_NORMALIZATION_TABLE).split()


class _PhraseMatcher:
    """Aho-Corasick matcher for whole words and phrases."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        for term_id, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if normalized := " ".join(normalize_words(phrase)):
                self._automaton.add_word(f" {normalized} ", (term_id, len(normalized)))
        self._automaton.make_automaton()

    def rates(self, text: str) -> dict[int, float]:
        """Return matches per ``UNIT_WORDS`` by term index, ignoring those in exception phrases."""
        words = normalize_words(text)
        matches, allowed_offsets = [], set()
        if len(self._automaton):
            for end, (term_id, length) in self._automaton.iter(f" {' '.join(words)} "):
                if term_id is None:
                    allowed_offsets.update(range(end - length, end))
                else:
                    matches.append((term_id, range(end - length, end)))
        counts = Counter(
            term_id for term_id, span in matches if not allowed_offsets.issuperset(span)
        )
        return {
            term_id: n * UNIT_WORDS / max(len(words), UNIT_WORDS)
            for term_id, n in counts.items()
        }


@dataclass(frozen=True)
class Lexicon:
    """Single- or multi-word toxic terms with positive weights, and an allowlist of phrases."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWED_PHRASES

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        exceptions: Sequence[str] = ALLOWED_PHRASES,
        rows_per_class: int = 20_000,
        max_terms: int = 5_000,
        penalty: float = 0.02,
    ) -> "Lexicon":
        """Learn terms and weights from ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1).

        Up to ``rows_per_class`` documents per class are sampled by a hash of their id. The
        ``max_terms`` words most associated with the toxic class are weighted by maximum likelihood
        with L2 regularization of strength ``penalty``, so words that merely co-occur with insults
        get low weights. Null labels are ignored, an id with conflicting labels is treated as toxic,
        and texts are deduplicated. The lexicon is empty if there are no toxic examples.
        """
        sample = materialize(_labelled_sample(docs, labels, rows_per_class))
        class_counts = Counter(dict(sample.groupBy("toxic").count().collect()))
        toxic_prior = (class_counts[True] + 1) / (class_counts.total() + 2)
        terms = _select_toxic_terms(sample, toxic_prior, max_terms)

        compute_rates = partial(_term_rates, terms=terms, exceptions=exceptions)
        rates = (
            map_partitions(sample, compute_rates, _TERM_RATE_SCHEMA)
            .toArrow()
            .sort_by("doc_id")
        )
        weights = _fit_weights(rates, len(terms), class_counts, penalty)
        return cls(
            {t: float(w) for t, w in zip(terms, weights) if w >= _MIN_WEIGHT},
            exceptions,
        )

    def score_texts(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """Yield toxicity scores for batches of non-null texts."""
        matcher = _PhraseMatcher(self.weights, self.exceptions)
        weights = list(self.weights.values())

        def score(text: str) -> float:
            return 1 - math.exp(
                -sum(weights[t] * rate for t, rate in matcher.rates(text).items())
            )

        for texts in text_slices(batches):
            yield pa.array(map(score, texts.to_pylist()), pa.float64())


def _labelled_sample(
    docs: DataFrame, labels: DataFrame, rows_per_class: int
) -> DataFrame:
    valid_labels = labels.select(doc_id(), F.col("toxic").cast("boolean")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    toxic, non_toxic = (
        valid_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(rows_per_class)
        for label in (True, False)
    )
    texts = docs.select(doc_id(), "text").join(
        F.broadcast(toxic.union(non_toxic)), "doc_id"
    )
    deduped_by_id = texts.groupBy("doc_id", "toxic").agg(
        F.max(text_or_empty()).alias("text")
    )
    return deduped_by_id.groupBy("text").agg(
        F.expr("min(doc_id) doc_id"), F.expr("max(toxic) toxic")
    )


_WORD_COUNT_SCHEMA = pa.schema(
    {"word": pa.string(), "toxic": pa.int64(), "documents": pa.int64()}
)
_TERM_RATE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "toxic": pa.bool_(),
        "terms": pa.list_(pa.int32()),
        "rates": pa.list_(pa.float32()),
    }
)


def _count_document_frequencies(batch: pa.RecordBatch) -> dict:
    doc_counts, toxic_counts = Counter(), Counter()
    for row in batch.to_pylist():
        words = set(normalize_words(row["text"]))
        doc_counts.update(words)
        toxic_counts.update(words if row["toxic"] else ())
    return {
        "word": list(doc_counts),
        "toxic": [toxic_counts.get(word, 0) for word in doc_counts],
        "documents": list(doc_counts.values()),
    }


def _select_toxic_terms(
    sample: DataFrame, toxic_prior: float, max_terms: int
) -> list[str]:
    """Return words found mostly in toxic documents, ranked by z-score against the class prior."""
    score_sql = f"(toxic - documents * {toxic_prior}D) / sqrt(documents)"
    ranked = (
        map_batches(sample, _count_document_frequencies, _WORD_COUNT_SCHEMA)
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents"))
        .filter(f"toxic >= 2 AND 2 * toxic > documents AND {score_sql} > 0")
        .orderBy(F.expr(score_sql).desc(), "word")
    )
    return [row.word for row in ranked.limit(max_terms).collect()]


def _term_rates(
    batches: Iterable[pa.RecordBatch], terms: Sequence[str], exceptions: Sequence[str]
) -> Iterator[dict]:
    matcher = _PhraseMatcher(terms, exceptions)
    for batch in batches:
        doc_rates = [matcher.rates(text.as_py()) for text in batch["text"]]
        yield {
            "doc_id": batch["doc_id"],
            "toxic": batch["toxic"],
            "terms": [list(rates) for rates in doc_rates],
            "rates": [list(rates.values()) for rates in doc_rates],
        }


def _fit_weights(
    sample: pa.Table, n_terms: int, class_counts: Counter, penalty: float
) -> np.ndarray:
    """Maximize the concave log-likelihood with multiplicative updates, keeping weights positive.

    Each weight is scaled by the ratio of its gain on toxic documents to its cost on non-toxic ones.
    A bias term shared by all documents absorbs the toxicity that no lexicon term explains.
    """
    is_toxic = sample["toxic"].to_numpy()
    doc_indices = pc.list_parent_indices(sample["terms"]).to_numpy()
    term_ids, rates = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("terms", "rates")
    )
    toxic_mask = is_toxic[doc_indices]
    costs = np.append(
        np.bincount(term_ids[~toxic_mask], rates[~toxic_mask], n_terms),
        class_counts[False],
    )
    doc_indices = np.append(doc_indices[toxic_mask], np.flatnonzero(is_toxic))
    term_ids = np.append(term_ids[toxic_mask], np.full(class_counts[True], n_terms))
    rates = np.append(rates[toxic_mask], np.ones(class_counts[True]))

    weights = np.full(n_terms + 1, _MIN_WEIGHT)
    for _ in range(_FIT_ITERATIONS):
        raw_scores = np.bincount(doc_indices, weights[term_ids] * rates)[doc_indices]
        gains = np.bincount(
            term_ids, rates * np.exp(-raw_scores) / -np.expm1(-raw_scores), n_terms + 1
        )
        weights *= (
            np.clip(gains / (costs + 2 * penalty * weights), 0.01, 100)
            ** _FIT_STEP_SIZE
        )
    return weights[:-1]


def _score_toxicity(docs: DataFrame, lexicon: Lexicon) -> Column:
    score_udf = make_broadcast_udf(
        docs.sparkSession, lexicon, Lexicon.score_texts, pa.float64()
    )
    return score_udf(text_or_empty())


def with_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, computed from each document's full text alone.

    Null and empty texts score 0, as do all texts if the lexicon is empty. Duplicate rows get
    the same score, and no shuffle is required.
    """
    return docs.withColumn("toxicity", _score_toxicity(docs, lexicon))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Drop documents scoring at or above ``threshold``. Null and empty texts are kept."""
    return docs.filter(_score_toxicity(docs, lexicon) < threshold)
