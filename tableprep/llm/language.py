"""Identify languages using kernel ridge regression with a string kernel.

The kernel is the blended-spectrum presence kernel: the number of distinct byte n-grams (one to
four bytes long) that two texts share, divided by the geometric mean of their distinct n-gram
counts. Under the Nystrom approximation, each language's one-vs-rest function is a weighted sum of
kernels with a few landmark texts. Executors accumulate the normal equations, and the driver only
solves them.
"""

import math
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprep.llm.arrays import (
    SparseSets,
    search_sorted,
    intersection_sizes,
    segment_ids,
    indicator_matrix,
    run_start_mask,
)
from tableprep.llm.tasks import (
    make_broadcast_udf,
    map_partitions,
    row_slices,
    text_slices,
)
from tableprep.llm.text import SPACE, text_or_empty, utf8_bytes
from tableprep.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 500
# Texts up to this many bytes are preferred as landmarks, which keeps the model small.
LANDMARK_BYTES = 16 << 10

_LONGEST_GRAM = 4
_FIT_SLICE_BYTES = 1 << 20
_SCORE_SLICE_BYTES = 512 << 10
_SCORE_SLICE_ROWS = 128
_LETTER = r"\pL"
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "lang_score": pa.float64()})
_CELL_SCHEMA = pa.schema({"cell": pa.int64(), "value": pa.float64()})


def spectrum(texts: pa.Array) -> SparseSets:
    """Return the distinct byte n-grams of each non-null text, lowercased and padded with spaces."""
    padding = " " * (_LONGEST_GRAM - 1)
    lowered = pc.utf8_lower(texts).cast(pa.string())
    data, offsets = utf8_bytes(pc.binary_join_element_wise(" ", lowered, padding, ""))
    data = np.append(np.maximum(data, SPACE), np.full(len(padding), SPACE, np.uint8))
    windows = np.ndarray(offsets[-1], f">u{_LONGEST_GRAM}", data, strides=1)

    keys = segment_ids(np.diff(offsets)) << 8 * _LONGEST_GRAM | windows
    keys = np.sort(
        np.delete(keys, (offsets[1:, None] - np.arange(1, _LONGEST_GRAM)).ravel())
    )
    text_ids, ngrams = [], []
    # Shorter n-grams are prefixes of the longer ones, so they are already sorted.
    for bits in range(8 * _LONGEST_GRAM, 0, -8):
        keys = keys[run_start_mask(keys)]
        text_ids.append(keys >> bits)
        ngrams.append(keys & ((1 << bits) - 1) | 1 << bits)
        keys = keys >> 8
    return SparseSets(len(texts), np.concatenate(text_ids), np.concatenate(ngrams))


def spectrum_kernel(left: SparseSets, right: SparseSets) -> np.ndarray:
    """Compute the kernel matrix between the left and right spectra."""
    return intersection_sizes(left, right) / np.sqrt(
        np.outer(left.sizes(), right.sizes())
    )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: the landmarks' sorted n-grams and their per-language weights.

    The weights are the product of the landmarks' presence matrix and their coefficients, so one
    matrix multiplication per batch of texts is equivalent to evaluating every landmark kernel.
    """

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        rows_per_language: int = 1000,
        num_landmarks: int = 256,
        ridge: float = 0.01,
    ) -> "LanguageModel":
        """Train a model to predict ``lang``, sampling up to ``rows_per_language`` full texts each.

        Landmarks are split evenly across at most ``MAX_LANGUAGES`` languages. Rows with a null
        language or no letters are ignored, and duplicates count once. If there is no training
        data, the model labels every text as undetermined.
        """
        sample = materialize(_sample_per_language(docs, rows_per_language))
        languages = sorted(
            row.lang for row in sample.select("lang").distinct().collect()
        )
        if not languages:
            return cls([UNDETERMINED], np.zeros(0, np.int64), np.zeros((0, 1)))

        landmark_order = [F.octet_length("text") > LANDMARK_BYTES, F.xxhash64("text")]
        landmarks = _limit_per_language(
            sample, landmark_order, math.ceil(num_landmarks / len(languages))
        )
        basis = spectrum(pa.array(sorted(row.text for row in landmarks.collect())))

        shared = docs.sparkSession.sparkContext.broadcast((basis, languages))
        partial_sums = map_partitions(
            sample, partial(_normal_equations, shared=shared), _CELL_SCHEMA
        )
        sums = (
            partial_sums.groupBy("cell")
            .agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by("cell")
        )
        gram_matrix, moments = np.hsplit(
            sums["value"].to_numpy().reshape(basis.count, -1), [basis.count]
        )
        coefficients = np.linalg.lstsq(
            gram_matrix + ridge * spectrum_kernel(basis, basis), moments, 1e-12
        )[0]

        ngrams, ngram_ids = np.unique(basis.values, return_inverse=True)
        scaled = coefficients.T / np.sqrt(basis.sizes())
        weights = np.stack(
            [np.bincount(ngram_ids, coefs[basis.owners]) for coefs in scaled], axis=1
        )
        return cls(languages, ngrams, weights)

    def responses(self, texts: pa.Array) -> np.ndarray:
        """Return the regression output per text and language: near 1 for a match, else near 0."""
        spectra = spectrum(texts)
        found, ngram_ids = search_sorted(self.grams, spectra.values)
        used = np.bincount(ngram_ids, minlength=len(self.grams)) > 0
        columns = (np.cumsum(used) - 1)[ngram_ids]
        presence = indicator_matrix(
            (len(texts), used.sum()), spectra.owners[found], columns
        )
        return presence @ self.weights[used] / np.sqrt(spectra.sizes())[:, None]

    def predict(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """Yield the predicted language and score for batches of non-null texts."""
        labels = pa.array([*self.languages, UNDETERMINED])
        for texts in text_slices(
            batches, _SCORE_SLICE_BYTES, _SCORE_SLICE_BYTES // _SCORE_SLICE_ROWS
        ):
            responses = self.responses(texts)
            clipped = np.maximum(responses, 0)
            confidence = clipped.max(axis=1) / np.maximum(
                clipped.sum(axis=1), np.finfo(float).tiny
            )
            has_letter = np.asarray(pc.match_substring_regex(texts, _LETTER))
            label_ids = np.where(
                has_letter, responses.argmax(axis=1), len(self.languages)
            )
            fields = [labels.take(label_ids), pa.array(confidence * has_letter)]
            yield pa.StructArray.from_arrays(fields, fields=list(_PREDICTION_TYPE))


def _limit_per_language(texts: DataFrame, order: list[Column], limit: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return texts.withColumn("rank", rank).filter(F.col("rank") <= limit).drop("rank")


def _sample_per_language(docs: DataFrame, rows_per_language: int) -> DataFrame:
    """Hash-sample each language to about twice the target size, then apply the exact limit."""
    labelled = docs.select("doc_id", F.col("lang").cast("string"), "text").dropna(
        subset="lang"
    )
    lang_counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    count_by_lang = F.create_map(
        *[F.lit(value) for row in lang_counts for value in row]
    )
    lang_count = F.try_element_at(count_by_lang.cast("map<string, bigint>"), "lang")
    sampled = labelled.filter(
        F.pmod(F.xxhash64("doc_id", "text"), lang_count) < 2 * rows_per_language
    )
    texts = sampled.select("lang", text_or_empty().alias("text"))
    deduplicated = texts.filter(F.col("text").rlike(_LETTER)).distinct()
    return _limit_per_language(deduplicated, [F.xxhash64("text")], rows_per_language)


def _normal_equations(
    batches: Iterable[pa.RecordBatch], shared: Broadcast
) -> Iterator[dict]:
    """Yield a partition's partial sum of [K'K | K'Y], for landmark kernels K and one-hot labels Y."""
    basis, languages = shared.value
    sums = np.zeros((basis.count, basis.count + len(languages)))
    for batch in batches:
        for rows in row_slices(batch, _FIT_SLICE_BYTES):
            kernels = spectrum_kernel(spectrum(rows["text"]), basis)
            targets = np.eye(len(languages))[
                pc.index_in(rows["lang"], pa.array(languages))
            ]
            sums += kernels.T @ np.hstack([kernels, targets])
    yield {"cell": np.arange(sums.size), "value": sums.ravel()}


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    predict_udf = make_broadcast_udf(
        docs.sparkSession, model, LanguageModel.predict, _PREDICTION_TYPE
    )
    return predict_udf(text_or_empty())


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language, ``lang_pred``, and its confidence from 0 to 1, ``lang_score``.

    The score is the top response divided by the sum of all positive responses. Both columns depend
    only on the row's full text. A text that is null or has no letters gets ``und`` with score 0,
    and ties are broken by language name in ascending order. No shuffle is required.
    """
    prediction = _predict_language(docs, model)
    return docs.withColumns(
        {field.name: prediction[field.name] for field in _PREDICTION_TYPE}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.35,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents predicted as one of ``languages`` (default: any) with at least ``min_score``.

    A model with no training data cannot classify texts, so it keeps all that contain a letter.
    """
    if model.languages == [UNDETERMINED]:
        return docs.filter(text_or_empty().rlike(_LETTER))
    prediction = _predict_language(docs, model)
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    is_confident = prediction["lang_score"] >= min_score
    return docs.filter(is_confident & prediction["lang_pred"].isin(sorted(allowed)))
