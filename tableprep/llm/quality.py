"""Document quality filters with adaptive thresholds per language and source.

Typical values vary by group: German words are longer than English ones, and forums contain more
symbols than newspapers. Each signal's quartiles are therefore estimated per language and source
using mergeable Greenwald-Khanna sketches, and a document fails if any signal is an outlier by
interquartile range (IQR). Only built-in Spark functions are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.expressions import make_unique_name
from tableprep.llm.text import WORD_PATTERN
from tableprep.operators.joins import lookup_join, measure_bytes
from tableprep.session import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOL = r"[#*$%&|<>]"
SKETCH_ACCURACY = 2000
GROUP_COLUMNS = ("lang", "source")


class Signal(NamedTuple):
    """A quality metric checked for high outliers, and also for low outliers if ``two_sided``.

    ``least_spread`` is a floor on the IQR. Without it, a single symbol would reject a document
    from a source that usually has none.
    """

    name: str
    sql: str
    least_spread: float
    two_sided: bool = False


SIGNALS = (
    Signal("word_length", "try_divide(word_chars, n_words)", 0.75, two_sided=True),
    Signal("symbols", "try_divide(n_symbols, n_words)", 0.05),
    Signal("capitals", "try_divide(n_capitals, word_chars)", 0.06),
    Signal("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.1),
)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the document."""

    def build_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *[words[start + offset] for offset in range(REPEAT_WINDOW)]
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            previous = F.get(sorted_ngrams, index - 1)
            following = F.get(sorted_ngrams, index + 1)
            return (entry["window"] == previous["window"]) | (
                entry["window"] == following["window"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def get_span_length(start: Column, index: Column) -> Column:
            return F.least(F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, get_span_length), F.lit(0), lambda acc, n: acc + n
        )

    def count_repeats(ngrams: Column) -> Column:
        entries = F.transform(
            ngrams, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
        )
        starts = _bind_once(F.sort_array(entries), find_duplicate_starts)
        has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_duplicates, _bind_once(starts, count_covered_words)
        ).otherwise(0)

    all_ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), build_ngram
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, _bind_once(all_ngrams, count_repeats)
    ).otherwise(0)


def with_quality_counts(docs: DataFrame) -> DataFrame:
    """Add the counts used by the signals, and ``base_failed`` for short or repetitive documents.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``, ``n_lines`` (lines
    containing a word), ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words``
    (words in 5-grams that occur more than once). Null text is treated as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    counters = {
        "n_words": lambda words, lines: F.size(words),
        "word_chars": lambda words, lines: F.length(F.array_join(words, "")),
        "n_symbols": lambda words, lines: F.regexp_count(text, F.lit(SYMBOL)),
        "n_capitals": lambda words, lines: F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": lambda words, lines: F.size(lines),
        "n_dup_lines": lambda words, lines: F.size(lines)
        - F.size(F.array_distinct(lines)),
        "n_repeat_words": lambda words, lines: _count_repeated_words(words),
    }

    def build_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        return F.struct(
            *[f(words, lines).cast("bigint").alias(n) for n, f in counters.items()]
        )

    split_text = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    # Emit the counts from a generator (inline) so that downstream filters do not recompute them.
    counted = docs.drop(*counters).select(
        "*", F.inline(F.transform(F.array(split_text), build_counts))
    )
    failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return counted.withColumn("base_failed", F.expr(failed_sql))


def _group_key(depth: int) -> Column:
    """Encode the first ``depth`` group columns as a null-safe JSON key."""
    values = [F.col(name).cast("string") for name in GROUP_COLUMNS[:depth]]
    return F.to_json(F.array(*values).cast("array<string>"))


@dataclass(frozen=True)
class Thresholds:
    """The allowed range of each signal per language and source, per language, and globally.

    ``table`` has the columns ``group``, ``documents`` and ``limits``, which holds one
    ``(low, high)`` struct per entry in ``signals``.
    """

    signals: Sequence[Signal]
    table: DataFrame

    @classmethod
    def fit(
        cls,
        counted: DataFrame,
        signals: Sequence[Signal] = SIGNALS,
        spreads: float = 3.0,
        min_documents: int = 30,
    ) -> "Thresholds":
        """Fit limits ``spreads`` IQRs beyond the quartiles of the ``with_quality_counts`` output.

        Uses every document that passes the base rules. Each task sketches its own rows and only
        the sketches are shuffled, so a dominant source does not cause skew. Groups with fewer
        than ``min_documents`` documents get no group-specific limits.
        """

        def build_limits(signal: Signal) -> Column:
            quartiles = F.percentile_approx(
                F.expr(signal.sql), [0.25, 0.75], SKETCH_ACCURACY
            )
            margin = spreads * F.greatest(
                quartiles[1] - quartiles[0], F.lit(signal.least_spread)
            )
            low = quartiles[0] - margin if signal.two_sided else F.lit(float("-inf"))
            return F.struct(low.alias("low"), (quartiles[1] + margin).alias("high"))

        group_keys = F.array(*map(_group_key, range(len(GROUP_COLUMNS) + 1)))
        table = (
            counted.filter("NOT base_failed")
            .withColumn("group", F.explode(group_keys))
            .groupBy("group")
            .agg(
                F.count("*").alias("documents"),
                F.array(*map(build_limits, signals)).alias("limits"),
            )
            .filter(
                (F.col("documents") >= min_documents)
                | (F.col("group") == _group_key(0))
            )
        )
        return cls(signals, materialize(table))

    def judge(self, counted: DataFrame) -> DataFrame:
        """Add ``failed_signals`` and ``kept``, which is true if all base rules and signals pass.

        Each document is checked against the limits for its language and source, falling back to
        its language and then to the global limits. Limits are inclusive.
        """
        columns = counted.drop("failed_signals", "kept").columns
        key_col, group_limits_col, limits_col = (
            make_unique_name(name, columns) for name in ("group", "own", "limits")
        )
        lookup = self.table.select(
            F.col("group").alias(key_col), F.col("limits").alias(group_limits_col)
        )
        lookup_bytes = measure_bytes(lookup)
        limits_type = lookup.schema[group_limits_col].dataType

        global_row = (
            lookup.filter(F.col(key_col) == _group_key(0))
            .select(F.to_json(group_limits_col))
            .first()
        )
        fallback = F.from_json(
            F.lit(global_row[0] if global_row else "[]"), limits_type
        )
        result = counted.withColumn(limits_col, fallback)
        for depth in range(1, len(GROUP_COLUMNS) + 1):
            keys = counted.select(_group_key(depth).alias(key_col))
            result = result.withColumn(key_col, _group_key(depth))
            result = lookup_join(
                result, lookup, [key_col], lookup_bytes=lookup_bytes, keys_from=keys
            )
            result = result.withColumn(
                limits_col, F.coalesce(group_limits_col, limits_col)
            ).drop(key_col, group_limits_col)

        def check_signal(index: int, signal: Signal) -> Column:
            limits = F.get(limits_col, index)
            return F.when(
                ~F.expr(signal.sql).between(limits["low"], limits["high"]), signal.name
            )

        failures = F.array_compact(
            F.array(*[check_signal(*entry) for entry in enumerate(self.signals)])
        )
        return (
            result.withColumn("failed_signals", failures)
            .withColumn("kept", F.expr("NOT base_failed AND size(failed_signals) = 0"))
            .drop(limits_col)
        )


def assess_quality(docs: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, the counts and the quality flags for each row.

    The text is scanned once, and ``options`` are passed to ``Thresholds.fit``. Null and empty
    texts have zero counts and fail the base rules; long texts are not truncated. A null language
    or source forms its own group, and null IDs are passed through. Duplicate rows are each
    counted and get the same result.
    """
    counted = materialize(
        with_quality_counts(docs.select("doc_id", *GROUP_COLUMNS, "text")).drop("text")
    )
    return Thresholds.fit(counted, **options).judge(counted)


def drop_low_quality(
    docs: DataFrame, thresholds: Thresholds | None = None
) -> DataFrame:
    """Return the documents that pass the ``assess_quality`` checks, with their columns unchanged.

    If ``thresholds`` is omitted, they are fitted on ``docs`` in a separate pass. Filtering depends
    only on row content, so IDs may be null or duplicated. Null and empty texts are dropped.
    """
    counted = with_quality_counts(
        docs.select(F.struct("*").alias("document"), *GROUP_COLUMNS, "text")
    )
    return (
        (thresholds or Thresholds.fit(counted))
        .judge(counted)
        .filter("kept")
        .select("document.*")
    )
