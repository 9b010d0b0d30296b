"""Sample a corpus to meet target token shares by source, language and topic simultaneously.

Documents are aggregated into cells (strata), one per combination of values. Iterative proportional
fitting (raking) then scales the cell weights to each dimension's targets in turn until they
converge. Each weight, capped at 1, is the sampling probability for that cell's documents, so
sampling is without replacement. Only built-in Spark functions are used, and the cells stay in Spark.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.expressions import column, make_unique_name
from tableprep.llm.text import WORD_PATTERN
from tableprep.operators.joins import lookup_join, measure_bytes
from tableprep.session import materialize

log = logging.getLogger("tableprep")

# A dimension's target shares by value, or a smoothing exponent applied to the observed shares:
# 1 leaves them unchanged, and 0 makes them uniform.
type Target = Mapping[str | None, float] | float

TARGETS: Mapping[str, Target] = {"source": 0.5, "lang": 0.7, "topic": 0.9}

# Lowercase keywords for broad topics. A text is assigned the first topic with a matching keyword.
TOPIC_KEYWORDS: Mapping[str, Sequence[str]] = {
    "legal": ("license", "licence", "copyright", "all rights reserved"),
    "code": (" = ", "```", "();", "#include"),
    "tabular": (" | ", "\t"),
    "contact": ("@", "http://", "https://"),
}
GENERAL_TOPIC = "general"

_RANDOM_BITS = 53


def keyword_topic(markers: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS) -> Column:
    """Infer a coarse topic from ``text`` for unlabelled corpora. Null texts get ``GENERAL_TOPIC``."""

    def first_match(text: Column) -> Column:
        matches = [
            F.when(reduce(or_, map(text.contains, keywords)), topic)
            for topic, keywords in markers.items()
        ]
        return F.coalesce(*matches, F.lit(GENERAL_TOPIC))

    return F.transform(F.array(F.lower(F.col("text").cast("string"))), first_match)[0]


def word_count() -> Column:
    """Count the words in ``text`` as a proxy for its token count. Null texts count as 0."""
    return F.coalesce(
        F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN)), F.lit(0)
    )


def _null_safe_key(*values: Column) -> Column:
    """Serialise the values to a JSON array string for use as a null-safe join key."""
    return F.to_json(F.array(*[value.cast("string") for value in values]))


def _marginal_targets(cells: DataFrame, axis: int, target: Target) -> DataFrame:
    """Return the unnormalised ``target`` for each value of a dimension."""
    totals = cells.groupBy(f"value{axis}").agg(F.sum("tokens").alias("held"))
    if isinstance(target, Mapping):
        entries = [
            x
            for key, share in target.items()
            for x in (_null_safe_key(F.lit(key)), F.lit(share))
        ]
        raw_target = F.try_element_at(F.create_map(*entries), f"value{axis}")
    else:
        raw_target = F.pow("held", F.lit(target))
    raw_target = F.coalesce(
        F.when(F.col("held") > 0, raw_target).cast("double"), F.lit(0.0)
    )
    return totals.select(f"value{axis}", raw_target.alias("target"))


def _rake_weights(cells: DataFrame, n_axes: int, cell_bytes: int) -> DataFrame:
    """Run one raking iteration, scaling the weights to each dimension's targets in turn.

    No marginal is larger than the cell table, so ``cell_bytes`` bounds the size of each lookup.
    """
    cells = cells.withColumn("before", F.col("weight"))
    for axis in range(n_axes):
        expected_tokens = cells.groupBy(f"value{axis}").agg(
            F.expr("sum(tokens * least(weight, 1)) AS drawn")
        )
        cells = lookup_join(
            cells, expected_tokens, [f"value{axis}"], lookup_bytes=cell_bytes
        )
        scaled_weight = F.expr(f"weight * nvl(try_divide(target{axis}, drawn), 1)")
        cells = cells.withColumn("weight", scaled_weight).drop("drawn")
    return cells


@dataclass(frozen=True)
class Mixture:
    """Fitted ``tokens`` and sampling ``probability`` per ``cell``, keyed by a JSON array of values."""

    cells: DataFrame

    @classmethod
    def fit(
        cls,
        stratified: DataFrame,
        targets: Mapping[str, Target] = TARGETS,
        token_share: float = 0.5,
        tolerance: float = 1e-4,
        max_sweeps: int = 40,
    ) -> "Mixture":
        """Fit probabilities that sample ``token_share`` of total ``n_tokens`` to meet ``targets``.

        Explicit shares are normalised over the values present, and unlisted values get a share of
        0. A value with fewer tokens than its target is sampled in full. Raking stops when an
        iteration changes the expected sample by at most ``tolerance`` of the token budget.
        """
        explicit_targets = [
            target for target in targets.values() if isinstance(target, Mapping)
        ]
        if not 0 < token_share <= 1 or any(
            min(shares.values(), default=-1) < 0 for shares in explicit_targets
        ):
            raise ValueError(
                "token_share must be in (0, 1], and target shares not negative"
            )

        values = [column(name) for name in targets]
        cells = stratified.groupBy(*values).agg(
            F.expr("nvl(sum(n_tokens), 0) AS n_tokens")
        )
        axis_keys = [
            _null_safe_key(value).alias(f"value{axis}")
            for axis, value in enumerate(values)
        ]
        cells = materialize(
            cells.select(
                _null_safe_key(*values).alias("cell"),
                *axis_keys,
                F.col("n_tokens").alias("tokens"),
            )
        )
        cell_bytes = measure_bytes(cells)

        marginals = [
            _marginal_targets(cells, *entry) for entry in enumerate(targets.values())
        ]
        amounts = [
            marginal.select(F.lit(axis), "target")
            for axis, marginal in enumerate(marginals)
        ]
        amounts = reduce(DataFrame.union, amounts, cells.select(F.lit(-1), "tokens"))
        axis_totals = dict(
            amounts.toDF("axis", "amount").groupBy("axis").sum("amount").collect()
        )
        token_budget = token_share * axis_totals.get(-1, 0)
        for axis, marginal in enumerate(marginals):
            scaled_target = (
                F.col("target") * (token_budget / (axis_totals.get(axis) or 1))
            ).alias(f"target{axis}")
            join_key = f"value{axis}"
            cells = lookup_join(
                cells,
                marginal.select(join_key, scaled_target),
                [join_key],
                lookup_bytes=cell_bytes,
            )

        cells = materialize(cells.withColumn("weight", F.lit(float(token_share))))
        for _ in range(max_sweeps):
            cells = materialize(_rake_weights(cells, len(targets), cell_bytes))
            delta_sql = "nvl(sum(tokens * abs(least(weight, 1) - least(before, 1))), 0)"
            if cells.selectExpr(delta_sql).first()[0] <= tolerance * token_budget:
                break
        else:
            log.warning(
                "The mixture's weights had not settled after %d sweeps", max_sweeps
            )
        return cls(
            cells.selectExpr("cell", "tokens", "least(weight, 1) AS probability")
        )

    def draw(self, df: DataFrame, values: Sequence[Column], seed: int = 0) -> DataFrame:
        """Add ``probability`` and a ``sampled`` flag that is deterministic given the id and seed.

        ``values`` identify each row's cell, in target order. Rows in unknown cells are never sampled.
        """
        joined, prob_col = self._with_probability(df, values)
        sampling_columns = {
            "probability": F.col(prob_col),
            "sampled": _uniform(seed) < F.col(prob_col),
        }
        return joined.withColumns(sampling_columns).drop(prob_col)

    def sample(
        self, df: DataFrame, values: Sequence[Column], seed: int = 0
    ) -> DataFrame:
        """Keep the rows that ``draw`` would mark as sampled, with their columns unchanged."""
        joined, prob_col = self._with_probability(df, values)
        return joined.filter(_uniform(seed) < F.col(prob_col)).drop(prob_col)

    def _with_probability(
        self, df: DataFrame, values: Sequence[Column]
    ) -> tuple[DataFrame, str]:
        cell_col, prob_col = (
            make_unique_name(name, df.columns) for name in ("cell", "chance")
        )
        lookup = self.cells.select("cell", "probability").toDF(cell_col, prob_col)
        joined = lookup_join(
            df.withColumn(cell_col, _null_safe_key(*values)), lookup, [cell_col]
        ).drop(cell_col)
        return joined.withColumn(prob_col, F.coalesce(prob_col, F.lit(0.0))), prob_col


def _uniform(seed: int) -> Column:
    bits = F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint"))
    return F.shiftrightunsigned(bits, 64 - _RANDOM_BITS) / float(1 << _RANDOM_BITS)


def _stratum_columns(
    targets: Mapping[str, Target], topic: Column | None
) -> list[Column]:
    topic = keyword_topic() if topic is None else topic
    return [topic if name == "topic" else column(name) for name in targets]


def _assign_strata(
    docs: DataFrame,
    targets: Mapping[str, Target],
    topic: Column | None,
    tokens: Column | None,
) -> DataFrame:
    tokens = (word_count() if tokens is None else tokens).cast("bigint")
    stratified = docs.select("doc_id", *_stratum_columns(targets, topic), tokens)
    return stratified.toDF("doc_id", *targets, "n_tokens")


def plan_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target] = TARGETS,
    topic: Column | None = None,
    tokens: Column | None = None,
    seed: int = 0,
    **options,
) -> DataFrame:
    """Return ``doc_id``, the stratum columns, ``n_tokens``, ``probability`` and ``sampled`` per row.

    ``topic`` defaults to ``keyword_topic`` and ``tokens`` to ``word_count``, both over the full
    text; ``options`` are passed to ``Mixture.fit``. Null is a separate value in every dimension.
    Null and empty texts contribute no tokens, but are sampled like the rest of their cell. Duplicate
    rows are each counted, and rows with the same id (including null) share one random number.
    """
    stratified = materialize(_assign_strata(docs, targets, topic, tokens))
    return Mixture.fit(stratified, targets, **options).draw(
        stratified, [*map(column, targets)], seed
    )


def mix_documents(
    docs: DataFrame,
    targets: Mapping[str, Target] = TARGETS,
    topic: Column | None = None,
    tokens: Column | None = None,
    seed: int = 0,
    **options,
) -> DataFrame:
    """Keep the documents that ``plan_mixture`` samples, with their columns unchanged."""
    mixture = Mixture.fit(
        _assign_strata(docs, targets, topic, tokens), targets, **options
    )
    return mixture.sample(docs, _stratum_columns(targets, topic), seed)
