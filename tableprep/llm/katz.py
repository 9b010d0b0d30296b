"""Score texts with a Katz backoff n-gram model trained on the whole corpus.

The probability of a known n-gram is its Good-Turing discounted count divided by its context's
count. Any other n-gram gets the next lower-order probability times its context's backoff weight,
which redistributes exactly the mass freed by discounting. The mass freed from unigrams is the
probability of an out-of-vocabulary word.

Texts are tokenised once into size-bounded blocks. The count and weight tables are partitioned
by order and by a 64-bit hash of the n-gram. Blocks and shards exchange ``packets`` twice per
order, one exchange at a time so that its shuffle files can be cleaned up before the next:

1. Blocks send their n-gram counts. Shards aggregate them and reply with the totals.
2. Blocks send their partial sums of each context's retained probability mass. Shards aggregate
   them and reply with the backoff weights.

Each block then evaluates the backoff recursion for its own tokens. No task holds the vocabulary or
all continuations of a frequent word, and nothing is broadcast. With many shards, ``relays`` merge
packets in transit, so that the number of packets stays linear in the corpus size.

To reduce disk usage, blocks are rewritten with their totals, so that step 2 need not shuffle them,
and receive only the weights they use. For a large corpus, the largest shuffles run in several
passes (``turns``), each over a subset of the blocks or shards.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm import packets
from tableprep.llm.arrays import search_sorted
from tableprep.llm.ngrams import (
    SCORE_SCHEMA,
    START,
    Block,
    Discounting,
    backoff_weights,
    encode_block,
    append_totals,
)
from tableprep.llm.packets import Route
from tableprep.llm.relays import exchange, sender_salt, filter_by_kind, store
from tableprep.llm.tasks import map_groups, map_partitions, row_slices
from tableprep.llm.text import doc_id, text_or_empty
from tableprep.session import materialize, get_shuffle_partitions, temporary_copy
from tableprep.sources.tables import VersionedTable
from tableprep.sources.versions import CommitLog

# Count cutoff per order: the minimum count for an n-gram to get its own probability. As in Katz's
# paper, singleton trigrams are fully discounted and their mass goes to the backoff distribution.
MIN_COUNTS = (1, 1, 2)
RELIABLE_COUNT = 5
BLOCK_BYTES = 11 << 20
TOKENS_PER_SHARD = 1_500_000
# Maximum number of packets that a block or relay sends in one exchange.
FAN_OUT = 1024
# Each pass of step 2 rescans all blocks, so the number of passes is capped for any corpus size.
TOKENS_PER_TURN = 10_000_000
MAX_TURNS = 3

_BLOCKS = packets.SCHEMA.append(pa.field("tokens", pa.int64()))
_COUNTED = packets.SCHEMA.append(pa.field("tallies", pa.list_(pa.int64())))


def _tokenise(batches: Iterable[pa.RecordBatch], block_bytes: int) -> Iterator[dict]:
    slices = (rows for batch in batches for rows in row_slices(batch, block_bytes))
    for block_id, rows in enumerate(slices, TaskContext.get().partitionId() << 32):
        packet, num_tokens = encode_block(block_id, rows)
        yield packets.columns([packet]) | {"tokens": [num_tokens]}


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for row in range(len(batch)):
            yield Block(packets.read(batch.slice(row, 1)))


def _emit_counts(
    batches: Iterable[pa.RecordBatch], order: int, route: Route
) -> Iterator[dict]:
    for block in _iter_blocks(batches):
        requests = packets.scatter(
            "ask", block.number, order, route, *block.own_counts(order)
        )
        yield packets.columns(requests)


def _aggregate_counts(shard: pa.Table, min_count: int, reliable: int) -> dict:
    """Aggregate a shard's counts and compute its token total, distinct n-grams and counts of counts.

    Each reply is twice the n-gram's total. Its low bit is set for the single block that owns the
    n-gram in step 2.
    """
    requests = packets.read(shard)
    merged = packets.GatheredPackets(requests)
    (counts,) = merged.totals()
    meets_cutoff = counts >= min_count
    reply_values = (2 * counts * meets_cutoff)[merged.slots]
    reply_values[merged.firsts[meets_cutoff]] += 1

    observed = counts[(merged.keys != START) & (counts > 0)]
    counts_of_counts = np.bincount(
        np.minimum(observed, reliable + 2), minlength=reliable + 3
    )[1:-1]
    packed = packets.pack_key_values(merged.keys[meets_cutoff], counts[meets_cutoff])
    table = requests[0]._replace(kind="table", block=None, arrays=packed)
    tallies = [
        [observed.sum(), len(observed), *counts_of_counts],
        *[None] * len(requests),
    ]
    return packets.columns([table, *merged.replies("count", reply_values)]) | {
        "tallies": tallies
    }


def _merge_totals(rows: pa.Table, orders: range) -> dict:
    return packets.columns([append_totals(packets.read(rows), orders)])


def _emit_masses(
    batches: Iterable[pa.RecordBatch],
    discounting: Discounting,
    order: int,
    route: Route,
    turn: int = 0,
    turns: int = 1,
) -> Iterator[dict]:
    def build_requests(block: Block) -> dict:
        masses = block.context_masses(discounting, order)
        in_pass = route.addresses(masses[0]) % turns == turn
        requests = packets.scatter(
            "ask", block.number, order, route, *(array[in_pass] for array in masses)
        )
        return packets.columns(requests)

    return map(build_requests, _iter_blocks(batches))


def _compute_context_weights(shard: pa.Table) -> dict:
    """Compute each context's backoff weight.

    The weight depends on the total mass of the context's known continuations, at this order and
    at the next lower one.
    """
    requests = packets.read(shard)
    merged = packets.GatheredPackets(requests)
    mass, lower_order_mass, _ = merged.totals()
    weights = backoff_weights(mass, lower_order_mass)
    needs_weight = merged.values[-1] > 0
    packed = packets.pack_key_values(merged.keys[weights > 0], weights[weights > 0])
    table = requests[0]._replace(kind="table", block=None, arrays=packed)
    return packets.columns(
        [table, *merged.replies("weight", weights[merged.slots] * needs_weight)]
    )


def _lookup_keys(shard: pa.Table, kind: str, scale: int) -> dict:
    """Look up the requested keys in a shard's stored table, returning 0 for missing keys."""
    received = packets.read(shard)
    if not (requests := [packet for packet in received if packet.kind == "ask"]):
        return packets.columns([])
    merged = packets.GatheredPackets(requests)
    values = np.zeros(len(merged.keys), np.int64)
    for key_deltas, table_values in (
        packet.unpacked() for packet in received if packet.kind == "table"
    ):
        found, indices = search_sorted(
            np.cumsum(key_deltas, dtype=np.uint64), merged.keys
        )
        values[found] = table_values[indices]
    return packets.columns(merged.replies(kind, scale * values[merged.slots]))


def _score_block(rows: pa.Table, discounting: Discounting) -> dict:
    return Block(packets.read(rows)).scores(discounting)


def _build_blocks(docs: DataFrame, learn_from: Column, block_bytes: int) -> DataFrame:
    is_training = F.coalesce(learn_from, F.lit(False)).alias("learned")
    rows = docs.select(doc_id(), is_training, text_or_empty().alias("text"))
    return map_partitions(rows, partial(_tokenise, block_bytes=block_bytes), _BLOCKS)


def _plan_shards_and_passes(blocks: DataFrame) -> tuple[int, int]:
    num_tokens = blocks.agg(F.sum("tokens")).first()[0] or 1
    num_shards = max(
        math.ceil(num_tokens / TOKENS_PER_SHARD),
        get_shuffle_partitions(blocks.sparkSession),
    )
    return num_shards, min(math.ceil(num_tokens / TOKENS_PER_TURN), MAX_TURNS)


def _build_count_requests(blocks: DataFrame, order: int, route: Route) -> DataFrame:
    return map_partitions(
        blocks, partial(_emit_counts, order=order, route=route), packets.SCHEMA
    )


def _shard_mapper(
    apply: Callable[[pa.Table], dict], schema: pa.Schema = packets.SCHEMA
) -> Callable[[DataFrame], DataFrame]:
    return partial(map_groups, keys=["shard"], apply=apply, schema=schema)


def _map_by_block(
    rows: DataFrame, apply: Callable[[pa.Table], dict], schema: pa.Schema, turns: int
) -> DataFrame:
    subsets = (rows.filter(sender_salt(turns) == turn) for turn in range(turns))
    results = [
        store(map_groups(subset, ["block"], apply, schema)) for subset in subsets
    ]
    return reduce(DataFrame.union, results)


def _join_totals(
    blocks: DataFrame, totals: Sequence[DataFrame], turns: int
) -> DataFrame:
    """Join each block with its n-gram totals for all orders, producing one row per block."""
    merge = partial(_merge_totals, orders=range(1, len(totals) + 1))
    return _map_by_block(
        reduce(DataFrame.union, totals, blocks), merge, packets.SCHEMA, turns
    )


def _scores(
    scoring_input: DataFrame, discounting: Discounting, turns: int
) -> DataFrame:
    return _map_by_block(
        scoring_input,
        partial(_score_block, discounting=discounting),
        SCORE_SCHEMA,
        turns,
    )


@dataclass(frozen=True)
class KatzModel:
    """A trained model: n-gram count and backoff weight tables, with one row per order and shard."""

    discounting: Discounting
    shards: int
    counts: DataFrame
    weights: DataFrame

    def score(
        self, docs: DataFrame, block_bytes: int = BLOCK_BYTES, fan_out: int = FAN_OUT
    ) -> DataFrame:
        """Score new documents, returning the same columns as ``fit_and_score``.

        The input may be arbitrarily larger than the training corpus: each shard is then replicated
        across as many tasks as its requests require.
        """

        def look_up(
            requests: DataFrame, route: Route, order: int, kind: str
        ) -> DataFrame:
            table, scale = (self.counts, 2) if kind == "count" else (self.weights, 1)
            salts = F.explode(F.sequence(F.lit(0), F.lit(route.copies - 1)))
            replicas = table.filter(F.col("order") == order).withColumn("lane", salts)
            lookup_fn = partial(_lookup_keys, kind=kind, scale=scale)

            def handle_requests(shard_requests: DataFrame) -> DataFrame:
                combined = shard_requests.withColumn(
                    "lane", sender_salt(route.copies)
                ).union(replicas)
                return map_groups(
                    combined, ["shard", "lane"], lookup_fn, packets.SCHEMA
                )

            return exchange(requests, route, handle_requests, kind)[1]

        orders = self.discounting.orders
        materialized = materialize(_build_blocks(docs, F.lit(False), block_bytes))
        blocks, (num_shards, turns) = filter_by_kind(
            materialized, "text"
        ), _plan_shards_and_passes(materialized)
        route = Route.to(self.shards, fan_out, math.ceil(num_shards / self.shards))
        totals = [
            look_up(_build_count_requests(blocks, n, route), route, n, "count")
            for n in orders
        ]
        scoring_input = blocks_with_totals = _join_totals(blocks, totals, turns)
        for order in orders[1:]:
            emit = partial(
                _emit_masses, discounting=self.discounting, order=order, route=route
            )
            requests = map_partitions(blocks_with_totals, emit, packets.SCHEMA)
            scoring_input = scoring_input.union(
                look_up(requests, route, order, "weight")
            )
        return _scores(scoring_input, self.discounting, turns)

    def save(self, path: str) -> None:
        """Save the model to a dedicated directory."""
        spark = self.counts.sparkSession
        for name, table in (("counts", self.counts), ("weights", self.weights)):
            VersionedTable(spark, f"{path}/{name}").replace(table, ["order"])
        CommitLog(spark, f"{path}/model").commit(
            {"shards": self.shards, **asdict(self.discounting)}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load a model written by ``save``."""
        if (metadata := CommitLog(spark, f"{path}/model").latest()) is None:
            raise FileNotFoundError(f"No language model at {path}")
        tables = [
            VersionedTable(spark, f"{path}/{name}").read()
            for name in ("counts", "weights")
        ]
        num_shards = metadata.pop("shards")
        return cls(Discounting(**metadata), num_shards, *tables)


def fit_and_score(
    docs: DataFrame,
    learn_from: Column | None = None,
    min_counts: Sequence[int] = MIN_COUNTS,
    reliable_count: int = RELIABLE_COUNT,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> tuple[KatzModel, DataFrame]:
    """Train a model on the rows matching ``learn_from`` (all by default) and score every row.

    The model has one order per entry of ``min_counts``, and counts above ``reliable_count`` are not
    discounted. A text is tokenised into its words, with A-Z lowercased, plus an end-of-text token.

    Each output row has ``doc_id``, ``learned``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``score`` (the log10 probability of the whole text) and ``base_score`` (the same
    under a unigram model with add-0.5 smoothing). A null or empty text has only the end-of-text
    token. Null ids are passed through, and duplicate rows are each counted. If there is no
    training data, all scores are 0.
    """
    if list(min_counts) != sorted(min_counts) or list(min_counts[:1]) != [1]:
        raise ValueError("min_counts must start at 1 and must not fall")
    tokenised = _build_blocks(
        docs, F.lit(True) if learn_from is None else learn_from, block_bytes
    )
    with temporary_copy(tokenised) as materialized:
        blocks, (num_shards, turns) = filter_by_kind(
            materialized, "text"
        ), _plan_shards_and_passes(materialized)
        route = Route.to(num_shards, fan_out)

        def count_ngrams(order: int, min_count: int) -> tuple[DataFrame, DataFrame]:
            aggregate = partial(
                _aggregate_counts, min_count=min_count, reliable=reliable_count
            )
            requests = _build_count_requests(blocks, order, route)
            return exchange(
                requests, route, _shard_mapper(aggregate, _COUNTED), "count", once=1
            )

        counts_by_order, totals = zip(
            *(count_ngrams(*entry) for entry in enumerate(min_counts, 1))
        )
        scoring_input = blocks_with_totals = _join_totals(blocks, totals, turns)

    counts = reduce(DataFrame.union, counts_by_order)
    tallies = np.zeros((len(min_counts), reliable_count + 3), np.int64)
    sums = (
        counts.select("order", F.posexplode("tallies"))
        .groupBy("order", "pos")
        .sum("col")
    )
    for order, position, total in sums.collect():
        tallies[order - 1, position] = total
    discounting = Discounting.from_tallies(tallies, min_counts)

    weights = blocks_with_totals.limit(0)
    for order in reversed(discounting.orders[1:]):
        emit = partial(_emit_masses, discounting=discounting, order=order, route=route)
        # Bigram contexts are single words, so there are few enough for a single pass.
        num_passes = turns if order > 2 else 1
        for turn in range(num_passes):
            masses = map_partitions(
                blocks_with_totals,
                partial(emit, turn=turn, turns=num_passes),
                packets.SCHEMA,
            )
            pass_weights, replies = exchange(
                masses, route, _shard_mapper(_compute_context_weights), "weight"
            )
            weights = weights.union(pass_weights)
            scoring_input = scoring_input.union(replies)
    model = KatzModel(
        discounting,
        num_shards,
        filter_by_kind(counts, "table"),
        filter_by_kind(weights, "table"),
    )
    return model, _scores(scoring_input, discounting, turns)
