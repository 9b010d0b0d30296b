"""Join text blocks to table shards with a multi-stage shuffle whose depth scales with shard count.

With an all-to-all shuffle, the packet count would grow quadratically with corpus size and packets
would shrink to single n-grams. Instead, each block sends to only a few shard ranges. A relay
collects the packets from a subset of blocks for one range, aggregates them by key, and forwards
them to narrower ranges as if it were a block. There are about as many relays as shards, so no
relay holds more data than a shard. Replies follow the reverse path. The totals are independent of
the number of hops.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.llm import packets
from tableprep.llm.packets import Route
from tableprep.llm.tasks import map_groups
from tableprep.session import materialize

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and have Spark clean up its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_CLEANUP_SETTING)
    conf.set(_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_CLEANUP_SETTING, previous_value)


def filter_by_kind(rows: DataFrame, kind: str) -> DataFrame:
    """Return the packets of the given kind, selecting only the packet schema columns."""
    return rows.filter(F.col("kind") == kind).select(*packets.SCHEMA.names)


def sender_salt(num_salts: int) -> Column:
    """Return a salt, hashed from the sender, that spreads a destination's packets across tasks."""
    return F.pmod(F.xxhash64("block"), F.lit(num_salts))


def _forward_requests(rows: pa.Table, route: Route) -> dict:
    requests = packets.read(rows)
    relay_id = rows["relay"][0].as_py()
    merged = packets.GatheredPackets(requests)
    outgoing = packets.scatter(
        "ask", relay_id, requests[0].order, route, merged.keys, *merged.totals()
    )
    return packets.columns(outgoing)


def _return_replies(rows: pa.Table, kind: str, once: int) -> dict:
    received = packets.read(rows)
    merged = packets.GatheredPackets(
        [packet for packet in received if packet.kind == "ask"]
    )
    values = packets.collect_replies(received, kind, received[0].order)
    reply_values = (values & ~once)[merged.slots]
    reply_values[merged.firsts] = values
    return packets.columns(merged.replies(kind, reply_values))


def exchange(
    requests: DataFrame,
    route: Route,
    answer: Callable[[DataFrame], DataFrame],
    kind: str,
    once: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Route requests to their shards and return the materialized shard output and block replies.

    ``answer`` maps the requests arriving at the shards to replies of the given ``kind``, plus any
    other rows. ``once`` is a bitmask of the reply bits delivered to only one requester per key.
    Requests are large, so they are recomputed for the return path instead of being materialized,
    and must be deterministic.
    """
    if route.stride == 1:
        shard_output = store(answer(requests))
        return shard_output, filter_by_kind(shard_output, kind)
    num_salts = route.stride * route.copies
    salted = requests.withColumn(
        "relay", F.col("shard").cast("bigint") * num_salts + sender_salt(num_salts)
    )
    forwarded = map_groups(
        salted,
        ["relay"],
        partial(_forward_requests, route=route.onward()),
        packets.SCHEMA,
    )
    shard_output, replies = exchange(forwarded, route.onward(), answer, kind, once)
    relay_packets = salted.union(replies.withColumn("relay", F.col("block")))
    route_replies = partial(_return_replies, kind=kind, once=once)
    return shard_output, store(
        map_groups(relay_packets, ["relay"], route_replies, packets.SCHEMA)
    )
