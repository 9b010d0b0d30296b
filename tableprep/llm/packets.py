"""Shuffle arrays keyed by 64-bit hashes between text blocks and table shards.

One Spark row per n-gram would take several times the size of the n-gram itself. Instead, all data
from one block to one shard is batched into a single compressed packet. Shards are equal-width hash
ranges, and a block sends each key only once, so there are no hot keys. Replies list their values in
request order, so they can omit the keys.
"""

import io
import math
import struct
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from tableprep.llm.arrays import distinct_hashes

SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "block": pa.int64(),
        "order": pa.int32(),
        "shard": pa.int32(),
        "arrays": pa.list_(pa.binary()),
    }
)

_HEADER = struct.Struct("<IB")


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers as a non-zero bitmap, then the non-zero values' byte planes."""
    byte_width = np.min_scalar_type(int(values.max(initial=0))).itemsize
    planes = (
        values[values != 0]
        .astype(f"<u{byte_width}")
        .view(np.uint8)
        .reshape(-1, byte_width)
        .T
    )
    stream = io.BytesIO()
    stream.write(_HEADER.pack(len(values), byte_width))
    with zstandard.ZstdCompressor(level=1).stream_writer(
        stream, closefd=False
    ) as writer:
        for plane in (np.packbits(values != 0), *planes):
            writer.write(plane.tobytes())
            writer.flush()
    return stream.getvalue()


def unpack(data: bytes) -> np.ndarray:
    """Decompress the output of ``pack`` into the narrowest unsigned dtype that fits the values."""
    size, byte_width = _HEADER.unpack_from(data)
    payload = (
        zstandard.ZstdDecompressor().decompressobj().decompress(data[_HEADER.size :])
    )
    bitmap, planes = np.split(np.frombuffer(payload, np.uint8), [(size + 7) // 8])
    values = np.zeros(size, f"<u{byte_width}")
    nonzero_values = (
        np.ascontiguousarray(planes.reshape(byte_width, -1).T)
        .view(values.dtype)
        .ravel()
    )
    values[np.unpackbits(bitmap, count=size).view(bool)] = nonzero_values
    return values


class Packet(NamedTuple):
    """A row of ``SCHEMA``. ``block`` is None for rows of a stored table."""

    kind: str
    block: int | None
    order: int
    shard: int
    arrays: list[bytes]

    def unpacked(self) -> list[np.ndarray]:
        """Return the decompressed arrays."""
        return [unpack(data) for data in self.arrays]


def read(rows: pa.Table | pa.RecordBatch) -> list[Packet]:
    """Convert rows to packets, sorted so that the result does not depend on arrival order."""
    packets = [Packet(**row) for row in rows.select(SCHEMA.names).to_pylist()]
    return sorted(
        packets, key=lambda packet: (packet.block or 0, packet.order, packet.shard)
    )


def columns(packets: Iterable[Packet]) -> dict:
    """Convert packets to a dict of columns matching ``SCHEMA``."""
    rows = list(packets)
    return {name: [getattr(row, name) for row in rows] for name in SCHEMA.names}


def pack_key_values(keys: np.ndarray, *values: np.ndarray) -> list[bytes]:
    """Delta-encode ascending keys and pack them with their values."""
    return [pack(np.diff(keys, prepend=np.uint64(0))), *map(pack, values)]


class Route(NamedTuple):
    """One hop of a multi-stage shuffle to ``shards`` shards, addressed in ranges of ``stride``.

    Each later hop splits a range into ``width`` subranges, down to single shards. When requests are
    larger than the table, the work of each shard and each relay is split across ``copies`` tasks.
    """

    shards: int
    stride: int
    width: int
    copies: int

    @classmethod
    def to(cls, shards: int, fan_out: int, copies: int = 1) -> "Route":
        """Return the first hop of the shortest route with at most ``fan_out`` packets per sender."""
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        hops = 1
        while fan_out**hops < shards:
            hops += 1
        width = min(math.ceil(shards ** (1 / hops)), fan_out)
        return cls(shards, width ** (hops - 1), width, copies)

    def onward(self) -> "Route":
        """Return the next hop."""
        return self._replace(stride=self.stride // self.width)

    def addresses(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key's destination shard range for this hop."""
        shard_ids = (keys >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(32)
        return shard_ids // np.uint64(self.stride)


def scatter(
    kind: str,
    block: int,
    order: int,
    route: Route,
    keys: np.ndarray,
    *values: np.ndarray,
) -> list[Packet]:
    """Partition a block's ascending keys and their values into one packet per destination."""
    destinations, starts = np.unique(route.addresses(keys), return_index=True)
    parts = zip(
        destinations.tolist(),
        *(np.split(array, starts[1:]) for array in (keys, *values)),
    )
    return [
        Packet(kind, block, order, shard, pack_key_values(*arrays))
        for shard, *arrays in parts
    ]


class GatheredPackets:
    """One shard's keyed packets, concatenated, with their keys indexed by ``distinct_hashes``."""

    def __init__(self, packets: Sequence[Packet]):
        key_deltas, *values = zip(*(packet.unpacked() for packet in packets))
        all_keys = np.concatenate(
            [np.cumsum(deltas, dtype=np.uint64) for deltas in key_deltas]
        )
        self.keys, self.slots, self.firsts = distinct_hashes(all_keys)
        self.values = [np.concatenate(parts) for parts in values]
        self._packets = packets
        self._ends = np.cumsum([len(deltas) for deltas in key_deltas])

    def totals(self) -> list[np.ndarray]:
        """Sum each value array by key."""
        return [
            np.bincount(self.slots, values).astype(np.int64) for values in self.values
        ]

    def replies(self, kind: str, results: np.ndarray) -> list[Packet]:
        """Build reply packets that return each entry's result to its source block."""
        parts = zip(self._packets, np.split(results, self._ends))
        return [
            packet._replace(kind=kind, arrays=[pack(chunk)]) for packet, chunk in parts
        ]


def collect_replies(packets: Iterable[Packet], kind: str, order: int) -> np.ndarray:
    """Concatenate one block's replies from all shards, in the order of its request keys."""
    parts = [p.unpacked()[0] for p in packets if (p.kind, p.order) == (kind, order)]
    return np.concatenate(parts).astype(np.int64) if parts else np.zeros(0, np.int64)
