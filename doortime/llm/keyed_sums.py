"""Corpus-wide sums by key, returned to every block of documents that contains the key.

This is ``sum(value) over (partition by key)`` for tables with about as many keys as the corpus has
words. A Spark row per key would be several times the size of the text, so keys are shuffled as
sorted, compressed arrays, one row per *sender* and *shard*. A shard is a range of 64-bit hash keys.

Fan-out is limited to ``2 ** FAN_BITS`` shards per sender, and fan-in to roughly as many senders per
task. Beyond that, relays pre-aggregate a group of senders and forward the partial sums to narrower
shards. This keeps rows large at any scale, and tree-aggregates hot keys that occur in every block.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.llm.arrays import offsets_of
from doortime.sources.workspace import materialize, replace_materialized

#: Maps an aggregation name and its per-key sums to the arrays returned to the senders.
Finalizer = Callable[[str, list[np.ndarray]], list[np.ndarray]]

FAN_BITS = 10

#: Each ``name`` is aggregated separately. A shard's id is the leading 32 bits of its lowest key.
SCHEMA = "name string, shard long, sender long, arrays array<binary>"

_ARROW_SCHEMA = pa.schema(
    dict(
        name=pa.string(),
        shard=pa.int64(),
        sender=pa.int64(),
        arrays=pa.list_(pa.binary()),
    )
)
_SHARD_BITS = 32


@dataclass(frozen=True)
class SumTable:
    """Each shard's keys and sums, in up to ``2 ** bits`` rows per name. Zero sums are omitted."""

    rows: DataFrame
    bits: int


@dataclass(frozen=True)
class Routes:
    """Routing plan: the sender count, shard count and fan-out per hop, as base-2 exponents."""

    sender_bits: int
    table_bits: int
    fan_bits: int

    @classmethod
    def plan(cls, num_senders: int, stored: SumTable | None = None) -> "Routes":
        """Plan about one shard per sender, with key ranges no wider than those of ``stored``."""
        sender_bits = max(num_senders - 1, 0).bit_length()
        return cls(
            sender_bits, max(sender_bits, stored.bits if stored else 0), FAN_BITS
        )

    def request(self, name: str, sender: int, *arrays: np.ndarray) -> pa.RecordBatch:
        """Build request rows from a sender's sorted, distinct keys and the values to add.

        A zero value looks up a key without changing its sum.
        """
        return _split_into_shards(name, sender, arrays, self.next_bits(0))

    def next_bits(self, bits: int) -> int:
        return min(bits + self.fan_bits, self.table_bits)


def pack(arrays: Sequence[np.ndarray]) -> list[bytes]:
    """Compress arrays. ``uint64`` arrays are treated as sorted keys and delta-encoded."""
    packed = []
    for array in arrays:
        values = (
            np.diff(array, prepend=np.uint64(0)) if array.dtype == np.uint64 else array
        )
        planes = (
            np.ascontiguousarray(values)
            .view(np.uint8)
            .reshape(-1, _byte_plane_count(array.dtype))
            .T
        )
        packed.append(
            array.dtype.str.encode() + zstandard.compress(planes.tobytes(), 1)
        )
    return packed


def unpack(packed: pa.ListScalar) -> list[np.ndarray]:
    """Decompress arrays produced by :func:`pack`."""
    arrays = []
    for item in packed.as_py():
        dtype = np.dtype(item[:3].decode())
        planes = np.frombuffer(zstandard.decompress(item[3:]), np.uint8).reshape(
            _byte_plane_count(dtype), -1
        )
        values = np.stack(planes, axis=1).ravel().view(dtype)
        arrays.append(values.cumsum() if dtype == np.uint64 else values)
    return arrays


def read_response(rows: pa.Table) -> list[np.ndarray]:
    """Concatenate one request's response rows into full arrays, in the order of its keys."""
    return _concat_parts([unpack(arrays) for arrays in rows.sort_by("shard")["arrays"]])


def sum_by_key(
    requests: DataFrame,
    routes: Routes,
    finalize: Finalizer,
    stored: SumTable | None = None,
) -> tuple[SumTable, DataFrame]:
    """Sum the rows built by :meth:`Routes.request` by key, merging in any ``stored`` sums.

    Returns the table of sums and the responses that ``finalize`` computes from them. Both are
    materialized on shared storage and follow :data:`SCHEMA`.
    """

    def reduce_shard(rows: pa.Table) -> pa.Table:
        merger = _ShardMerger(rows)
        sums = merger.sums()
        sum_row = (
            merger.shard,
            None,
            [array[sums[0] != 0] for array in (merger.keys, *sums)],
        )
        return pa.table(
            _rows(merger.name, [sum_row, *merger.answers(finalize(merger.name, sums))])
        )

    def aggregate_final(shards: DataFrame) -> list[DataFrame]:
        if stored:
            reshard = partial(_reshard_stored, bits=routes.table_bits)
            shards = shards.unionByName(stored.rows.mapInArrow(reshard, SCHEMA))
        aggregated = shards.groupBy("name", "shard").applyInArrow(reduce_shard, SCHEMA)
        aggregated = aggregated.withColumn("is_sum", F.isnull("sender"))
        aggregated = materialize(
            aggregated, "keyed-sums", partition_by=["is_sum", "name"]
        )
        return [
            aggregated.filter(cond).drop("is_sum") for cond in ("is_sum", "NOT is_sum")
        ]

    def tree_aggregate(shards: DataFrame, bits: int) -> list[DataFrame]:
        if bits == routes.table_bits:
            return aggregate_final(shards)

        def combine(rows: pa.Table) -> pa.Table:
            merger = _ShardMerger(rows)
            relay = rows["relay"][0].as_py()
            arrays = [merger.keys, *merger.sums()]
            return pa.table(
                _split_into_shards(merger.name, relay, arrays, routes.next_bits(bits))
            )

        relay = F.pmod(F.xxhash64("sender"), 1 << max(routes.sender_bits - bits, 0))
        shards = materialize(shards.withColumn("relay", relay), "relayed-keys")
        relay_inputs = shards.groupBy("name", "shard", "relay")
        sums, responses = tree_aggregate(
            relay_inputs.applyInArrow(combine, SCHEMA), routes.next_bits(bits)
        )
        parent_shard = F.col("shard").bitwiseAND(-1 << (_SHARD_BITS - bits))
        relay_responses = responses.withColumn("wider", parent_shard).groupBy(
            "name", "wider", "sender"
        )
        routed = relay_inputs.cogroup(relay_responses).applyInArrow(
            _route_responses, SCHEMA
        )
        return [sums, replace_materialized(shards, routed, "relayed-sums")]

    sums, responses = tree_aggregate(requests, routes.next_bits(0))
    return SumTable(sums, routes.table_bits), responses


class _ShardMerger:
    """Merges one shard's rows, tracking each input key's index into the distinct ``keys``."""

    def __init__(self, rows: pa.Table):
        # A fixed order keeps floating-point sums deterministic across task retries.
        rows = rows.sort_by("sender")
        self.name = rows["name"][0].as_py()
        self.shard = rows["shard"][0].as_py()
        self._senders = rows["sender"].to_pylist()
        parts = [unpack(arrays) for arrays in rows["arrays"]]
        self._bounds = offsets_of([len(part[0]) for part in parts])
        keys, *self._values = _concat_parts(parts)
        self.keys, self._places = np.unique(keys, return_inverse=True)

    def sums(self) -> list[np.ndarray]:
        return [
            np.bincount(self._places, values).astype(values.dtype)
            for values in self._values
        ]

    def answers(self, sums: list[np.ndarray]) -> list[tuple]:
        return [
            (self.shard, sender, [values[self._places[start:stop]] for values in sums])
            for sender, (start, stop) in zip(self._senders, pairwise(self._bounds))
            if sender is not None
        ]


def _route_responses(rows: pa.Table, answer: pa.Table) -> pa.Table:
    merger = _ShardMerger(rows)
    return pa.table(_rows(merger.name, merger.answers(read_response(answer))))


def _split_into_shards(
    name: str, sender: int | None, arrays: Sequence[np.ndarray], bits: int
) -> pa.RecordBatch:
    shard_ids = (arrays[0] >> _SHARD_BITS).view(np.int64) & (-1 << (_SHARD_BITS - bits))
    bounds = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=-1))
    parts = [
        (shard_ids[start], sender, [array[start:stop] for array in arrays])
        for start, stop in pairwise(bounds)
    ]
    return _rows(name, parts)


def _reshard_stored(
    batches: Iterator[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, packed in zip(batch["name"].to_pylist(), batch["arrays"]):
            yield _split_into_shards(name, None, unpack(packed), bits)


def _byte_plane_count(kind: np.dtype) -> int:
    """Return the number of byte planes to split a dtype into before compression.

    Small integers compress best when byte-shuffled. Floats only repeat as whole values.
    """
    return 1 if kind.kind == "f" else kind.itemsize


def _concat_parts(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
    return [np.concatenate(arrays) for arrays in zip(*parts)]


def _rows(name: str, parts: list[tuple]) -> pa.RecordBatch:
    rows = [
        {"name": name, "shard": shard, "sender": sender, "arrays": pack(arrays)}
        for shard, sender, arrays in parts
    ]
    return pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)
