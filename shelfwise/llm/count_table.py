"""A persisted table of counts by 64-bit key, for key sets too large to store as one Spark row per key.

A shard is a key range, packed at about six bytes per key. Shards are bucketed, so a lookup never shuffles the table.
For both inserts and lookups, each corpus block sends its keys deduplicated and sorted, and responses are matched to
keys by position. A shard therefore receives even a hot key only once per sender.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps, SparkSession
from pyspark.sql.functions import col, posexplode

from shelfwise.llm import ragged
from shelfwise.llm.exchange import Shards
from shelfwise.session import create_small_dataframe
from shelfwise.workspace import BucketedScratch

RESPONSE_SCHEMA = "node bigint, shard bigint, counts binary"
_SHUFFLE_SCHEMA = "shard bigint, sender bigint, keys binary, counts binary"
_STORAGE_SCHEMA = (
    "node bigint, keys binary, counts binary, label string, summary array<bigint>"
)
# Counts at or above this value overflow the one-byte encoding and are appended after the other counts.
_OVERFLOW_MARKER = 255


class Entries(NamedTuple):
    """Unsigned keys and their counts, one row per count type. The last row identifies one sender and is not summed."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def read(cls, rows: pa.Table) -> Entries:
        """Deserialize the entries from one or more packed rows."""
        keys = np.concatenate([_unpack_keys(blob) for blob in rows["keys"]])
        return cls(keys, np.hstack([_unpack_counts(blob) for blob in rows["counts"]]))

    def combined(self, indices: np.ndarray | None = None) -> Entries:
        """Aggregate to one entry per key, in ascending key order, using only the entries at `indices` if given."""
        order = (
            np.argsort(self.keys)
            if indices is None
            else indices[np.argsort(self.keys[indices])]
        )
        keys = self.keys[order]
        offsets = ragged.run_offsets(keys)
        counts = np.zeros((len(self.counts), len(offsets) - 1), np.int64)
        for count_type in np.flatnonzero(self.counts[:-1].any(axis=1)):
            counts[count_type] = ragged.segment_sums(
                self.counts[count_type].take(order), offsets
            )
        counts[-1] = self.counts[-1].take(order[offsets[:-1]])
        return Entries(keys[offsets[:-1]], counts)


class CountTable:
    """A sharded count table, written with `add` and queried with `look_up`. Stored in scratch space until closed."""

    def __init__(self, spark: SparkSession, n_keys: float):
        self._spark = spark
        self._shards = Shards.for_keys(spark, n_keys)
        self._store = BucketedScratch(spark, "node", "counts")
        self._rows = create_small_dataframe(spark, [], _STORAGE_SCHEMA)

    def add(
        self,
        label: str,
        blocks: PandasCogroupedOps,
        extract_entries: Callable[[pa.Table, pa.Table], Entries],
        summarise: Callable[[np.ndarray], Sequence[int]],
        passes: int = 1,
    ) -> list[int]:
        """Aggregate and append the entries from all blocks. Their keys must not already exist in the table.

        Returns the element-wise sum of `summarise` over each shard's new counts, or an empty list if there are none.
        Each of the `passes` reads all blocks but writes only a subset of the shards, which reduces its shuffle size.
        """
        shards = self._shards

        def make_partitioner(
            pass_index: int,
        ) -> Callable[[pa.Table, pa.Table], pa.Table]:
            def partition_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
                entries = extract_entries(rows, responses)
                selected = np.flatnonzero(
                    shards.of(entries.keys, hop=-1) % passes == pass_index
                )
                return _partition_entries(shards, rows, entries.combined(selected))

            return partition_block

        for pass_index in range(passes):
            self._rows = self._store.append(
                _aggregate_by_shard(
                    blocks.applyInArrow(make_partitioner(pass_index), _SHUFFLE_SCHEMA),
                    shards,
                    label,
                    summarise,
                )
            )
        summaries = self._rows.where(col("label") == label).select(
            posexplode("summary")
        )
        return [
            total for _, total in sorted(summaries.groupBy("pos").sum("col").collect())
        ]

    def make_room(self, n_lookup_keys: float) -> None:
        """Repartition into more shards if looking up `n_lookup_keys` keys at once would overload the current ones."""
        shards = Shards.for_keys(self._spark, n_lookup_keys)
        if shards.hops[-1] <= self._shards.hops[-1]:
            return
        by_node = self._rows.groupBy("node")
        partitioned_df = by_node.applyInArrow(
            lambda rows: _partition_entries(
                shards, rows, Entries.read(rows).combined()
            ),
            _SHUFFLE_SCHEMA,
        )
        store = BucketedScratch(self._spark, "node", "counts")
        rows = store.append(
            _aggregate_by_shard(partitioned_df, shards, "all", lambda counts: ())
        )
        self.close()
        self._shards, self._store, self._rows = shards, store, rows

    def look_up(
        self,
        requesters: GroupedData,
        extract_keys: Callable[[pa.Table], np.ndarray],
        count_types: Sequence[int],
    ) -> DataFrame:
        """Look up `count_types` for blocks grouped by `node`. Returns `RESPONSE_SCHEMA` rows for `decode_responses`."""
        return _look_up(
            self._rows.select("node", "keys", "counts"),
            self._shards,
            requesters,
            extract_keys,
            list(count_types),
        )

    def close(self) -> None:
        """Drop the table."""
        self._store.close()


def decode_responses(
    keys: np.ndarray, responses: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the counts in a block's `responses` and each key's index into them. Unknown keys have zero counts."""
    counts = np.hstack(
        [_unpack_counts(blob) for blob in responses.sort_by("shard")["counts"]]
    )
    return counts, np.unique(keys, return_inverse=True)[1].reshape(keys.shape)


def _aggregate_by_shard(
    partitioned_df: DataFrame,
    shards: Shards,
    label: str,
    summarise: Callable[[np.ndarray], Sequence[int]],
) -> DataFrame:
    """Aggregate entries into one storage row per shard, with a partial aggregation at each intermediate hop."""
    by_node = shards.receivers(partitioned_df, col("sender"))
    next_hops = shards.finer
    if next_hops:
        forwarded_df = by_node.applyInArrow(
            lambda rows: _partition_entries(
                next_hops, rows, Entries.read(rows).combined()
            ),
            _SHUFFLE_SCHEMA,
        )
        return _aggregate_by_shard(forwarded_df, next_hops, label, summarise)

    def build_shard_row(rows: pa.Table) -> pa.Table:
        keys, counts = Entries.read(rows).combined()
        packed = {"keys": [_pack_keys(keys)], "counts": [_pack_counts(counts)]}
        summary = pa.array([summarise(counts)], pa.list_(pa.int64()))
        return pa.table(
            {"node": rows["node"][:1], **packed, "label": [label], "summary": summary}
        )

    return by_node.applyInArrow(build_shard_row, _STORAGE_SCHEMA)


def _look_up(
    table: DataFrame,
    shards: Shards,
    requesters: GroupedData,
    extract_keys: Callable[[pa.Table], np.ndarray],
    count_types: list[int],
) -> DataFrame:
    """Look up counts recursively. Coarse-shard nodes forward requests to finer shards and relay the responses."""

    def build_requests(rows: pa.Table) -> pa.Table:
        keys = np.sort(extract_keys(rows), axis=None)
        keys = keys[ragged.run_offsets(keys)[:-1]]
        return _partition_entries(
            shards, rows, Entries(keys, np.zeros((0, len(keys)), np.int64))
        )

    def handle_requests(requests: pa.Table, shard_rows: pa.Table) -> pa.Table:
        requested_keys, offsets = _decode_requests(requests)
        result = np.zeros((len(count_types), len(requested_keys)), np.int64)
        for packed_keys, packed_counts in (
            zip(shard_rows["keys"], shard_rows["counts"]) if len(requested_keys) else ()
        ):
            keys = _unpack_keys(packed_keys)
            indices = np.searchsorted(keys[:-1], requested_keys)
            matched = np.flatnonzero(keys[indices] == requested_keys)
            counts = _unpack_counts(packed_counts)
            indices = indices[matched]
            for row, count_type in zip(result, count_types):
                row[matched] = counts[count_type].take(indices)
        return _encode_responses(requests, result, offsets)

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        requested_keys, offsets = _decode_requests(requests)
        counts, indices = decode_responses(requested_keys, responses)
        return _encode_responses(requests, counts[:, indices], offsets)

    def group_requests() -> GroupedData:
        return shards.receivers(requests_df, col("sender"))

    requests_df = requesters.applyInArrow(build_requests, _SHUFFLE_SCHEMA)
    if not shards.finer:
        return (
            group_requests()
            .cogroup(table.groupBy("node"))
            .applyInArrow(handle_requests, RESPONSE_SCHEMA)
        )
    next_hop_responses = _look_up(
        table,
        shards.finer,
        group_requests(),
        lambda requests: _decode_requests(requests)[0],
        count_types,
    )
    return (
        group_requests()
        .cogroup(next_hop_responses.groupBy("node"))
        .applyInArrow(relay_responses, RESPONSE_SCHEMA)
    )


def _partition_entries(shards: Shards, rows: pa.Table, entries: Entries) -> pa.Table:
    """Partition aggregated entries into one packed row per target shard, with the node of `rows` as the sender."""
    shard_ids = shards.of(entries.keys)
    offsets = ragged.run_offsets(shard_ids)
    partitions = [
        Entries(entries.keys[start:end], entries.counts[:, start:end])
        for start, end in pairwise(offsets)
    ]
    return pa.table(
        {
            "shard": shard_ids[offsets[:-1]].astype(np.int64),
            "sender": pa.repeat(rows["node"][0], len(partitions)),
            "keys": pa.array(
                [_pack_keys(partition.keys) for partition in partitions], pa.binary()
            ),
            "counts": pa.array(
                [_pack_counts(partition.counts) for partition in partitions],
                pa.binary(),
            ),
        }
    )


def _decode_requests(requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated keys of all requests and the offsets that delimit each request."""
    keys = [_unpack_keys(blob) for blob in requests["keys"]]
    return np.concatenate([np.zeros(0, np.uint64), *keys]), ragged.offsets_of(
        [len(chunk) for chunk in keys]
    )


def _encode_responses(
    requests: pa.Table, counts: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    packed = pa.array(
        [_pack_counts(counts[:, start:end]) for start, end in pairwise(offsets)],
        pa.binary(),
    )
    return pa.table(
        {"node": requests["sender"], "shard": requests["shard"], "counts": packed}
    )


def _pack_keys(keys: np.ndarray) -> bytes:
    """Delta-encode and compress ascending keys, transposing the bytes so the mostly zero high bytes are contiguous."""
    deltas = np.diff(keys, prepend=np.uint64(0))
    return _compress(deltas.view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpack_keys(blob: pa.Scalar) -> np.ndarray:
    return np.cumsum(np.stack(_decompress(blob).reshape(8, -1), axis=1).view(np.uint64))


def _pack_counts(counts: np.ndarray) -> bytes:
    shape = np.array(counts.shape, np.int64)
    clipped = np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8)
    return _compress(
        shape.tobytes()
        + clipped.tobytes()
        + counts[clipped == _OVERFLOW_MARKER].astype(np.int64).tobytes()
    )


def _unpack_counts(blob: pa.Scalar) -> np.ndarray:
    shape, data = np.split(_decompress(blob), [16])
    clipped, overflow = np.split(data, [shape.view(np.int64).prod()])
    counts = clipped.astype(
        np.int32 if overflow.view(np.int64).max(initial=0) < 2**31 else np.int64
    )
    counts[clipped == _OVERFLOW_MARKER] = overflow.view(np.int64)
    return counts.reshape(shape.view(np.int64))


def _compress(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _decompress(blob: pa.Scalar) -> np.ndarray:
    packed = memoryview(blob.as_buffer())
    size = int.from_bytes(packed[:8], "little")
    return np.frombuffer(
        pa.decompress(packed[8:], size, "zstd", asbytes=True), np.uint8
    )
