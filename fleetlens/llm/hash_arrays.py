"""Aggregate counts by shard in Spark and read them back in tasks as sorted, memory-mapped hash arrays.

Counts are uint64 matrices with one row per field and one column per entry. They are shuffled as one
compressed block per batch and shard, which takes about four bytes per trigram, compared with forty
for a Spark row. Entries are partitioned by the hash of their full key, so frequent words cause no skew.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    hash_columns,
    find_in_sorted,
    find_run_starts,
    prefix_sums,
    stable_argsort,
)
from fleetlens.llm.files import memory_map_arrays, write_arrays

BLOCK_SCHEMA = "shard long, block binary"

# Maximum blocks per batch, to avoid small blocks. Higher shard counts use multiple shuffle stages.
_MOST_BLOCKS = 4096
_ENTRIES_PER_BUCKET = 8
_MAX_MAPPED_SHARDS = 4096


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> 32) % shards).astype(np.min_scalar_type(shards))


def sum_by_key(entries: np.ndarray, n_key_fields: int) -> tuple[np.ndarray, np.ndarray]:
    """Group entries by their first ``n_key_fields`` fields and return the key hashes and the summed entries."""
    hashes = hash_columns(entries[:n_key_fields])
    order = stable_argsort(hashes)
    starts = find_run_starts(hashes[order])
    first_idx = order[starts]
    sums = np.empty((len(entries), len(starts)), np.uint64)
    for field, values in enumerate(entries):
        sums[field] = (
            values[first_idx]
            if field < n_key_fields
            else np.add.reduceat(values[order], starts)
        )
    return hashes[first_idx], sums


def partition_into_blocks(
    entries: np.ndarray, n_key_fields: int, shards: int, stage: int = 0
) -> pa.RecordBatch:
    """Pre-aggregate ``entries`` and partition them into one block per shard or shard range for shuffle ``stage``."""
    hashes, entries = sum_by_key(entries, n_key_fields)
    partition_ids = assign_shards(hashes, shards) // _shard_range_sizes(shards)[stage]
    order = stable_argsort(entries[0])
    order = order[stable_argsort(partition_ids[order])]
    starts = find_run_starts(partition_ids[order])
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        _serialize_block(entries.take(order[a:b], axis=1), compressor)
        for a, b in pairwise([*starts, len(order)])
    ]
    return pa.record_batch(
        {
            "shard": partition_ids[order[starts]].astype(np.int64),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def reduce_shards(
    blocks: DataFrame,
    shards: int,
    fields: tuple[int, int],
    reducer: Callable[[int, np.ndarray], pa.RecordBatch | None],
) -> DataFrame:
    """Call ``reducer`` with the ID and entries of each shard, including empty ones, and return any blocks it emits.

    ``fields`` is (number of key fields, number of summed fields).
    """

    def deserialize_entries(group: pa.Table) -> np.ndarray:
        chunks = (
            _deserialize_block(block.as_py(), sum(fields))
            for block in group["block"].drop_null()
        )
        return np.hstack([np.empty((sum(fields), 0), np.uint64), *chunks])

    def split_shard_ranges(df: DataFrame, stage: int, range_size: int) -> DataFrame:
        def repartition_group(group: pa.Table) -> pa.Table:
            return pa.table(
                partition_into_blocks(
                    deserialize_entries(group), fields[0], shards, stage
                )
            )

        salted = df.withColumn(
            "salt",
            F.pmod(F.xxhash64("block", F.spark_partition_id()), F.lit(range_size)),
        )
        return salted.groupBy("shard", "salt").applyInArrow(
            repartition_group, BLOCK_SCHEMA
        )

    def reduce_shard(group: pa.Table) -> pa.Table:
        output_blocks = reducer(group["shard"][0].as_py(), deserialize_entries(group))
        return group.slice(0, 0) if output_blocks is None else pa.table(output_blocks)

    for stage, range_size in enumerate(_shard_range_sizes(shards)[:-1], start=1):
        blocks = split_shard_ranges(blocks, stage, range_size)
    spark = blocks.sparkSession
    placeholders = spark.range(shards).select("id", F.lit(None).cast("binary"))
    n_partitions = min(shards, 32 * spark.sparkContext.defaultParallelism)
    return (
        blocks.union(placeholders)
        .repartition(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(reduce_shard, BLOCK_SCHEMA)
    )


def _shard_range_sizes(shards: int) -> list[int]:
    """Return the number of shards a block covers after each shuffle stage. The last value is always 1."""
    sizes = [-(-shards // _MOST_BLOCKS)]
    return sizes if sizes == [1] else sizes + _shard_range_sizes(sizes[0])


def _serialize_block(
    entries: np.ndarray, compressor: zstandard.ZstdCompressor
) -> bytes:
    """Serialize entries as a header of per-field byte widths followed by separately compressed byte planes."""
    entries[0, 1:] = np.diff(entries[0])
    widths = [
        max(1, (int(max_value).bit_length() + 7) // 8)
        for max_value in entries.max(axis=1)
    ]
    stream = compressor.compressobj(size=sum(widths) * entries.shape[1])
    chunks = [bytes(widths)]
    for values, width in zip(entries.view(np.uint8), widths):
        for plane in range(width):
            chunks += [
                stream.compress(values[plane::8].tobytes()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, stream.flush()])


def _deserialize_block(block: bytes, fields: int) -> np.ndarray:
    widths = block[:fields]
    planes = np.frombuffer(zstandard.decompress(block[fields:]), np.uint8).reshape(
        sum(widths), -1
    )
    entries = np.zeros((fields, planes.shape[1]), np.uint64)
    plane_positions = (
        (field, plane) for field, width in enumerate(widths) for plane in range(width)
    )
    for (field, plane), values in zip(plane_positions, planes):
        entries.view(np.uint8)[field, plane::8] = values
    entries[0] = np.cumsum(entries[0])
    return entries


class ShardedHashTable:
    """Lookup table that maps each hash to ``fields`` integers, stored as one Arrow file per shard.

    The upper 32 bits of a hash select the shard and a sorted bucket of about eight entries within it.
    ``key_dtype`` determines whether the full hash is stored or only its lower 32 bits, which gives a false
    positive rate of two per billion lookups of missing keys. Values are dictionary-encoded.
    """

    def __init__(
        self, prefix: str, shards: int, fields: int, key_dtype: type = np.uint32
    ):
        self.prefix = prefix
        self.shards = shards
        self.fields = fields
        self._stored_as = key_dtype
        self._mapped: dict[int, list[np.ndarray]] = {}

    def write(self, shard: int, hashes: np.ndarray, values: np.ndarray) -> None:
        n_buckets = len(hashes) // _ENTRIES_PER_BUCKET + 1
        buckets = self._bucket_of(hashes, n_buckets)
        keys = hashes.astype(self._stored_as)
        order = stable_argsort(keys)
        order = order[stable_argsort(buckets[order])]
        encoded = pa.array(hash_columns(values)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        distinct_idx = np.empty(len(encoded.dictionary), np.int64)
        distinct_idx[codes] = np.arange(len(codes))
        arrays = {
            "bucket_starts": prefix_sums(
                np.bincount(buckets, minlength=n_buckets)
            ).astype(np.int32),
            "keys": keys[order],
            "value_codes": codes[order].astype(np.min_scalar_type(len(distinct_idx))),
            "values": values[:, distinct_idx]
            .T.ravel()
            .astype(np.min_scalar_type(values.max(initial=0))),
        }
        write_arrays(self._uri(shard), arrays)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the values for ``hashes`` as one row per field, with zeros for missing keys."""
        result = np.zeros((len(hashes), self.fields), np.uint64)
        shard_ids = assign_shards(hashes, self.shards)
        order = np.argsort(shard_ids, kind="stable")
        for start, stop in pairwise([*find_run_starts(shard_ids[order]), len(order)]):
            query_idx = order[start:stop]
            bucket_starts, keys, codes, values = self._shard(
                int(shard_ids[query_idx[0]])
            )
            if not len(keys):
                continue
            buckets = self._bucket_of(hashes[query_idx], len(bucket_starts) - 1)
            lookup_keys = hashes[query_idx].astype(self._stored_as)
            positions = bucket_starts[buckets].astype(np.int64)
            ends = bucket_starts[buckets + 1]
            for power in reversed(range(int((ends - positions).max()).bit_length())):
                probes = positions + (1 << power)
                positions += (
                    (probes < ends) & (keys.take(probes, mode="clip") <= lookup_keys)
                ) * (1 << power)
            hit = (positions < ends) & (
                keys.take(positions, mode="clip") == lookup_keys
            )
            result[query_idx[hit]] = values.take(codes[positions[hit]], axis=0)
        return result.T

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Look up (``owner``, ``hash``) rows and collect the ``entries`` per owner, for :class:`PrefetchedTable`.

        Requests are range-partitioned by shard and owner, so each task memory-maps only a few shards and a hot
        shard is spread across several tasks.
        """

        def look_up_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hashes = batch["hash"].to_numpy().view(np.uint64)
                entries = np.column_stack([hashes, self.look_up(hashes).T]).view(
                    np.int64
                )
                offsets = np.arange(
                    0, entries.size + 1, self.fields + 1, dtype=np.int32
                )
                yield batch.set_column(
                    1, "entry", pa.ListArray.from_arrays(offsets, entries.ravel())
                )

        shard = F.shiftrightunsigned("hash", 32) % self.shards
        by_shard = requests.repartitionByRange(shard, "owner").sortWithinPartitions(
            shard
        )
        results = by_shard.mapInArrow(look_up_batches, "owner long, entry array<long>")
        return results.groupBy("owner").agg(
            F.flatten(F.collect_list("entry")).alias("entries")
        )

    def first_field(self, shard: int) -> np.ndarray:
        """Return the first field of every entry in a shard."""
        *_, codes, values = self._shard(shard)
        return values[codes, 0]

    def _bucket_of(self, hashes: np.ndarray, n_buckets: int) -> np.ndarray:
        return ((hashes >> 32) * n_buckets >> 32).astype(np.int64)

    def _uri(self, shard: int) -> str:
        return f"{self.prefix}-{shard:06d}.arrow"

    def _shard(self, shard: int) -> list[np.ndarray]:
        if shard not in self._mapped:
            if len(self._mapped) >= _MAX_MAPPED_SHARDS:
                self._mapped.popitem()
            *arrays, values = (
                array.to_numpy() for array in memory_map_arrays(self._uri(shard))
            )
            self._mapped[shard] = [*arrays, values.reshape(-1, self.fields)]
        return self._mapped[shard]


class PrefetchedTable:
    """In-memory substitute for :class:`ShardedHashTable` with only the entries fetched for a batch of owners."""

    def __init__(self, entries: pa.ListArray, fields: int):
        rows = entries.flatten().to_numpy().view(np.uint64).reshape(-1, fields + 1)
        rows = rows[stable_argsort(rows[:, 0])]
        self._hashes = rows[:, 0]
        self._values = np.pad(rows[:, 1:], ((0, 1), (0, 0)))

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        return self._values[find_in_sorted(self._hashes, hashes)].T
