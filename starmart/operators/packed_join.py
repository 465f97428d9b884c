"""A variant of ``join_by_range`` for large tables of ids and amounts that shuffles rows as compressed blocks.

Spark's row-based shuffle takes about three times the space of a columnar format for such data. Each packed block
(parcel) holds Parquet-encoded rows of one table for one partition. Spark shuffles the blocks, and each task
deserializes one range at a time.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame

# (destination partition, (join side name, Parquet bytes))
PackedBlock = tuple[int, tuple[str, bytes]]
BlocksBySide = Mapping[str, Sequence[bytes]]

_ROWS = "_rows"
_PACKED_BLOCK_SCHEMA = "partition bigint, side string, content binary"
_PACK_BATCH_SIZE = 500_000
_BATCH_ROWS = 50_000

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PackedJoin:
    """Inner join of a DataFrame to one parent table per integer join key, partitioned by ``_range``.

    The input, whose first column must be an integer id, is shuffled once. Each range receives the parent rows for its
    distinct keys, so a hot key in the input causes no skew. All results reuse the same shuffle files.
    """

    def __init__(self, df: DataFrame, ranges: int, parents: Mapping[str, DataFrame]):
        spark, keys = df.sparkSession, list(parents)
        rows_rdd = _pack_partition(df, _ROWS, ranges).partitionBy(ranges)
        requests_rdd = rows_rdd.mapPartitions(
            partial(_build_lookup_requests, keys, ranges)
        )
        parent_rdds = [
            _pack_partition(
                parent_df.select(key, *parent_df.drop(key).columns), key, ranges
            )
            for key, parent_df in parents.items()
        ]
        by_key_rdd = spark.sparkContext.union([requests_rdd, *parent_rdds]).partitionBy(
            ranges
        )
        responses_rdd = by_key_rdd.mapPartitions(
            partial(_build_lookup_responses, keys)
        ).partitionBy(ranges)
        # Both sides are co-partitioned, so this needs no additional shuffle.
        by_range_rdd = rows_rdd.union(responses_rdd).partitionBy(ranges)

        self._keys, self._by_range = keys, by_range_rdd
        self._types = {
            name: dtype
            for input_df in (*parents.values(), df)
            for name, dtype in input_df.dtypes
        }
        self._parcels = spark.createDataFrame(
            by_range_rdd.map(lambda block: (block[0], *block[1])), _PACKED_BLOCK_SCHEMA
        )

    @cached_property
    def sizes(self) -> dict[int, int]:
        """Joined row count per range, without materializing the join: duplicate parents could exhaust task memory."""
        return dict(
            sorted(
                self._by_range.mapPartitions(
                    partial(_count_joined_rows, self._keys)
                ).collect()
            )
        )

    def select(self, *columns: str) -> DataFrame:
        """Return the given columns of the join result."""
        return self._parcels.mapInArrow(
            partial(_join_and_select, self._keys, list(columns)), self._schema(columns)
        )

    def numbered(self, name: str, columns: Sequence[str]) -> DataFrame:
        """Select ``columns`` and prepend a gapless 1-based row number, ordered by range, then columns, nulls last."""
        starts = dict(zip(self.sizes, accumulate(self.sizes.values(), initial=1)))
        add_row_numbers = partial(
            _join_and_number, self._keys, list(columns), name, starts
        )
        return self._parcels.mapInArrow(
            add_row_numbers, f"`{name}` bigint, {self._schema(columns)}"
        )

    def _schema(self, columns: Sequence[str]) -> str:
        return ", ".join(f"`{name}` {self._types[name]}" for name in columns)


def _pack_partition(df: DataFrame, side: str, partitions: int) -> RDD[PackedBlock]:
    """Serialize a DataFrame into blocks, routed by range for the main input or by join key for a parent table."""

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            blocks = (
                _by_range(table, side)
                if side == _ROWS
                else _partition_by_key(table, side, partitions)
            )
            for partition, (_, payload) in blocks:
                yield pa.record_batch(
                    {"partition": [partition], "side": [side], "content": [payload]}
                )

    return df.mapInArrow(pack_batches, _PACKED_BLOCK_SCHEMA).rdd.map(
        lambda row: (row.partition, (row.side, row.content))
    )


def _build_lookup_requests(
    keys: Sequence[str], partitions: int, parcels: Iterable[PackedBlock]
) -> Iterator[PackedBlock]:
    for range_id, blocks_by_side in _group_by_destination(parcels).items():
        table = _deserialize_table(blocks_by_side[_ROWS], keys)
        for key in keys:
            distinct_keys = table[key].unique()
            request = pa.table(
                {
                    key: distinct_keys,
                    "_range": np.full(len(distinct_keys), range_id, np.int32),
                }
            )
            yield from _partition_by_key(request, f"_wanted_{key}", partitions)


def _build_lookup_responses(
    keys: Sequence[str], parcels: Iterable[PackedBlock]
) -> Iterator[PackedBlock]:
    for blocks_by_side in _group_by_destination(parcels).values():
        for key in keys:
            if blocks_by_side[key] and (requests := blocks_by_side[f"_wanted_{key}"]):
                yield from _by_range(
                    _inner_join(
                        _deserialize_table(requests),
                        _deserialize_table(blocks_by_side[key]),
                        key,
                    ),
                    key,
                )


def _count_joined_rows(
    keys: Sequence[str], parcels: Iterable[PackedBlock]
) -> Iterator[tuple[int, int]]:
    for range_id, blocks_by_side in _get_joinable_ranges(keys, parcels):
        table = _deserialize_table(blocks_by_side[_ROWS], keys)
        fan_out = np.ones(table.num_rows, np.int64)
        for key in keys:
            parent_keys, key_counts = (
                _deserialize_table(blocks_by_side[key], [key])[key]
                .value_counts()
                .flatten()
            )
            fan_out *= (
                key_counts.take(pc.index_in(table[key], parent_keys))
                .fill_null(0)
                .to_numpy()
            )
        yield range_id, int(fan_out.sum())


def _join_and_select(
    keys: Sequence[str], columns: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, table in _join_ranges(keys, columns, batches):
        yield from table.to_batches(_BATCH_ROWS)


def _join_and_number(
    keys: Sequence[str],
    columns: list[str],
    name: str,
    starts: Mapping[int, int],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for range_id, table in _join_ranges(keys, columns, batches):
        sort_indices = pc.sort_indices(
            table, [(column, "ascending") for column in columns]
        )
        for offset in range(0, table.num_rows, _BATCH_ROWS):
            chunk = table.take(sort_indices.slice(offset, _BATCH_ROWS))
            row_numbers = (
                np.arange(chunk.num_rows, dtype=np.int64) + starts[range_id] + offset
            )
            yield from chunk.add_column(0, name, pa.array(row_numbers)).to_batches()


def _join_ranges(
    keys: Sequence[str], columns: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, pa.Table]]:
    blocks = (
        (row["partition"], (row["side"], row["content"]))
        for batch in batches
        for row in batch.to_pylist()
    )
    for range_id, blocks_by_side in _get_joinable_ranges(keys, blocks):
        table = _deserialize_table(blocks_by_side[_ROWS], [*keys, *columns])
        for key in keys:
            table = _inner_join(
                table, _deserialize_table(blocks_by_side[key], [key, *columns]), key
            )
        table = table.select(columns).combine_chunks()
        yield range_id, table


def _inner_join(table: pa.Table, parent_table: pa.Table, key: str) -> pa.Table:
    return table.join(parent_table, key, join_type="inner", use_threads=False)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= _PACK_BATCH_SIZE:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _by_range(table: pa.Table, side: str) -> Iterator[PackedBlock]:
    return _parcels(table.drop_columns("_range"), side, table["_range"].to_numpy())


def _partition_by_key(
    table: pa.Table, side: str, partitions: int
) -> Iterator[PackedBlock]:
    """Hash-partition by the first column, keeping spans of 1,024 consecutive keys together for better compression."""
    table = table.filter(table[0].is_valid())
    key_spans = (table[0].to_numpy() >> 10).astype(np.uint64)
    hashes = (key_spans * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
    return _parcels(table, side, hashes.astype(np.int64) % partitions)


def _parcels(
    table: pa.Table, side: str, partition_ids: np.ndarray
) -> Iterator[PackedBlock]:
    """Serialize one block per destination partition, sorted by the first column for efficient delta encoding."""
    column_types = zip(table.column_names, table.schema.types)
    numeric_cols = [
        name
        for name, dtype in column_types
        if pa.types.is_integer(dtype) or pa.types.is_decimal(dtype)
    ]
    encodings = dict.fromkeys(numeric_cols, "BYTE_STREAM_SPLIT") | {
        table.column_names[0]: "DELTA_BINARY_PACKED"
    }
    sort_indices = np.lexsort((table[0].to_numpy(), partition_ids))
    partitions, offsets, row_counts = np.unique(
        partition_ids[sort_indices], return_index=True, return_counts=True
    )
    table = table.take(sort_indices)
    for partition, offset, row_count in zip(partitions.tolist(), offsets, row_counts):
        sink = pa.BufferOutputStream()
        pq.write_table(
            table.slice(offset, row_count),
            sink,
            compression="zstd",
            column_encoding=encodings,
            use_dictionary=[
                name for name in table.column_names if name not in encodings
            ],
            write_statistics=False,
            store_schema=False,
        )
        yield partition, (side, sink.getvalue().to_pybytes())


def _group_by_destination(parcels: Iterable[PackedBlock]) -> dict[int, BlocksBySide]:
    blocks_by_partition = defaultdict(lambda: defaultdict(list))
    for partition, (side, payload) in parcels:
        blocks_by_partition[partition][side].append(payload)
    return blocks_by_partition


def _get_joinable_ranges(
    keys: Sequence[str], parcels: Iterable[PackedBlock]
) -> list[tuple[int, BlocksBySide]]:
    """Return the ranges that received rows from every parent table. The inner join is empty for the rest."""
    return [
        (range_id, blocks_by_side)
        for range_id, blocks_by_side in _group_by_destination(parcels).items()
        if all(blocks_by_side[key] for key in keys)
    ]


def _deserialize_table(
    payloads: Sequence[bytes], columns: Collection[str] | None = None
) -> pa.Table:
    """Read one table's blocks into an Arrow table, optionally selecting ``columns``. Missing columns are ignored."""
    files = [pq.ParquetFile(pa.BufferReader(payload)) for payload in payloads]
    selected_cols = [
        name
        for name in files[0].schema_arrow.names
        if columns is None or name in columns
    ]
    return pa.concat_tables(
        file.read(selected_cols, use_threads=False) for file in files
    )
