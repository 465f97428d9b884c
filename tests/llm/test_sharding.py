from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from starmart.llm.sharding import HashRing, assign_shards, stored_size
from tests.llm.samples import make_df_with_conflicting_columns, generate_text
from tests.support.spark import collect_rows, collect_sorted, get_physical_plan

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_assignment_matches_sequential_batch_insertion(spark):
    num_shards, slack, num_keys = 5, 0.01, 1500
    docs_df = spark.range(num_keys).selectExpr("id AS doc_id", "string(id) AS text")
    batches = defaultdict(list)
    for doc_id, ring_position, batch_id in collect_rows(
        docs_df, "doc_id", "xxhash64(text)", "pmod(xxhash64(xxhash64(text)), 4000)"
    ):
        batches[batch_id].append((doc_id, ring_position))
    nodes = HashRing(spark, num_shards, 2).nodes
    loads = Counter()
    expected = {}
    for _, batch in sorted(batches.items()):
        full_shards = {
            shard
            for shard, load in loads.items()
            if load >= (1 + slack) * (num_keys / num_shards)
        }
        for doc_id, ring_position in batch:
            start_index = bisect_left(nodes, (ring_position,))
            expected[doc_id] = next(
                shard
                for _, shard in nodes[start_index:] + nodes
                if shard not in full_shards
            )
            loads[expected[doc_id]] += 1
    sharded_df = assign_shards(
        docs_df, num_shards, lit(1), virtual_nodes=2, slack=slack
    )
    assert dict(
        collect_rows(sharded_df, "doc_id", "shard")
    ) == expected and "Python" not in get_physical_plan(sharded_df)


def test_shard_loads_are_bounded_with_hot_keys_and_edge_case_rows(spark):
    rng = Random(1)
    texts = [generate_text(rng, rng.randint(1, 20)) for _ in range(1000)]
    rows = [
        *enumerate(texts * 2),
        *((doc_id, "hot " * 18) for doc_id in range(2000)),
        *[(7, "same row" * 9)] * 2000,
    ]
    rows += [(None, None), (None, ""), (None, "é" * 5000)]
    sharded_rows = assign_shards(
        make_df_with_conflicting_columns(spark, rows), 4, stored_size("text")
    ).collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    shards = [[row for row in sharded_rows if row.shard == shard] for shard in range(4)]
    loads = [
        sum(len((row.text or "").encode()) + 1 for row in shard) for shard in shards
    ]
    assert max(loads) <= 1.005 * sum(loads) / 4
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard))) for shard in shards
    )
    assert len(
        {(row.text, row.shard) for row in sharded_rows if row.text in set(texts)}
    ) == len(set(texts))


def test_adding_a_shard_reassigns_few_rows(spark):
    docs_df = spark.range(4000).selectExpr("id AS doc_id", "string(id) AS text")
    before, after = (
        set(collect_rows(assign_shards(docs_df, num_shards, lit(1)), "doc_id", "shard"))
        for num_shards in (5, 6)
    )
    assert len(before - after) / 4000 < 1.5 / 6


def test_keep_order_assigns_slots_in_source_order(spark, tmp_path):
    docs_df = spark.range(600, numPartitions=5).selectExpr(
        "id AS doc_id", "repeat('x', id) AS text"
    )
    docs_df.write.parquet(f"{tmp_path}/in")
    sharded_df = assign_shards(
        spark.read.parquet(f"{tmp_path}/in"), 3, stored_size("text"), keep_order=True
    )
    rows_by_slot = [
        (shard, doc_id)
        for shard, _, doc_id in collect_sorted(sharded_df, "shard", "slot", "doc_id")
    ]
    assert len(rows_by_slot) == 600 and rows_by_slot == sorted(rows_by_slot)


def test_keep_order_handles_part_numbers_over_five_digits(spark, tmp_path):
    part_numbers = [9, 20_000, 99_999, 100_000, 1_000_000]
    for part in part_numbers:
        pq.write_table(
            pa.table({"doc_id": [part], "text": [str(part)]}),
            tmp_path / f"part-{part:05}-c000.parquet",
        )
    sharded_df = assign_shards(
        spark.read.parquet(str(tmp_path)), 1, lit(1), keep_order=True
    )
    assert collect_sorted(sharded_df, "slot", "doc_id") == list(enumerate(part_numbers))


def test_handles_empty_input(spark):
    assert (
        assign_shards(
            make_df_with_conflicting_columns(spark, []), 16, stored_size("text")
        ).collect()
        == []
    )
