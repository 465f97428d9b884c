from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from starmart.llm.shard_files import write_shards
from starmart.llm.sharding import assign_shards, stored_size
from tests.llm.samples import make_df_with_conflicting_columns
from tests.support.spark import collect_sorted

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_shard_files_contain_all_rows_in_slot_order(spark, tmp_path):
    rows = [
        *((doc_id, "é" * doc_id) for doc_id in range(200)),
        (None, None),
        (5, "twice"),
        (5, "twice"),
    ]
    sharded_df = assign_shards(
        make_df_with_conflicting_columns(spark, rows), 3, stored_size("text")
    )
    manifest_df = write_shards(
        sharded_df, f"{tmp_path}/shards", stored_size("text"), rows_per_file=25
    )
    row_counts, next_slot = Counter(), Counter()
    for shard, first_slot, n_rows, size, path in collect_sorted(
        manifest_df, "shard", "first_slot", "n_rows", "size", "file"
    ):
        file_data = pq.read_table(path, columns=["doc_id", "text", "slot"]).to_pydict()
        assert first_slot == next_slot[shard] and n_rows <= 25
        assert file_data["slot"] == list(range(first_slot, first_slot + n_rows))
        assert size == sum(len((text or "").encode()) + 1 for text in file_data["text"])
        next_slot[shard] += n_rows
        row_counts.update(zip(file_data["doc_id"], file_data["text"], strict=True))
    assert row_counts == Counter(rows)


def test_handles_empty_input_and_rejects_existing_output_path(spark, tmp_path):
    sharded_df = spark.createDataFrame([], "text string, shard int, slot long")
    assert (
        write_shards(sharded_df, f"{tmp_path}/shards", stored_size("text")).collect()
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(sharded_df, f"{tmp_path}/shards", stored_size("text"))
