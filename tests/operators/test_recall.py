from __future__ import annotations

import pytest

from starmart.operators.joins import semi_join_history
from tests.support.spark import count_shuffled_rows


@pytest.mark.usefixtures("as_if_large")
def test_semi_join_history_prunes_rows_before_shuffle_for_sparse_ids(spark):
    matched_df = semi_join_history(
        spark.range(100_000), spark.range(0, 100_000, 1000), "id"
    )
    assert sorted(row.id for row in matched_df.collect()) == list(
        range(0, 100_000, 1000)
    )
    assert 0 < count_shuffled_rows(matched_df) < 2000
