from __future__ import annotations

from starmart.llm.rows import select_one_per_hash
from tests.support.spark import collect_sorted, get_physical_plan


def test_deduplicates_before_shuffle_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(3000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    df = df.selectExpr("text", "xxhash64(text) AS node")
    deduplicated_df = select_one_per_hash(
        df, df.filter("text IN ('hot', '1')").select("node"), "node"
    )
    plan = get_physical_plan(deduplicated_df)
    assert plan.index("SortMergeJoin") < plan.index("Aggregate")
    assert collect_sorted(deduplicated_df, "text") == [("1",), ("hot",)]
