"""Tests that table storage layouts reduce shuffles, scanned rows and Spark jobs."""

from random import Random

import pytest

from foldwright.plans.baskets import duckdb_sql as basket_sql
from foldwright.plans.baskets.history import join_orders
from foldwright.plans.baskets.inputs import read_lines, read_orders
from foldwright.plans.baskets.statistics import user_product_stats
from foldwright.plans.baskets.storage import order_contents, write_bucketed_tables
from foldwright.plans.questions.inputs import read_scores
from foldwright.sources import keyed_table
from foldwright.sources.keyed_table import KeyedTable
from foldwright.sources.point_reads import PAGE_ROWS
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    write_files,
)


def test_co_bucketed_tables_join_without_shuffle(spark, small, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    output_dir = str(tmp_path / "it's a store")
    bucketed_path = write_bucketed_tables(spark, small, output_dir, buckets=5)
    unbucketed_df, bucketed_df = (
        join_orders(read_lines(spark, location), read_orders(spark, location))
        for location in (small, bucketed_path)
    )
    assert "Exchange" in get_physical_plan(unbucketed_df)
    assert "Exchange" not in get_physical_plan(bucketed_df) + get_physical_plan(
        order_contents(spark, bucketed_path)
    )
    assert collect_sorted_rows(bucketed_df) == collect_sorted_rows(unbucketed_df)
    assert_matches_sql(
        user_product_stats(spark, bucketed_path), small, basket_sql.USER_PRODUCT_STATS
    )
    assert write_bucketed_tables(spark, small, output_dir, buckets=5).endswith(
        bucketed_path
    )
    assert spark.catalog.listTables() == []


def count_scanned_rows(df) -> int:
    """Count the rows output by the Parquet scans of an already collected DataFrame."""
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [scans.apply(i) for i in range(scans.size())]
    parquet_scans = [scan for scan in scans if "parquet" in scan.nodeName()]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


def test_point_lookups_scan_bounded_rows_as_table_grows(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.enabled": "false"})
    keys = sorted(Random(0).sample(range(200_000), 200))
    scanned_row_counts = []
    for num_rows in (200_000, 800_000):
        table = KeyedTable(
            spark, str(tmp_path / str(num_rows)), "key BIGINT, n BIGINT", ["key"]
        )
        table.upsert(spark.range(num_rows).selectExpr("id AS key", "-id AS n"), "all")
        matched_df = table.matching(
            spark.createDataFrame([(key,) for key in keys], "key long")
        )
        assert collect_sorted_rows(matched_df) == [(key, -key) for key in keys]
        scanned_row_counts.append(count_scanned_rows(matched_df))
    assert 200 <= min(scanned_row_counts) and max(
        scanned_row_counts
    ) <= 2 * PAGE_ROWS * len(keys)


@pytest.mark.parametrize("most", [10, 5000], ids=["by_bucket", "by_page"])
def test_bucket_and_page_reads_return_latest_rows(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(keyed_table, "MAX_PUSHED_KEYS", most)
    monkeypatch.setattr(keyed_table, "PAGE_BYTES", 1)
    monkeypatch.setattr(keyed_table, "KEYS_PER_SCAN", 25)
    table = KeyedTable(
        spark, str(tmp_path), "name STRING, day INT, n BIGINT", ["name", "day"]
    )
    df = spark.range(20_000).selectExpr(
        "string(id DIV 2) name", "int(id % 2) day", "1L n"
    )
    table.upsert(df, "all")
    for batch_id in ("second", "third"):
        table.merge(df.filter("name % 150 = 0 AND day = 1"), batch_id, {"n": "sum(n)"})
    assert collect_sorted_rows(table.read().groupBy("n").count()) == [
        (1, 19_933),
        (3, 67),
    ]


def test_job_and_scan_counts_do_not_grow_with_model_count(spark, tmp_path):
    sc, costs = spark.sparkContext, []
    for num_models in (80, 500):
        csv_templates = (
            "test_id,is_duplicate\n{},0.5\n",
            "probability,pair_id\n0.5,{}\n",
        )
        files = {
            f"m+{n} 5%.csv": csv_templates[n % 2].format(n) for n in range(num_models)
        }
        sc.setJobGroup(f"models{num_models}", "reading a folder")
        scores_df = read_scores(spark, write_files(tmp_path / str(num_models), files))
        assert collect_sorted_rows(scores_df) == [
            (n, f"m+{n} 5%", 0.5) for n in range(num_models)
        ]
        sc.setLocalProperty("spark.jobGroup.id", None)
        job_ids = sc.statusTracker().getJobIdsForGroup(f"models{num_models}")
        costs.append(
            (len(job_ids), get_physical_plan(scores_df.select("*")).count(") Scan csv"))
        )
    assert costs[0] == costs[1] and costs[1][1] == 2
