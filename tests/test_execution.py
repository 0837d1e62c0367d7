"""Tests for physical plan and scratch directory properties that matter on a cluster."""

import re
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from filingdesk.catalog import find_queries
from filingdesk.jobs.cycle import backfill
from filingdesk.operators.joins import broadcast_if_small, lookup_join
from filingdesk.plans.audit.batches import count_stored_trade_copies
from filingdesk.plans.reports.daily import daily_top_buy, yesterday_top_buy
from filingdesk.sources.inputs import read_staged_trades, read_trades
from filingdesk.streaming.runs import DailyCycle
from filingdesk.streaming.trades import DailyTotals, SlidingLeaders
from filingdesk.workspace import shared_folder
from tests.support.compare import list_data_files, to_sorted_tuples
from tests.support.plans import recorded_plans
from tests.support.rows import day, make_frame, make_run_pages, trade, make_trades_frame
from tests.support.sessions import FORCE_SHUFFLE_SETTINGS

REPORTS = {
    name: query
    for name, query in find_queries().items()
    if re.match(
        r"filingdesk\.plans\.(reports|signals|ingest\.(records|quality))",
        query.__module__,
    )
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def tiny_partitions(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_cross_joins(spark, sample_dir, plan_of, name):
    plan = plan_of(REPORTS[name](spark, sample_dir))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def test_ranking_uses_one_pruned_scan_and_limits_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(daily_top_buy(spark, sample_dir))
    (columns,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert columns.count(":") == 4
    assert "row_number(), 20, Partial" in plan


def test_report_date_filter_is_pushed_down_to_unpartitioned_table(
    spark, sample_dir, plan_of
):
    plan = plan_of(yesterday_top_buy(spark, sample_dir))
    assert re.search(r"PushedFilters: .*LessThan\(notification_date", plan)


def test_report_date_filter_prunes_warehouse_partitions(spark, warehouse, plan_of):
    warehouse.trades.append(
        make_trades_frame(spark, [trade(), trade("OLD", filed="2024-06-20 10:00")])
    )
    report = yesterday_top_buy(spark, warehouse.root, day("2024-06-25"))
    assert re.search(r"PartitionFilters: .*= 2024-06-24", plan_of(report))
    assert to_sorted_tuples(report) == [(1, "AAA", 100)]


@pytest.mark.parametrize(
    "name",
    ["daily_type_totals", "daily_relationship_totals", "buy_tickers", "sale_tickers"],
)
def test_single_day_report_prunes_partitions(spark, warehouse, plan_of, name):
    warehouse.trades.append(
        make_trades_frame(spark, [trade(), trade("OLD", filed="2024-06-20 10:00")])
    )
    report = REPORTS[name](spark, warehouse.root, day=day("2024-06-24"))
    assert re.search(r"PartitionFilters: .*= 2024-06-24", plan_of(report))


@pytest.mark.usefixtures("spread_out")
def test_digest_scans_trades_once_and_limits_before_shuffle(spark, sample_dir, plan_of):
    with recorded_plans() as plans:
        plans.append(plan_of(REPORTS["daily_digest"](spark, sample_dir)))
    assert "".join(plans).count("ReadSchema:") == 1
    assert "row_number(), 20, Partial" in plans[-1]


@pytest.mark.usefixtures("spread_out")
def test_stored_trades_are_filtered_before_counting_duplicates(
    spark, sample_dir, plan_of
):
    duplicate_counts = count_stored_trade_copies(
        read_staged_trades(spark, sample_dir), read_trades(spark, sample_dir)
    )
    plan = plan_of(duplicate_counts, "simple")
    assert plan.rindex("HashAggregate") < plan.index("LeftSemi")


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize("streamed", [False, True])
def test_no_html_is_shuffled(spark, warehouse, streamed):
    pages = make_frame(
        spark, "page_snapshots", make_run_pages("2024-06-25 09:00", [trade()])
    )
    with recorded_plans() as plans:
        if streamed:
            DailyCycle(warehouse).replay([pages])
        else:
            backfill(pages, warehouse)
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", "".join(plans))
    assert shuffle_inputs and not any("html" in columns for columns in shuffle_inputs)
    assert sum("MapInArrow" in plan for plan in plans) == 1


def test_sliding_leaders_micro_batch_reads_only_window_partitions(spark, warehouse):
    job = SlidingLeaders(warehouse, days=2)
    micro_batches = [
        make_trades_frame(spark, [trade(filed=f"2024-0{n}-10 10:00")]) for n in (1, 6)
    ]
    with patch.object(
        job.flows, "_read_folders", wraps=job.flows._read_folders
    ) as read_spy:
        job.replay(micro_batches)
    assert sorted(folder[-5:] for folder in read_spy.call_args.args[0]) == [
        "06-09",
        "06-10",
        "06-11",
    ]


def test_micro_batches_and_jobs_clean_up_scratch_files(spark, warehouse):
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    paths_before = set(shared_dir.iterdir())
    DailyTotals(warehouse).replay([make_trades_frame(spark, [trade()])] * 3)
    backfill(
        make_frame(
            spark, "page_snapshots", make_run_pages("2024-06-25 09:00", [trade()])
        ),
        warehouse,
    )
    assert set(shared_dir.iterdir()) <= paths_before
    assert not list(Path(warehouse.root).glob("*/_rewrites/*"))


@pytest.mark.parametrize(("row_bytes", "is_broadcast"), [(10, True), (11, False)])
def test_broadcasts_only_tables_within_size_limit(
    spark, settings, plan_of, row_bytes, is_broadcast
):
    settings({**FORCE_SHUFFLE_SETTINGS, "spark.filingdesk.broadcastBytes": "50"})
    joined = spark.range(100).join(broadcast_if_small(spark.range(5), row_bytes), "id")
    assert ("BroadcastHashJoin" in plan_of(joined)) == is_broadcast


def test_cells_are_parsed_once_and_codegen_stays_under_jit_limit(
    spark, sample_dir, plan_of
):
    trades = REPORTS["lenient_ingest"](spark, sample_dir)
    assert plan_of(trades).count("[AP]M") == 1
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(trades, "codegen"))
    assert max(map(int, method_sizes)) < 8000


@pytest.mark.usefixtures("tiny_partitions")
def test_lookup_join_splits_skewed_partition(spark, plan_of):
    id_col = F.col("id")
    df = spark.range(0, 100_000, 1, 8).withColumn(
        "key", (id_col % 2 == 0).cast("int") * id_col
    )
    joined = lookup_join(df, df.groupBy("key").agg(F.max("id").alias("last")), ["key"])
    assert len(joined.collect()) == 100_000
    assert "skew=true" in plan_of(joined)


@pytest.mark.usefixtures("tiny_partitions")
def test_skewed_partition_is_written_by_multiple_tasks_with_unique_ids(
    spark, warehouse
):
    (row,) = make_trades_frame(spark, [trade()]).drop("id", "value").collect()
    constants = [F.lit(value).alias(name) for name, value in row.asDict().items()]
    warehouse.trades.append(
        spark.range(0, 50_000, 1, 8).toDF("value").select("*", *constants)
    )
    assert len(list_data_files(warehouse.trades.path)) > 4
    assert warehouse.trades.read().select("id").distinct().count() == 50_000


def test_scratch_dir_is_stable_and_under_checkpoint_dir(spark):
    assert shared_folder(spark).startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    )
    assert shared_folder(spark) == shared_folder(spark)


def cluster_session(checkpoint_dir):
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = cluster_session("hdfs:///shared")
    shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session(None))
