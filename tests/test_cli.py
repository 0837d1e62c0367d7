"""CLI tests, run in the shared test Spark session."""

import pytest

from filingdesk.cli import main
from filingdesk.jobs.curation import curated_table
from filingdesk.jobs.reporting import report_table
from filingdesk.sources.page_folder import write_page_folder
from tests.support.compare import to_sorted_tuples
from tests.support.rows import make_frame, make_run_pages, trade


@pytest.fixture
def command(warehouse):
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root])


def test_builds_digest_and_report_from_raw_pages(spark, command, warehouse, tmp_path):
    pages = make_run_pages(
        "2024-06-25 09:00", [trade("DEAR", value=500, cost=1234.5), trade("AAA")]
    )
    write_page_folder(make_frame(spark, "page_snapshots", pages), str(tmp_path / "raw"))
    daily_run_args = [
        "daily-run",
        "--run-time",
        "2024-06-25T11:00+02:00",
        "--grouped-prices",
    ]

    assert command("init", "--run-date", "2024-06-25") == 0
    assert command("import-pages", "--folder", tmp_path / "raw") == 0
    assert command(*daily_run_args, "--link-host", "q.example") == 0
    assert command(*daily_run_args) == 1
    assert (
        "https://q.example/"
        in to_sorted_tuples(warehouse.outbox.read(), "seq", "text")[1][1]
    )
    assert command("publish", "--day", "2024-06-23") == 1

    query_args = [
        "query",
        "yesterday_top_buy",
        "--data",
        warehouse.root,
        "--set",
        "length=1",
    ]
    assert (
        main(
            [
                *query_args,
                "--set",
                "run_date=2024-06-25",
                "--output",
                str(tmp_path / "top"),
            ]
        )
        == 0
    )
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "top"))) == [
        (1, "DEAR", 500)
    ]

    query_args = [
        "query",
        "buy_tickers",
        "--data",
        warehouse.root,
        "--set",
        "day=2024-06-23",
    ]
    assert main([*query_args, "--output", str(tmp_path / "quiet")]) == 0
    assert spark.read.parquet(str(tmp_path / "quiet")).isEmpty()


def test_lists_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("daily_run ") for line in lines)
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    "arguments", [["nonesuch"], ["daily_top_buy", "--set", "nonesuch=1"]]
)
def test_rejects_unknown_queries_and_parameters(arguments):
    with pytest.raises(SystemExit, match="nonesuch"):
        main(["query", *arguments, "--data", "unused"])
