"""Command-line interface. A command exits with status 1 if it reports a failure."""

import inspect
import logging
import typing
from argparse import ArgumentParser, Namespace
from collections import defaultdict
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from filingdesk.catalog import find_queries
from filingdesk.functions.links import DEFAULT_LINKS, LinkStyle
from filingdesk.jobs import (
    curation,
    cycle,
    history,
    loading,
    merging,
    publishing,
    repair,
    reporting,
    transfers,
)
from filingdesk.plans.ingest.records import STRICT, IngestRules
from filingdesk.session import build_session
from filingdesk.sources import inputs
from filingdesk.sources.database import CONNECTIONS, DatabaseTable
from filingdesk.sources.warehouse import Warehouse
from filingdesk.streaming.runs import DailyCycle
from filingdesk.workspace import scratch_scope

_VALUE_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    str: str,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with nullcontext() if options.command is _list else scratch_scope(_get_session()):
        return 1 if options.command(options) else 0


def _init(options: Namespace) -> None:
    """Create the trade store and load log, and optionally import historical trades."""
    warehouse = _get_warehouse(options)
    warehouse.initialise(options.run_date)
    if options.data:
        history.import_history(
            inputs.read_trades(warehouse.spark, options.data), warehouse
        )


def _import_pages(options: Namespace) -> None:
    """Import a folder of raw HTML files into the warehouse's page archive."""
    transfers.import_page_folder(options.folder, _get_warehouse(options))


def _import_trades(options: Namespace) -> None:
    """Import missing filing days from a relational database."""
    transfers.import_trades(_get_database_table(options), _get_warehouse(options))


def _daily_run(options: Namespace) -> bool:
    """Load the previous day's trades from one run's pages and publish the digest."""
    warehouse = _get_warehouse(options)
    run_time = cycle.to_utc(options.run_time)
    pages = _read_pages(options, warehouse, run_time.date())
    result = cycle.run_day(
        pages,
        warehouse,
        run_time,
        _build_ingest_rules(options),
        _build_link_style(options),
    )
    return result.failure is not None


def _backfill(options: Namespace) -> None:
    """Load and publish every filing day in a page archive that has not been loaded yet."""
    warehouse = _get_warehouse(options)
    cycle.backfill(
        _read_pages(options, warehouse),
        warehouse,
        _build_ingest_rules(options),
        _build_link_style(options),
    )


def _follow(options: Namespace) -> None:
    """Stream runs from a landing folder through the daily pipeline."""
    job = DailyCycle(
        _get_warehouse(options),
        _build_ingest_rules(options),
        _build_link_style(options),
    )
    job.start(options.landing, options.interval).awaitTermination()


def _load_batches(options: Namespace) -> bool:
    """Load staged batches in order. Each batch is all-or-nothing."""
    outcomes = loading.load_batches(*_read_staged(options), _get_warehouse(options))
    return any(
        outcome.status not in (loading.LOADED, loading.EMPTY) for outcome in outcomes
    )


def _reload_days(options: Namespace) -> None:
    """Overwrite filing-day partitions from their latest staged batch and refresh their digests."""
    warehouse = _get_warehouse(options)
    changed = merging.reload_days(*_read_staged(options), warehouse)
    publishing.refresh_days(
        warehouse.trades.partitions_of(changed), warehouse, _build_link_style(options)
    )


def _merge_late(options: Namespace) -> None:
    """Insert staged trades missing from the store and refresh the affected days' digests."""
    warehouse = _get_warehouse(options)
    staged = inputs.read_staged_trades(warehouse.spark, options.data)
    merging.merge_late_trades(staged, warehouse)
    # Refresh all staged days, in case an earlier attempt merged them but failed before this step.
    days = warehouse.trades.partitions_of(staged.dropna(subset="notification_day"))
    publishing.refresh_days(days, warehouse, _build_link_style(options))


def _repair(options: Namespace) -> None:
    """Deduplicate days that were loaded twice and refresh their digests."""
    warehouse = _get_warehouse(options)
    changed = repair.repair_doubled_days(warehouse)
    publishing.refresh_days(
        warehouse.trades.partitions_of(changed), warehouse, _build_link_style(options)
    )


def _publish(options: Namespace) -> bool:
    """Write the digests for one or all stored days to the outbox."""
    warehouse = _get_warehouse(options)
    if options.day:
        return bool(
            publishing.publish_days(
                [options.day], warehouse, _build_link_style(options)
            )
        )
    return bool(
        publishing.publish(
            warehouse.trades.read(), warehouse, _build_link_style(options)
        )
    )


def _report(options: Namespace) -> None:
    """Save all six reports for the day before the run date."""
    warehouse = _get_warehouse(options)
    reporting.save_reports(
        _read_stored_trades(options, warehouse), warehouse, options.run_date
    )


def _curate(options: Namespace) -> None:
    """Rebuild the curated trades table and quarantine rejected rows."""
    warehouse = _get_warehouse(options)
    curation.curate(_read_stored_trades(options, warehouse), warehouse)


def _export(options: Namespace) -> None:
    """Sync the trade store to a relational database table."""
    warehouse = _get_warehouse(options)
    transfers.export_trades(
        warehouse.trades.read(), _get_database_table(options), warehouse
    )


def _list(options: Namespace) -> None:
    """List the available queries."""
    for name, query in sorted(find_queries().items()):
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def _query(options: Namespace) -> None:
    """Run a query on a data folder or a warehouse."""
    query = find_queries().get(options.name)
    if query is None:
        raise SystemExit(
            f"there is no query called {options.name}; see the list command"
        )
    parameters = dict(_parse_parameter(query, setting) for setting in options.set)
    result = query(_get_session(), options.data, **parameters)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _parse_parameter(query: Callable, setting: str) -> tuple[str, object]:
    """Parse ``name=value`` using the query's type hint for that parameter."""
    name, _, raw_value = setting.partition("=")
    type_hint = typing.get_type_hints(query).get(name)
    for value_type in typing.get_args(type_hint) or [type_hint]:
        if value_type in _VALUE_PARSERS:
            return name, _VALUE_PARSERS[value_type](raw_value)
    raise SystemExit(f"{query.__name__} has no parameter {name} that can be set here")


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _get_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(_get_session(), options.warehouse)


def _get_database_table(options: Namespace) -> DatabaseTable:
    return DatabaseTable(
        _get_session(), options.url, options.table, connections=options.connections
    )


def _read_pages(
    options: Namespace, warehouse: Warehouse, fetch_day: date | None = None
) -> DataFrame:
    if options.data:
        return inputs.read_pages(warehouse.spark, options.data)
    archive = transfers.page_archive(warehouse)
    return archive.read_partitions([fetch_day]) if fetch_day else archive.read()


def _read_stored_trades(options: Namespace, warehouse: Warehouse) -> DataFrame:
    return inputs.read_trades(warehouse.spark, options.data or warehouse.root)


def _read_staged(options: Namespace) -> tuple[DataFrame, DataFrame]:
    spark, data_dir = _get_session(), options.data
    return inputs.read_staged_batches(spark, data_dir), inputs.read_staged_trades(
        spark, data_dir
    )


def _build_ingest_rules(options: Namespace) -> IngestRules:
    return IngestRules(
        options.skip_rows,
        options.grouped_prices,
        options.roll_year,
        options.include_midnight,
    )


def _build_link_style(options: Namespace) -> LinkStyle:
    return LinkStyle(options.link_host, options.link_label, options.escape_tickers)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="filingdesk", description="Insider-trading jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    parent_parsers = _build_parent_parsers()

    def add_command(name: str, handler: Callable, *groups: str) -> ArgumentParser:
        parents = [parent_parsers[group] for group in groups]
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        return subparser

    init = add_command("init", _init, "warehouse")
    init.add_argument(
        "--run-date", type=date.fromisoformat, required=True, help="of the first run"
    )
    init.add_argument("--data", help="data folder with a history of trades")
    import_pages = add_command("import-pages", _import_pages, "warehouse")
    import_pages.add_argument(
        "--folder", required=True, help="folder of raw HTML files"
    )
    add_command("import-trades", _import_trades, "warehouse", "database")

    daily_run = add_command(
        "daily-run", _daily_run, "warehouse", "pages", "rules", "links"
    )
    daily_run.add_argument(
        "--run-time", type=datetime.fromisoformat, required=True, help="in UTC"
    )
    add_command("backfill", _backfill, "warehouse", "pages", "rules", "links")
    follow = add_command("follow", _follow, "warehouse", "rules", "links")
    follow.add_argument("--landing", required=True, help="folder in which runs arrive")
    follow.add_argument(
        "--interval", help="keep running and look this often, as in '5 minutes'"
    )

    add_command("load-batches", _load_batches, "warehouse", "staged")
    add_command("reload-days", _reload_days, "warehouse", "staged", "links")
    add_command("merge-late", _merge_late, "warehouse", "staged", "links")
    add_command("repair", _repair, "warehouse", "links")
    publish = add_command("publish", _publish, "warehouse", "links")
    publish.add_argument(
        "--day", type=date.fromisoformat, help="filing day; default: all"
    )
    report = add_command("report", _report, "warehouse", "store")
    report.add_argument("--run-date", type=date.fromisoformat, required=True)
    add_command("curate", _curate, "warehouse", "store")
    add_command("export", _export, "warehouse", "database")

    add_command("list", _list)
    query = add_command("query", _query)
    query.add_argument("name")
    query.add_argument("--data", required=True, help="data folder or warehouse root")
    query.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="parameter"
    )
    query.add_argument(
        "--output", help="new folder for the whole result; default: show its start"
    )
    return parser


def _build_parent_parsers() -> dict[str, ArgumentParser]:
    """Build a parent parser for each group of options shared between commands."""
    parsers = defaultdict(lambda: ArgumentParser(add_help=False))

    def add(group: str, flag: str, help_text: str, **kwargs: object) -> None:
        parsers[group].add_argument(flag, help=help_text, **kwargs)

    add("warehouse", "--warehouse", "root folder of the jobs' tables", required=True)
    add("staged", "--data", "data folder with the staged tables", required=True)
    add("pages", "--data", "data folder with the pages; default: the warehouse")
    add("store", "--data", "data folder with the trades; default: the warehouse")
    add("database", "--url", "JDBC URL of the database", required=True)
    add("database", "--table", "name of the database table", default="trades")
    add(
        "database",
        "--connections",
        "tasks that use it at once",
        type=int,
        default=CONNECTIONS,
    )
    add(
        "rules",
        "--skip-rows",
        "header rows per page",
        type=int,
        default=STRICT.skip_rows,
    )
    add("rules", "--grouped-prices", "allow commas in prices", action="store_true")
    add("rules", "--roll-year", "keep filings across New Year", action="store_true")
    add(
        "rules",
        "--include-midnight",
        "keep filings stamped 12:00 AM",
        action="store_true",
    )
    add("links", "--link-host", "host of the quote site", default=DEFAULT_LINKS.host)
    add(
        "links",
        "--link-label",
        "text of the screener link",
        default=DEFAULT_LINKS.label,
    )
    add("links", "--escape-tickers", "escape tickers in links", action="store_true")
    return dict(parsers)
