"""Run one of the warehouse's jobs. The exit code is 1 if a step or a data test fails."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dashboard import panels
from tillhouse.dashboard.preview import build_overview
from tillhouse.functions.times import time_literal, utc_now
from tillhouse.ingestion import compact as compaction
from tillhouse.ingestion import load
from tillhouse.ingestion.land import current_batch_id, describe_batches, land_feed
from tillhouse.ingestion.recover import replay_quarantine
from tillhouse.models.build import build_models, describe_models, read_models
from tillhouse.models.products import load_seed, read_products
from tillhouse.models.refresh import refresh_marts
from tillhouse.plans import live, repairs, runs
from tillhouse.quality.freshness import check_freshness, refresh_stale_marts
from tillhouse.quality.reconcile import find_stale_dates
from tillhouse.quality.suite import DataTestsFailed, count_failures_by_batch, run_tests
from tillhouse.registry import QUERIES
from tillhouse.session import build_session
from tillhouse.sources.catalog import export_seed
from tillhouse.sources.feed import read_feed
from tillhouse.sources.landing import Batch
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import PRODUCTS, QUARANTINE, RAW_EVENTS
from tillhouse.sources.warehouse import TARGET_FILE_BYTES, ConcurrentLoad, Warehouse
from tillhouse.streaming.ingest import ingest_available_now, start_ingest

_MAX_DISPLAY_ROWS = 100

# argparse settings for each CLI option, keyed by the command function's parameter name.
_OPTIONS = {
    "warehouse": {"help": "the warehouse folder"},
    "file_mb": {"help": "the size that merged files should have", "type": int},
    "landing": {"help": "the landing folder"},
    "feed": {"help": "a Parquet file or folder of deliveries"},
    "catalog": {"help": "the catalog's CSV seed file"},
    "sources": {"help": "JSON-lines files", "nargs": "+"},
    "batch_ids": {"help": "batch ids; to ingest, one for each source", "nargs": "+"},
    "name": {"help": "a name from list-queries", "choices": QUERIES, "metavar": "NAME"},
    "data": {"help": "a snapshot or warehouse folder, which is only read"},
    "output": {
        "help": f"a new folder for all rows, as Parquet; else {_MAX_DISPLAY_ROWS} are shown"
    },
    "since": {"help": "the smallest batch id to take, such as 20260801"},
    "days": {"help": "the length of the trailing window", "type": int},
    "batch_id": {
        "help": "land one batch with this id instead of one per day; 'now' is the current time",
        "type": lambda text: current_batch_id() if text == "now" else text,
    },
    "incremental": {
        "help": "rewrite only the mart dates that changed",
        "action": "store_true",
    },
    "refresh": {
        "help": "refresh the stale marts and test again",
        "action": "store_true",
    },
    "once": {"help": "catch up and stop", "action": "store_true"},
}

_log = logging.getLogger("tillhouse")


def daily_run(
    warehouse: Warehouse,
    feed: str,
    landing: str,
    catalog: str,
    incremental: bool = False,
    batch_id: str | None = None,
) -> None:
    """Land new deliveries, ingest them, load the catalog, build the marts and test them."""
    deliveries = read_feed(warehouse.spark, feed)
    result = runs.daily_run(
        warehouse, deliveries, landing, catalog, incremental, batch_id
    )
    _report_result(warehouse, result)


def rebuild(
    warehouse: Warehouse, landing: str, catalog: str, since: str | None = None
) -> None:
    """Rebuild the warehouse from the landing zone and run the data tests."""
    _report_result(warehouse, runs.rebuild(warehouse, landing, catalog, since))


def land(
    feed: str, landing: str, batch_id: str | None = None, output: str | None = None
) -> None:
    """Write deliveries to the landing zone, one immutable batch per day received."""
    spark = SparkSession.active()
    batches = land_feed(read_feed(spark, feed), landing, batch_id)
    _show_or_write("Landed", describe_batches(spark, batches), output)


def ingest(
    warehouse: Warehouse,
    sources: Sequence[str],
    batch_ids: Sequence[str] = (),
    output: str | None = None,
) -> None:
    """Load new valid events, audit each file, and quarantine and list invalid records."""
    started_at = time_literal(utc_now())
    pairs = zip(sources, batch_ids or len(sources) * [None], strict=True)
    _show_or_write(
        "Ingested",
        load.ingest(warehouse, [Batch(*pair) for pair in pairs]).orderBy("batch_id"),
    )
    quarantined = warehouse.read(QUARANTINE)
    rejected = quarantined.filter(quarantined.quarantined_at >= started_at)
    _show_or_write(
        "Rejected", rejected.select("batch_id", "event_id", "error_message"), output
    )


def resume(warehouse: Warehouse, landing: str, output: str | None = None) -> None:
    """Ingest the landed batches that have no audit row yet."""
    _show_or_write(
        "Batches", load.resume(warehouse, landing).orderBy("status", "batch_id"), output
    )


def replay(
    warehouse: Warehouse,
    landing: str,
    since: str | None = None,
    output: str | None = None,
) -> None:
    """Re-ingest the landed batches, oldest first, without duplicating events."""
    _show_or_write(
        "Replayed", load.replay(warehouse, landing, since).orderBy("batch_id"), output
    )


def recover(warehouse: Warehouse) -> None:
    """Repair quarantined events with simple errors and load those that then pass validation."""
    print(
        f"Recovered {replay_quarantine(warehouse, read_products(warehouse)).count()} events"
    )


def retract(
    warehouse: Warehouse,
    landing: str,
    batch_ids: Sequence[str],
    output: str | None = None,
) -> None:
    """Roll back batches from the events and marts, falling back to other deliveries if any."""
    _show_or_write(
        "Retracted events",
        repairs.retract_batches(warehouse, landing, batch_ids),
        output,
    )


def revalidate(warehouse: Warehouse, output: str | None = None) -> None:
    """Move stored events that bypassed validation to the quarantine, and update the marts."""
    _show_or_write("Quarantined events", repairs.revalidate(warehouse), output)


def compact(warehouse: Warehouse, file_mb: int = TARGET_FILE_BYTES // 2**20) -> None:
    """Compact small files in the event, quarantine and audit tables, in place."""
    warehouse.require(RAW_EVENTS)
    compaction.compact(warehouse, file_mb * 2**20)


def list_superseded(warehouse: Warehouse) -> None:
    """Print paths that no table references. They are safe to delete when no job is running."""
    for path in warehouse.superseded():
        print(path)


def seed(warehouse: Warehouse, catalog: str, output: str | None = None) -> None:
    """Replace the product dimension from the catalog file."""
    _show_or_write("Lines left out", load_seed(warehouse, catalog), output)


def export_catalog(warehouse: Warehouse, catalog: str) -> None:
    """Export the product dimension as a catalog file that is byte-identical across runs."""
    export_seed(read_products(warehouse), catalog)


def build(warehouse: Warehouse, incremental: bool = False) -> None:
    """Build or incrementally refresh the revenue, funnel and product marts."""
    if incremental:
        refresh_marts(warehouse)
    else:
        build_models(warehouse)
    _show_or_write("Models", describe_models(warehouse))


def test(warehouse: Warehouse, output: str | None = None) -> None:
    """Run the data tests on the built models."""
    test_run = run_tests(warehouse)
    _show_or_write("Data tests", test_run.results)
    if not test_run.passed:
        failures = count_failures_by_batch(
            warehouse.read(RAW_EVENTS), warehouse.read(PRODUCTS)
        )
        _show_or_write(
            "Failing events by batch",
            failures.sort("batch_id", ascending=False),
            output,
        )
    test_run.raise_if_failed()


def freshness(warehouse: Warehouse, landing: str, refresh: bool = False) -> None:
    """Fail if a stored mart lags the stored events or the landed batches by more than a day."""
    result = check_freshness(warehouse, landing)
    if refresh and not result.passed:
        refresh_stale_marts(warehouse, result)
        result = check_freshness(warehouse, landing)
    _show_or_write("Freshness", result.report)
    result.raise_if_failed()


def check_marts(warehouse: Warehouse, output: str | None = None) -> None:
    """Fail if a stored mart differs from a full rebuild, and list the mismatched dates."""
    stale_dates = materialize(find_stale_dates(warehouse), "stale-dates")
    _show_or_write("Stale dates", stale_dates.orderBy("model", "mart_date"), output)
    if not stale_dates.isEmpty():
        raise DataTestsFailed("some mart dates are stale")


def preview(warehouse: Warehouse) -> None:
    """Show totals, event counts by type and the top categories. Does not require the marts."""
    warehouse.require(RAW_EVENTS)
    _show_or_write(
        "Overview",
        build_overview(warehouse.read(RAW_EVENTS), warehouse.read(QUARANTINE)),
    )


def dashboard(warehouse: Warehouse, days: int = panels.DEFAULT_DAYS) -> None:
    """Show the dashboard's panels for a trailing window."""
    for title, df in panels.build_panels(read_models(warehouse), days).items():
        _show_or_write(title, df)


def follow_landing(warehouse: Warehouse, landing: str, once: bool = False) -> None:
    """Ingest batches as they land."""
    if once:
        ingest_available_now(warehouse, landing)
    else:
        start_ingest(warehouse, landing).awaitTermination()


def follow_feed(warehouse: Warehouse, feed: str, once: bool = False) -> None:
    """Stream the feed into clean events, reject alerts, live marts and cart outcomes."""
    if once:
        live.run_available_now(warehouse, feed)
    else:
        live.start(warehouse, feed)
        warehouse.spark.streams.awaitAnyTermination()


def query(name: str, data: str, output: str | None = None) -> None:
    """Run one report, check or model. Shows the first rows unless an output directory is given."""
    _show_or_write(name, QUERIES[name](SparkSession.active(), data), output)


def list_queries() -> None:
    """List the available query names and their descriptions."""
    for name, query_fn in QUERIES.items():
        print(f"{name:28} {query_fn.__doc__}")


COMMANDS = (
    daily_run,
    rebuild,
    land,
    ingest,
    resume,
    replay,
    recover,
    retract,
    revalidate,
    compact,
    list_superseded,
    seed,
    export_catalog,
    build,
    test,
    freshness,
    check_marts,
    preview,
    dashboard,
    follow_landing,
    follow_feed,
    query,
    list_queries,
)


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    if command is not list_queries and not SparkSession.getActiveSession():
        build_session()
    if "warehouse" in options:
        options["warehouse"] = Warehouse(SparkSession.active(), options["warehouse"])
    try:
        command(**options)
    except (ConcurrentLoad, DataTestsFailed, FileExistsError, FileNotFoundError) as exc:
        _log.error("%s", exc)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for option, parameter in inspect.signature(command).parameters.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=parameter.default,
                **_OPTIONS[option],
            )
    return parser


def _report_result(warehouse: Warehouse, result: runs.RunResult) -> None:
    _show_or_write("Run", runs.report(warehouse, result))
    result.verdict.raise_if_failed()


def _show_or_write(title: str, df: DataFrame, output: str | None = None) -> None:
    """Print the first rows, or write all rows as Parquet to ``output`` if it is given."""
    if output:
        df.write.parquet(output)
    else:
        print(title)
        df.show(_MAX_DISPLAY_ROWS, truncate=False)
