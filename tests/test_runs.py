"""End-to-end tests for the daily run, the rebuild and the CLI."""

import pytest

from tests.support import (
    SimulatedCrash,
    make_deliveries,
    event,
    get_file_mtimes,
    make_df,
    line,
    make_product,
    stopping_after,
    store,
    values,
    write_batch,
    write_table,
)
from tillhouse.cli import main
from tillhouse.ingestion import load
from tillhouse.models.build import MARTS
from tillhouse.plans import runs
from tillhouse.quality.suite import DATA_TEST_RESULTS, DataTest, DataTestsFailed
from tillhouse.registry import QUERIES
from tillhouse.sources.tables import DAILY_REVENUE, EVENT_FEED, PRODUCTS, RAW_EVENTS
from tillhouse.sources.warehouse import Warehouse

FEED = make_deliveries(
    event("a"), *2 * [event("b", "purchase")], event("c", "Purchase")
)
CATALOG_CSV = "product_id,product_category,price\np1,books,10.0\n"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands each bare option name to `--<name>=<tmp_path>/<name>`."""
    write_table(tmp_path / "feed" / "portion.parquet", EVENT_FEED, FEED)
    (tmp_path / "catalog").write_text(CATALOG_CSV)

    def run_command(job, *options):
        args = [
            opt if opt.startswith("--") else f"--{opt}={tmp_path / opt}"
            for opt in options
        ]
        return main([job, *args])

    return run_command


def collect_job_outcomes(warehouse):
    return values(warehouse.read(runs.JOB_RUNS), "job", "status", "last_step")


def test_rebuild_reproduces_daily_run_tables(spark, warehouse, run, tmp_path):
    rebuilt_warehouse = Warehouse(spark, str(tmp_path / "rebuilt"))

    assert (
        run("daily-run", "warehouse", "feed", "landing", "catalog", "--incremental")
        == 0
    )
    assert (
        run("rebuild", f"--warehouse={rebuilt_warehouse.root}", "landing", "catalog")
        == 0
    )

    assert values(warehouse.read(RAW_EVENTS), "event_id") == ["a", "b"]
    assert values(warehouse.read(DATA_TEST_RESULTS), "failures") == 31 * [0]
    assert collect_job_outcomes(warehouse) == [("daily_run", "succeeded", "test")]
    for table in (RAW_EVENTS, *(mart.table for mart in MARTS)):
        assert values(rebuilt_warehouse.read(table)) == values(warehouse.read(table))


def test_data_test_failures_fail_run_but_keep_results(spark, warehouse, landing_folder):
    catalog_df = make_df(
        spark, PRODUCTS, [make_product("p1", "books"), make_product("p1", "beauty")]
    )

    result = runs.daily_run(
        warehouse, make_df(spark, EVENT_FEED, FEED), str(landing_folder), catalog_df
    )

    assert result.verdict.failed == {
        DataTest("products", "unique", "product_id"): 1,
        DataTest("stg_events", "category_match"): 1,
        DataTest("top_products", "grain"): 1,
    }
    assert collect_job_outcomes(warehouse) == [("daily_run", "failed", "test")]
    with pytest.raises(DataTestsFailed, match="3 data tests failed"):
        result.verdict.raise_if_failed()


def test_run_stops_at_first_failed_step(spark, warehouse, landing_folder):
    feed_df = make_df(spark, EVENT_FEED, FEED)
    catalog_df = make_df(spark, PRODUCTS, [make_product()])
    with pytest.raises(SimulatedCrash), stopping_after("replace", PRODUCTS.name):
        runs.daily_run(warehouse, feed_df, str(landing_folder), catalog_df)
    assert collect_job_outcomes(warehouse) == [("daily_run", "failed", "seed")]
    assert not warehouse.exists(DAILY_REVENUE)


def test_each_step_runs_as_standalone_command(warehouse, run, tmp_path, capsys):
    unknown_product_batch = write_batch(
        tmp_path / "elsewhere", "1", line("d", product_id="p9")
    )

    assert run("land", "feed", "landing", "--batch-id=now") == 0
    assert run("resume", "warehouse", "landing") == 0
    assert run("ingest", "warehouse", f"--sources={unknown_product_batch}") == 0
    assert run("seed", "warehouse", "catalog") == 0
    assert run("recover", "warehouse") == 0
    assert run("check-marts", "warehouse") == 1
    assert run("build", "warehouse") == 0
    assert run("check-marts", "warehouse") == 0
    assert run("export-catalog", "warehouse", f"--catalog={tmp_path / 'copy.csv'}") == 0
    assert run("preview", "warehouse") == 0
    assert run("dashboard", "warehouse", "--days=3") == 0
    assert run("test", "warehouse") == 1

    assert values(warehouse.read(DAILY_REVENUE), "num_purchases", "gross_revenue") == [
        (2, 20.0)
    ]
    assert (tmp_path / "copy.csv").read_text() == CATALOG_CSV
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("Recovered 1 events", "unique_sessions", "Best sellers")
    )


def test_ingest_writes_all_rejected_lines_to_output(spark, run, tmp_path):
    batch = write_batch(tmp_path / "elsewhere", "1", *150 * [line("a", "refund")])
    assert (
        run("ingest", "warehouse", f"--sources={batch}", "--batch-ids=mine", "output")
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "output")), "batch_id") == 150 * [
        "mine"
    ]


def test_reports_read_stale_mart_until_refreshed(spark, warehouse, landing_folder, run):
    assert run("daily-run", "warehouse", "feed", "landing", "catalog") == 0
    assert run("freshness", "warehouse", "landing") == 0
    newer_line = line("z", "purchase", session_id="s2", timestamp="2026-03-07T10:00:00")
    load.ingest(warehouse, [write_batch(landing_folder, "20260307", newer_line)])

    revenue_df = QUERIES["revenue_window"](spark, warehouse.root)
    assert values(revenue_df, "num_purchases") == [1]
    assert not any(RAW_EVENTS.name in path for path in revenue_df.inputFiles())
    freshness_df = QUERIES["mart_freshness"](spark, warehouse.root)
    assert values(freshness_df, "days_behind_events") == [5, 5, 5]
    assert run("freshness", "warehouse", "landing") == 1
    assert run("freshness", "warehouse", "landing", "--refresh") == 0


@pytest.mark.parametrize("job", ["test", "dashboard", "preview", "check-marts"])
def test_command_fails_on_missing_warehouse_without_creating_it(run, tmp_path, job):
    assert run(job, "warehouse") == 1
    assert not (tmp_path / "warehouse").exists()


@pytest.mark.parametrize("name", ["top_users", "daily_revenue"])
def test_registered_query_reads_warehouse_without_modifying_it(
    spark, warehouse, run, tmp_path, capsys, name
):
    store(warehouse, event("a", "purchase"))
    store(warehouse, event("b", "purchase", quantity=2))
    mtimes_before = get_file_mtimes(tmp_path / "warehouse")

    assert run("list-queries") == 0
    assert run("query", f"--name={name}", f"--data={warehouse.root}", "output") == 0

    assert name in capsys.readouterr().out
    assert values(spark.read.parquet(str(tmp_path / "output")), "gross_revenue") == [
        30.0
    ]
    assert get_file_mtimes(tmp_path / "warehouse") == mtimes_before
