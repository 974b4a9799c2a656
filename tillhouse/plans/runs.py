"""The daily run and rebuild jobs.

Both stop at the first step that raises, and write a row to ``job_runs`` on success or failure. Each
step is a library function that can be rerun independently, so a scheduler can also run the steps
as separate tasks.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.functions.measures import sum_or_zero
from tillhouse.functions.times import utc_now
from tillhouse.ingestion import load
from tillhouse.ingestion.land import land_feed
from tillhouse.models.build import build_models
from tillhouse.models.products import load_products, load_seed
from tillhouse.models.refresh import refresh_marts
from tillhouse.quality.suite import SuiteResult, run_tests
from tillhouse.sources.tables import (
    COUNTER_COLUMNS,
    DAILY_REVENUE,
    FUNNEL_CONVERSION,
    RAW_EVENTS,
    Table,
)
from tillhouse.sources.warehouse import Warehouse

JOB_RUNS = Table(
    "job_runs",
    {
        "job": "string",
        "status": "string",
        "last_step": "string",
        "problem": "string",
        "started_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
    },
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """The audit rows written by a run and the result of its data quality tests."""

    ingested: DataFrame
    verdict: SuiteResult


@dataclass
class _Progress:
    job: str
    step: str | None = None
    problem: str | None = None

    def begin(self, step: str) -> None:
        _log.info("%s: %s", self.job, step)
        self.step = step


def daily_run(
    warehouse: Warehouse,
    feed: DataFrame,
    landing_folder: str,
    catalog: DataFrame | str,
    incremental: bool = False,
    batch_id: str | None = None,
) -> RunResult:
    """Land and ingest ``feed``, load ``catalog`` (DataFrame or CSV path), then build and test.

    The feed is landed as daily batches, or as a single batch if ``batch_id`` is given. The marts
    are fully rebuilt unless ``incremental`` is set, which refreshes only the dates that changed.
    """
    with _track_job_run(warehouse, "daily_run") as progress:
        progress.begin("land")
        batches = land_feed(feed, landing_folder, batch_id)
        progress.begin("ingest")
        audit_rows = load.ingest_batches(warehouse, batches)
        return RunResult(
            audit_rows,
            _build_and_test_models(warehouse, catalog, progress, incremental),
        )


def rebuild(
    warehouse: Warehouse,
    landing_folder: str,
    catalog: DataFrame | str,
    since: str | None = None,
) -> RunResult:
    """Recover a warehouse: replay the landing zone, load ``catalog``, then build and test."""
    with _track_job_run(warehouse, "rebuild") as progress:
        progress.begin("replay")
        audit_rows = load.replay(warehouse, landing_folder, since)
        return RunResult(
            audit_rows, _build_and_test_models(warehouse, catalog, progress)
        )


def report(warehouse: Warehouse, result: RunResult) -> DataFrame:
    """Return a one-row summary of ingestion counts, current warehouse totals and test status."""
    events = warehouse.read(RAW_EVENTS)
    revenue = warehouse.read(DAILY_REVENUE)
    funnel = warehouse.read(FUNNEL_CONVERSION)
    return load.summarize_runs(result.ingested).select(
        col("files").alias("batches"),
        *COUNTER_COLUMNS,
        events.agg(count("*")).scalar().alias("stored_events"),
        revenue.agg(count("*")).scalar().alias("revenue_days"),
        revenue.agg(F.sum("gross_revenue")).scalar().alias("gross_revenue"),
        funnel.agg(sum_or_zero("total_sessions")).scalar().alias("total_sessions"),
        lit(result.verdict.passed).alias("tests_passed"),
    )


def _build_and_test_models(
    warehouse: Warehouse,
    catalog: DataFrame | str,
    progress: _Progress,
    incremental: bool = False,
) -> SuiteResult:
    progress.begin("seed")
    if isinstance(catalog, DataFrame):
        load_products(warehouse, catalog)
    else:
        load_seed(warehouse, catalog)
    progress.begin("build")
    if incremental:
        refresh_marts(warehouse)
    else:
        build_models(warehouse)
    progress.begin("test")
    suite_result = run_tests(warehouse)
    if not suite_result.passed:
        progress.problem = suite_result.summary()
    return suite_result


@contextmanager
def _track_job_run(warehouse: Warehouse, job: str) -> Iterator[_Progress]:
    progress, started_at = _Progress(job), utc_now()
    try:
        yield progress
    except BaseException as error:
        progress.problem = f"{type(error).__name__}: {error}"
        raise
    finally:
        status = "failed" if progress.problem else "succeeded"
        row = (job, status, progress.step, progress.problem, started_at, utc_now())
        warehouse.record(JOB_RUNS, [row])
