"""Monitoring reports for the paginated source and its ingestion runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.functions.dates import utc_date
from lauter.functions.pages import parse_page
from lauter.operators.joins import null_safe_join
from lauter.operators.quantiles import exact_quantiles
from lauter.plans.ingest.paging import (
    RESPONSE_KEY,
    fetch,
    is_before_stop_page,
    load_recorded_runs,
    with_run_outcomes,
)
from lauter.sources.api import (
    is_http_success,
    response_record_count,
    is_http_error,
    is_timeout,
    with_paging_defaults,
)
from lauter.sources.inputs import read_input
from lauter.sources.scratch import materialize


def audit_missed_records(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Count the available, landed, missed and duplicated ids in each run's first attempt.

    Stopping at a gap or at the page cap raises no error, so only this audit reveals the data loss.
    """
    ids = F.when(is_http_success(), parse_page("body", "id:string")["id"])
    first_attempts = responses.filter(F.col("attempt") == 1)
    pages = materialize(
        first_attempts.select("run_id", "page", ids.alias("ids")).distinct()
    )
    sizes = pages.select("run_id", "page", F.array_size("ids").alias("n_records"))
    landed_page = F.when(is_before_stop_page(), F.col("page"))
    per_id = (
        null_safe_join(
            pages, with_run_outcomes(with_paging_defaults(runs), sizes), ["run_id"]
        )
        .select("run_id", landed_page.alias("page"), F.explode("ids").alias("id"))
        .filter(F.col("id").isNotNull())
        .groupBy("run_id", "id")
        .agg(F.min("page").alias("first_kept"), F.max("page").alias("last_kept"))
    )
    totals = per_id.groupBy("run_id").agg(
        F.count("*").alias("n_offered"),
        F.count("first_kept").alias("n_landed"),
        F.count_if(F.col("first_kept").isNull()).alias("n_missed"),
        F.count_if(F.col("first_kept") < F.col("last_kept")).alias("n_repeated"),
    )
    return runs.select("run_id").join(totals, "run_id", "left").fillna(0)


def endpoint_health(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute failure counts by type and exact latency percentiles per run date and page size."""
    keys = ["run_date", "per_page"]
    failures = {
        "n_timeouts": is_timeout(),
        "n_http_errors": is_http_error(),
        "n_bad_bodies": is_http_success() & response_record_count().isNull(),
    }
    requests = (
        responses.withColumns(failures)
        .select(*RESPONSE_KEY, "elapsed_ms", *failures)
        .distinct()
    )
    run_dimensions = with_paging_defaults(runs).select(
        "run_id", utc_date("started_at").alias("run_date"), "per_page"
    )
    histogram = materialize(
        null_safe_join(requests, run_dimensions, ["run_id"])
        .groupBy(*keys, "elapsed_ms")
        .agg(
            F.count("*").alias("n_requests"),
            *(F.count_if(name).alias(name) for name in failures)
        )
    )
    totals = histogram.groupBy(keys).agg(
        *(F.sum(name).alias(name) for name in ("n_requests", *failures))
    )
    percentiles = {"p50_ms": 50, "p95_ms": 95}
    latencies = exact_quantiles(
        histogram, keys, "elapsed_ms", "n_requests", percentiles, block_width=4096
    )
    return null_safe_join(totals, latencies, keys)


def freshness(outcomes: DataFrame) -> DataFrame:
    """Report each feed's last successful run, whether it hit the page cap, and the failures since.

    A refresh silently publishes a failing feed's last good state, or omits the feed.
    """
    run_order = F.struct("started_at", "run_id")
    was_capped = F.col("outcome") == "capped"
    success = F.struct(run_order.alias("turn"), was_capped.alias("was_capped"))
    successful_runs = outcomes.filter(F.col("outcome") != "failed")
    last_successes = successful_runs.groupBy("feed_id").agg(
        F.max(success).alias("last")
    )
    is_after_last_success = F.col("last").isNull() | (run_order > F.col("last.turn"))
    return (
        null_safe_join(outcomes, last_successes, ["feed_id"], "left")
        .groupBy("feed_id")
        .agg(
            F.count("*").alias("n_runs"),
            F.max("last.turn.started_at").alias("last_success_at"),
            F.max("last.was_capped").alias("was_capped"),
            F.count_if(is_after_last_success).alias("n_failed_since"),
        )
    )


def ingest_missed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings that each run silently missed or fetched more than once."""
    runs = read_input(spark, data_dir, "fetch_runs")
    return audit_missed_records(runs, read_input(spark, data_dir, "api_responses"))


def endpoint_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source's daily failures and latency, for tuning the page size and timeout."""
    runs = read_input(spark, data_dir, "fetch_runs")
    return endpoint_health(runs, read_input(spark, data_dir, "api_responses"))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feeds are stale, truncated or unpublished, based on their run outcomes."""
    return freshness(fetch(*load_recorded_runs(spark, data_dir), attempts=2).outcomes)
