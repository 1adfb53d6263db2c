"""The command line: one command per job. A job that fails ends with a non-zero exit status."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from lauter.catalog import find_queries
from lauter.plans.gold.over_time import backfill_views
from lauter.plans.gold.views import publish_gold
from lauter.plans.ingest.landing import ingest_feed, raise_if_failed, create_single_run
from lauter.plans.refresh.medallion import refresh, resume
from lauter.plans.refresh.reconciliation import reconcile
from lauter.plans.silver.build import build_silver
from lauter.plans.silver.compaction import compact
from lauter.session import session_builder
from lauter.sources.api import CONNECTIONS, FIRST_PAGE, LAST_PAGE, PER_PAGE, HttpSource
from lauter.sources.inputs import read_input
from lauter.sources.tables import open_existing_silver_table

Arguments = argparse.Namespace


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Land an endpoint's pages in a bronze folder."""
    source = HttpSource(args.url, args.connections)
    paging = (args.first_page, args.per_page, args.last_page)
    print(ingest_feed(spark, source, args.bronze_dir, *paging))


def _silver(spark: SparkSession, args: Arguments) -> None:
    """Replace the silver table with the cleaned records of bronze folders or glob patterns."""
    build_silver(spark, args.sources, args.silver_dir)


def _gold(spark: SparkSession, args: Arguments) -> None:
    """Replace the three gold views from the silver table."""
    publish_gold(spark, args.silver_dir, args.gold_dir)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Run ingest, silver and gold in order, retrying each once."""
    run = create_single_run(spark, args.first_page, args.per_page, args.last_page)
    source = HttpSource(args.url, args.connections)
    raise_if_failed(
        refresh(run, source, args.bronze_dir, args.silver_dir, args.gold_dir)
    )


def _resume(spark: SparkSession, args: Arguments) -> None:
    """Finish a refresh that stopped after ingest, and list the tables written."""
    print(*resume(spark, args.bronze_dir, args.silver_dir, args.gold_dir))


def _reconcile(spark: SparkSession, args: Arguments) -> None:
    """Show each layer's control totals, and fail if they disagree."""
    reconcile(spark, args.bronze_dir, args.silver_dir, args.gold_dir).show()


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the silver partitions that have too many or too large files."""
    compact(open_existing_silver_table(spark, args.silver_dir))


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Publish the gold views of each fetch date that is new or gained rows, and list the dates."""
    daily = read_input(spark, args.data_dir, "daily_listings")
    print(*backfill_views(daily, args.gold_dir, args.first, args.last, args.rerun))


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a folder of input tables."""
    result = find_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lauter", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Callable, *positionals: str) -> argparse.ArgumentParser:
        about = inspect.getdoc(job)
        added = commands.add_parser(
            job.__name__.lstrip("_"), help=about, description=about
        )
        added.set_defaults(job=job)
        for name in positionals:
            added.add_argument(name)
        return added

    layers = ("bronze_dir", "silver_dir", "gold_dir")
    for fetching in (
        command(_refresh, "url", *layers),
        command(_ingest, "url", "bronze_dir"),
    ):
        fetching.add_argument("--first-page", type=int, default=FIRST_PAGE)
        fetching.add_argument("--per-page", type=int, default=PER_PAGE)
        fetching.add_argument(
            "--last-page", type=int, default=LAST_PAGE, help="inclusive"
        )
        fetching.add_argument("--connections", type=int, default=CONNECTIONS)
    silver = command(_silver)
    silver.add_argument("sources", nargs="+", help="pages or JSON Lines, plain or .gz")
    silver.add_argument("silver_dir")
    command(_gold, "silver_dir", "gold_dir")
    command(_resume, *layers)
    command(_reconcile, *layers)
    command(_compact, "silver_dir")

    backfill = command(_backfill, "data_dir", "gold_dir")
    backfill.add_argument("--first", type=date.fromisoformat)
    backfill.add_argument("--last", type=date.fromisoformat)
    backfill.add_argument(
        "--rerun", action="store_true", help="replace published dates too"
    )

    query = command(_query)
    query.add_argument(
        "name", choices=sorted(find_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="a new Parquet folder; without it, show the first rows"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.job(session_builder().getOrCreate(), args)
