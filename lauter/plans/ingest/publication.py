"""Track which page versions in a bronze folder are published, persisting the state across runs.

A failed run still lands its pages, but its feed stays published as of the last successful run, and
a feed with no successful run is not published. The folder keeps three hidden state tables for this:
``feeds`` lists the published feeds; ``held`` retains the published content of each file that a
failed run has since overwritten (null if that run created the file); and ``pages`` stages the pages
of the latest batch.

The tables alternate between two slots, and a manifest switches the active slot before any page is
written. After an interruption, either nothing has changed or ``finish`` replays the staged pages.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.operators.joins import null_safe_join
from lauter.operators.ranking import first_per_group
from lauter.plans.ingest.paging import FetchResult, latest_page_versions, with_content
from lauter.sources.bronze import (
    FILE_KEY,
    FileListing,
    list_files,
    read_listed,
    read_files_by_key,
    write_files,
)
from lauter.sources.folders import Folder
from lauter.sources.tables import Table

_SCHEMAS = {
    "feeds": (
        "feed_id bigint, last_success struct<started_at: timestamp, run_id: bigint>, "
        "advanced boolean"
    ),
    "held": "feed_id bigint, file_name string, content string",
    "pages": "feed_id bigint, file_name string, published boolean, run_id bigint, content string",
}
_LANDED_MARKER = "landed.json"


class Publication:
    def __init__(self, spark: SparkSession, bronze_dir: str):
        self.spark, self.bronze_dir = spark, bronze_dir
        self.folder = Folder(spark, f"{bronze_dir}/_ingest")

    @property
    def version(self) -> str | None:
        """The version id of the latest batch, or None if no batch has been committed."""
        return self._note().get("version")

    def feeds(self) -> DataFrame:
        return self._current("feeds").select("feed_id")

    def land(self, fetched: FetchResult) -> DataFrame:
        """Write the fetched pages, and return the ``run_id`` that last wrote each file."""
        self.finish()
        number = self._note()["number"] + 1
        feeds = (
            self._table("feeds", number)
            .replace(self._feeds_after(fetched.outcomes))
            .read()
        )

        is_published = F.coalesce(_run_order() <= F.col("last_success"), F.lit(False))
        feed_pages = null_safe_join(fetched.pages, feeds, ["feed_id"], "left")
        versions = latest_page_versions(
            feed_pages.withColumn("published", is_published), "published"
        )
        pages = self._table("pages", number).replace(
            with_content(versions, fetched.responses)
        )

        still_held = null_safe_join(
            self._current("held"), feeds.filter("advanced"), ["feed_id"], "anti"
        )
        unpublished_versions = versions.filter(
            "last_success IS NOT NULL AND NOT published"
        )
        files_to_overwrite = read_files_by_key(
            null_safe_join(unpublished_versions, still_held, FILE_KEY, "anti"),
            self.bronze_dir,
        )
        newly_published = (
            pages.read().filter("published").selectExpr(*FILE_KEY, "content AS newer")
        )
        newly_held = null_safe_join(
            files_to_overwrite, newly_published, FILE_KEY, "left"
        )
        newly_held = newly_held.select(*FILE_KEY, F.coalesce("newer", "content"))
        self._table("held", number).replace(still_held.union(newly_held))

        manifest = {"number": number, "version": uuid.uuid4().hex}
        self.folder.write_note(f"{number % 2}/note.json", manifest)
        self.finish()
        return first_per_group(versions, FILE_KEY, ["published"]).select(
            *FILE_KEY, "run_id"
        )

    def finish(self) -> None:
        """Write the staged pages of the latest batch, unless it is already marked as landed."""
        if self.version and self.folder.read_note(_LANDED_MARKER) != self._note():
            pages = self._current("pages")
            write_files(pages.filter("published"), self.bronze_dir)
            write_files(pages.filter("NOT published"), self.bronze_dir)
            self.folder.write_note(_LANDED_MARKER, self._note())

    def listing(self) -> FileListing:
        """List the files whose current content is the published version."""
        held = self._current("held")

        def filter_published(files: DataFrame) -> DataFrame:
            return null_safe_join(
                null_safe_join(files, self.feeds(), ["feed_id"], "semi"),
                held,
                FILE_KEY,
                "anti",
            )

        return list_files(self.spark, self.bronze_dir).narrowed(filter_published)

    def pieces(self, listing: FileListing | None = None) -> DataFrame:
        """Read the published files in the same row format as ``read_chunks``.

        ``listing`` selects which files to read from the folder. Held pages are always included.
        """
        current_chunks = read_listed(listing or self.listing())
        held = self._current("held")
        chunk_defaults = {"piece": F.lit(0), "is_lines": F.lit(False)}
        held_chunks = held.filter(F.col("content").isNotNull()).withColumns(
            chunk_defaults
        )
        return current_chunks.unionByName(held_chunks, allowMissingColumns=True)

    def _feeds_after(self, outcomes: DataFrame) -> DataFrame:
        """Return each feed's ``last_success``, with ``advanced`` set if ``outcomes`` changed it."""
        old = self._current("feeds").selectExpr(
            "feed_id", "last_success", "last_success AS old"
        )
        new = outcomes.filter(F.col("outcome") != "failed").select(
            "feed_id", _run_order(), F.lit(None)
        )
        has_advanced = ~F.max("last_success").eqNullSafe(F.max("old"))
        by_feed = old.union(new).groupBy("feed_id")
        return by_feed.agg(
            F.max("last_success").alias("last_success"), has_advanced.alias("advanced")
        )

    def _note(self) -> dict:
        manifests = (
            self.folder.read_note(f"{slot}/note.json") or {"number": 0}
            for slot in (0, 1)
        )
        return max(manifests, key=lambda manifest: manifest["number"])

    def _table(self, name: str, number: int) -> Table:
        return Table(
            self.spark, f"{self.folder.path}/{number % 2}/{name}", _SCHEMAS[name]
        )

    def _current(self, name: str) -> DataFrame:
        return self._table(name, self._note()["number"]).prepare().read()


def _run_order() -> Column:
    return F.struct("started_at", "run_id")
