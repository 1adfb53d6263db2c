"""Paginated API sources: a live HTTP endpoint or a table of recorded responses."""

import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.functions.pages import page_length
from lauter.sources.scratch import materialize

# Pagination defaults for runs with no page range or page size, and the request timeout.
FIRST_PAGE = 1
PER_PAGE = 200
LAST_PAGE = 50
TIMEOUT_MS = 30_000

CONNECTIONS = 8

_RESPONSE_SCHEMA = pa.schema(
    {
        "run_id": pa.int64(),
        "page": pa.int32(),
        "status": pa.int32(),
        "elapsed_ms": pa.int32(),
        "body": pa.string(),
    }
)


def with_paging_defaults(runs_df: DataFrame) -> DataFrame:
    return runs_df.fillna(
        {"first_page": FIRST_PAGE, "per_page": PER_PAGE, "last_page": LAST_PAGE}
    )


def is_timeout() -> Column:
    return F.col("status").isNull() | (F.col("elapsed_ms") > TIMEOUT_MS)


def is_http_error() -> Column:
    return ~is_timeout() & (F.col("status") >= 400)


def is_http_success() -> Column:
    return ~is_timeout() & ~is_http_error()


def response_record_count() -> Column:
    """Return the number of records in a response, or null if the page failed for any reason."""
    return F.when(is_http_success(), page_length("body"))


class PageSource(Protocol):
    def responses(self, runs_df: DataFrame, attempt: int) -> DataFrame:
        """Return (run_id, attempt, page, status, elapsed_ms, body) for one attempt at each run.

        The result must cover each run up to its first empty or failed page, and be identical on
        every read. Duplicates, extra pages and rows from other runs are allowed.
        """


@dataclass(frozen=True)
class RecordedSource:
    """Page source backed by recorded responses, for replaying or auditing runs offline."""

    recorded: DataFrame

    def responses(self, runs_df: DataFrame, attempt: int) -> DataFrame:
        return self.recorded.filter(F.col("attempt") == attempt)


def http_get(url: str) -> tuple[int | None, str | None]:
    """Send a GET request and return (status, body), or (None, None) if there is no response."""
    request = Request(
        url, headers={"Accept": "application/json", "User-Agent": "lauter"}
    )
    try:
        with urlopen(request, timeout=TIMEOUT_MS / 1000) as response:
            return response.status, response.read().decode(
                "utf-8-sig", errors="replace"
            )
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class HttpSource:
    """Page source that sends ``?page=&per_page=`` requests in parallel from the executors.

    The page count is unknown until an empty page is returned, so pages are fetched in batches that
    double in size. A run of n pages takes about log n batches and at most about 2n requests. Each
    batch is materialized, so a later executor failure does not repeat its requests.

    ``url`` may contain ``{feed_id}``. ``connections`` limits the number of concurrent requests.
    """

    url: str
    connections: int = CONNECTIONS
    first_wave: int = 8
    get: Callable[[str], tuple[int | None, str | None]] = http_get

    def responses(self, runs_df: DataFrame, attempt: int) -> DataFrame:
        response_dfs = []
        page_offset = 0
        batch_size = self.first_wave
        while not response_dfs or not runs_df.isEmpty():
            start_page = F.col("first_page").cast("bigint") + page_offset
            pages = F.sequence(
                start_page, F.least(start_page + batch_size - 1, "last_page")
            )
            requests_df = runs_df.filter(start_page <= F.col("last_page")).withColumn(
                "page", F.explode(pages)
            )
            response_dfs.append(materialize(self._send(requests_df)))
            nonempty_counts_df = (
                response_dfs[-1]
                .filter(response_record_count() > 0)
                .groupBy("run_id")
                .count()
            )
            runs_df = materialize(
                runs_df.join(
                    nonempty_counts_df.filter(F.col("count") == batch_size),
                    "run_id",
                    "semi",
                )
            )
            page_offset = page_offset + batch_size
            batch_size = 2 * batch_size
        return reduce(DataFrame.unionByName, response_dfs).withColumn(
            "attempt", F.lit(attempt)
        )

    def _send(self, requests_df: DataFrame) -> DataFrame:
        def fetch_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for request in batch.to_pylist():
                    yield pa.RecordBatch.from_pylist(
                        [self._ask(**request)], _RESPONSE_SCHEMA
                    )

        requests_df = requests_df.select("run_id", "feed_id", "page", "per_page")
        return requests_df.repartition(self.connections, "run_id", "page").mapInArrow(
            fetch_pages,
            "run_id bigint, page int, status int, elapsed_ms int, body string",
        )

    def _ask(self, run_id: int, feed_id: int | None, page: int, per_page: int) -> dict:
        endpoint = self.url.replace("{feed_id}", str(feed_id))
        separator = "&" if "?" in endpoint else "?"
        start_time = time.monotonic()
        status, body = self.get(f"{endpoint}{separator}page={page}&per_page={per_page}")
        elapsed_ms = int((time.monotonic() - start_time) * 1000)
        return {
            "run_id": run_id,
            "page": page,
            "status": status,
            "elapsed_ms": elapsed_ms,
            "body": body,
        }
