"""Fetching every page of each series from the statistics service.

The paging logic is a Spark plan: fetch page 1 of every series, read the
page count from its metadata, then fetch pages 2..pages of every series in
parallel. How a page is obtained is pluggable: over HTTP from the live
service, through a data source whose partitions are runs of pages; or from
responses saved by an earlier run.

Fetching inside a lazy plan would fetch again on every action, so callers
save the pages once (``save_pages``) and decode from the saved files.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPException

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from panelspark.schema import PAGE_SCHEMA
from panelspark.session import materialize
from panelspark.sources import pages as page_ops

#: Pages that a series may announce; a greater number is taken for an error.
MOST_PAGES = 100_000

Answer = tuple[int | None, str | None]


def http_get(url: str, timeout: float = 30.0) -> Answer:
    """Status and body of one response. A failure in transport, even halfway
    through the body, gives neither."""
    try:
        try:
            response = urllib.request.urlopen(url, timeout=timeout)
        except urllib.error.HTTPError as error:
            response = error
        with response:
            body = response.read().decode("utf-8", errors="replace")
            return response.status, body
    except (OSError, HTTPException):
        return None, None


@dataclass
class PageRun(InputPartition):
    """Pages of one series that are fetched one after the other."""

    series: str
    pages: list[int]


class PageReader(DataSourceReader):
    """Reads runs of pages from the service, each run in a task of its own."""

    def __init__(self, service: HttpPages, runs: list[PageRun]):
        self.service, self.runs = service, runs

    def partitions(self) -> list[PageRun]:
        return self.runs

    def read(self, run: PageRun) -> Iterator[tuple]:
        for page in run.pages:
            status, body = self.service.ask(run.series, page)
            yield run.series, page, status, body, datetime.now(timezone.utc)


@dataclass
class HttpPages:
    """Fetch pages over HTTP: ``{base_url}/{series}?format=json&per_page=N&page=P``.

    A page that fails in transport or on the server's side is asked for again by
    itself, ``attempts`` times in all with growing pauses. After that its row keeps
    the last answer: a NULL status and body if there was none, otherwise the status
    with its body, so validation decides what is usable. At most ``tasks`` requests
    are open at a time. ``get`` turns an address into an :data:`Answer`.
    """

    base_url: str
    per_page: int = 20_000
    tasks: int = 4
    pages_per_run: int = 20
    attempts: int = 3
    pause: float = 1.0
    get: Callable[[str], Answer] = http_get

    def ask(self, series: str, page: int) -> Answer:
        url = f"{self.base_url.rstrip('/')}/{series}?format=json&per_page={self.per_page}&page={page}"
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause * 2 ** (attempt - 1))
            status, body = self.get(url)
            if status is not None and status < 500:
                break
        return status, body

    def __call__(self, requests: DataFrame) -> DataFrame:
        """Answers to requests (series, page). Only the plan of runs reaches Spark's
        driver, a few numbers for each page."""
        run = F.floor(F.col("page") / self.pages_per_run)
        planned = requests.groupBy("series", run).agg(F.sort_array(F.collect_list("page")).alias("pages"))
        runs = [PageRun(row["series"], row["pages"]) for row in planned.collect()]
        service = self

        class StatisticsPages(DataSource):
            @classmethod
            def name(cls) -> str:
                return "statistics_pages"

            def schema(self):
                return PAGE_SCHEMA

            def reader(self, schema) -> PageReader:
                return PageReader(service, runs)

        spark = requests.sparkSession
        if not runs:
            return spark.createDataFrame([], PAGE_SCHEMA)
        spark.dataSource.register(StatisticsPages)
        return spark.read.format("statistics_pages").load().coalesce(self.tasks)


class SavedPages:
    """Answer page requests from responses saved earlier (one row per page).

    A request with no saved response counts as a transport failure. A page
    saved twice answers twice, as it was received twice.
    """

    def __init__(self, saved: DataFrame):
        self.saved = saved

    def __call__(self, requests: DataFrame) -> DataFrame:
        joined = requests.join(self.saved, ["series", "page"], "left")
        return joined.select(*[f.name for f in PAGE_SCHEMA.fields])


def page_requests(catalog_df: DataFrame) -> DataFrame:
    """Page-1 requests for every series of the catalogue."""
    return catalog_df.select(F.col("series_code").alias("series"), F.lit(1).cast("long").alias("page"))


def fetch_all_pages(requests: DataFrame, fetch, most_pages: int = MOST_PAGES) -> DataFrame:
    """All pages of each requested series: page 1, then pages 2..pages as
    announced by a valid page 1 (one page when the count is absent).

    Page 1 is stored before the rest is derived from it, so it is requested
    once; a page 1 received twice still asks for each later page once. A series
    that announces more than ``most_pages`` gets a failed page 2 instead, which
    discards it like any other failure.
    """
    first = materialize(fetch(requests.select("series", "page")))
    counts = page_ops.with_announced(first).groupBy("series").agg(F.max("announced").alias("announced"))
    # sequence(2, 1) would count down, so only counts of 2 or more expand.
    more = counts.where(F.col("announced").between(2, most_pages)).select(
        "series", F.explode(F.sequence(F.lit(2).cast("long"), "announced")).alias("page"))
    absurd = counts.where(F.col("announced") > most_pages).select(
        "series", F.lit(2).cast("long").alias("page"), F.lit(None).cast("int").alias("status"),
        F.lit(None).cast("string").alias("body"), F.current_timestamp().alias("fetched_at"))
    return first.unionByName(fetch(more)).unionByName(absurd)


def resume(lacking: DataFrame, fetch, location: str) -> None:
    """Request every page of the given runs once and add the answers to the pages
    stored at ``location``."""
    pages = F.explode(F.sequence("from_page", "to_page")).alias("page")
    fetch(lacking.select("series", pages)).write.mode("append").parquet(location)


def save_pages(pages: DataFrame, location: str) -> DataFrame:
    """Write fetched pages once and return them read back from the files."""
    pages.write.mode("overwrite").parquet(location)
    return pages.sparkSession.read.schema(PAGE_SCHEMA).parquet(location)
