"""Reading a listings API as a Spark data source, pages fetched by executors.

``ListingApiSource`` is a Python data source (``spark.read.format("listing_api")``)
that turns feeds of a listings API into rows ``(feed, page, status, body,
request_path)``:

- a single-request feed (``genres``, or any feed listed in ``single``) is
  read with one request;
- a paginated feed is read from page 1, whose ``total_pages`` gives the page
  count; pages 2..T are then split into ranges, one input partition each, so
  executors fetch them in parallel.  Page 1 is read on the driver while
  planning (to know T) and its reply is carried in the first partition, so it
  is fetched once.

Replies are returned as they come, whatever their status, so validation is
the job of ``sources.replies``.  The API key is added to each request only;
``request_path`` holds the path and query without it, and error messages never
contain it.  Options:

``url_template``   request URL with ``{feed}`` and ``{page}`` placeholders
                   (``{page}`` is left empty for single-request feeds);
``feeds``          comma-separated feeds to read (default: the five feeds);
``single``         comma-separated feeds read with one request (default ``genres``);
``api_key``        the credential, sent as the ``api_key`` query parameter;
``timeout``        seconds per request (default 30);
``pages_per_task`` pages fetched by one task (default 8).

``read_listings`` reads any number of paginated listings, given as a table.  Its tasks
first fetch page 1 of all of them, then every further page that those announce.  A
page that cannot be had becomes a row without status and body, and stops no other.

Recorded replies can stand in for the API: files with one reply per line, together with
the query that it answers (``recorded_reply``).  A request for ``<file>.recorded?<query>``
gets that reply.  A file may hold the replies of many listings, so that there need not be
a file for every page.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from marquee.session import fresh_folder
from marquee.sources.files import stored
from marquee.sources.replies import GENRES_FEED, body_field, body_records, with_reasons

SCHEMA = "feed string, page bigint, status int, body string, request_path string"
DEFAULT_FEEDS = "now_playing,popular,top_rated,upcoming,genres"


REPLY = "status int, body string, request_path string"
RECORDED = ".recorded"  # ending of the files that hold recorded replies
BUSY = {429, 500, 502, 503, 504}  # statuses after which asking again may help


def compose(url_template: str, feed: str, page: int | None,
            api_key: str | None, **fields) -> tuple[str, str]:
    """The URL to request and the path shown in rows (never with the key)."""
    url = url_template.format(feed=feed, page="" if page is None else page, **fields)
    parts = urllib.parse.urlsplit(url)
    shown = parts.path + (f"?{parts.query}" if parts.query else "")
    if api_key and parts.scheme in ("http", "https"):
        query = urllib.parse.urlencode({"api_key": api_key})
        url = urllib.parse.urlunsplit(parts._replace(
            query=f"{query}&{parts.query}" if parts.query else query))
    return url, shown


def _request(url_template: str, feed: str, page: int | None, api_key: str | None,
             timeout: float) -> tuple[int, str | None, str]:
    """Fetch one page; returns (status, body, request path without the key)."""
    url, shown = compose(url_template, feed, page, api_key)
    try:
        with urllib.request.urlopen(url, timeout=timeout) as reply:
            status = getattr(reply, "status", None) or 200
            return status, reply.read().decode("utf-8"), shown
    except urllib.error.HTTPError as error:
        body = error.read().decode("utf-8", "replace") if error.fp else None
        return error.code, body, shown
    except (urllib.error.URLError, TimeoutError, OSError) as error:
        reason = type(error).__name__
        raise RuntimeError(f"request for {feed} page {page} failed: {reason}") from None


def recorded_reply(query: Column, status: Column, body: Column) -> Column:
    """The line that stands for the reply to ``query`` in a file of recorded replies."""
    return F.to_json(F.struct(query.alias("query"), status.alias("status"), body.alias("body")))


def _recorded(url: str, timeout: float) -> dict[str, tuple[int, str | None]]:
    """Status and body by query of a file of recorded replies; none where there is no file."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as lines:
            replies = map(json.loads, lines)
            return {r["query"]: (r["status"], r.get("body")) for r in replies}
    except OSError:
        return {}


def _ask(url: str, timeout: float, attempts: int) -> tuple[int | None, str | None]:
    """Status and body of one page; no status where nothing answers."""
    for attempt in range(1, attempts + 1):
        status, body = None, None
        try:
            with urllib.request.urlopen(url, timeout=timeout) as reply:
                status, body = getattr(reply, "status", None) or 200, reply.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as error:
            status, body = error.code, error.read().decode("utf-8", "replace") if error.fp else None
        except OSError:
            pass
        if status is not None and status not in BUSY:
            break
        if attempt < attempts:
            time.sleep(2 ** (attempt - 1))
    return status, body


def fetch(requests: DataFrame, url_template: str, api_key: str | None = None, connections: int = 16,
          timeout: float = 30, attempts: int = 3, together: Sequence[str] = ()) -> DataFrame:
    """Ask for one page per row of ``requests``; adds status, body and request_path.

    ``url_template`` may name any column of ``requests``, ``feed`` and ``page`` among
    them.  At most ``connections`` requests run at once.  Requests that are equal in the
    columns ``together`` are made one after another; with those that name a file of recorded
    replies, each file is read once.  The result is written once, so that reading it again
    does not ask again.
    """
    schema = StructType([*requests.schema, *StructType.fromDDL(REPLY)])

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = lru_cache(maxsize=1)(_recorded)
        for batch in batches:
            for row in range(len(batch)):
                one = batch.slice(row, 1)
                url, shown = compose(url_template, api_key=api_key, **one.to_pylist()[0])
                file, recorded, query = url.partition(f"{RECORDED}?")
                status, body = (opened(file + RECORDED, timeout).get(query, (None, None)) if recorded
                                else _ask(url, timeout, attempts))
                yield pa.RecordBatch.from_arrays(
                    [*one.columns, pa.array([status], pa.int32()), pa.array([body], pa.string()),
                     pa.array([shown], pa.string())], [*batch.schema.names, "status", "body", "request_path"])

    dealt = requests.repartition(connections, *together)
    if together:
        dealt = dealt.sortWithinPartitions(*together)
    return stored(dealt.mapInArrow(ask, schema), "fetched-replies")


def read_listings(listings: DataFrame, url_template: str, **options) -> DataFrame:
    """Whole paginated listings: one row per page asked for, with what was answered.

    ``listings`` has one row per listing, with ``feed`` and the columns that
    ``url_template`` names.  Page 1 is read first; if its reply is accepted, so is every
    further page that it announces.  The genre lookup has no pages and is asked for
    without a number.  ``options`` are those of ``fetch``.
    """
    page = F.when(F.col("feed") != GENRES_FEED, F.lit(1).cast("bigint"))
    first = fetch(listings.withColumn("page", page), url_template, **options)
    announced = with_reasons(first).where("accepted").withColumn("last", body_field("total_pages", "bigint"))
    further = (announced.where("last > 1").withColumn("page", F.explode(F.sequence(F.lit(2).cast("bigint"), "last")))
               .select(*listings.columns, "page"))
    return first.unionByName(fetch(further, url_template, **options))


def page_contents(replies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys``, page, status and body of each reply, and how many records it holds
    (NULL unless the reply is accepted)."""
    records = F.when(F.col("accepted"), F.size(body_records(F.col("_v"))))
    return with_reasons(replies).select(*keys, "page", "status", "body", records.cast("int").alias("record_count"))


class FeedPages(InputPartition):
    """Pages ``first..last`` of one feed; ``known`` carries an already fetched reply."""

    def __init__(self, feed: str, first: int | None, last: int | None, known: tuple | None = None):
        super().__init__((feed, first, last))
        self.feed, self.first, self.last, self.known = feed, first, last, known


class ListingApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.template = options["url_template"]
        self.feeds = [f for f in options.get("feeds", DEFAULT_FEEDS).split(",") if f]
        self.single = set(options.get("single", "genres").split(","))
        self.api_key = options.get("api_key")
        self.timeout = float(options.get("timeout", "30"))
        self.per_task = max(1, int(options.get("pages_per_task", "8")))

    def partitions(self):
        parts = []
        for feed in self.feeds:
            if feed in self.single:
                parts.append(FeedPages(feed, None, None))
                continue
            status, body, shown = _request(self.template, feed, 1, self.api_key, self.timeout)
            parts.append(FeedPages(feed, 1, 1, known=(status, body, shown)))
            total = 1
            if status == 200 and body:
                try:
                    value = json.loads(body)
                    total = int(value.get("total_pages") or 1) if isinstance(value, dict) else 1
                except (ValueError, TypeError):
                    total = 1
            for first in range(2, total + 1, self.per_task):
                parts.append(FeedPages(feed, first, min(total, first + self.per_task - 1)))
        return parts

    def read(self, partition: FeedPages):
        if partition.first is None:
            status, body, shown = _request(self.template, partition.feed, None, self.api_key,
                                           self.timeout)
            yield (partition.feed, None, status, body, shown)
            return
        for page in range(partition.first, partition.last + 1):
            if partition.known is not None and page == partition.first:
                status, body, shown = partition.known
            else:
                status, body, shown = _request(self.template, partition.feed, page, self.api_key,
                                               self.timeout)
            yield (partition.feed, page, status, body, shown)


class ListingApiSource(DataSource):
    """``spark.read.format("listing_api")``: replies of a listings API as rows."""

    @classmethod
    def name(cls) -> str:
        return "listing_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return ListingApiReader(self.options)


def read_feeds(spark, url_template: str, feeds: str = DEFAULT_FEEDS, api_key: str | None = None,
               **options):
    """Register the source and read the feeds as a DataFrame of replies."""
    spark.dataSource.register(ListingApiSource)
    reader = spark.read.format("listing_api").option("url_template", url_template).option("feeds", feeds)
    if api_key:
        reader = reader.option("api_key", api_key)
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()


def fetch_run(spark: SparkSession, url_template: str, dataset: str, run_date: dt.date,
              region: str | None = None, language: str | None = None, **options) -> DataFrame:
    """Fetch the feeds of one daily run, in the columns that the daily job reads.

    The replies are written to the work folder once, since every action on
    ``read_feeds`` asks the API again.  ``options`` are those of ``read_feeds``.
    """
    replies = (read_feeds(spark, url_template, **options)
               .withColumns({"dataset": F.lit(dataset), "run_date": F.lit(run_date),
                             "region": F.lit(region).cast("string"),
                             "language": F.lit(language).cast("string"),
                             "fetched_at": F.current_timestamp()})
               .withColumn("snapshot_id", F.xxhash64("dataset", "run_date", "region", "feed"))
               .withColumn("response_id", F.xxhash64("snapshot_id", "page")))
    path = fresh_folder(spark, "fetched-replies")
    replies.write.parquet(path)
    return spark.read.schema(replies.schema).parquet(path)
