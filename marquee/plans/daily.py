"""The daily refresh: raw replies -> landed snapshots -> raw tables -> reports.

Stages, each committed before the next starts:

0. ``validate``    every reply parsed once and screened; stored without its body
                   text or request path (the credential never leaves);
1. ``quarantine``  rejected replies with their reason;
2. ``assemble``    complete snapshots' records in served order, now_playing
                   cut to its 250 most popular; written once as a work table
                   so later stages never parse the replies again;
3. ``land``        one JSON Lines envelope per landed page (per snapshot for
                   the now_playing cut, and for a snapshot without records),
                   nulls kept, records exactly as served, plus the accepted
                   genres replies; every run lands in a folder of its own;
4. ``load``        every landed feed folder loaded as a raw table, schema
                   inferred from the files;
5. ``reports``     the five curated reports per landed now_playing snapshot,
                   each published as a new table version.

A stage that finished is marked in the table store under the run's name, so a
job restarted after a stop skips it and redoes only what had not committed.
The pages of complete snapshots and the records of the reports, from which
several tables are made, are written and marked on their own for the same reason.
Every stage rewrites its outputs deterministically from its inputs, so
redoing a half-finished stage cannot duplicate or lose rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.dates import release_month, strict_date
from marquee.functions.rounding import mean_half_away
from marquee.operators.ordering import rank_in_listing_order
from marquee.operators.ranking import DEFAULT_CUT, top_k_per_group, vote_order
from marquee.plans.sink import TableStore
from marquee.sources.replies import GENRES_FEED, body_field, body_records, with_reasons

NOW_PLAYING = "now_playing"
REPORTS = ("avg_votes", "avg_votes_ordered", "avg_votes_by_genres",
           "movie_count_by_release_month", "movie_count_by_genre")
STAGES = ("validate", "quarantine", "assemble", "land", "load", "reports")

# Explicit schema of a landed listing envelope, used by the reports so that a
# feed whose votes happen to be all whole numbers still reads them as DOUBLE.
LANDED_LISTING_SCHEMA = (
    "snapshot_id bigint, dataset string, feed string, region string, run_date date, "
    "page bigint, total_pages bigint, "
    "results array<struct<id: bigint, title: string, popularity: double, vote_average: double, "
    "release_date: string, genre_ids: array<bigint>>>")
LANDED_GENRES_SCHEMA = ("dataset string, run_date date, language string, "
                        "genres array<struct<id: bigint, name: string>>")


class JobStopped(RuntimeError):
    """Raised by the stop hook to simulate a job killed between two stages."""


# --- Stage logic (pure DataFrame functions) -----------------------------------

def newest_accepted(screened: DataFrame) -> DataFrame:
    """Per list-feed (snapshot_id, page): the newest accepted reply with its
    page fields and records (as served, VARIANT)."""
    good = screened.where(F.col("accepted") & (F.col("feed") != GENRES_FEED))
    fields = F.struct("response_id", "dataset", "feed", "region", "run_date",
                      body_field("total_pages", "bigint").alias("total_pages"),
                      body_field("total_results", "bigint").alias("total_results"),
                      F.try_variant_get(F.col("_v"), "$.dates", "variant").alias("dates"),
                      body_records(F.col("_v")).alias("records"),
                      F.size(body_records(F.col("_v"))).alias("record_count"))
    return (good.groupBy("snapshot_id", "page")
            .agg(F.max_by(fields, F.struct("fetched_at", "response_id")).alias("r"))
            .select("snapshot_id", "page", "r.*"))


def complete_pages(pages: DataFrame) -> DataFrame:
    """Pages 1..T of snapshots whose page 1 and every page 2..T were accepted
    (T from page 1; T below 2 means page 1 alone)."""
    first = pages.where(F.col("page") == 1).select(
        "snapshot_id", F.greatest(F.coalesce("total_pages", F.lit(1)), F.lit(1)).alias("t"))
    within = F.col("page") <= F.col("t")
    counts = (pages.select("snapshot_id", "page").join(first, "snapshot_id").where(within)
              .groupBy("snapshot_id", "t").agg(F.count(F.lit(1)).alias("have")))
    complete = counts.where(F.col("have") == F.col("t")).select("snapshot_id", "t")
    return pages.join(complete, "snapshot_id").where(within)  # the only join that moves whole pages


def screen(replies: DataFrame) -> DataFrame:
    """Replies with their parsed body (``_v``), reason and acceptance; the body
    text and the request path (which holds the credential) are dropped."""
    return with_reasons(replies).drop("body", "request_path")


def complete_snapshots(pages: DataFrame) -> DataFrame:
    """One row per complete snapshot, with or without records, from its page 1, and
    the number of records on all its pages."""
    counts = pages.groupBy("snapshot_id").agg(F.sum("record_count").alias("record_count"))
    return pages.where(F.col("page") == 1).select(
        "snapshot_id", "dataset", "feed", "region", "run_date", "total_pages", "total_results",
        "dates").join(counts, "snapshot_id")


def assemble(pages: DataFrame, k: int = DEFAULT_CUT) -> DataFrame:
    """Landed records of complete snapshots' pages with their 1-based rank.

    now_playing keeps its k most popular records (absent or null popularity as
    0.0, ties by page then position); other feeds keep all in page order.
    """
    records = pages.select("snapshot_id", "dataset", "feed", "region", "run_date", "page",
                           "total_pages", "total_results", "dates",
                           F.posexplode("records").alias("pos", "record"))
    typed = records.select(
        "*", F.try_variant_get("record", "$.id", "bigint").alias("id"),
        F.try_variant_get("record", "$.title", "string").alias("title"),
        F.try_variant_get("record", "$.popularity", "double").alias("popularity"),
        F.try_variant_get("record", "$.vote_average", "double").alias("vote_average"),
        F.try_variant_get("record", "$.release_date", "string").alias("release_date"))
    cut = top_k_per_group(typed.where(F.col("feed") == NOW_PLAYING), ["snapshot_id"],
                          [F.coalesce("popularity", F.lit(0.0)).desc(), F.col("page"), F.col("pos")],
                          k)
    rest = rank_in_listing_order(typed.where(F.col("feed") != NOW_PLAYING))
    return cut.unionByName(rest).withColumn("record_json", F.to_json("record")).drop("record")


def landed_records(assembled: DataFrame) -> DataFrame:
    """The published view of the assembled records (one row per landed record)."""
    return assembled.select("snapshot_id", "dataset", "feed", "region", "run_date",
                            F.col("rank").cast("int").alias("rank"), "id", "title", "popularity",
                            "vote_average", "release_date")


def listing_envelopes(assembled: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One JSON Lines envelope per landed page; the now_playing cut is nested
    into one envelope per snapshot (at most k records), in rank order.  A
    snapshot without records gets one envelope with empty results."""
    grouped_page = F.when(F.col("feed") == NOW_PLAYING, F.lit(1)).otherwise(F.col("page"))
    keyed = assembled.withColumn("env_page", grouped_page)
    envelopes = (keyed.groupBy("feed", "snapshot_id", "env_page")
                 .agg(F.max("dataset").alias("dataset"), F.max("region").alias("region"),
                      F.max("run_date").alias("run_date"),
                      F.min_by("total_pages", "page").alias("total_pages"),
                      F.min_by("total_results", "page").alias("total_results"),
                      F.min_by("dates", "page").alias("dates"),
                      F.array_sort(F.collect_list(F.struct("rank", "record_json"))).alias("rs")))
    empty = snapshots.where("record_count = 0").drop("record_count")
    envelopes = envelopes.unionByName(empty.select(
        "*", F.lit(1).cast("bigint").alias("env_page"),
        F.array().cast("array<struct<rank:int,record_json:string>>").alias("rs")))
    results = F.concat(F.lit("["), F.array_join(F.transform("rs", lambda r: r["record_json"]), ","),
                       F.lit("]"))
    head = F.to_json(F.struct(
        "snapshot_id", "dataset", "feed", "region", F.col("run_date").cast("string").alias("run_date"),
        F.col("env_page").alias("page"), "total_pages", "total_results", "dates"),
        {"ignoreNullFields": "false"})
    line = F.concat(F.expr("substring(head, 1, length(head) - 1)"), F.lit(',"results":'), results,
                    F.lit("}"))
    return (envelopes.withColumn("head", head)
            .select("feed", "snapshot_id", "env_page", line.alias("value")))


def genre_envelopes(screened: DataFrame) -> DataFrame:
    """The accepted genres reply of each dataset and run (latest fetched_at,
    ties by greater response_id), as one JSON line each."""
    good = screened.where((F.col("feed") == GENRES_FEED) & F.col("accepted"))
    newest = (good.groupBy("dataset", "run_date")
              .agg(F.max_by(F.struct("language", F.try_variant_get(F.col("_v"), "$.genres",
                                                                   "array<variant>").alias("genres")),
                            F.struct("fetched_at", "response_id")).alias("g")))
    value = F.to_json(F.struct("dataset", F.col("run_date").cast("string").alias("run_date"),
                               "g.language", "g.genres"), {"ignoreNullFields": "false"})
    return newest.select(F.lit(GENRES_FEED).alias("feed"), "dataset", "run_date", value.alias("value"))


def report_records(listings: DataFrame) -> DataFrame:
    """Records of the landed now_playing envelopes (already cut), one row each."""
    return (listings.where(F.col("feed") == NOW_PLAYING)
            .select("snapshot_id", "dataset", "run_date", F.posexplode("results").alias("pos", "r"))
            .select("snapshot_id", "dataset", "run_date", "pos", "r.*"))


def reports_per_snapshot(records: DataFrame, genres: DataFrame) -> dict[str, DataFrame]:
    """The five reports over landed now_playing records; the lookup of a
    snapshot is the genres envelope of its dataset and run_date."""
    lookup = genres.select("dataset", "run_date", F.inline("genres")).select(
        "dataset", "run_date", F.col("id").alias("genre_id"), "name")
    pairs = records.select("snapshot_id", "dataset", "run_date", "vote_average",
                           F.explode("genre_ids").alias("genre_id"))
    dated = records.select("snapshot_id", "title", "vote_average",
                           strict_date("release_date").alias("release_date"))
    best = top_k_per_group(dated, ["snapshot_id"], vote_order(F.col("release_date").asc_nulls_last()),
                           5, "_rank")
    counts = pairs.groupBy("snapshot_id", "dataset", "run_date", "genre_id").agg(
        F.count(F.lit(1)).alias("movie_count"))
    return {
        "avg_votes": records.select("snapshot_id", "title", "vote_average"),
        "avg_votes_ordered": best.select("snapshot_id", F.col("title").alias("movie_title"),
                                         "release_date", "vote_average"),
        "avg_votes_by_genres": (pairs.join(lookup, ["dataset", "run_date", "genre_id"])
                                .groupBy("snapshot_id", F.col("name").alias("genre_name"))
                                .agg(mean_half_away("vote_average").alias("average_vote"))),
        "movie_count_by_release_month": (records.groupBy(
            "snapshot_id", release_month("release_date").alias("release_month"))
            .agg(F.count(F.lit(1)).alias("movie_count"))),
        "movie_count_by_genre": (counts.join(lookup, ["dataset", "run_date", "genre_id"], "left")
                                 .select("snapshot_id", "name", "movie_count")),
    }


# --- The job ------------------------------------------------------------------

@dataclass
class DailyJob:
    """One daily refresh over a DataFrame of raw replies, writing under ``root``.

    ``run_id`` names the run: runs under one root keep apart what they land, and
    each replaces the raw tables and reports of the one before.  Repeating a
    finished run returns its rows again.

    ``stop_before`` names a stage, or one table of it such as
    ``report-avg_votes``, at which the run is interrupted (for drills and tests
    of restarts); it raises ``JobStopped`` before that stage starts,
    or, with ``stop_inside``, after the stage wrote its data but before it was
    recorded as finished.
    """

    spark: SparkSession
    replies: DataFrame
    root: str
    run_id: str
    k: int = DEFAULT_CUT
    stop_before: str | None = None
    stop_inside: bool = False
    store: TableStore = field(init=False)

    def __post_init__(self):
        self.root = self.root.rstrip("/")
        self.store = TableStore(self.spark, self.root)

    @property
    def work(self) -> str:
        return f"{self.root}/work/{self.run_id}"

    def landing(self, kind: str) -> str:
        """Folder of this run's landed ``listings`` or ``genres``."""
        return f"{self.root}/landing/{kind}/run={self.run_id}"

    def _stage(self, name: str, action) -> None:
        if self.store.stage_done(name, self.run_id):
            return
        if self.stop_before == name and not self.stop_inside:
            raise JobStopped(f"stopped before {name}")
        action()
        if self.stop_before == name and self.stop_inside:
            raise JobStopped(f"stopped inside {name}")
        self.store.mark_stage(name, self.run_id)

    def _write(self, df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(f"{self.work}/{name}")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.work}/{name}")

    def _validate(self) -> None:
        self._write(screen(self.replies), "validated")

    def validated(self) -> DataFrame:
        return self._read("validated")

    def _quarantine(self) -> None:
        self._write(self.validated().where(~F.col("accepted")).select(
            "response_id", "dataset", "run_date", "snapshot_id", "page", "status", "reason"),
            "quarantine")

    def quarantined(self) -> DataFrame:
        return self._read("quarantine")

    def _assemble(self) -> None:
        self._stage("assemble-pages", lambda: self._write(
            complete_pages(newest_accepted(self.validated())), "pages"))
        pages = self._read("pages")
        self._write(complete_snapshots(pages), "snapshots")
        self._write(assemble(pages, self.k), "assembled")

    def snapshots(self) -> DataFrame:
        """The run's complete snapshots, those without records included."""
        return self._read("snapshots")

    def assembled(self) -> DataFrame:
        return self._read("assembled")

    def _land(self) -> None:
        (listing_envelopes(self.assembled(), self.snapshots()).select("feed", "value")
         .write.mode("overwrite").partitionBy("feed").text(self.landing("listings")))
        (genre_envelopes(self.validated()).select("value")
         .write.mode("overwrite").text(self.landing("genres")))

    def landed_listings(self) -> DataFrame:
        """This run's landed listing envelopes."""
        return self.spark.read.schema(LANDED_LISTING_SCHEMA).json(self.landing("listings"))

    def landed_genres(self) -> DataFrame:
        """This run's landed genres envelopes."""
        return self.spark.read.schema(LANDED_GENRES_SCHEMA).json(self.landing("genres"))

    def _publish_all(self, tables: dict[str, DataFrame], kind: str) -> None:
        """Publish independent tables concurrently (one Spark job each, submitted
        from driver threads); each is committed and marked on its own."""
        def publish(name: str) -> None:
            self._stage(f"{kind}-{name}", lambda: self.store.publish(name, tables[name]))

        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            for future in [pool.submit(publish, name) for name in tables]:
                future.result()

    def _load(self) -> None:
        """Raw tables named after the feeds, from this run's landed files.  The
        schema is inferred in one pass over the run's listing files."""
        feeds = [r["feed"] for r in self.snapshots().select("feed").distinct().collect()]
        raw = {}
        if any(not self.store.stage_done(f"load-{feed}_table", self.run_id) for feed in feeds):
            landed = self.spark.read.json(self.landing("listings"))
            raw = {f"{feed}_table": landed.where(F.col("feed") == feed).drop("feed") for feed in feeds}
        genres = self.landed_genres()
        raw["genres_table"] = (genres if genres.isEmpty()
                               else self.spark.read.json(self.landing("genres")))
        self._publish_all(raw, "load")

    def _reports(self) -> None:
        self._stage("reports-records", lambda: self._write(
            report_records(self.landed_listings()), "report_records"))
        self._publish_all(reports_per_snapshot(self._read("report_records"), self.landed_genres()),
                          "report")
        self._write(self._report_sizes(), "summary")

    def land_only(self) -> DataFrame:
        """Run the stages up to landing; return the landed records."""
        self._stage("validate", self._validate)
        self._stage("quarantine", self._quarantine)
        self._stage("assemble", self._assemble)
        self._stage("land", self._land)
        return landed_records(self.assembled())

    def run(self) -> DataFrame:
        """Run what is left of the job; one row per report and now_playing snapshot."""
        self.land_only()
        self._stage("load", self._load)
        self._stage("reports", self._reports)
        return self._read("summary")

    def _report_sizes(self) -> DataFrame:
        """Rows that each report holds for each complete now_playing snapshot."""
        snapshots = self.snapshots().where(F.col("feed") == NOW_PLAYING).select("snapshot_id")
        rows = None
        for name in REPORTS:
            counts = (self.store.read(name).groupBy("snapshot_id")
                      .agg(F.count(F.lit(1)).alias("row_count")))
            part = (snapshots.join(counts, "snapshot_id", "left")
                    .select(F.lit(name).alias("report"), "snapshot_id",
                            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))
            rows = part if rows is None else rows.unionByName(part)
        return rows
