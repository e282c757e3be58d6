"""Every report and job of the package as a function of ``(spark, folder)``.

``folder`` holds the input tables as ``<folder>/<table>.parquet``.  Each
function reads what it needs and returns a lazy DataFrame; jobs that publish
tables or land files do so before returning their summary.  This module is
the catalogue of what the package computes; the logic lives in ``plans``,
``operators``, ``sources`` and ``streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.lookup import current_lookup
from marquee.plans import (audits, backfill, daily, estimates, listings, lookups, model, movies, refresh,
                           reports, runs, series, sink)
from marquee.plans import replies as reply_reports
from marquee.plans.current_movies import CurrentMovies
from marquee.plans.sink import TableStore
from marquee.session import fresh_folder, work_root
from marquee.sources import landing, replies, tables
from marquee.streaming import movies as stream_movies
from marquee.streaming import replies as stream_replies
from marquee.streaming.epochs import table_glob


def _cut(spark: SparkSession, folder: str) -> DataFrame:
    return reports.now_playing_cut(tables.listing_pages(spark, folder))


def _curated_store(spark: SparkSession) -> TableStore:
    """The lasting store of published tables, in the shared work folder."""
    return TableStore(spark, work_root(spark) + "/curated", "marquee_curated")


def _published(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Replace the table ``name`` with ``rows`` and return the written version."""
    version, _ = _curated_store(spark).publish(name, rows)
    return spark.table(version)


# --- The five curated reports -------------------------------------------------

def avg_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Title and vote of every record in each now_playing snapshot's top-250 cut."""
    return _published(spark, "avg_votes", reports.avg_votes(_cut(spark, folder)))


def avg_votes_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """The five best-rated records of each now_playing snapshot's top-250 cut."""
    return _published(spark, "avg_votes_ordered", reports.avg_votes_ordered(_cut(spark, folder)))


def avg_votes_by_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Mean vote per genre name over each now_playing snapshot's top-250 cut."""
    lookup = reports.current_lookup(tables.genre_lists(spark, folder))
    return _published(spark, "avg_votes_by_genres",
                      reports.avg_votes_by_genres(_cut(spark, folder), lookup))


def movie_count_by_release_month(spark: SparkSession, folder: str) -> DataFrame:
    """Records per release month in each now_playing snapshot's top-250 cut."""
    return _published(spark, "movie_count_by_release_month",
                      reports.movie_count_by_release_month(_cut(spark, folder)))


def movie_count_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Records per genre id in each top-250 cut, labelled with genre names."""
    lookup = reports.current_lookup(tables.genre_lists(spark, folder))
    return _published(spark, "movie_count_by_genre",
                      reports.movie_count_by_genre(_cut(spark, folder), lookup))


# --- Unnesting and ranking ----------------------------------------------------

def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return tables.listing_pages(spark, folder)


def _lookup(spark: SparkSession, folder: str) -> DataFrame:
    return current_lookup(tables.genre_lists(spark, folder))


def flatten_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every loaded page, with snapshot, feed, page and position."""
    return listings.all_records(_pages(spark, folder))


def flatten_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Every record and element of its genre id list, with both positions."""
    return listings.record_tags(_pages(spark, folder))


def flatten_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry of every genre lookup envelope."""
    return listings.lookup_entries(tables.genre_lists(spark, folder))


def topk_popular(spark: SparkSession, folder: str, k: int = 250) -> DataFrame:
    """The k most popular records of every snapshot, stable on arrival order."""
    return listings.topk_popular(_pages(spark, folder), k)


def top_voted_per_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest-voted records of every snapshot, uncut."""
    return listings.top_voted_per_snapshot(_pages(spark, folder))


# --- Genre reports over the whole history -------------------------------------

def lookup_names_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Genre names for every record and genre id pair that has a lookup entry."""
    return listings.lookup_names_inner(_pages(spark, folder), _lookup(spark, folder))


def orphan_genre_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Genre ids used by records but missing from the current lookup."""
    return listings.orphan_genre_ids(_pages(spark, folder), _lookup(spark, folder))


def genre_vote_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean vote per feed and genre name over the whole uncut history."""
    return listings.genre_vote_means(_pages(spark, folder), _lookup(spark, folder))


def genre_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per feed and genre id, labelled by lookup name, orphans kept."""
    return listings.genre_record_counts(_pages(spark, folder), _lookup(spark, folder))


def genre_vote_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly mean vote per genre name across all now_playing listings."""
    return listings.genre_vote_trend(_pages(spark, folder), _lookup(spark, folder))


def sort_genres_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """Genre ids ranked by how many now_playing records carry them."""
    return listings.sort_genres_by_count(_pages(spark, folder))


def top_movies_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """The ten movies listed most often in now_playing for each genre id."""
    return listings.top_movies_per_genre(_pages(spark, folder))


def genre_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """How often two genres are given together on one record."""
    return listings.genre_pairs(_pages(spark, folder))


def latest_avg_votes_by_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Mean vote per genre name of the newest now_playing snapshot per market."""
    return listings.latest_avg_votes_by_genres(_pages(spark, folder), _lookup(spark, folder))


# --- Distributions and profiles -----------------------------------------------

def release_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per feed and release month over the whole uncut history."""
    return listings.release_month_counts(_pages(spark, folder))


def vote_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Records per feed in half-point vote buckets."""
    return listings.vote_histogram(_pages(spark, folder))


def region_language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """now_playing records and movies per market and original language."""
    return listings.region_language_mix(_pages(spark, folder))


def snapshot_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Pages, records, movies, mean vote and top popularity of every snapshot."""
    return listings.snapshot_summary(_pages(spark, folder))


def field_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, empty and malformed record fields per feed."""
    return listings.field_null_profile(_pages(spark, folder))


def parse_release_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw release-date text mapped strictly to a date and month label."""
    return listings.parse_release_dates(_pages(spark, folder))


def repeated_records_across_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Movies served at more than one position of the same snapshot."""
    return listings.repeated_records_across_pages(_pages(spark, folder))


# --- Audits -------------------------------------------------------------------

def late_loaded_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Listing pages loaded on a later day than the run they belong to."""
    return audits.late_loaded_pages(_pages(spark, folder))


def dataset_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """How recent and how complete the loaded runs of each dataset and feed are."""
    return audits.dataset_freshness(_pages(spark, folder))


def pagination_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, extra, repeated and inconsistent pages of every snapshot."""
    return audits.pagination_gaps(_pages(spark, folder))


# --- Movies -------------------------------------------------------------------

def movie_current(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per movie: latest values, first and last sighting.

    The pages of the newest load day are merged into the table made from all earlier ones."""
    pages = _pages(spark, folder)
    day = F.to_date("loaded_at")
    is_new = F.coalesce(day == F.lit(pages.agg(F.max(day)).first()[0]), F.lit(False))
    current = CurrentMovies(spark, fresh_folder(spark, "current-movies"))
    current.merge(pages.where(~is_new))
    current.merge(pages.where(is_new))
    return current.rows()


def movie_title_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versioned history of each movie's displayed title."""
    return movies.movie_title_history(_pages(spark, folder))


def title_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Movies listed under several titles, cosmetic variants told apart."""
    return movies.title_conflicts(_pages(spark, folder))


def release_to_listing_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Days between a movie's release and its first now_playing listing."""
    return movies.release_to_listing_lag(_pages(spark, folder))


# --- Series -------------------------------------------------------------------

def daily_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each movie's list position against the series' previous run."""
    return series.daily_rank_changes(_pages(spark, folder))


def new_entries_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Movies entering and leaving each feed listing from run to run."""
    return series.new_entries_per_run(_pages(spark, folder))


def now_playing_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken runs of consecutive now_playing listing days per movie and market."""
    return series.now_playing_streaks(_pages(spark, folder))


def feed_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Shared movies of the popular and top_rated listings of one day and market."""
    return series.feed_overlap(_pages(spark, folder))


def upcoming_to_now_playing(spark: SparkSession, folder: str) -> DataFrame:
    """Days movies take from the upcoming to the now_playing listing of a market."""
    return series.upcoming_to_now_playing(_pages(spark, folder))


# --- Genre lookup history -----------------------------------------------------

def genre_name_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of genre names between successive lookup fetches per language."""
    return lookups.genre_name_changes(tables.genre_lists(spark, folder))


def genre_names_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Current names of every genre id in every fetched language."""
    return lookups.genre_names_by_language(tables.genre_lists(spark, folder))


def labelled_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing record with the genre names valid when it was loaded, written to the
    table ``labelled_listings``."""
    return _published(spark, "labelled_listings", lookups.labelled_listings(
        _pages(spark, folder), tables.genre_lists(spark, folder)))


# --- Raw replies --------------------------------------------------------------

def _replies(spark: SparkSession, folder: str) -> DataFrame:
    return tables.page_responses(spark, folder)


def validate_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw reply classified as accepted or rejected, with the reason; the
    rejected ones are written to the table ``reply_quarantine``."""
    _curated_store(spark).publish("reply_quarantine", replies.quarantine_rows(_replies(spark, folder)))
    return replies.classify(_replies(spark, folder))


def redact_request_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Logged request paths with the API credential removed."""
    return replies.redact_request_paths(_replies(spark, folder))


def parse_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of every accepted list-feed reply."""
    return replies.parse_bodies(_replies(spark, folder), replies.BODY_FIELDS)


def parse_genre_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup entries of every accepted genres reply."""
    return replies.parse_genre_replies(_replies(spark, folder))


def status_by_feed_day(spark: SparkSession, folder: str) -> DataFrame:
    """Replies and requested pages per feed, fetch day and HTTP status."""
    return reply_reports.status_by_feed_day(_replies(spark, folder))


def retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Retries of every page request and whether it finally succeeded."""
    return reply_reports.retry_outcomes(_replies(spark, folder))


def page_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Pages each paginated fetch must read, and whether each was obtained."""
    return reply_reports.page_plan(_replies(spark, folder))


# --- Landing buckets ----------------------------------------------------------

def _objects(spark: SparkSession, folder: str) -> DataFrame:
    return tables.landing_files(spark, folder)


def current_objects(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every object name in the landing buckets."""
    return landing.current_objects(_objects(spark, folder))


def discover_files(spark: SparkSession, folder: str) -> DataFrame:
    """Live landing objects whose names end in '.json'."""
    return landing.discover_files(_objects(spark, folder))


def table_names(spark: SparkSession, folder: str) -> DataFrame:
    """Raw table name of every object name in the landing buckets."""
    return landing.table_names(_objects(spark, folder))


# --- Estimates and clusters ---------------------------------------------------

def approx_distinct_movies_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct movies per genre id over the whole history."""
    return estimates.approx_distinct_movies_by_genre(_pages(spark, folder))


def approx_frequent_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Movies appearing most often across all listings, with approximate counts."""
    work_root(spark)
    return estimates.approx_frequent_movies(_pages(spark, folder))


def approx_popularity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of popularity per feed."""
    return estimates.approx_popularity_quantiles(_pages(spark, folder))


def popularity_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of popularity per feed."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return estimates.popularity_percentiles(_pages(spark, folder), partitions)


def title_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Movie ids that probably denote the same film, linked through titles and year."""
    work_root(spark)
    return movies.title_clusters(_pages(spark, folder))


# --- Jobs that land files and publish tables ----------------------------------

def extract_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the fetched replies, land complete snapshots (now_playing cut to
    its 250 most popular records) and return the landed records."""
    job = daily.DailyJob(spark, _replies(spark, folder), fresh_folder(spark, "extract_feeds"), "extract")
    return job.land_only()


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole daily job; one row per report and landed now_playing snapshot."""
    job = daily.DailyJob(spark, _replies(spark, folder), fresh_folder(spark, "daily_refresh"), "daily")
    return job.run()


def daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The five reports as they stand after each of a dataset's consecutive runs,
    written to the table ``run_reports``."""
    reports_df = runs.reports_after_runs(tables.run_replies(spark, folder),
                                         fresh_folder(spark, "daily_runs"))
    store = _curated_store(spark)
    store.publish("run_reports", reports_df)
    return store.read("run_reports")


def schema_changes_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Record fields that appear, vanish or change type from one run to the next."""
    return runs.schema_changes_per_run(tables.run_replies(spark, folder))


def rerun_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The daily job stopped inside every stage in turn (after the stage wrote its
    data, before it was recorded), and between two reports, and restarted each
    time on the same folder; ends with the outcome of one clean run."""
    root = fresh_folder(spark, "rerun_refresh")
    replies_df = _replies(spark, folder)
    for stage in (*daily.STAGES[:-1], "report-avg_votes_ordered", daily.STAGES[-1]):
        try:
            daily.DailyJob(spark, replies_df, root, "daily", stop_before=stage, stop_inside=True).run()
        except daily.JobStopped:
            pass
    return daily.DailyJob(spark, replies_df, root, "daily").run()


def refresh_curated(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the five curated reports from the loaded pages and lookup; one row
    per report with the number of rows its new table holds."""
    return refresh.refresh_curated(spark, tables.listing_pages(spark, folder),
                                   tables.genre_lists(spark, folder), _curated_store(spark),
                                   fresh_folder(spark, "refresh_curated"))


def backfill_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The five reports of past now_playing listings whose pages late replies fill or replace,
    brought up to date in the stored reports of the whole history."""
    history = backfill.ListingReports(spark, fresh_folder(spark, "listing-reports"))
    lookup = tables.genre_lists(spark, folder)
    history.create(tables.listing_pages(spark, folder), lookup)
    return history.merge(_replies(spark, folder), lookup)


def merge_page_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store the page history with one row per page, upsert the newest accepted
    replies (only the touched run days are rewritten) and return one row per
    key of the stored history with where it came from."""
    history = tables.listing_pages(spark, folder)
    replies_df = _replies(spark, folder)
    root = fresh_folder(spark, "merge_page_history")
    (reply_reports.one_row_per_page(history).write.partitionBy(*reply_reports.HISTORY_PARTITIONS)
     .parquet(root + "/listing_pages"))
    merged = reply_reports.upsert_history(spark, root + "/listing_pages", replies_df, root + "/staging")
    stored = spark.read.schema(history.schema).parquet(root + "/listing_pages")
    return reply_reports.merged_page_sources(stored, merged)


def load_raw_tables(spark: SparkSession, folder: str,
                    bucket_roots: dict[str, str] | None = None) -> DataFrame:
    """What loading the landing buckets does with each current '.json' object.

    Where ``bucket_roots`` says in which folder each bucket's objects lie, they
    are loaded as raw tables of the names given."""
    plan = landing.load_plan(_objects(spark, folder))
    if bucket_roots:
        landing.load_objects(_curated_store(spark), plan, bucket_roots)
    return plan


def run_sql_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Run a Spark SQL query over the loaded tables and publish it as a table."""
    tables.listing_pages(spark, folder).createOrReplaceTempView("listing_pages")
    tables.genre_lists(spark, folder).createOrReplaceTempView("genre_lists")
    store = TableStore(spark, fresh_folder(spark, "run_sql_to_table"))
    return sink.run_sql_to_table(store, "feed_daily_volume", refresh.FEED_DAILY_VOLUME_SQL)


def infer_body_schema(spark: SparkSession, folder: str) -> DataFrame:
    """One merged nested schema for all parseable reply bodies, per feed and overall."""
    return replies.infer_body_schema(_replies(spark, folder))


# --- Streaming ----------------------------------------------------------------

def _stream_args(spark: SparkSession, folder: str, table: str, purpose: str):
    root = fresh_folder(spark, purpose)
    schema = tables.read_table(spark, folder, table).schema
    return table_glob(folder, table), schema, root + "/out", root + "/checkpoint"


def stream_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Replies per feed, status and UTC hour from a stream of raw replies."""
    return stream_replies.status_counts(
        spark, *_stream_args(spark, folder, tables.PAGE_RESPONSES, "stream_status_counts"))


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected replies diverted into a quarantine table as they arrive."""
    return stream_replies.quarantine(
        spark, *_stream_args(spark, folder, tables.PAGE_RESPONSES, "stream_quarantine"))


def stream_accepted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The latest accepted reply per snapshot page, kept from a reply stream."""
    return stream_replies.accepted_pages(
        spark, *_stream_args(spark, folder, tables.PAGE_RESPONSES, "stream_accepted_pages"))


def stream_movie_current(spark: SparkSession, folder: str) -> DataFrame:
    """The current-movie table maintained from a stream of loaded pages."""
    return stream_movies.movie_current(
        spark, *_stream_args(spark, folder, tables.LISTING_PAGES, "stream_movie_current"))


# --- Model --------------------------------------------------------------------

def predict_vote_average(spark: SparkSession, folder: str) -> DataFrame:
    """Vote averages predicted from genres, language, popularity and release timing."""
    work_root(spark)
    return model.predict_vote_average(_pages(spark, folder))
