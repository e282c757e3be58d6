"""The daily job on lasting datasets: each run replaces what it brings anew.

A dataset is what one deployment keeps: its newest landed files, a raw table for each
of them, and the five reports.  They stand together in one database per dataset, which
later sessions find again.  A run brings the replies of one day.  A feed without a
complete listing that day, or a day without a lookup, leaves the earlier file and table
as they are, and the reports are made from what then stands.

All runs that datasets have to catch up with are worked on together, so the number of
jobs depends neither on how many runs there are nor on how many datasets.  Every run's files
are written and loaded, and its reports made from what stands after it, which is looked
up by key.  Files and tables are then replaced once, by those that stand after a dataset's
last run.  Repeating a dataset's last run changes nothing.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.plans import daily
from marquee.plans.reports import report_rows
from marquee.plans.sink import TableStore, show_all
from marquee.sources.files import Storage, draft_files, place_files, stored
from marquee.sources.landing import load_lines, table_name

RUN = ["dataset", "run_date"]
LANDED = "namespace string, feed string, turn int, value string"  # lines of landed files


class LastingDatasets:
    """All datasets kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.stores: dict[str, TableStore] = {}

    def namespace(self, dataset) -> Column:
        """Name of a dataset's database, also that of its folder: a readable part and a hash."""
        readable = F.lower(F.regexp_replace(dataset, "[^A-Za-z0-9]+", "_"))
        return F.concat(readable, F.lit("_"), F.substring(F.sha1(F.concat(F.lit(self.root), dataset).cast("binary")), 1, 10))

    def tables(self, dataset: str) -> TableStore:
        """Raw tables and reports of one dataset."""
        return self._store(self.spark.range(1).select(self.namespace(F.lit(dataset))).first()[0])

    def _store(self, namespace: str) -> TableStore:
        if namespace not in self.stores:
            self.stores[namespace] = TableStore(self.spark, f"{self.root}/datasets/{namespace}", namespace)
        return self.stores[namespace]

    def run(self, replies: DataFrame) -> None:
        """Bring datasets up to date with the runs (dataset and run_date) in ``replies``."""
        screened = stored(daily.screen(replies), "screened-replies")
        self._write_runs(screened.where(~F.col("accepted")).select(
            *RUN, "snapshot_id", "feed", "page", "status", "reason"), "quarantine")
        order = Window.partitionBy("dataset").orderBy("run_date")
        runs = stored(screened.select(*RUN).distinct().withColumn("turn", F.row_number().over(order))
                      .withColumn("namespace", self.namespace(F.col("dataset"))), "runs")
        namespaces = [row[0] for row in runs.where("turn = 1").select("namespace").collect()]
        with ThreadPoolExecutor(max_workers=8) as pool:
            list(pool.map(self._store, namespaces))
        earlier = self._standing(namespaces)
        lines = stored(self._lines(screened).join(runs, RUN).select("namespace", "feed", "turn", "env_page", "value")
                       .repartition("namespace", "feed", "turn"), "landing-lines")  # a file's lines lie together
        self._land(lines)
        self._publish(earlier.unionByName(lines.drop("env_page")), runs, namespaces)

    def _write_runs(self, rows: DataFrame, name: str) -> None:
        """Keep rows of some runs, in place of what was kept of these runs before."""
        tasks = 2 * self.spark.sparkContext.defaultParallelism  # there may be many runs of few rows
        (rows.withColumns({"of_dataset": self.namespace(F.col("dataset")), "of_date": F.col("run_date")})
         .repartition(tasks, "of_dataset", "of_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("of_dataset", "of_date").parquet(f"{self.root}/{name}"))

    def quarantined(self) -> DataFrame:
        """Rejected replies of all runs, with the reason."""
        return self.spark.read.parquet(f"{self.root}/quarantine").drop("of_dataset", "of_date")

    def _lines(self, screened: DataFrame) -> DataFrame:
        """Each run's newest complete listing of every feed, and its lookup, as lines of files."""
        pages = daily.complete_pages(daily.newest_accepted(screened))
        newest = pages.groupBy(*RUN, "feed").agg(F.max("snapshot_id").alias("snapshot_id"))
        pages = stored(pages.join(newest.select("snapshot_id"), "snapshot_id", "left_semi"), "complete-pages")
        snapshots = daily.complete_snapshots(pages)
        listings = (daily.listing_envelopes(stored(daily.assemble(pages), "assembled"), snapshots)
                    .join(snapshots.select("snapshot_id", *RUN), "snapshot_id"))
        return listings.select(*RUN, "feed", "env_page", "value").unionByName(daily.genre_envelopes(screened).select(
            *RUN, "feed", F.lit(1).cast("bigint").alias("env_page"), "value"))

    def _standing(self, namespaces: list[str]) -> DataFrame:
        """Lines of the files that stand before the first turn, kept from being replaced."""
        known = set(namespaces)
        paths = [path for path in Storage(self.spark).files(f"{self.root}/landing/*/*.json") if path.split("/")[-2] in known]
        if not paths:
            return self.spark.createDataFrame([], LANDED)
        path = F.split("_metadata.file_path", "/")
        return stored(self.spark.read.text(paths).select(
            F.element_at(path, -2).alias("namespace"), F.substring_index(F.element_at(path, -1), ".", 1).alias("feed"),
            F.lit(0).alias("turn"), "value"), "earlier-lines")

    def _land(self, lines: DataFrame) -> None:
        """Write each run's files, load them into raw tables, and put the last ones in place."""
        name = F.concat("namespace", F.lit("/"), "feed", F.lit(".json"))
        place_files(self.spark, draft_files(lines.withColumn("file", name), ["env_page"]), f"{self.root}/landing")
        load_lines(lambda key: (self._store(key.split(".")[0]), key.split(".")[1]), lines.select(
            F.concat("namespace", F.lit("."), table_name("feed")).alias("table_name"), "turn", "value"),
            f"{self.root}/loads/{uuid.uuid4().hex}")

    def _after_runs(self, landed: DataFrame, runs: DataFrame, feed: str, schema: str) -> DataFrame:
        """What stands of a feed after each run, whichever turn it came in."""
        lines = landed.where(F.col("feed") == feed).select("namespace", F.col("turn").alias("came"), "value")
        came = lines.select("namespace", "came", F.col("came").alias("turn")).distinct()
        so_far = Window.partitionBy("namespace").orderBy("turn")
        last = F.coalesce(F.last("came", ignorenulls=True).over(so_far), F.lit(0))
        return (runs.join(came, ["namespace", "turn"], "left").withColumn("came", last)
                .join(lines, ["namespace", "came"])
                .select(*RUN, F.from_json("value", schema).alias("body")))

    def _publish(self, landed: DataFrame, runs: DataFrame, namespaces: list[str]) -> None:
        """Make the five reports after each run, note them, and publish those of the last runs."""
        listings = self._after_runs(landed, runs, daily.NOW_PLAYING, daily.LANDED_LISTING_SCHEMA)
        records = stored(daily.report_records(listings.select(
            F.struct(*RUN).alias("snapshot_id"), *RUN, "body.feed", "body.results")), "report-records")
        genres = stored(self._after_runs(landed, runs, daily.GENRES_FEED, daily.LANDED_GENRES_SCHEMA)
                        .select(*RUN, "body.genres"), "report-genres")
        found = daily.reports_per_snapshot(records, genres)
        version = f"{self.root}/reports/{uuid.uuid4().hex}"
        last = runs.groupBy("namespace").agg(F.max_by(F.struct(*RUN), "turn").alias("r")).select("namespace", "r.*")

        def publish(name: str) -> DataFrame:
            report = stored(found[name].select("snapshot_id.*", *[c for c in found[name].columns if c != "snapshot_id"]),
                            "reports-after-runs")
            (report.join(last, RUN).repartition("namespace")
             .write.partitionBy("namespace").parquet(f"{version}/{name}"))
            return report

        with ThreadPoolExecutor(max_workers=len(found)) as pool:
            reports = dict(zip(found, pool.map(publish, found)))
        self._write_runs(report_rows(reports, RUN), "report_history")
        folders = [(self._store(namespace), name, f"{version}/{name}/namespace={namespace}", report.schema, "parquet")
                   for namespace in namespaces for name, report in reports.items()]
        for store, _, folder, *_ in folders:
            store.storage.make_folder(folder)  # a report may have no rows
        show_all(folders)

    def report_history(self) -> DataFrame:
        """Every report as it stood after each run, by dataset and day: dataset, run_date, report, label, value."""
        return self.spark.read.schema("dataset string, run_date date, report string, label string, value double"
                                      ).parquet(f"{self.root}/report_history").drop("of_dataset", "of_date").orderBy(*RUN)
