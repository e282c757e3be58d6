"""Publishing tables so that readers only ever see complete versions.

A published table is a catalog view with the public name over a versioned
table.  A new version is written as a table of its own first; only when that write
has committed is the view pointed at it.  A job that fails or is stopped midway
therefore leaves the previous version readable, and every tool that reads the
catalog finds the tables under their names.

What each name stands for is also kept in small files beside the tables, one for all
tables that are published together.  A session whose catalog does not outlive it finds
them again when it opens the store.

Finished stages of multi-stage jobs are marked by small committed folders, which
lets a restarted job skip work that already committed.  Old versions are kept.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.sources.files import Storage

TOGETHER = 200  # tables whose names are kept in one file, and shown by one thread


@lru_cache(maxsize=10_000)  # many tables have the columns of another
def columns(fields: str) -> str:
    """A schema in JSON as the column list of CREATE TABLE."""
    return StructType.fromJson(json.loads(fields)).toDDL()


class TableStore:
    """The tables of one database, stored under ``root``, and its stage markers.

    Stores opened on the same root share a database, which is named after the
    root unless ``database`` names it.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or "marquee_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]
        location = f"{self.root}/tables".replace("\\", "\\\\").replace("'", "\\'")
        self.storage = Storage(spark)
        known = spark.catalog.databaseExists(self.database)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{location}'")
        if not known:
            self._find_tables()

    def _find_tables(self) -> None:
        """Bring the tables of earlier sessions into this session's catalog."""
        if self.storage.files(f"{self.root}/names/*.json"):
            entries = self.spark.read.schema(
                "name string, version string, location string, format string, fields string, clustered string, "
                "since bigint").json(f"{self.root}/names/*.json")
            newest = F.max_by(F.struct(*[c for c in entries.columns if c != "since"]), F.coalesce("since", F.lit(0)))
            found = entries.groupBy("name").agg(newest.alias("entry")).select("entry.*").collect()
            with ThreadPoolExecutor(max_workers=8) as pool:
                list(pool.map(lambda row: self._show(**row.asDict()), found))

    def _show(self, name: str, version: str, location: str, format: str, fields: str,
              clustered: str | None = None) -> str:
        """Make the view ``name`` stand for a version, which lies in ``location``."""
        table = f"`{self.database}`.`{version}`"
        place = location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns(fields)}) USING {format} {clustered or ''} "
                       f"LOCATION '{place}'")
        self.spark.sql(f"CREATE OR REPLACE VIEW `{self.database}`.`{name}` AS SELECT * FROM {table}")
        return table

    def _announce(self, *entries: dict) -> list[str]:
        """Record what names now stand for, for later sessions too."""
        names = [entry["name"] for entry in entries]
        file = names[0] if len(names) == 1 else hashlib.sha1("/".join(names).encode()).hexdigest() + ".tables"
        since = time.time_ns()  # of several entries for a name, the newest counts
        self.storage.write(f"{self.root}/names/{file}.json",
                           "\n".join(json.dumps({**entry, "since": since}) for entry in entries))
        return [self._show(**entry) for entry in entries]

    def show_folders(self, folders: Iterable[tuple[str, str, StructType, str]]) -> list[str]:
        """Publish folders of complete data files as tables, each given by its name, folder,
        schema and format; return the names of the versions."""
        return self._announce(*[{"name": name, "version": f"{name}__{uuid.uuid4().hex}", "location": folder,
                                 "format": format, "fields": schema.json()} for name, folder, schema, format in folders])

    def publish(self, name: str, df: DataFrame, bucket_by: str | None = None, buckets: int = 0) -> tuple[str, int]:
        """Write ``df`` as a new version of table ``name``; return (version's name, rows).

        With ``bucket_by``, rows are stored in ``buckets`` by that column, so that joins
        on it need not shuffle the table.  The row count is observed while writing, so
        no second pass is made.
        """
        version = f"{name}__{uuid.uuid4().hex}"
        folder = f"{self.root}/tables/{version}"
        observed = Observation(f"publish_{uuid.uuid4().hex}")
        rows = df.observe(observed, F.count(F.lit(1)).alias("rows")).write
        clustered = None
        if bucket_by:
            clustered = f"CLUSTERED BY (`{bucket_by}`) INTO {buckets} BUCKETS"
            rows.format("parquet").bucketBy(buckets, bucket_by).option("path", folder).saveAsTable(
                f"`{self.database}`.`{version}`")
        else:
            rows.parquet(folder)
        table, = self._announce({"name": name, "version": version, "location": folder, "format": "parquet",
                                 "fields": df.schema.json(), "clustered": clustered})
        return table, int(observed.get.get("rows", 0))

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"`{self.database}`.`{name}`")

    def read(self, name: str) -> DataFrame:
        """The newest complete version of a table."""
        if not self.has(name):
            raise KeyError(f"table {name!r} has not been published in {self.database}")
        return self.spark.table(f"`{self.database}`.`{name}`")

    def _marker(self, stage: str, run_id: str) -> str:
        return f"{self.root}/stages/{run_id}/{stage}"

    def stage_done(self, stage: str, run_id: str) -> bool:
        return self.storage.exists(self._marker(stage, run_id) + "/_SUCCESS")

    def mark_stage(self, stage: str, run_id: str) -> None:
        self.spark.range(1).coalesce(1).write.mode("overwrite").parquet(self._marker(stage, run_id))


def show_all(folders: Iterable[tuple[TableStore, str, str, StructType, str]]) -> None:
    """Publish folders of complete data files as tables of any number of stores.

    Each is given by its store, then as for ``show_folders``.  Several threads ask the
    catalog, since every table takes calls of its own.
    """
    of_store: dict[str, tuple[TableStore, list]] = {}
    for store, *folder in folders:
        of_store.setdefault(store.root, (store, []))[1].append(folder)
    parts = []
    for store, found in of_store.values():
        found.sort(key=lambda folder: folder[0])
        parts += [(store, found[i:i + TOGETHER]) for i in range(0, len(found), TOGETHER)]
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(lambda part: part[0].show_folders(part[1]), parts))


def run_sql_to_table(store: TableStore, name: str, query: str, args: dict | None = None) -> DataFrame:
    """Run a caller-supplied Spark SQL query over the registered tables and
    publish its result as table ``name``; returns the published table."""
    result = store.spark.sql(query, args=args or {})
    store.publish(name, result)
    return store.read(name)
