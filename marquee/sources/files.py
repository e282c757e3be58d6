"""Whole text files in shared storage, each replaced in one step.

Spark names the files it writes itself.  A landing folder needs files with names of
their own (``now_playing.json``), and a reader must never see half of one.  So the
files are first written by Spark under the work folder; only after that write has
committed is each moved over the file it replaces.  A write that fails or is stopped
leaves all earlier files as they were.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from marquee.session import fresh_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in the work folder and read it back from there."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Storage:
    """The Hadoop file system calls that the jobs need on Spark's driver."""

    def __init__(self, spark: SparkSession):
        self.hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self.path = self.hadoop.Path
        self.made: set[str] = set()  # folders known to exist
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.overwrite = spark.sparkContext._gateway.new_array(getattr(self.hadoop, "Options$Rename"), 1)
        self.overwrite[0] = getattr(self.hadoop, "Options$Rename").OVERWRITE

    def _path(self, path: str):
        path = self.hadoop.Path(path)
        return path.getFileSystem(self.conf).makeQualified(path)

    def exists(self, path: str) -> bool:
        path = self.hadoop.Path(path)
        return path.getFileSystem(self.conf).exists(path)

    def files(self, pattern: str) -> list[str]:
        """Paths that match a glob pattern."""
        path = self.hadoop.Path(pattern)
        return [str(s.getPath()) for s in path.getFileSystem(self.conf).globStatus(path) or []]

    def make_folder(self, path: str) -> None:
        path = self.hadoop.Path(path)
        path.getFileSystem(self.conf).mkdirs(path)

    def write(self, path: str, text: str) -> None:
        """Write a small text file, over the one that may be there, in one step."""
        draft = self.hadoop.Path(f"{path}.{uuid.uuid4().hex}.draft")
        out = draft.getFileSystem(self.conf).create(draft)
        out.write(bytearray(text.encode()))
        out.close()
        self.replace(str(draft), path)

    def replace(self, source: str, target: str) -> None:
        """Move a file to ``target``, over the file that may be there."""
        folder = target.rsplit("/", 1)[0]
        if folder not in self.made:
            self.make_folder(folder)
            self.made.add(folder)
        new = self.path(target)
        system = new.getFileSystem(self.conf)
        if not system.exists(new) and system.rename(self.path(source), new):  # the quicker call, but it may not overwrite
            return
        source, target = self._path(source), self._path(target)
        self.hadoop.FileContext.getFileContext(target.toUri(), self.conf).rename(source, target, self.overwrite)


def draft_files(lines: DataFrame, order: Sequence[str] = ()) -> str:
    """Write one text file for each value of ``file``, for ``place_files`` to put in place.

    ``lines`` has the columns ``file`` (a name, which may contain '/'), ``value`` (a
    line) and ``order``.  A file's lines are written by one task, in that order.  With a
    column ``turn``, a whole number, there is a file for each turn.  Returns the drafts' folder.
    """
    keys = [c for c in ("file", "turn") if c in lines.columns]
    drafts = fresh_folder(lines.sparkSession, "named-files")
    (lines.repartition(*keys).sortWithinPartitions(*keys, *order).select(*keys, "value")
     .write.partitionBy(*keys).text(drafts))
    return drafts


def place_files(spark: SparkSession, drafts: str, folder: str) -> list[str]:
    """Move drafted files over those that they replace under ``folder``; return their names.

    Of a file that has several turns, the last one stays, so only that is moved.
    """
    storage = Storage(spark)

    def land(draft: str) -> str:
        name = unquote(draft.rsplit("/file=", 1)[-1])
        turns = storage.files(f"{draft}/turn=*")
        last = max(turns, key=lambda turn: int(turn.rsplit("=", 1)[-1])) if turns else draft
        part, = storage.files(f"{last}/part-*")
        storage.replace(part, f"{folder.rstrip('/')}/{name}")
        return name

    with ThreadPoolExecutor(max_workers=8) as pool:
        return sorted(pool.map(land, storage.files(f"{drafts}/file=*")))


def write_files(lines: DataFrame, folder: str, order: Sequence[str] = ()) -> list[str]:
    """Write one text file under ``folder`` for each value of ``file``; return their names.

    ``lines`` and ``order`` are those of ``draft_files``.
    """
    return place_files(lines.sparkSession, draft_files(lines, order), folder)
