"""Readers for the loaded tables.

Every table lives as Parquet under one folder, ``<folder>/<name>.parquet``.
The readers return lazy DataFrames so that filters and column selections of the
caller reach the Parquet scan (predicate pushdown and nested-column pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTING_PAGES = "listing_pages"
PAGE_RESPONSES = "page_responses"
RUN_REPLIES = "run_replies"
GENRE_LISTS = "genre_lists"
LANDING_FILES = "landing_files"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per loaded page of one listing fetch (snapshot)."""
    return read_table(spark, folder, LISTING_PAGES)


def page_responses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per raw HTTP reply received by the fetch stage."""
    return read_table(spark, folder, PAGE_RESPONSES)


def run_replies(spark: SparkSession, folder: str) -> DataFrame:
    """One row per raw HTTP reply of consecutive daily runs."""
    return read_table(spark, folder, RUN_REPLIES)


def genre_lists(spark: SparkSession, folder: str) -> DataFrame:
    """One row per fetched genre lookup envelope."""
    return read_table(spark, folder, GENRE_LISTS)


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per object version in the landing buckets."""
    return read_table(spark, folder, LANDING_FILES)
