"""Column names and types of the curated reports."""

from __future__ import annotations

from folders import data_folder
from marquee import jobs


def test_report_columns(spark):
    path = data_folder("sf0.001")
    assert jobs.avg_votes_ordered(spark, path).dtypes == [
        ("snapshot_id", "bigint"), ("movie_title", "string"), ("release_date", "date"),
        ("vote_average", "double")]
    assert jobs.avg_votes_by_genres(spark, path).dtypes == [
        ("snapshot_id", "bigint"), ("genre_name", "string"), ("average_vote", "double")]
    assert jobs.movie_count_by_genre(spark, path).dtypes == [
        ("snapshot_id", "bigint"), ("name", "string"), ("movie_count", "bigint")]
