"""Publishing the five curated reports from the loaded tables.

The popularity cut shared by all five reports is computed once and written
as a work table; each report is then published as a new table version.
Reports are published in a fixed order and the first failure stops the rest;
a report that failed leaves its previous version readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from marquee.plans import reports
from marquee.plans.sink import TableStore

# An example of a caller-supplied query for ``run_sql_to_table``: records and
# distinct movies per feed and run day, unnesting with LATERAL VIEW.
FEED_DAILY_VOLUME_SQL = """
SELECT feed, run_date, count(*) AS records, count(DISTINCT r.id) AS movies
FROM listing_pages LATERAL VIEW explode(results) t AS r
GROUP BY feed, run_date
"""


def refresh_curated(spark: SparkSession, pages: DataFrame, genre_lists: DataFrame,
                    store: TableStore, work: str, k: int = reports.DEFAULT_CUT) -> DataFrame:
    """Publish the five reports in ``store``; one row per report with its rows.

    The shared cut is written to ``work``, a folder of this run."""
    cut_path = f"{work}/cut"
    reports.now_playing_cut(pages, k).write.mode("overwrite").parquet(cut_path)
    cut = spark.read.parquet(cut_path)
    published = []
    for name, df in reports.curated_reports(cut, genre_lists).items():
        _, rows = store.publish(name, df)
        published.append((name, rows))
    return spark.createDataFrame(published, "report string, row_count bigint")



