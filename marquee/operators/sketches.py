"""Bounded-memory summaries: heavy hitters and exact nearest-rank quantiles.

``frequent_items`` is a mergeable Misra-Gries summary.  Every task reduces its
own values to at most ``k`` counters (each an undercount by at most
``n_task / (k + 1)``); the summaries are then merged by adding counters, which
keeps the total undercount below ``n / (k + 1)``.  Only ``k`` rows per task
cross the network, however many distinct values there are.

``nearest_rank`` finds exact percentiles without sorting a whole group in one
task: values are first collapsed to (value, count), range-partitioned and
sorted across all tasks, and each task's running counts are offset by the
totals of the tasks before it (a table of tasks x groups).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "is_total boolean, item bigint, counter bigint"


def _misra_gries(k: int):
    """Per-task summary over Arrow batches: at most k counters plus the row total.

    The function is self-contained (numpy, pandas and pyarrow only), so it is
    shipped to executors by value.
    """
    def summarise(batches):
        import numpy as np
        import pandas as pd
        import pyarrow as pa
        import pyarrow.compute as pc

        def reduce(counts):
            # Misra-Gries: subtract the (k+1)-th largest count, keep positives.
            if len(counts) <= k:
                return counts
            cut = np.partition(counts.values, len(counts) - (k + 1))[len(counts) - (k + 1)]
            reduced = counts - cut
            return reduced[reduced > 0]

        counts = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            column = batch.column(0)
            total += len(column)
            vc = pc.value_counts(column.drop_null())
            if len(vc) == 0:
                continue
            part = pd.Series(vc.field("counts").to_numpy().astype("int64"),
                             index=vc.field("values").to_numpy())
            counts = pd.concat([counts, part]).groupby(level=0).sum()
            if len(counts) > 4 * (k + 1):
                counts = reduce(counts)
        counts = reduce(counts)
        n = len(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([False] * n + [True]),
             pa.array(list(counts.index.astype("int64")) + [None], type=pa.int64()),
             pa.array(list(counts.values.astype("int64")) + [total], type=pa.int64())],
            names=["is_total", "item", "counter"])

    return summarise


def frequent_items(values: DataFrame, column: str, k: int) -> tuple[DataFrame, int]:
    """Items kept by a merged Misra-Gries summary, and the number of rows.

    Returns ``(items, n)``: ``items`` holds (item, approx_count) with
    approx_count in [count - n / (k + 1), count]; ``n`` counts all rows, NULL
    values included (NULL is never reported as an item).  The summaries are
    materialised once as a small checkpoint (at most k rows per task), so
    reading ``n`` and filtering the items do not recompute them.
    """
    summaries = (values.select(F.col(column).cast("bigint").alias("item"))
                 .mapInArrow(_misra_gries(k), SUMMARY_SCHEMA)).checkpoint()
    n = summaries.where(F.col("is_total")).agg(F.sum("counter")).first()[0] or 0
    items = (summaries.where(~F.col("is_total")).groupBy("item")
             .agg(F.sum("counter").alias("approx_count")))
    return items, int(n)


def nearest_rank(values: DataFrame, group_cols: Sequence[str], value_col: str,
                 percents: Sequence[int], partitions: int) -> DataFrame:
    """Exact nearest-rank percentiles per group.

    For each whole percent X the answer is the value at position ceil(X * n / 100)
    of the group's ascending non-NULL values, computed in integer arithmetic.
    Returns the group columns, ``n`` and one column ``p<i>`` per percent.
    """
    group_cols = list(group_cols)
    counted = (values.where(F.col(value_col).isNotNull())
               .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("c")))
    ranged = (counted.repartitionByRange(partitions, *group_cols, value_col)
              .withColumn("task", F.spark_partition_id()))
    running = ranged.withColumn("local", F.sum("c").over(
        Window.partitionBy("task", *group_cols).orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    per_task = ranged.groupBy("task", *group_cols).agg(F.sum("c").alias("task_total"))
    offsets = per_task.withColumn("before", F.coalesce(F.sum("task_total").over(
        Window.partitionBy(*group_cols).orderBy("task")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) \
        .withColumn("n", F.sum("task_total").over(Window.partitionBy(*group_cols)))
    cumulative = running.join(offsets, ["task", *group_cols]).withColumn(
        "cum", F.col("before") + F.col("local"))
    targets = [F.expr(f"({int(x)} * n + 99) div 100") for x in percents]
    hits = cumulative.select(
        *group_cols, "n",
        *[F.when((F.col("cum") >= t) & (F.col("cum") - F.col("c") < t), F.col(value_col))
          .alias(f"p{i}") for i, t in enumerate(targets)])
    return hits.groupBy(*group_cols).agg(
        F.max("n").alias("n"), *[F.max(f"p{i}").alias(f"p{i}") for i in range(len(percents))])
