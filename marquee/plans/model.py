"""Predicting a movie's vote average from how and when it is listed.

One example per movie id, from its latest appearance: genre ids (multi-hot),
original language (one-hot), popularity (log scale), release year and month,
and days between release and first listing.  Movies whose latest appearance
has no votes (``vote_count`` 0 or missing, where the feed reports 0.0) are
not labelled and are left out.  Examples are split deterministically by a
hash of the id, 80% for training and 20% held out, and a random-forest
regressor (Spark ML, trained distributed) is fitted on the training part;
averaging many shallow trees keeps it from chasing noise in the votes.

The result holds every labelled movie with its split, actual and predicted
vote; comparing the held-out error with that of always predicting the
training mean tells whether the features carry signal.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import strict_date
from marquee.operators.nested import flatten_records
from marquee.plans.movies import latest_order

HELD_OUT_BUCKETS = 5  # one bucket of five (20%) is held out


def examples(pages: DataFrame) -> DataFrame:
    """One labelled example per movie id with raw features."""
    fields = ("genre_ids", "original_language", "popularity", "vote_average", "vote_count",
              "release_date")
    apps = flatten_records(pages, ("id", *fields), keep=("snapshot_id", "page", "run_date", "loaded_at"))
    latest = (apps.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.max_by(F.struct(*fields), latest_order()).alias("v"),
                   F.min("run_date").alias("first_seen"))
              .select("id", "v.*", "first_seen"))
    released = strict_date("release_date")
    return (latest.where((F.col("vote_count") > 0) & F.col("vote_average").isNotNull())
            .select(
                "id", F.col("vote_average").alias("label"),
                F.coalesce(F.transform("genre_ids", lambda g: g.cast("string")),
                           F.array().cast("array<string>")).alias("genres"),
                F.coalesce("original_language", F.lit("unknown")).alias("language"),
                F.log1p(F.greatest(F.coalesce("popularity", F.lit(0.0)), F.lit(0.0))).alias("log_popularity"),
                F.coalesce(F.year(released), F.lit(0)).cast("double").alias("release_year"),
                F.coalesce(F.month(released), F.lit(0)).cast("double").alias("release_month"),
                F.coalesce(F.datediff("first_seen", released), F.lit(0)).cast("double")
                .alias("days_to_listing"),
                released.isNull().cast("double").alias("no_release_date"))
            .withColumn("split", F.when(F.pmod(F.xxhash64("id"), F.lit(HELD_OUT_BUCKETS)) == 0,
                                        F.lit("held_out")).otherwise(F.lit("train"))))


def pipeline(trees: int = 50, max_depth: int = 6, seed: int = 7) -> Pipeline:
    genres = CountVectorizer(inputCol="genres", outputCol="genre_vec", binary=True, minDF=1.0)
    language = StringIndexer(inputCol="language", outputCol="language_idx", handleInvalid="keep")
    language_vec = OneHotEncoder(inputCol="language_idx", outputCol="language_vec", handleInvalid="keep")
    assembled = VectorAssembler(
        inputCols=["genre_vec", "language_vec", "log_popularity", "release_year", "release_month",
                   "days_to_listing", "no_release_date"], outputCol="features")
    model = RandomForestRegressor(featuresCol="features", labelCol="label", predictionCol="predicted",
                                  numTrees=trees, maxDepth=max_depth, seed=seed)
    return Pipeline(stages=[genres, language, language_vec, assembled, model])


def predict_vote_average(pages: DataFrame) -> DataFrame:
    """Fit on the training split; predict every labelled movie.

    The examples are checkpointed to reliable storage (the session's
    checkpoint directory) so the several passes of fitting read them once
    computed instead of unnesting the history again.
    """
    data = examples(pages).checkpoint()
    fitted = pipeline().fit(data.where(F.col("split") == "train"))
    return fitted.transform(data).select(
        "id", "split", F.col("label").alias("vote_average"),
        F.col("predicted").cast("double").alias("predicted"))
