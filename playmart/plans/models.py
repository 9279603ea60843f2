"""Learned questions: churn scores, song recommendations and listener segments.

All three use Spark ML estimators, which train on distributed feature
frames; the only per-user rows are aggregates computed by hash
aggregation over the staged log.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.keys import with_surrogate_key
from playmart.operators.products import largest_products
from playmart.plans.star import events_stage_of, fact_rows_of
from playmart.session import stored
from playmart.sources.staging import play_events

# App pages that describe how a listener uses the service (the cancellation
# pages themselves are left out: they are what churn means).
ACTIVITY_PAGES = [
    "NextSong", "Thumbs Up", "Thumbs Down", "Home", "Add to Playlist", "Roll Advert", "Add Friend",
    "Logout", "Downgrade", "Help", "Settings", "About", "Upgrade", "Submit Upgrade", "Save Settings",
    "Submit Downgrade", "Error",
]
CHURN_PAGES = ["Cancel", "Cancellation Confirmation"]


def _col_name(page: str) -> str:
    return "n_" + page.lower().replace(" ", "_")


def user_features(events_stage: DataFrame) -> DataFrame:
    """Per-user activity features from events other than the cancellation pages.

    Page counts (and their share of the user's events), sessions, listening
    time, share of paid-tier events, days between registration and last
    activity, and days from last activity to the end of the log.
    """
    e = events_stage.where(F.col("user_id").isNotNull() & ~F.col("page").isin(*CHURN_PAGES))
    end = e.agg(F.max("ts")).first()[0] or 0  # one scalar: the end of the log
    per = e.groupBy("user_id").pivot("page", ACTIVITY_PAGES).agg(F.count(F.lit(1)))
    per = per.select("user_id", *[F.coalesce(F.col(f"`{p}`"), F.lit(0)).cast("double").alias(_col_name(p))
                                  for p in ACTIVITY_PAGES])
    agg = e.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("double").alias("events"),
        F.countDistinct("session_id").cast("double").alias("sessions"),
        F.coalesce(F.sum("length"), F.lit(0.0)).alias("seconds"),
        F.avg((F.col("level") == F.lit("paid")).cast("double")).alias("paid_share"),
        F.max("ts").alias("_last"), F.min("registration").alias("_reg"), F.min("ts").alias("_first"),
    )
    f = agg.join(per, "user_id").withColumn("_end", F.lit(end).cast("long"))
    day = 86_400_000.0
    f = f.select(
        "user_id", "events", "sessions", "seconds", F.coalesce("paid_share", F.lit(0.0)).alias("paid_share"),
        ((F.col("_end") - F.col("_last")) / day).alias("days_idle"),
        F.coalesce((F.col("_last") - F.col("_reg")) / day, (F.col("_last") - F.col("_first")) / day)
        .alias("tenure_days"),
        ((F.col("_last") - F.col("_first")) / day).alias("active_days"),
        *[F.col(_col_name(p)) for p in ACTIVITY_PAGES],
        *[(F.col(_col_name(p)) / F.col("events")).alias(_col_name(p) + "_share") for p in ACTIVITY_PAGES],
        (F.col("events") / F.greatest(F.col("sessions"), F.lit(1.0))).alias("events_per_session"),
    )
    return f.na.fill(0.0)


def churn_prediction_from(events_stage: DataFrame, seed: int = 7) -> DataFrame:
    """Churn label, test split (user_id mod 5 = 0) and a learned churn score for every user."""
    users = events_stage.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max((F.col("page") == F.lit("Cancellation Confirmation")).cast("int")).alias("label"))
    data = users.join(user_features(events_stage), "user_id", "left").na.fill(0.0)
    data = data.withColumn("in_test", (F.col("user_id") % 5) == 0)
    feats = [c for c in data.columns if c not in ("user_id", "label", "in_test")]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=seed),
    ]).fit(data.where(~F.col("in_test")))
    scored = model.transform(data)
    return scored.select(
        F.col("user_id").cast("int"), F.col("label").cast("int"), "in_test",
        vector_to_array("probability")[1].alias("churn_score"))


def song_recommendations_from(songplays: DataFrame, k: int = 10, seed: int = 7) -> DataFrame:
    """Top-k unplayed songs per listener from implicit-feedback ALS over play counts."""
    plays = stored(songplays.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
                   .groupBy("user_id", "song_id").agg(F.count(F.lit(1)).cast("float").alias("plays")), "play-counts")
    songs = stored(with_surrogate_key(plays.select("song_id").distinct(), "item", ["song_id"])
                   .withColumn("item", F.col("item").cast("int")), "song-items")
    ratings = plays.join(songs, "song_id").select(F.col("user_id").cast("int"), "item", "plays")
    als = ALS(userCol="user_id", itemCol="item", ratingCol="plays", implicitPrefs=True, rank=16,
              maxIter=10, regParam=0.05, alpha=20.0, coldStartStrategy="drop", seed=seed)
    model = als.fit(ratings)
    known = ratings.select(F.col("user_id").alias("id"), "item")
    best = largest_products(model.userFactors, model.itemFactors, known, k)
    return best.join(songs, "item").select(F.col("id").alias("user_id"), "rank", "song_id", "score")


def listener_segments_from(events_stage: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means segments over listening volume, tier, skips (thumbs down) and ads."""
    f = user_features(events_stage).select(
        "user_id",
        F.log1p("n_nextsong").alias("volume"), "paid_share",
        (F.col("n_thumbs_down") / F.greatest(F.col("n_nextsong"), F.lit(1.0))).alias("skip_rate"),
        (F.col("n_roll_advert") / F.greatest(F.col("n_nextsong"), F.lit(1.0))).alias("ad_rate"),
        F.col("events_per_session"),
    )
    cols = ["volume", "paid_share", "skip_rate", "ad_rate", "events_per_session"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ]).fit(f)
    return model.transform(f).select(F.col("user_id").cast("int"), F.col("segment").cast("int"), *cols)


def churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    return churn_prediction_from(events_stage_of(spark, folder))


def song_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return song_recommendations_from(fact_rows_of(spark, folder))


def listener_segments(spark: SparkSession, folder: str) -> DataFrame:
    return listener_segments_from(events_stage_of(spark, folder))
