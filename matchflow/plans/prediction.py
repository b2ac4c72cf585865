"""Predicting the match winner from the first innings alone.

Features per match come from the first innings of the typed ball table (runs, extras, deliveries,
overs, dot balls, boundaries) and the match gender; the label is whether the team batting first
won. Matches are split into training and held-out sets by a hash of match_id, so the split is
reproducible and independent of partitioning. A logistic regression (Spark ML, distributed
training) is fitted on the training matches and scores the held-out ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.checkpoints import checkpoint_dir

FEATURES = ["runs", "extras", "deliveries", "overs", "dot_balls", "boundaries", "gender_index"]


def first_innings_features(balls: DataFrame) -> DataFrame:
    """One row per decided match whose winner is a listed team: first-innings figures and label.

    The match header repeats on every ball row, so one per-match aggregate over the first
    innings gives both the features and the outcome.
    """
    per_match = (
        balls.where(F.col("innings") == 0)
        .groupBy("match_id")
        .agg(
            F.first("gender", ignorenulls=True).alias("gender"),
            F.first("first_team", ignorenulls=True).alias("team_1"),
            F.first("second_team", ignorenulls=True).alias("team_2"),
            F.first("winner_team", ignorenulls=True).alias("winner_team"),
            F.first("winned_by", ignorenulls=True).alias("winned_by"),
            F.first("batting_team", ignorenulls=True).alias("batting_first"),
            F.coalesce(F.sum("total_runs"), F.lit(0)).cast("double").alias("runs"),
            F.coalesce(F.sum("extras"), F.lit(0)).cast("double").alias("extras"),
            F.count("ball").cast("double").alias("deliveries"),
            F.count_distinct("overs").cast("double").alias("overs"),
            F.count(F.when(F.col("total_runs") == 0, F.lit(1))).cast("double").alias("dot_balls"),
            F.count(F.when(F.col("batter_runs") >= 4, F.lit(1))).cast("double").alias("boundaries"),
        )
    )
    decided = F.col("winned_by").isNotNull() & (
        (F.col("winner_team") == F.col("team_1")) | (F.col("winner_team") == F.col("team_2"))
    )
    return (
        per_match.where(decided & F.col("batting_first").isNotNull())
        .withColumn("label", (F.col("winner_team") == F.col("batting_first")).cast("double"))
    )


FORECAST_SCHEMA = "match_id STRING, batting_first STRING, runs BIGINT, label INT, probability DOUBLE, prediction INT, accuracy DOUBLE"


def held_out(match_id, test_fraction: float, seed: int):
    """True for the matches kept out of training, by a stable hash of the match id."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), match_id), F.lit(10_000))
    return bucket < F.lit(int(round(test_fraction * 10_000)))


def winner_from_first_innings(balls: DataFrame, test_fraction: float = 0.25, seed: int = 7) -> DataFrame:
    """Scores of held-out matches: whether the side batting first won, predicted and actual.

    Columns: match_id, batting_first, runs, label, probability (of a batting-first win),
    prediction, and the held-out accuracy repeated on every row. Without matches to learn from there are no rows.
    """
    checkpoint_dir(balls.sparkSession)
    # One row per match: computed once, then split into training and held-out sets.
    data = (
        first_innings_features(balls)
        .withColumn("held_out", held_out(F.col("match_id"), test_fraction, seed))
        .checkpoint()
    )
    train = data.where(~F.col("held_out"))
    test = data.where(F.col("held_out"))
    if train.isEmpty():
        return balls.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="gender", outputCol="gender_index", handleInvalid="keep"),
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test).select(
        "match_id",
        "batting_first",
        F.col("runs").cast("bigint").alias("runs"),
        F.col("label").cast("int").alias("label"),
        F.get(vector_to_array(F.col("probability")), 1).alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )
    scored = scored.checkpoint()
    accuracy = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    return scored.withColumn("accuracy", F.lit(accuracy).cast("double"))
