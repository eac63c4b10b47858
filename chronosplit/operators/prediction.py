"""Half-marathon finish-time prediction from early checkpoint times and age.

Examples are finishers of half-marathon events whose current 5K, 10K and 15K
readings have net times.  A fixed hash of the participation key holds a
quarter of them out; an MLlib linear regression learns from the rest.  The
baseline to beat is the even-pace forecast, the 15K net time scaled to the
full distance.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronosplit.config import PARTICIPATION
from chronosplit.operators.readings import current_readings

EARLY_SPLITS = ("5K", "10K", "15K")
HALF_KM = 21.097


def early_net_times(readings: DataFrame, splits=EARLY_SPLITS) -> DataFrame:
    cur = current_readings(readings.where(F.col("split").isin(*splits)).select(
        *PARTICIPATION, "split", "reading_id", "ingested_at", "netTime"), ["netTime"])
    return cur.groupBy(*PARTICIPATION).agg(*[
        F.max(F.when(F.col("split") == s, F.col("netTime").cast("double") / 1000.0)).alias(f"net_{s}")
        for s in splits])


def prediction_examples(finishers: DataFrame, event_std: DataFrame, readings: DataFrame,
                        ages: DataFrame, seed: int = 42) -> DataFrame:
    half = event_std.where(F.col("event_std") == "media").select("event_id")
    nets = early_net_times(readings)
    held = F.substring(F.md5(F.concat_ws("|", F.lit(str(seed)), "athlete_id", "race_id", "event_id")),
                       1, 1).isin("0", "1", "2", "3")
    return (finishers.join(half, "event_id")
            .join(nets, list(PARTICIPATION))
            .where(F.col("net_5K").isNotNull() & F.col("net_10K").isNotNull()
                   & F.col("net_15K").isNotNull())
            .join(ages, list(PARTICIPATION), "left")
            .select(*PARTICIPATION, "net_5K", "net_10K", "net_15K", "age_at_race",
                    F.col("finish_sec").alias("label"), held.alias("held_out")))


def fit_model(train: DataFrame) -> tuple[PipelineModel, float]:
    """Linear model on the three net times and age (missing age: training mean plus a flag).

    Fitted with the Huber loss, so the few finish times spoiled by bad or
    swapped readings do not pull the fit the way they would under squared error.
    """
    mean_age = train.agg(F.avg("age_at_race")).first()[0] or 0.0
    assembler = VectorAssembler(inputCols=["net_5K", "net_10K", "net_15K", "age_f", "age_missing"],
                                outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="label", predictionCol="prediction",
                          loss="huber", regParam=0.0)
    model = Pipeline(stages=[assembler, lr]).fit(with_age(train, mean_age))
    return model, mean_age


def with_age(df: DataFrame, mean_age: float) -> DataFrame:
    return df.withColumns({
        "age_f": F.coalesce(F.col("age_at_race"), F.lit(float(mean_age))),
        "age_missing": F.col("age_at_race").isNull().cast("double")})


def predict(model: PipelineModel, mean_age: float, held_out: DataFrame) -> DataFrame:
    return (model.transform(with_age(held_out, mean_age))
            .select(*PARTICIPATION, F.col("prediction").alias("predicted_finish_sec"), "label",
                    (F.col("net_15K") * F.lit(HALF_KM / 15.0)).alias("even_pace_sec")))


def heldout_errors(predictions: DataFrame) -> DataFrame:
    return predictions.agg(
        F.count(F.lit(1)).alias("n_held_out"),
        F.avg(F.abs(F.col("predicted_finish_sec") - F.col("label"))).alias("model_mae_sec"),
        F.avg(F.abs(F.col("even_pace_sec") - F.col("label"))).alias("even_pace_mae_sec"))
