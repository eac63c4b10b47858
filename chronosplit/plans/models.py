"""Jobs that learn from or screen whole races: finish-time prediction and pacing anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronosplit.operators import anomalies as an
from chronosplit.operators import prediction as pr
from chronosplit.operators.cohort import standardize_event
from chronosplit.operators.people import ages_at_race, current_participations
from chronosplit.operators.results import finish_results
from chronosplit.session import lake_path
from chronosplit.sources.sinks import publish
from chronosplit.sources.tables import Tables


def run_finish_time_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains on non-held-out half-marathon finishers, saves the model with the mean
    age that stands in for missing ages, writes the held-out
    error next to the even-pace forecast and returns the held-out predictions."""
    t = Tables(spark, tables_dir)
    finishers = finish_results(current_participations(t.participations), t.checkpoint_times)
    ages = ages_at_race(t.participations, t.athletes, t.checkpoint_times)
    examples = publish(pr.prediction_examples(finishers, standardize_event(t.race_events),
                                              t.checkpoint_times, ages),
                       lake_path(spark, "finish_prediction", "examples"))
    model, mean_age = pr.fit_model(examples.where(~examples.held_out))
    model.write().overwrite().save(lake_path(spark, "finish_prediction", "model"))
    publish(spark.createDataFrame([(mean_age,)], "mean_age double"),
            lake_path(spark, "finish_prediction", "mean_age"))
    preds = pr.predict(model, mean_age, examples.where(examples.held_out))
    pr.heldout_errors(preds).write.mode("overwrite").parquet(
        lake_path(spark, "finish_prediction", "held_out_error"))
    return preds.select("athlete_id", "race_id", "event_id", "predicted_finish_sec")


def run_odd_pace_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return an.pace_anomalies(t.checkpoint_times, t.course_points, t.participations)
