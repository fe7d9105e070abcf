"""Held-out accuracy of the two models against their simple baselines."""

from __future__ import annotations

from pyspark.sql import functions as F

from chainyard.plans import forecast as fc


def test_demand_forecast_beats_last_week(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/aug_feed.parquet")
    forecasts = fc.forecast_demand(feed).cache()
    frame = fc.demand_frame(feed)
    eligible = (frame.filter(~F.col("_holdout")).groupBy("sku_id").count()
                .filter(F.col("count") >= fc.MIN_TRAINING_READINGS))
    expected = frame.filter("_holdout").join(eligible, "sku_id", "left_semi").count()
    assert forecasts.count() == expected > 0
    assert forecasts.filter("forecast_units < 0").count() == 0
    err = fc.demand_baseline_error(feed, forecasts).first()
    assert err["model_mae"] <= err["baseline_mae"]


def test_delay_prediction_beats_carrier_median(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/aug_feed.parquet")
    preds = fc.predict_delays(feed).cache()
    assert preds.count() == fc.delay_frame(feed).filter("_test").count()
    assert preds.filter("predicted_delay_hours < 0").count() == 0
    err = fc.delay_baseline_error(feed, preds).first()
    assert err["model_mae"] <= 0.9 * err["baseline_mae"]
