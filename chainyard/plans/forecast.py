"""Demand forecasting and delay prediction with Spark ML.

Both models train and score as distributed Spark ML pipelines; features
are built with built-in column functions, NULLs become 0 plus an
indicator, and predictions are clipped at 0.

Demand: readings are the demand load's rows (first per date and SKU)
with units sold. The last 28 days before the latest date are held out.
The model learns units sold from inputs known in advance (discount,
price, competitor price, weekday) plus the SKU's training mean.

Delays: delivered or delayed events before a cut-off date train a
gradient-boosted tree model with absolute loss (it targets the median,
as mean absolute error rewards); later events are scored. Status, delay
and actual delivery date are never features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainyard.functions.calendar import promotion_flag
from chainyard.plans.analytics import demand_readings

HOLDOUT_DAYS = 28
MIN_TRAINING_READINGS = 56


def _filled(name: str, col: Column) -> list[Column]:
    """A feature and its NULL indicator, named ``f_<name>`` and ``f_<name>_missing``."""
    return [F.coalesce(col.cast("double"), F.lit(0.0)).alias(f"f_{name}"),
            col.isNull().cast("double").alias(f"f_{name}_missing")]


def demand_frame(aug: DataFrame) -> DataFrame:
    """Kept readings with units sold, labelled train or holdout by date."""
    readings = demand_readings(aug).filter(
        F.col("date").isNotNull() & F.col("sku_id").isNotNull() & F.col("units_sold").isNotNull())
    last = readings.agg(F.max("date")).first()[0]
    if last is None:
        return readings.withColumn("_holdout", F.lit(False))
    cut = last - dt.timedelta(days=HOLDOUT_DAYS - 1)
    return readings.withColumn("_holdout", F.col("date") >= F.lit(cut))


def demand_features(frame: DataFrame) -> DataFrame:
    discount = F.col("discount_percent")
    sane = F.when(discount.between(0, 100), discount)
    cols = (
        _filled("discount", sane) + _filled("raw_discount", discount)
        + _filled("price", F.col("price")) + _filled("competitor_price", F.col("competitor_price"))
        + [promotion_flag("discount_percent").cast("double").alias("f_promo"),
           F.dayofweek("date").cast("double").alias("f_weekday")]
    )
    return frame.select("*", *cols)


def forecast_demand(aug: DataFrame) -> DataFrame:
    """Forecast units sold for every holdout reading of SKUs with enough training readings."""
    frame = demand_features(demand_frame(aug))
    train = frame.filter(~F.col("_holdout"))
    sku_stats = train.groupBy("sku_id").agg(F.count(F.lit(1)).alias("_n"), F.avg("units_sold").alias("sku_mean"))
    eligible = sku_stats.filter(F.col("_n") >= MIN_TRAINING_READINGS)
    overall = train.agg(F.avg("units_sold")).first()[0] or 0.0
    with_mean = (frame.join(sku_stats.select("sku_id", "sku_mean"), "sku_id", "left")
                 .withColumn("sku_mean", F.coalesce(F.col("sku_mean"), F.lit(float(overall)))))
    features = ["f_discount", "f_discount_missing", "f_raw_discount", "f_raw_discount_missing", "f_price",
                "f_price_missing", "f_competitor_price", "f_competitor_price_missing", "f_promo", "f_weekday",
                "sku_mean"]
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    model = Pipeline(stages=[assembler, LinearRegression(featuresCol="features", labelCol="units_sold",
                                                         regParam=0.0, maxIter=50)])
    fitted = model.fit(with_mean.filter(~F.col("_holdout")))
    holdout = with_mean.filter("_holdout").join(eligible.select("sku_id"), "sku_id", "left_semi")
    scored = fitted.transform(holdout)
    return scored.select("sku_id", "date", F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_units"))


def demand_baseline_error(aug: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Mean absolute error of the forecasts and of the same-weekday-last-week baseline.

    The baseline repeats the SKU's units seven days earlier, or its
    training mean when that day has no reading.
    """
    frame = demand_frame(aug)
    train_mean = frame.filter(~F.col("_holdout")).groupBy("sku_id").agg(F.avg("units_sold").alias("_mean"))
    week_ago = frame.select("sku_id", F.date_add("date", 7).alias("date"), F.col("units_sold").alias("_lag"))
    scored = (forecasts.join(frame.select("sku_id", "date", "units_sold"), ["sku_id", "date"])
              .join(week_ago, ["sku_id", "date"], "left").join(train_mean, "sku_id", "left"))
    return scored.agg(
        F.avg(F.abs(F.col("forecast_units") - F.col("units_sold"))).alias("model_mae"),
        F.avg(F.abs(F.coalesce("_lag", "_mean") - F.col("units_sold"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("rows"),
    )


DELAY_CUTOFF = dt.datetime(2024, 7, 1)


def delay_frame(aug: DataFrame, cutoff: dt.datetime = DELAY_CUTOFF) -> DataFrame:
    labelled = aug.filter(F.col("status").isin("delivered", "delayed") & F.col("delay_hours").isNotNull()
                          & (F.col("delay_hours") >= 0) & F.col("event_timestamp").isNotNull())
    return labelled.withColumn("_test", F.col("event_timestamp") >= F.lit(cutoff).cast("timestamp_ntz"))


def delay_features(frame: DataFrame) -> DataFrame:
    event = F.col("event_timestamp")
    hours_past_estimate = F.timestamp_diff(
        "MINUTE", F.col("estimated_delivery_date").cast("timestamp_ntz"), event) / F.lit(60.0)
    cols = (
        _filled("past_estimate_h", hours_past_estimate)
        + _filled("shipping_time_days", F.col("shipping_time_days"))
        + _filled("promised_days", F.datediff("promised_delivery_date", "po_date"))
        + _filled("lead_time_days", F.col("lead_time_days"))
        + _filled("event_after_promise_d", F.datediff(F.to_date(event), F.col("promised_delivery_date")))
        + _filled("shipping_cost", F.col("shipping_cost"))
        + _filled("defect_rate", F.col("defect_rate"))
        + _filled("manufacturing_lead_time", F.col("manufacturing_lead_time"))
        + [F.hour(event).cast("double").alias("f_hour"), F.dayofweek(event).cast("double").alias("f_weekday"),
           F.coalesce(F.col("shipping_carrier"), F.lit("")).alias("f_carrier")]
    )
    return frame.select("*", *cols)


DELAY_FEATURES = [f"f_{n}{suffix}" for n in ("past_estimate_h", "shipping_time_days", "promised_days",
                                             "lead_time_days", "event_after_promise_d", "shipping_cost",
                                             "defect_rate", "manufacturing_lead_time")
                  for suffix in ("", "_missing")] + ["f_hour", "f_weekday", "f_carrier_index"]


def predict_delays(aug: DataFrame, cutoff: dt.datetime = DELAY_CUTOFF, seed: int = 7) -> DataFrame:
    """Predicted delay hours for every test event (on or after ``cutoff``)."""
    frame = delay_features(delay_frame(aug, cutoff))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="f_carrier", outputCol="f_carrier_index", handleInvalid="keep"),
        VectorAssembler(inputCols=DELAY_FEATURES, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="delay_hours", lossType="absolute", maxIter=40,
                     maxDepth=5, stepSize=0.2, seed=seed, maxBins=64),
    ])
    fitted = pipeline.fit(frame.filter(~F.col("_test")))
    scored = fitted.transform(frame.filter("_test"))
    return scored.select("feed_row", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_delay_hours"))


def delay_baseline_error(aug: DataFrame, predictions: DataFrame, cutoff: dt.datetime = DELAY_CUTOFF) -> DataFrame:
    """Mean absolute error of the predictions and of the per-carrier training median.

    For evaluation: the baseline is defined by the exact median, which keeps
    each carrier's distinct delay values in one aggregation buffer.
    """
    frame = delay_frame(aug, cutoff)
    train = frame.filter(~F.col("_test"))
    medians = train.groupBy("shipping_carrier").agg(F.median("delay_hours").alias("_carrier_median"))
    overall = train.agg(F.median("delay_hours")).first()[0]
    medians = medians.filter(F.col("shipping_carrier").isNotNull()).withColumnRenamed("shipping_carrier", "_carrier")
    test = (frame.filter("_test").join(predictions, "feed_row")
            .join(medians, F.col("shipping_carrier") == F.col("_carrier"), "left"))
    baseline = F.coalesce(F.col("_carrier_median"), F.lit(overall))
    return test.agg(
        F.avg(F.abs(F.col("predicted_delay_hours") - F.col("delay_hours"))).alias("model_mae"),
        F.avg(F.abs(baseline - F.col("delay_hours"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("rows"),
    )
