"""Forecast the number of new titles each library adds per day."""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    floor,
    least,
    lit,
    percentile,
    sequence,
    weekday,
)

from shelfsync.functions.times import date_literal
from shelfsync.operators.titles import count_new_titles_per_day
from shelfsync.schedule import DEFAULT_RUN_DATE, month_start_before
from shelfsync.sources.catalog import Source, open_catalog
from shelfsync.storage.scratch import materialize

HALF_LIFE_DAYS = 56
# Prior strength: at this many titles, the library and consortium weekday profiles weigh the same.
PROFILE_PRIOR_TITLES = 300


def estimate_weekday_rates(
    daily_counts: DataFrame, first_day: date, bulk_load_factor: float
) -> DataFrame:
    """Estimate new titles per ``tenant_id`` and ``weekday`` from the history before ``first_day``.

    A library's level is an exponentially weighted mean in which days without titles count as zero.
    The level is distributed across the week using the library's weekday profile, shrunk toward the
    consortium's. Sums use decimals so that results do not depend on row order.
    """
    decay = math.pow(0.5, 1 / HALF_LIFE_DAYS)
    age_days = datediff(date_literal(first_day), "day") - 1
    tenant_year_window = Window.partitionBy("tenant_id", floor(age_days / 365))
    p90_titles = percentile("titles", 0.9).over(tenant_year_window)
    weekday_weights = (
        daily_counts.filter(age_days >= 0)
        .withColumn("titles", least("titles", bulk_load_factor * p90_titles))
        .withColumn(
            "weight",
            (col("titles") * F.pow(lit(decay), age_days)).cast("decimal(28, 9)"),
        )
        .withColumn("weekday", explode(sequence(lit(0), lit(6))))
        .withColumn(
            "weight", col("weight") * (weekday("day") == col("weekday")).cast("byte")
        )
        .groupBy("tenant_id", "weekday")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("total", F.sum("weight").over(Window.partitionBy("tenant_id")))
    )
    weekday_window = Window.partitionBy("weekday")
    weight = col("weight").cast("double")
    total = col("total").cast("double")
    consortium_share = (F.sum("weight").over(weekday_window).cast("double") + 1) / (
        F.sum("total").over(weekday_window).cast("double") + 7
    )
    smoothed_share = (weight + PROFILE_PRIOR_TITLES * consortium_share) / (
        total + PROFILE_PRIOR_TITLES
    )
    titles_per_week = 7 * (1 - decay) * total
    return weekday_weights.select(
        "tenant_id", "weekday", (titles_per_week * smoothed_share).alias("rate")
    )


def add_volume_forecast(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    first_day: date | None = None,
    days: int = 91,
    bulk_load_factor: float = 3.0,
) -> DataFrame:
    """Forecast each library's daily new titles from ``first_day``, alongside the actuals to date.

    Only earlier days are used for training, so a ``first_day`` in the past produces a backtest. The
    default is a backtest from the first Monday of the sixth month before the run date. In training,
    daily counts are capped at ``bulk_load_factor`` times the library's 90th percentile so that bulk
    loads are not mistaken for a trend. Pass infinity to disable the cap.
    """
    month_start = month_start_before(run_date, 6)
    first_day = first_day or month_start + timedelta(-month_start.weekday() % 7)
    daily_counts = materialize(
        count_new_titles_per_day(open_catalog(spark, source)), "daily-titles"
    )
    horizon = sequence(
        date_literal(first_day), date_literal(first_day + timedelta(days - 1))
    )
    return (
        estimate_weekday_rates(daily_counts, first_day, bulk_load_factor)
        .withColumn("day", explode(horizon))
        .filter(weekday("day") == col("weekday"))
        .join(daily_counts, ["tenant_id", "day"], "left")
        .select(
            "tenant_id",
            col("day").alias("forecast_date"),
            coalesce("titles", lit(0)).alias("actual_titles"),
            col("rate").alias("forecast_titles"),
        )
    )
