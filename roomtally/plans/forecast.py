"""Addresses that each factory will need in the coming weeks, with a backtest over the latest ones.

All factories' requests rise and fall together, as volunteers join before an election, while a single
factory's weeks jump about.  So the weekly growth is measured over all factories, and each factory's level
over its own latest weeks, brought forward by that growth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.plans.cleaning import load_clean_requests
from roomtally.sources.storage import run_dir, write_and_read

# Weeks that a factory's level is averaged over.
LEVEL_WEEKS = 8
# Growth compares so many weeks of all factories with as many before them.
GROWTH_WEEKS = 6
# Weekly growth is kept within these limits, so that one odd week can't run away with the forecast.
LEAST_GROWTH, MOST_GROWTH = 0.8, 1.25


def demand_forecast(weekly: DataFrame, horizon: int = 4) -> DataFrame:
    """Per factory, the last ``horizon`` complete weeks and as many after them, with ``actual`` and ``forecast``.

    ``weekly`` has a row per factory_name and week_ending with its ``addresses`` and ``last_day``.  A week is
    complete when the latest day of all is not before its Sunday.  Forecasts of past weeks know only the weeks
    before all of them.  Without two whole growth periods of history, demand is taken to stay level.
    """
    if horizon < 1:
        raise ValueError(f"horizon must be at least one week, got {horizon}")
    latest = weekly.select(F.max("last_day")).scalar()
    last_week = F.date_sub(latest, (F.weekday(latest) + 1) % 7)
    complete = weekly.where(F.col("week_ending") <= last_week)
    seen_from = complete.select(F.min("week_ending")).scalar()

    # Every row counts towards two forecasts: the one made before the backtest and the one made now.
    known = complete.select(
        "factory_name", "week_ending", "addresses", F.explode(F.array(F.date_sub(last_week, 7 * horizon), last_week)).alias("made_after")
    ).withColumn("age", F.date_diff("made_after", "week_ending") / 7)

    def addresses_aged(first: int, weeks: int):
        return F.sum(F.when(F.col("age").between(first, first + weeks - 1), F.col("addresses")).otherwise(0))

    history = F.date_diff("made_after", seen_from) / 7 + 1
    ratio = F.try_divide(addresses_aged(0, GROWTH_WEEKS), addresses_aged(GROWTH_WEEKS, GROWTH_WEEKS))
    growth = known.groupBy("made_after").agg(ratio.alias("ratio")).select(
        "made_after",
        F.when((history >= 2 * GROWTH_WEEKS) & (F.col("ratio") > 0),
               F.least(F.greatest(F.pow("ratio", F.lit(1 / GROWTH_WEEKS)), F.lit(LEAST_GROWTH)), F.lit(MOST_GROWTH)))
        .otherwise(1.0).alias("growth"),
        F.greatest(F.least(history, F.lit(LEVEL_WEEKS)), F.lit(1)).alias("weeks"),
    )
    brought_forward = F.when(F.col("age").between(0, LEVEL_WEEKS - 1), F.col("addresses") * F.pow("growth", "age")).otherwise(0.0)
    levels = known.join(F.broadcast(growth), "made_after").groupBy("factory_name", "made_after", "growth", "weeks").agg(
        F.sum(brought_forward).alias("total")
    )
    ahead = levels.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead")).select(
        "factory_name",
        F.date_add("made_after", 7 * F.col("ahead")).alias("week_ending"),
        F.greatest(F.col("total") / F.col("weeks") * F.pow("growth", "ahead"), F.lit(0.0)).alias("forecast"),
    )
    actual = F.when(F.col("week_ending") <= last_week, F.coalesce("addresses", F.lit(0)))
    return ahead.join(complete, ["factory_name", "week_ending"], "left").select(
        "factory_name", "week_ending", actual.cast("bigint").alias("actual"), "forecast"
    )


def factory_demand_forecast(spark: SparkSession, data_dir: str, horizon: int = 4) -> DataFrame:
    """Expected addresses per factory and week, so that new campaigns are ready before demand comes.

    The weekly sums are small and read several times, so they are written once.
    """
    clean = load_clean_requests(spark, data_dir, columns=["factory_name", "week_ending", "day", "addresses_count"])
    weekly = clean.groupBy("factory_name", "week_ending").agg(F.sum("addresses_count").alias("addresses"), F.max("day").alias("last_day"))
    return demand_forecast(write_and_read(weekly, run_dir(spark, "factory_weeks")), horizon)
