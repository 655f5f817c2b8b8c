"""The demand forecast: its rule worked out by hand, its error on past weeks, and what it may know."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roomtally.plans.forecast import demand_forecast, factory_demand_forecast

SUNDAY = dt.date(2026, 6, 7)
COLUMNS = "factory_name string, week_ending date, addresses bigint, last_day date"


def weeks(spark, addresses: dict[str, list[int]], last_day: dt.date | None = None):
    """Weekly sums that end at ``SUNDAY``, the last value of each factory."""
    rows = []
    for name, values in addresses.items():
        for age, n in enumerate(reversed(values)):
            week = SUNDAY - dt.timedelta(7 * age)
            rows.append((name, week, n, week if age or last_day is None else last_day))
    return spark.createDataFrame(rows, COLUMNS)


def test_steady_growth_goes_on(spark):
    grown = [round(1000 * 1.1**i) for i in range(24)]
    got = {r["week_ending"]: r for r in demand_forecast(weeks(spark, {"A": grown}), 2).collect()}
    assert sorted(got) == [SUNDAY + dt.timedelta(7 * i) for i in (-1, 0, 1, 2)]
    assert [got[SUNDAY - dt.timedelta(7)]["actual"], got[SUNDAY]["actual"]] == grown[-2:]
    for i, week in enumerate(sorted(got)):
        assert abs(got[week]["forecast"] / (1000 * 1.1 ** (22 + i)) - 1) < 0.01
        assert (got[week]["actual"] is None) == (week > SUNDAY)


def test_short_history_new_factory_and_open_week(spark):
    # The last day is a Saturday, so the last week is left out; B comes up within the backtest.
    table = weeks(spark, {"A": [100, 100, 100, 100, 999], "B": [7, 999]}, SUNDAY - dt.timedelta(1))
    got = {(r["factory_name"], r["week_ending"]): (r["actual"], r["forecast"]) for r in demand_forecast(table, 1).collect()}
    last, ahead = SUNDAY - dt.timedelta(7), SUNDAY
    assert got == {("A", last): (100, 100.0), ("A", ahead): (None, 100.0), ("B", last): (7, 0.0), ("B", ahead): (None, 7 / 4)}


def test_no_rows(spark):
    assert demand_forecast(spark.createDataFrame([], COLUMNS)).count() == 0


def test_beats_the_mean_of_the_last_weeks(spark, data_dir):
    """On real weeks the error is below that of expecting each factory's latest four-week mean."""
    from roomtally.plans.cleaning import load_clean_requests

    weekly = load_clean_requests(spark, data_dir).groupBy("factory_name", "week_ending").agg(F.sum("addresses_count").alias("n"))
    past = {(r[0], r[1]): r[2] for r in weekly.collect()}
    backtest = [r for r in factory_demand_forecast(spark, data_dir).collect() if r["actual"] is not None]
    start = min(r["week_ending"] for r in backtest)
    mean = {name: sum(past.get((name, start - dt.timedelta(7 * i)), 0) for i in range(1, 5)) / 4 for name, _ in past}
    error = sum(abs(r["forecast"] - r["actual"]) for r in backtest)
    assert error < sum(abs(mean[r["factory_name"]] - r["actual"]) for r in backtest)


def test_backtest_does_not_know_its_own_weeks(spark):
    values = {"A": [50 + 3 * i for i in range(20)], "B": [40] * 20}
    changed = {"A": [*values["A"][:-4], 9000, 1, 2, 3], "B": [*values["B"][:-4], 0, 0, 5, 5]}

    def past(table):
        return sorted((r["factory_name"], r["week_ending"], r["forecast"]) for r in demand_forecast(weeks(spark, table)).where("actual is not null").collect())

    assert past(values) == past(changed)
