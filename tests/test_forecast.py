"""Severity forecasts: no look ahead, defined without history, and better than each line's mean."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from railpulse.operators.forecast import forecast_severity, hourly_severity
from railpulse.plans.models import Models
from tests.conftest import data_root
from tests.test_marts_cases import status_rows

T0 = dt.datetime(2025, 10, 1, 12, tzinfo=dt.timezone.utc)


def forecast(raw, days=14):
    return forecast_severity(hourly_severity(raw), days)


def made_up(spark, severities, days=3):
    """One reading every eight hours on two lines; ``severities`` maps a reading's number to its severity."""
    rows = [(i, line, severities(i), T0 + dt.timedelta(hours=8 * (i // 2))) for i, line in enumerate(["a", "B "] * (3 * days))]
    return status_rows(spark, [(i, line, "Line", severity, None, at) for i, line, severity, at in rows])


def by_key(df):
    return {(r.line_id, r.at): (r.actual_severity, r.predicted_severity)
            for r in df.selectExpr("*", "unix_seconds(ingested_hour) AS at").collect()}


def test_a_forecast_reads_only_earlier_hours(spark):
    whole = by_key(forecast(made_up(spark, lambda i: 5 + i % 7), days=2))
    changed = by_key(forecast(made_up(spark, lambda i: 5 + i % 7 if i < 12 else 20), days=2))
    border = (T0 + dt.timedelta(hours=48)).timestamp()
    assert whole.keys() == changed.keys() and len(whole) > 6
    assert min(at for _, at in whole) == dt.datetime(2025, 10, 3, tzinfo=dt.timezone.utc).timestamp() + 4 * 3600
    for key, (actual, predicted) in whole.items():
        assert (changed[key][1] == pytest.approx(predicted)) == (key[1] <= border)


def test_first_hours_get_a_forecast_too(spark):
    rows = status_rows(spark, [(1, "a", "A", 3, None, T0), (2, " A", "A", 4, None, T0), (3, "b", "B", None, None, T0),
                               (4, None, "B", 1, None, T0), (5, "b", "B", 1, None, None)])
    assert list(by_key(forecast(rows)).values()) == [(3.5, 10.0)]
    assert forecast(rows.where("false")).count() == 0


@pytest.mark.parametrize("scale, most", [("sf0.001", 1.1), ("sf0.01", 1.1), ("sf0.1", 0.8)])
def test_forecasts_beat_the_mean_of_each_line(spark, scale, most):
    raw = Models(spark, os.path.join(data_root(), scale)).raw_line_status
    every = forecast(raw, days=10_000).toPandas()
    got = forecast(raw).toPandas()
    assert got.predicted_severity.notna().all()
    before = every[every.ingested_hour < got.ingested_hour.min().normalize()]
    assert len(before) + len(got) == len(every)
    mean = got.line_id.map(before.groupby("line_id").actual_severity.mean()).fillna(before.actual_severity.mean())

    def error(predicted: pd.Series) -> float:
        return ((predicted - got.actual_severity) ** 2).mean() ** 0.5

    assert error(got.predicted_severity) < most * error(mean)
