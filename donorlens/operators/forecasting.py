"""Daily forecasts: piecewise-linear trend plus Fourier seasonality, per series.

Facts are first reduced to one row per series and day by Spark, so a series
holds at most one row per calendar day however many payments it sums. Each
series is then fitted on an executor with ``applyInPandas``; many series
(e.g. one per role) fit in parallel.

The model follows the additive structure of Taylor and Letham, "Forecasting at
Scale" (2018): a linear trend with hinge changepoints spread over the first 80%
of the history, weekly seasonality (given two weeks of data) and yearly
seasonality (given two years), fitted by ridge regression with the intercept
and base slope unpenalised. That makes the in-sample squared error never worse
than predicting the mean. The 80% band comes from the 10th and 90th percentile
of in-sample residuals and widens with the distance past the last day.
"""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
WEEKLY_ORDER = 3
YEARLY_ORDER = 10
CHANGEPOINT_PENALTY = 10.0
SEASONAL_PENALTY = 0.01
PRACTICE_STEP = 15
MEMORY_DAYS = 365


def _design(days: np.ndarray, t0: float, span: float, changepoints: np.ndarray, weekly: bool, yearly: bool):
    t = (days - t0) / span
    cols = [np.ones_like(t), t]
    penalties = [0.0, 0.0]
    for c in changepoints:
        cols.append(np.maximum(0.0, t - c))
        penalties.append(CHANGEPOINT_PENALTY)
    for use, period, order in ((weekly, 7.0, WEEKLY_ORDER), (yearly, 365.25, YEARLY_ORDER)):
        if not use:
            continue
        for k in range(1, order + 1):
            angle = 2.0 * np.pi * k * days / period
            cols += [np.sin(angle), np.cos(angle)]
            penalties += [SEASONAL_PENALTY, SEASONAL_PENALTY]
    return np.column_stack(cols), np.array(penalties)


def fit_forecast(hist: pd.DataFrame, horizon: int) -> pd.DataFrame:
    """Fit one series (columns ds, y) and return history plus ``horizon`` future days."""
    hist = hist.sort_values("ds")
    ds = pd.to_datetime(hist["ds"]).to_numpy()
    days = (ds - np.datetime64("1970-01-01")).astype("timedelta64[D]").astype(float)
    y = hist["y"].astype(float).to_numpy()
    n = len(y)
    t0, span = days[0], max(days[-1] - days[0], 1.0)
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale
    n_cp = min(N_CHANGEPOINTS, max(n - 2, 0))
    if n_cp > 0:
        idx = np.linspace(0, CHANGEPOINT_RANGE * (n - 1), n_cp + 1)[1:].round().astype(int)
        changepoints = np.unique((days[idx] - t0) / span)
        changepoints = changepoints[changepoints > 0]
    else:
        changepoints = np.array([])
    history_days = days[-1] - days[0]
    weekly, yearly = history_days >= 14, history_days >= 730
    X, pen = _design(days, t0, span, changepoints, weekly, yearly)
    A = np.vstack([X, np.diag(np.sqrt(pen))])
    b = np.concatenate([ys, np.zeros(len(pen))])
    coef, *_ = np.linalg.lstsq(A, b, rcond=None)
    fitted = X @ coef * scale
    resid = y - fitted
    lo_q = min(float(np.quantile(resid, 0.1)), 0.0)
    hi_q = max(float(np.quantile(resid, 0.9)), 0.0)
    future_days = days[-1] + np.arange(1, horizon + 1, dtype=float)
    Xf, _ = _design(future_days, t0, span, changepoints, weekly, yearly)
    ahead = Xf @ coef * scale
    all_days = np.concatenate([days, future_days])
    yhat = np.concatenate([fitted, ahead])
    steps = np.concatenate([np.zeros(n), np.arange(1, horizon + 1, dtype=float)])
    widen = np.sqrt(1.0 + steps / n)
    out = pd.DataFrame(
        {
            "ds": (np.datetime64("1970-01-01") + all_days.astype("timedelta64[D]")).astype("datetime64[D]"),
            "y": np.concatenate([y, np.full(horizon, np.nan)]),
            "yhat": yhat,
            "yhat_lower": yhat + lo_q * widen,
            "yhat_upper": yhat + hi_q * widen,
        }
    )
    out["ds"] = pd.to_datetime(out["ds"]).dt.date
    return out


def forecast(series: DataFrame, horizon: int, by: list[str] | None = None, ds: str = "ds", y: str = "y") -> DataFrame:
    """Forecast every series in ``series`` (one row per key and day) ``horizon`` days ahead.

    Series with fewer than two days are omitted. Columns: by..., ds, y (null
    on future rows), yhat, yhat_lower, yhat_upper.
    """
    # Ship this module's code with the task, so executors need no install of it.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    by = list(by or [])
    key_fields = [f for f in series.schema.fields if f.name in by]
    key_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields)
    schema = (key_ddl + ", " if key_ddl else "") + "ds date, y double, yhat double, yhat_lower double, yhat_upper double"
    data = series.select(*by, F.col(ds).alias("ds"), F.col(y).cast("double").alias("y"))

    def fit_group(keys, pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < 2:
            return pd.DataFrame(columns=[*by, "ds", "y", "yhat", "yhat_lower", "yhat_upper"])
        out = fit_forecast(pdf[["ds", "y"]], horizon)
        for name, value in zip(by, keys):
            out.insert(by.index(name), name, value)
        out["y"] = out["y"].where(out["y"].notna(), None)
        return out

    if not by:
        one = data.withColumn("_series", F.lit(0))
        return one.groupBy("_series").applyInPandas(lambda pdf: fit_group((), pdf.drop(columns=["_series"])), schema)
    return data.groupBy(*by).applyInPandas(fit_group, schema)


def single_forecast(series: DataFrame, horizon: int) -> DataFrame:
    """Forecast one daily series; fails with ValueError when it has under two days."""
    if horizon < 1:
        raise ValueError("horizon must be at least one day")
    if series.limit(2).count() < 2:
        raise ValueError("a forecast needs at least two days of history")
    return forecast(series, horizon)


def forecasts_from(series: DataFrame, cutoffs: list[dt.date], horizon: int) -> DataFrame:
    """Forecasts of the ``horizon`` days after each cutoff from the days of ``series`` (ds, y) up to it.

    Columns: cutoff, ds, y (what came about, null if ``series`` has no such
    day), yhat, yhat_lower, yhat_upper. A cutoff with fewer than two days of
    history gives no rows. The series is reduced to one row per day, so each
    cutoff is one small fit, and all run in parallel.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    days = F.array(*[F.lit(c) for c in sorted(set(cutoffs))])
    known = series.select(F.explode(F.filter(days, lambda c: c >= F.col("ds"))).alias("cutoff"), "ds", F.col("y").cast("double").alias("y"))

    def fit(key: tuple, history: pd.DataFrame) -> pd.DataFrame:
        cutoff = key[0]
        if len(history) < 2:
            return pd.DataFrame(columns=["cutoff", "ds", "yhat", "yhat_lower", "yhat_upper"])
        quiet_days = (cutoff - history["ds"].max()).days
        ahead = fit_forecast(history[["ds", "y"]], quiet_days + horizon).tail(horizon)
        return ahead.assign(cutoff=cutoff)[["cutoff", "ds", "yhat", "yhat_lower", "yhat_upper"]]

    ahead = known.groupBy("cutoff").applyInPandas(fit, "cutoff date, ds date, yhat double, yhat_lower double, yhat_upper double")
    return ahead.join(series.select("ds", "y"), "ds", "left").select("cutoff", "ds", "y", "yhat", "yhat_lower", "yhat_upper")


def practice_days(cutoffs: list[dt.date]) -> list[dt.date]:
    """Days in the year before each cutoff, at even steps back from it, from which forecasts are made to learn their errors."""
    return sorted({c - dt.timedelta(days=back) for c in cutoffs for back in range(PRACTICE_STEP, MEMORY_DAYS + 1, PRACTICE_STEP)})


def with_learned_intervals(ahead: DataFrame, practice: DataFrame, share: float = 0.8, near: int = 15) -> DataFrame:
    """``ahead`` with intervals as wide as earlier forecasts were wrong at a similar distance.

    Both tables come from ``forecasts_from``. An error of ``practice`` counts
    for a cutoff if its day had passed by then and its forecast was made on one
    of the cutoff's own practice days, so other cutoffs don't matter. Errors are taken relative to the mean forecast made
    the same day, as they grow with the donations. The interval holds ``share``
    of the errors at distances up to ``near`` days apart. Where there are none, it stays as it was.
    """

    def level(df: DataFrame) -> DataFrame:
        return df.groupBy("cutoff").agg(F.greatest(F.abs(F.avg("yhat")), F.lit(0.01)).alias("level"))

    made = practice.where(F.col("y").isNotNull()).join(level(practice), "cutoff").select(
        F.col("cutoff").alias("made_on"), "ds", F.datediff("ds", "cutoff").alias("distance"), (F.abs(F.col("y") - F.col("yhat")) / F.col("level")).alias("error")
    )
    scales = level(ahead)
    back = F.datediff("cutoff", "made_on")
    usable = (F.col("ds") <= F.col("cutoff")) & back.between(1, MEMORY_DAYS) & (back % PRACTICE_STEP == 0)
    # both sides have a row per day at most, whatever the number of payments
    seen = made.join(F.broadcast(scales), usable).withColumn("days", F.explode(F.sequence(F.col("distance") - near, F.col("distance") + near)))
    widths = seen.groupBy("cutoff", "days").agg((F.percentile("error", F.lit(share)) * F.first("level")).alias("width"))
    return ahead.withColumn("days", F.datediff("ds", "cutoff")).join(widths, ["cutoff", "days"], "left").select(
        "cutoff",
        "ds",
        "y",
        "yhat",
        F.coalesce(F.col("yhat") - F.col("width"), "yhat_lower").alias("yhat_lower"),
        F.coalesce(F.col("yhat") + F.col("width"), "yhat_upper").alias("yhat_upper"),
    )


def interval_coverage(ahead: DataFrame) -> DataFrame:
    """Per cutoff: days that came about and the share of them inside the interval."""
    inside = F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper"))
    return ahead.where(F.col("y").isNotNull()).groupBy("cutoff").agg(F.count(F.lit(1)).alias("days"), F.avg(inside.cast("double")).alias("inside_share"))
