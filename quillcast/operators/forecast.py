"""Trend-and-seasonality forecasts for many series at once.

The model is the additive decomposition of Taylor and Letham (2018):
``y = trend + yearly + weekly + regressors + noise`` with ``y`` scaled by its
largest absolute value and time scaled to [0, 1] over the training span.

* Trend: piecewise linear, with ``n_changepoints`` candidate slope changes at
  evenly spaced rows of the first ``changepoint_range`` of history.
* Seasonality: Fourier terms of order 10 (yearly, when the history spans two
  years) and 3 (weekly, when it spans two weeks).
* Regressors: linear, standardised on the training rows (0/1 regressors kept).

Each series is fitted by penalised least squares (a Gaussian prior per
coefficient group, so the solution is closed form and deterministic) inside
``groupBy("ticker").applyInPandas``. A group is one ticker's history, bounded by
the calendar. Fitted parameters form a coefficient table; prediction and the
component breakdown are Spark SQL array expressions over that table, so
scoring never leaves the JVM. Backtests refit at every cutoff inside the
ticker's task, from running sums over its history.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillcast.operators.frames import between_dates
from quillcast.session import ensure_importable, task_partitions

EPOCH = pd.Timestamp("1970-01-01")
YEAR_DAYS = 365.25
WEEK_DAYS = 7.0


@dataclass(frozen=True)
class ModelSpec:
    """Settings of the additive model (defaults follow the published model)."""
    n_changepoints: int = 25
    changepoint_range: float = 0.8
    changepoint_prior: float = 0.05
    seasonality_prior: float = 10.0
    regressor_prior: float = 10.0
    yearly_order: int = 10
    weekly_order: int = 3
    noise_scale: float = 0.05
    interval_width: float = 0.8
    regressors: tuple[str, ...] = field(default_factory=tuple)


PARAMS_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("n_train", T.LongType()),
    T.StructField("t0", T.DateType()), T.StructField("t_span", T.DoubleType()),
    T.StructField("y_scale", T.DoubleType()), T.StructField("changepoints", T.ArrayType(T.DoubleType())),
    T.StructField("beta", T.ArrayType(T.DoubleType())), T.StructField("sigma", T.DoubleType()),
    T.StructField("mean_abs_delta", T.DoubleType()), T.StructField("yearly_order", T.IntegerType()),
    T.StructField("weekly_order", T.IntegerType()), T.StructField("regressors", T.ArrayType(T.StringType())),
    T.StructField("reg_mean", T.ArrayType(T.DoubleType())), T.StructField("reg_std", T.ArrayType(T.DoubleType())),
])


# ---------------------------------------------------------------- numpy side
def _days(ds: pd.Series) -> np.ndarray:
    return ((pd.to_datetime(ds, cache=False) - EPOCH) / pd.Timedelta(days=1)).to_numpy(dtype=float)


def _fourier(d: np.ndarray, period: float, order: int) -> np.ndarray:
    a = 2.0 * math.pi * np.arange(1, order + 1) * d[:, None] / period
    return np.stack([np.sin(a), np.cos(a)], axis=2).reshape(len(d), 2 * order)


def _design(d: np.ndarray, p: dict, regs: np.ndarray | None) -> np.ndarray:
    t = (d - p["t0_days"]) / p["t_span"]
    cps = np.asarray(p["changepoints"], dtype=float)
    parts = [np.ones((len(d), 1)), t[:, None]]
    if len(cps):
        parts.append(np.maximum(t[:, None] - cps[None, :], 0.0))
    parts.append(_fourier(d, YEAR_DAYS, p["yearly_order"]))
    parts.append(_fourier(d, WEEK_DAYS, p["weekly_order"]))
    if regs is not None and regs.shape[1]:
        parts.append((regs - np.asarray(p["reg_mean"])) / np.asarray(p["reg_std"]))
    return np.hstack(parts)


def fit_equations(ds: pd.Series, y: np.ndarray, spec: ModelSpec, regs: np.ndarray | None = None) -> tuple | None:
    """``(settings, design, scaled y, left side, right side)`` of one series' normal equations.

    None when there are fewer than two observations. Leaving a column out of the model
    is leaving its row and column out of the left side.
    """
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < 2:
        return None
    d = _days(ds)
    order = np.argsort(d, kind="stable")
    d, y = d[order], y[order]
    if regs is not None:
        regs = np.asarray(regs, dtype=float)[order]
    span_days = d[-1] - d[0]
    t_span = span_days if span_days > 0 else 1.0
    y_scale = float(np.max(np.abs(y))) or 1.0
    t = (d - d[0]) / t_span
    n_hist = int(math.floor(n * spec.changepoint_range))
    n_cp = max(0, min(spec.n_changepoints, n_hist - 1))
    cps = t[np.round(np.linspace(0, n_hist - 1, n_cp + 1)).astype(int)[1:]] if n_cp else np.array([])
    reg_mean, reg_std = [], []
    if regs is not None and regs.shape[1]:
        for j in range(regs.shape[1]):
            col = regs[:, j]
            if set(np.unique(col)).issubset({0.0, 1.0}):
                reg_mean.append(0.0), reg_std.append(1.0)
            else:
                sd = float(np.std(col))
                reg_mean.append(float(np.mean(col))), reg_std.append(sd if sd > 0 else 1.0)
    p = {"t0_days": float(d[0]), "t_span": float(t_span), "changepoints": [float(c) for c in cps],
         "yearly_order": spec.yearly_order if span_days >= 2 * YEAR_DAYS else 0,
         "weekly_order": spec.weekly_order if span_days >= 2 * WEEK_DAYS else 0,
         "reg_mean": reg_mean, "reg_std": reg_std}
    X = _design(d, p, regs)
    prior = ([1e3, 1e3] + [spec.changepoint_prior] * len(cps)
             + [spec.seasonality_prior] * (2 * (p["yearly_order"] + p["weekly_order"]))
             + [spec.regressor_prior] * len(reg_mean))
    lam = (spec.noise_scale / np.asarray(prior)) ** 2
    ys = y / y_scale
    p.update(n_train=n, y_scale=y_scale)
    return p, X, ys, X.T @ X + np.diag(lam), X.T @ ys


def fit_series(ds: pd.Series, y: np.ndarray, spec: ModelSpec, regs: np.ndarray | None = None) -> dict | None:
    """Fit one series; None when fewer than two observations."""
    equations = fit_equations(ds, y, spec, regs)
    if equations is None:
        return None
    p, X, ys, left, right = equations
    beta = np.linalg.solve(left, right)
    deltas = beta[2:2 + len(p["changepoints"])]
    p.update(beta=[float(b) for b in beta], sigma=float(np.sqrt(np.mean((ys - X @ beta) ** 2))),
             mean_abs_delta=float(np.mean(np.abs(deltas))) if len(deltas) else 0.0)
    return p


def fit_growing(d: np.ndarray, y: np.ndarray, ends: np.ndarray, spec: ModelSpec, regs: np.ndarray) -> Iterator[dict | None]:
    """What ``fit_series`` gives for the first ``end`` rows, for every one of the ascending ``ends``.

    ``d`` holds ascending days. The cross products of all columns are running sums over the
    rows, so a further fit costs little more than its solution, however long the series is.
    """
    span = (d[-1] - d[0]) or 1.0
    u = (d - d[0]) / span
    middle, spread = regs.mean(axis=0), regs.std(axis=0)
    spread[spread == 0] = 1.0
    yearly, weekly = _fourier(d, YEAR_DAYS, spec.yearly_order), _fourier(d, WEEK_DAYS, spec.weekly_order)
    base = np.column_stack([np.ones(len(d)), u, yearly, weekly, (regs - middle) / spread])
    columns = np.column_stack([base, y])
    sums = np.vstack([np.zeros(columns.shape[1]), np.cumsum(columns, axis=0)])
    timed = np.vstack([np.zeros(columns.shape[1]), np.cumsum(columns * u[:, None], axis=0)])
    products, done = np.zeros((columns.shape[1],) * 2), 0
    largest, by_reg = np.maximum.accumulate(np.abs(y)), np.ascontiguousarray(regs.T)
    all_binary = np.logical_and.accumulate(np.isin(by_reg, (0.0, 1.0)), axis=1)
    all_equal = np.logical_and.accumulate(by_reg == by_reg[:, :1], axis=1)
    for n in ends:
        products += columns[done:n].T @ columns[done:n]
        done = n
        if n < 2:
            yield None
            continue
        span_days = d[n - 1] - d[0]
        t_span = span_days if span_days > 0 else 1.0
        y_scale = float(largest[n - 1]) or 1.0
        n_hist = int(math.floor(n * spec.changepoint_range))
        n_cp = max(0, min(spec.n_changepoints, n_hist - 1))
        at = np.round(np.linspace(0, n_hist - 1, n_cp + 1)).astype(int)[1:] if n_cp else np.empty(0, int)
        orders = (spec.yearly_order if span_days >= 2 * YEAR_DAYS else 0, spec.weekly_order if span_days >= 2 * WEEK_DAYS else 0)
        binary, constant = all_binary[:, n - 1], all_equal[:, n - 1]
        mean = np.where(binary, 0.0, np.where(constant, regs[0], by_reg[:, :n].mean(axis=1)))
        std = np.where(binary | constant, 1.0, by_reg[:, :n].std(axis=1))

        # The slope changes' products with the other columns, and with each other.
        c = u[at]
        bent = timed[n] - timed[at + 1] - c[:, None] * (sums[n] - sums[at + 1])
        later = np.maximum(at[:, None], at) + 1
        both = (timed[n, 1] - timed[later, 1] - (c[:, None] + c) * (sums[n, 1] - sums[later, 1])
                + c[:, None] * c * (sums[n, 0] - sums[later, 0]))
        first_reg = 2 + yearly.shape[1] + weekly.shape[1]
        kept = np.concatenate([np.arange(2, 2 + 2 * orders[0]), 2 + yearly.shape[1] + np.arange(2 * orders[1]),
                               np.arange(first_reg, base.shape[1])]).astype(int)
        trend = np.arange(2)
        left = np.block([[products[np.ix_(trend, trend)], bent[:, trend].T, products[np.ix_(trend, kept)]],
                         [bent[:, trend], both, bent[:, kept]],
                         [products[np.ix_(kept, trend)], bent[:, kept].T, products[np.ix_(kept, kept)]]])
        right = np.concatenate([products[trend, -1], bent[:, -1], products[kept, -1]]) / y_scale

        # From columns over the whole series to those scaled by the first n rows.
        scaled = np.eye(len(right))
        scaled[range(1, 2 + n_cp), range(1, 2 + n_cp)] = span / t_span
        of_regs = np.arange(len(right) - regs.shape[1], len(right))
        scaled[of_regs, of_regs], scaled[0, of_regs] = spread / std, (middle - mean) / std
        prior = np.concatenate([[1e3, 1e3], np.full(n_cp, spec.changepoint_prior), np.full(2 * sum(orders), spec.seasonality_prior),
                                np.full(regs.shape[1], spec.regressor_prior)])
        beta = np.linalg.solve(scaled.T @ left @ scaled + np.diag((spec.noise_scale / prior) ** 2), scaled.T @ right)
        own = scaled @ beta
        # The trend is straight between its bends, so only those are computed.
        bends, others = np.concatenate([u[:1], c, u[n - 1:n]]), np.zeros(base.shape[1])
        others[kept] = own[2 + n_cp:]
        trend_at = own[0] + own[1] * bends + np.maximum(bends[:, None] - c, 0.0) @ own[2:2 + n_cp]
        fitted = np.interp(u[:n], bends, trend_at) + base[:n] @ others
        yield {"t0_days": float(d[0]), "t_span": float(t_span), "changepoints": c * span / t_span, "yearly_order": orders[0],
               "weekly_order": orders[1], "reg_mean": mean, "reg_std": std, "n_train": n, "y_scale": y_scale, "beta": beta,
               "sigma": float(np.sqrt(np.mean((y[:n] / y_scale - fitted) ** 2))),
               "mean_abs_delta": float(np.mean(np.abs(beta[2:2 + n_cp]))) if n_cp else 0.0}


def predict_series(p: dict, ds: pd.Series, spec: ModelSpec, regs: np.ndarray | None = None) -> pd.DataFrame:
    """yhat and its interval for the given dates."""
    return pd.DataFrame(dict(zip(("yhat", "yhat_lower", "yhat_upper"), predict_days(p, _days(ds), spec, regs))))


def predict_days(p: dict, d: np.ndarray, spec: ModelSpec, regs: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """yhat and its bounds for days since 1970."""
    X = _design(d, p, regs)
    yhat = X @ np.asarray(p["beta"]) * p["y_scale"]
    t = (d - p["t0_days"]) / p["t_span"]
    half = _z(spec.interval_width) * p["y_scale"] * np.sqrt(p["sigma"] ** 2 + (p["mean_abs_delta"] * np.maximum(t - 1.0, 0.0)) ** 2)
    return yhat, yhat - half, yhat + half


def _z(width: float) -> float:
    from statistics import NormalDist
    return NormalDist().inv_cdf(0.5 + width / 2.0)


def _params_row(ticker: str, p: dict, regressors: tuple[str, ...]) -> dict:
    return {"ticker": ticker, "n_train": int(p["n_train"]),
            "t0": (EPOCH + pd.Timedelta(days=p["t0_days"])).date(), "t_span": p["t_span"],
            "y_scale": p["y_scale"], "changepoints": p["changepoints"], "beta": p["beta"], "sigma": p["sigma"],
            "mean_abs_delta": p["mean_abs_delta"], "yearly_order": int(p["yearly_order"]),
            "weekly_order": int(p["weekly_order"]), "regressors": list(regressors),
            "reg_mean": p["reg_mean"], "reg_std": p["reg_std"]}


# ---------------------------------------------------------------- Spark side
def fit_additive(train: DataFrame, spec: ModelSpec = ModelSpec()) -> DataFrame:
    """Coefficient table: one row of fitted parameters per ticker (``ticker, ds, y`` + regressors)."""
    ensure_importable(train.sparkSession)
    regs = tuple(spec.regressors)
    cols = ["ticker", "ds", "y", *regs]

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.dropna(subset=["y", *regs])
        p = fit_series(pdf["ds"], pdf["y"].to_numpy(), spec, pdf[list(regs)].to_numpy() if regs else None)
        if p is None:
            return pd.DataFrame(columns=PARAMS_SCHEMA.fieldNames())
        return pd.DataFrame([_params_row(pdf["ticker"].iloc[0], p, regs)])

    data = train.select(*cols).repartition(task_partitions(train.sparkSession), "ticker")
    return data.groupBy("ticker").applyInPandas(fit_group, PARAMS_SCHEMA)


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + F.coalesce(v, F.lit(0.0)))


def _fourier_expr(d: Column, period: float, order: Column) -> Column:
    terms = F.transform(F.sequence(F.lit(1), F.greatest(order, F.lit(1))),
                        lambda k: F.array(F.sin(F.lit(2.0 * math.pi) * k * d / F.lit(period)),
                                          F.cos(F.lit(2.0 * math.pi) * k * d / F.lit(period))))
    return F.when(order > 0, F.flatten(terms)).otherwise(F.array().cast("array<double>"))


def _feature_parts(regressors: tuple[str, ...]) -> dict[str, Column]:
    d = F.datediff(F.col("ds"), F.lit("1970-01-01").cast("date")).cast("double")
    t = F.datediff(F.col("ds"), F.col("t0")).cast("double") / F.col("t_span")
    trend = F.concat(F.array(F.lit(1.0), t), F.transform("changepoints", lambda s: F.greatest(t - s, F.lit(0.0))))
    if regressors:
        vals = F.array(*[F.col(r).cast("double") for r in regressors])
        reg = F.transform(F.sequence(F.lit(0), F.lit(len(regressors) - 1)),
                          lambda i: (F.element_at(vals, i + 1) - F.element_at("reg_mean", i + 1)) / F.element_at("reg_std", i + 1))
    else:
        reg = F.array().cast("array<double>")
    return {"trend": trend, "yearly": _fourier_expr(d, YEAR_DAYS, F.col("yearly_order")),
            "weekly": _fourier_expr(d, WEEK_DAYS, F.col("weekly_order")), "extra_regressors": reg, "t": t}


def predict(params: DataFrame, frame: DataFrame, spec: ModelSpec = ModelSpec(), components: bool = False) -> DataFrame:
    """``yhat`` (and bounds) for every frame row of a fitted ticker; optionally the components.

    ``frame`` has ``ticker, ds`` plus any regressor columns the model uses.
    """
    parts = _feature_parts(tuple(spec.regressors))
    # Few bytes but much arithmetic a row: without a set number of partitions they would meet in very few tasks.
    j = frame.repartition(task_partitions(frame.sparkSession), "ticker").join(params, "ticker", "inner")
    n_trend = F.size("changepoints") + 2
    n_year = 2 * F.col("yearly_order")
    n_week = 2 * F.col("weekly_order")
    beta = F.col("beta")
    b_trend = F.slice(beta, 1, n_trend)
    b_year = F.slice(beta, n_trend + 1, n_year)
    b_week = F.slice(beta, n_trend + n_year + 1, n_week)
    b_reg = F.slice(beta, n_trend + n_year + n_week + 1, F.size("regressors"))
    scale = F.col("y_scale")
    comp = {
        "trend": _dot(b_trend, parts["trend"]) * scale,
        "yearly": F.when(n_year > 0, _dot(b_year, parts["yearly"]) * scale).otherwise(F.lit(0.0)),
        "weekly": F.when(n_week > 0, _dot(b_week, parts["weekly"]) * scale).otherwise(F.lit(0.0)),
        "extra_regressors": F.when(F.size("regressors") > 0, _dot(b_reg, parts["extra_regressors"]) * scale).otherwise(F.lit(0.0)),
    }
    out = j.withColumns(comp).withColumn("yhat", F.col("trend") + F.col("yearly") + F.col("weekly") + F.col("extra_regressors"))
    half = (F.lit(_z(spec.interval_width)) * scale *
            F.sqrt(F.col("sigma") ** 2 + (F.col("mean_abs_delta") * F.greatest(parts["t"] - 1.0, F.lit(0.0))) ** 2))
    out = out.withColumn("yhat_lower", F.col("yhat") - half).withColumn("yhat_upper", F.col("yhat") + half)
    keep = [c for c in frame.columns] + ["yhat", "yhat_lower", "yhat_upper"]
    if components:
        keep += ["trend", "yearly", "weekly", "extra_regressors"]
    return out.select(*keep)


BACKTEST_SCHEMA = "ticker string, cutoff date, ds date, y double, yhat double, yhat_lower double, yhat_upper double"


def backtest(series: DataFrame, cutoffs: DataFrame, horizon_days: int = 14, spec: ModelSpec = ModelSpec()) -> DataFrame:
    """Refit at every cutoff on ``ds <= cutoff`` and predict every observed date in ``(cutoff, cutoff + horizon]``.

    ``series`` holds ``ticker, ds, y`` plus the model's regressors (their realised
    values are used on predicted dates); ``cutoffs`` holds ``ticker, cutoff``.
    Cutoffs are marked on the series rows, then each ticker's task loops over its
    own cutoffs.
    """
    ensure_importable(series.sparkSession)
    regs = tuple(spec.regressors)
    marks = cutoffs.select("ticker", F.col("cutoff").alias("ds"), F.lit(True).alias("is_cutoff")).distinct()
    data = series.select("ticker", "ds", "y", *regs).join(marks, ["ticker", "ds"], "left")
    data = data.withColumn("is_cutoff", F.coalesce("is_cutoff", F.lit(False)))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.dropna(subset=["y", *regs]).sort_values("ds", kind="stable").reset_index(drop=True)
        names = ["ticker", "cutoff", "ds", "y", "yhat", "yhat_lower", "yhat_upper"]
        if not pdf["is_cutoff"].any():
            return pd.DataFrame(columns=names)
        d, y, x = _days(pdf["ds"]), pdf["y"].to_numpy(dtype=float), pdf[list(regs)].to_numpy(dtype=float)
        cuts = d[pdf["is_cutoff"].to_numpy()]
        ends, stops = np.searchsorted(d, cuts, "right"), np.searchsorted(d, cuts + horizon_days, "right")
        ahead = stops > ends
        out = []
        for end, stop, p in zip(ends[ahead], stops[ahead], fit_growing(d, y, ends[ahead], spec, x)):
            if p is not None:
                out.append((np.full(stop - end, end - 1), np.arange(end, stop), *predict_days(p, d[end:stop], spec, x[end:stop])))
        if not out:
            return pd.DataFrame(columns=names)
        cut, at, *predicted = map(np.concatenate, zip(*out))
        ds = pdf["ds"].to_numpy()
        return pd.DataFrame(dict(zip(names, (pdf["ticker"].iloc[0], ds[cut], ds[at], y[at], *predicted))))

    data = data.repartition(task_partitions(series.sparkSession), "ticker")
    return data.groupBy("ticker").applyInPandas(run, BACKTEST_SCHEMA)


def leave_one_out_backtest(series: DataFrame, cutoffs: DataFrame, spec: ModelSpec, horizon_days: int = 14) -> DataFrame:
    """``(ticker, cutoff, ds, yhat, without)``: forecasts for exactly ``horizon_days`` after each cutoff.

    ``without`` maps every regressor to the forecast of the model fitted without it, on
    the same rows with the same settings. All fits of a cutoff share one matrix of cross
    products. Only cutoffs with a row on the day forecast are fitted.
    """
    ensure_importable(series.sparkSession)
    regs = list(spec.regressors)
    marks = cutoffs.select("ticker", F.col("cutoff").alias("ds"), F.lit(True).alias("is_cutoff")).distinct()
    data = series.select("ticker", "ds", "y", *regs).join(marks, ["ticker", "ds"], "left")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.dropna(subset=["y", *regs]).sort_values("ds", kind="stable").reset_index(drop=True)
        ds = pd.to_datetime(pdf["ds"])
        out = []
        for cut in ds[pdf["is_cutoff"].notna().to_numpy()]:
            at = cut + pd.Timedelta(days=horizon_days)
            train, test = pdf[ds <= cut], pdf[ds == at]
            equations = fit_equations(train["ds"], train["y"].to_numpy(), spec, train[regs].to_numpy()) if len(test) else None
            if equations is None:
                continue
            p, _, _, left, right = equations
            x = _design(_days(test["ds"]), p, test[regs].to_numpy())
            yhat = (x @ np.linalg.solve(left, right) * p["y_scale"])[0]
            without = {}
            for i, name in enumerate(regs, len(right) - len(regs)):
                kept = np.delete(np.arange(len(right)), i)
                without[name] = float((x[:, kept] @ np.linalg.solve(left[np.ix_(kept, kept)], right[kept]) * p["y_scale"])[0])
            out.append((pdf["ticker"].iloc[0], cut.date(), at.date(), float(yhat), without))
        return pd.DataFrame(out, columns=["ticker", "cutoff", "ds", "yhat", "without"])

    return (data.repartition(task_partitions(series.sparkSession), "ticker").groupBy("ticker")
            .applyInPandas(run, "ticker string, cutoff date, ds date, yhat double, without map<string,double>"))


def regressor_weights(params: DataFrame, train: DataFrame, regressors: list[str]) -> DataFrame:
    """Per ticker and regressor: training rows, mean, sample deviation, and how far one deviation moves the fitted close."""
    stats = train.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_train"), F.array(*[
        F.struct(F.lit(r).alias("regressor"), F.avg(r).alias("mean"), F.stddev_samp(r).alias("std"))
        for r in regressors]).alias("s"))
    fitted = params.select("ticker", "y_scale", "reg_std", F.slice("beta", -len(regressors), len(regressors)).alias("beta"))
    weight = F.col("y_scale") * F.get("beta", F.col("i")) / F.get("reg_std", F.col("i")) * F.col("r.std")
    return (stats.join(fitted, "ticker").select("*", F.posexplode("s").alias("i", "r"))
            .select("ticker", "r.regressor", "n_train", "r.mean", "r.std",
                    F.when(F.col("r.std") > 0, weight).otherwise(0.0).alias("beta")))


def select_cutoffs(series: DataFrame, rule: str = "range", lo: str = "2024-01-01", hi: str = "2024-05-20",
                   skip: int = 14, last: int = 100) -> DataFrame:
    """Cutoffs per ticker: observed dates in ``[lo, hi]`` (``range``), or ranks ``skip+1 .. skip+last``
    from the latest row (``last``)."""
    from quillcast.operators.series import by_ticker
    if rule == "range":
        c = between_dates(series, "ds", lo, hi).select("ticker", "ds").distinct()
    elif rule == "last":
        r = series.withColumn("_r", F.row_number().over(by_ticker(F.col("ds").desc())))
        c = r.filter(F.col("_r").between(skip + 1, skip + last)).select("ticker", "ds")
    else:
        raise ValueError(f"unknown cutoff rule {rule!r}")
    return c.select("ticker", F.lit(rule).alias("rule"), F.col("ds").alias("cutoff"))


def eligible_last_cutoffs(series: DataFrame, regressors: list[str], skip: int = 14, last: int = 100) -> DataFrame:
    """The ``last`` rule over rows whose regressors are all present."""
    return select_cutoffs(series.dropna(subset=regressors), "last", skip=skip, last=last)


def rolling_mean_forecast(series: DataFrame, cutoffs: DataFrame, n: int = 7, horizon_days: int = 14) -> DataFrame:
    """A stand-in forecast: the mean of the last ``n`` closes up to the cutoff, held flat to the horizon."""
    from quillcast.operators.series import by_ticker
    w = by_ticker().rowsBetween(1 - n, 0)
    m = series.withColumn("_m", F.avg("y").over(w)).select("ticker", F.col("ds").alias("cutoff"), F.col("_m").alias("yhat"))
    c = cutoffs.select("ticker", "cutoff").distinct().join(m, ["ticker", "cutoff"])
    return c.withColumn("ds", F.date_add("cutoff", horizon_days))


def _cutoffs_sql() -> str:
    from quillcast.operators.series import _with_clean
    return _with_clean("""r AS (SELECT ticker, ds, row_number() OVER (PARTITION BY ticker ORDER BY ds DESC) AS k FROM clean)
SELECT DISTINCT ticker, 'range' AS rule, ds AS cutoff FROM clean WHERE ds BETWEEN DATE '2024-01-01' AND DATE '2024-05-20'
UNION ALL SELECT ticker, 'last', ds FROM r WHERE k BETWEEN 15 AND 114""")


# Expected-result SQL (DuckDB): backtest cutoffs by both rules.
SELECT_CUTOFFS_SQL = _cutoffs_sql()
