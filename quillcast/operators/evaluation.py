"""Scoring of forecasts and classifiers.

Forecast errors are one grouped aggregation. Multi-label reports work on arrays
of label ids per row: true positives, false positives and false negatives come
from exploding only the set differences and intersections, so the work grows
with the labels present rather than with rows x categories. AUC counts rows per
distinct score and accumulates negatives over the sorted distinct scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillcast.functions.columns import direction


def forecast_metrics(df: DataFrame, *, actual: str = "y", predicted: str = "yhat",
                     keys: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """MAE, percent MAE (100 * MAE / mean actual; not MAPE), RMSE and bias per group."""
    err = F.col(predicted) - F.col(actual)
    scored = df.filter(F.col(predicted).isNotNull() & F.col(actual).isNotNull())
    g = scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
                                  F.avg(actual).alias("_my"), F.sqrt(F.avg(err * err)).alias("rmse"),
                                  F.avg(err).alias("bias"))
    return g.select(*keys, "n", "mae", F.try_divide(100 * F.col("mae"), F.when(F.col("_my") != 0, F.col("_my"))).alias("pct_mae"),
                    "rmse", "bias")


def error_percentiles(df: DataFrame, *, actual: str = "y", predicted: str = "yhat",
                      keys: tuple[str, ...] = ("ticker",), probs=(0.05, 0.25, 0.5, 0.75, 0.95)) -> DataFrame:
    """Exact, linearly interpolated percentiles of absolute error per group."""
    err = F.abs(F.col(predicted) - F.col(actual))
    scored = df.filter(F.col(predicted).isNotNull() & F.col(actual).isNotNull())
    g = scored.groupBy(*keys).agg(F.percentile(err, F.array(*[F.lit(p) for p in probs])).alias("_q"))
    names = [f"p{int(round(p * 100)):02d}" for p in probs]
    return g.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def directional_outcomes(predictions: DataFrame, series: DataFrame, days: int = 14) -> DataFrame:
    """Compare actual and predicted moves from the cutoff close, exactly ``days`` calendar days out.

    ``predictions`` holds ``(ticker, cutoff, ds, yhat)``; rows whose ``ds`` is not
    ``cutoff + days`` are ignored, and a cutoff without an observation that day
    gives no outcome.
    """
    p = predictions.filter(F.datediff("ds", "cutoff") == days).select("ticker", "cutoff", "ds", "yhat")
    at_ds = series.select("ticker", "ds", F.col("y").alias("y_ds"))
    at_cut = series.select("ticker", F.col("ds").alias("cutoff"), F.col("y").alias("y_cutoff"))
    j = p.join(at_ds, ["ticker", "ds"]).join(at_cut, ["ticker", "cutoff"], "left")
    return j.select("ticker", "cutoff", "ds", "y_cutoff", "y_ds", "yhat",
                    direction(F.col("y_ds") - F.col("y_cutoff")).alias("actual_up"),
                    direction(F.col("yhat") - F.col("y_cutoff")).alias("predicted_up"))


def regressor_efficacy(forecasts: DataFrame, series: DataFrame, days: int = 14) -> DataFrame:
    """Error and directional accuracy per ticker with all regressors and with each left out.

    ``forecasts`` is the result of ``leave_one_out_backtest``.
    """
    outcomes = directional_outcomes(forecasts, series, days)
    each = outcomes.join(forecasts.select("ticker", "cutoff", F.explode("without").alias("regressor", "yhat_without")),
                         ["ticker", "cutoff"])
    hit = F.col("predicted_up") == F.col("actual_up")
    hit_without = direction(F.col("yhat_without") - F.col("y_cutoff")) == F.col("actual_up")
    return each.groupBy("ticker", "regressor").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("yhat") - F.col("y_ds"))).alias("mae_all"),
        F.avg(F.abs(F.col("yhat_without") - F.col("y_ds"))).alias("mae_without"),
        F.avg(hit.cast("int")).alias("accuracy_all"), F.avg(hit_without.cast("int")).alias("accuracy_without"))


def direction_accuracy(outcomes: DataFrame, actual: str = "actual_up", predicted: str = "predicted_up") -> DataFrame:
    """Share of equal directions per ticker, plus an ``ALL`` row."""
    hit = (F.col(actual) == F.col(predicted)).cast("int")
    per = outcomes.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))
    tot = outcomes.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy")).filter(F.col("n") > 0) \
        .select(F.lit("ALL").alias("ticker"), "n", "accuracy")
    return per.unionByName(tot)


def confusion_matrix(df: DataFrame, actual: str = "actual_up", predicted: str = "predicted_up",
                     labels: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Counts per (actual, predicted) including zero cells of the label grid."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, p) for a in labels for p in labels], "actual int, predicted int")
    counts = df.groupBy(F.col(actual).cast("int").alias("actual"), F.col(predicted).cast("int").alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def predicted_ids(scores: str = "scores", threshold: float = 0.5):
    """Ids (positions) of categories whose score reaches the threshold, in id order."""
    s = F.col(scores)
    return F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda i: F.element_at(s, i + 1) >= threshold)


def threshold_labels(scored: DataFrame, categories: list[str], threshold: float = 0.5, scores: str = "scores") -> DataFrame:
    """Names of every category reaching the threshold, sorted by id; never NULL."""
    names = F.array(*[F.lit(c) for c in categories])
    ids = predicted_ids(scores, threshold)
    return scored.withColumn("predicted", F.coalesce(F.transform(ids, lambda i: F.element_at(names, i + 1)),
                                                     F.array().cast("array<string>")))


def _safe_ratio(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), F.when(b != 0, b).cast("double")), F.lit(0.0))


def classification_report(df: DataFrame, categories: list[str], gold: str = "gold", pred: str = "pred") -> DataFrame:
    """Per-label, micro and macro precision, recall and F1 of id arrays ``gold`` vs ``pred``.

    Both columns hold label ids; repeats do not matter. A zero denominator gives 0.
    """
    g, p = F.array_distinct(F.col(gold)), F.array_distinct(F.col(pred))
    sets = df.select(g.alias("g"), p.alias("p"))
    tp = sets.select(F.explode(F.array_intersect("g", "p")).alias("label_id"), F.lit(1).alias("tp"), F.lit(0).alias("fp"), F.lit(0).alias("fn"))
    fp = sets.select(F.explode(F.array_except("p", "g")).alias("label_id"), F.lit(0).alias("tp"), F.lit(1).alias("fp"), F.lit(0).alias("fn"))
    fn = sets.select(F.explode(F.array_except("g", "p")).alias("label_id"), F.lit(0).alias("tp"), F.lit(0).alias("fp"), F.lit(1).alias("fn"))
    counts = tp.unionByName(fp).unionByName(fn).groupBy("label_id").agg(
        F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"))
    spark = df.sparkSession
    cats = spark.createDataFrame(list(enumerate(categories)), "label_id int, label string")
    per = cats.join(counts, "label_id", "left").select(
        "label_id", "label", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("tp", "fp", "fn")])

    def prf(frame):
        pr = _safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
        rc = _safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
        return frame.withColumn("precision", pr).withColumn("recall", rc).withColumn(
            "f", _safe_ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))

    per = prf(per)
    micro = prf(per.agg(*[F.sum(c).alias(c) for c in ("tp", "fp", "fn")]).select(F.lit("micro").alias("label"), "tp", "fp", "fn"))
    macro = per.agg(F.avg("precision").alias("precision"), F.avg("recall").alias("recall"), F.avg("f").alias("f")) \
        .select(F.lit("macro").alias("label"), F.lit(None).cast("bigint").alias("tp"), F.lit(None).cast("bigint").alias("fp"),
                F.lit(None).cast("bigint").alias("fn"), "precision", "recall", "f")
    cols = ["label", "tp", "fp", "fn", "precision", "recall", "f"]
    return per.select(*cols).unionByName(micro.select(*cols)).unionByName(macro.select(*cols))


AUC_BUCKETS = 256


def roc_auc(df: DataFrame, categories: list[str], gold: str = "gold", scores: str = "scores") -> DataFrame:
    """Per-label and macro AUC: P(positive scores higher than negative), ties counting half.

    Rows are first counted per (label, distinct score). The negatives scoring
    below each distinct score are a running sum; to keep one label's distinct
    scores out of a single task, they are cut into ``AUC_BUCKETS`` ranges at
    approximate quantiles (the bounds table has one row per label), negatives are
    prefix-summed over buckets, then within each bucket. The result is exact.
    """
    long = df.select(F.posexplode(F.col(scores)).alias("label_id", "score"), F.col(gold).alias("g")) \
        .withColumn("is_pos", F.array_contains("g", F.col("label_id")))
    per_score = long.groupBy("label_id", "score").agg(F.count_if("is_pos").alias("pos"), F.count_if(~F.col("is_pos")).alias("neg"))
    probs = [k / AUC_BUCKETS for k in range(1, AUC_BUCKETS)]
    bounds = per_score.groupBy("label_id").agg(F.percentile_approx("score", probs, 10000).alias("_b"))
    ps = per_score.join(F.broadcast(bounds), "label_id").withColumn(
        "bucket", F.size(F.filter("_b", lambda b: b < F.col("score")))).drop("_b")
    bucket_neg = ps.groupBy("label_id", "bucket").agg(F.sum("neg").alias("_bn"))
    before = Window.partitionBy("label_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_neg.withColumn("_off", F.coalesce(F.sum("_bn").over(before), F.lit(0))).drop("_bn")
    inside = Window.partitionBy("label_id", "bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    acc = ps.join(offsets, ["label_id", "bucket"]).withColumn(
        "neg_below", F.col("_off") + F.coalesce(F.sum("neg").over(inside), F.lit(0)))
    agg = acc.groupBy("label_id").agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_wins"))
    spark = df.sparkSession
    cats = spark.createDataFrame(list(enumerate(categories)), "label_id int, label string")
    per = cats.join(agg, "label_id", "left").select(
        "label_id", "label", F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("bigint").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_wins") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"))
    macro = per.agg(F.avg("auc").alias("auc")).select(F.lit("macro").alias("label"), F.lit(None).cast("bigint").alias("n_pos"),
                                                      F.lit(None).cast("bigint").alias("n_neg"), "auc")
    return per.select("label", "n_pos", "n_neg", "auc").unionByName(macro)


def accuracy(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Share of rows whose predicted label equals the actual one."""
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col(actual) == F.col(predicted)).cast("int")).alias("accuracy"))


# Expected-result SQL (DuckDB) for the stand-in forecasts, built on the series module's CTEs.
def _stand_in_sql(select: str) -> str:
    from quillcast.operators.series import CHRONO_SPLIT_CTE, _with_clean
    return _with_clean(CHRONO_SPLIT_CTE + """,
st AS (SELECT ticker, ds, y, CASE WHEN c = 7 THEN m END AS yhat, split FROM (
  SELECT *, avg(y) OVER f AS m, count(y) OVER f AS c FROM split
  WINDOW f AS (PARTITION BY ticker ORDER BY ds ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)) x),
test AS (SELECT * FROM st WHERE split = 'test' AND yhat IS NOT NULL) """ + select)


FORECAST_METRICS_SQL = _stand_in_sql("""SELECT ticker, count(*) AS n, avg(abs(yhat - y)) AS mae,
  CASE WHEN avg(y) <> 0 THEN 100 * avg(abs(yhat - y)) / avg(y) END AS pct_mae,
  sqrt(avg((yhat - y) * (yhat - y))) AS rmse, avg(yhat - y) AS bias FROM test GROUP BY ticker""")

ERROR_PERCENTILES_SQL = _stand_in_sql("""SELECT ticker, quantile_cont(abs(y - yhat), 0.05) AS p05,
  quantile_cont(abs(y - yhat), 0.25) AS p25, quantile_cont(abs(y - yhat), 0.5) AS p50,
  quantile_cont(abs(y - yhat), 0.75) AS p75, quantile_cont(abs(y - yhat), 0.95) AS p95 FROM test GROUP BY ticker""")


ERROR_HISTOGRAM_SQL = _stand_in_sql(""", e AS (SELECT ticker, round(abs(y - yhat), 9) AS err FROM test),
r AS (SELECT ticker, min(err) AS lo, max(err) AS hi FROM e GROUP BY ticker),
b AS (SELECT ticker, lo, hi, CASE WHEN hi = lo THEN 1 ELSE least(floor(30 * (err - lo) / (hi - lo)) + 1, 30) END::INT AS bin
      FROM e JOIN r USING (ticker))
SELECT ticker, bin, CASE WHEN hi = lo THEN lo ELSE lo + (bin - 1) * ((hi - lo) / 30) END AS lower,
  CASE WHEN hi = lo THEN hi ELSE lo + bin * ((hi - lo) / 30) END AS upper, count(*) AS n FROM b GROUP BY ALL""")


def _rolling_variant_sql() -> str:
    from quillcast.operators.series import CHRONO_SPLIT_CTE, _with_clean
    return _with_clean(CHRONO_SPLIT_CTE + """,
w AS (SELECT *, avg(y) OVER a AS m1, count(y) OVER a AS c1, avg(y) OVER b AS m2, count(y) OVER b AS c2 FROM split
  WINDOW a AS (PARTITION BY ticker ORDER BY ds ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         b AS (PARTITION BY ticker ORDER BY ds ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)),
v AS (SELECT ticker, y, 'with_current' AS variant, CASE WHEN c1 = 7 THEN m1 END AS yhat FROM w WHERE split = 'test'
      UNION ALL SELECT ticker, y, 'past_only', CASE WHEN c2 = 7 THEN m2 END FROM w WHERE split = 'test')
SELECT ticker, variant, count(*) AS n_test, avg(abs(yhat - y)) AS mae,
  CASE WHEN avg(y) <> 0 THEN 100 * avg(abs(yhat - y)) / avg(y) END AS pct_mae,
  sqrt(avg((yhat - y) * (yhat - y))) AS rmse, avg(yhat - y) AS bias
FROM v WHERE yhat IS NOT NULL GROUP BY ticker, variant""")


ROLLING_BASELINE_SQL = _rolling_variant_sql()


def _outcomes_sql(select: str) -> str:
    from quillcast.operators.series import _with_clean
    return _with_clean("""m AS (SELECT ticker, ds, y, avg(y) OVER (PARTITION BY ticker ORDER BY ds
  ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS yhat FROM clean),
o AS (SELECT m.ticker, m.ds AS cutoff, c.ds, m.y AS y_cutoff, c.y AS y_ds, m.yhat,
  CASE WHEN c.y - m.y > 0 THEN 1 ELSE 0 END AS actual_up, CASE WHEN m.yhat - m.y > 0 THEN 1 ELSE 0 END AS predicted_up
  FROM m JOIN clean c ON c.ticker = m.ticker AND c.ds = m.ds + 14
  WHERE m.ds BETWEEN DATE '2024-01-01' AND DATE '2024-05-20') """ + select)


DIRECTIONAL_OUTCOMES_SQL = _outcomes_sql("SELECT * FROM o")

DIRECTION_ACCURACY_SQL = _outcomes_sql("""SELECT ticker, count(*) AS n, avg(CASE WHEN actual_up = predicted_up THEN 1.0 ELSE 0.0 END) AS accuracy
FROM o GROUP BY ticker UNION ALL
SELECT 'ALL', count(*), avg(CASE WHEN actual_up = predicted_up THEN 1.0 ELSE 0.0 END) FROM o HAVING count(*) > 0""")

CONFUSION_MATRIX_SQL = _outcomes_sql("""SELECT g.a AS actual, g.p AS predicted, count(o.ticker) AS n
FROM (SELECT * FROM (VALUES (0), (1)) t(a), (VALUES (0), (1)) u(p)) g
LEFT JOIN o ON o.actual_up = g.a AND o.predicted_up = g.p GROUP BY g.a, g.p""")


def backtest_metrics(backtest: DataFrame) -> DataFrame:
    """Per ticker and horizon day: cutoffs scored, MAE, bias and the share of actuals inside the interval."""
    h = F.datediff("ds", "cutoff").cast("int").alias("horizon_days")
    err = F.col("yhat") - F.col("y")
    inside = ((F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))).cast("double")
    return (backtest.filter(F.col("y").isNotNull() & F.col("yhat").isNotNull())
            .groupBy("ticker", h).agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
                                      F.avg(err).alias("bias"), F.avg(inside).alias("coverage")))
