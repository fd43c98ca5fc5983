"""Jobs that build external regressors and attach them to the price series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillcast.operators import regressors as R
from quillcast.operators.news import relevant_news_dates
from quillcast.plans.inputs import cases, closes, headlines
from quillcast.session import work_path
from quillcast.sources.tables import read_table


def continent_daily_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return cases(spark, data_dir)


def member_vaccination_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.member_vaccination_mean(read_table(spark, data_dir, "health_daily"))


def lagged_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro values and case counts from exactly 14 days before each close."""
    return R.lagged_regressors(closes(spark, data_dir), read_table(spark, data_dir, "macro_indicators"),
                               cases(spark, data_dir))


def lead_aligned_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.lead_aligned_panel(closes(spark, data_dir), cases(spark, data_dir),
                                read_table(spark, data_dir, "macro_indicators"))


def regressor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.regressor_correlation(lagged_regressors(spark, data_dir))


def regressor_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lagged regressors carry the same signal: their correlation on each pair's days."""
    return R.regressor_matrix(lagged_regressors(spark, data_dir))


def modelling_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table all regressor models can train on, written once and read back."""
    panel = R.modelling_panel(closes(spark, data_dir), read_table(spark, data_dir, "macro_indicators"), cases(spark, data_dir),
                              member_vaccination_mean(spark, data_dir), relevant_news_dates(headlines(spark, data_dir)))
    path = f"{work_path(spark, 'modelling_panel')}/panel"
    panel.write.mode("errorifexists").parquet(path)
    return spark.read.schema(panel.schema).parquet(path)
