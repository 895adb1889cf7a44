"""Nowcast the final values of test counts that are still being revised."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, floor, max_by, when

from epiweave.functions.columns import all_not_null
from epiweave.functions.dates import DAYS_PER_WEEK

FINAL_AGE_WEEKS = 5


def nowcast_tests(lab_tests: DataFrame, final_age: int = FINAL_AGE_WEEKS) -> DataFrame:
    """Scale each weekly count younger than ``final_age`` by the historical revision factor for its level and age."""
    age = col("age")
    week_window = Window.partitionBy("level", "mmwrweek_end")
    counts_by_age = (
        lab_tests.filter(
            all_not_null("level")
            & (col("number_tested") > 0)
            & (col("posted") >= col("mmwrweek_end"))
        )
        .withColumn(
            "age", floor(datediff("posted", "mmwrweek_end") / DAYS_PER_WEEK).cast("int")
        )
        .groupBy("level", "mmwrweek_end", "age")
        .agg(max_by("number_tested", "posted").alias("reported"))
        .withColumns(
            {
                "oldest": F.max(age).over(week_window),
                "final": F.max(when(age == final_age, col("reported"))).over(
                    week_window
                ),
            }
        )
        .filter(age < final_age)
    )
    age_window = Window.partitionBy("level", "age")
    factor = F.sum("final").over(age_window) / F.sum(
        when(all_not_null("final"), col("reported"))
    ).over(age_window)
    return (
        counts_by_age.withColumn("factor", factor)
        .filter(age == col("oldest"))
        .select("level", "mmwrweek_end", "age", "reported", "factor")
        .withColumn("estimate", col("reported") * col("factor"))
    )
