"""Dashboard headline metrics: the latest value of each measure per geography, with a prior value for comparison."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, inline, lit, struct, when

from epiweave.functions.columns import all_not_null
from epiweave.functions.dates import DAYS_PER_WEEK
from epiweave.functions.measures import is_finite
from epiweave.operators.copies import measure_columns
from epiweave.sinks.extract import ExtractLayout

LAYOUT = ExtractLayout(order_by=("extract_name", "geography", "measure"))


def latest_values(extract: DataFrame, geography: str, as_of: dt.date) -> DataFrame:
    """Return the latest and previous finite values per ``geography`` and measure, up to ``as_of``.

    The previous value is the most recent one at least a week before the latest. Dates are resolved
    independently for each measure, and ties on date are broken by the greatest value. Reuses the
    extract's partitioning by geography.
    """
    measures = measure_columns(extract)
    filtered_df = extract.filter(all_not_null(geography) & (col("date") <= as_of))
    entries = array(
        *(
            struct(lit(m).alias("measure"), col(m).cast("double").alias("value"))
            for m in measures
        )
    )
    long_df = filtered_df.select(
        col(geography).alias("geography"), "date", inline(entries)
    ).filter(is_finite("value"))
    is_earlier = (
        datediff(F.max("date").over(Window.partitionBy("geography", "measure")), "date")
        >= DAYS_PER_WEEK
    )

    def get_latest_where(condition: Column) -> Column:
        return F.max(when(condition, struct("date", "value")))

    return (
        long_df.withColumn("is_earlier", is_earlier)
        .groupBy("geography", "measure")
        .agg(
            get_latest_where(lit(True)).alias("latest"),
            get_latest_where(col("is_earlier")).alias("previous"),
        )
        .select(
            "geography",
            "measure",
            col("latest.date").alias("latest_date"),
            col("latest.value").alias("latest_value"),
            datediff(lit(as_of), "latest.date").alias("age_days"),
            col("previous.date").alias("previous_date"),
            col("previous.value").alias("previous_value"),
        )
    )
