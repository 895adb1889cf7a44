"""Pre-release checks for extract values that would be misleading on a dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, isnan, lit, posexplode

from epiweave.functions.columns import string_array
from epiweave.functions.measures import is_finite
from epiweave.operators.copies import COPIES, measure_columns

SIGNED_MEASURES = ("ww_pct_change", "admissions_pct_change")
PERCENTAGE_MEASURES = ("deaths_pct", "test_positivity")


def _rules(counted: DataFrame, geography: str) -> dict[tuple[str, str], Column]:
    """Return the row-level violation conditions, keyed by (rule, measure)."""
    rules = {("no_geography", "row"): col(geography).isNull()}
    for measure in measure_columns(counted):
        value = col(measure).cast("double")
        rules["infinite", measure] = ~is_finite(value) & ~isnan(value)
        if measure not in SIGNED_MEASURES:
            rules["negative", measure] = is_finite(value) & (value < 0)
        if measure in PERCENTAGE_MEASURES:
            rules["over_100", measure] = is_finite(value) & (value > 100)
    return rules


def release_findings(counted: DataFrame, geography: str) -> DataFrame:
    """Count violations per date and ``geography``: duplicate key, null geography, infinite, negative or over 100."""
    # The duplicate key rule counts every row of a key. The other rules count only the rows that violate them.
    rules = {("repeated_key", "row"): lit(True), **_rules(counted, geography)}
    rule_results = posexplode(array(*rules.values())).alias("number", "is_broken")
    rule, measure = (get(string_array(names), col("number")) for names in zip(*rules))
    return (
        counted.select("date", col(geography).alias("geography"), COPIES, rule_results)
        .filter("is_broken")
        .groupBy("date", "geography", "number")
        .agg(F.sum(COPIES).alias("row_count"))
        .filter((col("number") > 0) | (col("row_count") > 1))
        .select(
            "date",
            "geography",
            rule.alias("rule"),
            measure.alias("measure"),
            "row_count",
        )
    )
