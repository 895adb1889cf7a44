"""Cross-tabs with one column per category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    when,
)

from epiweave.functions.columns import quoted


def discover_categories(df: DataFrame, category: str) -> list[str]:
    """Return the distinct non-null values of a column, in code point order.

    Raises:
        ValueError: If there are more than ``spark.sql.pivotMaxValues``, too many to pivot into columns.
    """
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    distinct_rows = df.select(category).dropna().distinct().take(max_values + 1)
    if len(distinct_rows) > max_values:
        raise ValueError(
            f"{category} has more than {max_values} values; see spark.sql.pivotMaxValues"
        )
    return sorted(row[0] for row in distinct_rows)


def pivot_max(
    df: DataFrame,
    value_col: str,
    *,
    by: Sequence[str],
    category: str,
    categories: Sequence[str],
) -> DataFrame:
    """Pivot to one row per ``by`` key, with a column for each category's maximum value (null if it has none).

    Conditional aggregates need one shuffle where ``pivot`` needs two. Spark column names are
    case-insensitive, so colliding names get trailing underscores; the column's metadata always holds
    its exact category.
    """
    used_names = {"", *(name.lower() for name in by)}
    agg_exprs = []
    for category_value in categories:
        name = category_value
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        max_expr = F.max(when(col(category) == category_value, col(value_col)))
        agg_exprs.append(max_expr.alias(name, metadata={"category": category_value}))
    return df.groupBy(*by).agg(*agg_exprs) if agg_exprs else df.select(*by).distinct()


def describe_categories(crosstab: DataFrame) -> DataFrame:
    """Return one row per category column of a cross-tab, with its position, non-null and null counts, and sum."""
    category_fields = [
        field for field in crosstab.schema if "category" in field.metadata
    ]
    categories = lit([field.metadata["category"] for field in category_fields]).cast(
        "array<string>"
    )
    values = array(*(quoted(field.name) for field in category_fields)).cast(
        "array<double>"
    )
    return (
        crosstab.select(posexplode(values).alias("index", "cell"))
        .groupBy(
            get(categories, col("index")).alias("category"),
            (col("index") + 1).alias("position"),
        )
        .agg(
            count("cell").alias("filled_cells"),
            count_if(col("cell").isNull()).alias("empty_cells"),
            F.sum("cell").alias("cell_sum"),
        )
    )
