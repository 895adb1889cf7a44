"""General-purpose column expressions with explicit null handling."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, from_json, lit, when

ColumnOrName = Column | str

# Placeholder for missing values in feeds and labels.
MISSING_TEXT = "NA"


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Quote and escape a column name for safe use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(name: str, columns: Iterable[str]) -> str:
    """Prefix ``name`` with underscores until it does not collide with ``columns`` (case-insensitive)."""
    existing_names = {column.lower() for column in columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def string_array(values: Sequence[str | None]) -> Column:
    """Build a constant string array as a single expression, regardless of its length."""
    return from_json(lit(json.dumps(values)), "array<string>")


def all_not_null(*cols: ColumnOrName) -> Column:
    """Return true where all columns are non-null."""
    return all_of(as_column(col).isNotNull() for col in cols)


def is_not_true(condition: Column) -> Column:
    """Return true where ``condition`` is false or null, like SQL ``IS NOT TRUE``."""
    return ~condition.eqNullSafe(True)


def recode(col: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``replacements``, leaving the rest unchanged."""
    original = result = as_column(col)
    for old, new in replacements.items():
        result = when(original == old, new).otherwise(result)
    return result


def concat_label(separator: str, *parts: ColumnOrName) -> Column:
    """Concatenate values into a non-null label, substituting ``NA`` for null parts."""
    return concat_ws(
        separator,
        *(coalesce(as_column(p).cast("string"), lit(MISSING_TEXT)) for p in parts),
    )
