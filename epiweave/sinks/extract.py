"""Sorted, labelled CSV extracts for dashboards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, replace
from pyspark.sql.types import StructField, StructType

from epiweave.concurrency import coalesce_partitions
from epiweave.functions.columns import quoted
from epiweave.operators.copies import COPIES, PIECE, expand_pieces, split_into_pieces
from epiweave.operators.ordering import sort_evenly
from epiweave.sinks.versions import FixedPathOutput
from epiweave.sources.landing import CSV_DIALECT
from epiweave.workspace import cached

# With its default null marker, Spark would also read a quoted empty string back as null.
_UNUSED_NULL_MARKER = "\u0001null\u0001"


@dataclass(frozen=True)
class ExtractLayout:
    """An extract's sort order (nulls last) and the header labels that differ from its column names."""

    order_by: Sequence[str]
    labels: Mapping[str, str] = field(default_factory=dict)

    def label(self, rows: DataFrame) -> DataFrame:
        return rows.withColumnsRenamed(dict(self.labels))


def _format_csv_field(name: str, kind: str) -> Column:
    column = col(quoted(name))
    return (
        replace(column.cast("string"), lit("Infinity"), lit("Inf")).alias(name)
        if kind == "double"
        else column
    )


class Extract:
    """A CSV extract published in ``path``/current. Rows are globally sorted when the files are read in name order."""

    def __init__(self, spark: SparkSession, path: str, layout: ExtractLayout):
        self._spark = spark
        self._layout = layout
        self._published = FixedPathOutput(spark, path)

    def publish(self, rows: DataFrame, fingerprint: str | None = None) -> Extract:
        """Overwrite the extract. Nulls are written as empty fields and infinity as ``Inf``.

        Args:
            rows: The rows to write. Rows with a ``COPIES`` count are expanded only after the sort.
            fingerprint: Identifies the inputs, so that a restarted job can tell they are already published.
        """
        sort_order = [asc_nulls_last(name) for name in self._layout.order_by]
        data_df = rows.drop(COPIES)
        # Cache the input because the sort reads it twice: to choose range boundaries, then to shuffle the rows.
        with cached(rows), self._published.next_folder(
            schema=data_df.schema.jsonValue(), fingerprint=fingerprint
        ) as output_path:
            if COPIES in rows.columns:
                sorted_df = expand_pieces(
                    sort_evenly(
                        split_into_pieces(coalesce_partitions(rows)),
                        [*sort_order, col(PIECE)],
                    )
                )
            else:
                sorted_df = sort_evenly(coalesce_partitions(rows), sort_order)
            output_df = self._layout.label(
                sorted_df.select(
                    *(_format_csv_field(*column) for column in data_df.dtypes)
                )
            )
            output_df.write.options(**CSV_DIALECT).csv(output_path)
        return self

    def fingerprint(self) -> str | None:
        """Return the input fingerprint of the published extract, if any."""
        return self._published.latest().get("fingerprint")

    def folder(self) -> str:
        """Return the folder of the current CSV files. The path is the same before, during and after every refresh."""
        return self._published.location

    def read(self) -> DataFrame:
        """Read the published extract, restoring its original column names and types."""
        manifest = self._published.latest()
        if not manifest:
            raise FileNotFoundError(f"Nothing has been published at {self.folder()}")
        schema = StructType.fromJson(manifest["schema"])
        csv_schema = StructType(
            [
                StructField(self._layout.labels.get(f.name, f.name), f.dataType)
                for f in schema
            ]
        )
        reader = self._spark.read.schema(csv_schema).options(
            **CSV_DIALECT, nullValue=_UNUSED_NULL_MARKER
        )
        return reader.csv(self.folder()).toDF(*schema.names)
