"""Registry of the jobs that run on a directory of Parquet feeds, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from epiweave.analytics import jobs as analytics
from epiweave.ingest import jobs as ingest
from epiweave.models import jobs as models
from epiweave.plans import jobs as extracts
from epiweave.plans import steps
from epiweave.quality import jobs as quality
from epiweave.streaming import jobs as streaming

# Every public function defined in these modules is a job that takes a SparkSession and the feed directory.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (extracts, ingest, quality, analytics, models, streaming, steps)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
