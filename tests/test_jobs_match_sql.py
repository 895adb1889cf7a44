"""Test that every job with a reference SQL query returns exactly the same rows as that query."""

from __future__ import annotations

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from epiweave.catalog import JOBS
from epiweave.plans import jobs as extract_jobs
from tests.compare import assert_matches_sql
from tests.support import get_physical_plan

SQL = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}

# These are checked against brute-force results or held-out data in test_analytics and test_models.
APPROXIMATE_JOBS = {
    "approx_active_sites",
    "approx_wastewater_quantiles",
    "cluster_county_curves",
    "detect_trend_changes",
    "estimate_reproduction_number",
    "forecast_county_admissions",
    "impute_site_readings",
    "monotone_case_repair",
    "predict_admission_surge",
    "site_adjusted_trend",
}


def test_only_approximate_jobs_lack_reference_sql():
    assert JOBS.keys() - SQL.keys() == APPROXIMATE_JOBS


# Jobs run on the edge-case feeds and on empty feeds; the extracts and their stages also run on the sample tables.
CASES = [("odd", name) for name in SQL] + [
    ("sample", name) for name in SQL if name in vars(extract_jobs)
]
CASES += [("empty", name) for name in JOBS]


def check(spark, tables: str, data_dir: str, name: str) -> None:
    result_df = JOBS[name](spark, data_dir)
    if name in APPROXIMATE_JOBS:
        assert result_df.collect() == []
        return
    row_count = assert_matches_sql(result_df, SQL[name], data_dir)
    assert (
        row_count > 0 or tables == "empty"
    ), "The feeds should give every job something to do"
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in get_physical_plan(result_df)


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_dir, empty_dir, data_root):
    """Run the selected cases concurrently and yield their futures, as a single case is too small to use all cores."""
    data_dirs = {
        "odd": odd_dir,
        "empty": empty_dir,
        "sample": str(data_root / "sf0.001"),
    }
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (tables, name): pool.submit(check, spark, tables, data_dirs[tables], name)
        for tables, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_reference_sql(outcomes, case):
    outcomes[case].result()
