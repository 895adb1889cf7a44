"""Test the refresh pipeline, from landed CSV feeds to published extracts, and the CLI."""

from __future__ import annotations

import csv
import shutil
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from epiweave import cli
from epiweave.plans import jobs, refresh
from epiweave.sinks.extract import Extract
from epiweave.sinks.table import StoredTable
from epiweave.sources import landing as landing_files
from epiweave.sources.feeds import (
    CASES_COUNTY_WIDE,
    PUBLISHED_FEEDS,
    RESPIRATORY,
    WASTEWATER,
    FeedError,
)
from tests.compare import assert_same_rows
from tests.support import day, create_feed_table, collect_sorted_rows


@pytest.fixture
def landing(odd_dir, tmp_path) -> Path:
    for feed in PUBLISHED_FEEDS:
        feed_dir = tmp_path / "landing" / feed.name
        feed_dir.mkdir(parents=True)
        pyarrow.csv.write_csv(
            pq.read_table(f"{odd_dir}/{feed.name}.parquet"), feed_dir / "page.csv"
        )
    return tmp_path / "landing"


def test_publishes_nothing_when_feeds_or_columns_are_missing(spark, landing, tmp_path):
    shutil.rmtree(landing / "deaths")
    (landing / "site_crosswalk" / "page.csv").write_text("key_plot_id\nsite\n")
    with pytest.raises(
        FeedError, match="deaths has not landed.*site_crosswalk lacks sup_fips"
    ):
        refresh.refresh_extracts(spark, str(landing), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_restart_publishes_only_missing_or_stale_extracts(
    spark, landing, tmp_path, monkeypatch, caplog
):
    output_dir = str(tmp_path / "out")
    original_publish = Extract.publish
    attempted_extracts = set()

    def run_refresh(fail_on: set[str]) -> dict[str, int]:
        def publish_or_fail(extract, df, fingerprint):
            name = next(
                product.name
                for product in refresh.PRODUCTS
                if product.geography in df.columns
            )
            attempted_extracts.add(name)
            if name in fail_on:
                raise InterruptedError
            return original_publish(extract, df, fingerprint)

        attempted_extracts.clear()
        monkeypatch.setattr(Extract, "publish", publish_or_fail)
        report_df = refresh.refresh_extracts(spark, str(landing), output_dir)
        return {
            row.extract_name: row.column_count
            for row in report_df.collect()
            if row.row_count
        }

    with pytest.raises(InterruptedError):
        run_refresh(fail_on={"county"})
    assert run_refresh(fail_on=set()) == {"state": 19, "county": 9, "respiratory": 9}
    assert attempted_extracts == {"county"}

    (landing / "site_crosswalk" / "more.csv").write_text(
        "key_plot_id,sup_fips\nsite,01001\ncut off\n"
    )
    with pytest.raises(InterruptedError):
        run_refresh(fail_on={"state", "county", "respiratory"})
    assert attempted_extracts == {"county"}
    assert "Feed site_crosswalk has 1 malformed records" in caplog.text

    published_file = min(
        Path(refresh.COUNTY.at(spark, output_dir).folder()).glob("*.csv")
    )
    assert next(csv.reader(published_file.read_text().splitlines())) == [
        "date",
        "fips_code",
        "County",
        "New Weekly COVID-19 Hospital Admissions",
        "New Weekly COVID-19 Hospital Admissions per 100,000",
        "Weekly Change in COVID-19 Hospital Admissions",
        "Wastewater 15-day Percent Change",
        "Wastewater Percentile of Maximum",
        "Weekly New Cases",
    ]


def test_refresh_of_stored_feeds_reprocesses_only_changed_feeds(
    spark, odd_dir, tmp_path
):
    data_dir = shutil.copytree(odd_dir, tmp_path / "tables")
    output_dir = tmp_path / "out"

    def run_refresh() -> tuple[dict, set[Path]]:
        report_df = jobs.refresh_all_extracts(spark, str(data_dir), str(output_dir))
        return dict(collect_sorted_rows(report_df, "extract_name", "row_count")), {
            *output_dir.glob("*/*/*.csv")
        }

    first_run = run_refresh()
    assert run_refresh() == first_run
    pq.write_table(
        create_feed_table(RESPIRATORY, [(day("05-06"),)]),
        data_dir / "respiratory.parquet",
    )
    row_counts, files = run_refresh()
    assert row_counts == first_run[0] | {"respiratory": 1}
    assert {
        str(file.parent.relative_to(output_dir)) for file in first_run[1] - files
    } == {"landing/respiratory", "respiratory/current"}


def test_rereads_only_changed_feed_and_retains_problems_of_other_feeds(
    spark, landing, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    original_describe = landing_files.describe_files
    scanned_feeds = []
    monkeypatch.setattr(
        landing_files,
        "describe_files",
        lambda *args: scanned_feeds.append(Path(args[1]).name)
        or original_describe(*args),
    )
    problems_table = StoredTable(spark, f"{output_dir}/problems")
    # Simulate two bad downloads: first an unparseable count, then a truncated file.
    (landing / "cases_state" / "more.csv").write_text(
        "end_date,state,new_cases\n2023-01-04,NY,few\n"
    )
    refresh.refresh_extracts(spark, str(landing), str(output_dir))
    initial_problems = collect_sorted_rows(problems_table.read(), "feed", "problem")
    assert len(scanned_feeds) == len(PUBLISHED_FEEDS)
    assert ("cases_state", "bad_count") in initial_problems
    (landing / "respiratory" / "more.csv").write_text(
        ",".join(RESPIRATORY.needed) + "\n2020-01-04,Overall"
    )
    refresh.refresh_extracts(spark, str(landing), str(output_dir))
    assert scanned_feeds[len(PUBLISHED_FEEDS) :] == ["respiratory"]
    assert collect_sorted_rows(problems_table.read(), "feed", "problem") == sorted(
        [*initial_problems, ("respiratory", "too_few_fields")]
    )
    assert collect_sorted_rows(refresh.RESPIRATORY.at(spark, str(output_dir)).read())[
        0
    ][:3] == (day("2020-01-04"), "Overall", None)


def test_cli_lists_jobs(capsys):
    cli.main(["list"])
    assert "state_extract" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_cli_runs_job_with_custom_posting_date(odd_dir, tmp_path):
    cli.main(
        [
            "run",
            "filter_vintage",
            odd_dir,
            "--posting-date",
            "2023-08-02",
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert {
        str(date) for date in pq.read_table(tmp_path / "out")["posted"].to_pylist()
    } == {"2023-08-02"}


def test_cli_rejects_unsupported_job_option(odd_dir):
    with pytest.raises(SystemExit, match="takes no output"):
        cli.main(["run", "weekly_deaths", odd_dir, "--output", "unused"])


@pytest.mark.usefixtures("spark")
def test_cli_exits_with_message_on_missing_feed(tmp_path):
    with pytest.raises(SystemExit, match="has not landed"):
        cli.main(["refresh", str(tmp_path), str(tmp_path / "out")])


def test_large_tables_land_compressed_with_the_same_rows(
    spark, odd_dir, tmp_path, monkeypatch
):
    uncompressed_dir = tmp_path / "plain"
    compressed_dir = tmp_path / "compressed"
    refresh.land_tables(spark, odd_dir, str(uncompressed_dir))
    monkeypatch.setattr(refresh, "PLAIN_LANDING_BYTES", 0, raising=False)
    refresh.land_tables(spark, odd_dir, str(compressed_dir))
    sizes = [
        sum(file.stat().st_size for file in root.glob("history/*/*/part-*"))
        for root in (uncompressed_dir, compressed_dir)
    ]
    assert 0 < sizes[1] < sizes[0] / 2
    for feed in (WASTEWATER, CASES_COUNTY_WIDE):
        assert_same_rows(
            *(
                landing_files.read_csv_feed(spark, f"{root}/{feed.name}", feed)
                for root in (compressed_dir, uncompressed_dir)
            )
        )
