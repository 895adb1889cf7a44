"""Test that landed CSV files parse the same regardless of input splits. All files, valid or malformed, are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random
from pathlib import Path

import pytest

from epiweave import cli
from epiweave.ingest import jobs
from epiweave.quality.parsing import find_landed_parse_errors
from epiweave.sinks.table import StoredTable
from epiweave.sources.feeds import (
    CASES_COUNTY_WIDE,
    CASES_STATE,
    SITE_CROSSWALK,
    WASTEWATER,
)
from epiweave.sources.landing import (
    load_csv_feed,
    parse_csv_feed,
    read_csv_feed,
    write_csv,
)
from epiweave.sources.lines import read_multiline_records
from epiweave.sources.tables import read_table
from epiweave.workspace import materialize
from tests.compare import assert_same_rows
from tests.support import day, get_physical_plan, collect_sorted_rows, write_feeds

SINGLE_LINE_FIELDS = [
    "a",
    "two words",
    " padded ",
    "é\U0001f600",
    'say "hi", twice',
    '"',
    ",",
    '",',
]
MULTILINE_FIELDS = [
    "two\nlines",
    "\n",
    "blank\n\nline\n",
    '"\n"',
    ',"\n",',
    "a long one\n" * 300,
]


def serialize_csv(records: list[list[str]], line_end: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(records)
    return buffer.getvalue()


def set_split_size(settings, split_bytes: int) -> None:
    settings(
        {
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
            "spark.sql.files.openCostInBytes": "1",
        }
    )


@pytest.mark.parametrize(
    ("texts", "line_end"),
    [
        (SINGLE_LINE_FIELDS, "\r\n"),
        (SINGLE_LINE_FIELDS * 3 + MULTILINE_FIELDS, "\n"),
        (MULTILINE_FIELDS[:-1], "\r\n"),
    ],
)
def test_large_file_is_read_in_multiple_partitions(
    spark, tmp_path, settings, texts, line_end
):
    rng = random.Random(len(texts))
    records = [
        [f"{index}", rng.choice(texts), rng.choice(texts[:5])] for index in range(600)
    ]
    records[77].pop()
    records[555].append("extra")
    lines = [
        serialize_csv([record], line_end) + rng.choice(["", "", "", line_end])
        for record in records
    ]
    content = "".join(
        [f"\N{BYTE ORDER MARK}{line_end}sup_fips,key_plot_id,note{line_end}", *lines]
    ).encode()
    (tmp_path / "all.csv").write_bytes(content)
    set_split_size(settings, len(content) // 20)

    assert (
        parse_csv_feed(spark, str(tmp_path), SITE_CROSSWALK)
        .rows()
        .rdd.getNumPartitions()
        >= 8
    )
    loaded_feed = load_csv_feed(spark, str(tmp_path), SITE_CROSSWALK)
    assert collect_sorted_rows(loaded_feed.rows(), "sup_fips", "key_plot_id") == sorted(
        (r[0], r[1]) for r in records if len(r) < 4
    )
    parse_errors = collect_sorted_rows(
        find_landed_parse_errors([loaded_feed]), "record_number", "problem"
    )
    assert parse_errors == [(78, "too_few_fields"), (556, "too_many_fields")]


@pytest.mark.parametrize("split_bytes", [23, 10_000])
def test_record_boundaries_are_detected_despite_unescaped_quotes(
    spark, tmp_path, settings, split_bytes
):
    rng = random.Random(split_bytes)
    fields = ['5" pipe', '6"', "plain", "", '"a\nb"', '"\n\n,""\n"', '""', '"c,\r\nd"']
    records_by_file = {
        name: [",".join(rng.choices(fields, k=3)) for _ in range(30)]
        for name in ("a.csv", "b.csv")
    }
    for name, records in records_by_file.items():
        (tmp_path / name).write_bytes("\n".join(records).encode())
    set_split_size(settings, split_bytes)
    records_df = read_multiline_records(spark, [str(tmp_path)])
    set_split_size(settings, 1 << 20)
    expected = [
        (name, *indexed_record)
        for name, records in records_by_file.items()
        for indexed_record in enumerate(records)
    ]
    assert [
        (Path(file).name, *rest) for file, *rest in collect_sorted_rows(records_df)
    ] == expected


def test_multiline_parsing_is_independent_of_split_size(
    spark, odd_dir, tmp_path, settings
):
    landing_dir = write_csv(
        read_table(spark, odd_dir, WASTEWATER).coalesce(1), f"{tmp_path}/landed"
    )
    unsplit_df = read_csv_feed(spark, landing_dir, WASTEWATER)
    set_split_size(settings, 20_000)
    assert_same_rows(read_csv_feed(spark, landing_dir, WASTEWATER), unsplit_df)


def test_reads_directory_with_mixed_headers_compression_and_line_endings(
    spark, tmp_path
):
    (tmp_path / "long.csv").write_text("key_plot_id,sup_fips\n" + "a,1\n" * 200_000)
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(f'\n"{"x" * 9000}\n",sup_fips,key_plot_id,,\n0,2,b,,'.encode())
    )
    (tmp_path / "50% [old].csv").write_bytes(
        b'_file,key_plot_id,sup_fips\r,"c\rd",3\r  \r'
    )
    df = read_csv_feed(spark, str(tmp_path), SITE_CROSSWALK)
    counts = [
        (site[0], *rest)
        for site, *rest in collect_sorted_rows(df.groupBy(*df.columns).count())
    ]
    assert counts == [("a", "1", 200_000), ("b", "2", 1), ("c", "3", 1)]


def test_short_records_are_recovered_and_all_parse_errors_are_reported(
    spark, tmp_path, caplog
):
    records = [
        "2023-01-04,NY,7.0",
        "2023-01-04,OH,1,200",
        '2023-01-04,"T,X"',
        "2023-02-30,UT,few",
        "NA,VT,",
    ]
    (tmp_path / "a.csv").write_text("\n".join(["end_date,state,new_cases", *records]))
    (tmp_path / "b.csv").write_text("new_cases,end_date,state\n1.5,2023-01-04,WA\n")
    loaded_feed = load_csv_feed(spark, str(tmp_path), CASES_STATE)
    assert (
        "cases_state: 1 short records recovered, 1 overlong records left out"
        in caplog.text
    )
    assert collect_sorted_rows(loaded_feed.rows(), "state") == [
        ("NY",),
        ("T,X",),
        ("UT",),
        ("VT",),
        ("WA",),
    ]
    assert collect_sorted_rows(loaded_feed.recovered().drop("file")) == [
        (day("01-04"), "T,X", None)
    ]
    assert [
        (Path(file).name, *rest)
        for _, file, *rest in collect_sorted_rows(
            find_landed_parse_errors([loaded_feed])
        )
    ] == [
        ("a.csv", 2, 0, None, "too_many_fields", "4"),
        ("a.csv", 3, 0, None, "too_few_fields", "2"),
        ("a.csv", 4, 1, "end_date", "bad_date", "2023-02-30"),
        ("a.csv", 4, 3, "new_cases", "bad_count", "few"),
        ("b.csv", 1, 1, "new_cases", "bad_count", "1.5"),
    ]


def test_cli_recovers_short_records_from_wide_feed(spark, tmp_path, caplog):
    (tmp_path / "page.csv").write_text(
        "UID,FIPS,1/9/23,1/10/23\n1,1001,5,6\n2,1003,7\n3,1005,few\n4,1007,1,2,3\n"
    )
    cli.main(
        ["recover", CASES_COUNTY_WIDE.name, f"{tmp_path}/page.csv", f"{tmp_path}/out"]
    )
    recovered_df = (
        StoredTable(spark, f"{tmp_path}/out/cases_county_wide").read().drop("file")
    )
    assert collect_sorted_rows(recovered_df) == [
        (2, "1003", 7, None),
        (3, "1005", None, None),
    ]
    assert "2 short records recovered, 1 overlong" in caplog.text


def test_short_records_from_downloaded_pages_are_stored_as_typed_rows(
    spark, tmp_path, caplog
):
    pages = [
        (
            1,
            "wastewater",
            None,
            'county_fips,percentile,date_end\n1,2,2023-07-01\n\n" 7001.0 ",high\n1,2,3,4\n',
        ),
        (2, "cases_county_wide", None, "FIPS,1/9/23,1/10/23\n1003,7\n"),
        (3, "respiratory", None, "<html>Busy, try\nagain</html>"),
    ]
    fields_df = jobs.recover_short_records(
        spark, write_feeds(tmp_path, feed_files=pages), f"{tmp_path}/out"
    )
    assert collect_sorted_rows(
        fields_df.filter("file_id = 1").drop("file_id", "feed")
    ) == [
        (2, 1, "county_fips", "7001.0", False),
        (2, 2, "percentile", "high", False),
        (2, 3, "date_end", None, True),
    ]
    assert {
        feed: collect_sorted_rows(StoredTable(spark, f"{tmp_path}/out/{feed}").read())
        for _, feed, *_ in pages
    } == {
        "wastewater": [(1, 2, None, None, None, "07001", None, None)],
        "cases_county_wide": [
            (2, 1, "01003", day("01-09"), 7),
            (2, 1, "01003", day("01-10"), None),
        ],
        "respiratory": [],
    }
    assert "wastewater: 1 short records recovered, 1 overlong" in caplog.text


@pytest.mark.parametrize("split_bytes", [300, 100_000])
def test_lines_are_scanned_in_arrow_batches_without_shuffle_or_sort(
    spark, tmp_path, settings, monkeypatch, split_bytes
):
    rng, plans = random.Random(split_bytes), {}

    def capture_plan_and_materialize(df, purpose):
        plans[purpose] = get_physical_plan(df)
        return materialize(df, purpose)

    monkeypatch.setattr(
        "epiweave.sources.lines.materialize", capture_plan_and_materialize
    )
    records = [
        serialize_csv([rng.choices(SINGLE_LINE_FIELDS + MULTILINE_FIELDS[:-1], k=3)])[
            :-1
        ]
        for _ in range(40)
    ]
    file_names = [f"{index:02}.csv" for index in range(20)]
    for name in file_names:
        (tmp_path / name).write_bytes("\n".join(records).encode())
    set_split_size(settings, split_bytes)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    actual = [
        (Path(file).name, *rest)
        for file, *rest in collect_sorted_rows(
            read_multiline_records(spark, [str(tmp_path)])
        )
    ]
    assert actual == [
        (name, *indexed_record)
        for name in file_names
        for indexed_record in enumerate(records)
    ]
    assert not [
        operator
        for operator in ("Exchange", "Sort", "Window")
        if operator in plans["lines"]
    ]
