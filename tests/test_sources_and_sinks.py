"""Tests for applying feed schemas to sources and for sink recovery after failed writes."""

from __future__ import annotations

import csv
import datetime as dt
import itertools
import math
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, raise_error

from epiweave import workspace
from epiweave.filesystem import FileSystem
from epiweave.sinks.extract import Extract, ExtractLayout
from epiweave.sinks.table import MAX_FOLDERS, Batch, StoredTable
from epiweave.sinks.versions import Versions
from epiweave.sources.feeds import (
    CASES_COUNTY_WIDE,
    DEATHS,
    SITE_CROSSWALK,
    WASTEWATER,
    FeedError,
)
from epiweave.sources.landing import parse_csv_feed, read_csv_feed, write_csv
from epiweave.sources.replay import cut_into_batches
from epiweave.sources.states import us_state_names
from epiweave.sources.tables import apply_feed_schema, read_table
from tests.support import (
    day,
    create_feed_df,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)


def failing_column():
    return raise_error("stopped on purpose").cast("bigint")


def test_feed_schema_resolves_columns_by_name(spark):
    df = create_df(
        spark,
        "extra string, SUP_FIPS bigint, key_plot_id string",
        [("x", 1001, "site")],
    )
    assert collect_sorted_rows(apply_feed_schema(df, SITE_CROSSWALK)) == [
        ("site", "1001")
    ]
    with pytest.raises(FeedError, match="site_crosswalk lacks sup_fips"):
        apply_feed_schema(df.drop("SUP_FIPS"), SITE_CROSSWALK)


def test_wide_feed_requires_day_columns(spark):
    with pytest.raises(FeedError, match="day columns"):
        apply_feed_schema(
            create_df(spark, "uid bigint, fips string", [(1, "1")]), CASES_COUNTY_WIDE
        )


def test_csv_resolves_columns_by_source_header(spark, tmp_path):
    # Synthetic page whose last record has an unparseable date and number.
    (tmp_path / "page.csv").write_bytes(
        "\N{BYTE ORDER MARK}group,covid_deaths,extra,jurisdiction_residence,covid_pct_of_total,data_period_end\r\n"
        'weekly,12.0,x," a, ""b""\nc ",1.5,2023-05-06T00:00:00.000\r\n'
        "NA,,x, Ohio ,NaN,2023-05-06\r\n"
        '"",few,x,NA,,soon\r\n'.encode()
    )
    assert collect_sorted_rows(read_csv_feed(spark, str(tmp_path), DEATHS)) == [
        (day("05-06"), "weekly", ' a, "b"\nc ', 12, 1.5),
        (day("05-06"), None, " Ohio ", None, None),
        (None, None, None, None, None),
    ]


def test_wide_csv_detects_day_columns(spark, tmp_path):
    (tmp_path / "page.csv").write_text(
        "UID,FIPS,Population,1/10/21,1/9/21\n7,1001.0,5,8,NA\n"
    )
    df = read_csv_feed(spark, str(tmp_path), CASES_COUNTY_WIDE)
    assert [row.asDict() for row in df.collect()] == [
        {"uid": 7, "fips": "1001.0", "d_1_9_21": None, "d_1_10_21": 8}
    ]


def test_each_landed_file_is_parsed_with_its_own_header(spark, tmp_path):
    folder = tmp_path / "with space"
    folder.mkdir()
    pages = [
        "key_plot_id,sup_fips\na,1\n",
        "SUP_FIPS,extra,Key_Plot_Id\n2,x,b\n",
        "key_plot_id,sup_fips\nc,3\n",
        "",
    ]
    for index, page in enumerate(pages):
        (folder / f"{index}.csv").write_text(page)
    assert collect_sorted_rows(read_csv_feed(spark, str(folder), SITE_CROSSWALK)) == [
        ("a", "1"),
        ("b", "2"),
        ("c", "3"),
    ]

    # Simulate a download that returned an HTML error page instead of CSV.
    (folder / "9.csv").write_text("<html>Busy</html>")
    with pytest.raises(FeedError, match="lacks key_plot_id, sup_fips"):
        read_csv_feed(spark, str(folder), SITE_CROSSWALK)


def test_csv_feed_uses_one_scan_per_distinct_header(spark, tmp_path):
    for index in range(1000):
        page = (
            f"key_plot_id,sup_fips\ns,{index}\n"
            if index % 2
            else f"sup_fips,key_plot_id\n{index},s\n"
        )
        (tmp_path / f"page [{index}].csv").write_text(page)
    df = parse_csv_feed(spark, str(tmp_path), SITE_CROSSWALK).rows()
    assert get_physical_plan(df).count("FileScan") == 2
    assert collect_sorted_rows(df) == sorted(("s", str(index)) for index in range(1000))


def test_csv_round_trip_preserves_microseconds(spark, tmp_path):
    received_at = dt.datetime(2023, 5, 6, 2, 30, 5, 456789)
    folder = write_csv(
        create_feed_df(spark, WASTEWATER, [{"received_at": received_at}]),
        str(tmp_path / "landed"),
    )
    assert collect_sorted_rows(
        read_csv_feed(spark, folder, WASTEWATER), "received_at"
    ) == [(received_at,)]


def test_empty_landing_folder_raises_feed_error(spark, tmp_path):
    with pytest.raises(FeedError, match="has not landed"):
        read_csv_feed(spark, str(tmp_path), SITE_CROSSWALK)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FeedError, match="deaths cannot be read"):
        read_table(spark, str(tmp_path), DEATHS)


def test_built_in_state_lookup_has_expected_counts(spark):
    counts_df = (
        us_state_names(spark).groupBy("is_state").agg(count_distinct("state_name"))
    )
    assert collect_sorted_rows(counts_df) == [(False, 4), (True, 51)]


def test_batches_contain_every_row_once_and_in_order(spark):
    dates = [(day("01-01", n),) for n in range(9)] + [(None,)]
    batches = [
        collect_sorted_rows(batch)
        for batch in cut_into_batches(create_df(spark, "date date", dates), "date")
    ]
    assert batches == [dates[:3] + dates[9:], dates[3:6], dates[6:9]]


def test_extract_is_labelled_sorted_and_round_trips(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        ("00007", ' St. "A", B\n', 0.1 + 0.2),
        ("00008", "", -math.inf),
        ("00009", "NA", 1e21),
        (None,) * 3,
    ]
    extract = Extract(
        spark, str(tmp_path), ExtractLayout(["fips"], {"rate": "Rate per 100,000"})
    )
    extract.publish(
        create_df(
            spark, "fips string, name string, rate double", rows[::-1]
        ).repartition(3)
    )

    paths = sorted(Path(extract.folder()).glob("*.csv"))
    parsed_files = [
        list(csv.reader(path.read_text().splitlines(keepends=True))) for path in paths
    ]
    assert len(parsed_files) > 1
    assert all(
        header == ["fips", "name", "Rate per 100,000"] for header, *_ in parsed_files
    )
    assert [record for _, *records in parsed_files for record in records] == [
        ["00007", ' St. "A", B\n', "0.30000000000000004"],
        ["00008", "", "-Inf"],
        ["00009", "NA", "1.0E21"],
        ["", "", ""],
    ]
    assert collect_sorted_rows(extract.read()) == rows


def test_extract_is_replaced_atomically(spark, tmp_path):
    extract = Extract(spark, str(tmp_path), ExtractLayout(["id"]))
    with pytest.raises(FileNotFoundError):
        extract.read()
    extract.publish(spark.range(5)).publish(spark.range(2))
    with pytest.raises(Exception, match="stopped on purpose"):
        extract.publish(spark.range(9).withColumn("v", failing_column()))
    assert collect_sorted_rows(extract.read()) == [(0,), (1,)]


def read_ids(folder: Path) -> list[int]:
    """Read the IDs directly from a folder's CSV files, as an external consumer would."""
    files = sorted(folder.glob("*.csv"))
    return [
        int(record["id"])
        for file in files
        for record in csv.DictReader(file.read_text().splitlines())
    ]


def test_current_extract_is_complete_after_failure_at_any_file_operation(
    spark, tmp_path, monkeypatch
):
    extract = Extract(spark, str(tmp_path), ExtractLayout(["id"]))
    current_path = tmp_path / "current"
    operations = [
        (FileSystem, "create_atomically"),
        (FileSystem, "rename"),
        (Path, "symlink_to"),
        (Path, "replace"),
    ]

    def inject_failure(operation, step_counter, failure_step):
        def wrapper(*args, **kwargs):
            if next(step_counter) == failure_step:
                raise InterruptedError("stopped on purpose, before the operation")
            operation(*args, **kwargs)
            if next(step_counter) == failure_step:
                raise InterruptedError("stopped on purpose, after the operation")

        return wrapper

    for failure_step in range(2 * len(operations)):
        old_ids, new_ids, step_counter = (
            [*range(failure_step, 20)],
            [*range(50, 60)],
            itertools.count(),
        )
        extract.publish(spark.range(failure_step, 20))
        assert read_ids(current_path) == old_ids
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            for cls, method_name in operations:
                patch.setattr(
                    cls,
                    method_name,
                    inject_failure(
                        getattr(cls, method_name), step_counter, failure_step
                    ),
                )
            extract.publish(spark.range(50, 60))
        assert read_ids(current_path) == (
            new_ids if failure_step == 2 * len(operations) - 1 else old_ids
        )


def test_current_path_exists_throughout_publish_and_output_is_relocatable(
    spark, tmp_path
):
    extract = Extract(spark, f"{tmp_path}/here", ExtractLayout(["id"])).publish(
        spark.range(1)
    )
    with ThreadPoolExecutor(1) as pool:
        publish_future = pool.submit(
            lambda: [extract.publish(spark.range(size)) for size in range(2, 6)]
        )
        while not publish_future.done():
            assert (tmp_path / "here/current/_SUCCESS").exists()
    assert read_ids(
        shutil.copytree(tmp_path / "here", tmp_path / "there", symlinks=True)
        / "current"
    ) == [*range(5)]
    assert (tmp_path / "there/current").resolve().parent.name == "there"


@pytest.mark.parametrize(
    "occupy", [Path.touch, Path.mkdir, lambda path: path.symlink_to("elsewhere")]
)
def test_publish_does_not_overwrite_unmanaged_current_path(spark, tmp_path, occupy):
    occupy(tmp_path / "current")
    with pytest.raises(FileExistsError):
        Extract(spark, str(tmp_path), ExtractLayout(["id"])).publish(spark.range(1))


def test_extract_without_symlinks_keeps_path_and_recovers_interrupted_swap(
    spark, tmp_path, monkeypatch
):
    def fail_before_final_rename(filesystem, path, new_path):
        if new_path.endswith("/current"):
            raise InterruptedError("stopped on purpose")
        original_rename(filesystem, path, new_path)

    extract = Extract(spark, str(tmp_path), ExtractLayout(["id"]))
    original_rename = FileSystem.rename
    monkeypatch.setattr(FileSystem, "has_links", lambda _: False)
    for size in (3, 1):
        extract.publish(spark.range(size))
        assert read_ids(tmp_path / "current") == [*range(size)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "rename", fail_before_final_rename)
        extract.publish(spark.range(2))
    assert collect_sorted_rows(extract.read()) == [(0,), (1,)]
    assert read_ids(tmp_path / "current") == [0, 1]
    assert len(Versions(spark, str(tmp_path)).obsolete_folders()) == 2
    monkeypatch.undo()
    assert read_ids(Path(extract.publish(spark.range(4)).folder())) == [0, 1, 2, 3]


def test_append_is_idempotent_in_any_batch_order_and_compacts_partitions(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), by_month_of="date")
    for batch_id in (5, 2, 0, 2, 1, 0, 9, 3, 4, 5, 8, 7, 6, 9):
        table.append(
            create_df(spark, "date date, n bigint", [(day("01-05"), batch_id)]),
            Batch("test", batch_id),
        )
    assert collect_sorted_rows(table.read(), "n") == [
        (batch_id,) for batch_id in range(10)
    ]
    assert len(table.read().inputFiles()) <= MAX_FOLDERS


def test_latest_version_is_found_despite_unrelated_files_and_pruned_manifests(
    spark, tmp_path
):
    store = Versions(spark, str(tmp_path))
    for _ in range(4):
        store.commit(store.latest())
    for manifest_name in ("000001.json", "000002.json"):
        (tmp_path / "_versions" / manifest_name).unlink()
    (tmp_path / "_versions" / "notes.txt").write_text("stray")
    assert store.latest()["version"] == 4


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), by_month_of="date")

    def merge_batch(batch_id, *rows, total=F.sum("n")):
        batch_df = create_df(spark, "date date, n bigint", rows)
        table.merge(
            batch_df,
            lambda union_df: union_df.groupBy("date").agg(total.alias("n")),
            Batch("test", batch_id),
        )

    merge_batch(0, (day("01-05"), 1), (day("02-05"), 1), (None, 1))
    initial_files = set(table.read().inputFiles())
    with pytest.raises(Exception, match="stopped on purpose"):
        merge_batch(1, (day("02-05"), 10), total=F.sum("n") + failing_column())
    assert set(table.read().inputFiles()) == initial_files

    for _ in range(2):
        merge_batch(1, (day("02-05"), 10), (None, 10))
    assert collect_sorted_rows(table.read()) == [
        (day("01-05"), 1),
        (day("02-05"), 11),
        (None, 11),
    ]
    unchanged_files = initial_files & set(table.read().inputFiles())
    assert [Path(file).parent.name for file in unchanged_files] == [
        "stored_month=2023-01-01"
    ]

    for folder in Versions(spark, str(tmp_path)).obsolete_folders():
        shutil.rmtree(folder)
    assert len(list(tmp_path.rglob("*.parquet"))) == table.read().count() == 3


def test_conflicting_commit_fails_without_overwriting_first_commit(spark, tmp_path):
    store = Versions(spark, str(tmp_path))
    base_manifest = store.latest()
    store.commit(base_manifest, writer="first")
    with pytest.raises(FileExistsError):
        store.commit(base_manifest, writer="second")
    assert store.latest()["writer"] == "first"


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3), "test").inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_cluster_requires_shared_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(fake_spark)
