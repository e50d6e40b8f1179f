"""Faulty and changing snapshot files: junk numbers, absent names and columns, late and repeated loads."""

import gzip
import os

import pytest

from lodgeflow import schemas as S
from lodgeflow.operators import cleaning
from lodgeflow.plans import jobs
from lodgeflow.sources.csv_files import judged_csv_files, scan_csv_snapshot
from tests.fixtures import D1, snapshot_rows
from tests.helpers import scale_dir


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("row", [
    ("1", "a", "abc", "ALPHA", "Tent", "2", "4.5"),             # junk host in a room type that is dropped
    ("xx", "a", "10", "ALPHA", "Private room", "0", "4.5"),      # junk id in a row with zero nights
])
def test_junk_numbers_fail_even_in_dropped_rows(spark, row, ansi):
    raw = snapshot_rows(spark, ((D1, [row]),))
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        for clean in (cleaning.clean_listings, cleaning.impute_mean_rating):
            with pytest.raises(Exception, match="not a number"):
                clean(raw).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


HEADER = ["id", "host_id", "neighbourhood_cleansed", "room_type", "minimum_nights", "review_scores_rating"]


def _csv(folder, name, header, *rows):
    os.makedirs(folder, exist_ok=True)
    with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8", newline="") as file:
        file.write("\n".join(",".join(r) for r in [header, *rows]) + "\n")


def test_csv_files_bind_by_name_when_columns_change(spark, scratch_dir):
    root = os.path.join(scratch_dir, "with blank + plus")
    _csv(root, "a.csv.gz", HEADER, ["1", "10", "ALPHA", "Private room", "2", "4.5"], ["2", "10", "BETA", "Tent", "1", ""])
    _csv(root, "b.csv.gz", ["extra", *reversed(HEADER)], ["new", "5", "3", "Private room", "ALPHA", "11", "3"])
    rows = {(r.source_file, r.source_line): (r.id, r.host_id, r.minimum_nights) for r in scan_csv_snapshot(spark, root).collect()}
    assert rows == {("a.csv.gz", 1): ("1", "10", "2"), ("a.csv.gz", 2): ("2", "10", "1"), ("b.csv.gz", 1): ("3", "11", "3")}


def test_csv_file_without_a_loaded_column_fails(spark, scratch_dir):
    _csv(scratch_dir, "a.csv.gz", HEADER[:-1], ["1", "10", "ALPHA", "Private room", "2"])
    with pytest.raises(Exception, match="lacks required columns.*review_scores_rating"):
        scan_csv_snapshot(spark, scratch_dir).collect()


def test_scan_runs_one_job_and_fails_on_damage(spark, scratch_dir):
    for i in range(40):
        _csv(f"{scratch_dir}/ok/{i}", "a.csv.gz", HEADER, [str(i), "10", "ALPHA", "Private room", "2", "4.5"])
    spark.sparkContext.setJobGroup("scan-forty-files", "")
    try:
        assert len(scan_csv_snapshot(spark, f"{scratch_dir}/ok").collect()) == 40
    finally:
        spark.sparkContext.setJobGroup("", "")
    # One more job lists the folders, however many files they hold.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("scan-forty-files")) <= 2
    _csv(f"{scratch_dir}/bad", "a.csv.gz", HEADER, ["1", "10", "ALPHA", "Private room", "2", "4.5"], ["1", "10", "ALPHA"])
    with pytest.raises(Exception, match="Expected 6 columns, got 3"):
        scan_csv_snapshot(spark, f"{scratch_dir}/bad").collect()


def test_damaged_files_are_set_aside(spark, scratch_dir):
    row = ["1", "10", '"A ""big"", old', 'ALPHA"', "Private room", "2", "4.5"]
    _csv(f"{scratch_dir}/in", "whole.csv.gz", HEADER, row, row)
    _csv(f"{scratch_dir}/in", "header.csv.gz", HEADER)
    _csv(f"{scratch_dir}/in", "wide.csv.gz", HEADER, row, [*row, "more"])
    _csv(f"{scratch_dir}/in", "cut.csv.gz", HEADER, *[[str(i), *row[1:]] for i in range(5000)])
    _csv(f"{scratch_dir}/in", "barely.csv.gz", HEADER, row)
    for name, keep in (("cut", 0.5), ("barely", 0.9)):
        with open(f"{scratch_dir}/in/{name}.csv.gz", "rb+") as file:
            file.truncate(int(os.path.getsize(file.name) * keep))
    with open(f"{scratch_dir}/in/page.csv.gz", "wb") as file:
        file.write(b"Service unavailable")
    files, rows = judged_csv_files(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    assert {r.source_file.split(".")[0]: (r.status, r.records) for r in files.collect()} == {
        "whole": ("whole", 2), "header": ("whole", 0), "wide": ("wrong_fields", None), "cut": ("cut_off", None),
        "barely": ("cut_off", None), "page": ("not_gzip", None)}
    assert [(r.source_file, r.source_line, r.neighbourhood_cleansed) for r in rows.orderBy("source_line").collect()] == [
        ("whole.csv.gz", n, 'A "big", old,ALPHA') for n in (1, 2)]
    assert spark.read.parquet(f"{scratch_dir}/out/damaged").count() == 4


def test_repeated_load_draws_the_same_tokens(spark):
    root = scale_dir("sf0.001")
    first, second = (sorted(map(tuple, jobs.refresh_snapshot(spark, root).collect()), key=repr) for _ in range(2))
    assert first == second
