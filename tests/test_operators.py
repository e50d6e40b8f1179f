"""Operators checked against brute force, exact round trips and published rounding vectors."""

import contextlib
import datetime as dt
import gzip
import io
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lodgeflow.functions.exact import mean_of_cents, percent_of, round_div, weighted_share
from lodgeflow.operators import graph, profile, reports
from lodgeflow.plans import jobs
from lodgeflow.sources import csv_files
from tests.helpers import scale_dir

ROUNDING_VECTORS = [
    # (n, h, N, listings per host, weighted)
    (76, 65, 20083, "1.16923", "0.00442"),
    (290, 224, 20083, "1.29464", "0.01869"),
    (1254, 523, 20083, "2.39771", "0.14972"),
    (65, 64, 1, "1.01563", None),
    (23, 320, 1, "0.07188", None),
]


@pytest.mark.parametrize("n,h,total,avg,weighted", ROUNDING_VECTORS)
def test_rounding_vectors(spark, n, h, total, avg, weighted):
    df = spark.createDataFrame([(n, h, total)], "n long, h long, t long")
    a = round_div(F.col("n"), F.col("h"))
    row = df.select(a.alias("a"), weighted_share(a, F.col("n"), F.col("t")).alias("w")).first()
    assert row.a == Decimal(avg)
    if weighted:
        assert row.w == Decimal(weighted)


def test_mean_and_percent_vectors(spark):
    df = spark.createDataFrame([(Decimal("1999.09"), 424, 12, 702)], "s decimal(14,2), n long, part long, whole long")
    row = df.select(mean_of_cents(F.col("s"), F.col("n")).alias("m"),
                    percent_of(F.col("part"), F.col("whole")).alias("p"),
                    round_div(F.lit(-5), F.lit(2), 0).alias("neg"), round_div(F.lit(1), F.lit(0)).alias("zero")).first()
    assert row.m == Decimal("4.71483")
    assert str(row.p) == "1.70940"
    assert row.neg == Decimal("-3")
    assert row.zero is None


def _brute_components(edges):
    comp = {}
    for a, b in edges:
        ca, cb = comp.setdefault(a, {a}), comp.setdefault(b, {b})
        if ca is not cb:
            merged = ca | cb
            for v in merged:
                comp[v] = merged
    return {v: min(c) for v, c in comp.items()}


def test_connected_components_match_brute_force(spark):
    chain = [(i, i + 1) for i in range(100, 140)]  # a long chain of hand-overs
    cycle = [(1, 2), (2, 3), (3, 1)]
    star = [(50, k) for k in range(51, 60)]
    pairs = [(7, 8), (9, 9)]
    edges = chain + cycle + star + pairs
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.vertex: r.component for r in graph.connected_components(df).collect()}
    assert got == _brute_components(edges)


def test_handover_components(spark):
    changes = spark.createDataFrame(
        [(1, 10, 11), (2, 11, 12), (3, 20, 21), (3, 21, 20)],
        "listing_id long, previous_host_id long, host_id long")
    rows = {r.host_id: r for r in graph.handover_components(changes).collect()}
    assert {h: (r.component_id, r.component_size, r.component_listings) for h, r in rows.items()} == {
        10: (10, 3, 2), 11: (10, 3, 2), 12: (10, 3, 2), 20: (20, 2, 1), 21: (20, 2, 1)}


def _csv_field(v):
    if any(ch in v for ch in ',"\n\r') or v != v.strip():
        return '"' + v.replace('"', '""') + '"'
    return v


def test_scan_csv_snapshot_binds_by_header(spark, scratch_dir):
    # Made-up listings with awkward text.
    cols = ["id", "name", "description", "host_id", "neighbourhood_cleansed", "room_type", "minimum_nights",
            "review_scores_rating"]
    recs = [
        ["1", 'Loft "Sole", centro', "line one\nline two, with comma", "10", " ALPHA ", "Entire home/apt", "2", "4.50"],
        ["1184023456789012345", "Città ☀", "", "500000000298897545", "BETA", "Private room", "-1", ""],
    ]
    for name, order in (("a/listings-000.csv.gz", cols), ("b/listings-000.csv.gz", list(reversed(cols)))):
        path = os.path.join(scratch_dir, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with gzip.open(path, "wt", encoding="utf-8", newline="") as fh:
            fh.write(",".join(order) + "\n")
            for r in recs:
                rec = dict(zip(cols, r))
                fh.write(",".join(_csv_field(rec[c]) for c in order) + "\n")
    got = sorted(tuple(r) for r in csv_files.scan_csv_snapshot(spark, scratch_dir).collect())
    want = sorted((f, i + 1, *r) for f in ("a/listings-000.csv.gz", "b/listings-000.csv.gz")
                  for i, r in enumerate(recs))
    assert got == want


def test_stage_csv_round_trip(spark, scratch_dir):
    rows = [(1184023456789012345, 500000000298897545, ' Qu"o,te ☀ ', "Entire home/apt", -1, Decimal("4.50"),
             dt.date(2025, 3, 1)),
            (7, 8, "PLAIN", "Hotel room", 30, Decimal("5.00"), dt.date(2025, 3, 8))]
    df = spark.createDataFrame(rows, "listing_id long, host_id long, neighbourhood_name string, room_type string, "
                                     "minimum_nights int, review_scores_rating decimal(4,2), snapshot_date date")
    out = os.path.join(scratch_dir, "stage")
    csv_files.write_stage_csv(df, out)
    csv_files.write_stage_csv(df.where(F.col("listing_id") == 7), out)  # a rerun replaces only its date
    back = sorted(tuple(r) for r in csv_files.read_stage_csv(spark, out).collect())
    assert back == sorted(rows)


def test_report_csv_keeps_order_and_zeros(spark, scratch_dir):
    fact = spark.createDataFrame(
        [(i, f"h{i % 3}", i % 4, "Entire home/apt", 2, Decimal("4.10")) for i in range(40)],
        "listing_id long, pseudo_host_id string, neighbourhood_id int, room_type string, minimum_nights int, "
        "review_scores_rating decimal(4,2)")
    dim = spark.createDataFrame([(i, f"N, {i}") for i in range(4)], "neighbourhood_id int, neighbourhood_name string")
    top = reports.top_neighbourhoods(fact, dim)
    out = os.path.join(scratch_dir, "top")
    csv_files.write_report_csv(top, out)
    lines = [r for r in csv_files.read_report_lines(spark, out, top.columns).collect()]
    assert [r.line_number for r in lines] == [1, 2, 3, 4]
    assert [r.neighbourhood_name for r in lines] == [r.neighbourhood_name for r in top.collect()]
    assert all(len(r.weighted_avg_review_scores_rating_per_neighbourhood.split(".")[1]) == 5 for r in lines)


def test_jdbc_export_round_trip(spark):
    root = scale_dir("sf0.001")
    url = "jdbc:derby:memory:lodgeflow_test;create=true"
    back = sorted(tuple(r) for r in jobs.export_tables_jdbc(spark, root, url).collect())
    want = sorted(tuple(r) for r in jobs._fact(spark, root).collect())
    assert back == want
    again = sorted(tuple(r) for r in jobs.export_tables_jdbc(spark, root, url).collect())
    assert again == want  # a rerun replaces, not appends


def test_approximations_within_bounds(spark):
    root = scale_dir("sf0.01")
    raw = jobs.read_snapshot_rows(spark, root)
    est = {r.snapshot_date: r for r in profile.approx_distinct_listings_by_snapshot(raw).collect()}
    from lodgeflow.functions.values import is_present
    exact = raw.groupBy("snapshot_date").agg(
        F.count_distinct(F.when(is_present(F.col("id")), F.col("id"))).alias("ids"),
        F.count_distinct(F.when(is_present(F.col("host_id")), F.col("host_id"))).alias("hosts")).collect()
    for r in exact:
        assert abs(est[r.snapshot_date].listing_estimate - r.ids) <= 0.03 * r.ids
        assert abs(est[r.snapshot_date].host_estimate - r.hosts) <= 0.03 * r.hosts
    fact = jobs._fact(spark, root)
    approx = {r.neighbourhood_id: r for r in reports.approx_host_concentration(fact).collect()}
    for r in reports.host_concentration(fact).collect():
        assert abs(approx[r.neighbourhood_id].host_estimate - r.host_per_neighbourhood) <= 0.05 * r.host_per_neighbourhood


def test_results_do_not_depend_on_partitioning(spark):
    root = scale_dir("sf0.01")
    fact = jobs._fact(spark, root)
    base = sorted(map(tuple, reports.host_concentration(fact).collect()))
    for n in (1, 3, 17):
        assert sorted(map(tuple, reports.host_concentration(fact.repartition(n)).collect())) == base


def test_keyed_tokens_are_distinct_and_stable(spark):
    root = scale_dir("sf0.01")
    a = {r.host_id: r.pseudo_host_id for r in jobs.keyed_host_tokens(spark, root).collect()}
    b = {r.host_id: r.pseudo_host_id for r in jobs.keyed_host_tokens(spark, root).collect()}
    assert a == b and len(set(a.values())) == len(a)
    other = {r.host_id: r.pseudo_host_id for r in jobs.keyed_host_tokens(spark, root, secret="another").collect()}
    assert all(other[h] != a[h] for h in a)


def test_no_python_udf_in_reports(spark):
    root = scale_dir("sf0.01")
    for name in ("host_concentration", "weighted_rating", "top_neighbourhoods", "stay_period_mix"):
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            getattr(jobs, name)(spark, root).explain()
        plan = buf.getvalue()
        assert "FileScan parquet" in plan
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan




def test_landed_csv_rows_take_their_date_from_the_folder(spark, scratch_dir):
    # Made-up listing record.
    header = "id,host_id,neighbourhood_cleansed,room_type,minimum_nights,review_scores_rating,name,description"
    record = "5,10,ALPHA,Private room,2,4.5,Room,Quiet"
    for folder in ("landing/snapshot_date=2025-03-01", "landing/undated"):
        path = os.path.join(scratch_dir, folder, "listings-000.csv.gz")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with gzip.open(path, "wt", encoding="utf-8", newline="") as fh:
            fh.write(header + "\n" + record + "\n")
    rows = {r.source_file: r for r in csv_files.landed_csv_rows(spark, scratch_dir).collect()}
    dated = rows["landing/snapshot_date=2025-03-01/listings-000.csv.gz"]
    assert dated.snapshot_date == dt.date(2025, 3, 1) and dated.source_line == 1 and dated.room_type == "Private room"
    assert rows["landing/undated/listings-000.csv.gz"].snapshot_date is None
