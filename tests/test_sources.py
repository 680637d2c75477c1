"""Id lists, landed JSON and the JDBC round trip."""

import os

from pyspark.sql import functions as F
from aerolens.schemas import LOCATION_DOCS
from aerolens.session import new_work_dir
from aerolens.sources import idlist
from aerolens.sources.landed import read_landed
from aerolens.sources.tables import TableFolder


def test_one_line_csv_list(spark):
    root = new_work_dir(spark, "test-ids")
    with open(os.path.join(root, "list.csv"), "w") as f:
        f.write("7001, 12,n/a,,123.0,7001,4294967296,00042\n")
    got = [tuple(r) for r in idlist.read_id_list(spark, root).orderBy("pos").collect()]
    assert got == [(0, 7001), (1, 12), (5, 7001), (7, 42)]


def test_one_id_per_line_list(spark):
    root = new_work_dir(spark, "test-ids")
    with open(os.path.join(root, "list.txt"), "w") as f:
        f.write("\n".join(["5", " 6 ", "x", "5"]) + "\n")
    got = [tuple(r) for r in idlist.read_id_list(spark, root).orderBy("pos").collect()]
    assert got == [(0, 5), (1, 6), (3, 5)]


def test_written_list_reads_back(spark, odd):
    ids = idlist.parse_id_tokens(TableFolder(spark, odd).worklist)
    want = idlist.distinct_in_order(ids)
    path = new_work_dir(spark, "test-written")
    idlist.write_id_list(want.repartition(3), path)
    back = idlist.read_id_list(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in want.collect())
    positions = sorted(r["pos"] for r in back.collect())
    assert positions == list(range(len(positions)))


def test_landed_json_keeps_unreadable_lines_aside(spark):
    root = new_work_dir(spark, "test-json")
    with open(os.path.join(root, "docs.json"), "w") as f:
        f.write('{"fetched_at": "2024-06-01T00:00:00Z", "results": [{"id": 5, "locality": "A"}]}\n')
        f.write('{"fetched_at": "2024-06-02T00:00:00Z", "results": \n')  # truncated on purpose
    records, rejects = read_landed(spark, root, LOCATION_DOCS, fmt="json")
    assert records.count() == 1
    assert records.select(F.col("results")[0]["id"]).first()[0] == 5
    assert rejects.count() == 1


def test_scan_report_counts_skipped_responses(spark, odd):
    from aerolens.plans.documents import scan_listed_locations, scan_report
    t = TableFolder(spark, odd)
    report = scan_report(t.worklist, t.location_docs).first()
    docs = t.location_docs.collect()
    assert report["failed_responses"] == sum(1 for r in docs if r["results"] is None)
    assert report["empty_responses"] == sum(1 for r in docs if r["results"] == [])
    assert report["found"] == scan_listed_locations(t.worklist, t.location_docs).count()
    assert report["found"] <= report["listed"]
