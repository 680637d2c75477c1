"""The command-line jobs, end to end, over landed JSON Lines and text lists."""

import os

from pyspark.sql import functions as F

from aerolens.plans import discovery, ingest
from aerolens.session import new_work_dir
from aerolens.sources.idlist import read_id_list
from aerolens.sources.landed import write_landed_json
from aerolens.sources.store import Store
from aerolens.sources.tables import TableFolder
from aerolens.streaming import measurements as load_stream
from aerolens.streaming import rollup as rollup_stream
from tests.compare import assert_same


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_discovery_job_writes_the_ordered_id_list(spark, sf001):
    t = TableFolder(spark, sf001)
    out = new_work_dir(spark, "test-discovery")
    discovery.main(["--country-feed", t.path("country_feed"), "--capitals", t.path("capitals"),
                    "--location-docs", t.path("location_docs"), "--out", out])
    written = read_id_list(spark, out)
    assert_same(written, sf001, discovery.LOCATION_DISCOVERY_SQL)


def test_load_job_over_landed_json(spark, odd):
    t = TableFolder(spark, odd)
    root = new_work_dir(spark, "test-load-job")
    write_landed_json(t.location_docs, f"{root}/locations")
    write_landed_json(t.measurement_docs, f"{root}/measurements")
    with open(os.path.join(root, "ids.csv"), "w") as f:
        f.write(",".join(r["token"] for r in t.worklist.orderBy("pos").collect()) + "\n")
    store = ingest.store_from(spark, t)
    ingest.main(["--store", store.root, "--worklist", os.path.join(root, "ids.csv"),
                 "--location-docs", f"{root}/locations",
                 "--measurement-docs", f"{root}/measurements",
                 "--format", "json", "--as-of", "2024-07-01"])
    expected = ingest.store_from(spark, t)
    ingest.run_load(spark, expected, ingest.inputs_of(t), as_of="2024-07-01")
    assert _sorted(Store(spark, store.root).readings) == _sorted(expected.readings)


def test_stream_jobs_run_from_the_command_line(spark, odd):
    t = TableFolder(spark, odd)
    root = new_work_dir(spark, "test-stream-jobs")
    t.raw_samples.write.parquet(f"{root}/samples")
    rollup_stream.main(["--landing", f"{root}/samples", "--output", f"{root}/rollup",
                        "--checkpoint", f"{root}/cp-rollup"])
    assert rollup_stream.read_rollup(spark, f"{root}/rollup").count() > 0

    t.measurement_docs.write.parquet(f"{root}/measurements")
    with open(os.path.join(root, "ids.txt"), "w") as f:
        f.write("\n".join(r["token"] for r in t.worklist.orderBy("pos").collect()) + "\n")
    store = ingest.store_from(spark, t)
    before = store.readings.count()
    load_stream.main(["--store", store.root, "--landing", f"{root}/measurements",
                      "--checkpoint", f"{root}/cp-load", "--worklist",
                      os.path.join(root, "ids.txt"), "--location-docs", t.path("location_docs")])
    after = Store(spark, store.root).readings
    assert after.count() >= before
    assert after.where(F.col("value") < 0).count() == 0
