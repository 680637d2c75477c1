"""What the text operators keep on disk and send to Spark's driver between their steps."""

import random
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from aerolens.llm.language import FEATURES, TRAIN_DOCUMENTS, _examples, learn_languages
from aerolens.llm.near_duplicates import confirmed
from aerolens.llm.tables import likely_in, stored


def test_a_stored_table_leaves_no_shuffle_files(spark):
    files = lambda: spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()
    before = files()
    kept = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "test-shuffles")
    assert files() <= before and kept.count() == 7


def test_only_texts_of_candidate_pairs_are_shuffled(spark):
    def files():
        found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {f.getPath(): f.length() for f in (found.apply(i) for i in range(found.size()))}

    # Made-up texts that don't compress; the last one repeats the first.
    draw = random.Random(1)
    texts = [" ".join(f"{draw.getrandbits(64):x}" for _ in range(1000)) for _ in range(300)]
    docs = stored(spark.createDataFrame(list(enumerate(texts + texts[:1])), "doc_id int, text string"), "test-texts")
    pairs = stored(spark.createDataFrame([(0, 1), (0, 300)], "a long, b long"), "test-pairs")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        before = files()
        links = confirmed(pairs, docs)
        assert [tuple(r) for r in links.collect()] == [(0, 300)]
        # All texts take 5 MB.
        assert sum(size for path, size in files().items() if path not in before) < 2e6
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_rows_with_a_wanted_key_stay(spark):
    rows = spark.range(-5000, 5000).select(F.col("id").cast("int").alias("k"))
    for wanted in ([], [7], list(range(-5000, 5000, 10)), [3, 3, None]):
        keys = spark.createDataFrame([(k,) for k in wanted], "k long")
        kept = {r.k for r in likely_in(rows, keys, "k").collect()}
        assert kept >= set(wanted) - {None}
        assert len(kept) < 3000


def test_examples_of_a_text_are_small(base_text):
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([base_text]), pa.array(["en"])], ["doc_id", "text", "lang"])
    sizes = [len(s.as_py()) for part in _examples(batch) for s in part["shares"]]
    assert 0 < sum(sizes) < FEATURES


def test_examples_are_unpacked_a_block_at_a_time(spark):
    rows = [(i, f"{'the' if i % 2 else 'der'} {i}", "en" if i % 2 else "de") for i in range(TRAIN_DOCUMENTS)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    tracemalloc.start()
    try:
        assert learn_languages(labelled).languages == ["de", "en"]
        # All examples unpacked take 66 MB, besides 34 MB for each matrix of features by features.
        assert tracemalloc.get_traced_memory()[1] < 135e6
    finally:
        tracemalloc.stop()
