"""Token counts, packing, mixing and sharding: exact values and properties."""

import os
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerolens.llm.mixing import capped_targets, mix_sources, route
from aerolens.llm.packing import fills, pack_documents
from aerolens.llm.running import running_total
from aerolens.llm.sharding import assign_shards, grown, place, shard_tree
from aerolens.llm.token_counts import count_tokens

FOLDER = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


@needs_tokenizers
def test_token_counts_equal_the_library(documents, odd_texts):
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    texts = odd_texts + ["<s>hi</s> <unk>", "=" * 700, " " * 99 + "x", "abab" * 50, "\n\n a\tb", "日本語 ▁x 😀"]
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = count_tokens(documents(texts), path, limit=300).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [len(library.encode(t or "")) for t in texts]
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in texts]
    assert [r.over_limit for r in rows] == [r.n_tokens > 300 for r in rows]


@needs_tokenizers
def test_packing_is_a_round_trip(documents, odd_texts):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    texts = odd_texts + ["<|endoftext|> It's A<|EndOfText|>b.", "word, " * 40] * 9
    rows = pack_documents(documents(texts), path, capacity=64).collect()
    library, found = Tokenizer.from_file(path), {}
    for r in rows:
        found.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, r.ids_crc32))
    for doc, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = [ids[i:i + 64] for i in range(0, len(ids), 64)]
        assert sorted(found[doc]) == [(i, 64 * i, len(c), zlib.crc32(c.tobytes())) for i, c in enumerate(cuts)]
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64


def test_fills_use_every_document_and_few_sequences():
    counts = np.random.default_rng(1).poisson(3, 101)
    counts[0] = 0
    found = fills(counts, 100)
    used = np.zeros_like(counts)
    for times, fill in found:
        assert sum(fill) <= 100
        np.add.at(used, fill, times)
    assert (used == counts).all()
    assert sum(times for times, _ in found) <= 1.03 * (counts @ np.arange(101)) / 100 + 1


def test_two_documents_replace_the_smallest():
    counts = np.zeros(101, dtype=int)
    counts[[60, 35, 22, 18]] = 1
    assert [(n, sorted(fill)) for n, fill in fills(counts, 100)][0] == (1, [18, 22, 60])


def test_running_total(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 9 > 0, "hot").otherwise("cold").alias("g"))
    found = running_total(rows, "g", F.lit(1), ["id"]).toPandas()
    for _, group in found.groupby("g"):
        assert sorted(group.before) == list(range(len(group)))


def test_capped_targets():
    assert capped_targets([100, 100, 100], [5, 2, 1]) == [187.5, 75, 37.5]
    assert capped_targets([10, 100, 100], [5, 2, 1]) == [30, 120, 60]
    assert capped_targets([0, 0], [5, 2]) == [0, 0]


def test_route_repeats_only_where_it_must():
    flow = route([100, 50, 30], [[0], [0, 1], [1]], [80, 120])
    assert [sum(f.get(s, 0) for f in flow) for s in (0, 1)] == [80, 120]
    assert flow[0] == {0: 80} and flow[1][0] == 0
    assert route([10], [[0]], [99]) == [{0: 30}]


def test_mixture_meets_targets(documents):
    texts = ["w " * (i % 7 + 1) for i in range(900)] + [None, ""]
    docs = documents(texts).withColumn("sources", F.array("source"))
    rows = mix_sources(docs).collect()
    assert rows == mix_sources(docs).collect() or sorted(rows) == sorted(mix_sources(docs).collect())
    taken, targets = {}, {}
    for r in rows:
        share = r.shares[0]
        taken[share.source] = taken.get(share.source, 0) + r.taken
        targets[share.source] = share.target
        assert r.taken == r["size"] * share.copies <= 3 * r["size"]
    assert all(abs(taken[s] - targets[s]) <= 7 for s in targets)


def test_shards(documents, odd_texts):
    texts = odd_texts * 30
    rows = assign_shards(documents(texts), 8).collect()
    slots = {}
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        assert r.grown_shard in (r.shard, 8)
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 8


def test_documents_move_only_where_weights_change(spark):
    tree = shard_tree(8)
    lighter = {**tree, "region0": {**tree["region0"], "rack0": {**tree["region0"]["rack0"], "shard0": (0, 0.5)}}}
    ids = spark.range(20_000)
    rows = ids.select(place(F.col("id"), tree), place(F.col("id"), lighter),
                      place(F.col("id"), grown(tree, 8, 2.0))).collect()
    # Only shards of region 0 lose documents when one of its shards gets lighter.
    assert {a for a, b, _ in rows if a != b} <= {0, 2, 4, 6}
    assert {c for a, _, c in rows if a != c} == {8}
    assert abs(sum(c == 8 for *_, c in rows) / len(rows) - 0.2) < 0.02


@pytest.mark.parametrize("built", [3, 8])
def test_an_added_shard_takes_documents_only_into_itself(spark, built):
    ids = spark.range(5_000)
    counts = range(built, built + 4)
    rows = ids.select(*[place(F.col("id"), shard_tree(n, built)) for n in counts],
                      *[place(F.col("id"), grown(shard_tree(n, built), n)) for n in counts]).collect()
    for at, n in enumerate(counts[:-1]):
        assert all(row[at + 1] == row[at + 4] and row[at + 1] in (row[at], n) for row in rows)
        assert any(row[at + 1] == n for row in rows)
