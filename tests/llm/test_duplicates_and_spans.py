"""Near duplicates and repeated spans against brute force on small rows."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolens.llm import fingerprints, repeated_spans
from aerolens.llm.components import components
from aerolens.llm.fingerprints import count_near, fingerprint_documents, fingerprints_with_neighbours
from aerolens.llm.near_duplicates import near_duplicates, overlaps
from aerolens.llm.repeated_spans import remove_repeated_spans


def _shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def _groups(texts):
    sets, parent = [_shingles(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((parent[a], parent[b]))
            parent = [low if p == high else p for p in parent]
    return parent, [len(s) for s in sets]


def test_groups_equal_all_pairs(documents, odd_texts, base_text):
    rng, texts = random.Random(1), list(odd_texts)
    words = base_text.split()
    for edits in [0, 0, 1, 1, 2, 3, 4, 8] * 6:
        own = list(words)
        for _ in range(edits):
            own[rng.randrange(60)] = f"new{rng.randrange(999)}"
        texts.append(" ".join(own).upper() if rng.random() < 0.3 else " ".join(own))
    rows = near_duplicates(documents(texts)).orderBy("doc_id").collect()
    groups, sizes = _groups(texts)
    assert [r.component_id for r in rows] == groups
    assert [r.n_shingles for r in rows] == sizes
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_no_documents(documents):
    for operator in (near_duplicates, remove_repeated_spans, fingerprint_documents):
        assert operator(documents([])).collect() == []


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = dict(components(edges).collect())
    assert found == {i: 0 for i in range(1, 41)} | {101: 100}


def test_overlaps():
    sets = [np.array(s, np.uint64) for s in ([1, 2, 3], [3, 4], [9])]
    assert overlaps(sets, sets[:2]).tolist() == [[3, 1], [1, 2], [0, 0]]


def _without_repeats(texts):
    seen, kept = set(), []
    for text in texts:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        kept.append(([w for w, g in zip(words, gone) if not g], sum(gone)))
    return kept


@pytest.mark.parametrize("common,share", [(False, 1000), (True, 1000), (True, 1)])
def test_spans_equal_brute_force(documents, odd_texts, monkeypatch, common, share):
    """Also when every minimizer counts as very common, and with every window or none broadcast."""
    if common:
        monkeypatch.setattr(repeated_spans, "_common_minimizers", lambda docs: [
            r.minimizer for r in repeated_spans._stretches_of(docs).select("minimizer").distinct().collect()])
    monkeypatch.setattr(repeated_spans, "COMMON", share)
    rng = random.Random(3)
    passages = [[f"p{k}w{i}" for i in range(rng.choice([19, 20, 21, 45]))] for k in range(6)]
    texts = list(odd_texts)
    for _ in range(60):
        words = []
        for _ in range(rng.randrange(6)):
            part = rng.choice(passages)
            words += part[rng.randrange(3):] + [f"own{rng.randrange(9999)}"] * rng.randrange(3)
        texts.append("\n".join(words))
    rows = remove_repeated_spans(documents(texts)).orderBy("doc_id").collect()
    assert [((r.text or "").encode().split(), r.n_removed) for r in rows] == _without_repeats(texts)
    assert [r.text for r in rows[:5]] == texts[:5]


def test_repeated_rows_count_as_one_document(documents, base_text):
    docs = documents([base_text]).union(documents([base_text]))
    assert [r.n_removed for r in remove_repeated_spans(docs).collect()] == [0, 0]
    assert [r.component_id for r in near_duplicates(docs).collect()] == [0, 0]


def test_fingerprints_and_search(documents, odd_texts, base_text):
    texts = odd_texts + [base_text, base_text, base_text + " more", "else " * 9]
    rows = {r.doc_id: r for r in fingerprint_documents(documents(texts)).collect()}
    assert len(rows) == len(texts)
    prints = [int(rows[i].fingerprint, 16) for i in range(len(texts))]
    assert prints[10] == prints[11] and prints[0] == 0
    table = documents(texts).sparkSession.createDataFrame(
        [(i, rows[i].fingerprint) for i in rows] + [(90, f"{prints[10] ^ 0b111:032x}"),
                                                     (91, f"{prints[10] ^ (1 << 127 | 15):032x}")],
        "doc_id long, fingerprint string")
    every = {r.doc_id: int(r.fingerprint, 16) for r in table.collect()}
    near = dict(count_near(table, table, 3).collect())
    assert near == {i: sum((a ^ b).bit_count() <= 3 for b in every.values()) for i, a in every.items()}


def test_search_finds_all_within_the_radius(spark, monkeypatch):
    rng = random.Random(5)
    prints = [rng.getrandbits(128) for _ in range(4)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(128), k)) for p in prints for k in range(15, 30)] + prints[:2]
    table = spark.createDataFrame([(i, f"{p:032x}") for i, p in enumerate(prints)], "doc_id long, fingerprint string")
    monkeypatch.setattr(fingerprints, "PART", 20)
    for radius in (3, 17, 23, 24):
        near = dict(count_near(table, table, radius).collect())
        assert near == {i: sum((a ^ b).bit_count() <= radius for b in prints) for i, a in enumerate(prints)}


def test_near_copies_are_neighbours(documents):
    rng = random.Random(6)
    words = [f"w{rng.randrange(150)}" for _ in range(300)]
    # Made-up copies, each with a few words replaced; they share over three quarters of their shingles.
    copies = [" ".join("new" if i % 75 == k else w for i, w in enumerate(words)) for k in range(5)]
    other = " ".join(f"x{rng.randrange(150)}" for _ in range(300))
    assert all(len(_shingles(a) & _shingles(b)) >= 0.75 * len(_shingles(a) | _shingles(b))
               for a, b in itertools.combinations(copies, 2))
    rows = fingerprints_with_neighbours(documents([*copies, other]), F.col("doc_id") >= 0).collect()
    assert {r.doc_id: r.n_near for r in rows} == {0: 4, 1: 4, 2: 4, 3: 4, 4: 4, 5: 0}


def test_repeated_rows_get_one_fingerprint_each(documents, base_text):
    docs = documents([base_text, "other words here"])
    rows = fingerprints_with_neighbours(docs.union(docs.where("doc_id = 0")), F.col("doc_id") >= 0).collect()
    assert sorted(r.doc_id for r in rows) == [0, 0, 1]
