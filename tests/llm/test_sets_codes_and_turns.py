"""Similar sets, vector codes and repaired conversations against brute force."""

import itertools
import random

import numpy as np
import pytest

from aerolens.llm import conversations, similar_sets, vector_codes
from aerolens.llm.conversations import repair_conversations, transcript_digests
from aerolens.llm.vector_codes import encode_vectors, nearest


def _groups(texts):
    sets = []
    for text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    parent = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
            low, high = sorted((parent[a], parent[b]))
            parent = [low if p == high else p for p in parent]
    return [(len(s), p) for s, p in zip(sets, parent)]


@pytest.mark.parametrize("block", [1024, 3])
def test_similar_sets_equal_all_pairs(documents, odd_texts, base_text, monkeypatch, block):
    """Also when a bucket's documents are compared in many small blocks."""
    monkeypatch.setattr(similar_sets, "BLOCK", block)
    rng, texts = random.Random(2), list(odd_texts)
    for length in (9, 10, 11, 12, 25, 60, 200):
        words = (base_text.split() * 4)[:length]
        for edits in [0, 0, 1, 1, 1, 2, 3, 4]:
            own = [f"{w}{i // 60}" for i, w in enumerate(words)]
            for _ in range(edits):
                own[rng.choice([0, 1, -1, rng.randrange(length)])] = f"new{rng.randrange(999)}"
            texts.append(" ".join(own + ["end"] * rng.randrange(2)))
    docs = documents(texts)
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_sets(docs.union(docs.where("doc_id = 3"))).collect()}
    assert [rows[i] for i in range(len(texts))] == _groups(texts)
    assert similar_sets.similar_sets(docs.limit(0)).collect() == []


def test_linked_sets_share_a_signature():
    rng = np.random.default_rng(3)
    for size in [*range(1, 60), 333, 5000]:
        union = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        spare = rng.permutation(len(union))[:len(union) // 10]
        for cut in (0, len(spare) // 2, len(spare)):
            one, two = np.delete(union, spare[:cut]), np.delete(union, spare[cut:])
            assert set(similar_sets.signatures(one, 90)) & set(similar_sets.signatures(two, 90))


def test_nearest_equals_brute_force_and_saves_distances():
    rng = np.random.default_rng(4)
    entries = rng.integers(-900, 900, (16, 8))
    points = np.concatenate([entries[rng.integers(0, 16, 500)] + rng.integers(-99, 99, (500, 8)), entries, entries // 2])
    entries[7] = entries[3]
    pivots = points[:4]
    known = vector_codes.distances(points, pivots).astype(np.float32).astype(float)
    index, squared, worked = nearest(points, known, entries, pivots)
    every = ((points[:, None] - entries) ** 2).sum(axis=2)
    assert (index == every.argmin(axis=1)).all() and (squared == every.min(axis=1)).all()
    assert worked < every.size / 3


def _coded(vectors, entries, rounds):
    values = np.floor(np.array([v for _, v in vectors], dtype=float) * 4096).astype(int).reshape(len(vectors), 8, -1)
    books = values[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        every = ((values[:, :, None] - books) ** 2).sum(axis=3)
        index = every.argmin(axis=2)
        for part, entry in np.ndindex(*books.shape[:2]) if step < rounds else ():
            own = values[index[:, part] == entry, part]
            if len(own):
                books[part, entry] = own.sum(axis=0) // len(own)
    return {v: ("".join(f"{i:02x}" for i in code), int(e))
            for (v, _), code, e in zip(vectors, index, every.min(axis=2).sum(axis=1))}


def test_vector_codes_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    schema = "vec_id long, embedding array<float>, label int, code string, n int"
    vectors = [(i, rng.normal(size=16).astype(np.float32).tolist()) for i in range(10, 300)]
    odd = [(1, None), (2, []), (3, [None] * 16), (4, [float("nan")] * 16), (5, [float("inf")] * 16), (None, [0.5] * 16),
           (700, [0.5] * 8)]
    rows = [(i, v, i % 3 if i and i % 7 else None, "clash", 1) for i, v in vectors + odd]
    found, books = encode_vectors(spark.createDataFrame(rows + rows[:1], schema), entries=16, rounds=3)
    assert {r.vec_id: (r.code, r.error) for r in found.collect()} == _coded(vectors + vectors[:1], 16, 3)
    assert books.entries.shape == (8, 16, 2) and len(books.sha256()) == 64
    none, books = encode_vectors(spark.createDataFrame(rows[-2:], schema).where("label = 9"))
    assert none.collect() == [] and books is None


PATTERN = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
NAMES = {"u": "user", "a": "assistant"}


def _with_insertions(best):
    for _ in range(4):
        for state, (cost, audit, rows) in list(best.items()):
            for role in "ua":
                to = PATTERN.get((state, role))
                found = (cost + 5, audit + "I", rows + ((NAMES[role], ""),))
                if to and (to not in best or found[:2] < best[to][:2]):
                    best[to] = found
    return best


def _repaired(turns):
    """Faults, cost, audit and result of one conversation, trying every edit turn by turn."""
    best, seen, faults = {0: (0, "", ())}, set(), ""
    for role, text in turns:
        shown = text.strip(" \t\n\v\f\r")
        fault = "b" if not shown else "d" if (role, text) in seen else "t" if shown[-1] not in ".!?" else "k"
        seen.add((role, text))
        faults += fault
        found = []
        for state, (cost, audit, rows) in _with_insertions(best).items():
            found.append((cost + 2, audit + "D", rows, state))
            for letter, as_role in [("K", role[:1]), ("R", "u"), ("R", "a")] if fault in "kt" else []:
                if (state, as_role) in PATTERN:
                    row = (role if letter == "K" else NAMES[as_role], text)
                    found.append((cost + (letter == "R") + 5 * (fault == "t"), audit + letter, rows + (row,), PATTERN[state, as_role]))
        best = {}
        for cost, audit, rows, state in sorted(found, reverse=True):
            best[state] = (cost, audit, rows)
    cost, audit, rows = min(v for s, v in _with_insertions(best).items() if s in (0, 3))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, list(rows)


@pytest.mark.parametrize("segment", [2**16, 2])
def test_repairs_equal_trying_everything(spark, monkeypatch, segment):
    """Made-up conversations; also when each is cut into many segments."""
    monkeypatch.setattr(conversations, "SEGMENT", segment)
    rng, talks = random.Random(7), {}
    for talk in range(120):
        roles = rng.choice([["user", "assistant"], ["user", "assistant", "system", "tool", ""]])
        texts = [f"Said {i}." for i in range(9)] + ["no end", " \n", "Same!", "Same!"]
        talks[talk] = [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 12))]
    rows = [(talk, 2 * i if i else None, role, text or None, "clash") for talk, turns in talks.items()
            for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    report, repaired = repair_conversations(table)
    left = {}
    for r in repaired.orderBy("conv_id", "place", "nth").collect():
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    found = {r.conv_id: (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, left.get(r.conv_id, []))
             for r in report.collect()}
    assert found == {talk: _repaired(turns) for talk, turns in talks.items()}
    assert transcript_digests(repaired).count() == len(left)


def test_long_runs_and_repeated_rows(spark):
    """A long run of one fault, many copies of one turn, and a conversation of copies only."""
    rows = [(1, 0, "user", "Hi.")] * 500 + [(1, 1, "assistant", "Yes.")] + [(1, i, "user", "") for i in range(2, 900)]
    table = spark.createDataFrame(rows + [(2, 5, "system", "Rules.")] * 3, "conv_id long, turn long, role string, text string")
    report, repaired = repair_conversations(table)
    found = {r.conv_id: r for r in report.collect()}
    assert found[1].audit == "K" + "D" * 499 + "K" + "D" * 898 and found[1].cost == 2 * (499 + 898)
    assert (found[1].duplicate, found[1].blank, found[1].illegal) == (499, 898, 499 + 897)
    assert found[2].audit == "DDD" and repaired.count() == 2
    assert repair_conversations(table.limit(0))[0].collect() == []
