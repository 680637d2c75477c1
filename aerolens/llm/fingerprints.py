"""SimHash fingerprints of documents, and search within a Hamming radius.

Every distinct word and pair of neighbouring words votes on 128 bits with the
bits of its hash (Charikar, 2002), pairs with twice the weight of words, both
damped by the root of how often they occur.  To find all fingerprints within a
radius, a fingerprint is cut into eight blocks of 16 bits: two fingerprints that
differ in at most 23 bits differ in at most two bits of some block.  One table per
block, looked up with up to two bits flipped, therefore finds them all (after
Norouzi et al., "Fast search in Hamming space with multi-index hashing", 2012).
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.llm.tables import stored, texts_of
from aerolens.llm.words import Words, mix, ngrams, slices

BITS = 128
BLOCKS = 8
#: Texts that share three quarters of their five-word shingles were measured to differ in 3 to 23
#: bits (median 13); the mass of all pairs begins at about 35.
RADIUS = 23
RANGE_ROWS = 2048
PART = 1 << 17               # fingerprints that are searched at once, and that are looked up at once
LOOKED_UP = 32               # fingerprints whose candidates are in memory together


def simhash(texts: pa.Array) -> np.ndarray:
    """One fingerprint per text, as two 64-bit halves; equal texts have equal ones.

    A text without words has the fingerprint 0.
    """
    words = Words(texts, fold_case=True)
    single = words.hashes()
    pairs = ngrams(single, 2)
    prints = np.zeros((len(texts), BITS // 8), dtype=np.uint8)
    for row, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
        if a == b:
            continue
        votes = np.zeros(BITS, dtype=np.float32)
        for terms, weight in ((single[a:b], 1), (pairs[a:b - 1], 2)):
            terms, counts = np.unique(terms, return_counts=True)
            power = (weight * np.sqrt(counts)).astype(np.float32)
            halves = np.stack([terms, mix(terms + np.uint64(1))], axis=1)
            votes += 2 * (power @ np.unpackbits(halves.view(np.uint8), axis=1)) - power.sum()
        prints[row] = np.packbits(votes > 0)
    return prints.view(">u8").astype(np.uint64)


def likeness(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Share of equal bits between the fingerprints of two equally long lists."""
    return 1 - np.bitwise_count(one ^ two).sum(axis=1) / BITS


def _hex(prints: np.ndarray) -> list[str]:
    return [f"{a:016x}{b:016x}" for a, b in prints.tolist()]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each text, its successor's and an edit made of both; rows come in order."""
    ids, texts, extra = [], [], []
    for batch in batches:
        for part in slices(batch):
            ids += part["doc_id"].to_pylist()
            texts += [t or "" for t in part["text"].to_pylist()]
            extra += part["extra"].to_pylist()
            edited = [t[:len(t) - len(t) // 3] + after[:len(t) // 3] for t, after in zip(texts, texts[1:])]
            own = simhash(pa.array(texts, pa.large_string()))
            changed = simhash(pa.array(edited, pa.large_string()))
            rows = [i for i in range(len(edited)) if not extra[i]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[i] for i in rows], pa.int64()),
                 pa.array([len(texts[i]) for i in rows], pa.int64()),
                 pa.array([hashlib.sha256(edited[i].encode()).hexdigest() for i in rows], pa.string()),
                 pa.array(_hex(own[rows]), pa.string()), pa.array(_hex(changed[rows]), pa.string()),
                 pa.array(likeness(own[rows], changed[rows])),
                 pa.array(likeness(own[:-1], own[1:])[rows])],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                 "near_edited", "near_next"])
            ids, texts, extra = ids[-1:], texts[-1:], extra[-1:]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint whole texts, with a measure of how edits move the fingerprint.

    In the edit, the last third of a text's code points gives way to as many
    from the start of the next document, in descending order of ``doc_id``
    (after the last document comes the first).  Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint`` and ``edited_fingerprint``
    (hexadecimal), and the likeness (share of equal bits) of the fingerprint to
    the edit's, ``near_edited``, and to the next document's, ``near_next``.
    ``docs`` has a unique integer ``doc_id`` and ``text``; null texts count as
    empty.  An empty table gives an empty result.

    Documents are dealt in ranges of ids, so that neighbours meet without a
    global sort; each range also gets the first document of the next one.
    """
    docs = texts_of(docs)
    rows = docs.count()
    steps = [k / -(-rows // RANGE_ROWS) for k in range(1, -(-rows // RANGE_ROWS))]
    bounds = docs.agg(F.max("doc_id").alias("top"),
                      F.percentile_approx("doc_id", steps or [1.0], max(10_000, 4 * len(steps)))
                      .alias("cuts")).first()
    # Each range ends at an id that exists, which is also where the range above it goes on.
    ends = np.array(sorted({*(bounds.cuts or []), *([] if bounds.top is None else [bounds.top])}), np.int64)

    @F.pandas_udf("array<long>")
    def ranges(ids: pd.Series) -> pd.Series:
        at = np.searchsorted(ends, ids)
        return pd.Series([[k, (k + 1) % len(ends)] if ends[k] == i else [k] for k, i in zip(at, ids)])

    dealt = (docs.select("doc_id", "text", F.posexplode(ranges("doc_id")).alias("copy", "range"))
             .withColumn("extra", F.col("copy") == 1))
    return (dealt.repartition("range").sortWithinPartitions("range", "extra", F.desc("doc_id"))
            .select("doc_id", "text", "extra")
            .mapInArrow(_compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                  "edited_fingerprint string, near_edited double, near_next double"))


def near_counts(known: np.ndarray, copies: np.ndarray, asked: np.ndarray, radius: int) -> np.ndarray:
    """How many copies of known fingerprints are within ``radius`` bits of each one asked for.

    Fingerprints are rows of two 64-bit halves.
    """
    flipped = radius // BLOCKS
    flips = np.array([sum(1 << bit for bit in bits) for k in range(flipped + 1)
                      for bits in itertools.combinations(range(16), k)], dtype=np.uint16)
    total = np.zeros(len(asked), dtype=np.int64)
    for block in range(BLOCKS):
        keys = known.view(np.uint16)[:, block]
        order = np.argsort(keys, kind="stable")
        starts = np.searchsorted(keys[order], np.arange(2**16 + 1))
        for at in range(0, len(asked), LOOKED_UP):
            some = asked[at:at + LOOKED_UP]
            slots = (some.view(np.uint16)[:, block, None] ^ flips).ravel().astype(np.int64)
            sizes = starts[slots + 1] - starts[slots]
            places = np.repeat(starts[slots] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            found, query = order[places], np.repeat(np.arange(len(slots)) // len(flips), sizes)
            apart = known[found] ^ some[query]
            bits = np.bitwise_count(apart)
            near = np.flatnonzero(bits[:, 0] + bits[:, 1] <= radius)
            # Count a match only in the first block that finds it.
            new = (np.bitwise_count(apart[near].view(np.uint16)[:, :block]) > flipped).all(axis=1)
            near = near[new]
            total[at:at + LOOKED_UP] += np.bincount(query[near], copies[found[near]], len(some)).astype(np.int64)
    return total


def count_near(prints: DataFrame, queries: DataFrame, radius: int = RADIUS) -> DataFrame:
    """How many documents have a fingerprint within ``radius`` bits of a query's.

    Both tables have ``doc_id`` and ``fingerprint``.  Returns the queries'
    ``doc_id`` and ``n_near``, which counts the query itself if it is among
    ``prints``.  Equal fingerprints are looked up once, however many share one.

    Both sides are dealt into parts of bounded size by a hash of the whole
    fingerprint, so many near copies spread over all parts.  Every part of the
    queries meets every part of the others; pairs are counted, never listed.
    """
    parts = {"known": -(-prints.count() // PART) or 1, "asked": -(-queries.count() // PART) or 1}

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return (rows.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n"))
                .select(F.unhex("fingerprint").alias("code"), "n", F.lit(own == "asked").alias("is_asked"),
                        F.pmod(F.xxhash64("fingerprint"), F.lit(parts[own])).alias(own),
                        F.explode(F.sequence(F.lit(0), F.lit(parts[other] - 1))).alias(other)))

    def meet(rows: pa.Table) -> pa.Table:
        codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint64).reshape(-1, 2)
        is_asked = rows["is_asked"].to_numpy()
        near = near_counts(codes[~is_asked], rows["n"].to_numpy()[~is_asked], codes[is_asked], radius)
        return pa.table([rows["code"].filter(rows["is_asked"]), pa.array(near)], ["code", "n_near"])

    found = (dealt(prints, "known", "asked").unionByName(dealt(queries, "asked", "known"))
             .groupBy("known", "asked").applyInArrow(meet, "code binary, n_near long")
             .groupBy("code").agg(F.sum("n_near").alias("n_near")))
    return (queries.select("doc_id", F.unhex("fingerprint").alias("code")).join(found, "code", "left")
            .select("doc_id", F.coalesce("n_near", F.lit(0)).alias("n_near")))


def fingerprints_with_neighbours(docs: DataFrame, queries: Column) -> DataFrame:
    """Fingerprint every document; count the near ones of those that ``queries`` selects.

    ``n_near`` is the number of other documents within RADIUS bits, and null
    for documents that are not queries.
    """
    prints = stored(fingerprint_documents(docs), "fingerprints")
    near = count_near(prints, prints.where(queries))
    # One row per id on this side, so that repeated rows don't multiply.
    counts = near.groupBy("doc_id").agg((F.max("n_near") - 1).alias("n_near"))
    return prints.join(counts, "doc_id", "left")
