"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct five-word shingles.  Each of 64 hash
functions yields two signature values, the least and the greatest hash of the
set; both match between two sets with a probability equal to their Jaccard
similarity, so 64 evaluations per shingle give 128 values (Ji et al., "Min-max
hash for Jaccard similarity", 2013).  Signatures are cut into 32 bands of four
values.  Two documents that share a band become candidates, and candidates are
confirmed on their full shingle sets.  At a similarity of 0.75 a pair shares no
band with a probability of 5e-6.

Groups of copies are never expanded into pairs.  Equal sets fold into one
representative first.  Then each band's members are compared with its least
document only; where that leaves a band with several components, its members
are compared across components in blocks of bounded size, all sets of two
blocks at once by a matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.llm.components import components
from aerolens.llm.tables import in_arrow, likely_in, stored, texts_of
from aerolens.llm.words import mix, shingle_sets, slices

SHINGLE_WORDS = 5
MIN_SIMILARITY = 75          # in hundredths
HASH_FUNCTIONS = 64
BAND_FUNCTIONS = 2           # two functions, so four values, in each band
BLOCK = 1024                 # documents compared with each other in one group
MIN_SKETCH = 0.55            # five standard errors below 0.75 for 128 values

_draw = np.random.default_rng(64)
_FACTORS = (_draw.integers(0, 2**32, HASH_FUNCTIONS, dtype=np.uint32) | np.uint32(1))[:, None]
_FLIPS = _draw.integers(0, 2**32, HASH_FUNCTIONS, dtype=np.uint32)[:, None]


def min_max_signature(shingles: np.ndarray) -> np.ndarray:
    """Least and greatest hash under every hash function, as a (functions, 2) array."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(HASH_FUNCTIONS, 2**32 - 1, dtype=np.uint32)
    high = np.zeros(HASH_FUNCTIONS, dtype=np.uint32)
    for at in range(0, len(short), 1024):
        hashed = (short[at:at + 1024] ^ _FLIPS) * _FACTORS
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x2C1B3C6D)
        np.minimum(low, hashed.min(axis=1), out=low)
        np.maximum(high, hashed.max(axis=1), out=high)
    return np.stack([low, high], axis=1)


def _bands(signature: np.ndarray) -> np.ndarray:
    values = signature.reshape(-1, 2 * BAND_FUNCTIONS).astype(np.uint64)
    key = np.arange(1, len(values) + 1, dtype=np.uint64)
    for column in values.T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key


def _profiles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for part in slices(batch):
        sizes, digests, bands, sketches = [], [], [], []
        for shingles in shingle_sets(part["text"], SHINGLE_WORDS):
            sizes.append(len(shingles))
            if not len(shingles):
                digests.append(None), bands.append(None), sketches.append(None)
                continue
            spread = mix(shingles + np.uint64(1))
            digests.append(np.array([shingles.sum(), spread.sum()], dtype=np.uint64).tobytes())
            signature = min_max_signature(shingles)
            bands.append(_bands(signature).view(np.int64))
            sketches.append((signature >> np.uint32(24)).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
            ["doc_id", "n_shingles", "digest", "bands", "sketch"])


def _confirm(words: int, similarity: int):
    """Keep the pairs that are similar enough; rows come sorted, each group's hub first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, hub_set = None, None
        for batch in batches:
            for part in slices(batch):
                found = []
                for hub, block, doc, shingles in zip(
                        part["hub"].to_pylist(), part["block"].to_pylist(), part["doc_id"].to_pylist(),
                        shingle_sets(part["text"], words)):
                    if doc == hub:
                        group, hub_set = (hub, block), shingles
                    elif group == (hub, block):
                        shared = len(np.intersect1d(hub_set, shingles, assume_unique=True))
                        if 100 * shared >= similarity * (len(hub_set) + len(shingles) - shared):
                            found.append((hub, doc))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)],
                                                     ["a", "b"])
    return run


def confirmed(pairs: DataFrame, docs: DataFrame, words: int = SHINGLE_WORDS,
              similarity: int = MIN_SIMILARITY) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets reach the similarity.

    A hub with many partners is compared in blocks of bounded size, each of
    which gets the hub's text once.  Texts that no pair names are not brought together.
    """
    sizes = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    members = (pairs.join(sizes, "a")
               .select(F.col("a").alias("hub"), F.expr("pmod(xxhash64(b), blocks)").alias("block"),
                       F.col("b").alias("doc_id")))
    hubs = members.select("hub", "block", F.col("hub").alias("doc_id")).distinct()
    wanted = stored(members.union(hubs), "pairs")
    texts = likely_in(texts_of(docs), wanted, "doc_id").join(wanted, "doc_id")
    return (texts.repartition("hub", "block")
            .sortWithinPartitions("hub", "block", F.col("doc_id") != F.col("hub"))
            .select("hub", "block", "doc_id", "text")
            .mapInArrow(_confirm(words, similarity), "a long, b long"))


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left set with every right set."""
    sets = left + right
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A shingle that only one set has is in no intersection.
    numbered = np.cumsum(times > 1) - 1
    shared = times[column] > 1
    owner, column = owner[shared], numbered[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(left), len(right)), dtype=np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [at, at + 4096])
        has = np.zeros((len(sets), 4096), dtype=np.float32)
        has[owner[a:b], column[a:b] - at] = 1
        total += has[:len(left)] @ has[len(left):].T
    return total


def _across(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Links between two blocks of a bucket whose ends are in different components."""
    block, ids = rows["block"].to_numpy(), rows["doc_id"].to_numpy()
    parts = rows["component"].to_numpy()
    sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(len(ids), -1)
    left, right = np.flatnonzero(block == key[1].as_py()), np.flatnonzero(block == key[2].as_py())
    likely = np.stack([(sketch[right] == sketch[i]).mean(axis=1) >= MIN_SKETCH for i in left]
                      or [np.zeros(len(right), dtype=bool)])
    likely &= (parts[left][:, None] != parts[right]) if len(left) else likely
    left, right = left[likely.any(axis=1)] if len(left) else left, right[likely.any(axis=0)]
    pairs = np.zeros((0, 2), dtype=np.int64)
    if len(left) and len(right):
        sets = {i: s for some in (left, right) for i, s in
                zip(some, shingle_sets(rows["text"].combine_chunks().take(pa.array(some)), SHINGLE_WORDS))}
        one, two = [sets[i] for i in left], [sets[i] for i in right]
        shared = overlaps(one, two)
        either = np.array([len(s) for s in one])[:, None] + np.array([len(s) for s in two]) - shared
        i, j = np.nonzero((100 * shared >= MIN_SIMILARITY * either) & (parts[left][:, None] != parts[right]))
        pairs = np.sort(np.stack([ids[left[i]], ids[right[j]]], axis=1), axis=1)
    return pa.table([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _links_across(members: DataFrame, profiles: DataFrame, found: DataFrame, docs: DataFrame) -> DataFrame:
    """Links within buckets whose members are still in different components."""
    placed = (members.join(found, members["doc_id"] == found["node"], "left")
              .select("band", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    mixed = (placed.groupBy("band")
             .agg(F.min("component").alias("low"), F.max("component").alias("high"),
                  F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("doc_id") % 2**40).alias("who"))
             # A bucket of two was settled when its least document was compared.
             .where("low < high and n > 2")
             # Buckets with the same members need one comparison.
             .groupBy("n", "who").agg(F.min("band").alias("band"))
             .select("band", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    dealt = (placed.join(mixed, "band")
             .withColumn("block", F.expr("pmod(xxhash64(doc_id), blocks)"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("band", F.least("block", "other").alias("one"),
                     F.greatest("block", "other").alias("two"), "block", "doc_id", "component"))
    return (dealt.join(profiles.select("doc_id", "sketch"), "doc_id").join(texts_of(docs), "doc_id")
            .groupBy("band", "one", "two").applyInArrow(_across, "a long, b long").distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document with its group of near duplicates.

    ``docs`` has a unique integer ``doc_id`` and ``text``; other columns are
    ignored.  Returns ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (least document reachable through links, itself included)
    and ``kept`` (whether the document is that least one).  Words are compared
    with A-Z folded.  A null, empty or blank text has no shingles and stays
    alone; a text of fewer than five words counts as one shingle; an empty
    table gives an empty result.
    """
    profiles = stored(in_arrow(texts_of(docs), _profiles,
                               "doc_id long, n_shingles long, digest binary, bands array<long>, "
                               "sketch binary"), "signatures")
    copies = (profiles.where("digest is not null").groupBy("digest")
              .agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")))
    repeated = copies.where("n > 1")
    folded = (profiles.select("doc_id", "digest").join(repeated, "digest")
              .where("doc_id > first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
    folded = stored(folded, "copies")

    distinct = profiles.where("n_shingles > 0").join(
        folded.select(F.col("b").alias("doc_id")), "doc_id", "left_anti")
    banded = distinct.select(F.explode("bands").alias("band"), "doc_id")
    buckets = (banded.groupBy("band").agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("n"))
               .where("n > 1").select("band", "a"))
    members = stored(banded.join(buckets, "band"), "buckets")
    pairs = members.where("doc_id > a").select("a", F.col("doc_id").alias("b")).distinct()
    links = stored(confirmed(pairs, docs), "links")
    found = components(links)

    across = _links_across(members.select("band", "doc_id"), profiles, found, docs)
    groups = components(links.union(across).union(folded))
    return (profiles.select("doc_id", "n_shingles")
            .join(groups, profiles["doc_id"] == groups["node"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
