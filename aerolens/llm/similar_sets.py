"""Documents that share nearly all their word n-grams, by PartEnum signatures.

Two sets are linked if their Jaccard similarity reaches a bound, so their sizes are close
and few elements are in only one of them.  Sizes are cut into bands such that
linked sets lie in one band or in neighbouring ones.  For each pair of bands the number of
differing elements has a limit ``k``.  All possible elements are divided into groups by their
hash, and each group into smaller cells.  By the pigeonhole principle some group holds at most a known
share of the ``k`` differences, so all its cells but that many agree.  A set therefore
has one signature for every choice of cells in every group, and linked sets
always share one (Arasu, Ganti, Kaushik, "Efficient exact set-similarity joins", 2006).

No link is missed.  Sets that share a signature are compared on all their n-grams:

1. Equal sets count as one.
2. Every set is compared with the least document of each of its buckets.
3. Where a bucket's documents still are in several components, short sketches tell which of
   them may be linked: the number of cells in which two sets differ is at most the number of
   elements in which they do.  Documents that may be linked, directly or through others, form a
   cluster, whatever buckets they share, so each text is sent to one cluster only.
4. In each cluster, the documents outside its largest component are compared with all others, in
   blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.llm.components import components
from aerolens.llm.near_duplicates import confirmed, overlaps
from aerolens.llm.tables import in_arrow, join_counted, likely_in, release_shuffles, stored, texts_of
from aerolens.llm.words import mix, shingle_sets, slices

COVERED = 10                 # elements that a signature should cover, so that few others share it
PASSES = 4                   # parts of the signatures that are brought together one after another
BLOCK_SHINGLES = 2**21       # shingles that one side of a block comparison holds, about
BLOCK = 1024                 # documents that it holds at most


@dataclass(frozen=True)
class Scheme:
    """How one pair of bands is signed: groups, cells in each, and cells left out."""
    groups: int
    cells: int
    left_out: int

    def signatures(self) -> int:
        return self.groups * comb(self.cells, self.left_out)

    def covered(self, size: int) -> float:
        return size * (self.cells - self.left_out) / (self.cells * self.groups)

    def choices(self) -> np.ndarray:
        """One row per choice of cells: 1 for those that count."""
        rows = np.ones((comb(self.cells, self.left_out), self.cells), dtype=np.uint64)
        for row, out in zip(rows, combinations(range(self.cells), self.left_out)):
            row[list(out)] = 0
        return rows


def scheme_for(differences: int, least_size: int) -> Scheme:
    """The fewest signatures that cover enough elements of the smallest sets, or else the widest."""
    options = [Scheme(-(-(differences + 1) // (out + 1)), out + more, out)
               for out in range(min(differences, 3) + 1) for more in range(1, 5 if out else 2)]
    wide = [s for s in options if s.covered(least_size) >= COVERED]
    return min(wide, key=Scheme.signatures) if wide else max(options, key=lambda s: s.covered(least_size))


@lru_cache(None)
def band_start(band: int, similarity: int) -> int:
    """The least size in a band; a linked set is at most ``100 / similarity`` times as large."""
    return 1 if band == 0 else 100 * band_start(band - 1, similarity) // similarity + 1


@lru_cache(None)
def _signing(band: int, similarity: int) -> tuple[int, np.ndarray, np.uint64]:
    """For sets of a band and the one below it: groups, choices of cells, and a seed."""
    largest = band_start(band + 1, similarity) - 1
    differences = 2 * largest * (100 - similarity) // (100 + similarity)
    scheme = scheme_for(differences, band_start(max(band - 1, 0), similarity))
    return scheme.groups, scheme.choices(), mix(np.array([band + 1], dtype=np.uint64))[0]


def signatures(shingles: np.ndarray, similarity: int) -> np.ndarray:
    """The signatures of a set of sorted distinct hashes, for its band and for the next one."""
    band = 0
    while band_start(band + 1, similarity) <= len(shingles):
        band += 1
    sums, found = _sums(shingles), []
    for at in (band, band + 1):
        groups, choices, seed = _signing(at, similarity)
        cells = _cells(shingles, sums, groups * choices.shape[1]).reshape(groups, -1)
        values = (cells @ choices.T).ravel()
        found.append(mix(values + mix(np.arange(len(values), dtype=np.uint64) + seed)))
    return np.concatenate(found)


def _sums(shingles: np.ndarray) -> np.ndarray:
    return np.append(np.uint64(0), np.cumsum(mix(shingles + np.uint64(1)), dtype=np.uint64))


def _cells(shingles: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    """A sum for each of ``n`` ranges of the hash.  Sorted, the elements of a range are neighbours."""
    edges = np.arange(1, n, dtype=np.uint64) * np.uint64((2**64 - 1) // n)
    cuts = np.concatenate([[0], np.searchsorted(shingles, edges), [len(shingles)]])
    return sums[cuts[1:]] - sums[cuts[:-1]]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One byte for each of some ranges of the hash, about half as many as there are elements."""
    n = 2 ** max(4, (len(shingles) // 2).bit_length())
    return _cells(shingles, _sums(shingles), n).astype(np.uint8)


def may_be_linked(one: list[bytes], two: list[bytes], sizes_one: np.ndarray, sizes_two: np.ndarray,
                  similarity: int) -> np.ndarray:
    """Whether sketches differ in no more cells than linked sets could differ in elements."""
    n = min(map(len, one + two))
    # Neighbouring cells add up to one cell of a coarser sketch.
    left, right = (np.stack([np.frombuffer(s, np.uint8).reshape(n, -1).sum(axis=1, dtype=np.uint8) for s in some])
                   for some in (one, two))
    differ = np.stack([(right != row).sum(axis=1) for row in left])
    return differ * (100 + similarity) <= (sizes_one[:, None] + sizes_two) * (100 - similarity)


def _profiles(words: int, similarity: int):
    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in slices(batch):
            sizes, digests, signed, sketches = [], [], [], []
            for shingles in shingle_sets(part["text"], words):
                some = len(shingles) > 0
                sizes.append(len(shingles))
                digests.append(np.array([shingles.sum(), mix(shingles + np.uint64(1)).sum()]).tobytes() if some else None)
                signed.append(signatures(shingles, similarity).view(np.int64) if some else np.zeros(0, np.int64))
                sketches.append(sketch(shingles).tobytes() if some else None)
            parts = [pa.array([s[s % PASSES == k] for s in signed], pa.list_(pa.int64())) for k in range(PASSES)]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(sketches, pa.binary()), *parts],
                ["doc_id", "n_shingles", "digest", "sketch", *(f"signatures_{k}" for k in range(PASSES))])
    return run


def _across(words: int, similarity: int):
    def run(rows: pa.Table) -> pa.Table:
        """Links of different components between the two sides of a block; one for each pair of them."""
        first, component = rows["first"].to_numpy(), rows["component"].to_numpy()
        sets = shingle_sets(rows["text"].combine_chunks(), words)
        left, right = np.flatnonzero(first), np.flatnonzero(~first)
        links = np.zeros((0, 2), dtype=np.int64)
        if len(left) and len(right):
            one, two = [sets[i] for i in left], [sets[i] for i in right]
            shared = overlaps(one, two)
            either = np.array([len(s) for s in one])[:, None] + np.array([len(s) for s in two]) - shared
            i, j = np.nonzero((100 * shared >= similarity * either) & (component[left][:, None] != component[right]))
            pairs = np.sort(np.stack([component[left[i]], component[right[j]]], axis=1), axis=1)
            links = np.unique(pairs, axis=0)
        return pa.table([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])
    return run


def _clusters(similarity: int):
    def run(rows: pa.Table) -> pa.Table:
        """Documents of a block that may be linked across components, each with the least it may lead to."""
        first, component = rows["first"].to_numpy(), rows["component"].to_numpy()
        ids, sizes, sketches = rows["doc_id"].to_numpy(), rows["n_shingles"].to_numpy(), rows["sketch"].to_pylist()
        left, right = np.flatnonzero(first), np.flatnonzero(~first)
        if not len(left) or not len(right):
            return pa.table([pa.array([], pa.int64())] * 2, ["a", "b"])
        near = may_be_linked([sketches[i] for i in left], [sketches[i] for i in right], sizes[left], sizes[right], similarity)
        near &= component[left][:, None] != component[right]
        one, two, before = ids[left].copy(), ids[right].copy(), None
        while before != (before := (one.sum(), two.sum())):
            two = np.minimum(two, np.where(near, one[:, None], np.iinfo(np.int64).max).min(axis=0))
            one = np.minimum(one, np.where(near, two, np.iinfo(np.int64).max).min(axis=1))
        edges = np.concatenate([np.stack([one, ids[left]], axis=1), np.stack([two, ids[right]], axis=1)])
        edges = np.unique(edges[edges[:, 0] < edges[:, 1]], axis=0)
        return pa.table([pa.array(edges[:, 0]), pa.array(edges[:, 1])], ["a", "b"])
    return run


def _blocks(members: DataFrame, profiles: DataFrame, found: DataFrame) -> DataFrame:
    """Deal out the documents of groups that hold several components.

    A block (``bucket``, ``one``, ``two``) has on its first side documents outside the group's
    largest component, and on the other side any.  Groups of one component have no block.
    """
    placed = (members.join(found, members["doc_id"] == found["node"], "left")
              .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"))
              .join(profiles.select("doc_id", "n_shingles"), "doc_id"))
    parts = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"), F.max("n_shingles").alias("size"))
    width = F.least(F.lit(BLOCK), F.greatest(F.lit(1), F.floor(BLOCK_SHINGLES / F.max("size"))))
    apart = (parts.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), width.alias("width"))
             .where("main.n < n").select("bucket", F.col("main.component").alias("main"), F.ceil(F.col("n") / F.col("width")).alias("all"),
                                         F.ceil((F.col("n") - F.col("main.n")) / F.col("width")).alias("few")))
    dealt = placed.join(apart, "bucket")
    kept = ["bucket", "one", "two", "first", "doc_id", "component", "n_shingles"]
    one = (dealt.where("component != main").withColumn("one", F.expr("pmod(xxhash64(doc_id), few)"))
           .withColumn("two", F.explode(F.sequence(F.lit(0), F.col("all") - 1))).withColumn("first", F.lit(True)).select(kept))
    two = (dealt.withColumn("two", F.expr("pmod(xxhash64(doc_id), all)"))
           .withColumn("one", F.explode(F.sequence(F.lit(0), F.col("few") - 1))).withColumn("first", F.lit(False)).select(kept))
    return one.union(two)


def _links_across(members: DataFrame, profiles: DataFrame, found: DataFrame, docs: DataFrame,
                  words: int, similarity: int) -> DataFrame:
    """Links within buckets whose documents are still in different components."""
    blocks = _blocks(members, profiles, found).join(profiles.select("doc_id", "sketch"), "doc_id")
    near = components(blocks.groupBy("bucket", "one", "two").applyInArrow(_clusters(similarity), "a long, b long"))
    clusters = (near.select(F.col("component").alias("bucket"), F.col("node").alias("doc_id"))
                .union(near.select("component", "component").distinct()))
    # Once written, the blocks' size is known, and texts are shuffled only if there are many.
    blocks = stored(_blocks(clusters, profiles, found), "blocks")
    return (blocks.join(likely_in(texts_of(docs), blocks, "doc_id"), "doc_id")
            .groupBy("bucket", "one", "two").applyInArrow(_across(words, similarity), "a long, b long").distinct())


def _shared_buckets(signed: list[DataFrame]) -> DataFrame:
    """Signatures that several documents have, once for each set of documents.

    Gives the least and greatest document (``a``, ``b``) and the number of documents ``n``.
    """
    def once(buckets: DataFrame) -> DataFrame:
        return buckets.groupBy("n", "who", "a", "b").agg(F.min("bucket").alias("bucket"))

    found = [release_shuffles(stored(once(part.groupBy("bucket").agg(
        F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("doc_id") % 2**40).alias("who")).where("a < b")), "buckets")) for part in signed]
    return stored(once(reduce(DataFrame.union, found)), "buckets")


def similar_sets(docs: DataFrame, words: int = 3, similarity: int = 90) -> DataFrame:
    """One row per document with the group of documents that it is linked to.

    Two documents are linked if they share at least ``similarity`` hundredths of their
    distinct ``words``-word shingles, A-Z folded.  Returns ``doc_id``, ``n_shingles`` and
    ``component_id`` (the least document reachable through links, itself included).

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are ignored.  A
    null, empty or blank text has no shingles and stays alone; a text with fewer words than
    a shingle counts as one shingle.  Repeated rows get equal results.  An empty table gives
    an empty result.
    """
    profiles = stored(in_arrow(texts_of(docs), _profiles(words, similarity),
                               "doc_id long, n_shingles long, digest binary, sketch binary, "
                               + ", ".join(f"signatures_{k} array<long>" for k in range(PASSES))), "signatures")
    total = profiles.count()
    repeated = (profiles.where("digest is not null").groupBy("digest")
                .agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    folded = stored(join_counted(profiles.select("doc_id", "digest"), repeated, "digest", total)
                    .where("doc_id > a").select("a", F.col("doc_id").alias("b")), "copies")

    # Signatures take more room than texts, so a part of them is shuffled at a time.
    copies = folded.select(F.col("b").alias("doc_id"))
    signed = [profiles.where("n_shingles > 0").select("doc_id", f"signatures_{k}").join(copies, "doc_id", "left_anti")
              .select(F.explode(f"signatures_{k}").alias("bucket"), "doc_id") for k in range(PASSES)]
    shared = _shared_buckets(signed)
    several = [shared.where("n > 2").where(F.pmod("bucket", F.lit(PASSES)) == k).select("bucket", "a") for k in range(PASSES)]
    members = reduce(DataFrame.union, [
        release_shuffles(stored(likely_in(part, some, "bucket").join(some, "bucket"), "members"))
        for part, some in zip(signed, several)])
    pairs = (shared.where("n = 2").select("a", "b")
             .union(members.where("doc_id > a").select("a", F.col("doc_id").alias("b"))).distinct())
    links = release_shuffles(stored(confirmed(pairs, docs, words, similarity), "links"))

    across = _links_across(members.select("bucket", "doc_id"), profiles, stored(components(links), "found"),
                           docs, words, similarity)
    groups = components(links.union(across).union(folded))
    return (profiles.select("doc_id", "n_shingles").join(groups, profiles["doc_id"] == groups["node"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
