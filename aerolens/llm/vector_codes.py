"""Short codes for vectors: product quantization with pivots that save distances.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry in a small codebook of its position.  Codebooks are learned by
rounds of assigning parts and averaging.  All arithmetic on vectors is in
integers, so results agree on every cluster.

Assigning uses pivots (LAESA; Mico, Oncina, Vidal, 1994).  The distance of every
part to a few fixed points is measured once and stored.  In each round only the
codebook entries are measured against those points: by the triangle inequality the
difference of the two distances is a lower bound for the distance of part and entry.
Entries are tried from the least bound up, until the bound exceeds the best distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.llm.tables import stored

SCALE = 4096                 # a component x becomes the integer floor(SCALE * x)
PIVOTS = 4
LARGEST = 2.0**17            # larger components would overflow squared distances
SLACK = 1e-6                 # stored distances have single precision


@dataclass
class Codebooks:
    """Entries by part, entry and place in the part, and the fixed points, alike."""
    entries: np.ndarray
    pivots: np.ndarray

    def sha256(self) -> str:
        """A digest of all entries' decimal components, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Euclidean distances of every point to every other one."""
    return np.sqrt(((points[:, None] - others[None]) ** 2).sum(axis=2))


def nearest(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each point's nearest entry (the first of equally near ones), its squared
    distance, and how many distances were worked out for all points."""
    known, given = to_pivots[:, :, None], distances(pivots, entries)[None]
    bounds = np.maximum(np.abs(known - given) - SLACK * (known + given), 0).max(axis=1)
    best = np.full(len(points), np.iinfo(np.int64).max)
    index = np.full(len(points), len(entries))
    left, worked = np.arange(len(points)), 0
    for entry in np.argsort(bounds, axis=1, kind="stable").T:
        left = left[bounds[left, entry[left]] ** 2 <= best[left]]
        if not len(left):
            break
        tried = entry[left]
        squared = ((points[left] - entries[tried]) ** 2).sum(axis=1)
        better = (squared < best[left]) | ((squared == best[left]) & (tried < index[left]))
        best[left[better]], index[left[better]] = squared[better], tried[better]
        worked += len(left)
    return index, best, worked


def _matrix(batch: pa.RecordBatch, column: str, parts: int, kind: type) -> np.ndarray:
    """A column of equally long lists as an array by row, part and place."""
    return batch.column(column).flatten().to_numpy().astype(kind).reshape(batch.num_rows, parts, -1)


def _assigned(batch: pa.RecordBatch, books: Codebooks) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts, their entries and their squared distances."""
    parts = len(books.entries)
    values = _matrix(batch, "components", parts, np.int64)
    known = _matrix(batch, "to_pivots", parts, np.float64)
    found = [nearest(values[:, p], known[:, p], books.entries[p], books.pivots[p]) for p in range(parts)]
    return values, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _measured(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = _matrix(batch, "components", len(pivots), np.int64)
                known = np.concatenate([distances(values[:, p], pivots[p]) for p in range(len(pivots))], axis=1)
                ends = np.arange(batch.num_rows + 1, dtype=np.int32) * known.shape[1]
                lists = pa.ListArray.from_arrays(ends, pa.array(known.ravel().astype(np.float32)))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "to_pivots"])
    return run


def _totals(books: Codebooks):
    """Sums of the parts at each entry, one set for each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books.entries), np.zeros(books.entries.shape[:2], dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                values, index, _ = _assigned(batch, books)
                for p in range(len(sums)):
                    np.add.at(sums[p], index[:, p], values[:, p])
                    np.add.at(counts[p], index[:, p], 1)
        part, entry, place = (x.ravel() for x in np.indices(sums.shape))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x.astype(np.int64)) for x in (part, entry, place, sums.ravel(), counts[part, entry])],
            ["part", "entry", "place", "total", "n"])
    return run


def _coded(books: Codebooks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, index, squared = _assigned(batch, books)
                code = ["".join(f"{i:02x}" for i in row) for row in index.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["label"], pa.array(code), pa.array(squared.sum(axis=1))],
                    ["vec_id", "label", "code", "error"])
    return run


def encode_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16,
                   rounds: int = 6) -> tuple[DataFrame, Codebooks | None]:
    """Learn codebooks from all vectors, and code every vector with them.

    ``vectors`` has ``vec_id``, ``embedding`` (an array of numbers) and ``label``;
    other columns are ignored.  Returns a table of ``vec_id``, ``label``,
    ``code`` (two hexadecimal digits for each part) and ``error`` (squared
    distance between the vector and what its code stands for), and the codebooks.

    The codebooks start as the vectors with the ``entries`` least ids, or as all
    of them if there are fewer; of rows that share an id, the least vector counts.  An
    entry that no part is nearest to stays as it is.  Left out are rows without an
    id, without a vector, or with a component that is null, not finite, or
    131,072 or more in size, and vectors of another length than that of the least
    id.  That length must be a multiple of ``parts``.  Without any vector the table is
    empty and there are no codebooks.  Repeated rows are coded alike.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    whole = (vectors.where(F.col("vec_id").isNotNull() & usable & (F.size("embedding") > 0))
             .select("vec_id", "label", F.transform(
                 "embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("components")))
    ids = [r[0] for r in whole.select("vec_id").distinct().orderBy("vec_id").limit(entries).collect()]
    if not ids:
        return spark.createDataFrame([], "vec_id long, label int, code string, error long"), None
    first = whole.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("components")).orderBy("vec_id")
    start = [r[1] for r in first.collect()]
    length = len(start[0])
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    start = np.array([v for v in start if len(v) == length], dtype=np.int64)
    books = start.reshape(len(start), parts, -1).transpose(1, 0, 2)
    pivots = books[:, :PIVOTS]

    same_length = whole.where(F.size("components") == length)
    label = vectors.schema["label"].dataType.simpleString()
    measured = stored(same_length.mapInArrow(
        _measured(pivots), f"vec_id long, label {label}, components array<int>, to_pivots array<float>"), "vectors")
    for _ in range(rounds):
        totals = (measured.mapInArrow(_totals(Codebooks(books, pivots)),
                                      "part long, entry long, place long, total long, n long")
                  .groupBy("part", "entry", "place").agg(F.sum("total"), F.sum("n")))
        books = books.copy()
        # As many rows as the codebooks have components.
        for part, entry, place, total, n in totals.collect():
            if n:
                books[part, entry, place] = total // n
    final = Codebooks(books, pivots)
    return measured.mapInArrow(_coded(final), f"vec_id long, label {label}, code string, error long"), final
