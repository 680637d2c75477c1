"""Removing long passages that also occur earlier, by grouping stretches of text.

A window is a run of 20 words.  In a de Bruijn graph of the windows, most would
lie on paths without branches.  The graph is not built: to compare such paths
without walking them window by window, each document is cut where the least
five-word run (the minimizer) of its windows changes (after Chikhi et al.,
"Compacting de Bruijn graphs from sequencing data quickly and in low memory",
2016).  A stretch of windows with one minimizer is then one row, an
eighth of the windows, and equal windows always lie in stretches with equal
minimizers.

- A minimizer that occurs once has no repeated window.
- If all its stretches read the same, the path does not branch there: the first
  occurrence stays, and the others are repeats from end to end.
- Otherwise the stretches branch.  Only their windows are compared one by one,
  by where each first occurs.

A very common passage would bring all its stretches into one task.  Stretches with a very
common minimizer are therefore not brought together: they count as branching, and the first
places of very common windows are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolens.llm.tables import in_arrow, release_shuffles, stored, texts_of
from aerolens.llm.words import Words, _power_tables, ngrams, slices

WINDOW_WORDS = 20
MINIMIZER_WORDS = 5
COMMON = 1000                # a key is very common if it holds more than one in COMMON rows
SAMPLED = 0.02               # share of the documents in which common minimizers are looked for
POSITION_BITS = np.uint64(2**26 - 1)


def _least_run(runs: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` neighbouring runs, the index of the least; the first of equal ones."""
    best = (runs & ~POSITION_BITS) | np.arange(len(runs), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        best = np.minimum(best[:-step], best[step:])
        covered += step
    return (best & POSITION_BITS).astype(np.int64)


def _stretches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of windows that share the place of their minimizer."""
    for part in slices(batch):
        words = Words(part["text"])
        hashes, row = words.hashes(), words.row_of_word()
        if len(hashes) < WINDOW_WORDS:
            continue
        runs = ngrams(hashes, MINIMIZER_WORDS)
        least = _least_run(runs, WINDOW_WORDS - MINIMIZER_WORDS + 1)
        whole = row[:len(least)] == row[WINDOW_WORDS - 1:]
        starts = whole & np.append(True, (least[1:] != least[:-1]) | ~whole[:-1])
        ends = whole & np.append((least[1:] != least[:-1]) | ~whole[1:], True)
        first, last = np.flatnonzero(starts), np.flatnonzero(ends) + WINDOW_WORDS
        up, down = _power_tables(len(hashes) + 1)
        sums = np.append(np.uint64(0), np.cumsum(hashes * up[:len(hashes)], dtype=np.uint64))
        content = (sums[last] - sums[first]) * down[first]
        owner = row[first]
        yield pa.RecordBatch.from_arrays(
            [pa.array(runs[least[first]].view(np.int64)), pa.array(content.view(np.int64)),
             part["doc_id"].take(pa.array(owner)), pa.array(first - words.first[owner], pa.int32()),
             pa.array(last - first, pa.int32())],
            ["minimizer", "content", "doc_id", "start", "length"])


def _cut(words: Words, row: int, removed: np.ndarray) -> str:
    """A row's text without some of its words and the white space that follows them."""
    a, b = words.first[row], words.first[row + 1]
    starts = np.append(words.starts[a:b], words.rows[row + 1])
    edges = np.flatnonzero(np.diff(np.concatenate([[True], removed, [True]])))
    kept = [words.data[starts[i]:starts[j]].tobytes() for i, j in zip(edges[::2], edges[1::2])]
    return b"".join(kept).decode()


def _covered(n_words: int, spans: list[dict]) -> np.ndarray:
    covered = np.zeros(n_words, dtype=bool)
    for span in spans:
        covered[span["start"]:span["start"] + span["length"]] = True
    return covered


def _resolve(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut the repeats that are settled; list the windows of stretches that are not."""
    for part in slices(batch):
        words = Words(part["text"])
        windows = ngrams(words.hashes(), WINDOW_WORDS).view(np.int64)
        texts, counts, removed, starts, hashes = [], [], [], [], []
        for row, (text, spans) in enumerate(zip(part["text"].to_pylist(), part["spans"].to_pylist())):
            a, n = words.first[row], int(words.first[row + 1] - words.first[row])
            branching = [s for s in spans or [] if s["branches"]]
            gone = _covered(n, [s for s in spans or [] if not s["branches"]])
            at = [np.arange(s["start"], s["start"] + s["length"] - WINDOW_WORDS + 1) for s in branching]
            at = np.concatenate(at) if at else np.zeros(0, int)
            texts.append(_cut(words, row, gone) if gone.any() and not branching else text)
            counts.append(n)
            removed.append(int(gone.sum()))
            starts.append(at if branching else None)
            hashes.append(windows[a + at] if branching else None)
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
             pa.array(removed, pa.int64()), pa.array(starts, pa.list_(pa.int32())),
             pa.array(hashes, pa.list_(pa.int64())), part["spans"], part["others"]],
            ["doc_id", "text", "n_words", "n_removed", "starts", "hashes", "spans", "others"])


def _finish(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a branching document's settled repeats and its repeated windows."""
    for part in slices(batch):
        words = Words(part["text"])
        texts, removed = [], []
        for row, (spans, again) in enumerate(zip(part["spans"].to_pylist(), part["again"].to_pylist())):
            n = int(words.first[row + 1] - words.first[row])
            gone = _covered(n, [s for s in spans if not s["branches"]]
                            + [{"start": at, "length": WINDOW_WORDS} for at in again or []])
            texts.append(_cut(words, row, gone) if gone.any() else part["text"][row].as_py())
            removed.append(int(gone.sum()))
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.array(texts, pa.string()), part["n_words"],
             pa.array(removed, pa.int64()), part["others"]], ["doc_id", "text", "n_words", "n_removed", "others"])


def _stretches_of(docs: DataFrame) -> DataFrame:
    return in_arrow(texts_of(docs), _stretches,
                    "minimizer long, content long, doc_id long, start int, length int")


def _common_minimizers(docs: DataFrame) -> list[int]:
    """Minimizers of more than one in COMMON stretches of a sample, so fewer than COMMON.

    They only decide how stretches are compared; the result is the same for any choice.
    """
    counts = stored(_stretches_of(docs.sample(SAMPLED, seed=8)).groupBy("minimizer")
                    .agg(F.count(F.lit(1)).alias("n")), "minimizers")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return [r.minimizer for r in counts.where((F.col("n") >= 20) & (F.col("n") * COMMON > total)).collect()]


def _repeated_windows(windows: DataFrame, total: int) -> DataFrame:
    """The windows (``doc_id``, ``start``) whose ``hash`` also occurs earlier."""
    first = (windows.groupBy("hash").agg(F.min(F.struct("doc_id", "start")).alias("first"),
                                         F.count(F.lit(1)).alias("n")).where("n > 1"))
    is_common = F.col("n") * COMMON > total
    common = F.broadcast(first.where(is_common))
    found = (windows.join(common, "hash")
             .unionByName(windows.join(common, "hash", "left_anti").join(first.where(~is_common), "hash")))
    return found.where(F.struct("doc_id", "start") != F.col("first")).select("doc_id", "start")


def remove_repeated_spans(docs: DataFrame, others: list[str] | None = None) -> DataFrame:
    """Remove each word inside a 20-word window that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further up in the
    same document.  Windows are compared as they stand in the input.  ``docs``
    has a unique integer ``doc_id`` and ``text``; other columns are ignored.
    Returns ``doc_id``, ``text`` (what is left, with its white space; unchanged
    where nothing is removed), ``n_words`` (before) and ``n_removed``.  Null
    texts and texts under 20 words stay as they are.  ``others`` names further
    columns to return, as fields of a column ``others``; they travel with the text.
    An empty table gives an empty result.
    """
    carried = docs.where("doc_id is not null").select("doc_id", "text", F.struct(
        *[F.col(c) for c in others]).alias("others") if others else F.lit(None).cast("int").alias("others"))
    common = F.col("minimizer").isin(_common_minimizers(docs))
    stretches = _stretches_of(docs).withColumn("common", common).withColumn(
        "minimizer", F.when(F.col("common"), F.xxhash64("minimizer", "doc_id")).otherwise(F.col("minimizer")))
    group = Window.partitionBy("minimizer")
    order = group.orderBy("doc_id", "start")
    repeats = (stretches.withColumn("nth", F.rank().over(order))
               .withColumn("branches", F.col("common") | (F.min("content").over(group) != F.max("content").over(group)))
               .where("branches or nth > 1"))
    spans = repeats.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "length", "branches")).alias("spans"))
    kind = carried.schema["others"].dataType
    columns = [T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
               T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    found = [T.StructField("starts", T.ArrayType(T.IntegerType())), T.StructField("hashes", T.ArrayType(T.LongType())),
             T.StructField("spans", spans.schema["spans"].dataType)]
    resolved = release_shuffles(stored(in_arrow(
        carried.join(spans, "doc_id", "left"), _resolve,
        T.StructType([*columns, *found, T.StructField("others", kind)])), "spans"))

    windows = (resolved.where("starts is not null")
               .select("doc_id", F.explode(F.arrays_zip("hashes", "starts")).alias("w"))
               .select("doc_id", F.col("w.hashes").alias("hash"), F.col("w.starts").alias("start")))
    total = resolved.where("starts is not null").agg(F.sum(F.size("starts"))).first()[0] or 0
    again = (_repeated_windows(windows, total)
             .groupBy("doc_id").agg(F.collect_list("start").alias("again")))
    finished = in_arrow(resolved.where("starts is not null").select("doc_id", "text", "n_words", "spans", "others")
                        .join(again, "doc_id", "left"), _finish, T.StructType([*columns, T.StructField("others", kind)]))
    result = resolved.where("starts is null").select(*finished.columns).union(finished)
    return result if others else result.drop("others")
