"""Packing tokenized documents into training sequences by best-two-fit.

A sequence is filled greedily with the longest documents that fit.  Then its
shortest document gives way to two unpacked ones if they fill the gap that it
leaves more tightly (Friesen and Langston, "Analysis of a compound bin packing
algorithm", 1991).  Only lengths matter for this, and there are no more
distinct lengths than tokens in a sequence, so the packing is worked out once on
counts by length: a fill that has been found is repeated while counts last.
Spark then numbers the documents of each length and looks up their places.
"""

from __future__ import annotations

import functools
import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerolens.llm.running import running_total
from aerolens.llm.tables import in_arrow, stored, texts_of
from aerolens.llm.words import slices

SEQUENCE_TOKENS = 2048
CACHED_WORDS = 700_000


@functools.lru_cache(maxsize=2)
def _tokenizer(path: str) -> tuple[Tokenizer, dict[bytes, bytes]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path), {}


def token_bytes(texts: list[bytes], tokenizer_file: str) -> list[bytes]:
    """Each text's token ids as little-endian 32-bit numbers, without special tokens.

    The tokenizer must split at white space and drop it, so that each distinct
    word is tokenized once and looked up after that.
    """
    tokenizer, known = _tokenizer(tokenizer_file)
    # Folding A-Z first saves words, but must not turn other text into a special token's string.
    split = [(t if b"<|" in t else t.lower()).split() for t in texts]
    new = list(set(itertools.chain.from_iterable(split)).difference(known))
    if len(known) + len(new) > CACHED_WORDS:
        known.clear()
        new = list(set(itertools.chain.from_iterable(split)))
    plain = [w for w in new if w.isalpha() and w.islower()]
    rest = list(set(new).difference(plain))
    # A word of letters a-z passes normalizing and splitting unchanged, so its merges suffice.
    ids = [[t.id for t in tokenizer.model.tokenize(w.decode())] for w in plain]
    coded = tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False)
    ids += [e.ids for e in coded]
    flat = np.fromiter(itertools.chain.from_iterable(ids), "<u4").tobytes()
    ends = (4 * np.cumsum([len(i) for i in ids], dtype=np.int64)).tolist()
    known.update((word, flat[a:b]) for word, a, b in zip(plain + rest, [0, *ends], ends))
    return [b"".join(map(known.__getitem__, words)) for words in split]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = 0) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id``, and cut those longer than a sequence.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``
    (of the ids as little-endian unsigned 32-bit numbers).
    """
    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in slices(batch):
            texts = [t or b"" for t in part["text"].cast(pa.binary()).to_pylist()]
            rows = []
            for doc, ids in zip(part["doc_id"].to_pylist(), token_bytes(texts, tokenizer_file)):
                ids += end_id.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return in_arrow(texts_of(docs), cut,
                    "doc_id long, piece int, start long, length long, ids_crc32 long")


def _fill(counts: np.ndarray, capacity: int) -> list[int]:
    """Lengths for one sequence, from the lengths that still have documents."""
    left, fill, gap = counts.copy(), [], capacity

    def longest(limit: int) -> int:
        """The greatest length up to ``limit`` that has a document left, or 0."""
        found = np.flatnonzero(left[:limit + 1])
        return int(found[-1]) if len(found) else 0

    while gap and (length := longest(gap)):
        times = min(int(left[length]), gap // length)
        left[length] -= times
        fill += [length] * times
        gap -= length * times
    if gap and fill:
        small = fill[-1]
        room = gap + small
        lengths = np.flatnonzero(left[:room])
        at_most = np.maximum.accumulate(np.where(left[:room + 1] > 0, np.arange(room + 1), 0))
        partner = at_most[room - lengths]
        partner[(partner == lengths) & (left[lengths] < 2)] = 0
        total = np.where(partner > 0, lengths + partner, 0)
        if len(total) and total.max() > small:
            best = int(total.argmax())
            fill[-1:] = [int(lengths[best]), int(partner[best])]
    return fill


def fills(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """How many sequences get which lengths, for all documents.

    ``counts[n]`` is the number of documents of ``n`` tokens.  Each fill is
    repeated until one of its lengths runs out, so the number of fills depends
    on the number of lengths, not of documents.
    """
    left, result = counts.copy(), []
    while left.any():
        fill = _fill(left, capacity)
        lengths, each = np.unique(fill, return_counts=True)
        times = int((left[lengths] // each).min())
        left[lengths] -= times * each
        result.append((times, fill))
    return result


def _places(found: list[tuple[int, list[int]]]) -> pd.DataFrame:
    """Where the documents of each length go: runs of ranks, their first sequence and offset."""
    rows, sequence, used = [], 0, {}
    for times, fill in found:
        offset = 0
        for length in fill:
            rank = used.get(length, 0)
            rows.append((length, rank, sequence, offset))
            used[length] = rank + times
            offset += length
        sequence += times
    places = pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"], dtype="int64")
    return places.sort_values(["length", "rank"], ignore_index=True)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table of pieces.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and
    is read several times.  Sequences are filled without gaps from offset 0,
    and every piece is in exactly one.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    places = _places(fills(counts, capacity))
    span = np.int64(2**40)          # more than the documents of any one length
    keys = (places["length"] * span + places["rank"]).to_numpy()
    sequence, offset = places["sequence"].to_numpy(), places["offset"].to_numpy()
    rank = places["rank"].to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, before: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy() * span + before.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + before.to_numpy() - rank[at],
                             "offset": offset[at]})

    ranked = running_total(pieces, "length", F.lit(1), ["doc_id", "piece"])
    return (ranked.withColumn("place", place("length", "before"))
            .select(*pieces.columns, "place.sequence_id", "place.offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize whole documents and pack them into sequences of ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text``; ``tokenizer_file`` is a ``tokenizers``
    file at the same path on every machine.  A null or empty text is one piece
    that holds only the end token.  Repeated rows are packed as often as they
    occur.  An empty table gives no pieces.
    """
    return pack(stored(token_pieces(docs, tokenizer_file, capacity), "pieces"), capacity)
