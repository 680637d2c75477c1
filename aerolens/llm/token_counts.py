"""Token counts by rank-synchronous merging of symbol arrays.

Byte-pair encoding merges neighbouring symbols, best-ranked pair first.  Here
the distinct pre-tokens of many texts lie end to end in one array of symbols;
in every step each pre-token merges its own best pair, all at once, until none
has a pair left.  The symbols that survive are the tokens.  The vocabulary
comes from a ``sentencepiece`` BPE model; the counts equal that library's.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.llm.tables import in_arrow, texts_of
from aerolens.llm.words import slices

SPACE = "▁"
NONE = np.int32(2**31 - 1)
CACHED_WORDS = 500_000


class PairMerger:
    """Merge ranks of a vocabulary, and counts of the symbols left after merging."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        plain = [i for i in range(self.model.get_piece_size()) if not (
            self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i)
            or self.model.is_unused(i))]
        score = {self.model.id_to_piece(i): self.model.get_score(i) for i in plain}
        letters = {c for piece in score for c in piece}
        self.symbols = {s: i for i, s in enumerate([*score, *sorted(letters - score.keys())])}
        ranks = {s: r for r, s in enumerate(sorted(set(score.values()), reverse=True))}
        pairs, self.alone = {}, {c for c in ("\n", "\t") if not any(c in p for p in score)}
        early = np.zeros(len(self.symbols), dtype=bool)
        tied = {s for s, group in itertools.groupby(sorted(score.values())) if len(list(group)) > 1}
        for piece, value in score.items():
            early[self.symbols[piece]] = value in tied
        for piece, value in score.items():
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                if left in self.symbols and right in self.symbols:
                    pairs[self.symbols[left] << 32 | self.symbols[right]] = (ranks[value],
                                                                           self.symbols[piece])
                for part in (left, right):
                    if len(part) > 1 and part in score and score[part] < value:
                        early[self.symbols[part]] = True
        #: Pieces after which a better pair may appear: these merge one at a time.
        self.early = early
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        found = np.array([pairs[k] for k in self.keys.tolist()], dtype=np.int32).reshape(-1, 2)
        self.ranks, self.merged = found[:, 0].copy(), found[:, 1].copy()
        #: Tokens that a symbol stands for: a letter outside the vocabulary falls back to bytes.
        self.weight = np.array([1 if s in score else len(s.encode()) for s in self.symbols])
        #: White space starts a pre-token if no piece has it after another letter.
        inner = any(SPACE in piece.lstrip(SPACE) for piece in score)
        walls = "".join(map(re.escape, sorted(self.alone)))
        self.split = re.compile(r"(?s).+" if inner else
                                f"{SPACE}*[^{SPACE}{walls}]+|{SPACE}+" + (f"|[{walls}]" if walls else ""))

    def count(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each pre-token."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = "".join(words)
        known = [self.symbols.get(c, -1) for c in text]
        symbol = np.array(known, dtype=np.int64)
        owner = np.repeat(np.arange(len(words)), lengths)
        counts = np.zeros(len(words), dtype=np.int64)
        missing = np.flatnonzero(symbol < 0)
        np.add.at(counts, owner[missing], [len(text[i].encode()) for i in missing])
        while len(symbol) > 1 and len(self.keys):
            joined = (symbol[:-1] << 32) | symbol[1:]
            joined[(owner[:-1] != owner[1:]) | (symbol[:-1] < 0) | (symbol[1:] < 0)] = -1
            at = np.minimum(np.searchsorted(self.keys, joined), len(self.keys) - 1)
            rank = np.append(np.where(self.keys[at] == joined, self.ranks[at], NONE), NONE)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(first, len(owner)))
            best = np.repeat(np.minimum.reduceat(rank, first), sizes)
            done = best == NONE
            hit = np.flatnonzero((rank == best) & ~done)
            # Of hits side by side only every second can merge; some pieces merge at their first hit only.
            run = np.flatnonzero(np.append(True, (np.diff(hit) > 1) | (np.diff(owner[hit]) > 0)))
            nth = np.arange(len(hit)) - np.repeat(run, np.diff(np.append(run, len(hit))))
            leading = np.append(True, np.diff(owner[hit]) > 0) if len(hit) else np.zeros(0, bool)
            into = self.merged[at[hit]] if len(hit) else hit
            single = np.maximum.reduceat(self.early[into], np.flatnonzero(leading)) if len(hit) else leading
            single = np.repeat(single, np.diff(np.append(np.flatnonzero(leading), len(hit))))
            go = (nth % 2 == 0) & (~single | leading)
            symbol[hit[go]] = into[go]
            keep = ~done
            gone = np.flatnonzero(done & (symbol >= 0))
            counts += np.bincount(owner[gone], self.weight[symbol[gone]], len(words)).astype(np.int64)
            keep[hit[go] + 1] = False
            symbol, owner = symbol[keep], owner[keep]
        left = symbol >= 0
        return counts + np.bincount(owner[left], self.weight[symbol[left]], len(words)).astype(np.int64)


@functools.lru_cache(maxsize=2)
def _merger(model_file: str) -> tuple[PairMerger, dict[str, int]]:
    return PairMerger(model_file), {}


def tokens_in(texts: list[str], model_file: str) -> list[int]:
    """Number of tokens of each text, without begin or end tokens."""
    merger, known = _merger(model_file)
    found = [merger.split.findall(t) for t in merger.model.normalize(texts)] if texts else []
    new = list(set(itertools.chain.from_iterable(found)).difference(known))
    if len(known) + len(new) > CACHED_WORDS:
        known.clear()
        new = list(set(itertools.chain.from_iterable(found)))
    known.update(zip(new, merger.count(new).tolist()))
    return [sum(map(known.__getitem__, words)) for words in found]


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Token counts of every whole text.

    ``model_file`` is a ``sentencepiece`` BPE model at the same path on every
    machine.  Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more tokens than ``limit``).  Strings of special tokens
    inside a text are ordinary text.  A null text counts as empty: no tokens.
    """
    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in slices(batch, size=1 << 22):
            texts = pc.fill_null(part["text"], "")
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pc.binary_length(texts).cast(pa.int64()),
                 pa.array(tokens_in(texts.to_pylist(), model_file), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    counted = in_arrow(texts_of(docs), count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
