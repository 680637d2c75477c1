"""Toxicity scores that see through disguised spelling.

A disguised word such as ``1d.i0t`` or ``looooser`` is treated as a plain word
sent through a noisy channel.  Its characters span a lattice: a digit or symbol
may stand for a letter or be a separator, a repeated letter may be dropped, and
single characters in a row may hide a word.  Viterbi decoding picks the reading
that a character model, counted over all documents, finds most likely.  The
restored words are then scored with a classifier learned from labels.
"""

from __future__ import annotations

import functools
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.llm.tables import in_arrow, least_hashed, stored, texts_of
from aerolens.llm.words import LOWER, Words, mix, slices, text_bytes

TRAIN_DOCUMENTS = 8000       # bound on the labelled documents the classifier is fitted on
MAX_TERMS = 2000             # bound on the terms that the classifier weighs: those that tell most
PREFIXES = (4, 5, 6, None)   # bytes of a word that make a term; None is all of it
LONGEST = 24                 # letters of a disguised word; only longer ones may be missed
PIECE, OVERLAP = 192, 2 * LONGEST    # characters of a long disguised run that are decoded at once
LETTERS = 28                 # a-z, 0 for a word's edge, 27 for any other letter

#: Letters that a digit or symbol is written for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou"}
SEPARATORS = ".-_*~'/ "
CLOSING = ".,;:!?"

_is_letter = np.zeros(256, dtype=bool)
_is_letter[97:123] = True
_is_sign = np.zeros(256, dtype=bool)
_is_sign[[ord(c) for c in {*STANDS_FOR, *SEPARATORS, *string.punctuation}]] = True
_is_lone = _is_letter.copy()
_is_lone[[ord(c) for c in STANDS_FOR]] = True
_is_punctuation = np.zeros(256, dtype=bool)
_is_punctuation[[ord(c) for c in string.punctuation]] = True
_is_closing = np.zeros(256, dtype=bool)
_is_closing[[ord(c) for c in CLOSING]] = True
_code = np.zeros(256, dtype=np.int64)
_code[97:123] = np.arange(1, 27)
_code[128:] = 27


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(LETTERS**3, dtype=np.int64)
    for batch in batches:
        for part in slices(batch):
            data, _ = text_bytes(part["text"])
            codes = np.concatenate([[0, 0], _code[LOWER[data]], [0]])
            counts += np.bincount((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:],
                                  minlength=LETTERS**3)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["letters", "n"])


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log probability of each letter after two others, counted over all documents."""
    counts = np.zeros(LETTERS**3)
    for row in (docs.select("text").mapInArrow(_count_letters, "letters long, n long")
                .groupBy("letters").agg(F.sum("n").alias("n")).collect()):
        counts[row.letters] = row.n
    counts = counts.reshape(LETTERS, LETTERS, LETTERS)
    after_one = counts.sum(axis=0) + 0.1
    after_one /= after_one.sum(axis=1, keepdims=True)
    return np.log((counts + 5 * after_one) / (counts.sum(axis=2, keepdims=True) + 5))


def readings(sign: str, before: str) -> list[tuple[str, float]]:
    """The letters that a written character may stand for ("" for none), with log chances."""
    options = [(sign, -0.1)] if sign.isalpha() else []
    letters = STANDS_FOR.get(sign, "")
    options += [(c, -0.5 - np.log(len(letters))) for c in letters]
    if sign in SEPARATORS or not options:
        options.append(("", -0.5))
    elif sign == before:
        options.append(("", -1.0))
    return options


def _decode(written: str, model: np.ndarray) -> str:
    """The likeliest reading of a disguised run, A-Z folded.

    A blank stands for each separator, and a capital for each letter read from
    a sign other than a digit.
    """
    code = lambda c: ord(c) - 96 if "a" <= c <= "z" else 27
    paths = {(0, 0): (0.0, "")}
    before = ""
    for sign in written.lower():
        options = readings(sign, before)
        reached: dict = {}
        for (a, b), (belief, text) in paths.items():
            for letter, chance in options:
                state = (b, code(letter)) if letter else (a, b)
                total = belief + chance + (model[a, b, code(letter)] if letter else 0)
                if state not in reached or total > reached[state][0]:
                    shown = letter if sign.isalnum() else letter.upper() or " "
                    reached[state] = (total, text + shown)
        paths, before = reached, sign
    return max((belief + model[a, b, 0], text) for (a, b), (belief, text) in paths.items())[1]


def restore(written: str, model: np.ndarray) -> str:
    """The likeliest plain word behind a disguised one, A-Z folded."""
    return _decode(written, model).replace(" ", "").lower()


def _hidden_words(reading: str) -> list[str]:
    """What may be a word in a reading: from each start to each kind of end.

    A word starts or ends at a separator or at a sign, which may be a letter or
    a separator.  A spelled-out word goes on to a wider gap or the end, or ends
    at any letter if the next word follows without a wider gap.
    """
    found = {}
    for start in re.finditer(r"(?<![^A-Z ])[^ ]", reading):
        rest = reading[start.start():]
        for end in ("$", "  ", " ", "(?<=.)[A-Z]"):
            found[re.split(end, rest, maxsplit=1)[0].replace(" ", "").lower()] = True
        spelled = re.match("(?:[^ ] )*", rest)[0][:2 * LONGEST:2].lower()
        found |= {spelled[:n]: True for n in range(3, len(spelled) + 1)}
    return [word for word in found if len(word) > 1]


def _disguised(words: Words) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Runs of words (first, one past last) that may be one disguised word."""
    data = words.data
    letter, sign = _is_letter[data], _is_sign[data]
    odd = np.zeros(len(data) + 1, dtype=np.int64)
    if len(data) > 2:
        inner = letter[2:] & sign[1:-1] | letter[2:] & (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2])
        # "$tupid": a sign that stands for a letter may also come first.
        odd[3:] = np.cumsum(inner)
    has_letter = np.concatenate([[0], np.cumsum(letter)])
    flagged = (odd[words.ends] > odd[np.minimum(words.starts + 1, words.ends)])
    flagged &= has_letter[words.ends] > has_letter[words.starts]
    size = words.ends - words.starts
    # "s c u m!": a closing mark may follow a single character.
    lone = ((size == 1) | (size == 2) & _is_closing[data[words.ends - 1]]) & _is_lone[data[words.starts]]
    row = words.row_of_word()
    runs = [(i, i + 1) for i in np.flatnonzero(flagged).tolist()]
    starts = np.flatnonzero(lone & ~np.append(False, lone[:-1] & (row[1:] == row[:-1]))[:len(lone)])
    for i in starts.tolist():
        j = i
        while j < len(lone) and lone[j] and row[j] == row[i]:
            j += 1
        if j - i >= 3 and has_letter[words.ends[j - 1]] > has_letter[words.starts[i]]:
            runs.append((i, j))
    return runs, row


def _trim(words: Words) -> np.ndarray:
    """Take punctuation off both ends of every word; returns which words have anything else."""
    kept = np.flatnonzero(~_is_punctuation[words.data])
    first, last = np.searchsorted(kept, words.starts), np.searchsorted(kept, words.ends) - 1
    some = first <= last
    words.starts[some], words.ends[some] = kept[first[some]], kept[last[some]] + 1
    return some


def restored_terms(texts: pa.Array, model: np.ndarray, memory: dict[str, list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms (words and their beginnings) of the restored texts, and each term's row."""
    words = Words(texts, fold_case=True)
    runs, row = _disguised(words)
    hidden = np.zeros(len(row), dtype=bool)
    found, owner = [], []
    for i, j in runs:
        written = words.data[words.starts[i]:words.ends[j - 1]].tobytes().decode()
        hidden[i:j] = True
        for at in range(0, max(1, len(written) - OVERLAP), PIECE - OVERLAP):
            piece = written[at:at + PIECE]
            if piece not in memory:
                if len(memory) > 200_000:
                    memory.clear()
                memory[piece] = _hidden_words(_decode(piece.rstrip(CLOSING), model))
            found += memory[piece]
            owner += [row[i]] * len(memory[piece])
    plain = _trim(words) & ~hidden
    extra = Words(pa.array(found, pa.large_string()))
    owners = np.array(owner, dtype=np.int64)[extra.row_of_word()]
    terms = [mix(h[k] + np.uint64(p or 0)) for p in PREFIXES
             for h, k in ((words.hashes(p), plain), (extra.hashes(p), slice(None)))]
    return np.concatenate(terms), np.concatenate([row[plain], owners] * len(PREFIXES))


@dataclass
class ToxicityModel:
    letters: np.ndarray
    terms: np.ndarray        # sorted hashes
    weights: np.ndarray
    bias: float

    @functools.cached_property
    def memory(self) -> dict[str, list[str]]:
        return {}

    def scores(self, texts: pa.Array) -> np.ndarray:
        sums = np.full(len(texts), self.bias)
        if len(self.terms):
            terms, row = restored_terms(texts, self.letters, self.memory)
            at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
            hit = self.terms[at] == terms
            # A term counts once per text.
            once = np.unique(row[hit] * np.int64(len(self.terms)) + at[hit])
            np.add.at(sums, once // len(self.terms), self.weights[once % len(self.terms)])
        return 1 / (1 + np.exp(-sums))


def _document_terms(letters: np.ndarray):
    memory: dict[str, list[str]] = {}

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in slices(batch):
            terms, row = restored_terms(part["text"], letters, memory)
            order = np.argsort(row, kind="stable")
            cuts = np.searchsorted(row[order], np.arange(part.num_rows + 1))
            sets = [np.unique(terms[order[a:b]]).view(np.int64) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["toxic"], pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "toxic", "terms"])
    return run


def telling_terms(documents: DataFrame, toxic: int, clean: int) -> DataFrame:
    """The terms that are commoner in toxic documents; ``documents`` has ``toxic`` and ``terms``."""
    counts = (documents.select("toxic", F.explode("terms").alias("term")).groupBy("term")
              .agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good")))
    odds = F.log((F.col("bad") + 0.5) / (toxic + 1)) - F.log((F.col("good") + 0.5) / (clean + 1))
    return (counts.where("bad >= 3").withColumn("odds", odds).where("odds > 1")
            .orderBy(F.desc(F.col("odds") * F.sqrt("bad")), "term").limit(MAX_TERMS).select("term"))


def weigh(x: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression: a weight per column of ``x``, and the bias."""
    y, weights, speed = toxic.astype(np.float32), np.zeros(x.shape[1], np.float32), 0.0
    level, level_speed = float(np.log((toxic.sum() + 0.5) / ((~toxic).sum() + 0.5))), 0.0
    if not x.size:
        return weights, level
    step = 4.0 / max(1.0, float((x.sum(axis=1) + 1).mean()) * 4)
    for _ in range(400):
        error = 1 / (1 + np.exp(-(x @ weights + level))) - y
        speed = 0.9 * speed - step * (error @ x / np.sqrt(len(y) * np.maximum(1, x.sum(axis=0))) + 1e-4 * weights)
        level_speed = 0.9 * level_speed - step * float(error.mean())
        weights, level = weights + speed, level + level_speed
    return weights, level


def learn_toxicity(docs: DataFrame, labels: DataFrame, letters: np.ndarray) -> ToxicityModel:
    """Fit the classifier on at most TRAIN_DOCUMENTS labelled documents.

    Terms are taken from the texts and counted where they lie.  Of each document, only
    those of its terms that the classifier weighs reach the driver.
    """
    known = labels.where("doc_id is not null and toxic is not null")
    chosen = (known.join(F.broadcast(least_hashed(known, TRAIN_DOCUMENTS, 2)), "doc_id")
              .groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic")))
    texts = (texts_of(docs).join(F.broadcast(chosen), "doc_id")
             .groupBy("doc_id").agg(F.min(F.struct("toxic", "text")).alias("row")).select("doc_id", "row.*"))
    documents = stored(in_arrow(texts, _document_terms(letters), "doc_id long, toxic boolean, terms array<long>"), "terms")
    n = documents.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    terms = np.sort(np.array([r.term for r in telling_terms(documents, *n).collect()], dtype=np.int64).view(np.uint64))
    weighed = F.array_intersect("terms", F.lit(terms.view(np.int64)).cast("array<long>"))
    rows = documents.select("doc_id", "toxic", weighed.alias("terms")).orderBy("doc_id").collect()
    x = np.zeros((len(rows), len(terms)), dtype=np.float32)
    for held, row in zip(x, rows):
        held[np.searchsorted(terms, np.array(row.terms, dtype=np.int64).view(np.uint64))] = 1
    weights, bias = weigh(x, np.array([r.toxic for r in rows], dtype=bool))
    return ToxicityModel(letters, terms, weights.astype(np.float64), bias)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text between 0 and 1; higher means likelier toxic.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``toxic`` (0, 1 or null for no label).  At most TRAIN_DOCUMENTS labelled
    documents, chosen by a hash, fit the classifier.  Returns ``doc_id`` and
    ``score``.  A null or blank text gets the score of a text without any toxic
    term; without labels every score is 0.5.  Repeated rows get equal scores, and an
    empty table gives an empty result.
    """
    model = learn_toxicity(docs, labels, letter_model(docs))

    def score(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in slices(batch):
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(model.scores(part["text"]))],
                                             ["doc_id", "score"])

    return in_arrow(texts_of(docs), score, "doc_id long, score double")
