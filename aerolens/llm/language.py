"""Language identification with error-correcting output codes.

Each language gets a codeword of bits.  One linear classifier over hashed byte
trigrams predicts each bit, so a text's language is the codeword nearest to
the predicted bits, where every bit weighs as much as its classifier is
certain (loss-based decoding; Allwein et al., 2000).  A text whose two nearest
codewords are about equally far is flagged as ambiguous.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.llm.tables import in_arrow, least_hashed, texts_of
from aerolens.llm.words import LOWER, slices, text_bytes

FEATURES = 2048
TRAIN_DOCUMENTS = 4000       # bound on the labelled documents the classifiers are fitted on
UNDETERMINED = "und"
AMBIGUOUS = 0.6


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray        # one row of -1 and 1 per language
    weights: np.ndarray      # (features, bits)
    bias: np.ndarray


def codewords(classes: int) -> np.ndarray:
    """Codewords that differ in about half of their bits.

    Up to seven classes get the exhaustive code, whose columns are all the ways
    to split the classes in two; more classes get seeded random columns.
    """
    if classes <= 7:
        columns = np.arange(2 ** max(0, classes - 1) - 1)
        bits = columns[None, :] >> np.arange(classes - 1)[:, None] & 1
        return np.vstack([np.ones(len(columns), int), 2 * bits - 1]).astype(np.float32)
    length = 15 + int(10 * np.log2(classes))
    return np.random.default_rng(classes).choice([-1, 1], (classes, length)).astype(np.float32)


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigrams of a column's bytes, and each row's first and one-past-last trigram."""
    data, rows = text_bytes(texts)
    low = LOWER[data].astype(np.uint32)
    grams = (low[:-2] * np.uint32(0x9E3779B1) ^ low[1:-1] * np.uint32(0x85EBCA77)
             ^ low[2:] * np.uint32(0xC2B2AE3D)) if len(low) > 2 else low[:0]
    grams = (grams * np.uint32(0x27D4EB2F)) >> np.uint32(21)
    return grams, np.minimum(rows[:-1], len(grams)), np.clip(rows[1:] - 2, 0, len(grams))


def _has_letter(texts: pa.Array) -> np.ndarray:
    data, rows = text_bytes(texts)
    low = LOWER[data]
    ascii_letters = np.concatenate([[0], np.cumsum((low >= 97) & (low <= 122))])
    found = ascii_letters[rows[1:]] > ascii_letters[rows[:-1]]
    for i in np.flatnonzero(~found):
        found[i] = any(map(str.isalpha, texts[i].as_py() or ""))
    return found


def _shares(texts: pa.Array) -> np.ndarray:
    """Each row's share of every feature among its trigrams."""
    grams, first, end = _trigrams(texts)
    return np.stack([np.bincount(grams[a:b], minlength=FEATURES) / max(1, b - a)
                     for a, b in zip(first, end)]).astype(np.float32)


def _one_line(doc_id: int, text: str) -> str:
    """One line with a letter from anywhere in a text, chosen by a hash; without any, the text."""
    lines = [line for line in text.split("\n") if any(map(str.isalpha, line))]
    return min(lines, key=lambda line: zlib.crc32(f"{doc_id}:{line}".encode()), default=text)


def _examples(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """What the classifiers learn from: the features of each whole text and of a line of it, compressed."""
    for part in slices(batch):
        lines = [_one_line(i, t) for i, t in zip(part["doc_id"].to_pylist(), part["text"].to_pylist())]
        both = zip(_shares(part["text"]), _shares(pa.array(lines, pa.large_string())))
        packed = [zlib.compress(b"".join(sorted(row.tobytes() for row in rows)), 1) for rows in both]
        yield pa.RecordBatch.from_arrays([part["doc_id"], part["lang"], pa.array(packed, pa.binary())],
                                         ["doc_id", "lang", "shares"])


def fit(packed: list[bytes], languages: list[str], ridge: float = 1e-3) -> LanguageModel:
    """Fit one ridge classifier per code bit to documents with their languages.

    ``packed`` holds each document's two examples as :func:`_examples` makes them.
    """
    languages = [lang for lang in languages for _ in range(2)]
    names = sorted(set(languages))
    codes = codewords(len(names))
    number = {name: i for i, name in enumerate(names)}
    labels = np.array([number[lang] for lang in languages], dtype=int)
    # Every language weighs the same, however many of its documents are labelled.
    weight = (1 / np.maximum(1, np.bincount(labels, minlength=len(names))))[labels]
    weight /= weight.sum()
    # Sums are added up in blocks, so that only a block is held unpacked.
    gram, mean = np.zeros((FEATURES, FEATURES)), np.zeros(FEATURES)
    moment = np.zeros((FEATURES, codes.shape[1]))
    for at in range(0, len(labels), 1000):
        part = slice(at, at + 1000)
        rows = b"".join(map(zlib.decompress, packed[at // 2:at // 2 + 500]))
        x = np.frombuffer(rows, np.float32).reshape(-1, FEATURES).astype(np.float64)
        weighted = x * weight[part, None]
        gram += x.T @ weighted
        mean += weighted.sum(axis=0)
        moment += weighted.T @ codes[labels[part]]
    offset = weight @ codes[labels]
    for row, value in zip(gram, mean):
        row -= value * mean
    gram[np.diag_indices(FEATURES)] += ridge * np.trace(gram) / FEATURES + 1e-12
    w = np.linalg.solve(gram, moment - np.outer(mean, offset))
    return LanguageModel(names, codes, w.astype(np.float32), (offset - mean @ w).astype(np.float32))


def decode(margins: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codeword with the least loss for each row of bit margins, and its share of belief."""
    loss = np.stack([np.maximum(0, 1 - margins * code).sum(axis=1) for code in codes], axis=1)
    belief = np.exp(-8 * (loss - loss.min(axis=1, keepdims=True)) / max(1, codes.shape[1]))
    return loss.argmin(axis=1), belief.max(axis=1) / belief.sum(axis=1)


def learn_languages(labelled: DataFrame) -> LanguageModel | None:
    """Fit the classifiers on at most TRAIN_DOCUMENTS labelled documents; None if there are none.

    Texts become features where they lie: two rows of FEATURES numbers per document, most of
    them 0, reach the driver compressed, however long its text is.
    """
    known = labelled.where("doc_id is not null and lang is not null and text is not null")
    chosen = (known.join(F.broadcast(least_hashed(known, TRAIN_DOCUMENTS, 4)), "doc_id")
              .groupBy("doc_id").agg(F.min(F.struct("lang", "text")).alias("row")).select("doc_id", "row.*"))
    found = in_arrow(chosen, _examples, "doc_id long, lang string, shares binary").toArrow()
    found = found.sort_by("doc_id")
    if not found.num_rows:
        return None
    return fit(found["shares"].to_pylist(), found["lang"].to_pylist())


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict every document's language from its whole text.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; at most
    TRAIN_DOCUMENTS of its documents with a language fit the classifiers, each with its
    whole text and with one of its lines.  Returns
    ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.  A text
    that is null or has no letter is ``und`` with score 0; so is every text
    when nothing is labelled.  Other columns are ignored.
    """
    model = learn_languages(labelled)

    def predict(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in slices(batch):
            n = part.num_rows
            known = _has_letter(part["text"]) & (model is not None)
            best, score = np.zeros(n, int), np.zeros(n)
            if model is not None:
                grams, first, end = _trigrams(part["text"])
                counts = np.maximum(0, end - first)
                sums = np.zeros((n, model.weights.shape[1]), dtype=np.float64)
                for i in np.flatnonzero(counts):
                    seen = np.bincount(grams[first[i]:end[i]], minlength=FEATURES)
                    sums[i] = seen.astype(np.float32) @ model.weights
                best, score = decode(sums / np.maximum(1, counts)[:, None] + model.bias, model.codes)
            names = [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
            score = np.where(known, score, 0.0)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(names, pa.string()), pa.array(score, pa.float64()),
                 pa.array(known & (score < AMBIGUOUS))], ["doc_id", "lang_pred", "score", "ambiguous"])

    return in_arrow(texts_of(docs), predict,
                    "doc_id long, lang_pred string, score double, ambiguous boolean")
