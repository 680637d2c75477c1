"""Quality filtering with a learned decision list.

Statistics of each text are compared with labels to learn an ordered list of
rules by sequential covering: a rule grows one threshold at a time while that
raises its precision on one part of the labelled rows, is pruned on the other
part, and removes the rows it covers before the next rule is grown.  The list
becomes one ``CASE WHEN`` expression, which a reader can check by eye.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.llm.tables import in_arrow, least_hashed, texts_of
from aerolens.llm.words import Words, ngrams, slices, text_bytes

LABELLED_ROWS = 50_000       # bound on the labelled rows that rules are learned from
MIN_WORDS = 50
MAX_REPEAT_SHARE = 50        # in hundredths of the words
SYMBOLS = np.zeros(256, dtype=np.int64)
SYMBOLS[list(b"#*$%&|<>")] = 1

#: What rules compare with thresholds, as expressions over the statistics.
FEATURES = {
    "words": "n_words",
    "letters_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "upper_case": "n_upper / greatest(word_chars, 1)",
    "most_common_word": "top_word / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    threshold: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        values = rows[self.feature]
        return values >= self.threshold if self.at_least else values < self.threshold

    def expression(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.threshold if self.at_least else value < self.threshold


Rule = tuple[Condition, ...]


def covers(rule: Rule, rows: dict[str, np.ndarray]) -> np.ndarray:
    held = np.ones(len(next(iter(rows.values()))), dtype=bool)
    for condition in rule:
        held &= condition.holds(rows)
    return held


def _gain(bad: float, good: float, bad_before: float, good_before: float) -> float:
    """How much purer a condition makes a rule, times the low-quality rows it keeps."""
    if not bad:
        return 0.0
    return bad * (np.log2(bad / (bad + good)) - np.log2(bad_before / (bad_before + good_before)))


def _grow(rows: dict[str, np.ndarray], low: np.ndarray) -> Rule:
    rule: Rule = ()
    held = np.ones(len(low), dtype=bool)
    while (held & ~low).any() and len(rule) < 4:
        best, choice = 0.0, None
        bad, good = (held & low).sum(), (held & ~low).sum()
        for feature, values in rows.items():
            for threshold in np.unique(np.quantile(values[held], np.linspace(0, 1, 65))):
                for at_least in (True, False):
                    condition = Condition(feature, at_least, float(threshold))
                    kept = held & condition.holds(rows)
                    gain = _gain((kept & low).sum(), (kept & ~low).sum(), bad, good)
                    if gain > best:
                        best, choice = gain, condition
        if choice is None:
            break
        rule += (choice,)
        held &= choice.holds(rows)
    return rule


def _precision(rule: Rule, rows: dict[str, np.ndarray], low: np.ndarray) -> float:
    held = covers(rule, rows)
    return ((held & low).sum() + 0.5) / (held.sum() + 1)


def learn_rules(rows: dict[str, np.ndarray], low: np.ndarray, min_precision: float = 0.9,
                max_rules: int = 12) -> list[Rule]:
    """An ordered list of rules that mark low-quality rows.

    Every third row is kept aside to prune each rule's last conditions.  The
    search ends when a new rule is less precise than ``min_precision``.
    """
    rules: list[Rule] = []
    prune = np.arange(len(low)) % 3 == 0
    left = np.ones(len(low), dtype=bool)
    while len(rules) < max_rules and (left & low & ~prune).any():
        grow_rows = {k: v[left & ~prune] for k, v in rows.items()}
        prune_rows = {k: v[left & prune] for k, v in rows.items()}
        rule = _grow(grow_rows, low[left & ~prune])
        shorter = [rule[:n] for n in range(1, len(rule) + 1)]
        if not shorter:
            break
        rule = max(shorter, key=lambda r: _precision(r, prune_rows, low[left & prune]))
        held = covers(rule, rows) & left
        if (held & low).sum() < 3 or (held & low).sum() < min_precision * held.sum():
            break
        rules.append(rule)
        left &= ~held
    return rules


def low_quality(rules: list[Rule]) -> Column:
    """The decision list as one expression: the number of the first rule that holds, or null."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        held = F.lit(True)
        for condition in rule:
            held = held & condition.expression()
        verdict = F.when(held, F.lit(number)).otherwise(verdict)
    return verdict


def _repeat_words(runs: np.ndarray, n_words: int) -> int:
    """Words inside any three-word run that occurs at least twice."""
    _, where, counts = np.unique(runs, return_inverse=True, return_counts=True)
    again = counts[where] > 1
    covered = np.zeros(n_words, dtype=bool)
    for k in range(3):
        covered[k:k + len(again)] |= again
    return int(covered.sum())


def _statistics(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
             "n_upper", "top_word"]
    for part in slices(batch):
        data, rows = text_bytes(part["text"])
        words = Words(part["text"])
        hashes = words.hashes()
        runs = ngrams(hashes, 3)
        total = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[rows])
        # A code point starts at every byte but the continuation bytes 0x80-0xBF.
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        word_points = np.concatenate([[0], np.cumsum(points[words.ends] - points[words.starts])])
        columns = {"n_words": np.diff(words.first), "word_chars": np.diff(word_points[words.first]),
                   "n_symbols": total(SYMBOLS[data]), "n_upper": total((data >= 65) & (data <= 90))}
        more = {name: np.zeros(part.num_rows, np.int64) for name in names if name not in columns}
        for i, text in enumerate(part["text"].to_pylist()):
            a, b = words.first[i], words.first[i + 1]
            if a == b:
                continue
            more["n_repeat_words"][i] = _repeat_words(runs[a:max(a, b - 2)], b - a)
            more["top_word"][i] = np.unique(hashes[a:b], return_counts=True)[1].max()
            lines = [line for line in text.encode().split(b"\n") if line.split(None, 1)]
            more["n_lines"][i] = len(lines)
            more["n_dup_lines"][i] = len(lines) - len(set(lines))
        columns |= more
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], *(pa.array(columns[n], pa.int64()) for n in names)], ["doc_id", *names])


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over every whole text, one row per document.

    ``n_words``; ``word_chars`` (code points in words); ``n_symbols``
    (``#*$%&|<>``); ``n_dup_lines`` (lines with a word that equal an earlier
    line); ``n_repeat_words`` (words in three-word runs found at least twice);
    ``n_lines``; ``n_upper`` (letters A-Z); ``top_word`` (occurrences of the
    commonest word).  A null or blank text has zeros.
    """
    return in_arrow(texts_of(docs), _statistics,
                    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                    "n_repeat_words long, n_lines long, n_upper long, top_word long")


def base_failed() -> Column:
    """Texts that fail whatever the labels say: too short, or mostly repeated runs."""
    return F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_SHARE} * n_words")


def judge_quality(statistics: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``rule`` and ``kept`` to a table of text statistics.

    ``labels`` has ``doc_id`` and ``quality`` (0 marks low quality; null is no
    label).  Rules are learned from at most LABELLED_ROWS labelled rows, chosen
    by a hash, as far as they pass the base checks.  ``rule`` is the number of the
    first rule that holds, null if none does or if nothing is labelled.
    """
    judged = statistics.withColumn("base_failed", base_failed())
    labelled = labels.where("doc_id is not null and quality is not null")
    chosen = (labelled.join(F.broadcast(least_hashed(labelled, LABELLED_ROWS, 10)), "doc_id")
              .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    values = [F.expr(e).cast("double").alias(n) for n, e in FEATURES.items()]
    # Of repeated rows one counts, so no more rows than were chosen reach the driver.
    rows = (judged.where("not base_failed").join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id").agg(F.min(F.struct("quality", *values)).alias("row"))
            .orderBy(F.xxhash64("doc_id", F.lit(10)), "doc_id").select("row.*").toPandas())
    rules = []
    if len(rows):
        rules = learn_rules({n: rows[n].to_numpy() for n in FEATURES}, rows["quality"].to_numpy() == 0)
    return (judged.withColumn("rule", low_quality(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
