"""Language, toxicity and quality models: held-out accuracy and exact statistics."""

import itertools
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerolens.llm import queries
from aerolens.llm.language import codewords, identify_languages
from aerolens.llm.quality_rules import judge_quality, learn_rules, text_statistics
from aerolens.llm.tables import least_hashed
from aerolens.llm.toxicity import LETTERS, letter_model, readings, restore, restored_terms, score_toxicity


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def _labels(spark, folder):
    return spark.read.parquet(f"{folder}/labels.parquet")


def test_codewords_differ():
    for classes in (2, 4, 7, 30):
        codes = codewords(classes)
        apart = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
        assert min(apart) >= max(1, codes.shape[1] // 4)


def test_held_out_languages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null")
    found = queries.document_languages(spark, folder).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_texts_without_a_language(documents, odd_texts):
    docs = documents(odd_texts, lang=["en", None] * 5)
    rows = {r.doc_id: r.lang_pred for r in identify_languages(docs, docs).collect()}
    assert [rows[i] for i in (0, 1, 2, 8)] == ["und"] * 4 and rows[3] == rows[7] == "en"
    assert {r.lang_pred for r in identify_languages(docs, docs.limit(0)).collect()} == {"und"}
    assert identify_languages(docs.limit(0), docs).collect() == []


def test_disguised_words_are_restored(spark, folder):
    model = letter_model(spark.read.parquet(f"{folder}/documents.parquet"))
    # Disguised spellings made up for the test.
    for written in ("1d10t", "i.d.i.o.t", "idiooooot", "i d i o t"):
        assert restore(written, model) == "idiot"
    assert restore("tr4sh", model) == "trash"


def test_disguised_words_in_spaced_runs(spark, folder):
    model = letter_model(spark.read.parquet(f"{folder}/documents.parquet"))
    # Disguised spellings made up for the test.
    spaced = " ".join("the" * 20) + "  i d i o t  " + " ".join("that" * 20)
    terms, row = restored_terms(pa.array(["idiot", spaced, "you are a i d i o t"]), model, {})
    assert set(terms[row == 0]) & set(terms[row == 1]) & set(terms[row == 2])


def test_disguised_words_reach_the_classifier(spark, folder):
    model = letter_model(spark.read.parquet(f"{folder}/documents.parquet"))
    # Disguised spellings made up for the test.
    written = ["1 d 1 0 t", "i d 1 o t", "see, 1 d 1 0 t!", "y o u i d i o t g o", "you_are_an_1d10t", "what.an.idiot",
               "idiot.you.are", "you+are+an+idiot", "_".join(["word"] * 20 + ["1d10t"] + ["word"] * 20)]
    terms, row = restored_terms(pa.array(["idiot", *written, "1 2 3 4 5", "what.a.day"]), model, {})
    found = [set(terms[row == 0]) <= set(terms[row == i + 1]) for i in range(len(written) + 2)]
    assert found == [True] * len(written) + [False] * 2


def _likeliest(written, model):
    """The best of all readings of a word, each scored on its own."""
    code = lambda c: ord(c) - 96 if "a" <= c <= "z" else 27
    best = None
    for choice in itertools.product(*(readings(c, b) for b, c in zip(" " + written, written))):
        word = "".join(letter for letter, _ in choice)
        codes = [0, 0, *map(code, word), 0]
        belief = sum(chance for _, chance in choice) + sum(model[t] for t in zip(codes, codes[1:], codes[2:]))
        best = max(best or (belief, word), (belief, word))
    return best[1]


def test_decoder_finds_the_likeliest_reading():
    # Spellings and a letter model made up for the test.
    model = np.log(np.random.default_rng(5).dirichlet(np.ones(LETTERS), (LETTERS, LETTERS)))
    for written in ("1d10t", "a.b*c", "$$77", "loooser", "x", "é1!", "(*)|a", "b--b"):
        assert restore(written, model) == _likeliest(written, model)


def test_punctuation_and_edges_hide_no_word(spark, folder):
    model = letter_model(spark.read.parquet(f"{folder}/documents.parquet"))
    # Words and disguises made up for the test.
    same = ["scum!!", "(scum),", "\"scum\"", "s c u m ."]
    terms, row = restored_terms(pa.array(["scum", *same, "!!", "cow", "c o w"]), model, {})
    sets = [set(terms[row == i]) for i in range(8)]
    assert all(sets[0] <= s for s in sets[1:5]) and not sets[5] and sets[6] <= sets[7]
    plain, _ = restored_terms(pa.array(["environmentalist"]), model, {})
    for before in range(120, 200, 9):
        run = "_".join(["x" * before, *"environmentalist", "y" * 99])
        assert set(plain) <= set(restored_terms(pa.array([run]), model, {})[0])


def test_a_sample_is_bounded_and_repeatable(spark):
    rows = spark.range(20_000).select((F.col("id") % 10_000).alias("doc_id"))
    ids = [r.doc_id for r in least_hashed(rows, 500, 3).collect()]
    assert 200 < len(set(ids)) == len(ids) <= 500
    assert ids == [r.doc_id for r in least_hashed(rows.repartition(7), 500, 3).collect()]
    assert least_hashed(rows.where("doc_id < 5"), 500, 3).count() == 5


def test_repeated_rows_and_long_texts(documents):
    # Made-up texts; one is longer than what is read at a time.
    texts = ["the cat sat on the mat"] * 3 + ["le chat dort sur le lit"] * 3 + ["the cat sat on it " * 150_000]
    docs = documents(texts, lang=["en"] * 3 + ["fr"] * 3 + [None])
    docs = docs.union(docs)
    found = identify_languages(docs, docs).select("doc_id", "lang_pred").collect()
    assert sorted(map(tuple, found)) == sorted([(i, "fr" if i in (3, 4, 5) else "en") for i in range(7)] * 2)
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 6, (F.col("doc_id") < 3).cast("int")).alias("toxic"))
    scores = {tuple(r) for r in score_toxicity(docs, labels).collect()}
    assert {i for i, score in scores if score >= 0.5} == {0, 1, 2, 6} and len(scores) == 7


def test_held_out_toxicity(spark, folder):
    rows = (queries.toxicity_scores(spark, folder).where("held_out")
            .join(_labels(spark, folder).where("toxic is not null"), "doc_id").toPandas())
    toxic = rows.toxic == 1
    assert (rows.predicted[toxic] == 1).mean() > 0.85
    assert (rows.predicted[~toxic] == 1).mean() < 0.01


def test_toxicity_without_labels_or_texts(documents, odd_texts):
    docs = documents(odd_texts)
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    assert {r.score for r in score_toxicity(docs, labels).collect()} == {0.5}
    assert score_toxicity(docs.limit(0), labels).collect() == []


def _counts(text):
    words = (text or "").encode().split()
    again = set()
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    for i, run in enumerate(runs):
        if runs.count(run) > 1:
            again |= {i, i + 1, i + 2}
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(again))


def test_statistics(documents, odd_texts):
    texts = [t for t in odd_texts if len(t or "") < 100] + ["a b c\na b c\n\nd #", "a b a b a b", "é| é| é| é|"]
    rows = text_statistics(documents(texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in rows] == [_counts(t) for t in texts]


def test_held_out_quality(spark, folder):
    rows = (queries.document_quality(spark, folder).where("not base_failed").where(queries.held_out())
            .join(_labels(spark, folder).where("quality is not null"), "doc_id").toPandas())
    assert (rows.kept == (rows.quality == 1)).mean() > 0.98


def test_rules_find_a_conjunction():
    rng = np.random.default_rng(0)
    rows = {"a": rng.random(3000), "b": rng.random(3000)}
    low = (rows["a"] > 0.7) & (rows["b"] < 0.3)
    rules = learn_rules(rows, low)
    assert {c.feature for c in rules[0]} == {"a", "b"}


def test_quality_without_labels(documents, odd_texts):
    docs = documents(odd_texts)
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("quality"))
    judged = judge_quality(text_statistics(docs), labels).collect()
    assert all(r.rule is None and r.kept != r.base_failed for r in judged)
