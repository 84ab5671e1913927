"""Language and quality models on texts made up by the tests: held-out accuracy and odd texts."""

import random
import zlib

from tests.llm.rows import DOCS, sentence
from vigil.llm import language_id, quality_model
from vigil.llm.folds import held_out

LETTERS = {"aa": "abcdefg", "bb": "defghijk", "cc": "äöüabxyz"}


def fold(doc_id):
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 5 == 0


def language_rows():
    rng = random.Random(2)
    rows = []
    for i in range(300):
        lang = rng.choice(list(LETTERS))
        rows.append((i, sentence(rng, rng.randint(5, 80), LETTERS[lang]), lang, "s", 0, "t", 1, "r"))
    odd = [None, "", "123 !?", "  \n"]
    return rows, [(1000 + i, t, "aa", None, None, None, None, None) for i, t in enumerate(odd)]


def test_languages_of_held_out_texts(spark):
    rows, odd = language_rows()
    docs = spark.createDataFrame([*rows, *odd, (None, rows[0][1], None, None, None, None, None, None)], DOCS)
    model = language_id.train(docs.where(~held_out(docs["doc_id"])))
    found = {r["doc_id"]: r for r in language_id.identify(docs, model).collect()}
    assert all(r["held_out"] == fold(i) and 0 <= r["score"] <= 1 for i, r in found.items())
    unseen = [r for r in rows if fold(r[0])]
    assert sum(found[r[0]]["lang_pred"] == r[2] for r in unseen) >= 0.95 * len(unseen)
    assert all(found[r[0]]["lang_pred"] == "und" for r in odd)
    assert found[None]["lang_pred"] == rows[0][2]


def test_languages_without_labels_or_rows(spark):
    unlabelled = spark.createDataFrame([(1, "abc", None, "s", 3, "t", 1, "r")], DOCS)
    assert language_id.train(unlabelled) is None
    assert [tuple(r) for r in language_id.identify(unlabelled, None).select("lang_pred", "score").collect()] == [("und", 0.0)]
    assert language_id.identify(spark.createDataFrame([], DOCS), None).collect() == []


def quality_rows():
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(600):
        good = rng.random() < 0.7
        text = sentence(rng, rng.randint(20, 80))
        rows.append((i, text if good else text.upper().replace(" ", "!! "), "en", "s", 0, "t", 1, "r"))
        labels.append((i, int(good), 0))
    return rows, [*labels, (1, None, None), (None, 1, 1), (99999, 1, 0)]


def test_quality_of_held_out_texts(spark):
    rows, labels = quality_rows()
    docs = spark.createDataFrame([*rows, (700, None, *[None] * 6), (701, "", *[None] * 6), rows[0]], DOCS)
    model = quality_model.train(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    scored = quality_model.score(docs, model)
    assert scored.select("row.*").columns == docs.columns
    found = scored.select("row.doc_id", "held_out", "score", "predicted").collect()
    assert len(found) == len(rows) + 3
    truth = {i: q for i, q, _ in labels}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) and r["held_out"] == fold(r["doc_id"]) for r in found)
    unseen = [r for r in found if r["held_out"] and r["doc_id"] < 600]
    assert sum(r["predicted"] == truth[r["doc_id"]] for r in unseen) >= 0.95 * len(unseen)


def test_quality_without_labels_or_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = spark.createDataFrame([(1, "abc", None, "s", 3, "t", 1, "r")], DOCS)
    assert [r["score"] for r in quality_model.score(docs, quality_model.train(docs, labels)).collect()] == [0.5]
    empty = spark.createDataFrame([], DOCS)
    assert quality_model.score(empty, quality_model.train(empty, labels)).collect() == []
