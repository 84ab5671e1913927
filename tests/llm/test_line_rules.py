"""Text counts against plain loops, and boilerplate told from copies."""

import random
import re
from collections import Counter

from tests.llm.rows import DOCS, documents, sentence
from vigil.llm.line_rules import COUNTS, cleaned_documents, judge, text_counts


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_text_counts():
    texts = [r[1] for r in documents()] + ["a b a b a b", "x\nx\n \ny\nx", "a b c d a b c", "é#é <|>\né#é <|>", "a a a", "a a a a"]
    for text in texts:
        assert text_counts((text or "").encode()) == plain_counts(text), text


def corpus():
    """Forty documents with a common notice, forty copies of one text, and one that is little but the notice."""
    rng = random.Random(4)
    notice = sentence(rng, 20)
    rows = [f"{notice} {i % 7}\n{sentence(rng, 60)}\n{sentence(rng, 20)}" for i in range(40)]
    rows += [f"{sentence(random.Random(9), 60)}\n{sentence(random.Random(8), 30)}"] * 40
    rows += ["\n".join([notice + " 1"] + [sentence(rng, 9)] + [notice + " 22"[:2]] * 2)]
    return notice, [(i, t, "en", "a", len(t), "t", 1, "r") for i, t in enumerate(rows)]


def test_boilerplate_goes_and_copies_stay(spark):
    notice, rows = corpus()
    docs = spark.createDataFrame(rows, DOCS)
    kept = {r["doc_id"] for r in judge(docs).where("kept").collect()}
    assert kept == set(range(80))
    cleaned = cleaned_documents(docs)
    assert cleaned.columns == docs.columns
    for r in cleaned.collect():
        original = rows[r["doc_id"]][1]
        assert r["text"] == (original.split("\n", 1)[1] if r["doc_id"] < 40 else original)
        assert r["n_chars"] == len(r["text"])


def test_blocks_of_lines_go_and_edited_copies_stay(spark):
    rng = random.Random(5)
    header, footer = ([sentence(rng, 6) for _ in range(3)] for _ in range(2))
    own = [[sentence(rng, 70), sentence(rng, 40)] for _ in range(30)]
    texts = ["\n".join([*header, *lines, *footer]) for lines in own]
    original = [sentence(rng, 75), sentence(rng, 75)]
    for _ in range(300):  # each with a word or two replaced
        words = [line.split() for line in original]
        for _ in range(rng.randint(1, 2)):
            rng.choice(words)[rng.randrange(75)] = sentence(rng, 1)
        texts.append("\n".join(map(" ".join, words)))
    docs = spark.createDataFrame([(i, t, "en", "a", len(t), "t", 1, "r") for i, t in enumerate(texts)], DOCS)
    found = {r["doc_id"]: r["text"] for r in cleaned_documents(docs).collect()}
    assert found == {i: "\n".join(own[i]) if i < 30 else t for i, t in enumerate(texts)}


def test_odd_rows_all_come_back(spark):
    rows = documents()
    found = judge(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(str((r["doc_id"], *(r[c] for c in COUNTS))) for r in found) == sorted(
        str((r[0], *plain_counts(r[1]))) for r in rows)
    for r in found:
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])
    assert judge(spark.createDataFrame([], DOCS)).collect() == []
    assert cleaned_documents(spark.createDataFrame([], DOCS)).collect() == []
