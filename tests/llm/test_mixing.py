"""Mixes against targets found by sharing out again and again."""

import re
from collections import defaultdict

import pytest

from tests.llm.rows import DOCS, documents
from vigil.llm.mixing import mix_sizes, mixed_documents


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def expected_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, full = 1.5 * sum(sizes.values()), {}
    while True:
        open_weight = sum(w for s, w in weight.items() if s not in full)
        share = {s: left * w / open_weight for s, w in weight.items() if s not in full}
        over = [s for s in share if share[s] > 2 * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = 2.0 * sizes[s]
            left -= full[s]


def test_sources_reach_their_targets(spark):
    rows = documents()
    found = mix_sizes(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    sizes = defaultdict(int)
    for r in rows:
        sizes[r[3]] += words(r[1])
    targets = expected_targets(sizes)
    source = {(r[0], words(r[1])): r[3] for r in rows}
    taken = defaultdict(int)
    for r in found:
        name = source[r["doc_id"], r["size"]]
        assert r["source_size"] == sizes[name]
        assert r["target"] == pytest.approx(targets[name])
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[name] += r["taken"]
    for name, target in targets.items():
        assert abs(taken[name] - target) < 4  # repeated rows may share a remainder


def test_mix_holds_the_words_it_counts_and_comes_out_alike(spark):
    docs = spark.createDataFrame(documents(), DOCS)
    plan, again = mix_sizes(docs).collect(), mix_sizes(docs.repartition(5)).collect()
    assert sorted(map(str, plan)) == sorted(map(str, again))
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert sum(words(r["text"]) for r in rows) == sum(r["taken"] for r in plan)
    assert all(r["n_chars"] == len(r["text"]) for r in rows if r["doc_id"] is not None)


def test_quality_makes_a_document_likelier(spark):
    rows = [(i, ("word " if i % 2 else "$$$$ ") * 10, "en", "a" if i < 2000 else "b", 50, "t", 1, "r") for i in range(4000)]
    found = mix_sizes(spark.createDataFrame(rows, DOCS), weights=(1, 3), share=1.0).where("doc_id < 2000").collect()
    good, bad = (sum(r["taken"] for r in found if r["doc_id"] % 2 == odd) for odd in (1, 0))
    assert good > 3 * bad


def test_nothing_to_mix(spark):
    assert mix_sizes(spark.createDataFrame([], DOCS)).collect() == []
    blank = spark.createDataFrame([(1, "", "en", "a", 0, "t", 1, "r")], DOCS)
    assert [tuple(r) for r in mix_sizes(blank).collect()] == [(1, 0, 0, 0.0, 0)]
    assert mixed_documents(blank).collect() == []
