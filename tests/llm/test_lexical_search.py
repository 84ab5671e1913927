"""Ranked lexical search against scores of all pairs."""

import math
import re
from collections import Counter

from tests.llm.rows import DOCS, documents
from vigil.llm import lexical_search
from vigil.llm.lexical_search import ranked_documents

ITEMS = "item_id long, text string, n long"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def counted(text):
    return Counter(TERM.findall(re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")))


def plain_ranking(docs, items, k=10):
    docs = [(doc_id, counted(text)) for doc_id, text, *_ in docs]
    docs = [(doc_id, counts, counts.total()) for doc_id, counts in docs if counts]
    total, frequency = sum(n for *_, n in docs), Counter(term for _, counts, _ in docs for term in counts)
    ranking = []
    for item_id, text in {(item_id, text or "") for item_id, text, _ in items}:
        found = []
        for doc_id, counts, n in docs:
            m = 25 + 75 * n * len(docs) // total
            score = sum(times * math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * frequency[term] + 1)))
                        * (10**9 * counts[term] // (1000 * counts[term] + 8 * m)) for term, times in counted(text).items() if term in counts)
            if score:
                found.append((-score, doc_id is None, doc_id))
        ranking += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(found)[:k], 1)]
    return sorted(ranking, key=str)


def queries(docs):
    """Items from parts of documents, with repeats, upper case, null, empty, very long and unknown texts."""
    texts = [docs[i][1][:200] for i in (1, 4, 8)] + ["A b ab É", None, "", "zzzz", docs[2][1].upper(), docs[123][1]]
    items = [(i, text, 0) for i, text in enumerate(texts)]
    return [*items, items[0], (0, texts[1], 5), (None, texts[2], 0)]


def test_results_are_those_of_all_pairs(spark, monkeypatch):
    docs = documents()
    items = queries(docs)
    expected = plain_ranking(docs, items, 7)
    for cells, block in ((1 << 22, 16 << 20), (3000, 20_000)):  # the second in many small blocks
        monkeypatch.setattr(lexical_search, "MATRIX_CELLS", cells)
        monkeypatch.setattr(lexical_search, "QUERY_BYTES", block)
        found = ranked_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), k=7)
        assert sorted(map(tuple, found.collect()), key=str) == expected


def test_very_long_queries_are_scored_in_whole_numbers(spark, monkeypatch):
    docs = documents(30)
    monkeypatch.setattr(lexical_search, "TOP_IMPACT", 2**50)  # as if the weights were too large for doubles
    found = ranked_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(queries(documents()), ITEMS))
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking(docs, queries(documents()))


def test_empty_tables_give_no_rows(spark):
    docs, items = documents(5), [(1, "ab cd", 0)]
    for some_docs, some_items in (([], items), (docs, []), ([], []), ([(1, None, *docs[0][2:])], items)):
        assert ranked_documents(spark.createDataFrame(some_docs, DOCS), spark.createDataFrame(some_items, ITEMS)).collect() == []
