"""Fingerprints and their groups against plain loops over all pairs."""

import random
import re

import numpy as np
import xxhash

from tests.llm.rows import DOCS, documents
from vigil.llm import simhash
from vigil.llm.components import connected_components
from vigil.llm.simhash import fingerprint, near_duplicate_groups, near_links, without_near_duplicates
from vigil.llm.storage import stored


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(prints, most_bits):
    """Smallest index reachable from each fingerprint."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= most_bits:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(i) for i in range(len(prints))]


def near_prints(n=900, seed=5):
    """Random fingerprints, some of them a few bits from others, with one crowded neighbourhood."""
    rng = random.Random(seed)
    prints = [rng.getrandbits(64) for _ in range(n // 3)]
    crowd = rng.getrandbits(64)
    while len(prints) < n:
        base = rng.choice(prints) if rng.random() < 0.5 else crowd
        for bit in rng.sample(range(64), rng.randint(1, 6)):
            base ^= 1 << bit
        prints.append(base)
    return list(dict.fromkeys(prints))


def test_fingerprint_is_simhash_of_word_shingles():
    for _, text, *_ in documents():
        assert fingerprint((text or "").encode()) == plain_fingerprint(text)


def test_no_link_between_near_fingerprints_is_lost(spark, monkeypatch):
    prints = near_prints()
    table = stored(spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "f long"), "test_prints")
    place = {int(np.uint64(p).astype(np.int64)): i for i, p in enumerate(prints)}
    expected = plain_roots(prints, 4)
    for bucket_rows in (10_000, 7):  # the second deals buckets out in blocks
        monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
        groups = {}
        for r in connected_components(near_links(table, 4)).collect():
            groups.setdefault(r["root"], set()).add(place[r["node"]])
        found = list(range(len(prints)))
        for members in groups.values():
            for m in members:
                found[m] = min(members)
        assert found == expected


def test_groups_name_their_smallest_id_and_keep_one(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, DOCS)
    prints = [plain_fingerprint(r[1]) for r in rows]
    smallest = {}
    for r, root in zip(rows, roots := plain_roots(prints, 4)):
        smallest[root] = min(smallest.get(root, 10**9), 10**9 if r[0] is None else r[0])
    found = near_duplicate_groups(docs).collect()
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["component_id"]) for r in found) == sorted(
        (-1 if r[0] is None else r[0], smallest[root]) for r, root in zip(rows, roots))
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(smallest.values())


def test_chain_of_links_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {99: 99, 100: 99}


def test_no_documents(spark):
    empty = spark.createDataFrame([], DOCS)
    assert near_duplicate_groups(empty).collect() == []
    assert without_near_duplicates(empty).collect() == []
