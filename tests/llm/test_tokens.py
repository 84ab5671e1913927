"""Packed sequences and token files against the tokenizers library itself."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import DOCS, documents
from vigil.llm.packing import Places, pack_histogram, packed_documents, packing_digests
from vigil.llm.storage import stored
from vigil.llm.token_files import Shard, document_digests, repair, token_files
from vigil.llm.tokens import TOKENIZER_FILE, encoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def ids(tokenizer, text):
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")


def test_word_by_word_gives_the_librarys_ids(tokenizer):
    texts = ["It's the end. THE END!! don't", "naïve Straße ÀÉ x́ é ﬁ Ǆ İ", "<|endoftext|> a<|startoftext|>b",
             "1234 5.6% ½ ² 漢字かな 😀👍🏽 ​", "x\u001cy z\u0085w v", "$$$ a$$$ 'tis rock'n'roll''s", "ΑΣ ας Σ.", "ªº µm"]
    for text in texts:
        assert encoder(PATH).document(text.encode()) == ids(tokenizer, text).tobytes(), text


def test_every_token_lies_in_one_place(spark, tokenizer):
    rows = documents()
    pieces = packed_documents(spark.createDataFrame(rows, DOCS), PATH).collect()
    texts, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"] and 0 < p["length"] <= 4096
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
        texts[p["doc_id"], p["doc_tokens"]].append((p["start"], bytes(p["ids"])))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    expected = defaultdict(bytes)
    for r in rows:
        whole = ids(tokenizer, r[1])
        expected[r[0], len(whole)] += whole.tobytes()
    total = sum(len(x) for x in expected.values())
    assert total == sum(len(p["ids"]) for p in pieces)
    for key, found in texts.items():
        if sum(start == 0 for start, _ in found) == 1:
            assert b"".join(x for _, x in sorted(found)) == expected[key]
    assert len(by_sequence) <= -(-total // 4 // 4096) + 1


def test_histogram_packing_places_every_length():
    counts = {4096: 3, 3000: 5, 1096: 2, 700: 40, 3: 1000, 1: 10}
    patterns = pack_histogram(counts, 4096)
    placed = defaultdict(int)
    for uses, lengths in patterns:
        assert uses > 0 and sum(lengths) <= 4096
        for length in lengths:
            placed[length] += uses
    assert placed == counts
    sequence, offset = Places(patterns).find(np.full(1000, 3), np.arange(1000))
    assert len(set(zip(sequence.tolist(), offset.tolist()))) == 1000


def test_new_sequences_are_filled_with_pieces_of_one_length():
    for counts, sequences in (({100: 40}, 1), ({100: 41}, 2), ({1500: 1_000_000, 200: 2_000_000}, 500_000), ({4096: 7, 1: 4097}, 9)):
        patterns = pack_histogram(counts, 4096)
        assert sum(uses for uses, _ in patterns) == sequences
        assert all(sum(lengths) <= 4096 for _, lengths in patterns)
        assert {n: sum(uses * lengths.count(n) for uses, lengths in patterns) for n in counts} == counts


def test_token_files_read_back(spark, tokenizer):
    rows = documents()
    shards = stored(token_files(spark.createDataFrame(rows, DOCS), PATH, shard_tokens=3000), "test_token_files")
    found = sorted(document_digests(shards).collect(), key=lambda r: r["start"])
    start = 0
    for row, (_, _, text) in zip(found, sorted((r[0] is not None, r[0] or 0, r[1] or "") for r in rows), strict=True):
        expected = ids(tokenizer, text)
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(expected), zlib.crc32(expected.tobytes()))
        start += len(expected)


def test_grammar_saves_symbols_and_reads_from_any_position():
    rng = np.random.default_rng(3)
    phrases = [rng.integers(0, 500, 6) for _ in range(20)]
    text = np.concatenate([phrases[i] for i in rng.integers(0, 20, 3000)] + [np.full(999, 7)]).astype("<u4")
    ends = np.zeros(len(text), bool)
    ends[::100] = ends[-1] = True
    symbols, rules = repair(text, ends.copy(), 500)
    assert len(symbols) < len(text) / 2
    lengths = [1] * 500
    for left, right in rules.tolist():
        lengths.append(lengths[left] + lengths[right])
    shard = Shard(500, rules.astype("<u2").tobytes(), np.array(lengths[500:], "<u4").tobytes(), symbols.astype("<u2").tobytes())
    for start, stop in [(0, len(text)), (0, 1), (777, 778), (5, 5), (1234, 9876), (len(text) - 3, len(text))]:
        assert np.array_equal(shard.read(start, stop), text[start:stop])


def test_a_long_repeated_text_becomes_one_symbol():
    text = np.random.default_rng(4).integers(0, 500, 3000).astype("<u4")
    for copies in (40, 10):
        ends = np.zeros(copies * 3000, bool)
        ends[2999::3000] = True
        symbols, rules = repair(np.tile(text, copies), ends, 500)
        assert len(symbols) == copies
        lengths = [1] * 500
        for left, right in rules.tolist():
            lengths.append(lengths[left] + lengths[right])
        shard = Shard(500, rules.astype("<u2").tobytes(), np.array(lengths[500:], "<u4").tobytes(), symbols.astype("<u2").tobytes())
        assert np.array_equal(shard.read(0, copies * 3000), np.tile(text, copies))


def test_no_documents(spark):
    empty = spark.createDataFrame([], DOCS)
    assert packing_digests(empty, PATH).collect() == []
    assert document_digests(stored(token_files(empty, PATH), "test_token_files")).collect() == []
