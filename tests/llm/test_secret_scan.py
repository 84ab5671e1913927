"""Secret scans against plain regular expressions, and secrets wrapped in every encoding. All secrets here are made up for the tests."""

import base64
import gzip
import random
import re
import zlib
from hashlib import sha256
from urllib.parse import quote

import pytest

from tests.llm.rows import DOCS, documents
from vigil.llm.secret_scan import find_in_text, find_secrets, may_hold_secrets, secret_digests

SECRET = "password=correcthorse1"  # made up


def escaped(text):
    return "".join(f"%{ord(c):02x}" for c in text)


def encoded(data):
    return base64.b64encode(data).decode()


def plain_spans(text):
    found = []
    for order, (kind, pattern, least) in enumerate((
            ("assign", r"""(?:(?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
            ("access", r"(AKIA[A-Z0-9]+)", 20), ("hex", r"([0-9a-f]+)", 24))):
        found += [(m.start(), order, m.end(), kind) for m in re.finditer(pattern, text) if len(m[1]) >= least]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


@pytest.mark.parametrize("wrapped, encodings", [
    (SECRET, []),
    (quote(SECRET, safe=""), ["url"]),
    (escaped(escaped(SECRET)), ["url", "url"]),
    ("".join(f"\\u{ord(c):04x}" for c in SECRET), ["unicode"]),
    ("".join(f"&#{ord(c)};" for c in SECRET), ["unicode"]),
    (encoded(SECRET.encode()), ["base64"]),
    (encoded(encoded(SECRET.encode()).encode()), ["base64", "base64"]),
    (encoded(gzip.compress(SECRET.encode())), ["base64", "packed"]),
    (encoded(zlib.compress(gzip.compress(escaped(SECRET).encode()))), ["base64", "packed", "packed", "url"]),
])
def test_wrapped_secrets_are_found_where_they_stand(wrapped, encodings):
    text = f"é 漢 before {wrapped} after"
    assert may_hold_secrets(text.encode())
    [(kind, start, end, found)] = find_in_text(text)
    assert (kind, found) == ("assign", encodings)
    assert wrapped.startswith(text[start:end]) and len(wrapped) - 4 <= end - start  # all but padding


def test_span_covers_only_the_encoded_characters_of_the_secret():
    text = "x " + encoded(b"0123456789ab" + SECRET.encode() + b"  " + b"cdefghijkl") + " y"
    [(_, start, end, _)] = find_in_text(text)
    assert base64.b64decode(text[start:end]).decode().strip() == SECRET


def test_wrapped_lines_and_a_run_that_begins_early():
    packed = base64.encodebytes(zlib.compress(random.Random(1).randbytes(90) + b" " + SECRET.encode())).decode()
    assert {s[0] for s in find_in_text(f"x:\n{packed}next")} == {"assign"}
    assert [s[0] for s in find_in_text("dir/" + "a/" * 3 + encoded(b"   " + SECRET.encode()))] == ["assign"]


def test_data_that_unpacks_without_end_or_is_damaged_ends():
    layers = gzip.compress(b"0" * 1_000_000)  # a short text that unpacks to 1 MB
    assert find_in_text(encoded(gzip.compress(layers)))[0][0] == "hex"
    assert find_in_text(encoded(gzip.compress(SECRET.encode() * 50)[:-20])) != []
    assert find_in_text("%%% \\u12 &#9999999; \x1f\x8b\x08 x\x9c" + "A" * 1000) == []


def test_documents_against_plain_expressions(spark):
    rng = random.Random(3)
    extra = ["secret=ab token:abcdefgh", "secret:token:abcdefgh", "TOKEN = 'x.y-z/1=='", "AKIA AKIA" + "B7" * 9, "ab" * 11, "ab" * 12,
             "\u017fecret=abcdefgh to\u212aen=abcdefgh", SECRET + " " + SECRET, "w " * 50_000 + SECRET,
             *("".join(rng.choices(["token", "secret", "=", ":", " ", '"', "abc", "0123456789", "AKIA", "ABCDEF", "é"], k=60)) for _ in range(60))]
    docs = documents(40)
    docs += [(1000 + i, text, *docs[0][2:]) for i, text in enumerate(extra)]
    table = spark.createDataFrame(docs, DOCS)
    found = sorted(map(tuple, secret_digests(find_secrets(table)).collect()), key=str)
    expected = []
    for doc_id, text, *_ in docs:
        spans = plain_spans(text or "")
        expected.append((doc_id, *(sum(s.startswith(kind) for s in spans) for kind in ("assign", "access", "hex")),
                         sha256(",".join(spans).encode()).hexdigest()))
    assert [row[:5] for row in found] == sorted(expected, key=str)
    for row in found:  # encoded secrets come on top of the plain ones
        assert len(row[5].split(",")) >= sum(row[1:4])
    assert find_secrets(spark.createDataFrame([], DOCS)).collect() == []
