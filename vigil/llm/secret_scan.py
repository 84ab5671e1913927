"""Secrets in texts, also where they are encoded, several times over if need be.

A worklist starts with the text itself. Every layer on it is searched for secrets, and
what it holds in URL escapes, Unicode escapes, base64 or gzip and zlib data goes on the
list as further layers, until nothing is left to decode. A layer that decodes to what was
already seen in the same place ends there. Every layer knows where in the text its
characters come from, so each secret is reported where it stands in the text.
"""

from __future__ import annotations

import binascii
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import text_bytes

Place = Callable[[int, int], tuple[int, int]]  # from a span of a layer to its span of the text

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
# Runs as long as they get, so a shorter one never hides a longer one.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex")
LEAST_ASSIGNED = 6

URL_ESCAPE = re.compile(r"%([0-9A-Fa-f]{2})")
UNICODE_ESCAPE = re.compile(r"\\u\{([0-9A-Fa-f]{1,6})\}|\\u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\x([0-9A-Fa-f]{2})"
                            r"|&#[xX]([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});")
DECIMAL = 6  # the group of decimal numbers
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[A-Za-z0-9+/_-]+)*")  # wrapped lines are one run
STANDARD = str.maketrans("-_", "+/", "\r\n")
PACKED = re.compile("\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
READ = 1 << 16
PIECE = 32 << 20  # larger unpacked data is searched in pieces of about this size
OVERLAP = 1 << 16

# For a quick look at a text's bytes: a run of 16 base64 characters holds every access key, hex string and base64 run.
RUN_MARKS = bytes(0x78 if chr(b).isascii() and (chr(b).isalnum() or chr(b) in "+/_-") else 0x20 for b in range(256))
RUN = b"x" * 16
MARKS = (b"%", b"\\", b"&#")
KEYWORDS = (b"passw", b"secret", b"token", b"api")


def may_hold_secrets(text: bytes) -> bool:
    """False only for texts in which :func:`find_in_text` finds nothing."""
    if any(mark in text for mark in MARKS) or RUN in text.translate(RUN_MARKS):
        return True
    lower = text.lower()
    return any(word in lower for word in KEYWORDS)


def plain_secrets(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of the secrets that stand in ``text`` as they are."""
    for found in ASSIGN.finditer(text):
        if len(found[2]) >= LEAST_ASSIGNED:
            yield "assign", *found.span()
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        for found in pattern.finditer(text):
            yield kind, *found.span()


def unescaped(text: str, pattern: re.Pattern, place: Place) -> Iterator[tuple[str, Place]]:
    """``text`` with each escape that ``pattern`` matches turned into its character, if there is any."""
    parts, size, last = [], 0, 0
    # where a stretch begins in the new and in the old text; plain and escaped stretches take turns
    new, old = [0], [0]
    for found in pattern.finditer(text):
        code = int(found[found.lastindex], 10 if found.lastindex == DECIMAL else 16)
        parts += text[last:found.start()], chr(code if code < 0x110000 else 0xFFFD)
        size += found.start() - last
        new += size, size + 1
        old += found.start(), found.end()
        size, last = size + 1, found.end()

    def origin(start: int, end: int) -> tuple[int, int]:
        first, final = bisect_right(new, start) - 1, bisect_right(new, end - 1) - 1
        begin = old[first] if first % 2 else old[first] + start - new[first]
        return place(begin, old[final + 1] if final % 2 else old[final] + end - new[final])

    if parts:
        yield "".join(parts) + text[last:], origin


def base64_decoded(text: str, place: Place) -> Iterator[tuple[str, Place]]:
    """What base64 runs hold, one character per byte. A run may begin with other characters, so all four ways to read it are tried."""
    for run in BASE64.finditer(text):
        at = range(*run.span())
        if "\n" in run[0]:
            at = [i for i in at if text[i] not in "\r\n"]
        letters = run[0].translate(STANDARD)
        for skip in range(4):
            part = letters[skip:]
            part = part[:-1] if len(part) % 4 == 1 else part
            data = binascii.a2b_base64(part + "=" * (-len(part) % 4))

            def origin(start: int, end: int, at=at, skip=skip) -> tuple[int, int]:
                return place(at[skip + start // 3 * 4], at[min(skip + -(-end // 3) * 4, len(at)) - 1] + 1)

            yield data.decode("latin-1"), origin


def inflated(text: str, start: int) -> Iterator[bytes]:
    """The gzip or zlib data from ``start`` on, up to where it ends or is damaged, in overlapping pieces."""
    tool, data, piece = zlib.decompressobj(47), b"", bytearray()
    try:
        while not tool.eof and (data or start < len(text)):
            if not data:
                data, start = text[start:start + READ].encode("latin-1", "replace"), start + READ
            piece += tool.decompress(data, PIECE)
            data = tool.unconsumed_tail
            if len(piece) >= PIECE:
                yield bytes(piece)
                del piece[:-OVERLAP]
    except zlib.error:  # damaged, or no packed data at all
        pass
    yield bytes(piece)


def unpacked(text: str, place: Place) -> Iterator[tuple[str, Place]]:
    """What gzip and zlib data in ``text`` holds; all of it lies where the packed data does."""
    for mark in PACKED.finditer(text):
        whole = place(mark.start(), len(text))
        for piece in inflated(text, mark.start()):
            yield piece.decode("latin-1"), lambda start, end, whole=whole: whole


def decoded_layers(text: str, place: Place) -> Iterator[tuple[str, str, Place]]:
    """(encoding, decoded text, place) of all that one step of decoding finds in a layer."""
    for encoding, layers in (("url", unescaped(text, URL_ESCAPE, place)), ("unicode", unescaped(text, UNICODE_ESCAPE, place)),
                             ("base64", base64_decoded(text, place)), ("packed", unpacked(text, place))):
        for layer, origin in layers:
            yield encoding, layer, origin


def find_in_text(text: str) -> list[tuple[str, int, int, list[str]]]:
    """(kind, start, end, encodings from the outermost) of all secrets, by start, kind and end."""
    found, seen = {}, set()
    work = [([], text, lambda start, end: (start, end))]
    while work:
        encodings, layer, place = work.pop()
        if not layer:
            continue
        mark = (*place(0, len(layer)), blake2b(layer.encode("utf-8", "surrogatepass")).digest())
        if mark in seen:
            continue
        seen.add(mark)
        for kind, start, end in plain_secrets(layer):
            span = (*place(start, end), kind)
            if span not in found or len(encodings) < len(found[span]):
                found[span] = encodings
        work += [([*encodings, encoding], inner, origin) for encoding, inner, origin in decoded_layers(layer, place)]
    ordered = sorted(found, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))
    return [(kind, start, end, found[start, end, kind]) for start, end, kind in ordered]


SECRETS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("encodings", pa.list_(pa.string()))]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and ``secrets`` of every document: kind, start, end (in code points, end exclusive) and ``encodings``.

    Kinds are ``assign`` (a password, secret, token or key that is given a value), ``access``
    (an access key id) and ``hex`` (a long hexadecimal string). ``encodings`` names what a
    secret was wrapped in, from the outside, and is empty if it stands there as it is. Of an
    encoded secret, the span covers the encoded characters, or all of a packed run.

    ``docs`` has doc_id and text; other columns are ignored. Null and empty texts hold
    nothing. Repeated rows and null ids are returned as they come. No cap on depth or length.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[dict(zip(("kind", "start", "end", "encodings"), secret)) for secret in find_in_text(text.decode())]
                    if may_hold_secrets(text) else [] for text in text_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, SECRETS)], names=["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, secrets array<struct<kind string, start long, end long, encodings array<string>>>")


def span_text(secrets: Column) -> Column:
    """Spans as one string, ``kind:start:end`` each and commas between."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_digests(secrets: DataFrame) -> DataFrame:
    """Per document: how many unencoded secrets of each kind, a digest of where those are, and all spans."""
    plain = F.filter("secrets", lambda s: F.size(s["encodings"]) == 0)
    kinds = F.transform(plain, lambda s: s["kind"])
    return secrets.select(
        "doc_id", *[(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(span_text(plain).cast("binary"), 256).alias("base_sha256"), span_text(F.col("secrets")).alias("spans"))
