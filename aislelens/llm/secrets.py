"""Finding secrets in texts, also behind layers of encoding.

Three kinds are looked for: values assigned to a password, secret, token or key
(``assign``), access key ids (``access``) and long hexadecimal strings (``hex``).

Every text is scanned as it is. Then its encoded parts are unwrapped: URL
escapes, Unicode escapes, base64, and gzip or zlib data inside base64. Each
unwrapped layer is scanned and searched for encoded parts in turn, until nothing
new appears; a layer that was seen before is not opened again, so cycles end. A
secret found in a layer is reported at the outermost encoded part, in code points
of the original text. Escapes are undone in the text as a whole, so a secret may
reach from an escaped word into plain ones; it is then reported with both.

Base64 may be wrapped into lines of one length, as mails and key files have it; such
lines are decoded together.

Compressed layers are read to their end, in overlapping pieces of about ``PIECE``
characters, so memory does not grow with what comes out of them. Pieces end between
words. A longer word is cut too, where its base64 can be decoded further; only one that
is itself compressed data is held whole.

Null counts as empty text and has no spans. Repeated rows get the same spans.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import chain
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislelens.llm.corpus import read_table

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Texts without this hold no secret, encoded or not; it is checked for whole columns at once.
HINT = r"(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{24}|%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|[A-Za-z0-9+/_-]{16}"

TOKEN = re.compile(r"""[^\s"'<>]+""")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
LINE_BREAK = re.compile(r"[\x20\t]*\r?\n[\x20\t]*")
LAST_LINE = re.compile(r"[\x20\t]*\r?\n[\x20\t]*([A-Za-z0-9+/]{1,15}={0,2})(?![^\s\"'<>,;)])")
# A line of wrapped base64 right before a position.
LINE_BEFORE = re.compile(r"(?<![^\s\"'<>])[A-Za-z0-9+/_-]{16,}[\x20\t]*\r?\n[\x20\t]*\Z")
LONGEST_LINE = 256
TO_STANDARD = str.maketrans("-_", "+/", "=\x20\t\r\n")
URL_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}")
UNICODE_ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})")
BLANKS = re.compile(r"\x20{2,}")
PIECE = 1 << 20
# Longer than the part of a secret that shows its kind, also where each character is escaped. A multiple of 4, for base64.
OVERLAP = 1 << 12

Span = tuple[str, int, int]
# From a start and end in a layer to those in the original text.
Place = Callable[[int, int], tuple[int, int]]


def plain_secrets(text: str) -> Iterator[Span]:
    """Secrets that stand in the text as they are."""
    for m in ASSIGN.finditer(text):
        if len(m[2]) >= 6:
            yield "assign", m.start(), m.end()
    for m in ACCESS.finditer(text):
        if m.end() - m.start() >= 20:
            yield "access", m.start(), m.end()
    for m in HEX.finditer(text):
        yield "hex", m.start(), m.end()


def is_text(text: str) -> bool:
    return "".join(text.split()).isprintable()


def decompressed(data: bytes) -> Iterator[str]:
    """The text behind gzip or zlib data, also of several members, in pieces; an error if it is not compressed text."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    member, at = zlib.decompressobj(wbits=zlib.MAX_WBITS | 32), 0
    while True:
        if not (block := member.unconsumed_tail):
            block = data[at:at + OVERLAP]
            at += len(block)
        piece = member.decompress(block, PIECE)
        if not piece and not block:
            return
        if text := decoder.decode(piece):
            if not is_text(text):
                raise ValueError("not a text")
            yield text
        if member.eof:
            at -= len(member.unused_data)
            if data[at:at + 2] != b"\x1f\x8b":
                return
            member = zlib.decompressobj(wbits=zlib.MAX_WBITS | 32)


def open_end(text: str) -> int:
    """Where the last word starts, or the wrapped base64 that it belongs to."""
    start = max(text.rfind(c) for c in " \t\r\n\"'<>") + 1
    while line := LINE_BEFORE.search(text, max(0, start - LONGEST_LINE), start):
        start = line.start()
    return start


def is_compressed(word: str) -> bool:
    """Whether base64 starts with compressed data that goes on to its end."""
    data = base64_data(word[:len(word) // 4 * 4]) or b""
    stream = zlib.decompressobj(wbits=zlib.MAX_WBITS | 32)
    try:
        stream.decompress(data[:OVERLAP], PIECE)
    except zlib.error:
        return False
    return not stream.eof


def overlapping(pieces: Iterator[str]) -> Iterator[str]:
    """The same text in pieces that repeat the end of the piece before; several blanks in a row become one."""
    text = ""
    for piece in pieces:
        text += BLANKS.sub(" ", piece)
        if len(text) < PIECE:
            continue
        cut = open_end(text)
        if cut <= OVERLAP:
            if is_compressed(text[cut:cut + PIECE]):
                continue
            cut += (len(text) - cut) // 4 * 4
        yield text[:cut]
        text = text[max(0, cut - OVERLAP):]
    yield text


def base64_data(part: str) -> bytes | None:
    """The bytes behind base64, in one word or wrapped; null if it is none."""
    body = part.translate(TO_STANDARD)
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def decode_base64(part: str) -> Iterator[str]:
    """The text behind base64, decompressed if need be, in one or more pieces; nothing if there is none."""
    if not (data := base64_data(part)):
        return
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
        try:
            # Read once to see that all of it is text.
            length = sum(map(len, decompressed(data)))
        except (zlib.error, ValueError):
            length = 0
        if length:
            yield from overlapping(decompressed(data))
            return
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return
    if is_text(text):
        yield text


def base64_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Starts and ends of base64 words; lines of one length, and a shorter one after them, come together."""
    run: list[tuple[int, int]] = []
    for m in BASE64.finditer(text):
        if run:
            first, last = (end - start for start, end in (run[0], run[-1]))
            if last == first >= m.end() - m.start() and LINE_BREAK.fullmatch(text, run[-1][1], m.start()):
                run.append(m.span())
                continue
            yield run
        run = [m.span()]
    if run:
        yield run


def decoded_parts(text: str) -> Iterator[tuple[int, int, Iterator[str]]]:
    """Start, end and content of everything in base64; wrapped lines are tried together, then one by one."""
    for run in base64_runs(text):
        start, end = run[0][0], run[-1][1]
        ends = [end]
        if (run[0][1] - start) % 4 == 0:
            last = LAST_LINE.match(text, end) if end - run[-1][0] == run[0][1] - start else None
            if last and len(last[1]) % 4 == 0:
                ends.insert(0, last.end())
            if len(run) > 2:
                ends.append(run[-2][1])
        for stop in ends if len(run) > 1 or len(ends) > 1 else ():
            content = decode_base64(text[start:stop])
            if (head := next(content, None)) is not None:
                yield start, stop, chain([head], content)
                run = [part for part in run if part[0] >= stop]
                break
        for start, end in run:
            yield start, end, decode_base64(text[start:end])


def unescaped(text: str, escape: re.Pattern, decode: Callable[[str], str], place: Place) -> tuple[str, Place] | None:
    """The text with its escaped words decoded, and where its parts stand; null if no word is escaped."""
    # Plain stretches and decoded words take turns; these are their starts in the new and the old text.
    parts, new, old = [], [0], [0]
    for m in TOKEN.finditer(text) if escape.search(text) else ():
        if escape.search(m[0]):
            for part, end in ((text[old[-1]:m.start()], m.start()), (decode(m[0]), m.end())):
                parts.append(part)
                new.append(new[-1] + len(part))
                old.append(end)
    if not parts:
        return None

    def outer(start: int, end: int) -> tuple[int, int]:
        first, last = bisect_right(new, start) - 1, bisect_right(new, end - 1) - 1
        return place(old[first] if first % 2 else old[first] + start - new[first],
                     old[last + 1] if last % 2 else old[last] + end - new[last])

    return "".join(parts) + text[old[-1]:], outer


def unwrapped(text: str, place: Place) -> Iterator[tuple[str, Place]]:
    """What is encoded in a text, one layer down, and where it stands."""
    for escape, decode in ((URL_ESCAPE, unquote),
                           (UNICODE_ESCAPE, lambda word: UNICODE_ESCAPE.sub(lambda u: chr(int(u[1], 16)), word))):
        if (layer := unescaped(text, escape, decode, place)) is not None:
            yield layer
    for first, last, content in decoded_parts(text):
        outer = place(first, last)
        for inner in content:
            yield inner, lambda start, end, outer=outer: outer


def hidden_secrets(text: str) -> set[Span]:
    """Secrets behind any number of encodings, at the place of the outermost one."""
    found: set[Span] = set()
    # Layers are opened one at a time, so that the pieces of a long one are not held together.
    waiting = [unwrapped(text, lambda start, end: (start, end))]
    seen: set[tuple[tuple[int, int], bytes]] = set()
    while waiting:
        if (opened := next(waiting[-1], None)) is None:
            waiting.pop()
            continue
        layer, place = opened
        if not layer:
            continue
        key = place(0, len(layer)), blake2b(layer.encode("utf-8", "surrogatepass"), digest_size=16).digest()
        if key in seen:
            continue
        seen.add(key)
        found |= {(kind, *place(start, end)) for kind, start, end in plain_secrets(layer)}
        waiting.append(unwrapped(layer, place))
    return found


def in_order(spans: set[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2])))


FOUND = T.StructType([T.StructField(f"n_{k}", T.LongType()) for k in KINDS]
                     + [T.StructField(c, T.StringType()) for c in ("plain_spans", "spans")])


@F.arrow_udf(FOUND)
def find_secrets(texts: pa.Array) -> pa.Array:
    """Plain secrets by kind, their spans, and the spans of all secrets."""
    texts = pc.fill_null(texts, "")
    rows = []
    for text, hinted in zip(texts, pc.match_substring_regex(texts, HINT).to_pylist()):
        text = text.as_py() if hinted else ""
        plain = set(plain_secrets(text))
        counts = [sum(k == kind for k, _, _ in plain) for kind in KINDS]
        rows.append((*counts, in_order(plain), in_order(plain | hidden_secrets(text))))
    columns = zip(*rows) if rows else [()] * len(FOUND)
    kinds = [pa.int64()] * len(KINDS) + [pa.string()] * 2
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], FOUND.names)


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document."""
    found = read_table(spark, base, "documents").select("doc_id", find_secrets("text").alias("found"))
    return found.select("doc_id", *(f"found.n_{k}" for k in KINDS),
                        F.sha2("found.plain_spans", 256).alias("base_sha256"), "found.spans")
