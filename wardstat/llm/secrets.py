"""Search for credentials in texts, also inside nested encodings.

A text is the first layer of a worklist.  Each layer is scanned, then unwrapped:
percent escapes and Unicode escapes are replaced in place, base64 runs, also those
wrapped over lines, are decoded on their own and decompressed where they hold
compressed data, piece by piece.  Every
new text joins the worklist until nothing new appears; a text already seen at the
same place is not visited again, which ends cycles.  Findings keep the span of the
original text that they came from.
"""

from __future__ import annotations

import base64
import binascii
import itertools
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.llm.common import carried, limit_batches

# In the order in which findings with equal starts are listed.
KINDS = ("assign", "access", "hex")
NAMES = ("pass", "secret", "token", "api")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
SHORTEST_VALUE = 6
# An access key id has 20 characters or more, a hexadecimal key 24 or more.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE = re.compile(r"\\u\{[0-9A-Fa-f]{1,6}\}|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
# The shortest finding has 12 characters, which base64 writes as 16.
SHORTEST_RUN = 16
DIGIT, BREAK = "[A-Za-z0-9+/_-]", r"[ \t]*+\r?\n[ \t]*+"
# A long enough run or one that goes on in the next line, with all lines that follow.
BASE64 = re.compile(rf"(?<!{DIGIT})(?:{DIGIT}{{{SHORTEST_RUN},}}+|{DIGIT}++(?={BREAK}{DIGIT}))(?:{BREAK}{DIGIT}++)*+={{0,2}}")
LINE = re.compile(rf"{DIGIT}+={{0,2}}")
# Escaped bytes that begin like compressed data.
PACKED = re.compile(r"(?:%1[fF]%8[bB]|%78)(?:%[0-9A-Fa-f]{2})+|(?:\\x1[fF]\\x8[bB]|\\x78)(?:\\x[0-9A-Fa-f]{2})+")
# The shortest finding, written in bytes of any encoding that keeps ASCII.
PRINTED = re.compile(rb"[ -~]{12,}")
# Compressed data is looked through in pieces, each with the end of the one before.
PIECE_BYTES = 1 << 20
OVERLAP_BYTES = 1 << 16

Finding = tuple[str, int, int]
# Start and end, in the original text, of what each character of a layer was made from.
Origin = tuple[np.ndarray, np.ndarray]


def scan(text: str) -> Iterator[Finding]:
    """Findings of one layer, without unwrapping anything."""
    folded = text.lower()
    if any(name in folded for name in NAMES):
        for match in ASSIGN.finditer(text):
            if len(match[2]) >= SHORTEST_VALUE:
                yield "assign", *match.span()
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        for match in pattern.finditer(text):
            yield kind, *match.span()


def plain(data: bytes, certain: bool = False) -> str | None:
    """Text held by decoded bytes; None where there is none.

    Bytes that aren't UTF-8 count as text if a run of them could hold a finding,
    unless it must be ``certain``.
    Zeros between characters, as UTF-16 and UTF-32 have them, are left out.
    """
    if 4 * data.count(0) >= len(data):
        data = data.replace(b"\0", b"")
    try:
        return data.decode("utf-8") or None
    except UnicodeDecodeError:
        return data.decode("latin-1") if not certain and PRINTED.search(data) else None


def unpacked_pieces(data: bytes) -> Iterator[bytes]:
    """The content of all members of compressed data, in overlapping pieces of bounded size; none for other data."""
    kept = b""
    while data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
        member = zlib.decompressobj(wbits=47)
        try:
            while not member.eof:
                piece = member.decompress(data, PIECE_BYTES)
                data = member.unconsumed_tail
                if not piece and not member.eof:
                    return  # The data ends before the member does.
                if piece:
                    yield kept + piece
                    kept = (kept + piece)[-OVERLAP_BYTES:]
        except zlib.error:
            return
        data = member.unused_data


def readable(data: bytes, certain: bool = False) -> Iterator[str]:
    """The texts held by decoded bytes, directly or compressed."""
    compressed = False
    for piece in unpacked_pieces(data):
        compressed = True
        if text := plain(piece):
            yield text
    if not compressed and (text := plain(data, certain)):
        yield text


def unescaped(match: str) -> str | None:
    """The text behind one run of percent or Unicode escapes."""
    if match[0] == "%":
        return plain(bytes.fromhex(match.replace("%", "")))
    if match[1] == "x":
        return plain(bytes.fromhex(match.replace("\\x", "")))
    if match[2] == "{":
        point = int(match[3:-1], 16)
        return chr(point) if point < 0x110000 and not 0xD800 <= point < 0xE000 else None
    units = bytes.fromhex(match.replace("\\u", ""))
    return units.decode("utf-16-be", "replace")


def replaced(text: str, pattern: re.Pattern, origin: Origin) -> tuple[str, Origin] | None:
    """The text with every decodable escape run replaced, and where its characters came from."""
    parts, starts, ends, at = [], [], [], 0
    for match in pattern.finditer(text):
        inner = unescaped(match[0])
        if inner is None:
            continue
        first, last = match.span()
        parts += [text[at:first], inner]
        starts += [origin[0][at:first], np.full(len(inner), origin[0][first])]
        ends += [origin[1][at:first], np.full(len(inner), origin[1][last - 1])]
        at = last
    if not parts:
        return None
    return "".join([*parts, text[at:]]), (np.concatenate([*starts, origin[0][at:]]), np.concatenate([*ends, origin[1][at:]]))


def from_base64(run: str, certain: bool = False) -> Iterator[str] | None:
    """The texts behind one base64 run, which may be wrapped over lines; None where there is none."""
    # Padding may be missing; a single spare character cannot be base64.
    body = "".join(run.split()).rstrip("=").replace("-", "+").replace("_", "/")
    if len(body) < SHORTEST_RUN or len(body) % 4 == 1:
        return None
    try:
        texts = readable(base64.b64decode(body + "=" * (-len(body) % 4)), certain)
    except binascii.Error:
        return None
    first = next(texts, None)
    return None if first is None else itertools.chain([first], texts)


def base64_texts(text: str) -> Iterator[tuple[Iterator[str], int, int]]:
    """(decoded texts, start, end) of every base64 run.

    Lines below each other may be one wrapped run, runs of their own or other
    words.  If they don't decode as a whole, lines of equal length are joined,
    with and without a shorter one before and after them, and each line is tried alone.
    """
    for match in BASE64.finditer(text):
        if inner := from_base64(match[0], certain=True):
            yield inner, *match.span()
            continue
        if inner := from_base64(match[0]):
            yield inner, *match.span()
        lines = [line.span() for line in LINE.finditer(text, *match.span())]
        if len(lines) == 1:
            continue
        sizes = [len(text[start:end].rstrip("=")) for start, end in lines]
        first = 0
        while first < len(lines):
            last = first
            while last + 1 < len(lines) and sizes[last + 1] == sizes[first]:
                last += 1
            before = first > 0 and sizes[first - 1] < sizes[first]
            after = last + 1 < len(lines) and sizes[last + 1] < sizes[first]
            for low, high in dict.fromkeys([(first - before, last + after), (first, last + after), (first - before, last), (first, last)]):
                start, end = lines[low][0], lines[high][1]
                if low < high and (inner := from_base64(text[start:end], certain=True)):
                    yield inner, start, end
                    break
                if low < high and (inner := from_base64(text[start:end])):
                    yield inner, start, end
            first = last + 1
        for start, end in lines:
            if inner := from_base64(text[start:end]):
                yield inner, start, end


def unwrapped(text: str, origin: Origin) -> Iterator[tuple[str, Origin]]:
    """Every text wrapped in a layer, one level down."""
    for mark, pattern in (("%", PERCENT), ("\\", UNICODE)):
        if mark in text and (layer := replaced(text, pattern, origin)):
            yield layer
    for inners, start, end in itertools.chain(base64_texts(text), packed_escapes(text)):
        for inner in inners:
            yield inner, (np.full(len(inner), origin[0][start]), np.full(len(inner), origin[1][end - 1]))


def packed_escapes(text: str) -> Iterator[tuple[Iterator[str], int, int]]:
    """(texts, start, end) of every escape run that holds compressed data."""
    for match in PACKED.finditer(text):
        yield (plain(p) or "" for p in unpacked_pieces(bytes.fromhex(re.sub(r"%|\\x", "", match[0])))), *match.span()


def findings(text: str | None) -> tuple[list[Finding], list[Finding]]:
    """(findings of the text as it stands, findings of all layers), each in order of place.

    Spans count code points of the original text, ends exclusive.  A finding of
    a deeper layer covers the encoded run it was found in.
    """
    if not text:
        return [], []
    order = lambda found: (found[1], KINDS.index(found[0]), found[2])
    direct = sorted(scan(text), key=order)
    every, seen = set(direct), set()
    places = np.arange(len(text) + 1)
    # Layers are unwrapped one at a time, as they may be far larger than the text.
    waiting = [unwrapped(text, (places[:-1], places[1:]))]
    while waiting:
        layer, (starts, ends) = next(waiting[-1], (None, (None, None)))
        if layer is None:
            waiting.pop()
            continue
        if not layer:
            continue
        # Equal texts from different places are different findings.
        visit = xxhash.xxh3_128_digest(layer.encode("utf-8", "replace")), int(starts[0]), int(ends[-1])
        if visit in seen:
            continue
        seen.add(visit)
        every.update((kind, int(starts[start]), int(ends[end - 1])) for kind, start, end in scan(layer))
        waiting.append(unwrapped(layer, (starts, ends)))
    return direct, sorted(every, key=order)


def secret_spans(text: Column) -> Column:
    """Struct of arrays (direct, every) of (kind, start, end), found in batches on the executors."""
    spans = "array<struct<kind:string,start:int,end:int>>"
    listed = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}))

    @F.arrow_udf(f"direct {spans}, every {spans}")
    def apply(texts: pa.Array) -> pa.Array:
        named = lambda found: [{"kind": k, "start": s, "end": e} for k, s, e in found]
        both = [findings(t.as_py()) for t in texts]
        columns = [pa.array([named(found[i]) for found in both], listed) for i in (0, 1)]
        return pa.StructArray.from_arrays(columns, ["direct", "every"])

    return apply(text)


def find_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``direct_secrets`` and ``secrets`` (arrays of kind, start, end) to every row.

    The first holds what stands in the text itself, the second adds what hides
    in encodings.  A null or empty text has none.  Repeated rows get equal
    answers; an empty table gives an empty result.  Input columns named like an
    added one are replaced.
    """
    limit_batches(df.sparkSession)
    found = df.withColumn("_found", secret_spans(F.col(text)))
    return found.select(
        *(F.col(f"`{c}`") for c in carried(df, ["direct_secrets", "secrets", "_found"])),
        F.col("_found.direct").alias("direct_secrets"),
        F.col("_found.every").alias("secrets"),
    )


def redacted(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """The text with every found span replaced by ``mark``; overlapping spans by one mark."""

    @F.arrow_udf("string")
    def apply(texts: pa.Array, found: pa.Array) -> pa.Array:
        places = ([(s["start"], s["end"]) for s in spans.as_py()] for spans in found)
        return pa.array([mask(t.as_py(), spans, mark) for t, spans in zip(texts, places)], pa.string())

    # Texts without a finding never leave the JVM's row.
    return F.when(F.size(secrets) > 0, apply(text, secrets)).otherwise(text)


def mask(text: str | None, spans: list[tuple[int, int]], mark: str) -> str | None:
    """Replace the union of the spans, run by run."""
    if not text:
        return text
    parts, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])
