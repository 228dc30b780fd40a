"""Secrets in texts: known credential formats, and strings that look random.

Fixed patterns find assignments to secret-like names, access key ids and long hexadecimal strings.
A second search takes every long run of key characters, moves a window over it, and keeps the windows
whose Shannon entropy reaches the limit of their character class, unless they overlap a known harmless string.  The entropy follows from character
counts that change by one letter in and one letter out per step.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

#: Cheap tests that a text must pass before the pattern of that kind is tried.
_MAY_HOLD = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=]""",
    "access": "AKIA",
    "hex": "[0-9a-f]{16}",
    "entropy": "[0-9][A-Za-z+/_=-]|[A-Za-z+/_=-][0-9]",
}

#: Random-looking strings that are no secrets: UUIDs, dates, counting sequences, placeholders, hosts of web addresses
#: (not a user name or password before the host, nor the path).
ALLOWED = re.compile(
    r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|\d{4}-\d\d-\d\d|0123456789|abcdefgh|example|(?:https?://|www\.)(?:[\w.-]++(?![@:]))?",
    re.ASCII | re.IGNORECASE,
)

#: Window length in characters, and bits per character from which a window counts as random, by class.
WINDOW = 20
HEX_BITS = 3.0
KEY_BITS = 3.7

_FOUND = "array<struct<kind:string,start:long,end:long,value:string>>"


def random_spans(text: str, window: int, bits: float) -> list[tuple[int, int]]:
    """Merged spans of the windows of ``text`` whose entropy is at least ``bits`` per character."""
    weight = [0.0] + [c * math.log2(c) for c in range(1, window + 1)]
    counts: Counter[str] = Counter()
    total, spans = 0.0, []
    for i, new in enumerate(text):
        total += weight[counts[new] + 1] - weight[counts[new]]
        counts[new] += 1
        if i + 1 < window:
            continue
        start = i + 1 - window
        if math.log2(window) - total / window >= bits:
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((start, i + 1))
        old = text[start]
        total += weight[counts[old] - 1] - weight[counts[old]]
        counts[old] -= 1
    return spans


def _random_strings(text: str) -> Iterator[tuple[int, int]]:
    for m in CANDIDATE.finditer(text):
        if not re.search("[0-9]", m[0]) or not re.search("[A-Za-z]", m[0]):
            continue
        # Harmless strings may begin before the run or end after it; what lies between them is searched.
        start = m.start()
        for allowed in [*ALLOWED.finditer(text, max(0, start - 12), m.end() + 12), None]:
            end = min(allowed.start(), m.end()) if allowed else m.end()
            run = text[start:end]
            if len(run) >= WINDOW and re.search("[0-9]", run) and re.search("[A-Za-z]", run):
                is_hex = not re.search("[^0-9A-Fa-f]", run)
                for a, b in random_spans(run, WINDOW, HEX_BITS if is_hex else KEY_BITS):
                    yield start + a, start + b
            if allowed:
                start = max(start, allowed.end())


def secrets_in(text: str, kinds: tuple[str, ...] = KINDS) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by start and then kind; only ``kinds`` are tried."""
    found = []
    if "assign" in kinds:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "access" in kinds:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    if "hex" in kinds:
        found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if "entropy" in kinds:
        known = sorted((a, b) for _, a, b in found)
        at = 0
        for a, b in _random_strings(text):
            while at < len(known) and known[at][1] <= a and known[at][0] <= a:
                at += 1
            if not any(x < b and a < y for x, y in known[at:at + 4]):
                found.append(("entropy", a, b))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """All secrets of each text: (doc_id, secrets), one row per row of ``docs``.

    ``secrets`` lists (kind, start, end, value) by start; positions count code points and ``end`` is
    exclusive.  A null or empty text has none.  A random-looking string is left out where a known format
    already covers it.  Other columns are ignored; null and repeated ids are kept as they are.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())]))
        for batch in batches:
            texts = batch.column("text")
            may = {k: pc.fill_null(pc.match_substring_regex(texts, p), False).to_pylist() for k, p in _MAY_HOLD.items()}
            found = []
            for i, flags in enumerate(zip(*may.values(), strict=True)):
                if not any(flags):
                    found.append([])
                    continue
                text = texts[i].as_py()
                spans = secrets_in(text, tuple(k for k, yes in zip(may, flags, strict=True) if yes))
                found.append([{"kind": k, "start": a, "end": b, "value": text[a:b]} for k, a, b in spans])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], names=["doc_id", "secrets"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {ids}, secrets {_FOUND}")
