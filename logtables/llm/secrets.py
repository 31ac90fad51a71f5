"""Secret scans: pattern hits, plus encoded keys and tokens whose inner structure was confirmed.

Random-looking text is no secret by itself.  A base64 or hex candidate is decoded and reported only if
it parses: DER with nested lengths that add up, an OpenSSH private key, or a signed token whose header
names an algorithm.  A key ends where its own lengths say, whatever text follows it.  Base64 may hold such
a value encoded before.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtables.llm.batches import append_columns

#: Plain pattern kinds: pattern, the group whose length counts, and the shortest length reported.
PATTERNS = {
    "assign": (
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        2,
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
KINDS = (*PATTERNS, "der", "openssh", "jwt")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{32,}(?:\r?\n[A-Za-z0-9+/_-]+)*={0,2}")
#: The body between the lines around a private key; its line ends may be indented or written as escapes.
_PEM = re.compile(
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----(?:\s|\\[nr])*+"
    r"([A-Za-z0-9+/]++(?:(?:\s|\\[nr])++[A-Za-z0-9+/]++)*+={0,2})(?:\s|\\[nr])*+-----END "
)
#: Where a sequence in DER or an OpenSSH key may start in a run of base64: at its start, at a line's or after a dash.
_KEY_START = re.compile(r"(?<![^\n-])(?=M[A-P]|b3BlbnNzaC1rZXktdjEA)")
#: How base64 starts that holds encoded text once more: a PEM key, a signed token or a key in DER.
_TWICE = re.compile(r"LS0tLS1CRUdJTi|ZXlK|TU|TV[AB]")
_PEM_END = re.compile(r"\s*-----END [A-Z0-9 ]+-----\s?")
_HEX = re.compile(r"(?:[0-9a-fA-F]{2}){24,}")
_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
_OPENSSH = b"openssh-key-v1\x00"

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def _der_end(data: bytes, at: int) -> tuple[int, int] | None:
    """Where the value at ``at`` begins and ends by its own length bytes."""
    if at + 2 > len(data):
        return None
    size, body = data[at + 1], at + 2
    if size & 0x80:
        n = size & 0x7F
        if not 1 <= n <= 4 or body + n > len(data):
            return None
        size, body = int.from_bytes(data[body : body + n]), body + n
    return (body, body + size) if body + size <= len(data) else None


def _members(data: bytes) -> list[tuple[int, bytes]]:
    """Tags and contents in a DER sequence that fills the data and that its members fill; empty if it isn't one."""
    if data[:1] != b"\x30" or (whole := _der_end(data, 0)) is None or whole[1] != len(data):
        return []
    at, members = whole[0], []
    while at < whole[1]:
        if (inner := _der_end(data, at)) is None or inner[1] > whole[1]:
            return []
        members.append((data[at], data[inner[0] : inner[1]]))
        at = inner[1]
    return members


def is_der_key(data: bytes) -> bool:
    """A private key in DER: one sequence filling the data, whose members fill it, the first a version number.

    Public keys and certificates start with a sequence instead and are not reported.
    """
    members = _members(data)
    if len(members) < 3 or members[0][0] != 0x02 or members[0][1] not in (b"\x00", b"\x01"):
        return False
    return members[1][0] in (0x02, 0x04, 0x30)


def openssh_end(data: bytes) -> int | None:
    """Where the OpenSSH private key that ``data`` starts with ends; None if its magic and fields don't fit.

    A key cut short ends with the data.
    """
    if not data.startswith(_OPENSSH):
        return None
    at = len(_OPENSSH)
    cipher = data[at + 4 : at + 4 + int.from_bytes(data[at : at + 4])]
    for _ in ("cipher", "kdf", "kdf options"):
        if at + 4 > len(data):
            return None
        at += 4 + int.from_bytes(data[at : at + 4])
    keys = int.from_bytes(data[at : at + 4])
    if at + 4 > len(data) or not 1 <= keys <= 16:
        return None
    at += 4
    for _ in range(keys + 1):  # the public keys, then all private ones together
        at += 4 + int.from_bytes(data[at : at + 4])
    return min(len(data), at + 16 * cipher.endswith((b"-gcm@openssh.com", b"-poly1305@openssh.com")))


def is_signed_token(token: str) -> bool:
    """Dot-separated base64url parts, the first a JSON object naming an algorithm."""
    head = token.split(".", 1)[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _decoded(packed: bytes) -> bytes:
    """Base64 of either alphabet, without line ends and padding."""
    whole = packed[: len(packed) - (len(packed) % 4 == 1)].translate(bytes.maketrans(b"-_", b"+/"))
    return base64.b64decode(whole + b"=" * (-len(whole) % 4))


def _value_at(packed: bytes, at: int = 0) -> tuple[str | None, int]:
    """The kind of key that starts there in a run of base64, and the characters of the key or of another DER value."""
    if packed.startswith(b"b3Bl", at):
        size = openssh_end(_decoded(packed[at:]))
        return ("openssh", -(-size * 4 // 3)) if size else (None, 0)
    head = _decoded(packed[at : at + 8])
    size = 2 + (head[1] & 0x7F if head[1] & 0x80 else 0)
    size += int.from_bytes(head[2:size]) if head[1] & 0x80 else head[1]
    length = -(-size * 4 // 3)
    if at + length > len(packed):
        return None, 0
    data = _decoded(packed[at : at + length])[:size]
    if is_der_key(data):
        return "der", length
    return None, length if _members(data) else 0


def _keys_in(candidate: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of each key in lines of base64; a key inside another DER value is part of that."""
    raw = np.frombuffer(candidate.encode(), np.uint8)
    places = np.flatnonzero((raw != 10) & (raw != 13) & (raw != 61))
    packed, done = raw[places].tobytes(), 0
    for m in _KEY_START.finditer(candidate):
        start = int(np.searchsorted(places, m.start()))
        if start < done or len(packed) - start < 32:
            continue
        kind, length = _value_at(packed, start)
        done = start + length
        if kind:
            end = int(places[done - 1]) + 1
            padding = -length % 4
            yield kind, m.start(), end + (padding if candidate.startswith("=" * padding, end) else 0)


def _encoded_twice(candidate: str) -> Span | None:
    """The part of a base64 run that holds a key or token encoded before, as in the secrets of deployment files."""
    places = [k for k, letter in enumerate(candidate) if letter not in "\r\n="]
    inner = _decoded("".join(candidate[k] for k in places).encode()).decode("latin-1")
    found = [span for span in find_spans(inner) if span[1] >= len(PATTERNS)]
    if not found:
        return None
    _, kind, end = max(found, key=lambda span: span[2])
    if enclosing := _PEM_END.match(inner, end):
        end = enclosing.end()
    close = places[min(len(places), -(-end * 4 // 3)) - 1] + 1
    padding = "=" * (-end % 3)
    return 0, kind, close + (len(padding) if candidate.startswith(padding, close) else 0)


def find_spans(text: str) -> list[Span]:
    """All spans of one text, by start and then by kind.  Offsets are code points, ends exclusive."""
    found: list[Span] = []
    for place, (pattern, group, least) in enumerate(PATTERNS.values()):
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), place, m.end()))
    enclosed = []
    for m in _PEM.finditer(text) if "PRIVATE KEY-----" in text else ():
        packed = re.sub(r"\s|\\[nr]|=", "", m[1]).encode()
        if len(packed) >= 32 and (kind := _value_at(packed)[0]):
            enclosed.append((m.start(1), KINDS.index(kind), m.end(1)))
    found += enclosed
    for m in _BASE64.finditer(text):
        if _TWICE.match(m[0]) and (twice := _encoded_twice(m[0])):
            found.append((m.start(), twice[1], m.start() + twice[2]))
        for kind, start, end in _keys_in(m[0]) if _KEY_START.search(m[0]) else ():
            start, end = m.start() + start, m.start() + end
            if not any(begin < end and start < close for begin, _, close in enclosed):
                found.append((start, KINDS.index(kind), end))
    for m in _HEX.finditer(text):
        data = bytes.fromhex(m[0])
        size = (_der_end(data, 0) or (0, 0))[1]
        if is_der_key(data[:size]):
            found.append((m.start(), KINDS.index("der"), m.start() + 2 * size))
    for m in _TOKEN.finditer(text):
        if is_signed_token(m[0]):
            found.append((m.start(), KINDS.index("jwt"), m.end()))
    return sorted(set(found))


def _start_scan() -> Callable[[list[str | None]], dict[str, list]]:
    def scan(texts: list[str | None]) -> dict[str, list]:
        spans = [find_spans(text) if text else [] for text in texts]
        return {
            "secret_kinds": [[KINDS[kind] for _, kind, _ in row] for row in spans],
            "secret_starts": [[start for start, _, _ in row] for row in spans],
            "secret_ends": [[end for _, _, end in row] for row in spans],
        }

    return scan


def scan_secrets(documents: DataFrame, keep_text: bool = True) -> DataFrame:
    """``documents`` with arrays ``secret_kinds, secret_starts, secret_ends``, one entry per span.

    A null or empty text has no spans.  Repeated rows are scanned alike; all other columns pass through.
    """
    added = "secret_kinds array<string>, secret_starts array<bigint>, secret_ends array<bigint>"
    return append_columns(documents, ["text"], added, _start_scan, keep_text)


def redact_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with every span of ``text`` replaced by ``[kind]``; overlapping spans become one.

    ``n_chars``, where there is such a column, follows the new text.  A null text stays null.
    """

    def start() -> Callable[..., dict[str, list]]:
        def redact(texts: list[str | None]) -> dict[str, list]:
            return {"text": [text and redacted(text) for text in texts]}

        return redact

    clean = append_columns(documents, ["text"], "text string", start)
    if "n_chars" in documents.columns:
        clean = clean.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return clean.select(*documents.columns)


def redacted(text: str) -> str:
    """One text with its secrets replaced."""
    parts, done = [], 0
    for start, kind, end in find_spans(text):
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document: counts of the pattern kinds, a digest of their spans, and all spans as text."""

    def start() -> Callable[..., dict[str, list]]:
        def report(kinds: list, starts: list, ends: list) -> dict[str, list]:
            rows = [list(zip(*row, strict=True)) for row in zip(kinds, starts, ends, strict=True)]
            written = [[f"{kind}:{begin}:{end}" for kind, begin, end in row] for row in rows]
            base = [",".join(w for w in row if w.split(":")[0] in PATTERNS) for row in written]
            counts = {f"n_{kind}": [sum(k == kind for k in row) for row in kinds] for kind in PATTERNS}
            digests = [hashlib.sha256(row.encode()).hexdigest() for row in base]
            return counts | {"base_sha256": digests, "spans": [",".join(row) for row in written]}

        return report

    found = scan_secrets(documents.select("doc_id", "text"), keep_text=False)
    added = "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    return append_columns(found, ["secret_kinds", "secret_starts", "secret_ends"], added, start, keep_inputs=False)
