"""Secret scans: pattern matches plus structural confirmation of encoded keys.

Plain patterns find assignments, access keys and long hex runs. A second pass
decodes base64 and hex candidates and reports only what parses: private or public
keys in DER form with consistent nested lengths, binary SSH keys and signed tokens
whose header is a JSON object naming an algorithm.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from hirescope.llm.columns import id_and_text, map_texts

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_VALUE, MIN_ACCESS = 6, 20

# Line breaks may split a base64 body, as they do in key files. In YAML the lines are
# indented, and in JSON the breaks are escaped.
LINE_BREAK = re.compile(r"(?:[\x20\t]*(?:[\r\n]|\\+[rn]))+[\x20\t]*")
BASE64_RUN = re.compile(rf"[A-Za-z0-9+/]{{40,}}(?:{LINE_BREAK.pattern}[A-Za-z0-9+/]+)*={{0,2}}")
HEX_RUN = re.compile(r"[0-9A-Fa-f]{48,}")
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]*\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")

KINDS = ("assign", "access", "hex", "der_key", "ssh_key", "signed_token")

# Tags of DER: integer, bit string, octet string, null, object id, sequence, set.
INTEGER, BIT_STRING, OCTET_STRING, NULL, OBJECT_ID, SEQUENCE, SET = 0x02, 0x03, 0x04, 0x05, 0x06, 0x30, 0x31
SSH_NAMES = (b"ssh-rsa", b"ssh-dss", b"ssh-ed25519", b"ecdsa-sha2-")
SSH_PRIVATE = b"openssh-key-v1\0"
# Length-prefixed fields of a public SSH key, its name included.
SSH_FIELDS = {b"ssh-rsa": 3, b"ssh-dss": 5, b"ssh-ed25519": 2}
SSH_FIELDS |= {b"ecdsa-sha2-nistp" + size: 3 for size in (b"256", b"384", b"521")}


def _der_children(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and value of each element that fills ``data`` exactly, else None."""
    at, found = 0, []
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length >= 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > len(data):
                return None
            length, at = int.from_bytes(data[at : at + size], "big"), at + size
        if at + length > len(data):
            return None
        found.append((tag, data[at : at + length]))
        at += length
    return found


def is_der_key(data: bytes) -> bool:
    """Whether ``data`` is one DER sequence laid out like a key."""
    top = _der_children(data)
    if not top or len(top) != 1 or top[0][0] != SEQUENCE:
        return False
    parts = _der_children(top[0][1])
    if not parts:
        return False
    tags = [tag for tag, _ in parts]
    if tags[0] == INTEGER:
        # RSA and DSA numbers; an elliptic private key; a wrapped private key.
        if len(tags) >= 5 and all(t == INTEGER for t in tags):
            return True
        if len(tags) == 2 and tags[1] == INTEGER:
            return len(parts[0][1]) >= 64
        if len(tags) >= 2 and tags[1] == OCTET_STRING:
            return len(parts[1][1]) >= 16
        if len(tags) >= 3 and tags[1] == SEQUENCE and tags[2] == OCTET_STRING:
            inner = _der_children(parts[1][1])
            return bool(inner) and inner[0][0] == OBJECT_ID
        return False
    if tags == [SEQUENCE, BIT_STRING] or tags == [SEQUENCE, OCTET_STRING]:
        inner = _der_children(parts[0][1])
        return bool(inner) and inner[0][0] == OBJECT_ID
    return False


def is_ssh_key(data: bytes) -> bool:
    """Whether ``data`` is a binary SSH key: a known name, then length-prefixed fields.

    A private key has three fields that say how it is locked, the number of its keys, each
    public key, and the private part; they fill it exactly.
    """
    if data.startswith(SSH_PRIVATE):
        at = _after_fields(data, len(SSH_PRIVATE), 3)
        keys = int.from_bytes(data[at : at + 4], "big")
        return 0 < keys <= len(data) // 4 and _after_fields(data, at + 4, keys + 1) == len(data)
    at, fields = 0, []
    while at + 4 <= len(data):
        size = int.from_bytes(data[at : at + 4], "big")
        at += 4 + size
        if at > len(data):
            return False
        fields.append(data[at - size : at])
    return at == len(data) and len(fields) >= 2 and fields[0].startswith(SSH_NAMES)


def is_signed_token(text: str) -> bool:
    """Whether the first of three dotted parts is a JSON header with an algorithm."""
    head = text.split(".")[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _decoded_kind(data: bytes) -> str | None:
    if is_der_key(data):
        return "der_key"
    return "ssh_key" if is_ssh_key(data) else None


def _decode(digits: str) -> bytes:
    """The whole bytes in ``digits``, which may lack padding."""
    digits = digits[: len(digits) - (len(digits) % 4 == 1)]
    return base64.b64decode(digits + "=" * (-len(digits) % 4))


def _after_fields(data: bytes, at: int, count: int) -> int:
    """Where ``count`` length-prefixed fields from ``at`` on end."""
    for _ in range(count):
        at += 4 + int.from_bytes(data[at : at + 4], "big")
    return at


def _leading_key(digits: str, at: int) -> bytes:
    """What a key at ``digits[at:]`` would hold by its own lengths; empty when none starts there."""
    head = _decode(digits[at : at + 48])
    if head[:1] == bytes([SEQUENCE]) and len(head) > 6:
        size = head[1] & 0x7F if head[1] >= 0x80 else 0
        length = 2 + size + (int.from_bytes(head[2 : 2 + size], "big") if size else head[1])
        return _decode(digits[at : at + _n_digits(length)]) if size <= 4 else b""
    if head.startswith(SSH_PRIVATE):
        # Cipher, key derivation and its options; the number of keys, which is 1; both halves.
        data = _decode(digits[at:])
        return data[: _after_fields(data, _after_fields(data, len(SSH_PRIVATE), 3) + 4, 2)]
    if head[4:].startswith(SSH_NAMES):
        data = _decode(digits[at:])
        fields = SSH_FIELDS.get(data[4 : _after_fields(data, 0, 1)])
        return data[: _after_fields(data, 0, fields)] if fields else data
    return b""


def _n_digits(n_bytes: int) -> int:
    """Base64 digits of ``n_bytes`` bytes, without padding."""
    return -(-n_bytes * 4 // 3)


def _base64_keys(run: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, kind) of the keys in a base64 run.

    A key starts with a line and ends where its own lengths say. Lines before and
    after it may be plain words or other keys.
    """
    breaks = [m.span() for m in LINE_BREAK.finditer(run)]
    starts = [0, *(end for _, end in breaks)]
    # How many digits stand before each line.
    before = [0]
    for start, (end, _) in zip(starts, breaks):
        before.append(before[-1] + end - start)
    digits = LINE_BREAK.sub("", run).rstrip("=")
    done = 0
    for start, at in zip(starts, before):
        if at < done:
            continue
        data = _leading_key(digits, at)
        if kind := _decoded_kind(data):
            done = at + _n_digits(len(data))
            line = bisect_left(before, done) - 1
            end = starts[line] + done - before[line]
            tail = run[end : end + 2]
            yield start, end + len(tail) - len(tail.lstrip("=")), kind


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the pattern matches, by start and then kind."""
    spans = [
        (m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= MIN_VALUE
    ]
    spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(spans, key=_span_order)


def confirmed_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of candidates whose decoded structure is a key or token."""
    spans = []
    for m in BASE64_RUN.finditer(text):
        # A run may begin with the letter of an escaped line break.
        skip = m.start() + (text[m.start() - 1 : m.start()] == "\\" and m[0][0] in "rn")
        spans += [(skip + start, skip + end, kind) for start, end, kind in _base64_keys(text[skip : m.end()])]
    for m in HEX_RUN.finditer(text):
        if kind := _decoded_kind(bytes.fromhex(m[0][: len(m[0]) // 2 * 2])):
            spans.append((m.start(), m.end(), kind))
    spans += [(m.start(), m.end(), "signed_token") for m in SIGNED_TOKEN.finditer(text) if is_signed_token(m[0])]
    return spans


def _span_order(span: tuple[int, int, str]) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


def _render(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _scan_batch(batch: pa.RecordBatch) -> dict:
    out = {k: [] for k in ("n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_confirmed")}
    for text in batch.column("text").to_pylist():
        base, confirmed = base_spans(text), confirmed_spans(text)
        for kind in ("assign", "access", "hex"):
            out[f"n_{kind}"].append(sum(s[2] == kind for s in base))
        out["base_sha256"].append(hashlib.sha256(_render(base).encode()).hexdigest())
        out["spans"].append(_render(sorted(base + confirmed, key=_span_order)))
        out["n_confirmed"].append(len(confirmed))
    return {"doc_id": batch.column("doc_id"), **out}


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document with the secrets found in its whole text.

    ``n_assign``, ``n_access`` and ``n_hex`` count pattern matches, and
    ``n_confirmed`` the structurally confirmed ones. ``spans`` lists all as
    ``kind:start:end`` in code points, end exclusive, ordered by start and then
    kind. ``base_sha256`` is the digest of the pattern matches listed alike. A
    null or empty text has no spans; repeated rows are scanned one by one.
    """
    return map_texts(
        id_and_text(docs),
        _scan_batch,
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_confirmed long",
    )
