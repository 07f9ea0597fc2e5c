"""Secrets in texts: patterns, and structures confirmed by decoding.

Three patterns report what looks like a credential. Beyond them, runs of base64
or hex are decoded, and reported only if what they hold is built like a key or a
signed token: DER whose nested lengths add up and whose contents are those of a
private key, an OpenSSH private key, or a JSON token header that names an
algorithm. A structure has to hold together; its looks are not enough.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from dosemart.llm.textblocks import tidy

#: The kinds of the patterns, then those of the confirmed structures.
KINDS = ("assign", "access", "hex", "token", "key")

_ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Words without which a text has no assignment; lower() finds them sooner than the pattern.
_NAMES = ("passw", "secret", "token", "api")

_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]{4,})\.([A-Za-z0-9_-]*)")
#: What parts the lines of a key: a line break, as it is or escaped as in JSON, and indentation.
_BREAK = r"[\x20\t]*(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*"
#: Where the base64 of a DER sequence or of an OpenSSH key begins; an escape may come before.
_KEY_START = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))(?:M[A-I]|b3BlbnNzaC1r)[A-Za-z0-9+/]{14,}")
_LINE = re.compile(rf"(?:{_BREAK})?([A-Za-z0-9+/]+)")
_LINES = re.compile(rf"[A-Za-z0-9+/]+(?:{_BREAK}[A-Za-z0-9+/]+)*")
_PADDING = re.compile("={0,2}")
#: The first bytes of a key: a sequence, its length and a version number, or OpenSSH's name.
_KEY_HEAD = re.compile(rb"\x30(?:[\0-\x7f]|\x81.|\x82..|\x83...|\x84....)\x02\x01[\0-\3]|openssh-key", re.DOTALL)
_HEX_BYTES = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){24,}(?![0-9A-Fa-f])")


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by start and then kind; end is exclusive."""
    if not text:
        return []
    found = [("access", *m.span()) for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    low = text.lower()
    if any(name in low for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "eyJ" in text:
        found += [("token", *m.span()) for m in _TOKEN.finditer(text) if _is_token(m[1], m[2])]
    found += [("key", *span) for span in _base64_keys(text)]
    found += [("key", m.start(), m.start() + 2 * size) for m in _HEX_BYTES.finditer(text)
              if (size := _key_size(bytes.fromhex(m[0])))]
    return sorted(set(found), key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def _base64_keys(text: str) -> Iterator[tuple[int, int]]:
    """Where private keys in base64 stand. A key ends where its own length says, whatever
    words or lines come after it."""
    at = 0
    while start := _KEY_START.search(text, at):
        at = start.end()
        if not _KEY_HEAD.match(_from_base64(start[0][:16])):
            continue
        lines = list(_LINE.finditer(text, start.start(), _LINES.match(text, start.start()).end()))
        left = -(-_key_size(_from_base64("".join(line[1] for line in lines))) * 4 // 3)
        if not left:
            continue
        for line in lines:
            left -= len(line[1])
            if left <= 0:
                break
        at = _PADDING.match(text, line.end() + min(left, 0)).end()
        yield start.start(), at


def _from_base64(packed: str) -> bytes:
    try:
        return base64.b64decode(packed[:len(packed) // 4 * 4] if len(packed) % 4 == 1
                                else packed + "=" * (-len(packed) % 4))
    except binascii.Error:
        return b""


def _json(text: str):
    try:
        return json.loads(base64.urlsafe_b64decode(text + "=" * (-len(text) % 4)))
    except (ValueError, RecursionError):
        return None


def _is_token(header: str, claims: str) -> bool:
    """A signed token's header is a JSON object that names its algorithm."""
    head = _json(header)
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(_json(claims), dict)


def _key_size(data: bytes) -> int:
    """How many bytes at the beginning of ``data`` are a private key; 0 if none are."""
    if data[:1] != b"\x30":
        return _openssh_size(data)
    more = data[1] & 0x7F if data[1:2] >= b"\x80" else 0
    size = 2 + more + int.from_bytes(data[2:2 + more] if more else data[1:2], "big")
    return size if size <= len(data) and _is_der_key(data[:size]) else 0


def _openssh_size(data: bytes) -> int:
    """The magic string; cipher, derivation and its options; the number of keys, the public
    ones and the private part, each after its length. A key that is cut off, or has no
    private part where it should be, is taken to fill ``data``."""
    at = len(b"openssh-key-v1\0")
    if data[:at] != b"openssh-key-v1\0":
        return 0
    for _ in range(3):
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    if at + 4 > len(data):
        return 0
    keys, at, size = int.from_bytes(data[at:at + 4], "big"), at + 4, 0
    while keys >= 0 and at + 4 <= len(data):
        size = int.from_bytes(data[at:at + 4], "big")
        keys, at = keys - 1, at + 4 + size
    return at if keys < 0 and size and at <= len(data) else len(data)


def _items(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tagged values that fill ``data`` exactly, or None if their lengths do not add up."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            more = size & 0x7F
            if not 1 <= more <= 4 or at + more > len(data):
                return None
            size, at = int.from_bytes(data[at:at + more], "big"), at + more
        if at + size > len(data):
            return None
        out.append((tag, data[at:at + size]))
        at += size
    return out


def _is_der_key(data: bytes) -> bool:
    """A sequence of a small version number and a private key's parts: the numbers
    of an RSA key, the octets of an elliptic-curve key, or an algorithm and a wrapped key."""
    if data[:1] != b"\x30" or not (outer := _items(data)) or len(outer) != 1:
        return False
    parts = _items(outer[0][1])
    if not parts or parts[0][0] != 0x02 or len(parts[0][1]) != 1 or parts[0][1][0] > 3:
        return False
    tags = [tag for tag, _ in parts[1:]]
    if len(tags) >= 5 and set(tags[:5]) == {0x02}:
        return True
    if tags[:1] == [0x04]:
        return len(parts[1][1]) >= 16
    return tags[:2] == [0x30, 0x04] and (_items(parts[1][1]) or [(0, b"")])[0][0] == 0x06


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for each row of ``docs`` (doc_id, text): all secrets of the
    whole text as structs of kind, start and end.

    Null and empty texts have no spans. Repeated rows each give a row; other
    columns are ignored. Memory: one batch of texts at a time.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches):
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(text.as_py())]
                     for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(spans, pa.list_(kind))], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        tidy(scan), "doc_id long, spans array<struct<kind string, start long, end long>>")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret of ``text`` replaced by ``[kind]``; all rows and columns stay."""
    def clean(batches):
        for batch in batches:
            texts = [_redacted(text.as_py()) for text in batch.column("text")]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(tidy(clean), docs.schema)


def _redacted(text: str | None) -> str | None:
    spans = find_secrets(text)
    if not spans:
        return text
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])
