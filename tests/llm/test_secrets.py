"""Patterns agree with a plain reading of their rules; structures have to decode.

All credentials are made up for the test: keys are built here from zeros and
counters, and open nothing.
"""

from __future__ import annotations

import base64
import json
import re

from dosemart.llm.secrets import find_secrets, redact, scan_secrets


def _der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else bytes([0x82]) + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


RSA = _der(0x30, _der(2, b"\0"), *[_der(2, bytes(range(1, 40 + k))) for k in range(8)])
WRAPPED = _der(0x30, _der(2, b"\0"), _der(0x30, _der(6, b"\x2a\x86\x48")), _der(4, RSA))
_field = lambda b: len(b).to_bytes(4, "big") + b
OPENSSH = b"openssh-key-v1\0" + _field(b"none") * 2 + _field(b"") + b"\0\0\0\1" + bytes(40)
_part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
TOKEN = f"{_part({'alg': 'HS256'})}.{_part({'sub': 'nobody'})}.AAAAAAAA"


def _kinds(text):
    return [(k, text[a:b]) for k, a, b in find_secrets(text)]


def test_structures_are_confirmed_by_decoding():
    for key in (RSA, WRAPPED, OPENSSH):
        text = base64.b64encode(key).decode()
        assert ("key", text) in _kinds(f"é {text} z")
        lines = "\n".join(text[i:i + 64] for i in range(0, len(text), 64))
        assert ("key", lines) in _kinds(f"-----BEGIN PRIVATE KEY-----\n{lines}\n-----END")
        assert ("key", key.hex()) in _kinds(f"x={key.hex()};")
        assert not any(k == "key" for k, _ in _kinds(base64.b64encode(key[:-3]).decode()) if key != OPENSSH)
    assert ("token", TOKEN) in _kinds(f"Bearer {TOKEN}.")
    assert _kinds("eyJub3QganNvbg.eyJub3QganNvbg.AAAA " + "A" * 80 + " " + base64.b64encode(bytes(60)).decode()) == []


def test_keys_end_where_their_length_says():
    private = _field(b"made up") + _field(bytes(range(1, 60)))
    for key in (RSA, WRAPPED, OPENSSH[:-40] + private):
        text = base64.b64encode(key).decode()
        bare = text.rstrip("=")
        for after in ("\nword", "\nword\nanother\n", "\r\n    indented", "\\nword", " word", "\n" + "ab" * 30):
            assert ("key", bare) in _kinds(f"see {bare}{after}"), after
        for gap in ("\n", "\r\n", "\\n", "\\r\\n", "\\\\n", "\n    ", "\n\t"):
            lines = gap.join(text[i:i + 64] for i in range(0, len(text), 64))
            assert ("key", lines) in _kinds(f"-----BEGIN PRIVATE KEY-----{gap}{lines}{gap}-----END"), gap
        assert [k for k in _kinds(f"{'ab' * 32}\n{bare}\n{bare}\nend") if k[0] == "key"] == [("key", bare)] * 2


def test_patterns_match_their_plain_rules():
    texts = ["password=abcdef", "PassWd: 'x.y-z/=+'", "api_key=short token = \"0123456789abcdef01234567\"",
             "secret: token: password: abcdefgh", "apikey==abcdefg", "AKIA" + "A" * 15, "AKIA" + "Z9" * 9 + "a",
             "f" * 23 + " " + "0a" * 12 + "G" + "b" * 40, "paſſword=abcdef toKen=abcdef", "", None, "paKSSwd token=é"]
    rules = {"assign": (r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([a-z0-9+/_.=-]+)", 2, 6),
             "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
    for text in texts:
        want = sorted(((m.start(), list(rules).index(k), k, m.end()) for k, (rule, group, least) in rules.items()
                       for m in re.finditer(rule, text or "") if len(m[group]) >= least))
        assert find_secrets(text) == [(k, a, b) for a, _, k, b in want], text


def test_tables_keep_every_row(spark):
    rows = [(1, f"a {TOKEN} b", "x"), (2, None, None), (None, "", "y"), (1, "clean", "z"), (3, "k " * 50_000 + "token=abcdef", "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = {(r["doc_id"], len(r["spans"])) for r in scan_secrets(df).collect()}
    assert got == {(1, 1), (2, 0), (None, 0), (1, 0), (3, 1)}
    clean = redact(df)
    assert clean.columns == df.columns
    texts = [r["text"] for r in clean.orderBy("spans").collect()]
    assert len(texts) == 5 and "a [token] b" in texts and None in texts
    assert ("k " * 50_000 + "[assign]") in texts
    assert scan_secrets(df.limit(0)).count() == 0
