"""Secret scan: patterns find candidates, and a look at their decoded structure confirms keys and signed tokens."""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
HEX_ANY_CASE = re.compile(r"(?:[0-9A-Fa-f]{2})+")
# Anything that can hold a hex string, an encoded key or a signed token.
LONG_RUN = re.compile(r"[A-Za-z0-9+/_=.-]{32,}")
# The first of three parts with dots between them, as in a signed token; the second holds JSON, so it starts with "e".
TOKEN_PARTS = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]++)(?=\.(e[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+))")
TOKEN_START = re.compile("eyJ")
# Inside a quoted string, line ends are written as escapes.
PEM = re.compile(r"-----BEGIN ([A-Z0-9 ]+)-----((?:[A-Za-z0-9+/=\s]++|\\++[nr]?)++)-----END \1-----")
PEM_BREAK = re.compile(r"\\+[nr]?|\s+")
# In the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "signed_token", "der_key", "ssh_key"]
MIN_ASSIGNED = 8


def from_base64(text: str) -> bytes | None:
    """Bytes of standard or URL-safe base64 with or without padding; None if it is neither."""
    plain = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def json_object(text: str, start: int = 0) -> dict:
    """The JSON object that fills ``text`` from ``start`` on; empty if there is none."""
    try:
        found, end = json.JSONDecoder().raw_decode(text, start)
    except (ValueError, RecursionError):
        return {}
    return found if isinstance(found, dict) and not text[end:].strip() else {}


def decoded(text: str) -> str:
    """Base64 as one character a byte, which is enough to tell JSON."""
    return (from_base64(text) or b"").decode("latin-1")


def is_signed_token(text: str) -> bool:
    """Three parts of base64, the first a JSON header that names its algorithm, the second JSON too."""
    parts = text.split(".")
    return len(parts) == 3 and "alg" in json_object(decoded(parts[0])) and is_claims(parts[1])


def is_claims(text: str) -> bool:
    claims = decoded(text)
    return bool(json_object(claims)) or claims.strip() == "{}"


def signed_tokens(run: str) -> Iterator[tuple[int, int]]:
    """Spans of the signed tokens inside a longer run, such as the path of a URL."""
    for m in TOKEN_PARTS.finditer(run):
        starts = [start.start() for start in TOKEN_START.finditer(m[1])]
        if not starts or not is_claims(m[2].split(".")[0]):
            continue
        # Starts a multiple of four characters apart share their bytes, which are decoded once.
        headers: dict[int, tuple[int, str]] = {}
        for start in starts:
            if start % 4 not in headers:
                headers[start % 4] = (start, decoded(m[1][start:]))
            first, header = headers[start % 4]
            if header.endswith("}") and "alg" in json_object(header, (start - first) // 4 * 3):
                yield m.start() + start, m.end(2)
                break


def der_fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of DER values that fill ``data`` exactly; None if their lengths don't add up."""
    out, at = [], 0
    while at < len(data):
        head = data[at : at + 2]
        if len(head) < 2:
            return None
        tag, size, at = head[0], head[1], at + 2
        if size & 0x80:
            more = size & 0x7F
            if not 1 <= more <= 4 or at + more > len(data):
                return None
            size, at = int.from_bytes(data[at : at + more], "big"), at + more
        if at + size > len(data):
            return None
        out.append((tag, data[at : at + size]))
        at += size
    return out


def is_der_key(data: bytes) -> bool:
    """A DER sequence whose nested lengths fit and that holds numbers, bit strings or octet strings, as keys do."""
    outer = der_fields(data) if len(data) >= 32 and data[0] == 0x30 else None
    if not outer or len(outer) != 1:
        return False
    inner = der_fields(outer[0][1])
    if not inner or len(inner) < 2:
        return False
    nested = [der_fields(content) for tag, content in inner if tag == 0x30]
    return None not in nested and all(tag in (0x02, 0x03, 0x04, 0x30, 0xA0, 0xA1) for tag, _ in inner) and any(len(c) >= 16 for _, c in inner)


def is_ssh_key(data: bytes) -> bool:
    """An OpenSSH private key, or a public one: fields with 32-bit lengths, the first of which names the kind."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    fields, at = [], 0
    while at + 4 <= len(data):
        size = int.from_bytes(data[at : at + 4], "big")
        fields.append(data[at + 4 : at + 4 + size])
        at += 4 + size
    return at == len(data) and len(fields) >= 2 and fields[0].startswith((b"ssh-", b"ecdsa-", b"sk-"))


def confirmed_kind(text: str) -> str | None:
    """What an encoded string turns out to be once it is decoded."""
    if is_signed_token(text):
        return "signed_token"
    contents = [bytes.fromhex(text)] if HEX_ANY_CASE.fullmatch(text) else []
    contents += [data for data in [from_base64(text)] if data]
    return next((kind for data in contents for kind, fits in (("der_key", is_der_key), ("ssh_key", is_ssh_key)) if fits(data)), None)


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every secret in code points, in order; kinds are places in :data:`KINDS`."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    for run in LONG_RUN.finditer(text):
        start = run.start()
        spans += [(start + m.start(), 2, start + m.end()) for m in HEX.finditer(run[0])]
        # The run may begin with the name that the value is assigned to.
        value = run[0].rsplit("=", 1)[-1] if "=" in run[0].rstrip("=") else run[0]
        value = value if len(value) >= 32 else run[0]
        if kind := confirmed_kind(value.strip(".") if value.count(".") != 2 else value):
            offset = start + run[0].index(value)
            spans.append((offset, KINDS.index(kind), offset + len(value)))
        if kind != "signed_token" and "eyJ" in run[0]:
            spans += [(start + a, KINDS.index("signed_token"), start + b) for a, b in signed_tokens(run[0])]
    if "-----BEGIN " in text:
        spans += [(m.start(), KINDS.index(kind), m.end()) for m in PEM.finditer(text) if (kind := confirmed_kind(PEM_BREAK.sub("", m[2])))]
    return sorted(set(spans))


def _spans(text: Column, find: Callable[[str], list[tuple[int, int, int]]]) -> Column:
    @F.arrow_udf("array<struct<kind: string, first: int, last: int>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("first", pa.int32()), ("last", pa.int32())]))
        for texts in batches:
            yield pa.array([[{"kind": KINDS[k], "first": a, "last": b} for a, k, b in find(t or "")] for t in texts.to_pylist()], kind)

    return scan(text)


def find_secrets(text: Column) -> Column:
    """Array of ``(kind, first, last)``: the secrets in ``text`` by position, ``last`` exclusive, in code points.

    ``assign`` is a value given to a name such as ``password``, ``access`` an
    access key id, ``hex`` a long hexadecimal string.  ``signed_token``,
    ``der_key`` and ``ssh_key`` are reported only where the decoded bytes have
    that structure.  Spans of different kinds may overlap.  Null and empty
    texts have none.
    """
    return _spans(text, secret_spans)
