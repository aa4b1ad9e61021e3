"""Detect credentials in text, including those hidden under nested encodings."""

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from chartmill.llm.columns import sanitize_text
from chartmill.llm.unwrapping import Layer, CompressedStream, decode_layer
from chartmill.llm.workers import with_computed

SECRET_KINDS = ("assign", "access", "hex")
MIN_ASSIGNED_CHARACTERS = 12

_KEYWORD_STEMS = (b"passw", b"secret", b"token", b"key")
_KEYWORD_SUFFIXES = (b"password", b"passwd", b"secret", b"token", b"key")
_ASSIGNMENT_PATTERN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE,
)
_ACCESS_KEY_PATTERN = re.compile(rb"AKIA[A-Z0-9]{14,}")
_HEX_PATTERN = re.compile(rb"[0-9a-f]{16,}")
_HEX_MASK = bytes(byte in b"0123456789abcdef" for byte in range(256))
_SHORTEST_HEX = b"\x01" * 16

_SCHEMA = (
    "secrets array<struct<kind:string,start:int,end:int,encodings:array<string>>>,"
    "fully_decoded boolean"
)


class Secret(NamedTuple):
    """A detected secret's kind, span and encodings (outermost first)."""

    kind: str
    start: int
    end: int
    encodings: tuple[str, ...]


def scan_secrets(
    documents: DataFrame,
    text_column: str = "text",
    max_decoded_bytes: int | None = None,
) -> DataFrame:
    """Add the columns `secrets`, a list of (kind, start, end, encodings), and `fully_decoded`.

    The kinds are `assign` (a password, secret, token or API key assigned a value of 12 or more
    characters), `access` (an access key id) and `hex` (16 or more lowercase hex digits). Spans are
    zero-based, end-exclusive code point offsets into the full text; the list is sorted by start,
    then kind. A plaintext secret has no encodings. For a secret encoded with URL or Unicode
    escapes, UTF-16, base64 or compression, nested to any depth, the span covers the encoded text.

    Compressed streams are read to the end in chunks. A long segment with no safe split point, such
    as a single base64 run, is read in chunks that overlap by 512 KB, so a secret there is found if
    its encoded form fits in the overlap. Only nested streams are fully buffered, still compressed.
    Set `max_decoded_bytes` to cap each stream and guard against zip bombs. If a stream exceeds it,
    the secrets found so far are kept, `fully_decoded` is false and other layers are still scanned.

    Null or empty texts have no secrets, and duplicate rows are scanned separately. No shuffle is
    required.

    Texts are never truncated, and an empty input returns no rows. Existing columns are preserved
    unless they share a name with an output column, in which case they are replaced.
    """

    def scan_batch(texts: pa.Array) -> tuple:
        results = [
            find_secrets(text, max_decoded_bytes) for text in _to_utf8_bytes(texts)
        ]
        return [secrets for secrets, _ in results], [
            fully_decoded for _, fully_decoded in results
        ]

    return with_computed(documents, sanitize_text(text_column), scan_batch, _SCHEMA)


def find_secrets(
    text: bytes, max_decoded_bytes: int | None = None
) -> tuple[list[Secret], bool]:
    """Scan UTF-8 text and all nested layers; return the secrets and whether decoding completed."""
    findings: dict[tuple[int, int, int], tuple[str, ...]] = {}

    def scan_and_get_streams(layer: Layer) -> list[CompressedStream]:
        return [
            CompressedStream(*location, _may_end_mid_assignment, max_decoded_bytes)
            for location in _scan_layer(layer, findings)
        ]

    # Read depth-first so that only one stream is open per nesting level.
    seen = set()
    streams = scan_and_get_streams(Layer(text))
    fully_decoded = True
    while streams:
        if not (chunk := streams[-1].next_piece()):
            fully_decoded &= streams.pop().whole
        elif _register_if_new(chunk, seen):
            streams += scan_and_get_streams(chunk)
    return _to_code_point_offsets(text, findings), fully_decoded


def _scan_layer(root: Layer, findings: dict) -> list[tuple[Layer, re.Match]]:
    """Add secrets in a layer and its nested layers to `findings`; return compressed stream starts."""
    seen = set()
    worklist = deque([root])
    stream_starts = []
    while worklist:
        layer = worklist.popleft()
        for kind, match in _find_matches(layer.content):
            start, end = layer.origin(*match.span())
            key = (int(start), SECRET_KINDS.index(kind), int(end))
            findings[key] = min(
                findings.get(key, layer.encodings), layer.encodings, key=len
            )
        worklist += (
            child
            for child in decode_layer(layer, stream_starts)
            if _register_if_new(child, seen)
        )
    return stream_starts


def _register_if_new(layer: Layer, seen: set) -> bool:
    """Add a layer to `seen` if it is new and non-empty; return whether it was added."""
    if not layer.content:
        return False
    # The same content from the same source span means a cycle or another path to a known layer.
    identity = (
        xxhash.xxh3_128_digest(layer.content),
        *layer.origin(0, len(layer.content)),
    )
    if identity in seen:
        return False
    seen.add(identity)
    return True


def _may_end_mid_assignment(content: bytes) -> bool:
    """Return whether `content` may end between an assignment's keyword and its value."""
    return content.rstrip(b" :=\"'").lower().endswith(_KEYWORD_SUFFIXES)


def _find_matches(content: bytes) -> Iterator[tuple[str, re.Match]]:
    """Yield the leftmost non-overlapping matches of each kind. Prefilters skip most regex scans."""
    lowered = content.lower()
    if any(stem in lowered for stem in _KEYWORD_STEMS):
        for match in _ASSIGNMENT_PATTERN.finditer(content):
            if len(match[2]) >= MIN_ASSIGNED_CHARACTERS:
                yield "assign", match
    for match in _ACCESS_KEY_PATTERN.finditer(content):
        yield "access", match
    if (hex_start := content.translate(_HEX_MASK).find(_SHORTEST_HEX)) >= 0:
        for match in _HEX_PATTERN.finditer(content, hex_start):
            yield "hex", match


def _to_code_point_offsets(text: bytes, findings: dict) -> list[Secret]:
    if not findings:
        return []
    continuation_offsets = np.flatnonzero(
        (np.frombuffer(text, np.uint8) & 0xC0) == 0x80
    )

    def to_char_offset(byte_offset: int) -> int:
        return byte_offset - int(continuation_offsets.searchsorted(byte_offset))

    return [
        Secret(
            SECRET_KINDS[kind], to_char_offset(start), to_char_offset(end), encodings
        )
        for (start, kind, end), encodings in sorted(findings.items())
    ]


def _to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()
