"""Decode nested encodings in a text one layer at a time, tracking offsets into the original."""

import base64
import bz2
import gzip
import io
import lzma
import re
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import zstandard

# Single-character escape sequences. Each group is named after the encoding it reports.
_ESCAPE = re.compile(
    rb"%(?P<url>[0-9A-Fa-f]{2})"
    rb"|(?P<unicode>\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2}|\\u\{[0-9A-Fa-f]{1,6}\}"
    rb"|%u[0-9A-Fa-f]{4}|&#[xX][0-9A-Fa-f]{1,6};|&#[0-9]{1,7};"
    # Full-width ASCII, then zero-width characters, the byte-order mark and the soft hyphen.
    rb"|\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]"
    rb"|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf|\xc2\xad)"
)
# Bytes literals use these short escapes for a few bytes and hex escapes for the rest.
_LETTER_ESCAPES = {rb"\t": 9, rb"\n": 10, rb"\r": 13, rb"\'": 39, rb"\\": 92}
_BYTES_ESCAPE = re.compile(
    b"|".join([_ESCAPE.pattern, *map(re.escape, _LETTER_ESCAPES)])
)
_ESCAPE_MARKERS = (
    b"%",
    b"\\",
    b"&#",
    b"\xef",
    b"\xe2\x80",
    b"\xe2\x81\xa0",
    b"\xc2\xad",
)
_UTF16 = re.compile(rb"(?:[\x09-\x7e]\x00){8,}[\x09-\x7e]?")
# The shortest secret encodes to 22 characters. Lines of 60 or more may wrap onto the next line.
_BASE64_ALPHABET = rb"[A-Za-z0-9+/_-]"
_BASE64_MASK = bytes(
    bool(re.match(_BASE64_ALPHABET, bytes([byte]))) for byte in range(256)
)
_MIN_BASE64_RUN = b"\x01" * 22
_BASE64 = re.compile(
    rb"(?:%s{60,}\r?\n)*%s*={0,2}" % (_BASE64_ALPHABET, _BASE64_ALPHABET)
)
# Magic bytes of the supported compression formats.
_COMPRESSION_HEADER = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9])"
    rb"|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)"
)
_READERS = {
    "gzip": gzip.open,
    "bzip2": bz2.open,
    "xz": lzma.open,
    "zstd": zstandard.open,
}
_DECOMPRESSION_ERRORS = (
    OSError,
    EOFError,
    zlib.error,
    lzma.LZMAError,
    zstandard.ZstdError,
)

# Target chunk size when decompressing a stream.
CHUNK_BYTES = 2**18
# After this many bytes with no safe split point, fall back to chunks with this much overlap.
LONG_PIECE_BYTES, OVERLAP_BYTES = 2**21, 2**19
# Safe split points: no escape, base64 run or UTF-16 run continues past them, even once unescaped.
_LINE_END = re.compile(
    rb"\n(?<!%s{60}\n)(?<!%s{60}\r\n)(?=[^\x00])" % (_BASE64_ALPHABET, _BASE64_ALPHABET)
)
_SEPARATOR = re.compile(
    rb"""[\x01-\x09\x0e-\x20!"$'()*,<>?@\[\]^`|~\xc3-\xe1\xe3-\xee\xf0-\xff]"""
    rb"(?=[^\x00%\\&\xef\xe2\xc2])|\x00(?=\x00)"
)
_MAX_SIGNATURE_BYTES = 6


@dataclass(frozen=True)
class Layer:
    """Decoded bytes, the encodings they were decoded from, and their offsets in the original text.

    Byte `i` maps to bytes `starts[i]:ends[i]` of the original. The root layer needs no offsets.
    """

    content: bytes
    encodings: tuple[str, ...] = ()
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def origin(self, start, end):
        """Map `content[start:end]` to its span in the original text. Accepts scalars or arrays."""
        return (
            (start, end)
            if self.starts is None
            else (self.starts[start], self.ends[end - 1])
        )

    @property
    def has_one_origin(self) -> bool:
        """Whether all bytes map to the same source span, as in a decompressed stream."""
        return self.starts is not None and self.starts.strides == self.ends.strides == (
            0,
        )

    def decoded(
        self, content: bytes, encodings: tuple[str, ...], start, end
    ) -> "Layer":
        """Create a child layer for `content` decoded from the given offsets in this layer."""
        source_offsets = (
            np.broadcast_to(np.asarray(offset, np.int32), len(content))
            for offset in self.origin(start, end)
        )
        return Layer(content, self.encodings + encodings, *source_offsets)


class CompressedStream:
    """A compressed stream starting at `header` in a layer, decompressed as one layer per chunk.

    Chunks never split an encoded sequence or end on content for which `is_incomplete` is true.
    Long content with no safe split point is emitted as overlapping chunks, which grow only while a
    nested stream is open. `whole` is set to False if the output is truncated at `max_bytes`.
    """

    def __init__(
        self,
        layer: Layer,
        header: re.Match,
        is_incomplete: Callable[[bytes], bool],
        max_bytes: int | None,
    ):
        self._layer = layer
        self._unfinished = is_incomplete
        self._max_bytes = max_bytes
        self._kind = header.lastgroup
        self._span = (header.start(), len(layer.content))
        self._pieces, self.whole = self._split(), True

    def next_piece(self) -> Layer | None:
        if content := next(self._pieces, None):
            return self._layer.decoded(content, (self._kind,), *self._span)
        return None

    def _split(self) -> Iterator[bytes]:
        buffer = bytearray()
        n_read = 0
        flush_threshold = CHUNK_BYTES
        for block in _decompress_chunks(
            _open_at_offset(self._layer, self._span[0]), self._kind
        ):
            buffer += block
            n_read += len(block)
            if self._max_bytes is not None and n_read > self._max_bytes:
                del buffer[self._max_bytes - n_read :]
                self.whole = False
                break
            # Keep nested compressed content in one chunk so it can be read as its own stream.
            if len(buffer) < flush_threshold or (
                len(buffer) == n_read and _COMPRESSION_HEADER.match(buffer)
            ):
                continue
            if end := self._safe_end(buffer):
                yield bytes(buffer[:end])
                del buffer[:end]
            elif len(buffer) >= LONG_PIECE_BYTES and not self._ends_midway(
                chunk := bytes(buffer)
            ):
                yield chunk
                del buffer[:-OVERLAP_BYTES]
            flush_threshold = CHUNK_BYTES if end else 2 * len(buffer)
        yield bytes(buffer)

    def _safe_end(self, buffer: bytearray) -> int | None:
        """Return a safe split offset in the second half of the buffer, or None if none is found."""
        if line_end := _LINE_END.search(buffer, len(buffer) // 2):
            return line_end.end()
        if separator := _SEPARATOR.search(buffer, len(buffer) // 2):
            line_start = buffer.rfind(b"\n", 0, separator.start()) + 1
            if not self._goes_on(bytes(buffer[line_start : separator.end()])):
                return separator.end()
        return None

    def _ends_midway(self, chunk: bytes) -> bool:
        """Check if any layer of a chunk is incomplete or has a stream that may extend past it."""
        layers = [Layer(chunk).decoded(chunk, (self._kind,), 0, len(chunk))]
        stream_headers = []
        while layers:
            if self._unfinished((layer := layers.pop()).content):
                return True
            layers += decode_layer(layer, stream_headers)
        return any(_reads_to_end(layer, header) for layer, header in stream_headers)

    def _goes_on(self, line: bytes) -> bool:
        """Check if a line is, or could prove to be, compressed or incomplete at any escape depth."""
        while len(line) >= _MAX_SIGNATURE_BYTES:
            if _COMPRESSION_HEADER.match(line) or self._unfinished(line):
                break
            if not (unescaped := next(_unescape_lines(Layer(line)), None)):
                return False
            if _COMPRESSION_HEADER.match(unescaped.content):
                break
            line = unescaped.content.rpartition(b"\n")[2]
        return True


def decode_layer(
    layer: Layer, stream_headers: list[tuple[Layer, re.Match]]
) -> Iterator[Layer]:
    """Yield a layer's direct children and append any `CompressedStream` headers to `stream_headers`.

    A header can appear at any offset, because text preceding encoded data is decoded along with it.
    """
    yield from _unescape_lines(layer)
    yield from _decode_base64_runs(layer)
    if b"\x00" in layer.content:
        for run in _UTF16.finditer(layer.content):
            starts = np.arange(run.start(), run.end(), 2)
            yield layer.decoded(
                run[0][::2], ("utf16",), starts, np.minimum(starts + 2, run.end())
            )
    if layer.encodings:
        stream_headers += (
            (layer, header) for header in _COMPRESSION_HEADER.finditer(layer.content)
        )


def _unescape_lines(layer: Layer) -> Iterator[Layer]:
    """Yield each line that contains escape sequences, with one level of escaping removed."""
    content, line_end = layer.content, 0
    if not any(marker in content for marker in _ESCAPE_MARKERS):
        return
    while first_escape := _ESCAPE.search(content, line_end):
        line_start = content.rfind(b"\n", 0, first_escape.start()) + 1
        line_end = content.find(b"\n", first_escape.end()) + 1 or len(content)
        line = np.frombuffer(content[line_start:line_end], np.uint8).copy()
        widths = np.ones(len(line), dtype=np.uint8)
        encodings = set()
        pattern = (
            _BYTES_ESCAPE
            if content.find(rb"\x", line_start, line_end) >= 0
            else _ESCAPE
        )
        for escape in pattern.finditer(content, line_start, line_end):
            offset = escape.start() - line_start
            byte = _decode_escape(escape)
            widths[offset : escape.end() - line_start] = 0
            if byte is not None:
                line[offset], widths[offset] = byte, len(escape[0])
            encodings.add(escape.lastgroup or "unicode")
        keep_indices = np.flatnonzero(widths)
        starts = line_start + keep_indices
        yield layer.decoded(
            line[keep_indices].tobytes(),
            tuple(sorted(encodings)),
            starts,
            starts + widths[keep_indices],
        )


def _decode_escape(escape: re.Match) -> int | None:
    """Decode an escape to one byte: None for invisible characters, "?" for values above 255."""
    sequence = escape[0]
    if sequence in _LETTER_ESCAPES:
        return _LETTER_ESCAPES[sequence]
    if not sequence.isascii():
        normalized = unicodedata.normalize("NFKC", sequence.decode())
        return ord(normalized) if normalized.isascii() else None
    is_decimal = sequence.startswith(b"&#") and sequence[2:3].isdigit()
    code_point = int(sequence.strip(b"%\\uUxX&#;{}"), 10 if is_decimal else 16)
    return code_point if code_point < 256 else ord("?")


def _decode_base64_runs(layer: Layer) -> Iterator[Layer]:
    """Decode each base64 run at all four alignments, since it may be prefixed by other text."""
    alphabet_mask = layer.content.translate(_BASE64_MASK)
    run_end = 0
    while (run_start := alphabet_mask.find(_MIN_BASE64_RUN, run_end)) >= 0:
        run_end = _BASE64.match(layer.content, run_start).end()
        encoded = layer.content[run_start:run_end].translate(None, b"\r\n=")
        if not layer.has_one_origin:
            offsets = run_start + np.flatnonzero(
                np.frombuffer(alphabet_mask[run_start:run_end], np.uint8)
            )
        for alignment in range(4):
            aligned = encoded[alignment:]
            n_bytes = len(aligned) * 3 // 4
            starts = run_start
            ends = run_end
            content = base64.urlsafe_b64decode(aligned + b"A" * (-len(aligned) % 4))[
                :n_bytes
            ]
            if not layer.has_one_origin:
                char_indices = alignment + np.arange(n_bytes) * 4 // 3
                starts = offsets[char_indices]
                ends = offsets[char_indices + 1] + 1
            yield layer.decoded(content, ("base64",), starts, ends)


def _open_at_offset(layer: Layer, offset: int) -> io.BytesIO:
    source = io.BytesIO(layer.content)
    source.seek(offset)
    return source


def _reads_to_end(layer: Layer, header: re.Match) -> bool:
    """Check if the stream starting at `header` consumes the rest of the layer."""
    source = _open_at_offset(layer, header.start())
    size = len(layer.content)
    for _ in _decompress_chunks(source, header.lastgroup):
        if source.tell() == size:
            break
    return source.tell() == size


def _decompress_chunks(source: io.BytesIO, codec: str) -> Iterator[bytes]:
    """Yield decompressed data in small blocks, stopping silently at the first corruption."""
    try:
        if codec == "zlib":
            decompressor = zlib.decompressobj()
            while not decompressor.eof and (compressed := source.read(2**8)):
                yield decompressor.decompress(compressed)
        else:
            with _READERS[codec](source, "rb") as stream:
                while block := stream.read1(2**16):
                    yield block
    except _DECOMPRESSION_ERRORS:
        pass
