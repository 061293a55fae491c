"""Single-layer decoders for encodings that can hide a secret from pattern matching.

Layers are bytes because decoded data may not be text. Each decoded layer can map any of its spans
back to the source span in the parent layer.
"""

from __future__ import annotations

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from typing import Any, NamedTuple

import zstandard

Span = tuple[int, int]


class DecodedLayer(NamedTuple):
    """Decoded ``data`` (None if over the size limit) and a ``source`` mapping to parent spans.

    For compressed streams, ``ended`` indicates whether the end-of-stream marker was reached.
    """

    data: bytes | None
    source: Callable[[int, int], Span]
    ended: bool | None = None


class Encoding(NamedTuple):
    """A codec whose ``unwrap(data, room)`` yields decoded layers of at most ``room`` bytes each.

    ``hint`` is an RE2 prefilter pattern: text that does not match it has no layers to decode.
    """

    name: str
    hint: str
    unwrap: Callable[[bytes, int], Iterator[DecodedLayer]]


def _full_source_span(span: Span, start: int, end: int) -> Span:
    """Return the entire encoded span, for layers without a per-byte offset mapping."""
    return span


_PERCENT_ESCAPE = "%[0-9A-Fa-f]{2}"

# UTF-8 sequences for: no-break space and soft hyphen; Unicode spaces and zero-width marks;
# invisible operators; ideographic space; byte order mark; full-width ASCII; math alphanumerics.
_CONFUSABLES_PATTERN = (
    r"\xc2[\xa0\xad]|\xe2\x80[\x80-\x8f]|\xe2\x81[\xa0-\xa4]|\xe3\x80\x80|\xef\xbb\xbf"
    r"|\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]|\xf0\x9d[\x90-\x9f][\x80-\xbf]"
)
_ESCAPE_PATTERN = (
    rf"(?P<byte>{_PERCENT_ESCAPE}|\\x[0-9A-Fa-f]{{2}})"
    r"|(?P<point>[%\\]u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5}|\\u\{[0-9A-Fa-f]{1,5}\})"
    r"""|(?P<quoted>\\["'/\\nrt])"""
    r"|(?P<entity>&(?:#[0-9]{1,7}|#[Xx][0-9A-Fa-f]{1,6}|[A-Za-z]{2,8});)"
    rf"|(?P<look_alike>{_CONFUSABLES_PATTERN})"
)
_ESCAPE_RE = re.compile(_ESCAPE_PATTERN.encode())
_CONTROL_ESCAPE_TABLE = bytes.maketrans(b"nrt", b"\n\r\t")


def _decode_escape(escape: re.Match[bytes]) -> bytes:
    raw = escape[0]
    match escape.lastgroup:
        case "byte":
            return bytes([int(raw[-2:], 16)])
        case "point":
            return chr(int(raw[2:].strip(b"{}"), 16)).encode(errors="replace")
        case "quoted":
            return raw[1:].translate(_CONTROL_ESCAPE_TABLE)
        case "entity":
            return html.unescape(raw.decode()).encode()
    character = raw.decode()
    is_invisible = unicodedata.category(character) == "Cf"
    return b"" if is_invisible else unicodedata.normalize("NFKC", character).encode()


def _unescape(data: bytes, room: int) -> Iterator[DecodedLayer]:
    """Decode URL, backslash and HTML escapes and normalize Unicode confusables.

    All types are decoded in one pass, so layers form a chain instead of branching per ordering.
    """
    source_starts = [0]
    source_ends = [0]
    decoded_starts = [0]
    decoded_ends = [0]

    def replace_escape(escape: re.Match[bytes]) -> bytes:
        replacement = _decode_escape(escape)
        decoded_starts.append(decoded_ends[-1] + escape.start() - source_ends[-1])
        decoded_ends.append(decoded_starts[-1] + len(replacement))
        source_starts.append(escape.start())
        source_ends.append(escape.end())
        return replacement

    def to_source_span(offset: int) -> Span:
        escape_idx = bisect_right(decoded_starts, offset) - 1
        if offset < decoded_ends[escape_idx]:
            return source_starts[escape_idx], source_ends[escape_idx]
        source_offset = offset + source_ends[escape_idx] - decoded_ends[escape_idx]
        return source_offset, source_offset + 1

    if (decoded := _ESCAPE_RE.sub(replace_escape, data)) == data:
        return
    if len(decoded) > room:
        yield DecodedLayer(
            None, partial(_full_source_span, (source_starts[1], source_ends[-1]))
        )
    else:
        yield DecodedLayer(
            decoded,
            lambda start, end: (to_source_span(start)[0], to_source_span(end - 1)[1]),
        )


_URL_SAFE_CHARS = "[A-Za-z0-9_.~*-]*"
_FORM_ENCODING_RE = re.compile(
    rf"\+{_URL_SAFE_CHARS}{_PERCENT_ESCAPE}|{_PERCENT_ESCAPE}{_URL_SAFE_CHARS}\+".encode()
)


def _decode_form_spaces(data: bytes, room: int) -> Iterator[DecodedLayer]:
    """Decode plus signs as spaces if a form value contains both a plus and a percent escape."""
    if form_match := _FORM_ENCODING_RE.search(data):
        if len(data) > room:
            yield DecodedLayer(None, partial(_full_source_span, form_match.span()))
        else:
            yield DecodedLayer(
                data.replace(b"+", b" "), lambda start, end: (start, end)
            )


# Length of the shortest secret assignment, in bytes and in base64 characters.
_SHORTEST_SECRET, _MIN_BASE64 = 12, 16
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_BASE64_LINE = f"{_BASE64_CHAR}{{{_MIN_BASE64},}}"
_BASE64 = re.compile(
    rf"{_BASE64_LINE}(?:\r?\n{_BASE64_LINE})*+(?:\r?\n{_BASE64_CHAR}+)?".encode()
)
_URL_SAFE_TO_STANDARD = bytes.maketrans(b"-_", b"+/")


def _base64_span_mapper(
    base64_match: re.Match[bytes],
) -> Callable[[int, int, int], Span]:
    """Build a mapper from decoded to source spans, given the number of characters skipped."""
    chars_before_line = [0]
    line_starts = [base64_match.start()]
    for line in base64_match[0].splitlines(keepends=True)[:-1]:
        chars_before_line.append(chars_before_line[-1] + len(line.rstrip()))
        line_starts.append(line_starts[-1] + len(line))

    def to_source_offset(char_idx: int) -> int:
        line_idx = bisect_right(chars_before_line, char_idx) - 1
        return line_starts[line_idx] + char_idx - chars_before_line[line_idx]

    def to_source_span(skipped: int, start: int, end: int) -> Span:
        return (
            to_source_offset(skipped + 4 * start // 3),
            to_source_offset(skipped + (4 * end - 1) // 3) + 1,
        )

    return to_source_span


def _decode_base64(data: bytes, room: int) -> Iterator[DecodedLayer]:
    """Decode each standard or URL-safe base64 sequence, including line-wrapped ones.

    A match may have an unrelated prefix, such as a URL path, so all four alignments are decoded.
    """
    for base64_match in _BASE64.finditer(data):
        encoded = base64_match[0].translate(_URL_SAFE_TO_STANDARD, b"\r\n")
        span_mapper = _base64_span_mapper(base64_match)
        for skipped in range(min(4, len(encoded) - _MIN_BASE64 + 1)):
            aligned = encoded[skipped:]
            size = 3 * len(aligned) // 4
            if (room := room - size) < 0:
                yield DecodedLayer(
                    None, partial(_full_source_span, base64_match.span())
                )
            else:
                decoded = binascii.a2b_base64(aligned + b"A" * (-len(aligned) % 4))
                yield DecodedLayer(decoded[:size], partial(span_mapper, skipped))


class _ZstdDecompressor:
    """Adapts Zstandard to the standard library's decompressor interface."""

    def __init__(self) -> None:
        self._stream = zstandard.ZstdDecompressor().decompressobj()
        self.eof, self.unused_data = False, b""

    def decompress(self, data: bytes, max_length: int) -> bytes:
        decompressed = self._stream.decompress(data)
        self.eof, self.unused_data = self._stream.eof, self._stream.unused_data
        return decompressed[:max_length]


_DECOMPRESSION_ERRORS = (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError)
_INPUT_CHUNK_BYTES = 512
_XZ_MEMORY_LIMIT = 2**27


def _decompress_stream(
    make_decompressor: Callable[[], Any],
    data: bytes,
    start: int,
    room: int,
    bytewise_from: int | None = None,
) -> tuple[bytes, int, bool]:
    """Decompress the stream at ``start`` and return ``(output, end_offset, reached_eof)``.

    Stops once the output exceeds ``room`` bytes. A corrupt stream is retried with the failing
    chunk fed byte by byte, to recover all data before the corruption.
    """
    decompressor = make_decompressor()
    output = bytearray()
    offset = start
    while offset < len(data) and not decompressor.eof and len(output) <= room:
        is_bytewise = bytewise_from is not None and offset >= bytewise_from
        chunk = data[offset : offset + (1 if is_bytewise else _INPUT_CHUNK_BYTES)]
        try:
            output += decompressor.decompress(chunk, room + 1 - len(output))
        except _DECOMPRESSION_ERRORS:
            return (
                (bytes(output), offset, False)
                if is_bytewise
                else _decompress_stream(make_decompressor, data, start, room, offset)
            )
        offset += len(chunk) - len(decompressor.unused_data)
    return bytes(output), offset, decompressor.eof


def _make_compression_codec(
    name: str, magic: str, make_decompressor: Callable[[], Any], must_end: bool = False
) -> Encoding:
    """Build a codec for compressed streams whose header matches ``magic``, anywhere in a layer.

    Set ``must_end`` to require a complete stream when plain text, such as "x^2", can also match.
    """
    magic_re = re.compile(magic.encode())

    def decode(data: bytes, room: int) -> Iterator[DecodedLayer]:
        offset = 0
        while header := magic_re.search(data, offset):
            decompressed, end, reached_eof = _decompress_stream(
                make_decompressor, data, header.start(), room
            )
            if (room := room - len(decompressed)) < 0:
                yield DecodedLayer(
                    None, partial(_full_source_span, (header.start(), len(data)))
                )
                return
            if decompressed and (reached_eof or not must_end):
                yield DecodedLayer(
                    decompressed,
                    partial(_full_source_span, (header.start(), end)),
                    reached_eof,
                )
            offset = end if reached_eof else header.end()

    return Encoding(name, magic, decode)


def _decode_raw_deflate(data: bytes, room: int) -> Iterator[DecodedLayer]:
    """Decode raw deflate. It has no header, so it must start at offset 0 and be complete."""
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    try:
        decompressed = decompressor.decompress(data, room + 1)
    except zlib.error:
        return
    if len(decompressed) > room:
        yield DecodedLayer(None, partial(_full_source_span, (0, len(data))))
    elif (
        decompressor.eof
        and (compressed_size := len(data) - len(decompressor.unused_data))
        >= _SHORTEST_SECRET
    ):
        yield DecodedLayer(
            decompressed, partial(_full_source_span, (0, compressed_size)), True
        )


STANDARD_CODECS = (
    Encoding("escapes", _ESCAPE_PATTERN, _unescape),
    Encoding("form", _FORM_ENCODING_RE.pattern.decode(), _decode_form_spaces),
    Encoding("base64", _BASE64_LINE, _decode_base64),
    _make_compression_codec(
        "gzip", r"\x1f\x8b\x08", partial(zlib.decompressobj, 16 + zlib.MAX_WBITS)
    ),
    _make_compression_codec(
        "zlib", r"\x78[\x01\x5e\x9c\xda]", zlib.decompressobj, must_end=True
    ),
    _make_compression_codec("bzip2", r"BZh[1-9]1AY&SY", bz2.BZ2Decompressor),
    _make_compression_codec(
        "xz", r"\xfd7zXZ\x00", partial(lzma.LZMADecompressor, memlimit=_XZ_MEMORY_LIMIT)
    ),
    _make_compression_codec("zstd", r"\x28\xb5\x2f\xfd", _ZstdDecompressor),
    Encoding("deflate", r"[\x00-\x08\x0e-\x1f]", _decode_raw_deflate),
)
