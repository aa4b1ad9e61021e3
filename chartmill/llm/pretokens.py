"""Pre-tokenization for byte-level BPE: split text before byte merges are applied.

Pretokens are the matches of `PRETOKEN_PATTERN`. They are computed for a batch of texts using
vectorized character-class lookups, which is about ten times faster than a regular expression.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from chartmill.llm.arrays import Texts, binary_array

PRETOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
OTHER, LETTER, NUMBER, SPACE = range(4)


def character_classes(find_matches: Callable[[str, str], str]) -> np.ndarray:
    """Build a lookup table from code point to character class.

    `find_matches(pattern, text)` returns the matching characters. Libraries follow different
    Unicode versions, so each supplies its own definition of letters and numbers.
    """
    # There are no letters, numbers or whitespace above the first four Unicode planes.
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    classes = np.full(0x110000, OTHER, dtype=np.uint8)
    for char_class, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        classes[_code_points(find_matches(pattern, characters))] = char_class
    return classes


def split(
    texts: pa.Array, class_lookup: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all pretokens in order, and the offset of each text's first pretoken."""
    content = Texts.of(texts)
    code_points = _code_points(content.data.tobytes().decode())
    byte_offsets = np.append(
        np.flatnonzero((content.data & 0xC0) != 0x80), len(content.data)
    )
    is_text_start = np.zeros(len(code_points) + 1, dtype=bool)
    is_text_start[np.searchsorted(byte_offsets, content.offsets)] = True

    char_classes = class_lookup[code_points]
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before text. If it is a space, attach it to that text.
    is_whitespace = char_classes == SPACE
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    is_boundary[:-2] |= is_last_whitespace
    is_boundary[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True

    boundaries = byte_offsets[np.flatnonzero(is_boundary)]
    pretokens = binary_array(content.data, boundaries).dictionary_encode()
    return pretokens, np.searchsorted(boundaries, content.offsets)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
