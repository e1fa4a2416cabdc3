"""Homoglyph normalization and Unicode code point helpers."""

import sys
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doublebill.llm.arrays import lengths_to_offsets, to_byte_array

N_CODE_POINTS = sys.maxunicode + 1

# Cyrillic, Greek and other characters that look like ASCII but are not mapped to it by NFKC.
_HOMOGLYPHS = {
    **dict(zip("АВЕЅІЈКМНОРСТУХ", "ABESIJKMHOPCTYX", strict=True)),
    **dict(zip("авеѕіјкмнорстухһӏԁԛԝ", "abesijkmhopctyxhldqw", strict=True)),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX", strict=True)),
    **dict(zip("αεικνορτυχ", "aeikvoptux", strict=True)),
    **dict(zip("ıɑɡ−。", "iag-.", strict=True)),
}


def plain_form(character: str) -> str:
    """Return the ASCII equivalent of ``character``, or the character itself if it has none."""
    normalized = unicodedata.normalize("NFKC", character)
    if len(normalized) != 1:
        return character
    if normalized.isdecimal():
        return str(unicodedata.decimal(normalized))
    if unicodedata.category(normalized) == "Pd":
        return "-"
    return (
        normalized if normalized.isascii() else _HOMOGLYPHS.get(normalized, character)
    )


def texts_to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert non-null texts to a ragged array of code points."""
    return to_code_points(str(to_byte_array(texts)[0], "utf-8")), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def from_code_points(code_points: np.ndarray) -> str:
    return str(code_points, "utf-32-le")


class CharacterMap:
    """Applies a character-to-character function to code point arrays, caching each result."""

    def __init__(self, map_char: Callable[[str], str]):
        self._rule = map_char
        self._table = np.full(N_CODE_POINTS, N_CODE_POINTS, "<u4")

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        mapped = self._table.take(code_points)
        if mapped.max(initial=0) < N_CODE_POINTS:
            return mapped
        for code_point in np.flatnonzero(
            np.bincount(code_points[mapped == N_CODE_POINTS])
        ):
            self._table[code_point] = ord(self._rule(chr(code_point)))
        return self._table.take(code_points)
