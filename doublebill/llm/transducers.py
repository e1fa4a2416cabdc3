"""Deobfuscate identifiers in text while tracking the source offset of each character."""

import re
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass, field

from doublebill.llm.characters import (
    CharacterMap,
    plain_form,
    to_code_points,
    from_code_points,
)

_DIGIT_WORDS = "zero one two three four five six seven eight nine".split()
_DIGIT_WORD_PATTERN = f"(?:{'|'.join(_DIGIT_WORDS)})"
_INVISIBLE_CHAR_PATTERN = (
    "[\u00ad\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufe00-\ufe0f\ufeff]"
)
_NORMALIZATION_MAP = CharacterMap(plain_form)


def _bracketed_pattern(word: str) -> str:
    return rf" {{0,3}}[\[({{<] ?(?:{word}) ?[\])}}>] {{0,3}}"


_AT = _bracketed_pattern("at|@") + "|_at_"
_DOT = _bracketed_pattern(r"dot|\.") + "| dot |_dot_"

# Uses Arrow's regex syntax (RE2). A text that does not match is unchanged by every transducer.
OBFUSCATION_PREFILTER_PATTERN = rf"[^\x00-\x9f\xc0-\xff]|(?i:\b(?:{_DIGIT_WORD_PATTERN}|plus)\b|{_AT}|{_DOT})| AT | @ |[0-9] \. [0-9]"


@dataclass
class Alignment:
    """The spans replaced by one transducer. Text between them was copied unchanged."""

    starts: list[int] = field(default_factory=lambda: [0])
    replaced: list[tuple[int, int, int]] = field(default_factory=lambda: [(0, 0, 0)])

    def source_of(self, position: int) -> tuple[int, int]:
        """Return the input span that produced the output character at ``position``."""
        stop, source_start, source_stop = self.replaced[
            bisect_right(self.starts, position) - 1
        ]
        if position < stop:
            return source_start, source_stop
        source_position = source_stop + position - stop
        return source_position, source_position + 1


class Transducer:
    """Replaces the matches of a pattern from left to right, leaving all other text unchanged."""

    def __init__(self, pattern: str, output: str | Callable[[re.Match], str]):
        self._pattern = re.compile(pattern, re.ASCII | re.IGNORECASE)
        self._output = output if callable(output) else lambda _: output

    def __call__(self, text: str) -> tuple[str, Alignment]:
        alignment = Alignment()

        def replace_match(match: re.Match) -> str:
            replacement, (prev_stop, _, prev_source_stop) = (
                self._output(match),
                alignment.replaced[-1],
            )
            start = prev_stop + match.start() - prev_source_stop
            alignment.starts.append(start)
            alignment.replaced.append((start + len(replacement), *match.span()))
            return replacement

        return self._pattern.sub(replace_match, text), alignment


_TRANSDUCERS = (
    Transducer(f"{_INVISIBLE_CHAR_PATTERN}+", ""),
    # A bare "at" is a common word, so match it only in uppercase or before an obfuscated dot.
    Transducer(
        rf"\b(?:{_AT}| @ |(?-i: AT )| at (?=[a-z0-9.-]{{1,253}}+(?:{_DOT})))(?=\w)", "@"
    ),
    Transducer(r"_at_(?=\w)", "@"),
    Transducer(rf"(?<=\w)(?:{_DOT}|(?<=[0-9]) \. (?=[0-9]))(?=\w)", "."),
    Transducer(
        rf"\b({_DIGIT_WORD_PATTERN})\b(?:[ ,-]{{1,2}}(?={_DIGIT_WORD_PATTERN}\b))?",
        lambda match: str(_DIGIT_WORDS.index(match[1].lower())),
    ),
    Transducer(r"\bplus ?(?=[0-9])", "+"),
)


class DeobfuscatedText:
    """Text with homoglyphs, invisible characters, spelled digits and at/dot words normalized."""

    def __init__(self, source: str):
        # Homoglyphs are replaced one-to-one, so offsets are preserved.
        self.text = from_code_points(_NORMALIZATION_MAP(to_code_points(source)))
        self._alignments = []
        for transducer in _TRANSDUCERS:
            self.text, alignment = transducer(self.text)
            self._alignments.append(alignment)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the span of the source text that produced ``text[start:end]``."""
        for alignment in reversed(self._alignments):
            start = alignment.source_of(start)[0]
            end = alignment.source_of(end - 1)[1]
        return start, end
