"""Match a weighted lexicon with Aho-Corasick, after normalizing texts to undo obfuscation."""

import math
import unicodedata
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doublebill.llm.characters import (
    CharacterMap,
    texts_to_code_points,
    plain_form,
    to_code_points,
    from_code_points,
)

# Leetspeak digit substitutions. A 1 can mean either i or l, so both letters normalize to i.
_LETTER_FOR_DIGIT = to_code_points("oi2eas6tbg")
# Symbols that can be either a substitute for a letter or a word separator.
_LETTER_FOR_SYMBOL = {"@": "a", "$": "s", "!": "i"}
_WORD_BOUNDARY_CHARS = frozenset([" ", *_LETTER_FOR_SYMBOL])
_DROPPED, _SPACE = 0, ord(" ")
# Added to each text's word count, so that a single match does not inflate a short text's score.
LENGTH_PRIOR = 100


def _normalize_character(character: str) -> str:
    if unicodedata.category(character) in ("Mn", "Me", "Cf"):
        return chr(_DROPPED)
    base_char = plain_form(unicodedata.normalize("NFD", character)[0]).lower()[0]
    if base_char in _LETTER_FOR_SYMBOL or unicodedata.category(base_char)[0] in "LNM":
        return base_char.replace("l", "i")
    return " "


_NORMALIZATION_MAP = CharacterMap(_normalize_character)


def normalize_texts(texts: pa.Array) -> list[str]:
    """Normalize each text to single-space-separated words, with a leading and trailing space.

    Folds case, strips accents and invisible characters, and maps homoglyphs and leetspeak digits
    to letters. All-digit words are treated as numbers and dropped. Ambiguous symbols are kept for
    ``expand_symbol_variants``.
    """
    codes, offsets = texts_to_code_points(
        pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    )
    codes = _NORMALIZATION_MAP(codes)
    codes, offsets = _remove_masked(codes, offsets, codes == _DROPPED)
    exclamation_idx = np.flatnonzero(codes == ord("!"))
    codes[exclamation_idx[_check_run_boundaries(codes, exclamation_idx)[1]]] = _SPACE
    digit_idx = np.flatnonzero(codes - ord("0") < 10)
    is_number = np.logical_and(*_check_run_boundaries(codes, digit_idx))
    codes[digit_idx] = np.where(
        is_number, _SPACE, _LETTER_FOR_DIGIT[codes[digit_idx] - ord("0")]
    )
    is_space = codes == _SPACE
    is_repeated_space = is_space & np.roll(is_space, 1)
    is_repeated_space[offsets[:-1]] = False
    codes, offsets = _remove_masked(codes, offsets, is_repeated_space)
    joined = from_code_points(codes)
    return [joined[start:stop] for start, stop in pairwise(offsets.tolist())]


def _remove_masked(
    codes: np.ndarray, offsets: np.ndarray, drop_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    drop_idx = np.flatnonzero(drop_mask)
    return codes[~drop_mask] if len(drop_idx) else codes, offsets - np.searchsorted(
        drop_idx, offsets
    )


def _check_run_boundaries(
    codes: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each index's contiguous run has a space before it, and after it."""
    is_run_start = np.diff(indices, prepend=-2) > 1
    run_ids = np.cumsum(is_run_start) - 1
    is_run_end = np.roll(is_run_start, -1)
    return (codes[indices[is_run_start] - 1] == _SPACE)[run_ids], (
        codes[indices[is_run_end] + 1] == _SPACE
    )[run_ids]


def expand_symbol_variants(normalized_text: str) -> list[str]:
    """Return the text with its symbols as letters and, if it has any, also with them as spaces."""
    as_letters = as_spaces = normalized_text
    for symbol, letter in _LETTER_FOR_SYMBOL.items():
        if symbol in normalized_text:
            as_letters = as_letters.replace(symbol, letter)
            as_spaces = as_spaces.replace(symbol, " ")
    return (
        [normalized_text] if as_letters is normalized_text else [as_letters, as_spaces]
    )


@dataclass(frozen=True)
class Lexicon:
    """A lexicon of weighted ``terms``: words, phrases, or stems that end in ``*``.

    Terms match from the start of a word; if several start at one word, the highest weight is used.
    Matches that start inside one of the ``exceptions`` are ignored. ``@``, ``$`` and ``!`` can act
    as letters within a match and as word boundaries next to it. A text's density is its matched
    weight per word, and its score is the logistic function of ``intercept + slope sqrt(density)``.
    """

    terms: Mapping[str, float]
    exceptions: Sequence[str] = ()
    intercept: float = -4.0
    slope: float = 40.0

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        entries = [*self.terms.items(), *((phrase, None) for phrase in self.exceptions)]
        normalized_terms = normalize_texts(
            pa.array([term for term, _ in entries], pa.string())
        )
        automaton = ahocorasick.Automaton()
        payloads = defaultdict(list)
        for (term, weight), normalized_term in zip(entries, normalized_terms):
            if pattern := expand_symbol_variants(normalized_term)[0].strip():
                payloads[pattern].append((len(pattern), term.endswith("*"), weight))
                automaton.add_word(pattern, payloads[pattern])
        automaton.make_automaton()
        return automaton

    def matches(self, normalized_text: str) -> dict[int, float]:
        """Return the highest weight at each matched word, keyed by its preceding boundary index."""
        weights, excluded = {}, set()
        for variant in (
            expand_symbol_variants(normalized_text) if self._automaton else ()
        ):
            for end_idx, payloads in self._automaton.iter(variant):
                for length, is_stem, weight in payloads:
                    boundary_idx = end_idx - length
                    ends_word = normalized_text[end_idx + 1] in _WORD_BOUNDARY_CHARS
                    if normalized_text[
                        boundary_idx
                    ] not in _WORD_BOUNDARY_CHARS or not (is_stem or ends_word):
                        continue
                    if weight is None:
                        excluded.update(range(boundary_idx, end_idx))
                    else:
                        weights[boundary_idx] = max(
                            weight, weights.get(boundary_idx, 0)
                        )
        return {
            start: weight for start, weight in weights.items() if start not in excluded
        }

    def density(self, normalized_text: str) -> float:
        total_weight = sum(self.matches(normalized_text).values())
        return (
            total_weight / (normalized_text.count(" ") - 1 + LENGTH_PRIOR)
            if total_weight
            else 0.0
        )

    def score(self, normalized_text: str) -> float:
        log_odds = self.intercept + self.slope * math.sqrt(
            self.density(normalized_text)
        )
        return (1 + math.tanh(log_odds / 2)) / 2
