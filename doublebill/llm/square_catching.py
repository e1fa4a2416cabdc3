"""Online detection of runs (maximal repetitions) in a word sequence, based on Kosolobov (2014).

The words read so far are divided into completed blocks, one per set bit in the word count. Each
block has a *catcher*, which compares the words appended after the block with the block's suffix of
the same length. If they are equal, they form a square (a sequence repeated twice). As in a binary
counter, two blocks of equal size merge into one, so at most ``log2 n`` catchers are active.

Four repeats of ``q`` words always contain such a square: blocks of the smallest size above ``q``
end at most ``2 q`` apart, so one of them ends within the two middle repeats. A detected square is
extended to the left immediately, and to the right by each new word that preserves its period.
"""

from collections.abc import Hashable, Iterable, Iterator
from typing import NamedTuple

# Minimum number of repeats for which a run is guaranteed to be detected.
MIN_REPEATS = 4
# Longer halves are compared by rolling hash first, so a near miss costs no more than one word.
_SHORT_HALF_LENGTH = 32
_MODULUS, _BASE = 2**61 - 1, 1_000_000_007


class Run(NamedTuple):
    """A repetition of ``length`` words starting at index ``start``, with minimal ``period``."""

    start: int
    length: int
    period: int


class RunFinder:
    """Consumes words incrementally and reports each run as soon as a word terminates it."""

    def __init__(self, min_repeats: int = MIN_REPEATS, min_length: int = 6):
        if min_repeats < MIN_REPEATS:
            raise ValueError(f"min_repeats must be at least {MIN_REPEATS}")
        self._min_repeats = min_repeats
        self._min_length = min_length
        self._words: list[Hashable] = []
        # Catcher state, largest block first: the end index and last word of each block.
        self._block_ends: list[int] = []
        self._last_words: list[Hashable] = []
        # Maps period to start index for each repetition that extends to the latest word.
        self._open: dict[int, int] = {}
        self._prefix_hashes = [0]

    def read(self, new_words: Iterable[Hashable]) -> list[Run]:
        """Append words and return the runs that they terminate."""
        words = self._words
        block_ends = self._block_ends
        last_words = self._last_words
        repetitions, completed_runs = self._open, []
        for n, word in enumerate(new_words, len(words) + 1):
            if repetitions and (
                ended_periods := [q for q in repetitions if words[-q] != word]
            ):
                completed_runs += self._runs(ended_periods)
                for period in ended_periods:
                    del repetitions[period]
            words.append(word)
            if not n & 1:
                # A newly completed block replaces the smaller blocks it contains.
                n_larger_blocks = n.bit_count() - 1
                del block_ends[n_larger_blocks:], last_words[n_larger_blocks:]
            if word in last_words:
                self._catch(word)
            if not n & 1:
                block_ends.append(n)
                last_words.append(word)
        return completed_runs

    def unfinished(self) -> list[Run]:
        """Return the runs that extend to the latest word."""
        return list(self._runs(self._open))

    def _runs(self, periods: Iterable[int]) -> Iterator[Run]:
        for period in periods:
            length = len(self._words) - self._open[period]
            if length >= max(self._min_length, self._min_repeats * period):
                yield Run(self._open[period], length, period)

    def _catch(self, word: Hashable) -> None:
        words = self._words
        for end in reversed(self._block_ends):
            period = len(words) - end
            start = end - period
            if words[end - 1] != word or words[start] != words[end]:
                continue
            # A square inside a repetition of equal or shorter period belongs to that repetition.
            # Shorter periods are detected first, so ``period`` is minimal for any other square.
            is_covered = any(
                q <= period and run_start <= start
                for q, run_start in self._open.items()
            )
            if not is_covered and self._is_square(start, end):
                while start and words[start - 1] == words[start - 1 + period]:
                    start -= 1
                self._open[period] = start

    def _is_square(self, start: int, middle: int) -> bool:
        words, hashes = self._words, self._prefix_hashes
        if middle - start > _SHORT_HALF_LENGTH:
            for word in words[len(hashes) - 1 :]:
                hashes.append((hashes[-1] * _BASE + hash(word)) % _MODULUS)
            shift = pow(_BASE, middle - start, _MODULUS)
            if (
                hashes[-1] - hashes[middle] - (hashes[middle] - hashes[start]) * shift
            ) % _MODULUS:
                return False
        return words[start:middle] == words[middle:]
