"""Token counting for SentencePiece BPE models, using vectorized merges over arrays of pre-tokens.

The number of iterations equals the number of merges in the longest row, so rows are kept short in
two ways, neither of which affects the result. First, a pre-token is split between any two adjacent
characters that no vocabulary piece contains as a pair. Second, segments that are still long are
covered by overlapping windows, which are spliced at a shared token. This is exact because a token
list is the encoding of its text if and only if every adjacent pair of tokens is the encoding of its
own text (van Antwerpen and Neubeck, 2024).
"""

from bisect import bisect_left
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from doublebill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_array,
    positions_in_rows,
    row_sums,
)
from doublebill.llm.characters import N_CODE_POINTS, texts_to_code_points
from doublebill.llm.corpus import map_text_batches, select_texts

# Stride and overlap of consecutive windows, in characters.
STRIDE, OVERLAP = 64, 32
_BATCH_BYTES = 8 << 20
_PRE_TOKENS_AT_ONCE = 1 << 14
_WINDOWS_AT_ONCE = 1 << 13
_SPACE_MARK = "\u2581"
_PROBE = "  Ｔhe ﬁrst\tinternationalisation,  of 1234 \U0001f9a9 "


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens``: the UTF-8 size and token count of each text.

    No BOS or EOS token is added, and strings like ``<s>`` are treated as ordinary text. The model
    must use byte fallback and no normalization; other models are rejected before the job starts.

    Null and empty texts have no tokens. Texts are never truncated. Each input row yields one output
    row, even if its id is null or duplicated. Other columns are ignored, regardless of name. Empty
    input returns no rows.
    """
    model = Path(model_path).read_bytes()
    _load_merge_table(model)

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
        columns = [
            batch["doc_id"],
            n_bytes,
            _load_merge_table(model).count(batch["text"]),
        ]
        return pa.record_batch(columns, ["doc_id", "n_bytes", "n_tokens"])

    return map_text_batches(
        select_texts(docs),
        count_batch,
        "doc_id long, n_bytes long, n_tokens long",
        _BATCH_BYTES,
    )


class BpeMergeTable:
    """A model's vocabulary as symbol ids, with the rank and result of every merge rule."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        reserved_checks = processor.is_control, processor.is_byte, processor.is_unknown
        vocab = {
            processor.id_to_piece(symbol).replace(_SPACE_MARK, " "): symbol
            for symbol in range(len(processor))
            if not any(check(symbol) for check in reserved_checks)
        }
        self._unknown = len(processor)
        self._letters = np.full(N_CODE_POINTS, self._unknown, np.int32)
        rules = []
        for piece, symbol in vocab.items():
            if len(piece) == 1:
                self._letters[ord(piece)] = symbol
            for split in range(1, len(piece)):
                if piece[:split] in vocab and piece[split:] in vocab:
                    rules.append((vocab[piece[:split]], vocab[piece[split:]], symbol))
        left, right, self._results = np.array(rules, np.int32).T
        self._rules = pd.Index(self._pair(left, right))
        costs = [-processor.get_score(symbol) for symbol in self._results.tolist()]
        # A pair without a merge rule gets index -1, which selects the sentinel rank appended here.
        self._never = len(rules)
        self._ranks = np.append(np.unique(costs, return_inverse=True)[1], self._never)

        code_points, offsets = texts_to_code_points(pa.array(list(vocab)))
        bigrams = self._pair(
            np.roll(self._letters[code_points], 1), self._letters[code_points]
        )
        self._neighbours = pd.Index(np.unique(np.delete(bigrams, offsets[:-1])))
        self._cuts_of = lru_cache(maxsize=1024)(self._cuts_of)

        has_multiword_pieces = any(" " in piece.lstrip(" ") for piece in vocab)
        if has_multiword_pieces or self.count(pa.array([_PROBE]))[0] != len(
            processor.encode(_PROBE)
        ):
            raise ValueError(
                "Need a BPE model of word pieces, with byte fallback and no normaliser"
            )

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.int64(self._unknown + 1) * left + right

    def _rule(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._rules.get_indexer(self._pair(left, right))

    def count(self, batch: pa.Array) -> np.ndarray:
        """Return the token count of each text, encoding each distinct pre-token only once."""
        pre_tokens, offsets = _pre_tokenize(batch)
        pre_tokens = pre_tokens.dictionary_encode()
        counts = np.zeros(len(pre_tokens.dictionary), np.int64)
        for start in range(0, len(counts), _PRE_TOKENS_AT_ONCE):
            chunk = slice(start, start + _PRE_TOKENS_AT_ONCE)
            counts[chunk] = self._count_pre_tokens(
                pre_tokens.dictionary[chunk].cast(pa.string())
            )
        return row_sums(counts[pre_tokens.indices.to_numpy()], offsets)

    def _count_pre_tokens(self, pre_tokens: pa.Array) -> np.ndarray:
        code_points, offsets = texts_to_code_points(pre_tokens)
        symbols = self._letters[code_points]
        # An unknown character never merges and falls back to one token per UTF-8 byte.
        continuation_bytes = np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        counts = continuation_bytes * (symbols == self._unknown)
        is_segment_start = (
            self._neighbours.get_indexer(self._pair(np.roll(symbols, 1), symbols)) < 0
        )
        is_segment_start[offsets[:-1]] = True
        starts = np.flatnonzero(is_segment_start)
        counts[starts] += self._count_segments(symbols, starts)
        return row_sums(counts, offsets)

    def _count_segments(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each segment's symbol count after merging all windows in vectorized batches."""
        stops = np.append(starts[1:], len(symbols))
        n_windows = np.maximum(-(-(stops - starts - OVERLAP) // STRIDE), 1)
        all_segment_ids = np.repeat(np.arange(len(starts)), n_windows)
        all_window_starts = starts[all_segment_ids] + STRIDE * positions_in_rows(
            n_windows
        )
        counts = np.zeros(len(starts), np.int64)
        boundaries = []
        for chunk_start in range(0, len(all_window_starts), _WINDOWS_AT_ONCE):
            window_starts, segment_ids = (
                values[chunk_start : chunk_start + _WINDOWS_AT_ONCE]
                for values in (all_window_starts, all_segment_ids)
            )
            lengths = np.minimum(stops[segment_ids] - window_starts, STRIDE + OVERLAP)
            positions = np.repeat(window_starts, lengths) + positions_in_rows(lengths)
            offsets = lengths_to_offsets(lengths)
            is_token_start = self._merge_in_step(symbols[positions], lengths)
            counts[segment_ids] = row_sums(is_token_start, offsets)
            for n in np.flatnonzero(n_windows[segment_ids] > 1):
                window = slice(*offsets[n : n + 2])
                next_boundaries = [
                    *positions[window][is_token_start[window]].tolist(),
                    int(window_starts[n] + lengths[n]),
                ]
                boundaries = (
                    next_boundaries
                    if window_starts[n] == starts[segment_ids[n]]
                    else self._splice(symbols, boundaries, next_boundaries)
                )
                counts[segment_ids[n]] = len(boundaries) - 1
        return counts

    def _splice(
        self, symbols: np.ndarray, boundaries: list[int], next_boundaries: list[int]
    ) -> list[int]:
        """Extend the token boundaries of a segment's prefix with those of the next window."""
        lookback = 1
        while next_boundaries[0] > boundaries[0]:
            for n, (start, stop) in enumerate(pairwise(next_boundaries)):
                if boundaries[
                    (index := bisect_left(boundaries, start)) : index + 2
                ] == [start, stop]:
                    boundaries[index:] = next_boundaries[n:]
                    return boundaries
            # In repetitive text the windows can be misaligned. Re-encode from an earlier boundary.
            start = boundaries[max(len(boundaries) - 1 - (lookback := 2 * lookback), 0)]
            next_boundaries = (
                start + self._cuts_of(symbols[start : next_boundaries[-1]].tobytes())
            ).tolist()
        return next_boundaries

    def _cuts_of(self, window: bytes) -> np.ndarray:
        symbols = np.frombuffer(window, np.int32).copy()
        is_token_start = self._merge_in_step(symbols, np.array([len(symbols)]))
        return np.flatnonzero(np.append(is_token_start, True))

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a mask of token starts. Each iteration merges the best pair in every row."""
        is_token_start = np.ones(len(symbols), bool)
        positions = np.arange(len(symbols))
        rules = self._rule(symbols, np.roll(symbols, -1))
        rules[np.cumsum(lengths) - 1] = -1
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            # Break ties in rank by position, so that the leftmost pair is merged first.
            best = np.minimum.reduceat(
                self._ranks[rules] << 32 | np.arange(len(rules)), offsets[:-1]
            )
            can_merge = best >> 32 < self._never
            merge_idx = best[can_merge] & 0xFFFFFFFF
            symbols[merge_idx], rules[merge_idx] = self._results[rules[merge_idx]], -1
            with_prev = merge_idx[merge_idx > offsets[:-1][can_merge]]
            with_next = merge_idx[merge_idx + 2 < offsets[1:][can_merge]]
            rules[with_prev - 1] = self._rule(
                symbols[with_prev - 1], symbols[with_prev]
            )
            rules[with_next] = self._rule(symbols[with_next], symbols[with_next + 2])

            active = np.repeat(can_merge, lengths)
            active[merge_idx + 1] = is_token_start[positions[merge_idx + 1]] = False
            active = np.flatnonzero(active)
            symbols = symbols[active]
            rules = rules[active]
            positions = positions[active]
            lengths = lengths[can_merge] - 1
        return is_token_start


@lru_cache(maxsize=2)
def _load_merge_table(model: bytes) -> BpeMergeTable:
    return BpeMergeTable(model)


def _pre_tokenize(batch: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words with their leading spaces, prepending a space to non-empty texts."""
    data, offsets = to_byte_array(pc.replace_substring(batch, _SPACE_MARK, " "))
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], ord(" "))
    offsets = offsets + lengths_to_offsets(non_empty)
    is_space = data == ord(" ")
    is_boundary = np.append(is_space & ~np.roll(is_space, 1), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
