"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from doublebill.llm.arrays import lengths_to_offsets, split_words

# Each worker caches the token ids of up to this many words (about 40 MB).
REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 200
_PROBE = " It's  a\tsmall,\nmixed 12 3 Prüfung .\r\n"


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class TextEncoder:
    """Encodes whole texts without special tokens and appends ``end_id`` to each.

    The vocabulary file is read on the driver and shipped to the executors in the task closure.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id

    @property
    def id_bytes(self) -> int:
        """Bytes per token id: 2 if every id fits in 16 bits, otherwise 4."""
        return (
            2
            if max(_load_tokenizer(self._definition).largest_id, self._end_id) < 1 << 16
            else 4
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids as little-endian uint32 values, and each text's offsets."""
        ids, offsets = _load_tokenizer(self._definition).encode(texts)
        terminated_ids = np.insert(ids, offsets[1:], self._end_id).astype(
            "<u4", copy=False
        )
        return terminated_ids, offsets + np.arange(len(offsets))


class _CachedTokenizer:
    """A tokenizer wrapper that caches token ids per word if the tokenizer discards whitespace."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        full_text_ids = self._whole([_PROBE])
        per_word_ids = self._each(_PROBE.split())
        self._drops_space = full_text_ids.values.equals(per_word_ids.values)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._drops_space:
            id_lists = self._whole(texts.to_pylist())
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
        words, word_offsets = split_words(texts.cast(pa.string()))
        words = words.dictionary_encode()
        id_lists = self._recall(words.dictionary).take(words.indices)
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[word_offsets]

    def _recall(self, distinct_words: pa.Array) -> pa.ListArray:
        match_idx = pc.index_in(self._words, value_set=distinct_words)
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[match_idx.drop_null().to_numpy()] = np.flatnonzero(
            match_idx.is_valid()
        )
        uncached_words = distinct_words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
        words = pa.concat_arrays([self._words, uncached_words])
        ids = pa.concat_arrays([self._ids, self._each(uncached_words.to_pylist())])
        # Words seen first tend to be the most frequent, so evict the newer half of a full cache.
        is_full = (
            len(words) > REMEMBERED_WORDS
            or words.nbytes + ids.nbytes > 48 * REMEMBERED_WORDS
        )
        n_retained = len(words) // 2 if is_full else len(words)
        self._words, self._ids = words[:n_retained], ids[:n_retained]
        return ids.take(cache_idx)

    def _whole(self, texts: list[str]) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encodings],
            pa.list_(pa.uint32()),
        )

    def _each(self, words: list[str]) -> pa.ListArray:
        ids, lengths = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoding.ids)
            np.add.at(lengths, start + np.array(encoding.word_ids, np.int64), 1)
        flat_ids = np.fromiter(chain.from_iterable(ids), np.uint32)
        return pa.ListArray.from_arrays(lengths_to_offsets(lengths), flat_ids)


@lru_cache(maxsize=2)
def _load_tokenizer(definition: str) -> _CachedTokenizer:
    return _CachedTokenizer(definition)
