"""Executor-side NumPy and Arrow helpers. A ragged array is flat values plus row offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def positions_in_rows(lengths: np.ndarray) -> np.ndarray:
    """Return each value's index within its row: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each row. An empty row sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_byte_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert non-null strings to a ragged array of bytes."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array holding each row's raw bytes."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matrix.ravel())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flat words and each text's offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each word sequence after appending one more word."""
    return splitmix64(prefix_hashes * 0x9E3779B97F4A7C15 + word_hashes)


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word in 8-byte chunks. Words must be non-empty."""
    if not len(words):
        return np.empty(0, np.uint64)
    data, offsets = to_byte_array(words)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    starts, lengths = offsets[:-1], np.diff(offsets)
    hashes = splitmix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_word_idx = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_word_idx] - 1) >> 3
    word_idx = np.repeat(long_word_idx, n_extra_chunks)
    chunk_offsets = 8 * positions_in_rows(n_extra_chunks) + 8
    chunks = (
        uint64_view[starts[word_idx] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
    )
    np.add.at(
        hashes, word_idx, splitmix64(splitmix64(chunks) + chunk_offsets.view(np.uint64))
    )
    return splitmix64(hashes + lengths.view(np.uint64))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort non-negative 64-bit ``keys``.

    If each key has enough spare bits to hold its index, a plain sort replaces the much slower
    argsort.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def mark_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return is_run_start


def pack_integers(values: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time, so that unused bytes take almost no space."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    compressor = zstandard.ZstdCompressor(level=1).compressobj(values.nbytes)
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = [
        compressor.compress(plane.tobytes()) + compressor.flush(flush_mode)
        for plane in planes
    ]
    return b"".join([*blocks, compressor.flush()])


def unpack_integers(packed: bytes, dtype: type) -> np.ndarray:
    """Decompress the output of ``pack_integers``."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return (
        np.stack(planes.reshape(np.dtype(dtype).itemsize, -1), axis=1)
        .ravel()
        .view(dtype)
    )
