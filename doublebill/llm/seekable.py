"""Read and write token files in the Zstandard seekable format.

Running ``zstd -d`` on a file produces the raw little-endian token ids. File layout:

    data frames: one independent frame per document
    metadata (skippable frame): bytes per token id (u8), each data frame's doc_id (i64), and a
        checksum (u32) over those fields and the data frames' seek table entries
    seek table (skippable frame): compressed size, decompressed size and checksum (3 u32) for each
        frame above, followed by the frame count (u32), flags (u8) and a magic number (u32)
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from doublebill.llm.arrays import lengths_to_offsets

# Magic numbers and checksum flag defined by the seekable format specification.
_SKIPPABLE = 0x184D2A50
_SEEK_TABLE = 0x184D2A5E
_SEEKABLE = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")
_CHECKSUM_STRUCT = struct.Struct("<I")


class CorruptFileError(ValueError):
    """Raised when a token file is truncated or a frame does not match its seek table entry."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    """Writes one frame per document. Call ``finish`` to append the metadata and seek table."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 3):
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()
        self.doc_ids: list[int] = []
        self.n_tokens = 0

    def add(self, doc_id: int, token_ids: np.ndarray) -> None:
        uncompressed = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write_frame(self._compressor.compress(uncompressed), uncompressed)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        metadata = bytes([self._id_bytes]) + np.array(self.doc_ids, "<i8").tobytes()
        metadata += _CHECKSUM_STRUCT.pack(_checksum(metadata + self._entries))
        self._write_frame(_HEADER.pack(_SKIPPABLE, len(metadata)) + metadata, b"")
        seek_table = self._entries + _FOOTER.pack(
            len(self.doc_ids) + 1, _HAS_CHECKSUMS, _SEEKABLE
        )
        self._stream.write(_HEADER.pack(_SEEK_TABLE, len(seek_table)) + seek_table)

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._entries += _ENTRY.pack(
            len(frame), len(uncompressed), _checksum(uncompressed)
        )


class FrameReader:
    """Loads the seek table and metadata on construction, then reads frames on demand.

    ``doc_ids`` holds each frame's document id, and ``starts`` holds its token offset in the file.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.seek(0, 2) - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(
            self._read(table_end, table_end + _FOOTER.size)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE):
            raise CorruptFileError("The file does not end with a seek table")
        table_start = table_end - n_frames * _ENTRY.size
        entries = np.frombuffer(self._read(table_start, table_end), "<u4").reshape(
            -1, 3
        )
        self._offsets = lengths_to_offsets(entries[:, 0]).tolist()
        self._checksums = entries[:, 2]
        if not n_frames or self._offsets[-1] + _HEADER.size != table_start:
            raise CorruptFileError(
                "The seek table does not match the length of the file"
            )
        metadata = self._read(self._offsets[-2] + _HEADER.size, self._offsets[-1])
        metadata, stored_checksum = (
            metadata[: -_CHECKSUM_STRUCT.size],
            metadata[-_CHECKSUM_STRUCT.size :],
        )
        if stored_checksum != _CHECKSUM_STRUCT.pack(
            _checksum(metadata + entries[:-1].tobytes())
        ):
            raise CorruptFileError("The table of document ids fails its checksum")
        self._id_type = f"<u{metadata[0]}"
        self.doc_ids = np.frombuffer(metadata[1:], "<i8")
        self.starts = lengths_to_offsets(entries[:-1, 1]) // metadata[0]

    def ids(self, frame_index: int) -> np.ndarray:
        """Decompress one frame, verify its checksum and return its token ids."""
        try:
            uncompressed = self._decompressor.decompress(
                self._read(*self._offsets[frame_index : frame_index + 2])
            )
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"Document {self.doc_ids[frame_index]} cannot be decompressed"
            ) from error
        if _checksum(uncompressed) != self._checksums[frame_index]:
            raise CorruptFileError(
                f"Document {self.doc_ids[frame_index]} fails its checksum"
            )
        return np.frombuffer(uncompressed, self._id_type)

    def _read(self, start: int, stop: int) -> bytes:
        if start < 0:
            raise CorruptFileError("The file is too short")
        self._file.seek(start)
        return self._file.read(stop - start)
