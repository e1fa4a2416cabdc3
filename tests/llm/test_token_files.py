import io
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from doublebill.llm import encoding, queries
from doublebill.llm.encoding import TextEncoder, resolve_vocabulary_path
from doublebill.llm.queries import WORD_VOCABULARY
from doublebill.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from doublebill.llm.token_files import read_token_files, write_token_files
from tests.helpers import rows
from tests.llm.corpora import EDGE_CASE_ROWS

FRAGMENTS = st.sampled_from(
    [" ", "\n", "\x1c", "\x85", "́", "Σ", "'s", "<|endoftext|>", "The"]
)


@pytest.mark.parametrize("name", [WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer_under_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 20)
    encoder = TextEncoder(resolve_vocabulary_path(name), 1)
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(name))

    @settings(deadline=None)
    @given(st.lists(st.lists(FRAGMENTS | st.text(max_size=4)).map("".join), min_size=1))
    def assert_token_ids_match(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]
        assert [
            token_ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected

    assert_token_ids_match()


def test_edge_case_rows_round_trip(spark, odd_docs, library_ids, tmp_path):
    output_dir = tmp_path / "a corpus"
    encoder = TextEncoder(resolve_vocabulary_path(WORD_VOCABULARY), 1)
    write_token_files(odd_docs, str(output_dir), encoder, file_tokens=10)
    docs = sorted(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
    )
    token_ids = [np.array([*library_ids(text), 1], "<u4") for _, text in docs]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc[0], offset, len(ids), ids.tobytes())
        for doc, offset, ids in zip(docs, offsets, token_ids)
    ]

    compressed = b"".join(
        file.read_bytes() for file in sorted(output_dir.glob("frames/*.zst"))
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert decompressed == np.concatenate(token_ids).astype("<u2").tobytes()

    # Simulate a partial file left behind by a task on a lost executor.
    (output_dir / "frames/0000000-00000-lost.zst").write_bytes(compressed[:9])
    assert rows(read_token_files(spark, str(output_dir))) == expected
    subset_df = read_token_files(spark, str(output_dir), [9, 6, 404])
    assert rows(subset_df) == [row for row in expected if row[0] in (6, 9)]
    with pytest.raises(FileExistsError):
        write_token_files(odd_docs, str(output_dir), encoder)


def test_corruption_is_detected_and_other_frames_stay_readable():
    stream = io.BytesIO()
    writer = FrameWriter(stream, id_bytes=4)
    writer.add(5, np.array([70_000, 8]))
    first_frame_end = stream.tell()
    writer.add(6, np.array([9]))
    writer.finish()
    # Simulate corruption by flipping a bit in the first frame.
    corrupted = bytearray(stream.getvalue())
    corrupted[first_frame_end - 1] ^= 1
    reader = FrameReader(io.BytesIO(corrupted))
    assert (reader.doc_ids.tolist(), reader.ids(1).tolist()) == ([5, 6], [9])
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.ids(0)
    for truncated in (corrupted[:-1], corrupted[1:], b""):
        with pytest.raises(CorruptFileError):
            FrameReader(io.BytesIO(truncated))


def test_footer_bit_flips_never_yield_wrong_doc_ids_or_offsets():
    stream = io.BytesIO()
    writer = FrameWriter(stream, id_bytes=2)
    writer.add(5, np.array([7, 8]))
    writer.add(6, np.array([9]))
    footer_start = stream.tell()
    writer.finish()
    n_rejected = 0
    for bit in range(8 * footer_start, 8 * stream.tell()):
        # Simulate corruption by flipping one bit in the footer.
        corrupted = bytearray(stream.getvalue())
        corrupted[bit // 8] ^= 1 << bit % 8
        try:
            reader = FrameReader(io.BytesIO(corrupted))
        except CorruptFileError:
            n_rejected += 1
        else:
            assert (reader.doc_ids.tolist(), reader.starts.tolist()) == (
                [5, 6],
                [0, 2, 3],
            )
    assert n_rejected >= 8 * (1 + 2 * 8 + 2 * 12)


def test_query_digests_match_reference_token_ids(spark, sample_dir, library_ids):
    docs = rows(queries.documents(spark, sample_dir).select("doc_id", "text"))
    token_ids = [np.array([*library_ids(text), 1], "<u4") for _, text in docs]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc[0], offset, len(ids), zlib.crc32(ids))
        for doc, offset, ids in zip(docs, offsets, token_ids)
    ]
    assert rows(queries.token_file_digests(spark, sample_dir)) == expected


def test_empty_input(spark, no_docs, tmp_path):
    write_token_files(
        no_docs, str(tmp_path), TextEncoder(resolve_vocabulary_path(WORD_VOCABULARY), 1)
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
