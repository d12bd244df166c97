"""Tests that encoding via the chunk table matches running SentencePiece on each full text."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from kitsplit.llm import packing, pieces
from tests.llm.made_up import documents, generate_text, table, with_conflicting_columns

EDGE_CASE_TEXTS = [None, "", " ", "  ", "a ", " a", "▁", "a▁▁ b"]
EDGE_CASE_TEXTS += ["a\nb\r\n\tc", "<s></s>", "\x00😀", "日本語"]


@pytest.fixture(scope="module")
def model() -> bytes:
    return pieces.load_model()


def test_encode_and_decode_match_sentencepiece(spark, model, monkeypatch):
    monkeypatch.setattr(pieces, "_BLOCK_CHUNKS", 200)
    monkeypatch.setattr(pieces, "_SLICE_BYTES", 500)
    rng = random.Random(0)
    fragments = [" ", " " * 17, "▁", "\n", "the", "é", "12", "😀", "."]
    random_texts = ["".join(rng.choices(fragments, k=12)) for _ in range(300)]
    texts = [*EDGE_CASE_TEXTS, *random_texts, generate_text(0, 100_000), "x" * 20_000]
    rows = [*enumerate(texts), (1, "again"), (1, "again"), (None, "no id")]

    docs_df = with_conflicting_columns(documents(spark, rows), "ids", "block", "shard")
    encoded_df = pieces.encode_documents(docs_df, model, shards=5, round_trip=True)
    assert encoded_df.filter(
        encoded_df.decoded != pieces.decode("ids", model)
    ).isEmpty()
    actual = encoded_df.select("doc_id", "ids", pieces.decode("ids", model)).collect()
    processor = SentencePieceProcessor(model_proto=model)
    expected = [
        (doc_id, processor.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    assert Counter(
        (doc_id, tuple(ids), text) for doc_id, ids, text in actual
    ) == Counter(
        (doc_id, tuple(ids), processor.decode(ids)) for doc_id, ids in expected
    )


def test_encode_handles_null_text_and_empty_input(spark, model):
    bos_only_df = pieces.encode_documents(
        documents(spark, [(1, None)]), model, True, False
    )
    assert bos_only_df.first().ids == [1]
    assert pieces.encode_documents(documents(spark, []), model).collect() == []


def test_buffered_block_uses_less_memory_than_input_texts(model):
    texts = pa.array([generate_text(doc_id % 20, 500) for doc_id in range(400)])
    batch = pa.record_batch([pa.array(range(len(texts))), texts], ["doc_id", "text"])
    [block] = pieces._iter_blocks([batch], model)
    assert sum(len(chunks) for _, _, chunks in block) == 400 * 500
    assert (
        sum(chunks.get_total_buffer_size() for _, _, chunks in block) < texts.nbytes / 2
    )


def test_null_or_empty_ids_decode_to_empty_string(spark, model):
    df = table(spark, [(None,), ([],)], "ids array<int>")
    assert [row[0] for row in df.select(pieces.decode("ids", model)).collect()] == [
        "",
        "",
    ]


def test_rejects_model_with_pieces_crossing_word_boundaries(spark, model):
    # Deliberately corrupt one piece while preserving its byte length.
    invalid_model = model.replace("▁government".encode(), "govern▁ment".encode(), 1)
    with pytest.raises(ValueError, match="crosses"):
        pieces.encode_documents(documents(spark, []), invalid_model)


def test_packing_round_trips():
    for numbers in ([], [0, 254, 255, 256, 70_000, 2**32 - 1]):
        assert (
            packing.unpack_numbers(packing.pack_numbers(np.array(numbers))).tolist()
            == numbers
        )
    strings = pa.array([b"x", b"", b"\xff" * 300])[1:]
    lists = pa.array([[9], [], [1, 31_999]])[1:]
    assert (
        packing.unpack_strings(packing.pack_strings(strings)).tolist()
        == strings.tolist()
    )
    assert packing.unpack_lists(packing.pack_lists(lists)).tolist() == lists.tolist()
