"""Tests of parsing WARC records with a large or incorrect Content-Length."""

import gzip

import pytest

from kitsplit.llm.warc_format import CorruptArchiveError, format_record, parse_records


@pytest.mark.parametrize("size", [0, 1, 40_000_000])
def test_blocks_of_any_size_round_trip(size):
    blocks = [b"x" * size, b"next"]
    archive = b"".join(format_record({}, block) for block in blocks)
    assert [block for _, block in parse_records(archive)] == blocks


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@pytest.mark.parametrize("digits", [2, 15, 20, 5000])
def test_incorrect_content_length_raises_error(pack, digits):
    # Synthetic record whose Content-Length deliberately exceeds its block size.
    record = b"WARC/1.1\r\nContent-Length: " + b"9" * digits + b"\r\n\r\nshort"
    with pytest.raises(CorruptArchiveError):
        list(parse_records(pack(record)))
