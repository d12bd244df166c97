"""SentencePiece encoding with corpus-wide chunk deduplication, and decoding.

A *chunk* is a word with its leading whitespace markers. If no piece of the model spans a chunk
boundary, a text's token ids are the concatenation of its chunks' ids, so each distinct chunk in the
corpus only needs to be tokenized once:

1. Tasks group their texts into dictionary-encoded *blocks*: a list of distinct chunks, plus each
   text as positions in that list. A frequent word is thus one entry per block, and never a hot key.
2. The dictionaries are hash-partitioned into *shards*. A shard tokenizes each of its chunks once,
   and returns the token ids of the chunks that each block requested.
3. Each block joins these ids back to its texts by position. The texts are never shuffled.
"""

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from kitsplit.llm import packing
from kitsplit.llm.batches import (
    as_byte_array,
    split_bytes,
    map_slices,
    sizes_to_offsets,
    release_memory,
    value_lengths,
    iter_slices,
)
from kitsplit.llm.columns import text_or_empty
from kitsplit.session import LONG_TEXTS_CONF, use_default_conf
from kitsplit.sources.scratch import materialize_bucketed

MARKER = "▁"

_BLOCK_CHUNKS = 1 << 22
_SLICE_BYTES = 1 << 20
# Blocks are large, so few should share a bucket. The maximum is Spark's default bucket limit.
_BUCKETS_PER_TASK = 2
_MAX_BUCKETS = 100_000
# Each row of a block holds either a slice of its texts or the chunks it requests from one shard.
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "positions": pa.binary(),
        "shard": pa.int32(),
        "steps": pa.binary(),
        "chunks": pa.binary(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "ids": pa.list_(pa.int32()), "decoded": pa.string()}
)


def load_model(path: str | None = None) -> bytes:
    """Read a SentencePiece model file, by default `piece_bpe_32k.model` in `$TOKENIZER_DIR`."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ).read_bytes()


def encode_documents(
    docs: DataFrame,
    model: bytes,
    add_bos: bool = False,
    add_eos: bool = True,
    shards: int | None = None,
    round_trip: bool = False,
) -> DataFrame:
    """Return the `doc_id` and the SentencePiece token `ids` of the full `text` for each row.

    A null or empty text gets only the requested BOS and EOS ids. Rows with a null or duplicate
    `doc_id` are each encoded. Other columns are ignored, and empty input gives empty output.
    A task holds the distinct chunks of one of the `shards`, by default one per shuffle partition.
    A model whose pieces can cross a whitespace marker is rejected. `round_trip` adds the decoded
    text as a `decoded` column, without a second data transfer to Python.
    """
    processor = SentencePieceProcessor(model_proto=model)
    _check_separable(processor)
    before = [processor.bos_id()] * add_bos
    after = [processor.eos_id()] * add_eos
    if min(before + after, default=0) < 0:
        raise ValueError("the model has no such start or end id")
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = shards or num_partitions

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        first_block = TaskContext.get().partitionId() << 32
        for block, slices in enumerate(_iter_blocks(batches, model), first_block):
            yield pa.RecordBatch.from_pylist(
                [*_iter_block_rows(block, slices, shards)], _BLOCK_SCHEMA
            )
            slices.clear()
            release_memory()

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_shard_chunks(batches, model)

    schema = (
        _RESULT_SCHEMA
        if round_trip
        else _RESULT_SCHEMA.remove(_RESULT_SCHEMA.get_field_index("decoded"))
    )

    def join_token_ids(texts: pa.Table, encoded_chunks: pa.Table) -> pa.Table:
        release_memory()
        batches = _assemble_token_ids(texts, encoded_chunks.to_pylist(), before, after)
        if round_trip:
            decoder = SentencePieceProcessor(model_proto=model)
            batches = (
                b.append_column("decoded", _decode(decoder, b["ids"])) for b in batches
            )
        return pa.Table.from_batches(batches, schema)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty("text")).toDF(
        "doc_id", "text"
    )
    blocks = texts.mapInArrow(build_blocks, from_arrow_schema(_BLOCK_SCHEMA))
    num_buckets = min(_BUCKETS_PER_TASK * num_partitions, _MAX_BUCKETS)
    with use_default_conf(docs.sparkSession, LONG_TEXTS_CONF):
        blocks = materialize_bucketed(blocks, "block", num_buckets)
    encoded_chunks = (
        blocks.where("shard IS NOT NULL")
        .select("block", "shard", "steps", "chunks")
        .repartition(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(encode_shard, "block long, steps binary, ids binary")
    )
    return (
        blocks.where("shard IS NULL")
        .select("block", "doc_ids", "positions")
        .groupBy("block")
        .cogroup(encoded_chunks.groupBy("block"))
        .applyInArrow(join_token_ids, from_arrow_schema(schema))
    )


def decode(ids: Column | str, model: bytes) -> Column:
    """Decode a column of SentencePiece token id lists to text. A null or empty list gives ""."""

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_slice = partial(_decode, SentencePieceProcessor(model_proto=model))
        return (map_slices(decode_slice, lists) for lists in batches)

    return decode_ids(ids)


def _decode(processor: SentencePieceProcessor, lists: pa.Array) -> pa.Array:
    flat_ids = lists.flatten().to_numpy()
    offsets = sizes_to_offsets(value_lengths(lists)).tolist()
    texts = (
        processor.decode(flat_ids[a:b].tolist()) if a < b else ""
        for a, b in pairwise(offsets)
    )
    return pa.array(texts, pa.string())


def _check_separable(processor: SentencePieceProcessor) -> None:
    for piece in processor.id_to_piece(list(range(processor.piece_size()))):
        if MARKER in piece.lstrip(MARKER):
            raise ValueError(f"the piece {piece!r} crosses a whitespace marker")


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], model: bytes
) -> Iterator[list[tuple]]:
    """Yield each block as a list of (doc ids, chunk count per document, chunks) slices.

    Chunks are dictionary-encoded immediately, so that a block never holds its full texts in memory.
    """
    processor = SentencePieceProcessor(model_proto=model)
    slices, block_size = [], 0
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
            counts, chunks = _split_into_chunks(processor, batch["text"][row_slice])
            slices.append(
                (
                    batch["doc_id"][row_slice].to_pylist(),
                    counts,
                    _dictionary_encode(chunks),
                )
            )
            block_size += len(counts) + len(chunks)
            if block_size >= _BLOCK_CHUNKS:
                yield slices
                slices, block_size = [], 0
    if slices:
        yield slices


def _split_into_chunks(
    processor: SentencePieceProcessor, texts: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Apply the model's normalization and split the texts before each run of markers."""
    raw = texts.cast(pa.large_binary()).to_pylist()
    normalized = pa.array(map(processor.normalize, raw), pa.large_binary())
    data = as_byte_array(normalized)
    text_offsets = sizes_to_offsets(value_lengths(normalized))
    first, second, third = MARKER.encode()
    marker_offsets = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[marker_offsets[np.diff(marker_offsets, prepend=-4) > 3]] = is_boundary[
        text_offsets
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    return np.diff(np.searchsorted(boundaries, text_offsets)), split_bytes(
        data, boundaries
    )


def _dictionary_encode(chunks: pa.Array) -> pa.DictionaryArray:
    """Dictionary-encode the chunks into compact buffers with no unused capacity."""
    encoded = chunks.dictionary_encode()
    codes = encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    dictionary = pa.concat_arrays([encoded.dictionary.cast(pa.binary())])
    return pa.DictionaryArray.from_arrays(codes, dictionary)


def _iter_block_rows(block: int, slices: list[tuple], shards: int) -> Iterator[dict]:
    doc_ids, counts, chunks = zip(*slices)
    padded_dictionaries = [
        *(part.dictionary for part in chunks),
        pa.array([MARKER], pa.binary()),
    ]
    *merged, encoded = pa.chunked_array(padded_dictionaries).dictionary_encode().chunks
    release_memory()
    codes = np.concatenate([part.indices.to_numpy() for part in (*merged, encoded)])
    codes = np.split(codes, np.cumsum([len(part.dictionary) for part in chunks]))
    frequencies = np.zeros(len(encoded.dictionary), np.int64)
    for part, part_codes in zip(chunks, codes):
        frequencies[part_codes] += np.bincount(part.indices.to_numpy())
    dictionary_slices = (
        encoded.dictionary[row_slice] for row_slice in iter_slices(encoded.dictionary)
    )
    words = chain.from_iterable(
        entries.to_numpy(zero_copy_only=False) for entries in dictionary_slices
    )
    hashes = map(zlib.crc32, words)
    shard_ids = np.fromiter(hashes, np.int64) % shards
    # Frequent chunks get the lowest positions. Ties are sorted by shard and chunk to compress well.
    sort_keys = pa.table(
        {"rarity": -frequencies, "shard": shard_ids, "chunk": encoded.dictionary}
    )
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    ).to_numpy()
    sorted_chunks = encoded.dictionary.take(order)
    position_by_code = np.argsort(order).astype(np.int32)
    for ids, sizes, part, part_codes in zip(doc_ids, counts, chunks, codes):
        flat_positions = position_by_code[part_codes][part.indices.to_numpy()]
        positions = pa.ListArray.from_arrays(sizes_to_offsets(sizes), flat_positions)
        yield {
            "block": block,
            "doc_ids": ids,
            "positions": packing.pack_lists(positions),
        }

    shard_order = np.argsort(shard_ids[order], kind="stable")
    used_shards, starts = np.unique(shard_ids[order][shard_order], return_index=True)
    for shard, positions in zip(
        used_shards.tolist(), np.split(shard_order, starts[1:])
    ):
        yield {
            "block": block,
            "shard": shard,
            "steps": packing.pack_numbers(np.diff(positions, prepend=0)),
            "chunks": packing.pack_strings(sorted_chunks.take(positions)),
        }


def _encode_shard_chunks(
    requests: Iterable[pa.RecordBatch], model: bytes
) -> Iterator[pa.RecordBatch]:
    """Replace the `chunks` that blocks request from one shard with their token `ids`."""
    processor = SentencePieceProcessor(model_proto=model)
    # Most models prepend a marker (the dummy prefix) to any input, so strip the chunk's own.
    dummy_prefix = processor.normalize(b"a").removesuffix(b"a")
    cache = {MARKER.encode(): [processor.piece_to_id(MARKER)]}

    def encode_packed(packed: bytes) -> bytes:
        chunks = packing.unpack_strings(packed).to_numpy(zero_copy_only=False).tolist()
        if uncached := [chunk for chunk in chunks if chunk not in cache]:
            words = [chunk.removeprefix(dummy_prefix) for chunk in uncached]
            cache.update(zip(uncached, processor.encode(words, num_threads=1)))
        return packing.pack_lists(
            pa.array(map(cache.get, chunks), pa.list_(pa.int32()))
        )

    for batch in requests:
        ids = pa.array(
            (encode_packed(packed.as_py()) for packed in batch["chunks"]), pa.binary()
        )
        yield pa.record_batch(
            [batch["block"], batch["steps"], ids], ["block", "steps", "ids"]
        )


def _assemble_token_ids(
    texts: pa.Table, encoded_chunks: list[dict], before: list[int], after: list[int]
) -> Iterator[pa.RecordBatch]:
    """Yield the token ids of each text in a block, with prefix `before` and suffix `after`."""
    special_ids = pa.array([before, after], pa.list_(pa.int32()))
    lookup = pa.concat_arrays(
        [*(packing.unpack_lists(row["ids"]) for row in encoded_chunks), special_ids]
    )
    prefix_index = len(lookup) - 2
    suffix_index = len(lookup) - 1
    chunk_positions = [
        packing.unpack_numbers(row["steps"]).cumsum(dtype=np.int64)
        for row in encoded_chunks
    ]
    lookup = lookup.take(
        np.argsort(np.concatenate([*chunk_positions, [prefix_index, suffix_index]]))
    )
    for doc_ids, packed in zip(texts["doc_ids"], texts["positions"]):
        positions = packing.unpack_lists(packed.as_py())
        chunk_offsets = positions.offsets.to_numpy()
        lookup_indices = np.insert(
            positions.values.to_numpy(),
            np.repeat(chunk_offsets, 2)[1:-1],
            np.tile([prefix_index, suffix_index], len(positions)),
        )
        joined = lookup.take(lookup_indices)
        token_offsets = joined.offsets.to_numpy()[
            chunk_offsets + 2 * np.arange(len(chunk_offsets))
        ]
        ids = pa.ListArray.from_arrays(token_offsets, joined.values)
        yield pa.record_batch([doc_ids.values, ids], ["doc_id", "ids"])
