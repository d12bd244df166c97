"""Test that line deduplication avoids extra copies, passes and tasks without changing results."""

import pickle
import subprocess
import sys
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from kitsplit.llm import batches, line_dedup, line_pairs, line_sketch
from kitsplit.llm.packs import hash_int64
from tests.llm.made_up import documents, generate_text


def test_minhash_sketch_stores_min_shingle_hash_per_multiplier(monkeypatch):
    monkeypatch.setattr(line_sketch, "_HASHED_AT_ONCE", 500)
    lines = [
        generate_text(seed, num_words, "bb")
        for seed, num_words in enumerate([90, 1, 30, 0, 200, 30, 2])
    ]
    for line, sketch in zip(
        lines, line_sketch._minhash_bytes(pa.array(lines)), strict=True
    ):
        data = b"\xff" * 6 + line.encode() + b"\xff" * 6
        shingles = np.array(
            [int.from_bytes(data[i : i + 7]) for i in range(len(data) - 6)]
        )
        min_hashes = np.outer(
            hash_int64(shingles).astype(np.uint32), line_sketch._MULTIPLIERS
        ).min(axis=0)
        assert sketch.tolist() == ((min_hashes ^ min_hashes >> 8) & 255).tolist()


def test_fingerprinting_long_line_uses_bounded_memory():
    lines = pa.array([generate_text(0, 50_000, "bb")])
    deserialized_fn = pickle.loads(cloudpickle.dumps(line_dedup.line_fingerprints))
    expected = line_dedup.line_fingerprints(lines).tolist()
    tracemalloc.start()
    try:
        assert deserialized_fn(lines).tolist() == expected
        assert tracemalloc.get_traced_memory()[1] < 20 * lines.nbytes
    finally:
        tracemalloc.stop()


def test_normalise_skips_regex_for_ascii_lines(monkeypatch):
    regex_inputs = []
    original_replace = pc.replace_substring_regex

    def replace_spy(lines, *args):
        regex_inputs.extend(lines.to_pylist())
        return original_replace(lines, *args)

    monkeypatch.setattr(pc, "replace_substring_regex", replace_spy)
    actual = line_dedup.normalise(pa.array(["One, TWO!", "Über—All", "a_B"]))
    assert actual.to_pylist() == ["one two", "über all", "a b"]
    assert regex_inputs == ["über—all"]


def test_tile_count_stays_near_core_count_unless_size_limit_requires_more():
    def count_tiles(num_pairs: int) -> int:
        num_blocks = line_pairs._plan_blocks(num_pairs, 10_000, 1 << 20, cores=32)
        return num_blocks * (num_blocks + 1) // 2

    assert 32 <= count_tiles(10**6) < 64
    assert count_tiles(10**10) >= 10**10 / line_pairs._TILE_PAIRS


def test_gc_freezes_once_on_worker_without_library(tmp_path):
    script = """
import gc, pickle, sys, numpy, pyarrow
sys.modules["kitsplit"] = None
settle = pickle.load(sys.stdin.buffer)
settle()
assert len(gc.get_objects()) < 1000
later = []
settle()
assert any(found is later for found in gc.get_objects())
"""
    serialized_fn = cloudpickle.dumps(batches.freeze_gc_once)
    subprocess.run(
        [sys.executable, "-c", script], input=serialized_fn, cwd=tmp_path, check=True
    )


def test_lsh_banding_takes_two_passes_and_restores_spark_conf(spark, monkeypatch):
    bands_per_pass = []
    original_shared_keys = line_sketch._shared_keys

    def shared_keys_spy(sketches, bands, *args):
        bands_per_pass.append(bands)
        return original_shared_keys(sketches, bands, *args)

    monkeypatch.setattr(line_sketch, "_shared_keys", shared_keys_spy)
    line = generate_text(0, 20, "bb")
    docs_df = documents(spark, [(1, line), (2, f"{line} x")])
    original_conf = spark.conf.getAll
    result_df = line_dedup.dedup_lines(docs_df).orderBy("doc_id")
    assert [row.text for row in result_df.collect()] == [line, ""]
    assert [
        band for bands in bands_per_pass for band in bands
    ] == line_sketch.plan_bands(2, 0.8)
    assert len(bands_per_pass) == 2
    assert spark.conf.getAll == original_conf
