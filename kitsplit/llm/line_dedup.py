"""Remove exact and near-duplicate lines across a corpus.

1. Normalise each line, compute its SimHash and collapse exact duplicates.
2. Find fingerprints within the Hamming distance threshold by joining on pigeonhole blocks.
3. Re-read only the lines with a close or identical fingerprint to verify edit similarity.
4. Also verify lines that share a MinHash bucket from `line_sketch` (tuned to the minimum
   similarity), because replacing a few words can push a SimHash past the distance threshold.
5. Keep the first occurrence in each connected component.

Text is not shuffled with fingerprints or pairs. A near-duplicate cluster costs one check per line.
"""

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    flatten,
    inline,
    isnotnull,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
)

from kitsplit.llm.batches import (
    as_byte_array,
    split_bytes,
    map_slices,
    sizes_to_offsets,
    freeze_gc_once,
    value_lengths,
    iter_slices,
)
from kitsplit.llm.columns import document_key, let, temp_column_name, text_or_empty
from kitsplit.llm.edit_batches import EditSimilarityChecker
from kitsplit.llm.hamming import (
    majority_bits,
    mask_array,
    bits_to_mask,
    meet,
    build_postings,
    drop_isolated_fingerprints,
)
from kitsplit.llm.line_pairs import cluster_links, verified_links
from kitsplit.llm.line_sketch import (
    SKETCH_SCHEMA,
    cluster_by_id,
    bucket_lines,
    sketch_chunks,
)
from kitsplit.llm.packs import choose_num_partitions
from kitsplit.operators.graphs import connected_components, min_component_labels
from kitsplit.operators.pairs import pair_join
from kitsplit.operators.skew import MaterializedTable, lookup_join
from kitsplit.session import (
    SHUFFLE_CLEANUP_CONF,
    PACK_COALESCE_CONF,
    COALESCE_CONF,
    LONG_TEXTS_CONF,
    NO_DICTIONARY_ENCODING_CONF,
    PAIR_BLOCK_ROWS,
    OBJECT_HASH_AGG_CONF,
    UNCOMPRESSED_CONF,
    get_setting,
    use_default_conf,
)
from kitsplit.sources.scratch import materialize, materialize_with_metrics

_SHINGLE_BYTES = 4
# Word separators. ASCII separators are too frequent for a regex, so they use a translation table.
_NON_ASCII_SEPARATORS = r"[^\pL\pM\pN\x00-\x7F]+"
_ASCII_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
# Compiling the regex costs as much as scanning a megabyte, so normalisation uses larger batches.
_NORMALISE_BATCH_SIZE = 1 << 21
_VOTE_BATCH_SIZE = 1 << 17
# Larger arrays would be released to the OS after each use and have to be paged in again.
_SUM_BATCH_SIZE = 1 << 14
_SIGNATURE_BATCH_SIZE = 1 << 15
# Per-row overhead dominates, so pack up to this many lines of a document into one row.
_LINES_PER_CHUNK = 256
_CHUNK_SCHEMA = f"id long, numbers array<int>, fingerprints array<long>, digests array<long>, {SKETCH_SCHEMA}"
# The multipliers of the MurmurHash3 and SplitMix64 finalisers.
_MIX_32 = np.array([0x85EBCA6B, 0xC2B2AE35], np.uint32)
_MIX_64 = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
# A heavy vote uses 16 bits of a shingle hash: 6 select the bit position and 10 index these weights.
_HEAVY_WEIGHTS = np.ldexp([[1.0], [-1.0]], 3 * np.arange(-256, 256)).ravel()


def dedup_lines(
    docs: DataFrame, max_distance: int = 3, min_similarity: float = 0.8
) -> DataFrame:
    """Return `docs` with duplicate lines removed from `text` and counted in `removed_lines`.

    Lines are split on "\\n" and compared in lower case, with word separators collapsed to a single
    space. Two lines are linked only after verifying that their edit similarity, 1 - distance /
    longer length, is at least `min_similarity`. The first occurrence in each group, ordered by
    `doc_id` (nulls last) and then by position, is kept unchanged.

    A similar pair is always found if both lines are very short or their fingerprints differ in at
    most `max_distance` bits. Other pairs are found by MinHash tuned to `min_similarity`: recall is
    near complete for whole-word edits, but lower when most words contain a typo.

    Every row is returned. Lines without a letter or digit are preserved, as are null and empty
    texts; a text with all its lines removed becomes empty. Rows with the same id and text count as
    one document and get the same result. Other columns are kept, but `removed_lines` is overwritten.
    """
    if not 0 <= max_distance < 32 or not 0 <= min_similarity <= 1:
        raise ValueError(
            "max_distance must be from 0 to 31, and min_similarity from 0 to 1"
        )
    with use_default_conf(
        docs.sparkSession,
        SHUFFLE_CLEANUP_CONF | LONG_TEXTS_CONF | NO_DICTIONARY_ENCODING_CONF,
    ):
        return _remove_lines(
            docs, _find_duplicate_lines(docs, max_distance, min_similarity)
        )


def _find_duplicate_lines(
    docs: DataFrame, max_distance: int, min_similarity: float
) -> DataFrame:
    """Return the `doc` and line `numbers` of all but the first occurrence in each duplicate group."""
    spark = docs.sparkSession
    signatures, total_lines = _compute_signatures(docs, min_similarity)
    with use_default_conf(spark, COALESCE_CONF):
        exact_duplicates = _find_exact_duplicates(signatures)
    unique_count = total_lines - (
        exact_duplicates.rows.agg(F.sum(size("skipped"))).first()[0] or 0
    )
    chunks = exact_duplicates.attach(signatures, ["id"], "left", spread_by=["id"]).drop(
        "cut"
    )
    # The chunks are read several times, which is only cheap if the join above needs no shuffle.
    chunks = chunks if exact_duplicates.is_small else materialize(cluster_by_id(chunks))
    unique_lines = (
        _explode_chunks(chunks)
        .filter("skipped IS NULL OR NOT array_contains(skipped, at)")
        .select("place", "fingerprint", "id")
    )

    close, families = _close_fingerprints(unique_lines, unique_count, max_distance)
    with use_default_conf(spark, PACK_COALESCE_CONF):
        bucketed = bucket_lines(chunks, unique_count, min_similarity)
    with use_default_conf(spark, COALESCE_CONF):
        leader_pairs = materialize(
            bucketed.filter("head IS NOT NULL").select("head", "id").distinct()
        )
        bucket_members = bucketed.filter("mated").select("list", "id")
        ids = leader_pairs.selectExpr("explode(array(head, id)) AS id").union(
            bucket_members.select("id")
        )
        texts = _read_candidate_lines(docs, unique_lines, families, ids)

    # Don't coalesce small partitions here: a few rows can expand into many pairs.
    links = _simhash_links(
        texts.filter("family IS NOT NULL"), close, max_distance, min_similarity
    )
    with use_default_conf(spark, COALESCE_CONF):
        links = _with_minhash_links(
            links, leader_pairs, bucket_members, texts, min_similarity
        )
        locations = texts.selectExpr("id AS node", "place AS label")
        near_duplicates = (
            min_component_labels(links, locations)
            .join(locations, "node")
            .filter("label != least")
        )
    return exact_duplicates.rows.select("cut.*").union(
        near_duplicates.select("label.doc", array("label.number"))
    )


def normalise(lines: pa.Array) -> pa.Array:
    """Lowercase each line and join its words with single spaces."""
    return map_slices(_normalise_slice, lines, _NORMALISE_BATCH_SIZE)


def line_fingerprints(normalised: pa.Array) -> np.ndarray:
    """Compute a weighted SimHash over each line's 4-byte shingles.

    Each shingle votes on every bit, and on two of them with a heavy weight. With uniform weights,
    many bits have such narrow margins that one typo flips them: a 200-character line then stays
    within 3 bits of its original about 40% of the time, versus over 90% with weighting. The weights
    are spaced widely enough that common shingles do not make all long lines of a language collide.
    """
    fingerprints, tied_bits = np.empty((2, len(normalised)), np.int64)
    for rows in iter_slices(normalised, _VOTE_BATCH_SIZE):
        fingerprints[rows], tied_bits[rows] = _heavy_votes(
            *_shingle_hashes(normalised[rows], _MIX_32)
        )
    # Unweighted votes only break ties in the heavy votes, which are rare in long lines.
    tied_rows = np.flatnonzero(tied_bits)
    lines = normalised.take(tied_rows)
    for rows in iter_slices(lines, _VOTE_BATCH_SIZE):
        unweighted_bits = majority_bits(*_shingle_hashes(lines[rows], _MIX_64))
        fingerprints[tied_rows[rows]] |= tied_bits[tied_rows[rows]] & unweighted_bits
    return np.where(value_lengths(normalised), fingerprints, 0)


def pigeonhole_masks(count: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `max_distance` match under at least one.

    When split into `max_distance` + k blocks, such fingerprints agree on at least k blocks. k is
    the smallest value for which those blocks have enough bits to distinguish `count` fingerprints.
    """
    matching_blocks = 1
    while 64 * matching_blocks < count.bit_length() * (matching_blocks + max_distance):
        matching_blocks += 1
    blocks = matching_blocks + max_distance
    return [
        bits_to_mask(bit for bit in range(64) if bit * blocks // 64 in selected_blocks)
        for selected_blocks in combinations(range(blocks), matching_blocks)
    ]


def _normalise_slice(lines: pa.Array) -> pa.Array:
    is_non_ascii = pc.invert(pc.string_is_ascii(lines)).fill_null(False)
    if is_non_ascii.true_count:
        replacements = pc.replace_substring_regex(
            pc.utf8_lower(lines.filter(is_non_ascii)), _NON_ASCII_SEPARATORS, " "
        )
        lines = pc.replace_with_mask(lines, is_non_ascii, replacements)
    data = np.frombuffer(
        as_byte_array(lines).tobytes().translate(_ASCII_NORMALISATION_TABLE), np.uint8
    )
    is_space = data == ord(" ")
    extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1])
    offsets = sizes_to_offsets(value_lengths(lines))
    collapsed = split_bytes(
        np.delete(data, extra_spaces), offsets - np.searchsorted(extra_spaces, offsets)
    )
    return pc.ascii_trim(collapsed.view(pa.large_string()), " ")


def _shingle_hashes(
    lines: pa.Array, multipliers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every byte shingle that overlaps a line, and the shingle count per line."""
    # 0xFF never occurs in UTF-8. Padding with it separates lines and gives even the shortest a shingle.
    padding = b"\xff" * (_SHINGLE_BYTES - 1)
    suffix, separator = (pa.scalar(part, pa.large_binary()) for part in (padding, b""))
    padded = pc.binary_join_element_wise(
        lines.cast(pa.large_binary()), suffix, separator
    )
    data = padding + as_byte_array(padded).tobytes()
    sizes = value_lengths(padded)
    hashes = np.ndarray(sizes.sum(), f"<u{_SHINGLE_BYTES}", data, strides=1).astype(
        multipliers.dtype
    )
    for multiplier in multipliers:
        hashes *= multiplier
        hashes ^= hashes >> 4 * hashes.itemsize
    return hashes, sizes


def _heavy_votes(hashes: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Sum heavy votes per consecutive group of 32-bit hashes; return masks of positive and tied bits."""
    votes = hashes.view(np.uint16)
    sums = np.zeros(64 * len(sizes))
    offsets = np.arange(0, len(sums), 64, np.min_scalar_type(len(sums))).repeat(
        2 * sizes
    )
    # Serialising the weights to a task copies their dtype, which makes `add.at` much slower.
    weights = _HEAVY_WEIGHTS.view(np.float64)
    for start in range(0, len(votes), _SUM_BATCH_SIZE):
        batch = slice(start, start + _SUM_BATCH_SIZE)
        sum_indices = offsets[batch] | votes[batch] & 63
        weight_indices = votes[batch] >> 6
        np.add.at(
            sums,
            sum_indices.astype(np.intp),
            weights.take(weight_indices.astype(np.intp), mode="wrap"),
        )
    return [
        np.packbits(bits, bitorder="little").view(np.int64)
        for bits in (sums > 0, sums == 0)
    ]


def _compute_signatures(
    docs: DataFrame, min_similarity: float
) -> tuple[DataFrame, int]:
    """Return chunked signatures for all lines that contain words, and the number of such lines.

    Each chunk belongs to one `doc` and holds its line `numbers`, plus the `fingerprints`, exact
    `digests` and sketches of the normalised lines. Line ids are consecutive from the chunk's `id`.
    """

    def compute_partition_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 33
        for batch in batches:
            for doc_indices, numbers, lines in _iter_normalised_lines(batch["text"]):
                yield _build_chunks(
                    batch["doc"], doc_indices, numbers, lines, next_id, min_similarity
                )
                next_id += len(lines)
        freeze_gc_once()

    texts = docs.select(
        document_key().alias("doc"), text_or_empty("text").alias("text")
    )
    schema = f"doc {texts.schema['doc'].dataType.simpleString()}, {_CHUNK_SCHEMA}"
    with use_default_conf(docs.sparkSession, UNCOMPRESSED_CONF):
        signatures, metrics = materialize_with_metrics(
            texts.mapInArrow(compute_partition_signatures, schema),
            lines=F.sum(size("numbers")),
        )
    line_count = metrics["lines"] or 0
    return (
        signatures.coalesce(choose_num_partitions(docs.sparkSession, line_count)),
        line_count,
    )


def _iter_normalised_lines(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Yield batches of (text indices, line numbers, normalised lines), skipping lines without words."""
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    offsets = sizes_to_offsets(value_lengths(split))
    for start in range(0, len(lines), _SIGNATURE_BATCH_SIZE):
        normalised = normalise(lines[start : start + _SIGNATURE_BATCH_SIZE])
        non_empty = np.flatnonzero(value_lengths(normalised))
        if len(non_empty):
            doc_indices = np.searchsorted(offsets, start + non_empty, "right") - 1
            yield doc_indices, start + non_empty - offsets[
                doc_indices
            ], normalised.take(non_empty)


def _build_chunks(
    docs: pa.Array,
    doc_indices: np.ndarray,
    numbers: np.ndarray,
    lines: pa.Array,
    first_id: int,
    min_similarity: float,
) -> pa.RecordBatch:
    """Build `_compute_signatures` rows from normalised lines; `doc_indices` maps them to `docs`."""
    starts = (
        np.flatnonzero(np.diff(doc_indices) | np.diff(numbers // _LINES_PER_CHUNK)) + 1
    )
    bounds = np.concatenate([[0], starts, [len(lines)]])
    lines = lines.dictionary_encode()
    unique_lines = lines.dictionary
    indices = lines.indices.to_numpy()
    digests = map(
        xxhash.xxh3_64_intdigest, unique_lines.cast(pa.large_binary()).to_numpy(False)
    )
    per_line = {
        "numbers": numbers.astype(np.int32),
        "fingerprints": line_fingerprints(unique_lines)[indices],
        "digests": np.fromiter(digests, np.uint64).view(np.int64)[indices],
    }
    return pa.record_batch(
        {"doc": docs.take(doc_indices[bounds[:-1]]), "id": first_id + bounds[:-1]}
        | {
            name: pa.ListArray.from_arrays(bounds, values)
            for name, values in per_line.items()
        }
        | sketch_chunks(lines, bounds, min_similarity)
    )


def _explode_chunks(chunks: DataFrame) -> DataFrame:
    """Explode chunks to one row per line, with the chunk id in `stretch` and the offset in `at`."""
    return (
        chunks.withColumnRenamed("id", "stretch")
        .select("*", posexplode("numbers").alias("at", "number"))
        .selectExpr(
            "*",
            "stretch + at AS id",
            "struct(doc, number) AS place",
            "fingerprints[at] AS fingerprint",
            "digests[at] AS digest",
        )
    )


def _find_exact_duplicates(signatures: DataFrame) -> MaterializedTable:
    """Find exact duplicates per chunk `id`: offsets to skip (`skipped`) and lines to remove (`cut`).

    The two differ when a document appears in several rows: its lines are searched only once, but
    are kept in every row.
    """
    lines = _explode_chunks(signatures)
    dedup_keys = ["digest", "fingerprint"]
    # Finding the minimum `place` requires a sort, so first narrow to possible first occurrences.
    duplicate_digests = MaterializedTable(
        lines.groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.min("doc.doc_id").alias("least_doc_id"),
            expr("min(fingerprint) < max(fingerprint) AS clash"),
        )
        .filter("copies > 1")
    )
    first_occurrences = MaterializedTable(
        duplicate_digests.attach(lines, ["digest"], spread_by=["id"])
        .filter("clash OR doc.doc_id <=> least_doc_id")
        .groupBy(*dedup_keys)
        .agg(F.min(struct("place", "id")).alias("first"))
    )
    duplicate_numbers = expr(
        "sort_array(collect_list(if(place = first.place, NULL, number))) AS numbers"
    )
    with use_default_conf(signatures.sparkSession, OBJECT_HASH_AGG_CONF):
        return MaterializedTable(
            first_occurrences.attach(lines, dedup_keys, spread_by=["id"])
            .filter("id != first.id")
            .groupBy("stretch", "doc")
            .agg(collect_list("at").alias("skipped"), duplicate_numbers)
            .selectExpr("stretch AS id", "skipped", "struct(doc, numbers) AS cut")
        )


def _lines_at(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add the `line` text at each `place` in `wanted`, splitting only the referenced documents."""
    by_doc = wanted.groupBy("place.doc").agg(expr("collect_list(struct(*)) AS wanted"))
    texts = docs.select(document_key().alias("doc"), "text")

    def add_line_text(lines: Column) -> Column:
        return transform(
            "wanted", lambda row: row.withField("line", lines[row.place.number])
        )

    return (
        MaterializedTable(by_doc)
        .attach(texts, ["doc"], spread_by=["doc"])
        .select(inline(let(F.split(text_or_empty("text"), "\n"), add_line_text)))
        .distinct()
    )


def _is_similar(left: str, right: str, min_similarity: float) -> Column:
    @arrow_udf("boolean")
    def similar_lines(left_lines: pa.Array, right_lines: pa.Array) -> pa.Array:
        lines = pa.concat_arrays([left_lines, right_lines]).dictionary_encode()
        pairs = lines.indices.to_numpy().reshape(2, -1)
        is_match = pairs[0] == pairs[1]
        checker = EditSimilarityChecker(normalise(lines.dictionary), min_similarity)
        is_match[~is_match] = checker.similar(*pairs[:, ~is_match])
        return pa.array(is_match)

    return similar_lines(left, right)


def _close_fingerprints(
    unique_lines: DataFrame, count: int, max_distance: int
) -> tuple[DataFrame, MaterializedTable]:
    """Return pairs within `max_distance`, and the `family` of each shared or paired fingerprint.

    A family is a connected component of close fingerprints.
    """
    masks = pigeonhole_masks(count, max_distance)
    with use_default_conf(unique_lines.sparkSession, PACK_COALESCE_CONF):
        candidates = MaterializedTable(
            drop_isolated_fingerprints(unique_lines, count, masks, max_distance)
        )
    fingerprints = materialize(
        candidates.attach(unique_lines, ["fingerprint"], spread_by=["id"])
        .groupBy("fingerprint")
        .agg(F.count("*").alias("variants"))
    )
    postings = build_postings(candidates.rows, mask_array(masks))
    close = materialize(
        meet(postings, masks, f"bit_count(src ^ dst) <= {max_distance}")
    )
    return close, MaterializedTable(
        MaterializedTable(connected_components(close).toDF("fingerprint", "family"))
        .attach(fingerprints, ["fingerprint"], "left", spread_by=["fingerprint"])
        .filter("variants > 1 OR family IS NOT NULL")
        .withColumn("family", coalesce("family", "fingerprint"))
    )


def _simhash_links(
    candidates: DataFrame, close: DataFrame, max_distance: int, min_similarity: float
) -> DataFrame:
    """Return links between candidate ids that connect all similar lines with close fingerprints."""
    members, unmatched_count = _cluster_by_leader(candidates, min_similarity)
    members, reclustered = _recluster_unmatched(
        members, unmatched_count, max_distance, min_similarity
    )
    links = members.selectExpr("id AS src", "cluster AS dst")
    if unmatched_count:
        links = links.union(_stray_links(members, close, min_similarity))
    if reclustered:
        links = links.union(_cross_cluster_links(members, close, min_similarity))
    return links


def _with_minhash_links(
    links: DataFrame,
    leader_pairs: DataFrame,
    mated: DataFrame,
    texts: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Extend `links` to connect the similar lines in each MinHash bucket.

    Each line is first compared with its bucket's leader, which clusters the near duplicates. Only
    lines that are still in different clusters are then compared pairwise.
    """
    links = links.union(_verify_pairs(leader_pairs, texts, min_similarity))

    clusters = MaterializedTable(connected_components(links).toDF("id", "cluster"))
    members = clusters.attach(mated, ["id"], "left", spread_by=["list"])
    members = members.withColumn("cluster", coalesce("cluster", "id"))
    members = members if clusters.is_small else materialize(members)
    return cluster_links(
        members, _make_line_reader(texts), normalise, min_similarity
    ).union(clusters.rows)


def _make_line_reader(members: DataFrame) -> Callable[[DataFrame], DataFrame]:
    return lambda ids: members.join(ids, "id").select("id", "line")


def _verify_pairs(
    pairs: DataFrame, members: DataFrame, min_similarity: float
) -> DataFrame:
    """Return links that connect the id pairs whose lines in `members` are similar."""
    return verified_links(
        pairs.toDF("src", "dst").selectExpr("src", "array(dst) AS partners"),
        _make_line_reader(members),
        normalise,
        min_similarity,
    )


def _read_candidate_lines(
    docs: DataFrame,
    unique_lines: DataFrame,
    families: MaterializedTable,
    bucketed_ids: DataFrame,
) -> DataFrame:
    """Read the text of all lines in a SimHash `family` or in `bucketed_ids`, in a single pass."""
    bucketed = MaterializedTable(
        bucketed_ids.distinct().withColumn("listed", lit(True))
    )
    lines = families.attach(unique_lines, ["fingerprint"], "left", spread_by=["id"])
    lines = bucketed.attach(lines, ["id"], "left", spread_by=["id"])
    return materialize(
        _lines_at(docs, lines.filter("listed OR family IS NOT NULL").drop("listed"))
    )


def _cluster_by_leader(
    candidates: DataFrame, min_similarity: float
) -> tuple[DataFrame, int]:
    """Compare each line with its family's leader, a line with the family's most common fingerprint.

    Matching lines join the leader's `cluster`. Unmatched lines are flagged `stray` and become
    singleton clusters. Return the clustered lines and the unmatched count.
    """
    leaders = candidates.groupBy("family").agg(
        expr("min_by(struct(id, line), struct(-variants, place)) AS head")
    )
    members, metrics = materialize_with_metrics(
        MaterializedTable(leaders)
        .attach(candidates, ["family"], spread_by=["id"])
        .withColumn("stray", ~_is_similar("line", "head.line", min_similarity))
        .withColumn("cluster", expr("if(stray, id, head.id)"))
        .drop("head"),
        strays=count_if("stray"),
    )
    return members, metrics["strays"]


def _recluster_unmatched(
    members: DataFrame, strays: int, max_distance: int, min_similarity: float
) -> tuple[DataFrame, bool]:
    """Cluster large groups of unmatched lines; return the members and whether any were reclustered.

    A family can contain several near-duplicate groups that are too costly to compare pairwise. Each
    pass extracts one group per family, using only links that an all-pairs comparison would find.
    """
    block_rows = get_setting(members.sparkSession, PAIR_BLOCK_ROWS)
    reclustered = False
    while strays > block_rows:
        unmatched = members.filter("stray")
        sampled_leader = expr(
            "min_by(struct(id, line, fingerprint), xxhash64(place)) AS head"
        )
        leaders = MaterializedTable(
            unmatched.groupBy("family", "fingerprint")
            .agg(sampled_leader, F.count("*").alias("lines"))
            .groupBy("family")
            .agg(max_by("head", "lines").alias("head"), F.sum("lines").alias("lines"))
            .filter(col("lines") > block_rows)
        )
        if not leaders.count:
            break
        matches = MaterializedTable(
            leaders.attach(unmatched, ["family"], spread_by=["id"])
            .filter(f"bit_count(fingerprint ^ head.fingerprint) <= {max_distance}")
            .filter(_is_similar("line", "head.line", min_similarity))
            .selectExpr("id", "head.id AS follows")
        )
        if (
            matches.rows.groupBy("follows")
            .count()
            .filter(col("count") > block_rows)
            .isEmpty()
        ):
            break
        members = materialize(
            matches.attach(members, ["id"], "left", spread_by=["id"])
            .withColumn("cluster", coalesce("follows", "cluster"))
            .withColumn("stray", expr("stray AND follows IS NULL"))
            .drop("follows")
        )
        strays, reclustered = strays - matches.count, True
    return members, reclustered


def _cross_cluster_links(
    members: DataFrame, close: DataFrame, min_similarity: float
) -> DataFrame:
    """Link different leaders' clusters by comparing their lines with equal or close fingerprints."""
    clustered = members.filter("NOT stray").select("fingerprint", "cluster", "id")
    fingerprint_clusters = materialize(
        clustered.select("fingerprint", "cluster").distinct()
    )
    self_pairs = (
        fingerprint_clusters.select("fingerprint")
        .distinct()
        .select("fingerprint", "fingerprint")
    )
    neighbours = close.union(close.select("dst", "src")).union(self_pairs)
    sides = ("src", "dst")
    for side in sides:
        neighbours = lookup_join(
            neighbours,
            fingerprint_clusters.toDF(side, f"{side}_cluster"),
            [side],
            spread_by=sides,
        )
    cluster_pairs = materialize(neighbours.filter("src_cluster < dst_cluster"))
    left, right = (
        clustered.toDF(side, f"{side}_cluster", f"{side}_id") for side in sides
    )
    probes = pair_join(
        left, cluster_pairs, ["src", "src_cluster"], "true", spread_by=("src_id", "dst")
    )
    pairs = pair_join(
        probes, right, ["dst", "dst_cluster"], "true", spread_by=("src_id", "dst_id")
    )
    return _verify_pairs(pairs.select("src_id", "dst_id"), members, min_similarity)


def _stray_links(
    members: DataFrame, close: DataFrame, min_similarity: float
) -> DataFrame:
    """Link clusters by comparing each unmatched line to all lines with equal or close fingerprints."""
    unmatched = members.filter("stray").selectExpr(
        "fingerprint AS src", "id AS stray_id"
    )
    symmetric_pairs = close.union(close.select("dst", "src"))
    probes = (
        lookup_join(unmatched, symmetric_pairs, ["src"], spread_by=["stray_id"])
        .unionByName(unmatched.withColumn("dst", col("src")))
        .selectExpr("dst AS fingerprint", "stray_id")
    )
    dedup_condition = "NOT stray OR stray_id < id"
    pairs = pair_join(
        probes, members, ["fingerprint"], dedup_condition, spread_by=("stray_id", "id")
    )
    return _verify_pairs(pairs.select("stray_id", "id"), members, min_similarity)


def _remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    doc_col = temp_column_name()
    numbers_col = temp_column_name()
    with use_default_conf(docs.sparkSession, COALESCE_CONF | OBJECT_HASH_AGG_CONF):
        removals = MaterializedTable(
            duplicates.groupBy(col("doc").alias(doc_col)).agg(
                array_distinct(flatten(collect_set("numbers"))).alias(numbers_col)
            )
        )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = array_except(sequence(lit(0), size(lines) - 1), numbers_col)
        return array_join(
            transform(remaining_numbers, lambda number: lines[number]), "\n"
        )

    deduped_text = when(
        isnotnull(numbers_col), let(F.split("text", "\n"), join_remaining_lines)
    )
    return (
        removals.attach(
            docs.withColumn(doc_col, document_key()),
            [doc_col],
            "left",
            spread_by=[doc_col],
        )
        .withColumn("text", coalesce(deduped_text, "text"))
        .withColumn(
            "removed_lines", coalesce(array_size(numbers_col), lit(0)).cast("long")
        )
        .drop(doc_col, numbers_col)
    )
