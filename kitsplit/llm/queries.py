"""Queries that apply the corpus operators to the full `<name>.parquet` tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size

from kitsplit.llm import pieces, warc
from kitsplit.llm.captures import assemble_captures
from kitsplit.llm.embedding_dedup import embedding_groups
from kitsplit.llm.html_text import extract_main_text
from kitsplit.llm.language_id import fit_languages, identify_languages
from kitsplit.llm.line_dedup import dedup_lines
from kitsplit.llm.mixing import cycled_weights, plan_mix
from kitsplit.llm.simhash import simhash_groups
from kitsplit.operators.skew import lookup_join
from kitsplit.sources.scratch import materialize, scratch_folder

# Mixing weights, assigned to sources round-robin.
WEIGHT_CYCLE = (1, 2, 3)

# DuckDB reference queries for validating the output columns that can be expressed in SQL.
PAGE_REVISITS_SQL = """
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload,
               min(page_id) OVER (PARTITION BY payload) AS first
        FROM pages)
    SELECT page_id, strlen(payload) AS payload_bytes,
           if(page_id = first, 'response', 'revisit') AS record_type,
           nullif(first, page_id) AS refers_to
    FROM payloads"""
SOURCE_SIZES_SQL = r"""
    WITH sized AS (
        SELECT doc_id, source,
               len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
        FROM documents)
    SELECT doc_id, size, CAST(sum(size) OVER (PARTITION BY source) AS bigint) AS source_size
    FROM sized"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return a summary of each capture."""
    archive_dir = scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    captures = materialize(
        assemble_captures(
            warc.read_records(spark, archive_dir, payloads=False)
        ).selectExpr(
            f"bigint(metadata[0].fields['{warc.PAGE_ID_FIELD}']) AS page_id",
            "coalesce(original.payload_bytes, response.payload_bytes) AS payload_bytes",
            "coalesce(original.payload_digest, response.payload_digest) AS payload_digest",
            "response.record_type",
            "requests[0].first_line AS request_line",
            "capture_id",
            "coalesce(original.record_id, capture_id) AS holder_id",
        )
    )
    page_lookup = captures.selectExpr(
        "capture_id AS holder_id", "page_id AS holder_page"
    )
    return lookup_join(
        captures, page_lookup, ["holder_id"], spread_by=["capture_id"]
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', holder_page, NULL) AS refers_to",
        "request_line",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without exact or near duplicates of earlier lines in the corpus."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "removed_lines")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the `held_out` third."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out()
    )
    model = fit_languages(docs.filter("NOT held_out"))
    predictions = identify_languages(docs, model)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and group at a cosine similarity of at least 0.95."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"), threshold=0.95)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = pieces.encode_documents(docs, pieces.load_model(), round_trip=True)
    return encoded.select("doc_id", *token_summary_columns())


def token_summary_columns() -> list[Column]:
    """Derive `n_tokens`, `ids_sha256` and `decoded_sha256` from the `ids` and `decoded` columns."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles, and its group within Hamming distance 2."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash_groups(docs, shingle_words=3, max_distance=2)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to take from each document for a mix of the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, cycled_weights(docs, WEIGHT_CYCLE))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
