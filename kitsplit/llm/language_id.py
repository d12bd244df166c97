"""Compression-based language identification: pick the language that encodes a text in fewest bits.

Spark aggregates byte n-gram counts from labelled documents into one context tree per language. The
trees are then frozen and broadcast, and each text is scored in full, map-side, without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_distinct,
    explode,
    expr,
    length,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from kitsplit.llm import ppm
from kitsplit.llm.batches import release_memory, value_lengths
from kitsplit.llm.columns import temp_column_name, text_or_empty, with_fields
from kitsplit.operators.skew import MaterializedTable
from kitsplit.sources.scratch import materialize_with_count

UNDETERMINED = "und"

LanguageModel = dict[str, ppm.ContextTree]


def fit_languages(
    labelled_df: DataFrame,
    order: int = 3,
    docs_per_language: int = 2000,
    max_grams: int = 5_000_000,
) -> LanguageModel:
    """Train a context tree for each `lang` on `text`, using up to `order` bytes of context.

    Each language is trained on at most `docs_per_language` full documents, sampled by a hash of
    `doc_id`. Rows with null or empty text, or a null or "und" label, are ignored; if no rows remain,
    the model is empty. Duplicate rows count once. The model must fit in every task's memory, so
    exceeding `max_grams` entries raises `ValueError`; the model is never pruned.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"order must be from 0 to {ppm.MAX_ORDER}")

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for ngrams, counts in ppm.count_ngrams(texts, order):
                    columns = [pa.repeat(lang, len(ngrams)), ngrams, counts]
                    yield pa.record_batch(columns, ["lang", "gram", "count"])

    counts_df, num_entries = materialize_with_count(
        _sample_per_language(labelled_df, docs_per_language)
        .mapInArrow(count_batch_ngrams, "lang string, gram long, count long")
        .withColumn("depth", explode(sequence(lit(0), lit(order))))
        .groupBy(
            "lang",
            "depth",
            expr("gram & (shiftleft(256L, 8 * depth) - 1)").alias("gram"),
        )
        .agg(F.sum("count").alias("count"))
    )
    if num_entries > max_grams:
        raise ValueError(
            f"the model has {num_entries} entries; lower order or docs_per_language"
        )
    counts_pdf = counts_df.toArrow().to_pandas().sort_values("gram")
    return {
        lang: ppm.build_tree(
            [
                (pdf["gram"].to_numpy(), pdf["count"].to_numpy())
                for _, pdf in rows.groupby("depth")
            ]
        )
        for lang, rows in counts_pdf.groupby("lang")
    }


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `bits_per_byte` to `docs`, based only on the full `text`.

    The score is the language's posterior probability under a uniform prior. Ties go to the first
    language by name. Texts that are null or contain no letters, and all texts if the model is
    empty, get "und" with score 0 and null `bits_per_byte`. All rows are returned. Existing columns
    with these three names are overwritten; other columns are preserved.
    """
    return with_fields(docs, _prediction_column(docs, model))


def filter_identified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows of `docs`, unchanged, that `identify_languages` assigns to a known language.

    Drops "und", low-confidence predictions, and texts no tree compresses, such as unknown scripts.
    """
    temp_col = temp_column_name()
    pred = col(temp_col)
    is_identified = (pred["score"] >= min_score) & (
        pred["bits_per_byte"] <= max_bits_per_byte
    )
    return (
        docs.withColumn(temp_col, _prediction_column(docs, model))
        .where(is_identified)
        .drop(temp_col)
    )


def _sample_per_language(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Return the `text` of the `sample_size` documents per `lang` with the lowest `doc_id` hashes.

    Counting hashes (`lot`) per power-of-two bucket (`tier`) narrows down the candidate documents,
    so that only those are shuffled.
    """
    doc_hash = shiftrightunsigned(xxhash64("doc_id"), 1)
    valid_df = labelled_df.where(
        (col("lang") != UNDETERMINED) & (col("text") != "")
    ).select(
        "lang", "text", doc_hash.alias("lot"), length(F.bin(doc_hash)).alias("tier")
    )
    cumulative_window = Window.partitionBy("lang").orderBy("tier")
    candidate_buckets = MaterializedTable(
        valid_df.groupBy("lang", "tier")
        .agg(count_distinct("lot").alias("lots"))
        .withColumn("before", F.sum("lots").over(cumulative_window) - col("lots"))
        .where(col("before") < sample_size)
    )
    num_partitions = labelled_df.sparkSession.sparkContext.defaultParallelism
    return (
        candidate_buckets.attach(valid_df, ["lang", "tier"], "semi", spread_by=["lot"])
        .distinct()
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("lang").orderBy("lot", "text")),
        )
        .where(col("place") <= sample_size)
        .repartition(num_partitions, "place")
        .select("lang", text_or_empty("text").alias("text"))
    )


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    languages = np.array(sorted(model) or [UNDETERMINED])
    trees = docs.sparkSession.sparkContext.broadcast(
        [model[lang] for lang in sorted(model)]
    )

    @arrow_udf("lang_pred string, score double, bits_per_byte double")
    def predict_language(texts: pa.Array) -> pa.Array:
        bits = np.zeros((len(texts), 1))
        is_scorable = np.zeros(len(texts), bool)
        if trees.value:
            bits = ppm.compute_code_lengths(trees.value, texts)
            is_scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
        release_memory()
        min_bits = bits.min(axis=1)
        fields = {
            "lang_pred": np.where(
                is_scorable, languages[bits.argmin(axis=1)], UNDETERMINED
            ),
            "score": is_scorable / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            "bits_per_byte": pa.array(
                min_bits / np.maximum(value_lengths(texts), 1), mask=~is_scorable
            ),
        }
        return pa.StructArray.from_arrays([*fields.values()], [*fields])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it when filtering on its result.
    return predict_language.asNondeterministic()(text_or_empty("text"))
