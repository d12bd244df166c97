"""Test PPM code lengths against a reference coder, and language predictions on held-out texts."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from kitsplit.llm import ppm
from kitsplit.llm.language_id import (
    fit_languages,
    identify_languages,
    filter_identified,
)
from kitsplit.llm.queries import predicted_languages, read_table
from tests.llm.made_up import (
    SYLLABLES_BY_LANG,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
TRAINING_ROWS = [
    (seed, generate_text(seed, 60, lang), lang)
    for seed, lang in enumerate([*SYLLABLES_BY_LANG] * 8)
]


def reference_surprisal_bits(
    training_texts: list[str], text: str, order: int = 3
) -> float:
    def iter_contexts_and_bytes(text: str):
        data = b"\xff" * order + text.encode()
        for i in range(order, len(data)):
            yield [data[i - length : i] for length in range(order, -1, -1)], data[i]

    counts_by_context = defaultdict(Counter)
    for sample in training_texts:
        for contexts, byte in iter_contexts_and_bytes(sample):
            for context in contexts:
                counts_by_context[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_contexts_and_bytes(text):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (90, None, "dd"),
        (91, "", "dd"),
        (92, "abc", None),
        (93, "abc", "und"),
    ]
    training_df = table(
        spark, [*TRAINING_ROWS, TRAINING_ROWS[0], *invalid_rows], LABELLED_SCHEMA
    )
    return fit_languages(with_conflicting_columns(training_df, "lot", "tier", "place"))


def test_code_lengths_match_reference_coder(model):
    assert model.keys() == SYLLABLES_BY_LANG.keys()
    texts = [
        "",
        "k",
        generate_text(50, 40),
        generate_text(51, 40, "bb"),
        "Zażółć\x00 日本語 kalo",
    ]
    for lang, tree in model.items():
        training_texts = [text for _, text, label in TRAINING_ROWS if label == lang]
        expected = [reference_surprisal_bits(training_texts, text) for text in texts]
        assert ppm.compute_code_lengths([tree], pa.array(texts))[:, 0] == pytest.approx(
            expected
        )


def test_very_long_text_is_scored_without_truncation(model):
    text = generate_text(60, 20) + " "
    single_bits, double_bits, long_bits, next_row_bits = ppm.compute_code_lengths(
        [model["aa"]], pa.array([text, text * 2, text * 90_000, text])
    )[:, 0]
    assert (long_bits, next_row_bits) == pytest.approx(
        (single_bits + 89_999 * (double_bits - single_bits), single_bits), rel=1e-9
    )


def test_identifies_language_of_unseen_texts(spark, model):
    langs = [*SYLLABLES_BY_LANG] * 10
    texts = [generate_text(100 + i, 10, lang) for i, lang in enumerate(langs)]
    mostly_bb = f"{generate_text(0, 300)} {generate_text(1, 3000, 'bb')}"
    docs_df = documents(spark, enumerate([*texts, mostly_bb, None, "", "12 + 3!"]))
    actual = identify_languages(
        with_conflicting_columns(docs_df, "score", "lang"), model
    ).collect()
    assert [row.lang_pred for row in actual] == [*langs, "bb", "und", "und", "und"]
    assert [round(row.score, 2) for row in actual] == [1] * 31 + [0] * 3


def test_filter_drops_documents_with_unidentified_language(spark, model):
    valid_row = (None, generate_text(70, 30))
    docs_df = documents(
        spark,
        [valid_row, valid_row, (1, None), (2, "404"), (3, "これは日本語の文です")],
    )
    actual = filter_identified(
        with_conflicting_columns(docs_df, "score"), model
    ).collect()
    assert [tuple(row) for row in actual] == [(*valid_row, "mine")] * 2


def test_breaks_ties_alphabetically(spark, model):
    identical_models = {"zz": model["aa"], "yy": model["aa"]}
    actual = identify_languages(
        documents(spark, [(1, "kalo")]), identical_models
    ).first()
    assert (actual.lang_pred, actual.score) == ("yy", 0.5)


def test_enforces_sample_and_model_size_limits(spark):
    training_df = table(
        spark, [(i, "abcde", "aa") for i in range(200)], LABELLED_SCHEMA
    )
    assert (
        fit_languages(training_df, docs_per_language=7)["aa"][0]["counts"].tolist()
        == [7] * 5
    )
    with pytest.raises(ValueError, match="entries"):
        fit_languages(training_df, max_grams=10)


def test_empty_model_predicts_undetermined(spark):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    assert fit_languages(empty_df) == {}
    assert identify_languages(empty_df, {}).collect() == []
    assert (
        identify_languages(documents(spark, [(1, "kalo")]), {}).first().lang_pred
        == "und"
    )


def test_held_out_accuracy_on_generated_documents(spark, data_root):
    data_dir = data_root / "sf0.01"
    docs_df = read_table(spark, data_dir, "documents")
    predictions_df = predicted_languages(spark, data_dir).join(docs_df, "doc_id")
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        >= 0.97
    )
