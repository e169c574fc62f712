"""Tests for the quality and language classifiers: finite-difference gradient checks, held-out accuracy and edge cases."""

import re
from collections import Counter
from dataclasses import replace
from itertools import batched, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit

from tabgrove.llm import language_id, quality_classifier
from tabgrove.llm.batches import to_byte_windows
from tabgrove.llm.language_id import fit_language_identifier, train_language_identifier
from tabgrove.llm.learning import TrainingConfig, collect_sample
from tabgrove.llm.quality_classifier import (
    fit_quality_classifier,
    passage_features,
    train_quality_classifier,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_df

SHORT_TRAINING = TrainingConfig(steps=200)
LABELS_SCHEMA = "doc_id bigint, label int"


def generate_corrupted_text(seed, words_before, words_after):
    """Generate synthetic prose containing one corrupted passage."""
    return " ".join(
        [
            generate_text(seed, words_before),
            generate_text(seed, 90).replace(" ", "$$$ "),
            generate_text(-seed, words_after),
        ]
    )


def assert_gradients_match(weights, gradients_fn, loss_fn):
    weights.update({name: value.astype(float) for name, value in weights.items()})
    rng = np.random.default_rng(0)
    for name, gradient in gradients_fn().items():
        original = weights[name]
        direction = rng.normal(size=gradient.shape)
        losses = []
        for step in (1e-7, -1e-7, 0):
            weights[name] = original + step * direction
            losses.append(loss_fn())
        assert (gradient * direction).sum() == pytest.approx(
            (losses[0] - losses[1]) / 2e-7, rel=1e-3
        ), name


def test_quality_classifier_gradients_match_finite_differences():
    texts = [
        generate_text(1, 300).encode(),
        generate_corrupted_text(2, 100, 50).encode(),
        b"",
    ]
    labels = np.array([1, 0, 0])
    model = train_quality_classifier(texts, labels, TrainingConfig(steps=3))
    passages, doc_offsets = to_byte_windows(texts, quality_classifier.PASSAGE_BYTES)
    assert_gradients_match(
        model.weights,
        lambda: model.gradients(passage_features(passages), doc_offsets, labels),
        lambda: -np.log(np.abs(1 - labels - model.scores(texts))).mean(),
    )


def test_language_identifier_gradients_match_finite_differences():
    texts = [generate_text(1, 6, lang).encode()[:60] for lang in sorted(SYLLABLES)]
    model = train_language_identifier(texts, sorted(SYLLABLES), TrainingConfig(steps=3))
    assert_gradients_match(
        model.weights,
        lambda: model.gradients(
            to_byte_windows(texts, language_id.WINDOW_BYTES)[0], np.arange(3)
        ),
        lambda: -np.log(model.probabilities(texts).diagonal()).mean(),
    )


def test_attention_learns_to_locate_corrupted_passages_from_document_labels(spark):
    texts = [
        (
            generate_text(i, 300 + 9 * i)
            if i % 2
            else generate_corrupted_text(i, 7 * i, 900 - 5 * i)
        )
        for i in range(120)
    ]
    rows = [*enumerate(texts), *enumerate(EDGE_CASE_TEXTS, start=200)]
    rows += [
        (300, generate_corrupted_text(1, 4000, 0)),
        (None, texts[1]),
        (0, texts[0]),
    ]
    labels = [
        *((i, i % 2) for i in range(80)),
        (0, 0),
        (81, None),
        (83, 7),
        (None, 0),
        (999, 1),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    model = fit_quality_classifier(
        docs_df, create_df(spark, LABELS_SCHEMA, labels), SHORT_TRAINING
    )

    scores = dict(docs_df.select("doc_id", model.score("text")).collect())
    assert [round(scores[i]) for i in range(80, 120)] == [0, 1] * 20
    assert scores[300] < 0.3 < scores[None] and scores[200] == pytest.approx(
        scores[201]
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert (
        model.attention(generate_corrupted_text(1, 4000, 0).encode())[-3:].sum() > 0.5
    )


def test_predicts_language_of_held_out_documents_from_full_text(spark, either_join):
    langs = ["en"] * 7 + ["de", "de", "el"]
    rows = [
        (i, generate_text(i, 5 + i % 40, langs[i % 10]), langs[i % 10])
        for i in range(400)
    ]
    rows += [
        (400, generate_text(0, 100, "de") + EDGE_CASE_TEXTS[-1], "en"),
        (401, generate_text(0, 50) + generate_text(0, 500, "de"), "de"),
    ]
    rows += [
        (402 + i, text, "und")
        for i, text in enumerate([None, "", "12 + 3 = 15 \N{GRINNING FACE}"])
    ]
    edge_case_rows = [
        (1, None, "xx"),
        (2, "123", "xx"),
        (3, "no language", None),
        (None, generate_text(1, 9), "en"),
        rows[0],
    ]
    docs_df = add_conflicting_columns(documents(spark, rows + edge_case_rows))
    model = fit_language_identifier(
        docs_df.filter("nvl(doc_id, 0) < 300"), TrainingConfig(max_rows=100, steps=200)
    )

    results = (
        docs_df.filter("doc_id >= 300").select("lang", model.predict("text")).collect()
    )
    assert model.languages == ("de", "el", "en")
    assert all(prediction.lang == lang for lang, prediction in results)
    assert all(
        prediction.score == 0 if lang == "und" else 0.5 < prediction.score <= 1
        for lang, prediction in results
    )


def test_empty_training_set_yields_neutral_predictions(spark):
    docs_df = documents(spark, [(1, "some text", None)])
    quality_model = fit_quality_classifier(docs_df, create_df(spark, LABELS_SCHEMA, []))
    language_model = fit_language_identifier(docs_df)
    assert docs_df.select(
        quality_model.score("text"), language_model.predict("text")
    ).first() == (0.5, ("und", 0.0))


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    examples_df = (
        spark.range(500)
        .selectExpr("id AS doc_id", "lpad(id, 10, '0') AS text")
        .withColumn("label", lit(1))
    )
    row_limited_sample, _ = collect_sample(examples_df, TrainingConfig(max_rows=40))
    byte_limited_sample, _ = collect_sample(
        examples_df.repartition(3), TrainingConfig(max_bytes=255)
    )
    assert (
        len(row_limited_sample) == 40 and byte_limited_sample == row_limited_sample[:25]
    )


def test_learns_rare_languages_from_imbalanced_long_texts_with_null_ids(spark):
    english_df = spark.range(20_000).select(
        concat(lit(generate_text(0, 300)), "id").alias("text"), lit("en").alias("lang")
    )
    rare_language_rows = [
        *((generate_text(i, 300, "el"), "el") for i in range(10)),
        (generate_text(0, 40_000, "de"), "de"),
    ]
    docs_df = english_df.union(
        create_df(spark, "text string, lang string", rare_language_rows)
    ).withColumn("doc_id", lit(None).cast("int"))
    model = fit_language_identifier(
        docs_df, TrainingConfig(max_bytes=600_000, steps=200)
    )
    held_out_df = documents(
        spark, [(0, generate_text(99, 30, lang), lang) for lang in SYLLABLES]
    )
    assert all(
        prediction.lang == lang
        for lang, prediction in held_out_df.select(
            "lang", model.predict("text")
        ).collect()
    )


def test_sample_deprioritizes_long_texts_and_rejects_too_many_labels(spark):
    examples_df = create_df(
        spark,
        "doc_id int, text string, label int",
        [(1, "x" * n, n) for n in (1, 2, 3, 3, 50, 60)],
    )
    assert sorted(collect_sample(examples_df, TrainingConfig(max_bytes=100))[1]) == [
        1,
        2,
        3,
        50,
    ]
    with pytest.raises(ValueError, match="5 labels"):
        collect_sample(examples_df, TrainingConfig(max_rows=4), by_label=True)


def test_language_scores_match_reference_convolution_and_ties_pick_first_language(
    spark,
):
    model = train_language_identifier(
        [generate_text(1, 50, lang).encode() for lang in SYLLABLES],
        list(SYLLABLES),
        SHORT_TRAINING,
    )
    text = f"{generate_text(2, 12)} {generate_text(2, 9, 'el')}"
    weights = model.weights
    expected = np.zeros(3)
    for chunk in batched(text.encode(), 64):
        window, pooled = bytes(chunk).ljust(64, b"\xff"), []
        for width in (2, 3, 4):
            ngrams = (window[offset : offset + width] for offset in range(65 - width))
            pooled += list(
                np.max(
                    [
                        sum(
                            weights[f"filters{width}"][index]
                            for index in enumerate(ngram)
                        )
                        for ngram in ngrams
                    ],
                    0,
                )
            )
        exp_logits = np.exp(
            np.maximum(pooled, 0) @ weights["output"] + weights["output_bias"]
        )
        expected += exp_logits / exp_logits.sum() * len(chunk) / len(text.encode())
    zero_weight_model = replace(
        model, weights={name: 0 * value for name, value in weights.items()}
    )
    prediction, tied_prediction = (
        documents(spark, [(1, text)])
        .select(model.predict("text"), zero_weight_model.predict("text"))
        .first()
    )
    assert prediction == (
        model.languages[expected.argmax()],
        pytest.approx(expected.max(), abs=1e-5),
    )
    assert tied_prediction == ("de", pytest.approx(1 / 3))


def test_quality_scores_match_reference_gated_attention(spark):
    def classify_byte(byte):
        patterns = b"[a-z] [A-Z] [0-9] [\\x20\t] [\n\r] [.,;:'\"()-] [!?] [\x80-\xfe] \xff".split(
            b" "
        )
        return next(
            (
                n
                for n, pattern in enumerate(patterns, start=1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )

    def encode_passage(passage):
        padded = bytes(passage).ljust(512, b"\xff")
        bigram_counts = Counter(
            10 * a + b for a, b in pairwise(map(classify_byte, padded)) if a < 9
        )
        n_repeats = (
            len(passage)
            + 1
            - len({padded[offset : offset + 4] for offset in range(509)})
        )
        counts = np.array(
            [
                *map(passage.count, range(255)),
                *(bigram_counts[bigram] for bigram in range(100)),
                n_repeats,
            ]
        )
        features = [
            *np.sqrt(counts / len(passage)),
            len(passage) / 512,
            np.log1p(len(passage)) / np.log1p(512),
        ]
        return np.tanh(
            (features - model.centre) @ weights["encoder"] + weights["encoder_bias"]
        )

    model = train_quality_classifier(
        [generate_text(1, 300).encode(), generate_corrupted_text(2, 100, 50).encode()],
        [1, 0],
        TrainingConfig(steps=8),
    )
    text = f"{generate_corrupted_text(3, 150, 80)} É 42!"
    weights = model.weights
    hidden = list(map(encode_passage, batched(text.encode(), 512)))
    attention_weights = [
        np.exp(
            weights["attention"]
            @ (np.tanh(h @ weights["signal"]) / (1 + np.exp(-h @ weights["gate"])))
        )
        for h in hidden
    ]
    logit = (
        np.average(hidden, axis=0, weights=attention_weights) @ weights["output"]
        + weights["output_bias"][0]
    )
    [score] = documents(spark, [(1, text)]).select(model.score("text")).first()
    assert (
        score == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-5)
        and abs(score - 0.5) > 0.01
    )
