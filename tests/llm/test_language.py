from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from newsloom.llm import queries
from newsloom.llm.language import (
    UNKNOWN_ODDS,
    NGrams,
    fit_language_model,
    filter_by_language_score,
)
from newsloom.llm.words import Alphabet, Characters
from tests.llm.corpora import SYLLABLES, edge_case_rows, make_documents, generate_text
from tests.tables import collect_rows


def reference_ngrams(text):
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = (
        word[i : i + n]
        for word in words
        for n in range(1, 5)
        for i in range(len(word) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def test_scores_match_naive_bayes_over_unhashed_ngrams(spark):
    train_rows = [
        (1, "The cat, a hat", "en"),
        (2, "that", "en"),
        (3, "Der Hut hat 3 Ecken", "de"),
    ]
    model = fit_language_model(
        make_documents(spark, train_rows), NGrams(bits=20), smoothing=0.5
    )
    test_df = make_documents(spark, [(1, "hat"), (2, "a Ecke!")])
    for text, prediction in test_df.select("text", model.identify("text")).collect():
        joint_probs = {}
        for lang, prior in {"de": 1 / 3, "en": 2 / 3}.items():
            counts = reference_ngrams(
                " ".join(
                    train_text for _, train_text, label in train_rows if label == lang
                )
            )
            likelihoods = [
                (counts[ngram] + 0.5) / (counts.total() + 2**19)
                for ngram in reference_ngrams(text).elements()
            ]
            joint_probs[lang] = prior * np.prod(likelihoods)
        assert prediction.lang == max(joint_probs, key=joint_probs.get)
        unknown_prob = UNKNOWN_ODDS * 2.0 ** (-20 * reference_ngrams(text).total())
        assert prediction.score == pytest.approx(
            max(joint_probs.values()) / (sum(joint_probs.values()) + unknown_prob),
            rel=1e-5,
        )


@pytest.mark.parametrize("bits", [3, 17])
def test_fit_aggregates_edge_case_rows_without_per_document_counts(spark, bits):
    class AggregateOnlyNGrams(NGrams):
        def count(self, characters):
            raise AssertionError("fitting needs no counts per text")

    rows = [
        *edge_case_rows(),
        (1, None, "fr", "a"),
        (2, "", "it", "a"),
        (3, "unknown", "und", "a"),
    ]
    model = fit_language_model(
        make_documents(spark, rows), AggregateOnlyNGrams(bits=bits)
    )
    assert model.languages == ["de", "en", "it"]
    assert np.exp(model.log_priors) == pytest.approx(np.array([2, 7, 1]) / 10)
    for lang, log_likelihoods in zip(model.languages, model.log_likelihoods):
        texts = [
            text for _, text, label, _ in rows if label == lang and text is not None
        ]
        _, buckets, counts = NGrams(bits=bits).count(Characters(texts, Alphabet()))
        totals = np.bincount(buckets, counts, 2**bits) + 0.1
        np.testing.assert_allclose(
            log_likelihoods, np.log(totals / totals.sum()), rtol=1e-6
        )


def test_predicts_from_full_text_and_rejects_non_alphabetic_or_unknown_language_text(
    spark,
):
    train_rows = [
        (n, generate_text(n, 40, lang), lang) for n in range(30) for lang in SYLLABLES
    ]
    model = fit_language_model(make_documents(spark, train_rows + edge_case_rows()))
    test_rows = [
        (n, generate_text(99, 8, lang), None) for n, lang in enumerate(SYLLABLES)
    ]
    test_rows += [
        (3, f"{generate_text(1, 20_000)} {generate_text(1, 40_000, 'es')}", "en"),
        *edge_case_rows()[:4],
    ]
    test_rows += [
        (1000, "Этот текст придуман для проверки и написан на незнакомом языке")
    ]
    documents = make_documents(spark, test_rows)
    predictions = [
        prediction
        for _, prediction in collect_rows(
            documents.select("doc_id", model.identify("text"))
        )
    ]
    assert [prediction.lang for prediction in predictions[:4]] == [*SYLLABLES, "es"]
    assert predictions[4:8] == [("und", 0.0)] * 4
    assert predictions[8].score < 0.01
    assert collect_rows(filter_by_language_score(documents, model)) == collect_rows(
        documents.where("doc_id < 4")
    )


def test_model_without_labels_predicts_undetermined_and_keeps_alphabetic_text(spark):
    documents = make_documents(spark, [(1, "words", None), (2, "123", None)])
    model = fit_language_model(documents)
    assert (
        collect_rows(documents.select(model.identify("text"))) == [(("und", 0.0),)] * 2
    )
    assert collect_rows(filter_by_language_score(documents, model), "doc_id") == [(1,)]


def test_fit_raises_when_matrix_exceeds_broadcast_budget(spark, tight_budget):
    with pytest.raises(ValueError, match="fewer buckets"):
        fit_language_model(make_documents(spark, [(1, "words")]))


def test_listing_languages_prunes_text_column(spark, tmp_path, monkeypatch):
    make_documents(spark, edge_case_rows()).write.parquet(str(tmp_path / "documents"))
    documents = spark.read.parquet(str(tmp_path / "documents"))
    plans, original_take = [], type(documents).take

    def spy_take(df, n_rows):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_take(df, n_rows)

    monkeypatch.setattr(type(documents), "take", spy_take)
    assert fit_language_model(documents).languages == ["de", "en"]
    assert re.findall("ReadSchema: (.*)", "".join(plans)) == ["struct<lang:string>"]


def test_languages_with_only_null_text_do_not_count_toward_broadcast_budget(
    spark, tight_budget
):
    null_text_rows = [(2, None, "de"), (3, None, "fr")]
    assert fit_language_model(
        make_documents(spark, [(1, "words", "en"), *null_text_rows]), NGrams(bits=6)
    ).languages == ["en"]
    assert (
        fit_language_model(
            make_documents(spark, null_text_rows[:1]), NGrams(bits=6)
        ).languages
        == []
    )


def test_query_predicts_language_of_held_out_documents(spark, tiny_data):
    predictions_df = queries.language_id(spark, tiny_data).join(
        queries.load_table(spark, tiny_data, "documents"), "doc_id"
    )
    rows = predictions_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.97
