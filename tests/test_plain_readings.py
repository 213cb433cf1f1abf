"""Check queries against plain Python reference implementations, independently of their reference SQL."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from newsloom.queries.catalog import named_queries
from tests.samples import edge_case_tables
from tests.tables import collect_rows

TABLES = edge_case_tables()


def tokens(*texts):
    words = re.findall("[A-Za-z0-9_]+", " ".join(text or "" for text in texts))
    return Counter(
        word.lower() for word in words if len(word) > 1 and not re.search("[0-9]", word)
    )


ARCHIVE = [
    (category, tokens(title, text)) for _, title, text, category in TABLES["articles"]
]
TRAINING = [(category, counts) for category, counts in ARCHIVE if category is not None]
CATEGORY_COUNTS = Counter(category for category, _ in TRAINING)
CLASSES = sorted(
    CATEGORY_COUNTS, key=lambda category: (-CATEGORY_COUNTS[category], category)
)
LABELS = np.array([CLASSES.index(category) for category, _ in TRAINING])
TERMS = sorted({term for _, counts in TRAINING for term in counts})
COUNTS = np.array([[counts[term] for term in TERMS] for _, counts in TRAINING], float)
FEED = [
    (article_id, tokens(title, text), time)
    for article_id, title, text, time in TABLES["incoming_articles"]
]
LINES = [
    [*fields, None][:4]
    for fields in (
        line.rstrip("\t").split("\t") for *_, line in TABLES["article_lines"]
    )
    if len(fields) in (3, 4) and re.fullmatch("[0-9]{1,18}", fields[0])
]
PREDICTION_PAIRS = [
    row[1:4]
    for row in TABLES["predictions"]
    if None not in row[2:4] and all(map(math.isfinite, row[2:4]))
]


@pytest.fixture
def result(spark, awkward_data):
    return lambda name, columns: collect_rows(
        named_queries()[name](spark, awkward_data), *columns.split()
    )


def assert_rows_close(actual, expected):
    def sort_key(row):
        return [
            f"{value + 0.0:.6g}" if isinstance(value, float) else str(value)
            for value in row
        ]

    assert expected
    assert sorted(actual, key=sort_key) == [
        pytest.approx(row, abs=1e-9) for row in sorted(expected, key=sort_key)
    ]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups.items()


def reference_hash_bucket(term, width):
    hash_code = sum(
        ord(character) * 31**power for power, character in enumerate(reversed(term))
    )
    return ((hash_code + 2**31) % 2**32 - 2**31) % width


def count_features(counts, to_feature):
    return Counter(
        feature for feature in map(to_feature, counts.elements()) if feature is not None
    )


def reference_wordclouds(documents, n_words):
    doc_freq = Counter(term for _, counts in documents for term in counts)
    sorted_terms = sorted(doc_freq, key=lambda term: (doc_freq[term], term))
    vocabulary = {
        term
        for term in sorted_terms[: len(doc_freq) - math.floor(len(doc_freq) * 0.02)]
        if doc_freq[term] < len(documents)
    }
    rows = []
    for group, group_docs in group_by_key(documents):
        top_terms = sorted(
            (-n, term)
            for term, n in sum(group_docs, Counter()).items()
            if term in vocabulary
        )[:n_words]
        rows += [
            (group, rank, term, -n, len(group_docs))
            for rank, (n, term) in enumerate(top_terms, start=1)
        ]
    return rows


def reference_nearest_centroid(points, training_points, clusters, weights=None):
    cluster_ids, weights = np.unique(clusters), (
        np.ones(len(training_points)) if weights is None else weights
    )
    centroids = np.array(
        [
            np.average(training_points, axis=0, weights=weights * (clusters == cluster))
            for cluster in cluster_ids
        ]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return cluster_ids[sq_distances.argmin(axis=1)], sq_distances.min(axis=1)


def test_articles_view(result):
    expected = [
        (
            category,
            len(lines),
            len({int(line[0]) for line in lines}),
            sum(len(line[2]) for line in lines),
        )
        for category, lines in group_by_key((line[3], line) for line in LINES)
    ]
    assert_rows_close(
        result("articles_view", "category n_lines n_articles n_characters"), expected
    )


def test_corpus_dimensions(result):
    term_counts = sum((counts for _, counts in ARCHIVE), Counter())
    expected = (
        len(ARCHIVE),
        sum(not counts for _, counts in ARCHIVE),
        term_counts.total(),
        len(term_counts),
        len(CLASSES),
    )
    assert result(
        "corpus_dimensions", "n_docs n_empty_docs n_tokens n_terms n_classes"
    ) == [expected]


def test_vocabulary_coverage(result):
    expected = []
    for day, documents in group_by_key(
        (published_at and published_at.date(), counts)
        for _, counts, published_at in FEED
    ):
        words = list(sum(documents, Counter()).elements())
        unknown_words = [word for word in words if word not in TERMS]
        expected.append(
            (
                day,
                len(documents),
                len(words),
                len(unknown_words),
                len(set(unknown_words)),
            )
        )
    columns = "published_day n_docs n_tokens n_unknown_tokens n_unknown_terms"
    assert_rows_close(result("vocabulary_coverage", columns), expected)


def test_decode_labels(result):
    categories = {code: name for name, code in TABLES["category_list"]}
    expected = [
        (example_id, model, categories.get(label), categories.get(prediction))
        for example_id, model, label, prediction, _ in TABLES["predictions"]
    ]
    assert_rows_close(
        result("decode_labels", "example_id model category predicted_category"),
        expected,
    )


def test_one_vs_rest_labels(result):
    labels = {
        point_id: label
        for point_id, label, *_ in TABLES["labelled_points"]
        if label is not None
    }
    expected = [
        (point_id, k, float(k == label))
        for point_id, label in labels.items()
        for k in range(max(labels.values()) + 1)
    ]
    assert_rows_close(
        result("one_vs_rest_labels", "point_id class_no target"), expected
    )


def test_hash_collisions(result):
    terms = {term for _, counts in ARCHIVE for term in counts}
    expected = []
    for width in (100, 1000, 100_000):
        bucket_sizes = Counter(
            reference_hash_bucket(term, width) for term in terms
        ).values()
        expected.append(
            (
                width,
                len(terms),
                len(bucket_sizes),
                sum(n for n in bucket_sizes if n > 1),
                max(bucket_sizes),
            )
        )
    assert (
        result(
            "hash_collisions",
            "width n_terms n_used_buckets n_colliding_terms max_bucket_terms",
        )
        == expected
    )


def test_hashed_tfidf_unseen(result):
    doc_freq = Counter(
        bucket
        for _, counts in ARCHIVE
        for bucket in {reference_hash_bucket(term, 100_000) for term in counts}
    )
    expected = [
        (
            article_id,
            bucket,
            tf,
            tf
            * math.log((len(ARCHIVE) + 1) / (doc_freq[bucket] + 1))
            * (doc_freq[bucket] >= 3),
        )
        for article_id, counts, _ in FEED
        for bucket, tf in count_features(
            counts, lambda term: reference_hash_bucket(term, 100_000)
        ).items()
    ]
    assert_rows_close(
        result("hashed_tfidf_unseen", "article_id bucket tf weight"), expected
    )


def test_wordcloud_by_language(result):
    documents = [
        (lang, tokens(text))
        for _, text, lang in TABLES["documents"]
        if lang is not None
    ]
    assert_rows_close(
        result("wordcloud_by_language", "lang term_rank term term_count n_docs"),
        reference_wordclouds(documents, 10),
    )


def test_wordcloud_weights(result):
    expected = []
    for category, wordcloud in group_by_key(
        (category, (term, n))
        for category, _, term, n, _ in reference_wordclouds(TRAINING, 100)
    ):
        min_count, max_count = wordcloud[-1][1], wordcloud[0][1]
        expected += [
            (
                category,
                term,
                n,
                (
                    (n - min_count) / (max_count - min_count) * 90 + 10
                    if max_count > min_count
                    else 100.0
                ),
            )
            for term, n in wordcloud
        ]
    assert_rows_close(
        result("wordcloud_weights", "category term term_count weight"), expected
    )


def test_cluster_wordclouds(result):
    documents = list(
        zip(
            reference_nearest_centroid(COUNTS, COUNTS, LABELS)[0],
            (counts for _, counts in TRAINING),
        )
    )
    assert_rows_close(
        result("cluster_wordclouds", "cluster term_rank term term_count n_docs"),
        reference_wordclouds(documents, 100),
    )


def test_nearest_centroid(result):
    points = np.array([[counts[term] for term in TERMS] for _, counts, _ in FEED])
    expected = [
        (row[0], CLASSES[k], distance)
        for row, k, distance in zip(
            FEED, *reference_nearest_centroid(points, COUNTS, LABELS)
        )
    ]
    assert_rows_close(
        result("nearest_centroid", "article_id category sq_distance"), expected
    )


def test_kmeans_sampled_step(result):
    rows = result("kmeans_sampled_step", "point_id label n_uses cluster sq_distance")
    ids, labels, indices, values = zip(
        *(row for row in TABLES["labelled_points"] if row[1] is not None)
    )
    points = np.array(list(map(np.bincount, indices, values, [100] * len(ids))))
    sample_weights = [row[2] for row in rows]
    assert all(sample_weights[labels.index(label)] >= 1 for label in labels)
    assert (
        abs(sum(sample_weights) - len(set(labels)) - 0.1 * len(ids))
        <= 5 * math.sqrt(0.1 * len(ids)) + 2
    )
    assert_rows_close(
        rows,
        list(
            zip(
                ids,
                labels,
                sample_weights,
                *reference_nearest_centroid(
                    points, points, np.array(labels), np.array(sample_weights)
                ),
            )
        ),
    )


def test_kmeans_dense_vectors(result):
    valid_rows = [
        row
        for row in TABLES["embeddings"]
        if row[2] is not None and len(row[1] or []) == 64
    ]
    ids, points, labels = map(
        np.array,
        zip(*(row for row in valid_rows if np.isfinite(np.array(row[1], float)).all())),
    )
    clusters = labels
    for _ in range(5):
        clusters, sq_distances = reference_nearest_centroid(points, points, clusters)
    expected = list(zip(ids, labels, clusters, sq_distances))
    assert_rows_close(
        result("kmeans_dense_vectors", "vec_id label cluster sq_distance"), expected
    )


def test_svm_top_terms(result):
    expected = []
    for label, category in enumerate(CLASSES):
        signs = np.where(LABELS == label, 1, -1)
        weights = np.zeros(len(TERMS))
        for learning_rate in np.arange(1, 4) ** -0.5:
            negative_gradient = (
                signs * (signs * (COUNTS @ weights) < 1 - 1e-9)
            ) @ COUNTS
            weights = (
                1 - 0.01 * learning_rate
            ) * weights + learning_rate * negative_gradient / len(COUNTS)
        top_terms = sorted(zip(-weights.round(9), TERMS, weights))[:20]
        expected += [
            (category, rank, term, weight)
            for rank, (_, term, weight) in enumerate(top_terms, start=1)
        ]
    assert_rows_close(
        result("svm_top_terms", "category term_rank term weight"), expected
    )


def reference_naive_bayes(to_feature, n_features):
    """Yield each category with its log prior, feature counts and Laplace-smoothed likelihood denominator."""
    for category in CLASSES:
        feature_counts = sum(
            (
                count_features(counts, to_feature)
                for name, counts in TRAINING
                if name == category
            ),
            Counter(),
        )
        yield category, math.log(
            (CATEGORY_COUNTS[category] + 1) / (len(TRAINING) + len(CLASSES))
        ), feature_counts, feature_counts.total() + n_features


def test_naive_bayes_train(result):
    expected = [
        (
            category,
            term,
            log_prior,
            math.log((n + 1) / denominator),
            -math.log(denominator),
        )
        for category, log_prior, term_counts, denominator in reference_naive_bayes(
            str, len(TERMS)
        )
        for term, n in term_counts.items()
    ]
    assert_rows_close(
        result(
            "naive_bayes_train",
            "category term log_prior log_probability log_probability_absent",
        ),
        expected,
    )


def test_confusion_matrix(result):
    expected = [(*cell, n) for cell, n in Counter(PREDICTION_PAIRS).items()]
    assert_rows_close(
        result("confusion_matrix", "model label prediction n_rows"), expected
    )


def test_weighted_f1_ranking(result):
    scores = []
    for model, pairs in group_by_key(
        (model, (label, prediction)) for model, label, prediction in PREDICTION_PAIRS
    ):
        label_counts, prediction_counts = map(Counter, zip(*pairs))
        f1 = sum(
            2 * pairs.count((label, label)) / (n + prediction_counts[label]) * n
            for label, n in label_counts.items()
        ) / len(pairs)
        scores.append((-round(f1, 9), model, len(pairs), f1))
    expected = [
        (*score[1:], rank) for rank, score in enumerate(sorted(scores), start=1)
    ]
    assert_rows_close(
        result("weighted_f1_ranking", "model n_rows weighted_f1 model_rank"), expected
    )
