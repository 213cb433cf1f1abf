"""Centroids and label-seeded k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, forall, rint, size

from newsloom.functions.numbers import is_finite
from newsloom.operators import kmeans
from newsloom.operators.kmeans import Centroids
from newsloom.operators.profile import CorpusProfile
from newsloom.operators.vectorizer import Vectorizer
from newsloom.operators.vectors import Vectors
from newsloom.operators.wordclouds import rank_terms
from newsloom.plans import cluster_resumably
from newsloom.queries import inputs, sql
from newsloom.session import create_small_dataframe
from newsloom.sources.tables import read_table, repartition_small_source

_ARTICLES = f"{sql.TRAINING}, {sql.TERM_VECTORS}"
_POINTS = """
examples AS (SELECT point_id AS doc, * FROM labelled_points WHERE label IS NOT NULL),
entries AS MATERIALIZED (SELECT doc, unnest(feature_indices) AS term, unnest(feature_values) AS x FROM examples)"""
NEAREST_CATEGORIES = f"""{_ARTICLES}, {sql.kmeans(0)}, {sql.FEED},
known AS (SELECT doc, term, tf AS x FROM feed_tf JOIN vocabulary USING (term)),
{sql.nearest("assigned", "step0", "feed", "known")},
nearest AS (FROM feed JOIN assigned USING (doc) JOIN classes ON label = cluster)"""


def group_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's mean term-count vector."""
    means = CorpusProfile.fit(inputs.archive_corpus(spark, data_dir)).mean_counts()
    return means.select("category", "term", "mean_tf", "n_docs")


GROUP_CENTROIDS_SQL = f"""WITH {sql.TRAINING}, {sql.CATEGORY_TERMS}
SELECT category, term, term_count / n_docs AS mean_tf, n_docs FROM category_terms JOIN classes USING (category)"""


def nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incoming row to the category with the nearest centroid."""
    profile = CorpusProfile.fit(inputs.archive_corpus(spark, data_dir))
    feed = Vectorizer.counts(profile.vocabulary).apply(
        inputs.load_incoming_corpus(spark, data_dir)
    )
    assignments = Centroids.of_categories(profile).assign(feed)
    return profile.labels.decode(assignments, "cluster", "category").select(
        "article_id", "category", "sq_distance"
    )


NEAREST_CENTROID_SQL = (
    f"WITH {NEAREST_CATEGORIES} SELECT article_id, category, sq_distance FROM nearest"
)


def kmeans_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one category-seeded k-means step and return each article's cluster assignment."""
    vectors = inputs.load_training_set(spark, data_dir).count_vectors()
    return kmeans.run(vectors, steps=1).select(
        "article_id", "label", "cluster", "sq_distance"
    )


KMEANS_STEP_SQL = f"""WITH {_ARTICLES}, {sql.kmeans(1)}
SELECT doc AS article_id, label, cluster, sq_distance FROM examples JOIN step1 USING (doc)"""


def kmeans_sampled_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a cheaper k-means step with centroids estimated from a 10% sample of the points."""
    points = kmeans.with_sample_weights(inputs.labelled_points(spark, data_dir), 0.1)
    assignments = Centroids.of_labels(
        points.where("n_uses > 0"), weight="n_uses"
    ).assign(points)
    return assignments.select("point_id", "label", "n_uses", "cluster", "sq_distance")


KMEANS_SAMPLED_STEP_SQL = f"""WITH {_POINTS},
drawn AS MATERIALIZED (
    SELECT doc, label AS cluster,
           {sql.sample_count("doc", 0.1)} + (doc = min(doc) OVER (PARTITION BY label))::INT AS n_uses
    FROM examples), {sql.nearest("moved", "drawn")}
SELECT doc AS point_id, drawn.cluster AS label, drawn.n_uses, moved.cluster, sq_distance
FROM drawn JOIN moved USING (doc)"""


def kmeans_iterate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the archive with five k-means steps. Pass an interrupted run's ``output`` to resume it."""
    output_dir = inputs.get_output_store(spark, output, "kmeans").folder
    return cluster_resumably(inputs.articles(spark, data_dir), output_dir, 5).select(
        "article_id", "label", "cluster"
    )


KMEANS_ITERATE_SQL = f"""WITH {_ARTICLES}, {sql.kmeans(5)}
SELECT doc AS article_id, label, cluster FROM examples JOIN step5 USING (doc)"""


def kmeans_cost_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track cost and reassignments over ten k-means steps on the points, to help choose the iteration count."""
    trace = [
        (step_no, (step.centroids.sizes > 0).sum(), step.n_moved, step.cost)
        for step_no, step in enumerate(
            kmeans.iterate_kmeans(inputs.labelled_points(spark, data_dir), 10), start=1
        )
    ]
    return create_small_dataframe(
        spark, trace, "step_no long, n_clusters long, n_moved long, cost double"
    )


KMEANS_COST_TRACE_SQL = f"WITH {_POINTS}, {sql.kmeans(10)}" + " UNION ALL ".join(
    f"""
SELECT {t}::BIGINT AS step_no, count(DISTINCT now.cluster) AS n_clusters,
       count(*) FILTER (now.cluster <> earlier.cluster) AS n_moved, sum(now.sq_distance) AS cost
FROM step{t} now JOIN step{t - 1} earlier USING (doc) HAVING count(*) > 0"""
    for t in range(1, 11)
)


def kmeans_dense_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the valid, labelled document embeddings with five label-seeded k-means steps."""
    is_valid = (size("embedding") == inputs.EMBEDDING_WIDTH) & forall(
        "embedding", lambda x: is_finite(x)
    )
    embeddings = repartition_small_source(
        read_table(spark, data_dir, "embeddings"), "vec_id"
    ).where(col("label").isNotNull() & is_valid)
    vectors = Vectors.from_dense(
        embeddings, "vec_id", "embedding", inputs.EMBEDDING_WIDTH
    )
    return kmeans.run(vectors, steps=5).select(
        "vec_id", "label", "cluster", "sq_distance"
    )


KMEANS_DENSE_VECTORS_SQL = f"""WITH
examples AS (
    SELECT vec_id AS doc, label::BIGINT AS label, embedding FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
entries AS MATERIALIZED (SELECT doc, unnest(range(64)) AS term, unnest(embedding)::DOUBLE AS x FROM examples),
{sql.kmeans(5)}
SELECT doc AS vec_id, label, cluster, sq_distance FROM examples JOIN step5 USING (doc)"""


def cluster_wordclouds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent informative terms per cluster after one k-means step."""
    training = inputs.load_training_set(spark, data_dir)
    vectors = training.count_vectors().checkpoint()
    totals = kmeans.step(vectors, Centroids.of_labels(vectors)).centroids.totals()
    counts = totals.join(
        training.vocabulary.informative(0.02), col("feature_id") == col("term_id")
    )
    return rank_terms(
        counts.withColumn("term_count", rint("total").cast("long")), "cluster", 100
    )


CLUSTER_WORDCLOUDS_SQL = f"WITH {_ARTICLES}, {sql.kmeans(1)}, {sql.clouds(0.02, 100, 'cluster', 'step1')} FROM clouds"
