"""Category-seeded k-means clustering of the archive, to find categories with similar term usage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from newsloom.operators import kmeans
from newsloom.operators.corpus import tokenize
from newsloom.operators.labels import Labels
from newsloom.operators.matrix import repeated_passes
from newsloom.operators.vectors import Vectors
from newsloom.plans.training_set import TrainingSet
from newsloom.session import checkpoint
from newsloom.sources.reports import write_cluster_report
from newsloom.sources.store import Store, fingerprint


def cluster_articles(
    vectors: Vectors,
    labels: Labels,
    output: str,
    iterations: int = 1,
    sample_fraction: float = 1.0,
) -> DataFrame:
    """Write each cluster's category distribution to ``cluster_report`` and return it in long format.

    The report assigns articles to the final centroids, which takes one step beyond ``iterations``. Centroids
    are computed from all articles unless ``sample_fraction`` is below 1.
    """
    composition = checkpoint(
        kmeans.cluster_composition(
            kmeans.run(vectors, iterations + 1, sample_fraction), labels
        )
    )
    write_cluster_report(composition, labels, f"{output}/cluster_report")
    return composition


def cluster_resumably(articles: DataFrame, output: str, steps: int = 5) -> DataFrame:
    """Return each labelled article's cluster after ``steps`` steps, resuming from any state saved in ``output``.

    A step's centroids fully determine its assignments, so the centroids are persisted and the assignments are not.
    """
    store = Store(articles.sparkSession, output)
    store.claim({"articles": fingerprint(articles)})
    vectors = store.stage(
        "vectors", lambda: TrainingSet.of(tokenize(articles)).count_vectors()
    )

    last_step = max(
        (
            step_no
            for step_no in range(2, steps + 1)
            if store.has(f"centroids-{step_no}")
        ),
        default=1,
    )
    centroids = store.stage(
        f"centroids-{last_step}", lambda: kmeans.Centroids.of_labels(vectors)
    )
    with repeated_passes(vectors, len(centroids.clusters)) as rows:
        for step_no in range(last_step + 1, steps + 1):
            centroids = kmeans.step(rows, centroids).centroids
            store.save(f"centroids-{step_no}", centroids)
    return centroids.assign(vectors)
