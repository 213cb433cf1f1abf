"""End-to-end jobs. Each takes DataFrames or stored features and writes its results under one output directory."""

from newsloom.plans.classification import (
    classify_from_raw_lines,
    classify_unlabelled,
    classify_with_word_bags,
)
from newsloom.plans.clustering import cluster_articles, cluster_resumably
from newsloom.plans.preparation import prepare_features
from newsloom.plans.tuning import tune_text_classifier
from newsloom.plans.wordclouds import build_wordclouds

__all__ = [
    "cluster_resumably",
]
