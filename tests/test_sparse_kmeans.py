"""Test sparse k-means with a vocabulary that is too large to broadcast."""

import numpy as np
import pytest

from shelfwise.operators import joins
from shelfwise.operators.clustering.sparse_kmeans import sparse_kmeans
from shelfwise.operators.sparse.vectors import Vectors
from tests.support.stages import recorded_stages


def test_frequent_terms_are_not_shuffled_and_distances_include_rare_terms(
    spark, settings, monkeypatch
):
    rng, n_docs = np.random.default_rng(3), 400
    topic_weights = np.eye(2).repeat(60, axis=1)[np.arange(n_docs) % 2] * rng.integers(
        1, 4, (n_docs, 120)
    )
    weights = np.hstack([topic_weights, 9 * np.eye(n_docs // 2).repeat(2, axis=0)])
    rows = [
        (int(doc_id), int(term), float(weights[doc_id, term]))
        for doc_id, term in np.argwhere(weights)
    ]
    vectors = Vectors.of_texts(
        spark.createDataFrame(rows, "id bigint, term bigint, weight double")
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)

    with recorded_stages(spark) as stages:
        _, labels, distances = np.array(sorted(sparse_kmeans(vectors, 2).collect())).T

    unit_vectors = weights / np.linalg.norm(weights, axis=1, keepdims=True)
    centroids = np.array(
        [unit_vectors[labels == label].mean(axis=0) for label in labels]
    )
    assert distances == pytest.approx(
        np.linalg.norm(unit_vectors - centroids, axis=1), abs=1e-9
    )
    assert max(stage.shuffleWriteRecords() for stage in stages) < len(rows) / 10
