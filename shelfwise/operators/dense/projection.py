"""PCA for dense points. Two passes aggregate within each partition, so only a small matrix is transferred."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfwise.operators.arrays import round_half_up
from shelfwise.operators.dense.blocks import Blocks

_ROUNDING_ERROR = 1e-14


def project_onto_principal_axes(
    points: DataFrame, output_columns: Sequence[str]
) -> DataFrame:
    """Project the centred points onto their top principal axes, returning ``id`` and the ``output_columns``.

    Each axis is oriented so that its largest-magnitude entry is positive. An axis with zero variance yields 0.
    """
    with Blocks.cached(points) as blocks:
        totals = blocks.summarize(
            lambda _, vectors: np.append(vectors.sum(axis=0), len(vectors))
        )
        if totals is None:
            return points.select(
                "id", *(lit(0.0).alias(name) for name in output_columns)
            )
        mean = totals[:-1] / totals[-1]
        covariance = (
            blocks.summarize(lambda _, vectors: (vectors - mean).T @ (vectors - mean))
            / totals[-1]
        )

    variances, axes = np.linalg.eigh(covariance)
    axes *= variances > _ROUNDING_ERROR * (
        variances[-1] + _ROUNDING_ERROR * mean @ mean
    )
    projections = []
    for name, axis in zip(output_columns, axes.T[::-1]):
        axis = axis * np.sign(axis[round_half_up(np.abs(axis)).argmax()])
        terms = (
            f"(vector[{i}] - ({mean[i]}D)) * ({weight}D)"
            for i, weight in enumerate(axis)
        )
        projections.append(f"0D + {' + '.join(terms)} AS {name}")
    return points.selectExpr("id", *projections)
