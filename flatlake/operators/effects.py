"""Least-squares fixed effects for low-cardinality factors, absorbing one high-cardinality factor."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, posexplode

from flatlake.sources.scratch import materialize


def fit_fixed_effects(
    df: DataFrame, value_col: str, factor_cols: Sequence[str], absorbed_col: str
) -> dict[str, dict]:
    """Fit ``value_col`` as a sum of one effect per factor; return the effects by factor and level.

    ``absorbed_col`` may have any number of levels: it is eliminated from the normal equations
    group by group (the Frisch-Waugh-Lovell theorem) and its effects are not returned. Only a square
    matrix over the levels of ``factor_cols`` is collected to the driver, so those must have low
    cardinality, like weeks and size classes. Differences between one factor's effects are
    meaningful; their common offset is not. No column may contain nulls.
    """
    cells_df = df.groupBy(absorbed_col, *factor_cols).agg(
        count("*").cast("double").alias("n"), F.sum(value_col).alias("total")
    )
    cells_df = materialize(cells_df, "cells")
    marginals = cells_df.groupBy(*factor_cols).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    marginals = marginals.collect()
    levels = [
        (name, level)
        for name in factor_cols
        for level in sorted({m[name] for m in marginals})
    ]
    if not levels:
        return {name: {} for name in factor_cols}

    # Augmented matrix [X'X | X'y], where X holds the indicator columns for factor_cols.
    normal_matrix = np.zeros((len(levels), len(levels) + 1))
    level_index = {level: idx for idx, level in enumerate(levels)}
    for marginal in marginals:
        idx = [level_index[name, marginal[name]] for name in factor_cols]
        normal_matrix[np.ix_(idx, idx)] += marginal.n
        normal_matrix[idx, -1] += marginal.total

    # Per absorbed level, subtract the outer product of its sums [X'1 | y'1] divided by its row count.
    level_counts = [
        F.sum(col("n") * (col(name) == level).cast("int")) for name, level in levels
    ]
    sums_df = cells_df.groupBy(absorbed_col).agg(
        array(*level_counts, F.sum("total")).alias("sums"), F.sum("n").alias("n")
    )
    corrections_df = (
        sums_df.select(
            "sums",
            "n",
            posexplode(F.slice("sums", 1, len(levels))).alias("at", "count"),
        )
        .filter(col("count") > 0)
        .groupBy("at")
        .agg(Summarizer.sum(array_to_vector(col("sums")), col("count") / col("n")))
    )
    scale = normal_matrix[:, :-1].max()
    for idx, vector in corrections_df.collect():
        normal_matrix[idx] -= vector.toArray()

    # The system is singular by design; drop eigenvectors whose eigenvalues are numerically zero.
    eigenvalues, eigenvectors = np.linalg.eigh(normal_matrix[:, :-1])
    is_nonzero = eigenvalues > scale * 1e-12
    basis = eigenvectors[:, is_nonzero]
    solution = basis @ (basis.T @ normal_matrix[:, -1] / eigenvalues[is_nonzero])

    effects: dict[str, dict] = {name: {} for name in factor_cols}
    for (name, level), effect in zip(levels, solution):
        effects[name][level] = float(effect)
    return effects
