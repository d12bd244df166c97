"""Sparse ridge regression with more unknowns than fit on one machine.

MLlib keeps all coefficients in one vector, which rules out an unknown per catalogue item. Here the
system is first decomposed into connected components, each solved by conjugate gradients. Small
components are batched and solved within tasks; larger ones use joins for matrix-vector products.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, xxhash64

from kitsplit.operators.graphs import connected_components
from kitsplit.operators.groups import Groups
from kitsplit.operators.skew import lookup_join
from kitsplit.sources.scratch import materialize, materialize_with_metrics

TERMS_PER_TASK = 1_000_000


def solve_ridge(
    terms: DataFrame, tolerance: float, terms_per_task: int = TERMS_PER_TASK
) -> DataFrame:
    """Minimise |target - A x|^2 + |x|^2, returning `x` for each `unknown` within `tolerance`.

    `terms` has one row per entry of A: an integer `equation`, a string `unknown`, a positive
    `factor`, and the equation's `target`. No eigenvalue of I + A^T A is below 1, so the residual
    norm bounds the error.
    """
    with_nodes = Groups(terms, "unknown").totals(
        terms, ["equation"], node=F.min("equation")
    )
    terms = materialize(with_nodes)
    components = connected_components(
        terms.selectExpr("equation AS src", "node AS dst")
    )
    terms = lookup_join(
        terms, components, ["node"], "left", spread_by=["equation"]
    ).selectExpr(
        "equation", "unknown", "factor", "target", "coalesce(component, node) AS part"
    )
    terms, term_counts = materialize_with_metrics(
        Groups(terms, "part").totals(terms, ["equation"], part_size=count("*")),
        small=expr(f"count_if(part_size <= {terms_per_task})"),
        large=expr(f"count_if(part_size > {terms_per_task})"),
    )
    is_small = col("part_size") <= terms_per_task
    num_cores = terms.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(num_cores, math.ceil(term_counts["small"] / terms_per_task))
    solution = _solve_in_tasks(terms.where(is_small), tolerance, num_tasks)
    if term_counts["large"]:
        solution = solution.union(_solve_by_joins(terms.where(~is_small), tolerance))
    return solution


def _solve_in_tasks(terms: DataFrame, tolerance: float, num_tasks: int) -> DataFrame:
    # A nested function is pickled by value, so executors need only NumPy and pandas.
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        row_idx, _ = pd.factorize(pdf["equation"])
        col_idx, unknowns = pd.factorize(pdf["unknown"])
        factor = pdf["factor"].to_numpy()
        x = np.zeros(len(unknowns))
        residual = direction = np.bincount(col_idx, factor * pdf["target"].to_numpy())
        while (residual_norm_sq := residual @ residual) > tolerance**2:
            fitted = np.bincount(row_idx, factor * direction[col_idx])
            matvec = direction + np.bincount(col_idx, factor * fitted[row_idx])
            alpha = residual_norm_sq / (direction @ matvec)
            x = x + alpha * direction
            residual = residual - alpha * matvec
            direction = residual + (residual @ residual) / residual_norm_sq * direction
        return pd.DataFrame({"unknown": unknowns, "x": x})

    partitioned = terms.withColumn(
        "task", pmod(xxhash64("part"), num_tasks)
    ).repartition(num_tasks, "task")
    return partitioned.groupBy("task").applyInPandas(solve, "unknown string, x double")


def _solve_by_joins(terms: DataFrame, tolerance: float) -> DataFrame:
    """Solve by Jacobi-preconditioned conjugate gradients, materializing once per iteration.

    The recurrences of Chronopoulos and Gear (1989) need both inner products of an iteration at the
    same point, so they are collected as metrics during that write.
    """
    state = terms.groupBy("unknown").agg(
        expr("1 + sum(factor * factor) AS diagonal"),
        expr("sum(factor * target) AS residual"),
        *[lit(0.0).alias(name) for name in ("x", "direction", "image")],
    )
    prev_rho, alpha = math.inf, 1.0
    while True:
        state, metrics = materialize_with_metrics(
            _with_matvec_product(
                terms, state.withColumn("scaled", expr("residual / diagonal"))
            ),
            square=expr("sum(residual * residual)"),
            fit=expr("sum(residual * scaled)"),
            curvature=expr("sum(product * scaled)"),
        )
        if not metrics["square"] > tolerance**2:
            return state.select("unknown", "x")
        beta = metrics["fit"] / prev_rho
        prev_rho = metrics["fit"]
        alpha = metrics["fit"] / (metrics["curvature"] - beta * metrics["fit"] / alpha)
        direction = col("scaled") + col("direction") * beta
        matvec = col("product") + col("image") * beta
        state = state.select(
            "unknown",
            "diagonal",
            (col("residual") - matvec * alpha).alias("residual"),
            (col("x") + direction * alpha).alias("x"),
            direction.alias("direction"),
            matvec.alias("image"),
        )


def _with_matvec_product(terms: DataFrame, state: DataFrame) -> DataFrame:
    """Add `product`: (I + A^T A) times the column `scaled`."""
    vector = state.selectExpr("unknown", "scaled AS value")
    for join_key, group_key in (("unknown", "equation"), ("equation", "unknown")):
        joined = lookup_join(terms, vector, [join_key], spread_by=[group_key])
        vector = joined.groupBy(group_key).agg(expr("sum(factor * value) AS value"))
    return state.join(vector, "unknown").withColumn("product", expr("scaled + value"))
