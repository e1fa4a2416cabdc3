"""Solver for sparse symmetric positive-definite linear systems, stored as one row per unknown."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from doublebill.operators.grouping import Transform
from doublebill.sources.scratch import materialize


def solve(
    system: DataFrame, coupling: Transform, max_iterations: int = 1000
) -> DataFrame:
    """Solve ``diagonal * x - coupling(x) = target`` and return ``node, value``.

    ``system`` has columns ``node, diagonal, target, tolerance``. Iteration stops once every
    residual is within its tolerance. ``coupling`` is a linear map from ``node, value`` rows to
    ``node, value`` terms, which are summed per node.

    Uses the conjugate gradient method with a Jacobi (diagonal) preconditioner, in the variant that
    needs one pass per iteration (Chronopoulos and Gear, 1989).
    """
    x, residual, direction, direction_matvec = map(
        col, ("x", "residual", "direction", "effect")
    )
    precond_residual = residual / col("diagonal")
    precond_matvec = residual - col("value")

    initial_values = {"x": lit(0.0), "direction": lit(0.0), "effect": lit(0.0)}
    state = system.select(
        "node", "diagonal", "tolerance", expr("double(target) AS residual")
    )
    state = state.withColumns(initial_values)
    checkpoint = None
    alpha = 1.0
    prev_gamma = float("inf")
    for _ in range(max_iterations):
        terms = coupling(state.select("node", precond_residual.alias("value")))
        combined = state.withColumn("value", lit(0.0)).unionByName(
            terms, allowMissingColumns=True
        )
        sums = (F.sum(name).alias(name) for name in combined.columns if name != "node")
        checkpoint = materialize(
            combined.groupBy("node").agg(*sums), superseding=checkpoint
        )

        n_unconverged, gamma, delta = checkpoint.agg(
            count_if(F.abs(residual) > col("tolerance")),
            F.sum(residual * precond_residual),
            F.sum(precond_matvec * precond_residual),
        ).first()
        if not n_unconverged:
            return checkpoint.select("node", x.alias("value"))

        beta = gamma / prev_gamma
        alpha = gamma / (delta - beta * gamma / alpha)
        prev_gamma = gamma
        state = (
            checkpoint.withColumn("direction", precond_residual + beta * direction)
            .withColumn("effect", precond_matvec + beta * direction_matvec)
            .withColumns(
                {
                    "x": x + alpha * direction,
                    "residual": residual - alpha * direction_matvec,
                }
            )
            .drop("value")
        )
    raise ArithmeticError(
        f"No solution within tolerance after {max_iterations} iterations"
    )
