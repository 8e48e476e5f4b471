"""Solve a large sparse system of normal equations with joins and aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    inline,
    lit,
    pmod,
    struct,
)

from taktline.functions.columns import alias_columns
from taktline.operators.lookup import Lookup
from taktline.workspace import materialize

ENTRIES_PER_CHUNK = 10_000


def conjugate_gradient(
    unknowns: DataFrame,
    off_diagonal: DataFrame,
    keys: Sequence[str],
    tolerance: float = 1e-10,
    max_steps: int = 1000,
) -> DataFrame:
    """Solve a symmetric positive definite system and add a ``solution`` column to ``unknowns``.

    ``unknowns`` holds the ``keys``, the matrix's ``diagonal`` and the right-hand side ``target``.
    ``off_diagonal`` holds the remaining non-zero entries: the column's ``keys``, the row's keys as
    the struct ``row``, and the ``weight``. Both stay distributed. Each iteration runs one job and
    returns only four sums to the driver. Iteration stops once the relative residual is within
    ``tolerance``.
    """
    diagonal = col("diagonal")
    residual = col("residual")
    # The ``image`` column holds the product of the matrix and the search direction.
    direction = col("direction")
    matvec = col("image")
    dot_products = {
        "error": F.sum(residual * residual / diagonal),
        "overlap": F.sum(residual * matvec / diagonal),
        "stretch": F.sum(matvec * matvec / diagonal),
        "curvature": F.sum(direction * matvec),
    }
    chunks = _pack_columns(off_diagonal, keys)
    zero = lit(0.0)
    initial_state = {
        "solution": zero,
        "residual": col("target"),
        "direction": zero,
        "image": zero,
    }
    state = Lookup(unknowns.withColumns(initial_state), keys, **dot_products)
    passthrough = [
        F.max(name).alias(name)
        for name in state.table.columns
        if name not in (*keys, "image")
    ]
    error = initial_error = state.measured["error"] or 0.0
    alpha = beta = 0.0

    for _ in range(max_steps):
        solution = col("solution") + alpha * direction
        if error <= tolerance**2 * initial_error:
            return state.table.select(*unknowns.columns, solution.alias("solution"))
        next_residual = residual - alpha * matvec
        next_direction = next_residual / diagonal + beta * direction
        updates = {
            "solution": solution,
            "residual": next_residual,
            "direction": next_direction,
        }
        diagonal_terms = state.table.withColumns(
            {**updates, "image": diagonal * next_direction}
        )
        entries = state.join(chunks, skewed=False).select(
            next_direction.alias("by"), inline("entries")
        )
        off_diagonal_terms = entries.select(
            "row.*", (col("weight") * col("by")).alias("image")
        )
        terms = diagonal_terms.unionByName(off_diagonal_terms, allowMissingColumns=True)
        state = Lookup(
            terms.groupBy(*keys).agg(*passthrough, *alias_columns(image=F.sum(matvec))),
            keys,
            **dot_products,
        )

        # Derive the next residual norm from these sums to avoid a second job per iteration.
        metrics = state.measured
        if not metrics["error"]:
            return state.table.select(*unknowns.columns, "solution")
        alpha = metrics["error"] / metrics["curvature"]
        error = (
            metrics["error"]
            - 2 * alpha * metrics["overlap"]
            + alpha**2 * metrics["stretch"]
        )
        beta = error / metrics["error"]
    raise ArithmeticError(f"no convergence within {max_steps} steps")


def _pack_columns(off_diagonal: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Chunk each matrix column's ``entries`` into bounded arrays to avoid hot keys when iterating."""
    chunk_counts = off_diagonal.groupBy(*keys).agg(
        ceil(count("*") / ENTRIES_PER_CHUNK).alias("_packs")
    )
    chunks = (
        Lookup(chunk_counts, keys)
        .join(off_diagonal)
        .groupBy(*keys, pmod(F.hash("row"), col("_packs")))
    )
    entries = collect_list(struct("row", "weight")).alias("entries")
    return materialize(chunks.agg(entries).select(*keys, "entries"))
