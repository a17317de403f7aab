"""Solve a sparse linear system whose matrix and unknowns are stored as DataFrames."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.operators.relational import aggregate
from touchline.sources.scratch import CheckpointManager

UNKNOWNS_PER_BLOCK = 1000

_STATE_SCHEMA = "unknown bigint, block bigint, diagonal double, x double, residual double, direction double, image double"


def solve_symmetric(
    equations: DataFrame,
    couplings: DataFrame,
    tolerance: float = 1e-7,
    max_steps: int = 1000,
    unknowns_per_block: int = UNKNOWNS_PER_BLOCK,
) -> DataFrame:
    """Solve a positive definite system, returning (unknown, x) with every residual within `tolerance`.

    `equations` has one row (unknown, family, diagonal, constant) per bigint unknown. `couplings` holds the
    off-diagonal entries (unknown, other, coefficient) of both the upper and lower triangle.

    Uses the Chronopoulos and Gear (1989) variant of conjugate gradients, which needs one checkpoint and
    three scalars collected to the driver per iteration. The block Jacobi preconditioner solves each
    family's equations independently, splitting large families into multiple blocks. Families do not affect
    the solution, but convergence is faster when more couplings fall within a family.
    """
    block_counts = aggregate(
        equations,
        ["xxhash64(family) AS kin"],
        f"ceil(count(*) / {unknowns_per_block}) AS blocks",
    )
    checkpoints = CheckpointManager()
    state = saved_state = checkpoints.store(
        equations.selectExpr("*", "xxhash64(family) AS kin")
        .join(block_counts, "kin")
        .selectExpr(
            "unknown",
            "xxhash64(kin, pmod(xxhash64(unknown), blocks)) AS block",
            "diagonal",
            "0D AS x",
            "constant AS residual",
            "0D AS direction",
            "0D AS image",
        )
    )
    block_lookup = state.selectExpr("unknown", "block")
    couplings = checkpoints.store(
        couplings.join(block_lookup, "unknown").join(
            block_lookup.toDF("other", "other_block"), "other"
        )
    )
    intra_block = couplings.filter("block = other_block")
    cross_block = couplings.filter("block <> other_block")

    prev_rho = prev_alpha = None
    for _ in range(max_steps):
        blocks = state.groupBy("block").cogroup(intra_block.groupBy("block"))
        saved_state = checkpoints.store(
            blocks.applyInArrow(_solve_block, f"{_STATE_SCHEMA}, correction double"),
            saved_state,
        )
        state = _with_matrix_product(saved_state, cross_block)
        max_residual, rho, curvature = state.selectExpr(
            "coalesce(max(abs(residual)), 0D)",
            "sum(residual * correction)",
            "sum(product * correction)",
        ).first()
        if max_residual <= tolerance:
            return checkpoints.store(
                saved_state.select("unknown", "x"), saved_state, couplings
            )

        beta = rho / prev_rho if prev_rho else 0.0
        alpha = rho / (curvature - (beta * rho / prev_alpha if prev_alpha else 0.0))
        direction_expr = f"(correction + {beta!r}D * direction)"
        image_expr = f"(product + {beta!r}D * image)"
        state = state.selectExpr(
            "unknown",
            "block",
            "diagonal",
            f"x + {alpha!r}D * {direction_expr} AS x",
            f"residual - {alpha!r}D * {image_expr} AS residual",
            f"{direction_expr} AS direction",
            f"{image_expr} AS image",
        )
        prev_rho, prev_alpha = rho, alpha
    raise ArithmeticError(f"The system was not solved within {max_steps} steps")


def _solve_block(equations: pa.Table, couplings: pa.Table) -> pa.Table:
    """Solve one block in isolation against its residual and append the result as `correction`."""
    equations = equations.sort_by("unknown")
    matrix = np.diag(equations["diagonal"].to_numpy())
    if len(couplings):
        indices = (
            np.searchsorted(equations["unknown"], couplings[column])
            for column in ("unknown", "other")
        )
        np.add.at(matrix, tuple(indices), couplings["coefficient"].to_numpy())
    return equations.append_column(
        "correction",
        pa.array(np.linalg.solve(matrix, equations["residual"].to_numpy())),
    )


def _with_matrix_product(state: DataFrame, cross_block: DataFrame) -> DataFrame:
    """Add `product`, the matrix multiplied by `correction`. The intra-block contribution equals the residual."""
    terms = cross_block.join(
        state.selectExpr("unknown AS other", "correction"), "other"
    )
    cross_block_sums = aggregate(
        terms, ["unknown"], "sum(coefficient * correction) AS outside"
    )
    return state.join(cross_block_sums, "unknown", "left").selectExpr(
        "*", "residual + coalesce(outside, 0D) AS product"
    )
