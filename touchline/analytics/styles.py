"""Playing styles, learned by k-means from standardised player profiles."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from touchline.analytics.players import (
    PROFILE_METRICS,
    fit_scaling,
    standardise_profiles,
)
from touchline.operators.relational import aggregate
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse
from touchline.threads import run_concurrently

LAYER = "learned"


def fit_styles(
    profiles: DataFrame, warehouse: Warehouse, num_styles: int = 6, num_seeds: int = 4
) -> DataFrame:
    """Cluster `build_profiles` rows, store the scaling parameters and centres, and return each player's style.

    k-means can converge to a poor local optimum, so it runs with `num_seeds` seeds and the lowest-cost fit is kept.
    Each stored centre is the exact mean of its cluster, and `distance` is measured from it.
    """
    profiles = materialize(profiles)
    scaled = standardise_profiles(
        profiles, warehouse.store(LAYER, "style_scaling", fit_scaling(profiles))
    )
    clustered = scaled.selectExpr(
        "*",
        f"{_nearest_centre_sql(_fit_k_means(scaled, num_styles, num_seeds))}.style AS style",
    )
    means = ", ".join(f"avg(vector[{dim}])" for dim in range(len(PROFILE_METRICS)))
    centres = warehouse.store(
        LAYER,
        "style_centres",
        aggregate(clustered, ["style"], f"array({means}) AS centre"),
    )
    distance_exprs = [
        f"if(style = {style}, {_distance_sql(centre)}, NULL)"
        for style, centre in centres.collect()
    ]
    return clustered.selectExpr(
        "* EXCEPT (vector)",
        f"coalesce({', '.join([*distance_exprs, 'double(NULL)'])}) AS distance",
    )


def assign_styles(profiles: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Assign `build_profiles` rows, such as those of new players, to the nearest stored cluster centre."""
    scaled = standardise_profiles(profiles, warehouse.read(LAYER, "style_scaling"))
    nearest = _nearest_centre_sql(
        dict(warehouse.read(LAYER, "style_centres").collect())
    )
    return scaled.selectExpr(
        "* EXCEPT (vector)",
        f"{nearest}.style AS style",
        f"{nearest}.distance AS distance",
    )


def _fit_k_means(
    points: DataFrame, num_styles: int, num_seeds: int
) -> dict[int, list[float]]:
    k = points.select("vector").distinct().limit(num_styles).count()
    if k < 2:
        return {0: [0.0] * len(PROFILE_METRICS)}
    features = points.select(array_to_vector("vector").alias("features"))
    fit_tasks = [
        partial(KMeans(k=k, seed=seed, maxIter=100, tol=0.005).fit, features)
        for seed in range(num_seeds)
    ]
    best_model = min(
        run_concurrently(points.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return {
        style: centre.tolist()
        for style, centre in enumerate(best_model.clusterCenters())
    }


def _distance_sql(centre: list[float]) -> str:
    return (
        "sqrt("
        + " + ".join(
            f"pow(vector[{dim}] - {value!r}D, 2)" for dim, value in enumerate(centre)
        )
        + ")"
    )


def _nearest_centre_sql(centres: dict[int, list[float]]) -> str:
    """Return SQL for the (distance, style) struct of the centre closest to `vector`."""
    structs = ", ".join(
        f"({_distance_sql(centre)} AS distance, {style}L AS style)"
        for style, centre in centres.items()
    )
    return f"array_min(array({structs}))"
