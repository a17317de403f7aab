"""Logistic regression model of the probability that a pass to a targeted option is received."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from touchline.models.vocabulary import IS_OPTION
from touchline.operators.relational import create_literal_df
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import Warehouse

LAYER = "learned"

# Features available at the time of the pass. Nulls are imputed as 0 and true is encoded as 1.
FEATURES = (
    "x_start",
    "y_start",
    "xthreat",
    "difficult_pass_target",
    "first_line_break",
    "last_line_break",
)

# Log-odds are clipped to this magnitude so that a probability is never exactly 0 or 1.
_MAX_LOG_ODDS = 30


def targeted_options(events: DataFrame, holdout_start: datetime) -> DataFrame:
    """Return targeted passing options with their features, holding out rows landed at or after `holdout_start`."""
    features = ", ".join(f"coalesce(double({name}), 0D)" for name in FEATURES)
    return events.filter(f"{IS_OPTION} AND targeted").selectExpr(
        "match_id",
        "event_id",
        "player_id",
        "received",
        f"landed_at >= TIMESTAMP_NTZ '{holdout_start}' AS held_out",
        f"array({features}) AS features",
    )


def train(options: DataFrame) -> DataFrame:
    """Fit the model and return one row: intercept, weights in `FEATURES` order, and the training base rate.

    Unless both classes are present, fall back to an intercept-only model with a Laplace-smoothed base rate.
    """
    labelled = options.filter("NOT held_out AND received IS NOT NULL")
    pass_count, received_count = labelled.selectExpr(
        "count(*)", "count_if(received)"
    ).first()
    if 0 < received_count < pass_count:
        training_data = labelled.select(
            array_to_vector("features"), labelled["received"].cast("double")
        )
        model = LogisticRegression(tol=1e-7).fit(
            training_data.toDF("features", "label")
        )
        model_row = (
            model.intercept,
            model.coefficients.toArray().tolist(),
            received_count / pass_count,
        )
    else:
        base_rate = (received_count + 1) / (pass_count + 2)
        model_row = (
            math.log(base_rate / (1 - base_rate)),
            [0.0] * len(FEATURES),
            base_rate,
        )
    return create_literal_df(
        options.sparkSession,
        [model_row],
        "intercept double, weights array<double>, rate double",
    )


def score(options: DataFrame, model: DataFrame) -> DataFrame:
    """Replace the `features` column with the predicted `probability` that the pass is received."""
    intercept, weights, _ = model.first()
    terms = [
        f"{intercept!r}D",
        *(f"{weight!r}D * features[{index}]" for index, weight in enumerate(weights)),
    ]
    log_odds = (
        f"greatest(-{_MAX_LOG_ODDS}, least({_MAX_LOG_ODDS}, {' + '.join(terms)}))"
    )
    return options.selectExpr(
        "* EXCEPT (features)", f"1 / (1 + exp(-{log_odds})) AS probability"
    )


def evaluate(predictions: DataFrame, model: DataFrame) -> DataFrame:
    """Return one row with the holdout log loss of the model and of a baseline that predicts the training base rate."""
    base_rate = f"{model.first()['rate']!r}D"
    return predictions.filter("held_out AND received IS NOT NULL").selectExpr(
        "count(*) AS held_out_passes",
        "avg(-ln(if(received, probability, 1 - probability))) AS log_loss",
        f"avg(-ln(if(received, {base_rate}, 1 - {base_rate}))) AS constant_log_loss",
    )


def train_and_score(
    events: DataFrame, warehouse: Warehouse, holdout_start: datetime
) -> DataFrame:
    """Train and store the model, store its evaluation, and score every played pass with the stored model."""
    options = materialize(targeted_options(events, holdout_start))
    model = warehouse.store(LAYER, "reception_model", train(options))
    predictions = score(options, model)
    warehouse.store(LAYER, "reception_evaluation", evaluate(predictions, model))
    return predictions
