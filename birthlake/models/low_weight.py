"""A logistic regression model of low birth weight risk."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from birthlake.registry import LOW_WEIGHT
from birthlake.schemas import FACT_KEY
from birthlake.storage import materialize

PREDICTORS = ("semagestac", "idademae_int", "consprenat_int", "is_female")


def build_labeled_examples(births: DataFrame) -> DataFrame:
    """Return the births whose weight and predictors are all known, with the `low_weight` label."""
    with_known_sex = births.filter("sexo IN ('1', '2')").withColumn(
        "is_female", (F.col("sexo") == "2").cast("int")
    )
    complete_cases = with_known_sex.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in ("peso_int", *PREDICTORS))
    )
    return complete_cases.withColumn("low_weight", F.expr(LOW_WEIGHT.condition))


def fit_risk_model(training_data: DataFrame, max_iterations: int = 60) -> Column:
    """Fit by unpenalized maximum likelihood and return the probability of low weight as a column expression.

    The predictors are small integers, so births are scanned once and aggregated into a frequency table. Each step of
    Newton's method is then one aggregation over that table. Unlike MLlib's quasi-Newton solver, which stalls at
    about seven digits, it converges to full precision, and in fewer iterations.
    """
    frequencies = materialize(training_data.groupBy(*PREDICTORS, "low_weight").count())
    features = ("1", *PREDICTORS)
    agg_exprs = [
        "sum(count) AS births",
        "sum(count * (greatest(logit, 0) + log1p(exp(-abs(logit))) - int(low_weight) * logit)) AS loss",
        f"array({', '.join(f'sum(count * (int(low_weight) - risk) * {x})' for x in features)}) AS gradient",
        f"array({', '.join(f'sum(count * risk * (1 - risk) * {x} * {z})' for x in features for z in features)}) AS hessian",
    ]
    weights = np.zeros(len(features))
    step = np.zeros(len(features))
    best_loss = np.inf
    for _ in range(max_iterations):
        logit = _logit(weights + step)
        stats = (
            frequencies.withColumns({"logit": logit, "risk": _sigmoid(logit)})
            .selectExpr(*agg_exprs)
            .first()
        )
        if not stats.births:
            break
        if stats.loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        weights, best_loss = weights + step, stats.loss
        step = np.linalg.lstsq(
            np.reshape(stats.hessian, (len(features), -1)), stats.gradient
        )[0]
        if step @ stats.gradient < 1e-14 * stats.births:
            return _sigmoid(_logit(weights + step))
    return _sigmoid(_logit(weights))


def _logit(weights: np.ndarray) -> Column:
    intercept, *slopes = weights.tolist()
    return sum(
        (slope * F.col(name) for slope, name in zip(slopes, PREDICTORS, strict=True)),
        F.lit(intercept),
    )


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def score_year(births: DataFrame, year: int) -> DataFrame:
    """Train on the years before `year` and predict the `probability` of low weight for births in `year`."""
    examples = build_labeled_examples(births)
    probability = fit_risk_model(examples.filter(F.col("ano") < year))
    return examples.filter(F.col("ano") == year).select(
        *FACT_KEY, "low_weight", probability.alias("probability")
    )
