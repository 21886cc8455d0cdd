"""Fit a generalized linear model on a training subset of customers and score all of them."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, greatest, least, lit

from tallyhouse.functions.columns import deviation
from tallyhouse.primitives.scratch import cached, checkpoint

# Clip features at this many standard deviations from the mean so outliers (e.g. a mistyped income) cannot skew the fit.
_MAX_Z_SCORE = 4.0
_L2_REG_PARAM = 0.001


def is_holdout(id_col: str) -> Column:
    """Flag every fifth ID as holdout so the model can be evaluated on unseen rows."""
    return col(id_col) % 5 == 0


def fit_and_score(
    df: DataFrame,
    keep_cols: Sequence[str],
    features: Sequence[Column],
    label: Column,
    family: Literal["binomial", "gaussian"],
) -> DataFrame:
    """Fit a model on rows with a non-null label, and return ``keep_cols`` and ``prediction`` for all rows.

    Scaling statistics also come from the labelled rows only, and null features are imputed with the mean.
    Fitting takes one pass for a gaussian model and a few for a binomial one, each producing only a
    small matrix. If the label or all features are constant, every row gets the mean label.
    """
    feature_names = [f"feature_{i}" for i in range(len(features))]
    columns = [
        value.cast("double").alias(name)
        for name, value in zip(["label", *feature_names], [label, *features])
    ]
    examples = checkpoint(df.select(*keep_cols, *columns))
    is_labelled = col("label").isNotNull()

    stats_df = (
        examples.filter(is_labelled)
        .unpivot([], ["label", *feature_names], "name", "value")
        .groupBy("name")
        .agg(avg("value").alias("mean"), deviation("value").alias("scale"))
    )
    stats = {row.name: row for row in stats_df.collect()}
    varying_cols = [
        name for name in feature_names if name in stats and stats[name].scale
    ]
    if not varying_cols or not stats["label"].scale:
        fallback = 0.5 if family == "binomial" else 0.0
        return examples.select(
            *keep_cols,
            lit(stats["label"].mean if stats else fallback).alias("prediction"),
        )

    def standardize(name: str) -> Column:
        z_score = coalesce((col(name) - stats[name].mean) / stats[name].scale, lit(0.0))
        return greatest(least(z_score, lit(_MAX_Z_SCORE)), lit(-_MAX_Z_SCORE))

    examples = examples.select(
        *keep_cols,
        "label",
        array_to_vector(array(*map(standardize, varying_cols))).alias("features"),
    )
    with cached(examples.filter(is_labelled).select("label", "features")) as train_df:
        model = GeneralizedLinearRegression(
            family=family, regParam=_L2_REG_PARAM, maxIter=12, tol=1e-3
        ).fit(train_df)
    return model.transform(examples).select(*keep_cols, "prediction")
