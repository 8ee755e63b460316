"""Additive models over categorical features, fitted one term at a time.

A term is a set of columns with one effect per level (combination of values). Each term is fitted to the residuals of
the earlier ones. Effects are shrunk towards zero, more strongly for smaller samples; unseen levels have zero effect.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, isnull, lit, log, xxhash64

from fareledger.operators.joins import join_lookup
from fareledger.scratch import materialize

Term = Sequence[str]


@dataclass(frozen=True)
class LinkFunction:
    """Maps a score to an expected value, and a group's (observed, expected, row count) to an effect."""

    mean: Callable[[Column], Column]
    effect: Callable[[Column, Column, Column], Column]


def linear_link(prior_rows: float) -> LinkFunction:
    """Return the identity link. Effects are mean residuals, smoothed with `prior_rows` zero-residual rows."""
    return LinkFunction(
        lambda score: score,
        lambda observed, expected, n_rows: (observed - expected)
        / (n_rows + prior_rows),
    )


def logistic_link(prior_rows: float) -> LinkFunction:
    """Return the logit link for 0/1 targets. Effects are log odds ratios with `prior_rows` pseudocounts per class."""

    def log_odds(positives: Column, n_rows: Column) -> Column:
        return log((positives + prior_rows) / (n_rows - positives + prior_rows))

    return LinkFunction(
        lambda score: 1 / (1 + exp(-score)),
        lambda observed, expected, n_rows: log_odds(observed, n_rows)
        - log_odds(expected, n_rows),
    )


@dataclass(frozen=True)
class AdditiveModel:
    """A model consisting of an intercept and one materialized effects table per term."""

    link: LinkFunction
    intercept: float
    effects: tuple[tuple[Term, DataFrame], ...] = ()

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        target: Column,
        terms: Sequence[Term],
        link: LinkFunction,
    ) -> AdditiveModel:
        """Fit the model, scanning `training_df` once to pre-aggregate it by distinct feature combination."""
        feature_cols = sorted({column for term in terms for column in term})
        grouped_df = training_df.groupBy(*feature_cols).agg(
            _exact_sum(target).alias("observed"), count("*").alias("rows")
        )
        grouped_df = materialize(grouped_df, "cells")
        expected = _exact_sum(col("predicted") * col("rows"))
        effect = link.effect(
            _exact_sum(col("observed")), expected, F.sum("rows")
        ).alias("effect")

        model = cls(
            link,
            cls(link, 0.0).predict(grouped_df, "predicted").agg(effect).first().effect
            or 0.0,
        )
        for term in terms:
            effects_df = (
                model.predict(grouped_df, "predicted")
                .groupBy(level_of(term).alias("level"))
                .agg(effect)
            )
            model = cls(
                link,
                model.intercept,
                (*model.effects, (term, materialize(effects_df, "effects"))),
            )
        return model

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's prediction as `output_col`."""
        effect_cols = [f"_effect_{i}" for i in range(len(self.effects))]
        for name, (term, effects_df) in zip(effect_cols, self.effects):
            df = join_lookup(
                df, effects_df, {"level": level_of(term)}, **{name: "effect"}
            )
        score = sum(
            (coalesce(name, lit(0.0)) for name in effect_cols), lit(self.intercept)
        )
        return df.withColumn(output_col, self.link.mean(score)).drop(*effect_cols)


def level_of(term: Term) -> Column:
    """Hash the term's columns into a fixed-width key, treating null as a distinct value."""
    return xxhash64(
        lit(",".join(term)),
        *[part for column in term for part in (isnull(column), col(column))],
    )


def _exact_sum(value: Column) -> Column:
    """Sum as decimals for a deterministic result, since floating-point sums depend on row order."""
    return F.sum(value.cast("decimal(28,9)")).cast("double")
