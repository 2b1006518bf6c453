"""Test beta quantiles against closed-form special cases of the distribution."""

from __future__ import annotations

import math
from itertools import product
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from hotcells.llm.beta import beta_quantile
from tests.samples import create_df

PROBABILITIES = [0.01, 0.05, 0.5]


def collect_quantiles(spark, parameters, probability):
    df = create_df(spark, parameters, "alpha double, beta double")
    return df.withColumn(
        "rate", beta_quantile(F.col("alpha"), F.col("beta"), probability)
    ).collect()


@pytest.mark.parametrize("share", PROBABILITIES)
def test_integer_parameters_match_binomial_tail(spark, share):
    for alpha, beta, rate in collect_quantiles(
        spark, product([1.0, 2.0, 7.0, 300.0], repeat=2), share
    ):
        n = int(alpha + beta) - 1
        terms = (
            math.comb(n, k) * rate**k * (1 - rate) ** (n - k) for k in range(int(alpha))
        )
        assert 1 - sum(terms) == pytest.approx(share, abs=1e-3)


@pytest.mark.parametrize("share", PROBABILITIES)
def test_skewed_parameters_match_power_function_cdf(spark, share):
    parameters = [
        pair for shape in (0.05, 0.5, 1e4, 1e9) for pair in ((shape, 1.0), (1.0, shape))
    ]
    for alpha, beta, rate in collect_quantiles(spark, parameters, share):
        cdf = rate**alpha if beta == 1 else -math.expm1(beta * math.log1p(-rate))
        assert cdf == pytest.approx(share, abs=1e-3)


def test_handles_extreme_and_null_parameters(spark):
    parameters = [(3e9, 1e9), (1e-12, 5.0), (5.0, 1e-12), (None, 1.0)]
    rates = {row.alpha: row.rate for row in collect_quantiles(spark, parameters, 0.05)}
    normal_approx = NormalDist(0.75, math.sqrt(0.75 * 0.25 / 4e9))
    assert normal_approx.cdf(rates.pop(3e9)) == pytest.approx(0.05, abs=1e-3)
    assert rates == {1e-12: 0, 5.0: 1, None: None}


def test_rejects_zero_probability(spark):
    with pytest.raises(ValueError, match="probability"):
        collect_quantiles(spark, [], 0)
