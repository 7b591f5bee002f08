"""Estimate how quickly wholesale price changes pass through to retail prices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.functions.sql import all_not_null, aliased_exprs
from pumpwatch.operators.series import lookback_window
from pumpwatch.operators.staging import WHOLESALE_KEY

WHOLESALE_CHANGES = ("wholesale_0", "wholesale_1", "wholesale_2")

# Singular values below this relative cutoff are treated as floating-point noise from the logarithms.
_RANK_TOLERANCE = 1e-12


def wholesale_changes(wholesale: DataFrame) -> DataFrame:
    """Compute the wholesale log price change at lags of 0, 1 and 2 weeks for each week, state and product."""
    log_price_exprs = [
        f"max(ln(preco_medio_distribuicao)) OVER {lookback_window('uf_sigla, produto', days, days)} AS level_{lag}"
        for lag, days in enumerate((0, 7, 14, 21))
    ]
    change_exprs = (
        f"level_{lag} - level_{lag + 1} AS {name}"
        for lag, name in enumerate(WHOLESALE_CHANGES)
    )
    positive_prices = wholesale.filter("preco_medio_distribuicao > 0")
    return positive_prices.selectExpr(*WHOLESALE_KEY, *log_price_exprs).selectExpr(
        *WHOLESALE_KEY, *change_exprs
    )


def wholesale_pass_through(
    current_prices: DataFrame, wholesale: DataFrame, min_weeks: int = 20
) -> DataFrame:
    """Regress weekly municipal retail log price changes on ``wholesale_changes``, per state and product.

    All municipalities in a state share the same regressors, so fitting their weekly means weighted by row count
    is equivalent to fitting the individual rows. Coefficients are null when the design matrix is rank-deficient.
    """
    log_price = "ln(preco_medio_revenda)"
    log_change = f"{log_price} - max({log_price}) OVER {lookback_window('codigo_ibge, produto', 7, 7)}"
    weekly_changes = (
        current_prices.filter("preco_medio_revenda > 0")
        .selectExpr(*WHOLESALE_KEY, f"{log_change} AS change")
        .filter("change IS NOT NULL")
        .groupBy(*WHOLESALE_KEY)
        .agg(*aliased_exprs(n="count(*)", change="avg(change)"))
        .join(
            wholesale_changes(wholesale).filter(all_not_null(*WHOLESALE_CHANGES)),
            list(WHOLESALE_KEY),
        )
    )
    return (
        weekly_changes.groupBy("uf_sigla", "produto")
        .agg(
            *aliased_exprs(
                n_obs="sum(n)",
                weeks=f"collect_list(array(n, change, {', '.join(WHOLESALE_CHANGES)}, 1))",
            )
        )
        .filter(f"size(weeks) >= {min_weeks}")
        .withColumn("betas", F.arrow_udf(_fit_groups, "ARRAY<DOUBLE>")("weeks"))
        .selectExpr(
            "uf_sigla",
            "produto",
            "n_obs",
            *(f"betas[{lag}] AS beta_{lag}" for lag in range(3)),
        )
    )


def _fit_groups(groups: pa.Array) -> pa.Array:
    return pa.array(
        [_fit_weighted_least_squares(np.array(group)) for group in groups.to_pylist()],
        pa.list_(pa.float64()),
    )


def _fit_weighted_least_squares(observations: np.ndarray) -> list[float] | None:
    """Fit weighted least squares to rows of (weight, response, regressors...). Return None if rank-deficient."""
    weighted = observations[:, 1:] * np.sqrt(observations[:, :1])
    betas, _, rank, _ = np.linalg.lstsq(
        weighted[:, 1:], weighted[:, 0], rcond=_RANK_TOLERANCE
    )
    return betas.tolist() if rank == len(betas) else None
