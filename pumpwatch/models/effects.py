"""Persistent municipality price levels, estimated with a two-way fixed effects model.

For each product, ln(price) = municipality effect + week effect is fitted by least squares. Demeaning each
series eliminates the municipality effects, regardless of their number, and leaves normal equations with one
unknown per week. Spark aggregates these into a small system that is solved exactly.

The equations need only each week's total and each series' total and observed weeks. Observed weeks are stored
as one 64-bit bitmap per span of 64 dates seven days apart, so the prices are aggregated in a single pass.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pumpwatch.domain import PRODUCTS
from pumpwatch.functions.sql import aliased_exprs, quote_all
from pumpwatch.operators.joins import lookup_join
from pumpwatch.runtime import materialize

_EQUATIONS_SCHEMA = (
    "produto STRING, week INT, other_week INT, link DOUBLE, total DOUBLE"
)
_WEEK_EFFECTS_SCHEMA = "produto STRING, week INT, week_effect DOUBLE, island INT"

# A week's start date is encoded as epoch day ``span + 7 * bit_idx``, which works for any weekday.
_WEEKS_PER_BITMAP = 64
_WEEK_BIT_INDEX = f"int(pmod(week, {7 * _WEEKS_PER_BITMAP}) DIV 7)"
_SPAN_AND_BIT = (
    f"week - 7 * {_WEEK_BIT_INDEX} AS span",
    f"shiftleft(1L, {_WEEK_BIT_INDEX}) AS week_bit",
)


def municipality_price_effects(prices: DataFrame) -> DataFrame:
    """Estimate ``price_factor`` per municipality and product, where 1.05 means 5% above comparable municipalities.

    Municipalities are comparable when shared weeks place them in the same connected component (``island``).
    The factors within each component have a geometric mean of 1.
    """
    series_span_key = ["codigo_ibge", "produto", "span"]
    product_week_key = ["produto", "week"]
    sums = materialize(
        prices.where(f"preco_medio_revenda > 0 AND produto IN ({quote_all(PRODUCTS)})")
        .selectExpr(
            "produto",
            "codigo_ibge",
            "unix_date(data_inicial) AS week",
            "ln(preco_medio_revenda) AS level",
        )
        .selectExpr("*", *_SPAN_AND_BIT)
        .groupingSets([series_span_key, product_week_key], *series_span_key, "week")
        .agg(*aliased_exprs(mask="bit_or(week_bit)", total="sum(level)"))
    )
    spans = sums.where("span IS NOT NULL").drop("week")
    week_totals = sums.where("week IS NOT NULL").selectExpr(
        *product_week_key, "week AS other_week", "0D AS link", "total"
    )
    week_effects = (
        spans.groupBy("codigo_ibge", "produto")
        .agg(
            *aliased_exprs(
                parts="collect_list(struct(span, mask))",
                mean_level="sum(total) / sum(bit_count(mask))",
            )
        )
        .selectExpr(
            "produto", "parts.span AS spans", "parts.mask AS masks", "mean_level"
        )
        .mapInPandas(_build_partial_equations, _EQUATIONS_SCHEMA)
        .unionByName(week_totals)
        .groupBy("produto", "week", "other_week")
        .agg(*aliased_exprs(link="sum(link)", total="sum(total)"))
        .groupBy("produto")
        .applyInPandas(_solve_week_effects, _WEEK_EFFECTS_SCHEMA)
    )
    municipality_effects = materialize(
        lookup_join(
            spans, week_effects.selectExpr("*", *_SPAN_AND_BIT), ["produto", "span"]
        )
        .where("(mask & week_bit) <> 0")
        .groupBy("produto", "codigo_ibge", "island")
        .agg(
            *aliased_exprs(
                n_weeks="count(*)", effect="avg(total / bit_count(mask) - week_effect)"
            )
        )
    )
    component_means = municipality_effects.groupBy("produto", "island").agg(
        *aliased_exprs(centre="avg(effect)")
    )
    return lookup_join(
        municipality_effects, component_means, ["produto", "island"]
    ).selectExpr(
        "produto", "codigo_ibge", "n_weeks", "exp(effect - centre) AS price_factor"
    )


def _build_partial_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each batch's normal equation terms: week-pair weights and demeaning adjustments to the weekly totals."""
    for batch in batches:
        for product, series in batch.groupby("produto"):
            masks = np.concatenate(series["masks"].tolist())
            mask_idx, bit_idx = np.nonzero(
                (masks[:, None] >> np.arange(_WEEKS_PER_BITMAP)) & 1
            )
            series_idx = np.repeat(np.arange(len(series)), series["masks"].map(len))[
                mask_idx
            ]
            weeks, week_idx = np.unique(
                np.concatenate(series["spans"].tolist())[mask_idx] + 7 * bit_idx,
                return_inverse=True,
            )
            series_lengths = np.bincount(series_idx)
            totals = -np.bincount(week_idx, series["mean_level"].to_numpy()[series_idx])
            incidence = np.zeros((len(series), len(weeks)))
            incidence[series_idx, week_idx] = 1
            weights = incidence.T @ (incidence / series_lengths[:, None])
            i, j = np.nonzero(np.triu(weights))
            terms = {
                "week": weeks[i],
                "other_week": weeks[j],
                "link": weights[i, j],
                "total": totals[i] * (i == j),
            }
            yield pd.DataFrame({"produto": product, **terms})


def _solve_week_effects(equations: pd.DataFrame) -> pd.DataFrame:
    """Solve for one product's week effects.

    The system is a graph Laplacian, so one reference week per connected component is fixed at 0.
    """
    diagonal = equations[equations["week"] == equations["other_week"]].sort_values(
        "week"
    )
    weeks = diagonal["week"].to_numpy()
    i = np.searchsorted(weeks, equations["week"])
    j = np.searchsorted(weeks, equations["other_week"])
    weights = np.zeros((len(weeks), len(weeks)))
    weights[i, j] = weights[j, i] = equations["link"]

    component = np.full(len(weeks), -1)
    for start in range(len(weeks)):
        frontier = [start] if component[start] < 0 else []
        while len(frontier):
            component[frontier] = start
            frontier = np.flatnonzero(weights[frontier].any(axis=0) & (component < 0))

    is_reference = component == np.arange(len(weeks))
    effects = np.linalg.solve(
        np.diag(weights.sum(axis=1) + is_reference) - weights,
        diagonal["total"].to_numpy(),
    )
    return diagonal[["produto", "week"]].assign(week_effect=effects, island=component)
