"""A one-week-ahead forecast of municipal prices.

A linear model predicts next week's log change from recent wholesale changes, which pass through to retail
with a lag, and from the series' own recent changes, which are partly mean-reverting. Likely recording errors
are forecast to revert to their recent median. Outliers stay in the training set, but changes are clamped to
``largest_move`` log points so that errors cannot dominate the fit.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from pumpwatch.models.pass_through import WHOLESALE_CHANGES, wholesale_changes
from pumpwatch.operators.joins import lookup_join
from pumpwatch.operators.series import SERIES_WINDOW, lookback_window, with_array_median
from pumpwatch.operators.staging import PRICE_KEY, WHOLESALE_KEY
from pumpwatch.runtime import materialize_with_metrics

FEATURES = (*WHOLESALE_CHANGES, "own_change", "own_drift")

# In log points: the default cap on a weekly change, and the deviation from the median that flags an error.
MAX_PRICE_CHANGE = 0.1
_GROSS_ERROR_THRESHOLD = 0.5


def build_forecast_inputs(
    prices: DataFrame, wholesale: DataFrame, largest_move: float = MAX_PRICE_CHANGE
) -> DataFrame:
    """Build one row per positive price, with point-in-time ``FEATURES`` and ``next_price`` (null if unavailable)."""
    series_key = "codigo_ibge, produto"
    log_prices = prices.filter("preco_medio_revenda > 0").selectExpr(
        "*", "ln(preco_medio_revenda) AS level"
    )
    log_prices = log_prices.selectExpr(
        "*",
        f"level - max(level) OVER {lookback_window(series_key, 7, 7)} AS own_change",
        f"collect_list(level) OVER {lookback_window(series_key, 56, 0)} AS history",
        f"max(preco_medio_revenda) OVER ({SERIES_WINDOW} RANGE BETWEEN 7 FOLLOWING AND 7 FOLLOWING) AS next_price",
    )
    flagged = with_array_median(log_prices, "history", "usual").selectExpr(
        "*",
        "level - usual AS own_drift",
        f"size(history) > 2 AND abs(level - usual) > {_GROSS_ERROR_THRESHOLD} AS suspect",
    )
    return lookup_join(
        flagged, wholesale_changes(wholesale), WHOLESALE_KEY, "left"
    ).selectExpr(
        *PRICE_KEY,
        "preco_medio_revenda",
        "next_price",
        "IF(suspect, usual, level) AS base",
        *(
            f"IF(suspect OR {name} IS NULL, 0, {_clamp(name, largest_move)}) AS {name}"
            for name in FEATURES
        ),
    )


def train_forecaster(
    inputs: DataFrame, model_path: str, largest_move: float = MAX_PRICE_CHANGE
) -> None:
    """Fit the model on the output of ``build_forecast_inputs`` and save it to a new directory.

    If there are no training examples, the saved model predicts no change.
    """
    label_expr = _clamp("ln(next_price) - base", largest_move)
    training_data = inputs.filter("next_price IS NOT NULL").selectExpr(
        *FEATURES, f"{label_expr} AS label"
    )
    if training_data.isEmpty():
        stages = [SQLTransformer(statement="SELECT *, 0D AS prediction FROM __THIS__")]
    else:
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        stages = [assembler, LinearRegression(solver="normal", regParam=1e-6)]
    Pipeline(stages=stages).fit(training_data).save(model_path)


def forecast_next_week(
    inputs: DataFrame, model_path: str, largest_move: float = MAX_PRICE_CHANGE
) -> DataFrame:
    """Forecast next week's price for each row from ``build_forecast_inputs`` using the saved model."""
    change_expr = _clamp("prediction", largest_move)
    predictions = PipelineModel.load(model_path).transform(inputs)
    return predictions.selectExpr(
        "codigo_ibge",
        "produto",
        "data_inicial + 7 AS data_inicial",
        "next_price AS actual_price",
        "preco_medio_revenda AS last_price",
        f"exp(base + {change_expr}) AS forecast_price",
    )


def backtest(
    prices: DataFrame,
    wholesale: DataFrame,
    model_path: str,
    test_days: int = 84,
    largest_move: float = MAX_PRICE_CHANGE,
) -> DataFrame:
    """Train on the data available ``test_days`` before the latest week, then forecast every later price."""
    cutoff_expr = f"coalesce(max(unix_date(data_inicial)), 0) - {test_days}"
    inputs, metrics = materialize_with_metrics(
        build_forecast_inputs(prices, wholesale, largest_move), cutoff=cutoff_expr
    )
    is_train = f"unix_date(data_inicial) + 7 <= {metrics['cutoff']}"
    train_forecaster(inputs.filter(is_train), model_path, largest_move)
    return forecast_next_week(
        inputs.filter(f"NOT {is_train} AND next_price IS NOT NULL"),
        model_path,
        largest_move,
    )


def _clamp(expr: str, bound: float) -> str:
    return f"greatest(least({expr}, {bound}), -{bound})"
