"""Queries for the gold marts and municipal price analyses."""

from pyspark.sql import DataFrame, SparkSession

from pumpwatch.domain import ETHANOL, GASOLINE
from pumpwatch.operators import anomalies, clipping, marts, series
from pumpwatch.operators.staging import deduplicate_prices
from pumpwatch.plans.silver import Silver
from pumpwatch.runtime import materialize


def state_weekly_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, minimum, maximum and standard deviation of prices by week, state and product."""
    return marts.state_weekly_prices(Silver.of_folder(spark, folder).resolved)


def monthly_state_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the monthly survey by month, state and product."""
    silver = Silver.of_folder(spark, folder)
    return marts.monthly_state_prices(silver.resolve(silver.raw("monthly_prices")))


def national_price_series(spark: SparkSession, folder: str) -> DataFrame:
    """Build the national weekly price series for each product."""
    return marts.national_price_series(Silver.of_folder(spark, folder).resolved)


def national_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the national series with week-over-week and year-over-year ratios and a four-week moving average."""
    return series.national_price_trend(
        marts.national_prices(Silver.of_folder(spark, folder).resolved)
    )


def price_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the coefficient of variation of retail prices for each municipality, product and week."""
    return marts.price_dispersion(Silver.of_folder(spark, folder).resolved)


def dispersion_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten municipalities by price dispersion for each product and week."""
    return marts.rank_by_dispersion(price_dispersion(spark, folder))


def retail_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the retail margin over wholesale by week, state and product."""
    silver = Silver.of_folder(spark, folder)
    return marts.retail_margin(
        marts.aggregate_state_totals(silver.resolved), silver.wholesale
    )


def weighted_price_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up monthly prices to state, regional and national level, weighted by stations surveyed."""
    return marts.weighted_price_rollup(Silver.of_folder(spark, folder).resolved)


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate monthly price percentiles per product, by state and nationwide."""
    return marts.approx_price_quantiles(Silver.of_folder(spark, folder).resolved)


def group_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each municipal price's z-score against the national distribution for its product and week."""
    return anomalies.group_zscore(
        materialize(
            anomalies.select_scorable_prices(Silver.of_folder(spark, folder).resolved)
        )
    )


def price_anomalies(
    spark: SparkSession, folder: str, threshold: float = 2.0
) -> DataFrame:
    """Return prices at least ``threshold`` standard deviations from the weekly national mean, most extreme first."""
    return anomalies.price_anomalies(group_zscore(spark, folder), threshold)


def anomaly_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find municipalities whose price stayed abnormally high or low for three weeks or more."""
    return anomalies.anomaly_streaks(
        anomalies.filter_anomalies(group_zscore(spark, folder))
    )


def robust_state_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find prices far from their state's median, using a score that is robust to outliers."""
    return anomalies.robust_state_anomalies(Silver.of_folder(spark, folder).current)


def clipped_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return prices removed by iterative three-sigma clipping, including those masked by extreme outliers."""
    return clipping.clipped_anomalies(Silver.of_folder(spark, folder).current)


def price_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Find prices that deviate sharply from their municipality's trailing eight-week window."""
    return series.price_jumps(Silver.of_folder(spark, folder).current)


def price_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return every revision that a later load made to a published price."""
    return series.price_revisions(Silver.of_folder(spark, folder).resolved)


def ethanol_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare ethanol and gasoline prices to show where and when ethanol is more cost-effective."""
    return series.ethanol_parity(
        Silver.of_folder(spark, folder).current_of(ETHANOL, GASOLINE)
    )


def fill_missing_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill short gaps in the municipal price series."""
    return series.forward_fill_weeks(Silver.of_folder(spark, folder).current)


def chained_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a national chained index per product, unaffected by municipalities entering or leaving the survey."""
    return series.chained_price_index(Silver.of_folder(spark, folder).current)


def survey_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the survey's coverage of registry municipalities by state and week."""
    silver = Silver.of_folder(spark, folder)
    return series.survey_coverage(silver.resolved, silver.dimension)


def monthly_weekly_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly and weekly survey prices by municipality, product and month."""
    silver = Silver.of_folder(spark, folder)
    return series.monthly_weekly_gap(
        silver.current, deduplicate_prices(silver.resolve(silver.raw("monthly_prices")))
    )
