"""Silver datasets derived from one set of raw tables."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from pumpwatch.functions.sql import quote_all
from pumpwatch.functions.text import normalize_label
from pumpwatch.operators import staging
from pumpwatch.operators.places import (
    MunicipalityResolver,
    StateLookup,
    municipality_dimension,
)
from pumpwatch.sources.tables import read_table


class Silver:
    """Defines each dataset lazily, so that a job reads and measures only the tables it needs.

    ``read`` is a function that returns a raw table by name, such as ``Lake.read``.
    """

    def __init__(self, read: Callable[[str], DataFrame], strict: bool = False):
        self.raw, self._strict = cache(read), strict

    @classmethod
    def of_folder(
        cls, spark: SparkSession, folder: str, strict: bool = False
    ) -> "Silver":
        """Create an instance from a folder of raw Parquet tables."""
        return cls(partial(read_table, spark, folder), strict)

    def resolve(self, bronze: DataFrame) -> DataFrame:
        """Parse weekly or monthly survey rows and resolve their municipalities. Supports batch and streaming input."""
        parsed = staging.typed_prices(bronze, self.states, self._strict)
        return self.municipalities.resolve(
            parsed, partial(staging.name_counts, bronze, self.states)
        )

    def current_of(self, *products: str) -> DataFrame:
        """Return the ``current`` prices for the given products. Other products are filtered out before parsing."""
        filtered = self.raw("weekly_prices").filter(
            f"{normalize_label('produto')} IN ({quote_all(products)})"
        )
        return staging.deduplicate_prices(self.resolve(filtered))

    def loaded_between(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return the resolved weekly rows loaded at or after ``start`` and before ``end``, both in UTC.

        A prefilter on the raw timestamp strings lets Parquet skip whole row groups. It allows a one-day margin
        for UTC offsets and keeps padded values; the exact filter is then applied to the parsed timestamp.
        """
        prefilters, exact_filters = ["true"], ["true"]
        if start:
            prefilters.append(f"_ingested_at >= '{start.date() - timedelta(days=1)}'")
            exact_filters.append(f"ingested_at >= TIMESTAMP_NTZ '{start}'")
        if end:
            prefilters.append(f"_ingested_at < '{end.date() + timedelta(days=2)}'")
            exact_filters.append(f"ingested_at < TIMESTAMP_NTZ '{end}'")
        is_padded = "_ingested_at NOT BETWEEN '0' AND '~'"
        bronze = self.raw("weekly_prices").filter(
            f"{' AND '.join(prefilters)} OR {is_padded}"
        )
        return self.resolve(bronze).filter(" AND ".join(exact_filters))

    @cached_property
    def states(self) -> StateLookup:
        """The lookup for state names."""
        return StateLookup(self.raw("state_map"))

    @cached_property
    def dimension(self) -> DataFrame:
        """The municipality dimension, built from the latest registry snapshot."""
        return municipality_dimension(self.raw("registry_snapshots"))

    @cached_property
    def municipalities(self) -> MunicipalityResolver:
        """The resolver for municipality names."""
        return MunicipalityResolver(self.dimension, self.raw("name_exceptions"))

    @cached_property
    def typed(self) -> DataFrame:
        """The successfully parsed rows of the weekly survey."""
        return staging.typed_prices(
            self.raw("weekly_prices"), self.states, self._strict
        )

    @cached_property
    def resolved(self) -> DataFrame:
        """The parsed rows, each matched to a municipality or flagged as unresolved."""
        return self.resolve(self.raw("weekly_prices"))

    @cached_property
    def current(self) -> DataFrame:
        """The weekly prices, deduplicated by municipality, product and week."""
        return staging.deduplicate_prices(self.resolved)

    @cached_property
    def wholesale(self) -> DataFrame:
        """The latest wholesale price per week, state and product."""
        return staging.get_latest_wholesale_prices(
            self.raw("wholesale_prices"), self.states
        )

    @cached_property
    def quotes(self) -> DataFrame:
        """One pump price per station, product and day."""
        return staging.station_quotes(
            self.raw("station_prices"), self.states, self.municipalities
        )
