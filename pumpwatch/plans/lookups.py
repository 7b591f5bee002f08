"""Load the reference data that prices are matched against: registry snapshots and seed tables."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from pumpwatch.functions.sql import aliased_exprs
from pumpwatch.operators.joins import Lookup, lookup_join
from pumpwatch.runtime import run_concurrently, materialize, materialize_with_metrics
from pumpwatch.sources.lake import Lake
from pumpwatch.sources.registry import REGISTRY_COLUMNS, flatten_pages, parse_pages

FAILED_FETCHES = "quarantine/registry_fetches"

log = logging.getLogger(__name__)


def ingest_registry(payloads: DataFrame, lake: Lake) -> DataFrame:
    """Write the latest successful fetch of each UTC day as that day's snapshot, and return the failed fetches.

    Pages with the same ``fetched_at`` form a fetch, and one unreadable page fails the entire fetch. Days
    without a successful fetch keep their existing snapshot.
    """
    pages = materialize(parse_pages(payloads))
    fetches, metrics = materialize_with_metrics(
        pages.groupBy("fetched_at").agg(
            *aliased_exprs(n_pages="count(*)", n_unreadable="count_if(NOT readable)")
        ),
        n_failed="count_if(n_unreadable > 0)",
        days="collect_set(IF(n_unreadable = 0, string(date(fetched_at)), NULL))",
    )
    if metrics["n_failed"]:
        log.warning(
            "%d registry fetches failed; see %s/%s.",
            metrics["n_failed"],
            lake.root,
            FAILED_FETCHES,
        )

    successful_by_day = fetches.filter("n_unreadable = 0").groupBy(
        *aliased_exprs(day="date(fetched_at)")
    )
    latest_fetches = Lookup.measure(
        successful_by_day.agg(*aliased_exprs(fetched_at="max(fetched_at)"))
    )
    snapshots = flatten_pages(
        lookup_join(pages, latest_fetches, ["fetched_at"], "left_semi")
    ).selectExpr(
        *REGISTRY_COLUMNS,
        "concat(replace(string(fetched_at), ' ', 'T'), '+00:00') AS _ingested_at",
        "date(fetched_at) AS snapshot_date",
    )
    store = lake.registry_store()
    failures_table = lake.table(FAILED_FETCHES)
    days = sorted({*store.progress().get("days", []), *metrics["days"]})
    run_concurrently(
        lake.spark,
        partial(store.replace, snapshots, metrics["days"], days=days),
        partial(failures_table.replace, fetches.filter("n_unreadable > 0")),
    )
    return failures_table.read()


def load_seeds(seeds: Mapping[str, DataFrame], lake: Lake) -> None:
    """Overwrite each named seed table. If a seed cannot be read, its table is left unchanged."""
    run_concurrently(
        lake.spark,
        *(
            partial(lake.table(f"seeds/{name}").replace, df)
            for name, df in seeds.items()
        ),
    )
