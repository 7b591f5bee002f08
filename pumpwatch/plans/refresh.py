"""End-to-end pipelines. Every stage is idempotent, so a failed run can simply be restarted."""

import logging
import time
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from pumpwatch.domain import WHOLESALE_FEED
from pumpwatch.functions.sql import aliased_exprs, quote
from pumpwatch.operators import curation, loads, staging
from pumpwatch.operators.places import NAME_KEY
from pumpwatch.plans.ingest import ingest_survey_files
from pumpwatch.plans.lookups import ingest_registry, load_seeds
from pumpwatch.plans.quality import QualityRun, run_checks
from pumpwatch.plans.silver import Silver
from pumpwatch.plans.stage import stage_wholesale
from pumpwatch.plans.warehouse import (
    build_warehouse,
    read_published_prices,
    compute_control_totals,
)
from pumpwatch.runtime import materialize
from pumpwatch.sources.lake import RETRACTED_LOADS, Lake
from pumpwatch.sources.landing import STRICT_RULES, ReadingRules
from pumpwatch.sources.tables import LINEAGE_COLUMNS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """The published datasets and data quality results of a run."""

    datasets: Mapping[str, DataFrame]
    quality: QualityRun

    def summary(self) -> DataFrame:
        """Return one row per dataset, one per check and one for the run, with ``kind``, ``item``, ``n`` and ``status``."""
        report = self.quality.report
        overall_status = quote(self.quality.overall_status)
        return (
            compute_control_totals(self.datasets)
            .selectExpr(
                "'dataset' AS kind",
                "dataset AS item",
                "n_rows AS n",
                "'published' AS status",
            )
            .union(report.selectExpr("'check'", "check_name", "failures", "status"))
            .union(
                report.selectExpr(
                    "'run'", "'overall'", "count_if(status = 'fail')", overall_status
                )
            )
        )


def build_and_check(
    lake: Lake, run_time: datetime | None = None, strict: bool = False
) -> Run:
    """Rebuild silver and gold, then run the quality checks. Failed checks are reported but do not roll back gold."""
    datasets = build_warehouse(lake, strict)
    return Run(
        datasets,
        run_checks(
            {**datasets, "name_exceptions": lake.read("name_exceptions")},
            lake,
            run_time,
        ),
    )


def weekly_refresh(
    payloads: DataFrame,
    seeds: Mapping[str, DataFrame],
    lake: Lake,
    run_time: datetime | None = None,
    retry_after_seconds: float = 30,
) -> Run:
    """Run the scheduled refresh: snapshot the registry, load the seeds, rebuild and run the quality checks.

    The registry stage is retried once. An error in the retry, the seed load or the build aborts the run;
    a fetch with unreadable pages is only reported.
    """
    try:
        ingest_registry(payloads, lake)
    except Exception:
        log.exception(
            "The registry load failed; trying again in %s seconds.", retry_after_seconds
        )
        time.sleep(retry_after_seconds)
        ingest_registry(payloads, lake)
    load_seeds(seeds, lake)
    return build_and_check(lake, run_time)


def files_to_gold(
    files: DataFrame,
    lake: Lake,
    run_time: datetime | None = None,
    rules: ReadingRules = STRICT_RULES,
) -> Run:
    """Ingest new files, rebuild and run the checks. If ``rules`` allow the wholesale feed, it populates the margin mart."""
    ingest_survey_files(files, lake, run_time, rules)
    if WHOLESALE_FEED in rules.feeds:
        stage_wholesale(lake)
    return build_and_check(lake, run_time)


def dictionary_backfill(lake: Lake) -> DataFrame:
    """Upsert unambiguous suggestions into the exception dictionary, rebuild, and return before/after counts by state."""
    silver = Silver(lake.read)
    before = silver.municipalities.resolve(
        materialize(silver.typed.groupBy(*NAME_KEY).agg(*aliased_exprs(n="count(*)")))
    )
    suggestions = curation.suggest_exceptions(
        curation.unknown_names(before, n_rows="sum(n)"), silver.dimension
    )
    entries = materialize(
        curation.entries_from_suggestions(suggestions, silver.dimension)
    )
    load_seeds(
        {
            "name_exceptions": curation.upsert_entries(
                silver.raw("name_exceptions"), entries
            )
        },
        lake,
    )
    after = build_warehouse(lake)["resolve_municipality"]

    counts = (
        entries.selectExpr("uf_sigla", "'n_entries' AS figure", "1L AS n")
        .union(
            before.filter("municipio_nao_resolvido").selectExpr(
                "uf_sigla", "'unresolved_before'", "n"
            )
        )
        .union(
            after.selectExpr(
                "uf_sigla",
                "IF(municipio_nao_resolvido, 'unresolved_after', 'resolved_after')",
                "1L",
            )
        )
    )
    metric_names = (
        "n_entries",
        "unresolved_before",
        "unresolved_after",
        "resolved_after",
    )
    return counts.groupBy("uf_sigla").agg(
        *aliased_exprs(
            **{name: f"sum(IF(figure = '{name}', n, 0))" for name in metric_names}
        )
    )


def retract_superseded_loads(lake: Lake) -> DataFrame:
    """Retract the weekly loads whose prices are all superseded by a later load, and rebuild without them.

    Bronze is not modified; the stored retraction list also applies to later builds. Returns each load's
    ``superseded_loads`` metrics and its resolved row count in the rebuilt silver layer.
    """
    silver = Silver(lake.read)
    load_keys = list(LINEAGE_COLUMNS)
    bronze = silver.raw("weekly_prices")
    resolved = silver.municipalities.resolve(
        staging.typed_prices(bronze, silver.states, carry=["_ingested_at"])
    )
    load_metrics = materialize(loads.superseded_loads(bronze, resolved))
    lake.table(RETRACTED_LOADS).replace(
        load_metrics.filter("retracted").select(load_keys)
    )
    build_warehouse(lake)
    resolved_counts = (
        read_published_prices(lake)
        .groupBy(load_keys)
        .agg(*aliased_exprs(resolved_after="count(codigo_ibge)"))
    )
    return load_metrics.join(resolved_counts, load_keys, "left").fillna(
        0, "resolved_after"
    )
