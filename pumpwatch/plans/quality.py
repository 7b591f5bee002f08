"""Data quality check suite, audit table and report."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame

from pumpwatch.domain import PRODUCTS, STATE_CODES
from pumpwatch.functions.sql import quote, quote_all
from pumpwatch.operators import checks
from pumpwatch.runtime import materialize, utc_now
from pumpwatch.sources.lake import Lake

FAILURES_TABLE = "quality/failures"
REPORT_TABLE = "quality/report"

# Columns copied from a violation to the audit table, when present.
_AUDIT_COLUMNS = {
    "codigo_ibge": "BIGINT",
    "uf_sigla": "STRING",
    "produto": "STRING",
    "data_inicial": "DATE",
    "bad_value": "STRING",
    "n_records": "BIGINT",
}


@dataclass(frozen=True)
class Check:
    """A data quality check on one dataset.

    ``suspect`` is a SQL predicate that selects candidate rows. These are reported as violations, unless
    ``evaluate`` derives the violations from them. A check without ``suspect`` evaluates the whole dataset.
    """

    name: str
    dataset: str
    suspect: str | None = None
    evaluate: Callable[[DataFrame], DataFrame] | None = None
    column: str | None = None
    severity: str = "error"


def not_null(dataset: str, *columns: str) -> list[Check]:
    """Build one check per column that reports each row with a null value as a violation."""
    return [
        Check(
            f"not_null:{dataset}.{column}", dataset, f"{column} IS NULL", column=column
        )
        for column in columns
    ]


def accepted_values(
    dataset: str, column: str, accepted: Sequence[str], severity: str = "error"
) -> Check:
    """Build a check that reports one violation per distinct value not in ``accepted``."""
    evaluate = partial(checks.check_accepted_values, column=column, accepted=accepted)
    predicate = checks.not_in(column, accepted)
    return Check(
        f"accepted_values:{dataset}.{column}",
        dataset,
        predicate,
        evaluate,
        column,
        severity,
    )


NOT_NULL_CHECKS = (
    *not_null(
        "municipality_dimension",
        "codigo_ibge",
        "nome_municipio_normalizado",
        "uf_sigla",
    ),
    *not_null("typed_prices", "data_inicial", "produto", "preco_medio_revenda"),
    *not_null("name_exceptions", "nome_anp_normalizado", "codigo_ibge"),
    *not_null("state_weekly_prices", "uf_sigla", "produto"),
    *not_null("price_dispersion", "codigo_ibge"),
)
ACCEPTED_VALUES_CHECKS = (
    accepted_values("municipality_dimension", "uf_sigla", STATE_CODES),
    accepted_values("typed_prices", "produto", PRODUCTS, severity="warn"),
)
DEFAULT_SUITE = (
    *NOT_NULL_CHECKS,
    *ACCEPTED_VALUES_CHECKS,
    Check(
        "unique",
        "municipality_dimension",
        evaluate=lambda df: checks.check_unique(df, "codigo_ibge"),
    ),
    Check("price_range", "typed_prices", checks.is_implausible_price()),
    Check("match_rate", "resolve_municipality", evaluate=checks.check_match_rate),
)


@dataclass(frozen=True)
class QualityRun:
    """The result of a quality run: overall status ('pass' or 'fail') and the published report and failures tables."""

    overall_status: str
    report: DataFrame
    failures: DataFrame


def run_checks(
    datasets: Mapping[str, DataFrame],
    lake: Lake,
    run_time: datetime | None = None,
    suite: Sequence[Check] = DEFAULT_SUITE,
) -> QualityRun:
    """Run every check, overwrite the audit table and the report, and return the result.

    Failed checks do not raise, and checks with severity 'warn' do not fail the run.
    """
    failures = store_failures(datasets, lake, suite)
    counts = dict(failures.groupBy("check_name").count().collect())
    statuses = {
        check.name: _get_check_status(check, counts.get(check.name, 0))
        for check in suite
    }
    overall_status = "fail" if "fail" in statuses.values() else "pass"
    values_sql = ", ".join(
        f"({quote_all([check.name, check.severity])}, {counts.get(check.name, 0)}L, {quote(statuses[check.name])})"
        for check in suite
    )
    report = lake.spark.sql(
        f"""SELECT *, :overall AS overall_status, CAST(:run_at AS TIMESTAMP_NTZ) AS run_at
            FROM VALUES {values_sql} AS lines(check_name, severity, failures, status)""",
        {"overall": overall_status, "run_at": (run_time or utc_now()).isoformat()},
    )
    lake.table(REPORT_TABLE).replace(report.coalesce(1))
    return QualityRun(overall_status, lake.table(REPORT_TABLE).read(), failures)


def store_failures(
    datasets: Mapping[str, DataFrame],
    lake: Lake,
    suite: Sequence[Check] = DEFAULT_SUITE,
) -> DataFrame:
    """Overwrite the audit table with the output of ``find_violations`` and return the stored table."""
    table = lake.table(FAILURES_TABLE)
    table.replace(find_violations(datasets, suite))
    return table.read()


def find_violations(
    datasets: Mapping[str, DataFrame], suite: Sequence[Check] = DEFAULT_SUITE
) -> DataFrame:
    """Return all violations, each with its check name, target dataset and column, audit columns and row as JSON."""
    checks_by_dataset = defaultdict(list)
    for check in suite:
        checks_by_dataset[check.dataset].append(check)
    audit_dfs = [
        _as_audit_rows(violations, name, dataset_checks)
        for name, dataset_checks in checks_by_dataset.items()
        for violations in _check_dataset(datasets[name], dataset_checks)
    ]
    return reduce(DataFrame.union, audit_dfs)


def _check_dataset(df: DataFrame, suite: Sequence[Check]) -> Iterator[DataFrame]:
    """Yield violations tagged with ``check_name``. All checks with a ``suspect`` predicate share one scan."""
    predicates = {check.name: check.suspect for check in suite if check.suspect}
    candidates = (
        checks.tag_violations(df, predicates, "check_name") if predicates else None
    )
    if len(predicates) > 1 and any(check.suspect and check.evaluate for check in suite):
        candidates = materialize(candidates)
    if row_checks := [check.name for check in suite if not check.evaluate]:
        yield candidates.filter(f"check_name IN ({quote_all(row_checks)})")
    for check in suite:
        if check.evaluate:
            check_input = (
                candidates.filter(f"check_name = {quote(check.name)}").drop(
                    "check_name"
                )
                if check.suspect
                else df
            )
            yield check.evaluate(check_input).selectExpr(
                "*", f"{quote(check.name)} AS check_name"
            )


def _as_audit_rows(
    violations: DataFrame, dataset: str, suite: Sequence[Check]
) -> DataFrame:
    map_args = quote_all(
        arg for check in suite for arg in (check.name, check.column or "")
    )
    target_exprs = (
        f"{quote(dataset)} AS dataset",
        f"nullif(map({map_args})[check_name], '') AS column_name",
    )
    data_columns = [column for column in violations.columns if column != "check_name"]
    audit_exprs = (
        name if name in data_columns else f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in _AUDIT_COLUMNS.items()
    )
    row_json = f"to_json(struct({', '.join([*target_exprs, *data_columns])}), map('ignoreNullFields', 'false'))"
    return violations.selectExpr(
        "check_name", *target_exprs, *audit_exprs, f"{row_json} AS failing_row"
    )


def _get_check_status(check: Check, failure_count: int) -> str:
    if failure_count == 0:
        return "pass"
    return "warn" if check.severity == "warn" else "fail"
