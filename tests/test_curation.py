"""Example-based tests for municipality matching and the curation tools."""

from pumpwatch.operators.places import restore_unmatched_input
from pumpwatch.plans.refresh import dictionary_backfill
from pumpwatch.plans.silver import Silver
from pumpwatch.queries import curation
from tests.building import (
    exception,
    make_municipality_row,
    make_survey_row,
    write_tables,
)
from tests.comparing import assert_same_rows


def test_registry_takes_precedence_over_dictionary_and_duplicate_keys_fan_out(
    spark, tmp_path
):
    registry = [make_municipality_row(1, "Tivó")] * 2 + [
        make_municipality_row(None, "Ubi"),
        make_municipality_row(4, "Lá", "RJ"),
    ]
    folder = write_tables(
        tmp_path,
        registry_snapshots=registry,
        name_exceptions=[
            exception("tivo", 9),
            exception("ubi", 2),
            exception("ubi", 3),
            exception("LA", 4),
        ],
        weekly_prices=[make_survey_row(name) for name in (" TIVO", "UBI", "LA", None)],
    )
    silver = Silver.of_folder(spark, folder)
    resolved_df = silver.resolved.select(
        "nome_municipio_raw", "codigo_ibge", "nome_municipio_ibge", "metodo_match"
    )
    expected = [
        *[("TIVO", 1, "Tivó", "direto")] * 2,
        ("UBI", 2, "Ubi", "exception_dict"),
        ("UBI", 3, "Ubi", "exception_dict"),
        ("LA", None, None, "nao_resolvido"),
        (None, None, None, "nao_resolvido"),
    ]
    assert_same_rows(resolved_df.collect(), expected)
    restored_df = restore_unmatched_input(
        silver.municipalities.resolve_marked(silver.typed)
    )
    assert_same_rows(restored_df.collect(), silver.typed.collect())


def test_candidates_are_distinct_codes_at_minimum_edit_distance(spark, tmp_path):
    municipalities = [
        (5, "Tivora"),
        (6, "Tivora"),
        (3, "Tivora"),
        (3, "Tivori"),
        (7, "Tivori"),
        (1, "Tavori"),
    ]
    folder = write_tables(
        tmp_path,
        registry_snapshots=[
            make_municipality_row(*entry) for entry in municipalities * 2
        ]
        + [make_municipality_row(2, "Tivoru", "RJ")],
        weekly_prices=[make_survey_row("TIVORE"), make_survey_row("ELSEWHERE")],
    )
    expected = [("SP", "tivore", 1, 3, 1, 4), ("SP", "elsewhere", 1, None, None, 0)]
    assert_same_rows(curation.suggest_exceptions(spark, folder).collect(), expected)


def test_backfill_replaces_null_code_entries_and_is_idempotent(lake, tmp_path):
    tables = {
        "registry_snapshots": [make_municipality_row(1, "Tivoranga")],
        "name_exceptions": [
            exception("tivorana", None),
            exception("tivorana", None),
            exception(None, 7),
        ],
        "weekly_prices": [make_survey_row("TIVORANA"), make_survey_row("TIVORANGA")],
    }
    lake.adopt(write_tables(tmp_path / "history", **tables), "state_map", *tables)
    assert dictionary_backfill(lake).collect() == [("SP", 1, 2, 0, 2)]
    assert dictionary_backfill(lake).collect() == [("SP", 0, 0, 0, 2)]
    expected = [("tivorana", "SP", 1, "Tivoranga"), (None, "SP", 7, "Curated")]
    assert_same_rows(lake.read("name_exceptions").collect(), expected)
    assert lake.table("gold/price_dispersion").read().count() == 2
