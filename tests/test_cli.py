"""End-to-end CLI test, from landing files to marts and their data quality checks."""

import json

from pumpwatch import cli
from tests.building import make_inline_rows_xml, make_workbook

FEED_ARGS = ["--feed", "semanal_revenda", "--period", "2026"]
SURVEY_ROWS = [
    ["Weekly survey"],
    ["DATA INICIAL", "ESTADO", "MUNICÍPIO", "PRODUTO", "PREÇO MÉDIO REVENDA"],
    ["2026-01-04", "SERTAO ALTO", "SAO TIVO", "GLP", "100"],
    ["2026-01-04", "SERTAO ALTO", "S. TIVO", "GLP", "300"],
]


def test_cli_commands_end_to_end(spark, lake, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    (landing_dir := tmp_path / "landing").mkdir()
    (landing_dir / "semana 1.csv").write_text(
        "\n".join(map(";".join, SURVEY_ROWS)), encoding="utf-8"
    )
    (landing_dir / "preços.xlsx").write_bytes(
        make_workbook(make_inline_rows_xml(SURVEY_ROWS))
    )
    (tmp_path / "state_map.csv").write_text(
        "uf_nome,uf_sigla\r\nSertão Alto,SP\r\n", encoding="utf-8"
    )
    (tmp_path / "name_exceptions.csv").write_text(
        "nome_anp_normalizado,uf_sigla,codigo_ibge,nome_ibge_correto\ns. tivo,SP,1,São Tivó\n",
        encoding="utf-8",
    )
    municipality = {
        "id": 1,
        "nome": "São Tivó",
        "regiao-imediata": {"regiao-intermediaria": {"UF": {"sigla": "SP"}}},
    }
    (registry_path := tmp_path / "towns.json").write_text(
        json.dumps([municipality], indent=2)
    )

    assert cli.main(["ingest", lake.root, str(landing_dir), *FEED_ARGS]) == 0
    assert (
        cli.main(
            [
                "refresh",
                lake.root,
                "--registry",
                str(registry_path),
                "--seeds",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert cli.main(["compact", lake.root]) == 0
    assert cli.main(["increment", lake.root]) == 0
    assert cli.main(["build", lake.root, "--fail-on-checks"]) == cli.EXIT_CHECKS_FAILED

    mart_df = lake.table("gold/state_weekly_prices").read()
    assert mart_df.select("uf_sigla", "preco_medio_uf", "n_municipios").collect() == [
        ("SP", 200, 4)
    ]
    for command in (
        ["retract"],
        ["export"],
        ["restate", "2020-01-01"],
        ["replay", str(landing_dir), *FEED_ARGS],
    ):
        assert cli.main([command[0], lake.root, *command[1:]]) == 0
    assert lake.table("exports/municipalities").read().count() == 1
    assert {row._source_file for row in lake.bronze().collect()} == {
        "semana 1.csv",
        "preços.xlsx",
    }
