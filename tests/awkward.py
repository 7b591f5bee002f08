"""Randomly generated raw tables with many edge cases. All data, including malformed values, is synthetic."""

import csv
import hashlib
import io
import json
from datetime import date, datetime, timedelta
from random import Random

from pumpwatch.domain import FEEDS
from pumpwatch.sources.tables import LINEAGE_COLUMNS, SURVEY_COLUMNS
from tests.building import (
    STATES,
    exception,
    make_inline_rows_xml,
    make_landed_file_row,
    make_municipality_row,
    make_survey_row,
    week_start,
    make_workbook,
)

_MUNICIPALITY_NAMES = [
    f"{prefix} {stem}"
    for prefix in ("São", "Vila", "Poço d'")
    for stem in ("Tivó", "Araçá", "Bom Jardim", "Ubi")
]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    "-",
    "5,89",
    "1e1",
    ".5",
    "5.",
    "0",
    "-1.5",
    "+6",
    "\xa06.0005 ",
    "\t6",
    "9999999.9995",
    "60",
]
_EDGE_CASE_DATES = [
    None,
    "",
    "2025-02-30",
    "12/01/2025",
    "2025-1-5",
    " 2025-01-12\xa0",
    "2025-01-08",
    "2025-01-15",
    "Fonte:",
]
_LOAD_TIMES = [
    f"2025-{timestamp}+00:00"
    for timestamp in (
        "02-01T00:00:00",
        "02-01T23:59:59.5",
        "07-01T00:00:00",
        "10-01T00:00:00",
    )
]
_SNAPSHOT_DATES = [
    date(2025, 1, 10),
    date(2025, 2, 2),
    date(2025, 3, 1),
    date(2025, 4, 1),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    files = [rng.file(index) for index in range(24)]
    files += [
        {**rng.choice(files), "file_path": f"again/{n}.{rng.choice(['csv', 'xlsx'])}"}
        for n in range(10)
    ]
    return {
        "state_map": [*STATES, {"uf_nome": "RIBEIRA", "uf_sigla": "RS"}],
        "weekly_prices": rng.repeating([rng.price_row() for _ in range(2500)]),
        "monthly_prices": rng.repeating([rng.price_row() for _ in range(150)]),
        "station_prices": rng.repeating([rng.station_row() for _ in range(700)]),
        "wholesale_prices": [
            {**rng.price_row(), "preco_medio_distribuicao": rng.price()}
            for _ in range(90)
        ],
        "registry_snapshots": rng.repeating(
            [row for day in _SNAPSHOT_DATES for row in rng.snapshot(day)]
        ),
        "name_exceptions": rng.repeating([rng.entry() for _ in range(25)]),
        "landed_files": files,
        "ingestion_log": [rng.ledger_record(file) for file in files[:7]],
        "registry_payloads": [rng.page(index) for index in range(24)],
    }


class _RandomDataGenerator(Random):
    def mostly(self, default, *alternatives, odds: float = 0.08):
        return self.choice(alternatives) if self.random() < odds else default

    def repeating(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 10)

    def price(self) -> str | None:
        return self.mostly(
            f"{self.choice([4.2, 5.9, 6, 6, 6, 6.05, 6.1, 6.6]):.3f}",
            *_EDGE_CASE_NUMBERS,
            odds=0.05,
        )

    def spelling(self, name: str) -> str | None:
        typo = (
            name[: (pos := self.randrange(len(name)))]
            + self.choice(["", "x", "yy"])
            + name[pos + 1 :]
        )
        edge_cases = [
            None,
            "",
            " ",
            name.replace(" ", " \t"),
            name.replace(" ", "\xa0"),
            f"\xa0{name} ",
            "S. TIVO",
            "ANTIGA",
        ]
        return self.mostly(self.mostly(name.upper(), typo), *edge_cases)

    def price_row(self) -> dict:
        municipality = self.choice(_MUNICIPALITY_NAMES)
        row = make_survey_row(
            self.spelling(municipality),
            "12.5" if municipality == _MUNICIPALITY_NAMES[1] else self.price(),
            self.randrange(14),
        )
        products = ["GASOLINA COMUM", "GASOLINA COMUM", "ETANOL HIDRATADO"]
        return row | {
            "data_inicial": self.mostly(row["data_inicial"], *_EDGE_CASE_DATES),
            "data_final": self.mostly(row["data_final"], *_EDGE_CASE_DATES, odds=0.03),
            "regiao": self.mostly("PLANALTO MÉDIO", None, "planalto  medio", ""),
            "estado": self.mostly(
                "SERTAO ALTO",
                " ribeira",
                "Ribeira",
                "Sertão\tAlto",
                "ATLANTIDA",
                None,
                odds=0.2,
            ),
            "produto": self.mostly(
                self.choice(products), None, "", " glp\xa0", "GLP", "ÓLEO DIESEL"
            ),
            "numero_de_postos_pesquisados": self.mostly(
                self.choice("123"), None, "0", "12.5", "-2.5", "2147483648"
            ),
            "desvio_padrao_revenda": self.mostly(
                self.choice(["0.150", "0.003", "0.021"]), *_EDGE_CASE_NUMBERS, odds=0.03
            ),
            "preco_minimo_revenda": self.price(),
            "preco_maximo_revenda": self.price(),
            "margem_media_revenda": self.choice(_EDGE_CASE_NUMBERS),
            "coef_de_variacao_revenda": self.mostly(
                self.choice(["0.025", "0.026", "0.02405"]), *_EDGE_CASE_NUMBERS
            ),
            "_ingested_at": self.choice(_LOAD_TIMES),
            "_source_file": f"{self.randrange(9)}.csv",
            "ano_mes": self.mostly("2025-01", "007", "", "março/25: 50%"),
        }

    def station_row(self) -> dict:
        day = week_start(0) + timedelta(
            days=self.mostly(self.randrange(15), *range(150), odds=0.3)
        )
        return self.price_row() | {
            "posto_id": self.mostly(self.randrange(12), None),
            "municipio": self.spelling(self.choice(_MUNICIPALITY_NAMES[:3])),
            "bandeira": self.choice(["Branca", "BRANCA ", "Lúmen", None]),
            "data_da_coleta": self.mostly(
                day.strftime(self.choice(["%d/%m/%Y", "%Y-%m-%d"])), *_EDGE_CASE_DATES
            ),
            "valor_de_venda": self.mostly(self.price(), "6,05", "1.000,5", odds=0.2),
            "fonte": "posto_revendedor",
        }

    def snapshot(self, snapshot_date: date) -> list[dict]:
        return [
            make_municipality_row(
                self.mostly(code, None, 1),
                self.mostly(name, None, "Antiga"),
                self.mostly(state, None, "sp"),
                snapshot_date,
            )
            for code, (state, name) in enumerate(
                (state, name) for state in ("SP", "RJ") for name in _MUNICIPALITY_NAMES
            )
            if self.random() < 0.9
        ]

    def entry(self) -> dict:
        name = self.choice(
            [
                "s. tivo",
                "S. Tivo",
                "sao tivo",
                "vila ubi",
                "vila ub",
                "sao araca",
                "",
                None,
            ]
        )
        return exception(
            name,
            self.mostly(self.randrange(30), None),
            self.choice(["SP", "SP", "RJ", "RS", None]),
        )

    def file(self, index: int) -> dict:
        columns = self.sample(SURVEY_COLUMNS, self.mostly(14, 12, 4, odds=0.3))
        headers = [
            self.choice([str.upper, str.title])(name.replace("_", " "))
            for name in columns
        ]
        grid = [
            ["PRODUTO", "produto", "ESTADO"],
            ['a "note",\nin two lines'],
            [None, None],
        ] * self.mostly(1, 0, 17)
        grid += [headers + self.choice([[], [None, "Nº", "PRODUTO"]])]
        for row in (self.price_row() for _ in range(self.randrange(8))):
            grid.append(
                [*(row[name] for name in columns), "x", "y", "z", "w"][
                    : self.mostly(14, 3, 18, odds=0.3)
                ]
            )
        if self.random() < 0.3:
            extension = self.choice(["xlsx", "XLSX"])
            content = make_workbook(make_inline_rows_xml(grid))[
                : self.mostly(None, 400)
            ]
        else:
            buffer = io.StringIO()
            writer = csv.writer(
                buffer,
                delimiter=self.choice(",;\t|"),
                lineterminator=self.choice(["\n", "\r\n\n"]),
            )
            writer.writerows(grid)
            extension = self.mostly("csv", "CSV", "txt", odds=0.2)
            content = buffer.getvalue().encode(
                self.mostly("utf-8", "utf-8-sig", "latin-1", odds=0.3)
            )
        feed = [*FEEDS, "semanal"][index // 2 % 4] if index % 2 else FEEDS[0]
        period = self.choice(["2026", "2026-01", "", "a/b"])
        return make_landed_file_row(
            f"in/{index}.{extension}", content, feed, period, day=self.randrange(60)
        )

    def ledger_record(self, file: dict) -> dict:
        columns = [*SURVEY_COLUMNS[: self.choice([12, 14])], "obs", "obs"][
            : self.choice([12, 16])
        ]
        return {
            "file_hash": hashlib.sha256(file["file_bytes"]).hexdigest(),
            "logged_at": _LOAD_TIMES[0],
            "input_file": file["file_path"],
            "fonte": file["fonte"] if file["fonte"] in FEEDS[:2] else FEEDS[0],
            "ano_mes": "2025",
            "header_row_detected": 0,
            "n_rows": self.choice([0, 300]),
            "n_cols": len(columns) + 2,
            "schema_detected": [*columns, *LINEAGE_COLUMNS],
            "output_path": "earlier",
        }

    def page(self, index: int) -> dict:
        rows = self.snapshot(_SNAPSHOT_DATES[0])[index % 2 :: 2]
        if self.random() < 0.3:
            columns = self.sample(list(rows[0])[:6], self.mostly(6, 4))
            buffer = io.StringIO()
            records = [
                [self.mostly(row[name], "1.5", "a,b") for name in columns]
                for row in rows
            ]
            csv.writer(buffer).writerows([columns, *records])
            payload_format, payload = "csv", buffer.getvalue()
        else:
            payload_format = self.mostly("json", "xml")
            payload = json.dumps([self.item(row) for row in rows])
            payload = self.mostly(
                payload, payload[:-1], payload + "]", "[1]", "{}", "[]", "", odds=0.2
            )
        fetched_at = datetime(2025, 4, 1) + timedelta(
            hours=7 * (index // 2), microseconds=index // 8
        )
        return {
            "payload_id": index,
            "fetched_at": fetched_at,
            "formato": payload_format,
            "payload": payload,
        }

    def item(self, row: dict) -> dict:
        def make_nested(**fields) -> dict | None:
            return self.mostly(
                {name: value for name, value in fields.items() if self.random() < 0.95},
                None,
            )

        state = make_nested(
            sigla=row["uf_sigla"],
            nome=self.mostly(row["uf_nome"], None),
            regiao=make_nested(nome=row["regiao"]),
        )
        return {
            "id": self.mostly(row["codigo_ibge"], "7", "x", 1.5),
            "nome": row["nome_municipio"],
            "microrregiao": make_nested(mesorregiao=make_nested(UF=state)),
            "regiao-imediata": make_nested(
                **{"regiao-intermediaria": make_nested(UF=make_nested(sigla="SP"))}
            ),
        }
