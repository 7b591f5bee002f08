"""Tests for file parsing and storage. The corrupt files and registry pages are synthetic."""

from datetime import datetime
from pathlib import Path
from random import Random

import pytest

from pumpwatch.sources.files import VersionLog
from pumpwatch.sources.headers import column_names, detect_headers, with_row_counts
from pumpwatch.sources.landing import read_grid
from pumpwatch.sources.registry import flatten_pages, parse_pages
from pumpwatch.sources.seeds import export_seed, read_seed
from tests.building import (
    exception,
    make_df,
    make_landed_file_row,
    make_raw_df,
    make_workbook,
)
from tests.comparing import assert_same_rows


def read_grid_from_contents(spark, contents: dict):
    return read_grid(
        make_raw_df(
            spark,
            "landed_files",
            [make_landed_file_row(path, content) for path, content in contents.items()],
        )
    )


def assert_grids(spark, extension: str, cases: list[tuple]):
    grid_df = read_grid_from_contents(
        spark, {f"{n}.{extension}": content for n, (content, _) in enumerate(cases)}
    )
    expected = [
        (f"{n}.{extension}", *row)
        for n, (_, rows) in enumerate(cases)
        for row in enumerate(rows)
    ]
    assert_same_rows(grid_df.collect(), expected)


def test_parses_delimited_files(spark):
    long_note = 'a "long"\nnote; ' * 20_000
    cases = [
        (
            '\ufeffa;"b;\r\n\r\nc";"d""e"\r\n\r\n;;\n x ;NA;;""',
            [["a", "b;\r\n\r\nc", 'd"e'], [], [" x ", "NA"]],
        ),
        ("a,b;c", [["a", "b;c"]]),
        ("a|b\tc|\n|d\n", [["a", "b\tc"], [None, "d"]]),
        ('5" pipe,x\n \na\rb,""""', [['5" pipe', "x"], [" "], ["a\rb", '"']]),
        ("x\n" * 49 + "a;b\n" + "c,d,e,f", [["x"]] * 49 + [["a", "b"], ["c,d,e,f"]]),
        ('"' + long_note.replace('"', '""') + '";end', [[long_note, "end"]]),
        ("", []),
        ("PREÇO".encode("latin-1"), []),
    ]
    assert_grids(spark, "CsV", cases)


def test_parses_workbooks(spark):
    shared_strings = "<si><r><t>PRO</t></r><r><t>DUTO </t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    sparse_rows = (
        '<row r="2"><c r="B2" t="s"><v>0</v></c><c r="C2" t="s"><v>1</v></c></row>'
        '<row r="4"><c r="AA4" t="b"><v>1</v></c></row><row><c t="str"><f>A1</f><v> x</v></c><c><v>1E-3</v></c></row>'
        '<row r="9"><c r="A9" s="0"/></row>'
    )
    formats = [0, 14, "dd/mm/yyyy hh:mm", '0.00 "dias"', "[Red]0.0", 20]
    date_serials = (
        "<row>"
        + "".join(f'<c s="{style}"><v>46026.75</v></c>' for style in range(6))
        + "</row>"
    )
    cases = [
        (
            make_workbook(sparse_rows, shared_strings),
            [[], [None, "PRODUTO "], [], [None] * 26 + ["1"], [" x", "1E-3"]],
        ),
        (
            make_workbook(date_serials, formats=formats),
            [["46026.75", "2026-01-04", "2026-01-04", *["46026.75"] * 3]],
        ),
        (
            make_workbook(
                "<row><c><v>1</v></c></row>",
                formats=[14],
                options='<workbookPr date1904="1"/>',
            ),
            [["1904-01-02"]],
        ),
        (make_workbook(sparse_rows + "<row>", shared_strings), []),
        (make_workbook(sparse_rows), []),
        (make_workbook(sparse_rows, shared_strings)[:-30], []),
        (b"", []),
    ]
    assert_grids(spark, "xlsx", cases)


def test_corrupt_workbooks_do_not_fail_job(spark):
    rng = Random(1)
    contents = {"sound.xlsx": make_workbook("<row><c><v>1</v></c></row>")}
    for file_no in range(3000):
        corrupted = bytearray(contents["sound.xlsx"])
        corrupted[-rng.randrange(rng.choice([450, len(corrupted)]))] = rng.choice(
            [0, 12, 14, 255]
        )
        contents[f"{file_no}.xlsx"] = bytes(corrupted)
    assert read_grid_from_contents(spark, contents).select(
        "row_no", "cells"
    ).distinct().collect() == [(0, ["1"])]


def test_header_detection_requires_three_distinct_keywords_in_top_rows(spark):
    header = "produto,\xa0Município ,ESTADO\n1,2,3"
    files = {
        "top.csv": header + "\n" + header,
        "deep.csv": "x\n" * 49 + header,
        "too_deep.csv": "x\n" * 50 + header,
        "decoy.csv": "PRODUTO,PRODUTO,ESTADO,MUNICIPIO: todos",
    }
    grid_df = read_grid_from_contents(spark, files)
    headers_df = with_row_counts(detect_headers(grid_df), grid_df).select(
        "file_path", "header_row", "n_rows"
    )
    assert_same_rows(headers_df.collect(), [("top.csv", 0, 3), ("deep.csv", 49, 1)])


def test_column_names_are_normalized_and_unique():
    titles = [
        "PREÇO MÉDIO (R$/l)",
        "Nº de Postos",
        None,
        "***",
        "Obs",
        "OBS ",
        "ﬁm",
        "obs",
    ]
    expected = [
        "preco_medio_r_l",
        "no_de_postos",
        "col_2",
        "col_3",
        "obs",
        "obs_2",
        "fim",
        "obs_3",
    ]
    assert column_names(titles) == expected


def parse_registry_payloads(spark, payloads: list[str]):
    rows = [
        {
            "payload_id": n,
            "fetched_at": datetime(2026, 1, 1),
            "formato": "json",
            "payload": payload,
        }
        for n, payload in enumerate(payloads)
    ]
    return parse_pages(make_raw_df(spark, "registry_payloads", rows))


def test_only_json_arrays_of_objects_are_readable(spark):
    readable = ["[]", " [{}]\n", '[{"id": 1, "microrregiao": "x"}]']
    unreadable = ["", "null", "{}", "[1]", "[null]", '["{}"]', "[[]]"]
    unreadable += [
        "[{}",
        "[{}] x",
        "[{}],[{}]",
        "[{'id': 1}]",
        '"[]"',
        '[{}], "end of page"',
        '[{}], "x"] y',
    ]
    unreadable += ["[{}, 1]", "[{}, [{}]]", '[""]', '[{"id": NaN}]']
    pages = (
        parse_registry_payloads(spark, readable + unreadable)
        .orderBy("payload_id")
        .select("readable")
        .collect()
    )
    assert [page.readable for page in pages] == [True] * len(readable) + [False] * len(
        unreadable
    )


def test_duplicate_json_keys_keep_last_value(spark):
    page = '[{"id": 1, "nome": "A", "x": 1, "x": 2, "microrregiao": [3], "nome": "B"}]'
    assert flatten_pages(parse_registry_payloads(spark, [page])).select(
        "codigo_ibge", "nome_municipio"
    ).collect() == [(1, "B")]


def test_null_field_is_preserved_but_missing_field_uses_fallback(spark):
    payload_template = '[{"id": 1, "microrregiao": {"mesorregiao": {"UF": %s}}, "regiao-imediata": %s}]'
    fallback = '{"regiao-intermediaria": {"UF": {"sigla": "MT"}}}'
    states = [
        '{"sigla": null, "nome": "N", "regiao": {"nome": "R"}}',
        '{"sigla": "SP", "nome": "N", "regiao": {}}',
        "7",
    ]
    flattened_df = flatten_pages(
        parse_registry_payloads(
            spark, [payload_template % (state, fallback) for state in states]
        )
    )
    expected = [(0, None, "N", "R"), (1, "MT", None, None), (2, "MT", None, None)]
    assert_same_rows(
        flattened_df.select("payload_id", "uf_sigla", "uf_nome", "regiao").collect(),
        expected,
    )


def test_seeds_round_trip_arbitrary_text(spark, tmp_path):
    texts = [
        ' a,"b"\\ ',
        "two\nlines",
        "two\r\nlines",
        "cr\ronly",
        "NA",
        "null",
        "#1",
        '""',
        " ",
        "São",
    ]
    rows = [*(exception(text, n) for n, text in enumerate(texts)), {}, {}]
    export_seed(
        make_raw_df(spark, "name_exceptions", [*rows, exception("", 99)]),
        str(tmp_path),
        "name_exceptions",
    )
    expected_df = make_raw_df(spark, "name_exceptions", [*rows, exception(None, 99)])
    assert_same_rows(
        read_seed(spark, str(tmp_path), "name_exceptions").collect(),
        expected_df.collect(),
    )


@pytest.mark.parametrize(
    "text",
    ["uf_sigla,uf_nome\nSP,Alto", "uf_nome\nAlto", "uf_nome,uf_sigla\nAlto,SP,x"],
)
def test_read_seed_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "state_map.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_seed(spark, str(tmp_path), "state_map").collect()


def test_failed_write_leaves_published_table_unchanged(spark, lake):
    table = lake.table("t")
    table.replace(spark.range(3), mark=1)
    with pytest.raises(Exception, match="stopped midway"):
        table.replace(
            spark.range(100).filter("IF(id = 99, raise_error('stopped midway'), true)"),
            mark=2,
        )
    assert (table.read().count(), table.progress()) == (3, {"mark": 1})


def test_replace_overwrites_only_given_partitions_without_deleting_files(spark, lake):
    table = lake.table("t", partition_by="kind")
    table.replace(make_df(spark, "kind STRING, n INT", [("a", 1), ("b", 1), ("c", 1)]))
    snapshot_df = table.read()
    folders = table.folders()
    files = set(Path(table.path).rglob("*"))
    table.replace(
        make_df(spark, "kind STRING, n INT", [("a", 2)]), partitions=["a", "b"]
    )
    assert_same_rows(table.read().collect(), [("a", 2), ("c", 1)])
    assert table.folders()["c"] == folders["c"]
    assert snapshot_df.count() == 3
    assert files <= set(Path(table.path).rglob("*"))


def test_version_cannot_be_committed_twice(spark, tmp_path):
    version_log = VersionLog(spark, str(tmp_path))
    for number in range(1, 12):
        base = version_log.current()
        version_log.commit(base, number=number)
        assert version_log.current() == {"number": number, "version": number}
    with pytest.raises(FileExistsError):
        version_log.commit(base, number=0)
