"""Typed, permissive readers for the landing formats, on small files the tests write."""

from __future__ import annotations

import json
import os

from pitwall.sources import files
from pitwall.sources.landing import scan_batch
from pitwall.sources.schemas import CIRCUITS, CONSTRUCTORS, LAP_TIMES


def write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_binds_by_position_and_nulls_bad_values(spark, scratch):
    # Header names are deliberately out of order; the second row is short.
    path = write(f"{scratch}/c.csv", "name,circuitId,circuitRef\n"
                 "1,monza,Autodromo,Monza,Italy,45.6,9.28,\\N,http://x\n"
                 "2,spa\n")
    rows = files.scan_csv_header(spark, path, CIRCUITS).orderBy("circuitId").collect()
    assert rows[0].circuitId == 1 and rows[0].circuitRef == "monza" and rows[0].alt is None
    assert rows[0].name == "Autodromo"
    assert rows[1].circuitId == 2 and rows[1].name is None and rows[1].url is None


def test_csv_keeps_backslash_n_text_in_string_fields(spark, scratch):
    path = write(f"{scratch}/c.csv", "h\n3,\\N,n,l,c,1.0,2.0,5,u\n")
    row = files.scan_csv_header(spark, path, CIRCUITS).collect()[0]
    assert row.circuitRef == "\\N"


def test_headerless_csv_folder_reads_every_file(spark, scratch):
    write(f"{scratch}/laps/a.csv", "1,10,1,1,1:30.000,90000\n")
    write(f"{scratch}/laps/b.csv", "1,10,2,1,1:31.000,91000\n")
    assert files.scan_csv_folder(spark, f"{scratch}/laps", LAP_TIMES).count() == 2


def test_broken_json_line_becomes_all_null_row(spark, scratch):
    path = write(f"{scratch}/k.json", json.dumps({"constructorId": 1, "name": "A"}) + "\nnot json\n")
    rows = files.scan_json_lines(spark, path, CONSTRUCTORS).collect()
    assert len(rows) == 2
    assert sum(1 for r in rows if all(v is None for v in r)) == 1


def test_multiline_json_folder(spark, scratch):
    write(f"{scratch}/q/a.json", json.dumps([{"qualifyId": 1, "raceId": 1, "driverId": 1},
                                             {"qualifyId": 2, "raceId": 1, "driverId": 2}], indent=2))
    write(f"{scratch}/q/b.json", json.dumps([{"qualifyId": 3, "raceId": 2, "driverId": 1}], indent=2))
    from pitwall.sources.schemas import QUALIFYING
    assert files.scan_json_multiline_folder(spark, f"{scratch}/q", QUALIFYING).count() == 3


def test_constructor_ref_accepts_both_spellings(spark, scratch):
    write(f"{scratch}/2021-03-21/constructors.json",
          json.dumps({"constructorId": 1, "constructorRef": "alpha"}) + "\n"
          + json.dumps({"constructorId": 2, "constructorREF": "beta"}) + "\n")
    rows = scan_batch(spark, scratch, "2021-03-21", "constructors").orderBy("constructorId").collect()
    assert [r.constructorRef for r in rows] == ["alpha", "beta"]
    assert {r.file_date for r in rows} == {"2021-03-21"}
