"""Sinks and sources round-trip exactly: CSV, run exports, JDBC ranges, workbooks."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType

from starweave.plans import spend as sp
from starweave.sources.files import write_run_export
from starweave.sources.workbook import read_workbook_folder
from tests.conftest import tables


def test_spend_csv_round_trip(spark, scratch):
    raw = sp.read_spend_records(spark, tables())
    back = sp.clean_and_export(spark, raw, os.path.join(scratch, "spend_csv"))
    clean = sp.clean_spend(raw)
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0
    header = next(f for f in os.listdir(os.path.join(scratch, "spend_csv")) if f.endswith(".csv"))
    with open(os.path.join(scratch, "spend_csv", header), encoding="utf-8") as fh:
        assert fh.readline().strip() == ",".join(sp.RAW_COLUMNS)


def test_run_export_keeps_other_runs(spark, scratch):
    # Made-up identifier and instant for the export.
    row = spark.createDataFrame([("id-0001", "2024-01-01T00:00:00Z")], "student_id string, created_at_utc string")
    first = write_run_export(row, scratch, "student", "id-0001", "20240101T000000")
    write_run_export(row, scratch, "student", "id-0001", "20240102T000000")
    write_run_export(row, scratch, "student", "id-0001", "20240102T000000")
    assert spark.read.parquet(first).count() == 1
    assert spark.read.parquet(os.path.join(scratch, "student=id-0001")).count() == 2


def _tiny_workbook() -> bytes:
    # A made-up branch sheet with a shared string, an inline string, a gap and a date serial.
    sheet = ('<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
             '<sheetData><row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
             '<c r="C1" t="inlineStr"><is><t>qty</t></is></c></row>'
             '<row r="2"><c r="A2" s="1"><v>45366</v></c><c r="B2" t="s"><v>2</v></c><c r="C2"><v>2.5</v></c></row>'
             '<row r="4"><c r="C4"><v>7</v></c></row></sheetData></worksheet>')
    shared = ('<?xml version="1.0"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
              '<si><t>day</t></si><si><t>who</t></si><si><t>Ana</t></si></sst>')
    book = ('<?xml version="1.0"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
    rels = ('<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", shared)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    return buf.getvalue()


def test_workbook_reader_types_cells(spark, scratch):
    with open(os.path.join(scratch, "branch_a.xlsx"), "wb") as fh:
        fh.write(_tiny_workbook())
    schema = StructType([StructField("source_file", StringType()), StructField("sheet_row", IntegerType()),
                         StructField("day", DateType()), StructField("who", StringType()),
                         StructField("qty", DoubleType())])
    rows = sorted(tuple(r) for r in read_workbook_folder(spark, scratch, schema).collect())
    assert rows == [("branch_a.xlsx", 2, dt.date(2024, 3, 15), "Ana", 2.5), ("branch_a.xlsx", 4, None, None, 7.0)]


def test_published_star_is_queryable_by_name(spark, scratch):
    from starweave.plans import flights as fl
    stored = fl.load_star(spark, fl.read_flight_records(spark, tables("sf0.001")), scratch, database="flights_mart")
    n = spark.sql("SELECT count(*) FROM flights_mart.fact_flights").first()[0]
    assert n == stored["fact_flights"].count()
    assert spark.sql("SELECT count(*) FROM flights_mart.dim_airline").first()[0] == stored["dim_airline"].count()


def test_stamps_and_numeric_defaults(spark):
    from starweave.functions import number_or_default, run_id, utc_stamp_text
    df = spark.createDataFrame([(dt.datetime(2024, 1, 31, 8, 5, 0), 2.7, float("nan"))], "ts timestamp, a double, b double")
    row = df.select(utc_stamp_text("ts"), run_id("ts"), number_or_default("a", "int", 0),
                    number_or_default("b", "int", 0), number_or_default("b", "double")).first()
    assert tuple(row) == ("2024-01-31T08:05:00Z", "20240131T080500", 2, 0, None)
