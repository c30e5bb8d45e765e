"""Folders of spreadsheet workbooks (.xlsx), decoded on the executors.

Spark lists the folder as binary files; each task receives whole files and
decodes them with ``zipfile`` and ``xml.etree`` (no workbook library is
needed): shared and inline strings, numbers, booleans, sparse cells and date
serial numbers.  Each file is read whole, once, and its sheet is parsed as a
stream.  A sheet's first row is the header; every later row becomes one output
row carrying the file name and its row number on the sheet.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StructType

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_EPOCH = dt.date(1899, 12, 30)  # day 0 of spreadsheet date serials (1900 system)
_CELL = re.compile(r"([A-Z]+)([0-9]+)")
#: Sheet rows that are turned into a frame at once.
ROWS_AT_ONCE = 10_000


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def sheet_path(z: zipfile.ZipFile, name: str | None = None) -> str:
    """Where the workbook keeps the sheet called ``name``, or its first one.

    The workbook lists its sheets with a relation each, and the relation names
    the part; neither the order of the sheets nor the parts' names matter.
    """
    sheets = ElementTree.fromstring(z.read("xl/workbook.xml")).findall("m:sheets/m:sheet", _NS)
    relation = next((sheet.get(_REL) for sheet in sheets if name in (None, sheet.get("name"))), None)
    for rel in ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels")):
        if relation is not None and rel.get("Id") == relation:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise LookupError(f"no sheet {name!r}" if name else "no sheets")


def _elements(z: zipfile.ZipFile, part: str, tag: str) -> Iterator[ElementTree.Element]:
    """The elements called ``tag`` one after another; each is let go before the next is read."""
    with z.open(part) as stream:
        parents = []
        for event, element in ElementTree.iterparse(stream, ("start", "end")):
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if element.tag == f"{{{_NS['m']}}}{tag}":
                yield element
                parents[-1].remove(element)


def sheet_rows(z: zipfile.ZipFile, name: str | None = None) -> Iterator[tuple[int, dict[int, object]]]:
    """Row number and {column index: raw value} of every row of a sheet, read as a stream."""
    shared = [_text(item) for item in _elements(z, "xl/sharedStrings.xml", "si")] if "xl/sharedStrings.xml" in z.namelist() else []
    for row in _elements(z, sheet_path(z, name), "row"):
        cells = {}
        for pos, cell in enumerate(row.findall("m:c", _NS)):
            ref, kind, found = cell.get("r"), cell.get("t", "n"), cell.find("m:v", _NS)
            column = _column_index(_CELL.match(ref).group(1)) if ref else pos
            if kind == "inlineStr":
                cells[column] = _text(cell.find("m:is", _NS))
            elif found is not None and found.text is not None:
                value = found.text
                cells[column] = (shared[int(value)] if kind == "s" else value if kind in ("str", "e")
                                 else value == "1" if kind == "b" else float(value))
        yield int(row.get("r")), cells


def _convert(value, kind):
    if value is None or value == "":
        return None
    if isinstance(kind, DateType):
        if isinstance(value, float):
            return _EPOCH + dt.timedelta(days=int(value))
        return dt.date.fromisoformat(str(value)[:10])
    if isinstance(kind, DoubleType):
        return float(value)
    if isinstance(kind, (IntegerType, LongType)):
        return int(float(value))
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    return str(value)


def _frame(rows: list[tuple[int, dict[int, object]]], where: dict[str, int], workbook: str, schema: StructType,
           file_column: str, row_column: str) -> pd.DataFrame:
    columns = {}
    for f in schema.fields:
        if f.name in (file_column, row_column):
            columns[f.name] = [workbook if f.name == file_column else number for number, _ in rows]
        else:
            place = where.get(f.name)
            columns[f.name] = [_convert(cells.get(place), f.dataType) for _, cells in rows]
    frame = pd.DataFrame(columns, columns=schema.names)
    for f in schema.fields:
        if isinstance(f.dataType, (IntegerType, LongType)):
            frame[f.name] = frame[f.name].astype("Int64")
    return frame


def decode_workbooks(files: Iterator[pd.DataFrame], schema: StructType, file_column: str,
                     row_column: str, sheet: str | None = None) -> Iterator[pd.DataFrame]:
    """mapInPandas body: whole binary files in, typed sheet rows out, some thousand at a time."""
    for batch in files:
        for path, content in zip(batch["path"], batch["content"]):
            workbook = path.rsplit("/", 1)[-1]
            with zipfile.ZipFile(io.BytesIO(content)) as z:
                try:
                    rows = sheet_rows(z, sheet)
                    _, header = next(rows, (0, {}))
                except LookupError as err:
                    raise ValueError(f"{workbook}: {err.args[0]}") from err
                where = {str(name): place for place, name in header.items()}
                while part := list(islice(rows, ROWS_AT_ONCE)):
                    yield _frame(part, where, workbook, schema, file_column, row_column)


def read_workbook_folder(spark: SparkSession, folder: str, schema: StructType, file_column: str = "source_file",
                         row_column: str = "sheet_row", sheet: str | None = None) -> DataFrame:
    """Typed rows of one sheet of every ``*.xlsx`` workbook in ``folder``.

    ``schema`` names the output columns: the file and row columns plus the
    sheet's header names with the type each should take.  ``sheet`` names the
    sheet, wherever it stands; a workbook without it stops the job with its
    name.  By default the first sheet is read.
    """
    # Ship this module's code with the task, so executors need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    return files.mapInPandas(lambda it: decode_workbooks(it, schema, file_column, row_column, sheet), schema)
