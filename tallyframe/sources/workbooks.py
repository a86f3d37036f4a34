"""Spreadsheet workbooks (.xlsx), read in parallel across files.

There is no workbook data source in Spark.  Files are loaded with the ``binaryFile`` source
and each task decodes its workbooks with ``zipfile`` and ``xml.etree`` (an .xlsx file is a
zip archive of XML parts): it finds the sheet through the workbook's relationships, resolves
shared strings, places cells by their reference (skipped cells stay empty), and emits one
record per sheet row as text cells together with each cell's kind (``n`` number, ``s``
text, ``b`` boolean).  The first row is the header.  Types are inferred with a Spark
aggregate in which any text cell keeps a column a string (``sources.typing``).  A workbook
must fit in a task's memory; parallelism comes from having many workbooks.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import shared_root
from tallyframe.sources.typing import infer_types, safe_names, typed_columns
from tallyframe.tables.catalog import stage

# Functions of this module run inside Python workers; ship them by value so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
RECORD_SCHEMA = "path string, row long, cells array<string>, kinds array<string>"
BATCH_ROWS = 10_000

_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(_q("t")))


def _sheet_part(book: zipfile.ZipFile, sheet: str | None) -> str:
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    sheets = workbook.find(_q("sheets"))
    chosen = None
    for node in sheets:
        if sheet is None or node.get("name") == sheet:
            chosen = node
            break
    if chosen is None:
        raise ValueError(f"no sheet named {sheet}")
    rel_id = chosen.get(f"{{{REL_NS}}}id")
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{{{PKG_REL_NS}}}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
    raise ValueError(f"sheet relationship {rel_id} not found")


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ET.fromstring(book.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(_q("si"))]


def _rows(book: zipfile.ZipFile, sheet: str | None) -> Iterator[tuple[int, list, list]]:
    shared = _shared_strings(book)
    with book.open(_sheet_part(book, sheet)) as part:
        for event, node in ET.iterparse(part, events=("start", "end")):
            if node.tag == _q("sheetData") and event == "start":
                sheet_data = node
            if node.tag != _q("row") or event == "start":
                continue
            cells: dict[int, tuple[str, str]] = {}
            for c in node.iter(_q("c")):
                kind = c.get("t", "n")
                value = c.find(_q("v"))
                if kind == "inlineStr":
                    cells[_column_index(c.get("r"))] = (_text_of(c.find(_q("is"))), "s")
                    continue
                if value is None or value.text is None:
                    continue
                text = value.text
                if kind == "s":
                    text = shared[int(text)]
                elif kind == "b":
                    text = "true" if text.strip() == "1" else "false"
                elif kind in ("str", "e", "d"):
                    kind = "s"
                cells[_column_index(c.get("r"))] = (text, kind)
            width = max(cells) + 1 if cells else 0
            yield (
                int(node.get("r")),
                [cells.get(i, (None, None))[0] for i in range(width)],
                [cells.get(i, (None, None))[1] for i in range(width)],
            )
            # or else an empty element of every row stays until the end
            sheet_data.clear()


def _decoder(sheet: str | None):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as book:
                    rows = []
                    for row, cells, kinds in _rows(book, sheet):
                        rows.append((path, row, cells, kinds))
                        if len(rows) >= BATCH_ROWS:
                            yield pd.DataFrame(rows, columns=["path", "row", "cells", "kinds"])
                            rows = []
                    if rows:
                        yield pd.DataFrame(rows, columns=["path", "row", "cells", "kinds"])

    return decode


def workbook_records(
    spark: SparkSession, folder: str, sheet: str | None = None, pattern: str = "*.xlsx"
) -> DataFrame:
    """Every sheet row of every workbook in ``folder`` as ``(path, row, cells, kinds)``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )
    return files.mapInPandas(_decoder(sheet), RECORD_SCHEMA)


def read_workbooks(
    spark: SparkSession, folder: str, sheet: str | None = None, clean_names: bool = True
) -> DataFrame:
    """One typed row per sheet row (below the header) of every workbook in ``folder``.

    With ``clean_names`` every space in a header name becomes an underscore; names that then
    collide are an error.
    """
    # decoded once; the header, type-inference and final passes read the staged rows
    records = stage(spark, workbook_records(spark, folder, sheet), shared_root(spark))
    first = records.groupBy("path").agg(F.min("row").alias("row"))
    header_rows = records.join(first, ["path", "row"]).select("cells").distinct().collect()
    if len(header_rows) != 1:
        raise ValueError(f"workbooks disagree on their header: {[r.cells for r in header_rows]}")
    header = list(header_rows[0].cells)
    names = safe_names(header) if clean_names else header
    body = records.join(first, ["path", "row"], "left_anti")
    types = infer_types(body, len(names), kinds="kinds")
    return body.select(*typed_columns(names, types))
