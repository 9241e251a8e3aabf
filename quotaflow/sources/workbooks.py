"""Scanning spreadsheet workbooks (.xlsx) into the cell grid.

``scan_workbooks`` lists the files with Spark's ``binaryFile`` source and
parses each one on an executor: a workbook is a zip of XML parts and is not
splittable, so one file is one unit of work, and no content passes through
the driver.  Rows leave the parser in small batches, so a worker holds one
compressed file, its shared strings and ``KEPT_BYTES`` of rows, whatever their number.

Each sheet row with content becomes ``(file, file_seq, sheet, row_no, cells)``.
The cells reach from the first column to the last one with content, each with
its text and kind (number, text, date, bool or empty); gaps are empty cells.

A file that cannot be read, in whole or in part, yields a single row with row
number 0, null sheet and null cells: no row leaves before its file is read through,
so that no part of a damaged upload is taken for all of it.  Until then the rows wait
in memory or, if they are many, in a temporary file of the worker.  A single
cell that makes no sense, such as an impossible date, keeps its raw text and has
the kind ``unreadable``.  ``unreadable_parts`` lists both.
"""

from __future__ import annotations

import datetime as dt
import io
import pickle
import re
import tempfile
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.sources.store import stage

ROWS_AT_ONCE = 1000
KEPT_BYTES = 32 << 20
GRID_SCHEMA = "file string, file_seq int, sheet string, row_no int, cells array<struct<text:string,kind:string>>"

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Built-in number formats that display dates (ECMA-376 part 1, 18.8.30).
DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
EXCEL_EPOCH = dt.datetime(1899, 12, 30)


def _tag(name: str) -> str:
    return f"{{{NS['m']}}}{name}"


# Looked up for every cell, where a path with a prefix would take most of the time.
_CELL, _VALUE, _INLINE, _PIECE, _RUN = map(_tag, ("c", "v", "is", "t", "r"))
_EMPTY = {"text": None, "kind": "empty"}


@lru_cache(1 << 15)
def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _elements(book: zipfile.ZipFile, part: str, inside: str, tag: str) -> Iterator[ElementTree.Element]:
    """The ``tag`` elements of a part as they are read; each is dropped from its parent ``inside`` afterwards."""
    parent, inside, tag = None, _tag(inside), _tag(tag)
    with book.open(part) as stream:
        for event, element in ElementTree.iterparse(stream, ("start", "end")):
            name = element.tag
            if name == tag and event == "end":
                yield element
                if parent is not None:
                    parent.clear()
            elif name == inside and event == "start":
                parent = element


def _text(item: ElementTree.Element) -> str:
    """The text of a string item or its formatted pieces, without reading aids."""
    pieces = item.findall(_PIECE)
    for run in item.findall(_RUN):
        pieces += run.findall(_PIECE)
    return "".join(piece.text or "" for piece in pieces)


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    return [_text(item) for item in _elements(book, "xl/sharedStrings.xml", "sst", "si")]


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ElementTree.fromstring(zf.read("xl/styles.xml"))
    custom = {
        int(f.get("numFmtId")) for f in root.findall("m:numFmts/m:numFmt", NS)
        if re.search(r"[dmy]", re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode", "").lower()))
    }
    xfs = root.findall("m:cellXfs/m:xf", NS)
    return {i for i, xf in enumerate(xfs) if int(xf.get("numFmtId", "0")) in DATE_FORMAT_IDS | custom}


def _sheet_part(zf: zipfile.ZipFile, sheet: str | None) -> tuple[str, str]:
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    sheets = book.findall("m:sheets/m:sheet", NS)
    view = book.find("m:bookViews/m:workbookView", NS)
    if sheet is None:
        chosen = sheets[int(view.get("activeTab", "0")) if view is not None else 0]
    else:
        chosen = next(s for s in sheets if s.get("name") == sheet)
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    rid = chosen.get(f"{{{NS['r']}}}id")
    target = next(r.get("Target") for r in rels.findall("pr:Relationship", NS) if r.get("Id") == rid)
    target = target.lstrip("/")
    return chosen.get("name"), target if target.startswith("xl/") else f"xl/{target}"


def _date_text(serial: str) -> str:
    """A stored day number, with the time of day as its fraction, to the second."""
    stamp = EXCEL_EPOCH + dt.timedelta(seconds=round(float(serial) * 86400))
    return stamp.date().isoformat() if stamp.time() == dt.time() else stamp.isoformat(sep=" ")


def _cell(c: ElementTree.Element, strings: list[str], date_styles: set[int]) -> tuple[str | None, str]:
    kind = c.get("t", "n")
    v = c.find(_VALUE)
    if kind == "inlineStr":
        item = c.find(_INLINE)
        return ("" if item is None else _text(item)), "text"
    if v is None or v.text is None:
        return None, "empty"
    if kind == "s":
        return strings[int(v.text)], "text"
    if kind == "b":
        return ("TRUE" if v.text == "1" else "FALSE"), "bool"
    if kind in ("str", "e"):
        return v.text, "text"
    try:
        if int(c.get("s", "0")) in date_styles:
            return _date_text(v.text), "date"
        float(v.text)
    except (ValueError, OverflowError):
        return v.text, "unreadable"
    return v.text, "number"


def sheet_rows(book: zipfile.ZipFile, part: str, strings: list[str], date_styles: set[int]) -> Iterator[tuple[int, list[dict]]]:
    """(row_no, cells) of each row with content; a row without a number follows the one before."""
    row_no = 0
    for row in _elements(book, part, "sheetData", "row"):
        row_no = int(row.get("r", row_no + 1))
        cells: list[dict] = []
        length = 0
        for c in row.findall(_CELL):
            place = c.get("r")
            index = _col_index(place.rstrip("0123456789")) if place else len(cells)
            cells.extend([_EMPTY] * (index - len(cells)))
            text, kind = _cell(c, strings, date_styles)
            cells.append({"text": text, "kind": kind} if text else _EMPTY)
            length = len(cells) if text else length
        if length:
            yield row_no, cells[:length]


def _scan(path: str, content: bytes, sheet: str | None) -> Iterator[list[tuple]]:
    """The rows (file, sheet, row_no, cells) of a workbook's active or named sheet in batches, or one row that reports the file."""
    with tempfile.SpooledTemporaryFile(KEPT_BYTES) as kept:
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as book:
                strings, dates = _shared_strings(book), _date_styles(book)
                name, part = _sheet_part(book, sheet)
                rows = ((path, name, row_no, cells) for row_no, cells in sheet_rows(book, part, strings, dates))
                while some := list(islice(rows, ROWS_AT_ONCE)):
                    pickle.dump(some, kept, pickle.HIGHEST_PROTOCOL)
        except (zipfile.BadZipFile, ElementTree.ParseError, LookupError, StopIteration, ValueError, TypeError, AttributeError, NotImplementedError, RuntimeError, EOFError, zlib.error):
            yield [(path, None, 0, None)]
            return
        end = kept.tell()
        kept.seek(0)
        while kept.tell() < end:
            yield pickle.load(kept)


def _parse_files(sheet: str | None) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for path, seq, content in zip(files["path"], files["file_seq"], files["content"], strict=True):
                for rows in _scan(path, bytes(content), sheet):
                    batch = pd.DataFrame(rows, columns=["file", "sheet", "row_no", "cells"])
                    batch.insert(1, "file_seq", int(seq))
                    yield batch

    return parse


def _numbered(paths: DataFrame) -> DataFrame:
    """Paths numbered from 0 in their order.

    The paths are sorted in ranges, and each range counts from the sizes of
    those before it: only these sizes are ever in one place.
    """
    number = F.monotonically_increasing_id()
    ranges = paths.repartitionByRange("path").sortWithinPartitions("path").select("path", F.shiftright(number, 33).alias("range"), number.bitwiseAND(F.lit((1 << 33) - 1)).alias("place"))
    ranges = stage(ranges, "workbook_paths")
    sizes = dict(sorted(tuple(row) for row in ranges.groupBy("range").count().collect()))
    starts = list(zip(sizes, accumulate(sizes.values(), initial=0)))
    starts = paths.sparkSession.createDataFrame(starts, "range long, start long")
    return ranges.join(starts, "range").select("path", (F.col("start") + F.col("place")).cast("int").alias("file_seq"))


def scan_workbooks(spark: SparkSession, paths: str | list[str], sheet: str | None = None, glob: str = "*.xlsx") -> DataFrame:
    """The cell grid of every workbook under ``paths``; ``file_seq`` numbers files in path order."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(paths)
    numbered = files.select("path", "content").join(_numbered(files.select("path")), "path")
    return numbered.select("path", "file_seq", "content").mapInPandas(_parse_files(sheet), GRID_SCHEMA)


def unreadable_parts(grid: DataFrame) -> DataFrame:
    """What a scan could not read: (file, file_seq, row_no, column, text), with null column and text for a whole file."""
    whole = grid.where("cells is null").select("file", "file_seq", "row_no", F.lit(None).cast("int").alias("column"), F.lit(None).cast("string").alias("text"))
    cells = grid.select("file", "file_seq", "row_no", F.posexplode("cells").alias("at", "cell")).where("cell.kind = 'unreadable'")
    return whole.unionByName(cells.select("file", "file_seq", "row_no", (F.col("at") + 1).alias("column"), "cell.text"))
