"""Reading .xlsx workbooks into raw cells, one task per group of files.

An .xlsx file is a zip archive of XML parts and cannot be split, so files
are the unit of parallelism: `spark.read.format("binaryFile")` lists and
reads them, and `mapInPandas` decodes each file's sheets with `zipfile` and
`iterparse` into one row per non-empty cell, in the layout the cell
decoder (`sellerlens.sources.cells`) reads. Shared and inline strings,
booleans, errors and number formats are kept as written; serial dates stay
numbers (the workbook's 1904 flag is read separately).
"""

from __future__ import annotations

import io
import logging
import re
import sys
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree.ElementTree import iterparse

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.session import checkpoint_root
from sellerlens.sources.cells import serial_date

log = logging.getLogger(__name__)

# Decoding runs in Python workers; ship these functions with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_SCHEMA = (
    "path string, sheet string, row_num int, col_num int, cell_type string, number_format string, value string"
)
FLAG_SCHEMA = "path string, date1904 boolean"
FILE_CELL_SCHEMA = CELL_SCHEMA.replace("path string", "file_id long") + ", date1904 boolean, problem string"

# Decoded cells that a task holds before it hands them on.
CELLS_AT_A_TIME = 50_000

# Workbooks that one task decodes when they come as rows of a table.
FILES_A_TASK = 4

# Built-in number format codes by format ID, as listed in the Office Open XML standard.
BUILTIN_FORMATS = {
    0: "General", 1: "0", 2: "0.00", 3: "#,##0", 4: "#,##0.00", 9: "0%", 10: "0.00%", 11: "0.00E+00",
    12: "# ?/?", 13: "# ??/??", 14: "mm-dd-yy", 15: "d-mmm-yy", 16: "d-mmm", 17: "mmm-yy", 18: "h:mm AM/PM",
    19: "h:mm:ss AM/PM", 20: "h:mm", 21: "h:mm:ss", 22: "m/d/yy h:mm", 37: "#,##0 ;(#,##0)",
    38: "#,##0 ;[Red](#,##0)", 39: "#,##0.00;(#,##0.00)", 40: "#,##0.00;[Red](#,##0.00)", 45: "mm:ss",
    46: "[h]:mm:ss", 47: "mmss.0", 48: "##0.0E+0", 49: "@",
}

_NS = re.compile(r"^\{[^}]*\}")
_REF = re.compile(r"([A-Z]+)(\d+)")


def _tag(el) -> str:
    return _NS.sub("", el.tag)


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out, parts, phonetic = [], [], False
    for event, el in iterparse(z.open("xl/sharedStrings.xml"), events=("start", "end")):
        t = _tag(el)
        if t == "rPh":
            phonetic = event == "start"  # a reading aid, not part of the text
        elif event == "start" and t == "si":
            parts = []
        elif event == "end" and t == "t" and not phonetic:
            parts.append(el.text or "")
        elif event == "end" and t == "si":
            out.append("".join(parts))
            el.clear()
    return out


def _cell_formats(z: zipfile.ZipFile) -> list[str]:
    if "xl/styles.xml" not in z.namelist():
        return []
    custom, xfs, in_xfs = {}, [], False
    for event, el in iterparse(z.open("xl/styles.xml"), events=("start", "end")):
        t = _tag(el)
        if event == "start" and t == "cellXfs":
            in_xfs = True
        elif event == "end" and t == "cellXfs":
            in_xfs = False
        elif event == "start" and t == "numFmt":
            custom[int(el.get("numFmtId"))] = el.get("formatCode")
        elif event == "start" and t == "xf" and in_xfs:
            fid = int(el.get("numFmtId", "0"))
            xfs.append(custom.get(fid, BUILTIN_FORMATS.get(fid, "General")))
    return xfs


def _sheet_parts(z: zipfile.ZipFile) -> dict[str, str]:
    """Sheet name -> part path, from the workbook and its relationships."""
    rels = {}
    for _, el in iterparse(z.open("xl/_rels/workbook.xml.rels")):
        if _tag(el) == "Relationship":
            target = el.get("Target")
            rels[el.get("Id")] = target.lstrip("/") if target.startswith("/") else "xl/" + target
    sheets = {}
    for _, el in iterparse(z.open("xl/workbook.xml")):
        if _tag(el) == "sheet":
            rid = next(v for k, v in el.attrib.items() if k.endswith("}id") or k == "r:id")
            sheets[el.get("name")] = rels[rid]
    return sheets


def date1904(content: bytes) -> bool:
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        for _, el in iterparse(z.open("xl/workbook.xml")):
            if _tag(el) == "workbookPr":
                return el.get("date1904") in ("1", "true")
    return False


def workbook_cells(content: bytes, path: str, sheets: tuple[str, ...] | None = None) -> Iterator[tuple]:
    """(path, sheet, row, column, type, number format, text) for every non-empty cell."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        formats = _cell_formats(z)
        for name, part in _sheet_parts(z).items():
            if sheets and name not in sheets:
                continue
            row = column = 0
            ctype = style = value = None
            inline, phonetic = [], False
            for event, el in iterparse(z.open(part), events=("start", "end")):
                t = _tag(el)
                if t == "row":
                    if event == "start":  # positions may be left out where they follow on
                        row, column = int(el.get("r", row + 1)), 0
                    else:
                        el.clear()
                elif t == "rPh":
                    phonetic = event == "start"
                elif event == "start" and t == "c":
                    ctype, style, ref = el.get("t", "n"), el.get("s"), el.get("r")
                    column = _column_number(_REF.match(ref)[1]) if ref else column + 1
                    value, inline = None, []
                elif event == "end" and t == "v":
                    value = el.text
                elif event == "end" and t == "t" and ctype == "inlineStr" and not phonetic:
                    inline.append(el.text or "")
                elif event == "end" and t == "c":
                    if ctype == "inlineStr":
                        value = "".join(inline)
                    elif ctype == "s" and value is not None:
                        value = strings[int(value)]
                    if value is not None:
                        fmt = None
                        if ctype == "n":
                            fmt = formats[int(style)] if style is not None and int(style) < len(formats) else "General"
                        yield (path, name, row, column, "s" if ctype == "str" else ctype, fmt, value)
                    el.clear()


def _cells_of(batches, sheets):
    names = ["path", "sheet", "row_num", "col_num", "cell_type", "number_format", "value"]
    for pdf in batches:
        cells = (cell for path, content in zip(pdf["path"], pdf["content"]) for cell in workbook_cells(content, path, sheets))
        while rows := list(islice(cells, CELLS_AT_A_TIME)):
            yield pd.DataFrame(rows, columns=names)


def _checked_cells_of(batches):
    """Cells of all sheets of each file, or one row that says why the file can't be read.

    A file is read through before its first cell is handed on, so a broken one gives no cells.
    """
    names = [f.split()[0] for f in FILE_CELL_SCHEMA.split(", ")]
    for pdf in batches:
        for file_id, content in zip(pdf["file_id"], pdf["content"]):
            try:
                flag = date1904(content)
                for _ in workbook_cells(content, file_id):
                    pass
            except Exception as problem:  # damaged archives and sheets fail in many ways
                yield pd.DataFrame([(file_id, *[None] * 7, f"{type(problem).__name__}: {problem}")], columns=names)
                continue
            cells = workbook_cells(content, file_id)
            while rows := [(*cell, flag, None) for cell in islice(cells, CELLS_AT_A_TIME)]:
                yield pd.DataFrame(rows, columns=names)


def read_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells of all workbooks (file_id, content), and the files that can't be read (file_id, problem).

    Cells have the columns of `CELL_SCHEMA`, with file_id for the path, and the workbook's date1904 flag.
    """
    checkpoint_root(files.sparkSession)
    # A table of workbooks is small for Spark, which would read it in a task or two; decoding is the work here.
    tasks = -(-files.count() // FILES_A_TASK)
    found = files.select("file_id", "content").repartition(max(tasks, 1)).mapInPandas(_checked_cells_of, FILE_CELL_SCHEMA).checkpoint()
    return found.where("problem IS NULL").drop("problem"), found.where("problem IS NOT NULL").select("file_id", "problem")


def report_unreadable(unreadable: DataFrame) -> int:
    """Warns of each file that can't be read (the first hundred by name) and returns their number."""
    count = unreadable.count()
    for row in unreadable.orderBy("file_id").limit(100).collect() if count else []:
        log.warning("workbook file %s can't be read: %s", row.file_id, row.problem)
    if count > 100:
        log.warning("%d workbook files can't be read", count)
    return count


def typed_cells(cells: DataFrame) -> DataFrame:
    """(file_id, sheet, row_num, col_num, kind, value) of cells as `read_files` returns them.

    Kinds are text, number (as written in the file), boolean (true or false), error (its code) and date:
    a number whose format shows a date or time, as 'yyyy-MM-dd HH:mm:ss' to the nearest second.
    """
    # What the format shows as it stands (quoted, escaped, in brackets) says nothing about dates, but [h] counts hours.
    shown = F.regexp_replace(F.lower(F.split("number_format", ";")[0]), r'"[^"]*"|\\.|[_*].|\[(?!(h+|m+|s+)\])[^\]]*\]', "")
    moment = serial_date(F.col("value"), F.col("date1904"))
    is_date = (F.col("cell_type") == "n") & shown.rlike("[ymdhs]") & moment.isNotNull()
    kind = F.when(is_date, "date").when(F.col("cell_type") == "n", "number").when(F.col("cell_type") == "b", "boolean").when(
        F.col("cell_type") == "e", "error").otherwise("text")
    value = F.when(is_date, F.date_format(moment, "yyyy-MM-dd HH:mm:ss")).when(
        F.col("cell_type") == "b", F.when(F.col("value") == "1", "true").otherwise("false")).otherwise(F.col("value"))
    return cells.select("file_id", "sheet", "row_num", "col_num", kind.alias("kind"), value.alias("value"))


def _flags_of(batches):
    for pdf in batches:
        yield pd.DataFrame({"path": pdf["path"], "date1904": [date1904(c) for c in pdf["content"]]})


def read_workbooks(spark: SparkSession, pattern: str, sheets: tuple[str, ...] | None = ("Sales", "Product")) -> tuple[DataFrame, DataFrame]:
    """Cells of every workbook matching `pattern`, and each workbook's date-system flag.

    Files are read in parallel; each task decodes whole files.
    """
    files = spark.read.format("binaryFile").load(pattern).select("path", "content")
    cells = files.mapInPandas(lambda it: _cells_of(it, sheets), CELL_SCHEMA)
    flags = files.mapInPandas(_flags_of, FLAG_SCHEMA)
    return cells, flags
