"""Census workbooks (.xlsx) decoded on executors into sheet rows.

Spark has no spreadsheet source.  Workbooks are read as binary files and each
is decoded by one task with ``zipfile`` and ``xml.etree`` (shared strings,
inline strings, numbers, booleans and skipped cells), giving one row per sheet
row with its cells as text.  The census layout (title rows, a header row,
data, footer rows) is then applied with DataFrame operations, to each workbook
by its own header.  Workbooks that cannot be read are set aside with a reason.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHEET_ROWS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("sheet_row", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
        T.StructField("reason", T.StringType()),
    ]
)
# What a cut-off, damaged or encrypted file raises while it is decoded.
_UNREADABLE = (zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, LookupError, ValueError, TypeError,
               AttributeError, RuntimeError)

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_name(zf: zipfile.ZipFile) -> str:
    """Path of the workbook's first sheet inside the archive."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get(_REL_NS) if first is not None else None
    if rid and "xl/_rels/workbook.xml.rels" in zf.namelist():
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for rel in rels:
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def decode_first_sheet(content: bytes) -> list[tuple[int, list[str | None]]]:
    """(row number, cells) of the first sheet, cells as text with None for empty cells."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        sheet = ET.fromstring(zf.read(_first_sheet_name(zf)))
    rows = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        values: dict[int, str | None] = {}
        next_col = 0
        for cell in row.findall("m:c", _NS):
            ref = cell.get("r")
            col = _column_index(_CELL_REF.match(ref).group(1)) if ref else next_col
            next_col = col + 1
            kind = cell.get("t")
            v = cell.find("m:v", _NS)
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                node = cell.find("m:is", _NS)
                value = _text(node) if node is not None else None
            elif kind == "b" and v is not None:
                value = "TRUE" if v.text == "1" else "FALSE"
            else:
                value = v.text if v is not None else None
            values[col] = value
        width = max(values) + 1 if values else 0
        rows.append((int(row.get("r")), [values.get(i) for i in range(width)]))
    return rows


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                if not content:
                    raise ValueError("no content")
                out = [(path, sheet_row, cells, None) for sheet_row, cells in decode_first_sheet(bytes(content))]
                out = out or [(path, None, None, "the first sheet is empty")]
            except _UNREADABLE as error:
                out = [(path, None, None, f"{type(error).__name__}: {error}")]
            yield pd.DataFrame(out, columns=SHEET_ROWS.names).astype({"sheet_row": "Int64"})


def decode_workbooks(files: DataFrame) -> DataFrame:
    """One row per row of the first sheet of every workbook, given as ``path`` (any name of the file) and ``content``.

    A workbook that cannot be read gives one row with only its ``path`` and the ``reason``.
    """
    return files.select(F.col("path").cast("string"), "content").mapInPandas(_decode_batches, SHEET_ROWS)


def read_workbooks(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """The rows of :func:`decode_workbooks` for every workbook under ``path``."""
    return decode_workbooks(spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path))


def unusable_workbooks(sheet_rows: DataFrame, skip_top: int = 3) -> DataFrame:
    """``path`` and ``reason`` of the workbooks that :func:`census_sheet_rows` finds no rows in."""
    headed = F.max(F.coalesce(F.col("sheet_row") == skip_top + 1, F.lit(False)))
    files = sheet_rows.groupBy("path").agg(F.max("reason").alias("reason"), headed.alias("headed"))
    reason = F.coalesce("reason", F.when(~F.col("headed"), f"no header in row {skip_top + 1}"))
    return files.select("path", reason.alias("reason")).filter("reason is not null")


def census_sheet_rows(sheet_rows: DataFrame, skip_top: int = 3, skip_bottom: int = 2) -> DataFrame:
    """Census data rows: title rows and footer rows removed, cells named by their workbook's header row.

    Sheet row ``skip_top + 1`` is the header; the last ``skip_bottom`` sheet
    rows of each workbook are footers.  Header names become ``region``,
    ``province``, ``age_group`` and ``y<year>`` for year columns (headers
    holding a digit).  The result has the columns of all workbooks, years in
    order; a column that a workbook lacks is null in its rows.
    """
    header_row = skip_top + 1
    headers = sheet_rows.filter(F.col("sheet_row") == header_row).select("path", F.col("cells").alias("header"))
    # Headers repeat from workbook to workbook, so there are few different cells.
    titles = headers.select(F.posexplode("header").alias("place", "title")).groupBy("title").agg(F.min("place").alias("place"))
    named: dict[str, list[str]] = {}
    for r in titles.filter("title is not null").orderBy("place", "title").collect():
        named.setdefault(_census_name(r.title), []).append(r.title)
    years = sorted((n for n in named if _is_year(n)), key=lambda n: int(n[1:]))
    last = sheet_rows.groupBy("path").agg(F.max("sheet_row").alias("last_row"))
    data = sheet_rows.join(last, "path").join(headers, "path").filter(
        (F.col("sheet_row") > header_row) & (F.col("sheet_row") <= F.col("last_row") - skip_bottom)
    )
    cols = [F.col("path"), F.col("sheet_row").alias("row_no")]
    for name in [*(n for n in named if not _is_year(n)), *years]:
        cell = F.coalesce(*[_cell_under(title) for title in named[name]])
        cols.append((cell.try_cast("double") if _is_year(name) else cell).alias(name))
    return data.select(*cols)


def _cell_under(title: str) -> F.Column:
    place = F.array_position("header", F.lit(title)).cast("int")
    return F.when(place > 0, F.get("cells", place - 1))


def _is_year(name: str) -> bool:
    return name.startswith("y") and name[1:].isdigit()


def _census_name(header: str) -> str:
    h = header.strip()
    digits = "".join(re.findall(r"\d", h))
    if digits:
        return f"y{digits}"
    return re.sub(r"\W+", "_", h.lower()).strip("_")
