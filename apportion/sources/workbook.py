"""Spreadsheet workbooks (.xlsx) as a Spark source.

Supply sheets arrive as one workbook per reporting body.  A folder of
workbooks is read with Spark's ``binaryFile`` source, one workbook per row,
and each workbook is decoded inside an executor task, so decoding runs in
parallel across files and nothing passes through the driver.  One workbook must fit in a task's memory.

The decoder reads the Office Open XML parts directly: the workbook's sheet
list and relationships, shared strings and the rows of the named sheet.  It
understands shared, inline and formula strings, numbers and booleans, and
skips empty cells.  The first row holds the headers; they are cleaned to
lower snake case and matched by name to the caller's schema.  A schema column
missing from a workbook is null.
"""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

import apportion
from apportion.functions.headers import unique_headers

# The decoder runs on executors; shipping this package's code with the task
# means executors need only PyArrow, not an installed copy of the library.
cloudpickle.register_pickle_by_value(apportion)

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# A character by its four hexadecimal digits; halves of surrogate pairs stay as written.
_CODED = re.compile(r"_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _text(node) -> str:
    """Text of a cell; characters that workbooks store as codes, such as ``_x000D_``, are restored."""
    text = "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))
    return _CODED.sub(lambda found: chr(int(found[1], 16)), text)


def _sheet_part(book: zipfile.ZipFile, sheet: str) -> str | None:
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    rel_id = None
    for node in workbook.iter(f"{_MAIN}sheet"):
        if node.get("name") == sheet:
            rel_id = node.get(f"{_REL}id")
    if rel_id is None:
        return None
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return None


def read_sheet_rows(content: bytes, sheet: str) -> list[list[object]] | None:
    """Rows of a named sheet as lists of cell values (None for empty cells); None without that sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        part = _sheet_part(book, sheet)
        if part is None:
            return None
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            strings = ET.fromstring(book.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in strings.iter(f"{_MAIN}si")]
        rows = []
        for row in ET.fromstring(book.read(part)).iter(f"{_MAIN}row"):
            cells: dict[int, object] = {}
            for cell in row.iter(f"{_MAIN}c"):
                kind = cell.get("t", "n")
                value_node = cell.find(f"{_MAIN}v")
                if kind == "inlineStr":
                    value = _text(cell.find(f"{_MAIN}is"))
                elif value_node is None or value_node.text is None:
                    continue
                elif kind == "s":
                    value = shared[int(value_node.text)]
                elif kind == "b":
                    value = value_node.text == "1"
                elif kind in ("str", "e"):
                    value = value_node.text
                else:
                    number = float(value_node.text)
                    value = int(number) if number.is_integer() else number
                cells[_column_index(cell.get("r"))] = value
            width = max(cells) + 1 if cells else 0
            rows.append([cells.get(i) for i in range(width)])
        return rows


def _typed(value: object, kind: T.DataType) -> object:
    """A cell as the column's type; ValueError if the cell doesn't hold such a value."""
    if value is None:
        return None
    if isinstance(kind, (T.LongType, T.IntegerType)):
        if isinstance(value, str) or value != int(value):
            raise ValueError(value)
        return int(value)
    if isinstance(kind, T.DoubleType):
        if isinstance(value, str):
            raise ValueError(value)
        return float(value)
    return str(value) if isinstance(kind, T.StringType) else value


def _sheet_records(name: str, content: bytes, sheet: str, schema: T.StructType) -> Iterator[tuple]:
    """(workbook, problem, row values) for every row and every problem of a workbook."""
    nothing = dict.fromkeys(schema.names)
    rows = read_sheet_rows(content, sheet)
    if rows is None:
        yield name, f"no sheet named {sheet!r}", nothing
        return
    headers = unique_headers([str(h) if h is not None else "" for h in rows[0]] if rows else [])
    position = {h: i for i, h in enumerate(headers)}
    for number, row in enumerate(rows[1:], start=2):
        record = dict(nothing)
        for field in schema.fields:
            i = position.get(field.name, len(row))
            value = row[i] if i < len(row) else None
            try:
                record[field.name] = _typed(value, field.dataType)
            except ValueError:
                yield name, f"row {number}, {field.name}: {value!r} doesn't fit a number column", nothing
        yield name, None, record


def decode_workbooks(files: DataFrame, sheet: str, schema: T.StructType) -> DataFrame:
    """Rows and problems of the named sheet of every workbook in a (path, content) table.

    Returns ``workbook``, ``problem`` and ``record``.  A sheet row has no
    problem.  A workbook without the sheet, and each cell whose text doesn't
    fit a number column, give a row with a problem and an empty record; such
    a cell is null in its own record.
    """
    out = T.StructType([T.StructField("workbook", T.StringType()), T.StructField("problem", T.StringType()),
                        T.StructField("record", schema)])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                columns = list(zip(*_sheet_records(path, content.as_py(), sheet, schema))) or [(), (), ()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, field.type) for values, field in zip(columns, arrow)], schema=arrow)

    arrow = to_arrow_schema(out)
    return files.select("path", "content").mapInArrow(decode, out)


def workbook_files(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Every workbook in ``folder``: path and content."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").load(folder).select("path", "content"))


def read_workbook_sheet(spark: SparkSession, folder: str, sheet: str, schema: T.StructType,
                        pattern: str = "*.xlsx") -> DataFrame:
    """One table from the named sheet of every workbook in ``folder``.

    A workbook without the sheet ends the read with an error, so none is
    left out unnoticed; :func:`decode_workbooks` reports it instead.
    """
    decoded = decode_workbooks(workbook_files(spark, folder, pattern), sheet, schema)
    missing = F.raise_error(F.concat("workbook", F.lit(": "), "problem"))
    whole = F.when(F.col("problem").startswith("no sheet"), missing.cast("boolean")).otherwise(F.col("problem").isNull())
    return decoded.where(whole).select("record.*")
