"""Spreadsheet workbooks (.xlsx) as a table: the first sheet of every file in a folder.

Files are read as binary on executors and each first sheet is decoded with
the standard library (an .xlsx file is a zip of XML parts), so a folder of
many workbooks is read in parallel.  A sheet is decoded row by row, so a task
holds the file and a few thousand of its rows.  The first row holds the column names;
cells come back as text and are cast to the requested schema, unparsable
values becoming NULL.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from itertools import islice
from typing import IO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}

# Rows handed to Spark at once.
_ROWS_AT_ONCE = 5_000


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def _elements(part: IO[bytes], tag: str) -> Iterator[ET.Element]:
    """The elements ``tag`` of an XML part one after the other; each is dropped once it was used."""
    parents = []
    for event, el in ET.iterparse(part, ("start", "end")):
        if event == "start":
            parents.append(el)
            continue
        parents.pop()
        if el.tag == f"{{{_NS['m']}}}{tag}":
            yield el
            parents[-1].remove(el)


def first_sheet_rows(data: bytes, sheet: int = 0) -> Iterator[list[str | None]]:
    """Rows of one sheet (by position) of an .xlsx file, as lists of cell text, read one at a time."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        sheets = wb.find("m:sheets", _NS)
        rid = list(sheets)[sheet].get(f"{{{_NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels if r.get("Id") == rid)
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as part:
                shared = [_text(si) for si in _elements(part, "si")]
        with z.open(path) as part:
            for row in _elements(part, "row"):
                cells: dict[int, str | None] = {}
                for c in row.findall("m:c", _NS):
                    kind, v = c.get("t"), c.find("m:v", _NS)
                    if kind == "s" and v is not None:
                        value = shared[int(v.text)]
                    elif kind == "inlineStr":
                        value = _text(c)
                    else:
                        value = v.text if v is not None else None
                    cells[_col_index(c.get("r"))] = value
                width = max(cells) + 1 if cells else 0
                yield [cells.get(i) for i in range(width)]


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType, sheet: int = 0,
                   glob: str = "*.xlsx") -> DataFrame:
    """The given sheet of every workbook under ``path``, cast to ``schema`` by header name."""
    names = schema.fieldNames()
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names] +
                               [T.StructField("_source", T.StringType())])

    def decode(batches):
        for pdf in batches:
            for file_path, content in zip(pdf["path"], pdf["content"]):
                rows = first_sheet_rows(bytes(content), sheet)
                header = [(h or "").strip() for h in next(rows, [])]
                pos = {h: i for i, h in enumerate(header)}
                while some := list(islice(rows, _ROWS_AT_ONCE)):
                    out = [[r[pos[n]] if n in pos and pos[n] < len(r) else None for n in names] + [file_path]
                           for r in some]
                    yield pd.DataFrame(out, columns=names + ["_source"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    text = files.mapInPandas(decode, text_schema)
    return text.select(*[cell_value(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def cell_value(text: F.Column, dtype: T.DataType) -> F.Column:
    """Cast cell text to ``dtype``; NULL when it does not parse.

    Spreadsheets store every number as a floating-point value, so an integer
    column may hold ``1462.0``: whole-valued numbers are accepted for integer
    types, fractional ones are not.
    """
    direct = text.try_cast(dtype)
    if not isinstance(dtype, _INTEGRAL):
        return direct
    as_decimal = text.try_cast("decimal(38,10)")
    whole = F.when(as_decimal == F.floor(as_decimal), as_decimal.try_cast(dtype))
    return F.coalesce(direct, whole)
