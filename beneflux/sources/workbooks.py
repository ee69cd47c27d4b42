"""XLSX workbooks written by tasks, one for each group of rows."""

from __future__ import annotations

import os
import re
import uuid
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from itertools import chain, groupby
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OFFICE = "http://schemas.openxmlformats.org"
_HEAD = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
_SHEET_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
# The parts that every workbook with one sheet has, by their names in the archive.
_PARTS = {
    "[Content_Types].xml": f'<Types xmlns="{_OFFICE}/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    f'<Override PartName="/xl/workbook.xml" ContentType="{_SHEET_TYPE}.sheet.main+xml"/>'
    f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_SHEET_TYPE}.worksheet+xml"/></Types>',
    "_rels/.rels": f'<Relationships xmlns="{_OFFICE}/package/2006/relationships"><Relationship Id="rId1" '
    f'Type="{_OFFICE}/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/></Relationships>',
    "xl/workbook.xml": f'<workbook xmlns="{_OFFICE}/spreadsheetml/2006/main" xmlns:r="{_OFFICE}/officeDocument/2006/relationships">'
    '<sheets><sheet name="Dados" sheetId="1" r:id="rId1"/></sheets></workbook>',
    "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_OFFICE}/package/2006/relationships"><Relationship Id="rId1" '
    f'Type="{_OFFICE}/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
}


def _cell(value: object) -> str:
    if value is None:
        return "<c/>"
    if isinstance(value, (int, float, Decimal)):
        return f"<c><v>{value}</v></c>"
    text = escape(str(value), {"\t": "&#9;", "\n": "&#10;", "\r": "&#13;"})
    return f'<c t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def write_workbook(path: str, headers: tuple[str, ...], rows: Iterator[tuple]) -> int:
    """Write one workbook row by row and return its number of rows; it appears under its name once it is whole."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    part, number = f"{path}.{uuid.uuid4().hex[:8]}.part", 0
    with zipfile.ZipFile(part, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in _PARTS.items():
            archive.writestr(name, _HEAD + text)
        with archive.open("xl/worksheets/sheet1.xml", "w", force_zip64=True) as sheet:
            sheet.write(f'{_HEAD}<worksheet xmlns="{_OFFICE}/spreadsheetml/2006/main"><sheetData>'.encode())
            for number, row in enumerate(chain([headers], rows)):
                sheet.write(f'<row r="{number + 1}">{"".join(map(_cell, row))}</row>'.encode())
            sheet.write(b"</sheetData></worksheet>")
    os.replace(part, path)
    return number


def write_workbooks(df: DataFrame, name: str, folder: str, headers: tuple[str, ...]) -> DataFrame:
    """Write one workbook for each value of the column ``name``, a path below ``folder``; returns (workbook, rows).

    ``folder`` has to be mounted on all machines.  Rows are streamed, so a
    workbook may be larger than memory; its rows come in any order.
    """
    root = re.sub("^file:(//)?", "", folder)
    if not root.startswith("/"):
        raise ValueError(f"workbooks can't be written to {folder!r}; it has to be a mounted folder")
    columns = [c for c in df.columns if c != name]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(row.values()) for batch in batches for row in batch.to_pylist())
        for workbook, own in groupby(rows, key=lambda row: row[0]):
            number = write_workbook(f"{root}/{workbook.lstrip('/')}", headers, (row[1:] for row in own))
            yield pa.RecordBatch.from_arrays([pa.array([workbook]), pa.array([number], pa.int64())], names=["workbook", "rows"])

    dealt = df.select(F.col(name), *columns).repartition(name).sortWithinPartitions(name)
    written = dealt.mapInArrow(write, "workbook string, rows long").collect()  # a row for each workbook
    return df.sparkSession.createDataFrame(written, "workbook string, rows long")
