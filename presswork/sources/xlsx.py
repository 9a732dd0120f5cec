"""Spreadsheet export: one Office Open XML workbook per shard, written by the
executors, with a header row and no index column.

Cells hold inline strings or numbers, so no shared-string table has to be built for a
whole workbook, and rows are written as they arrive; a null is an absent cell. A cell
takes 32,767 characters: longer text goes on in the second sheet, whose rows name the
row and column that they continue. Characters that XML can't carry are written in the
format's own ``_x0000_`` notation.

An export is a snapshot folder that counts once it is complete, and replaces the one before.
Workbooks go through Arrow's file systems, so local, HDFS and object-store paths work.
"""

from __future__ import annotations

import io
import json
import re
import tempfile
import zipfile
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import BinaryIO
from xml.sax.saxutils import escape, unescape

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswork.sources import commits
from presswork.sources.sinks import new_snapshot

MAX_SHEET_ROWS = 1_048_575
ROWS_PER_WORKBOOK = 50_000
MAX_CELL_CHARS = 32_767
# What a task has in memory of a sheet that it reads, and of the rows that it passes on.
BLOCK_CHARS = 1 << 20
ROWS_AT_ONCE = 500
SHEETS = ("Sheet1", "Continued")
# What XML can't carry or would change, and underscores that would read as the notation for it.
_SPECIAL = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
_NOTED = re.compile("_x([0-9A-Fa-f]{4})_")
_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG = "http://schemas.openxmlformats.org/package/2006/relationships"
_MIME = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'


def _each_sheet(part: str) -> str:
    return "".join(part.format(n=n, name=name) for n, name in enumerate(SHEETS, start=1))


_PARTS = {
    "[Content_Types].xml": (
        f'{_XML}<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_MIME}.sheet.main+xml"/>'
        + _each_sheet(f'<Override PartName="/xl/worksheets/sheet{{n}}.xml" ContentType="{_MIME}.worksheet+xml"/>')
        + '</Types>'),
    "_rels/.rels": (
        f'{_XML}<Relationships xmlns="{_PKG}">'
        f'<Relationship Id="rId1" Type="{_REL}/officeDocument" Target="xl/workbook.xml"/></Relationships>'),
    "xl/workbook.xml": (
        f'{_XML}<workbook xmlns="{_NS}" xmlns:r="{_REL}"><sheets>'
        + _each_sheet('<sheet name="{name}" sheetId="{n}" r:id="rId{n}"/>') + '</sheets></workbook>'),
    "xl/_rels/workbook.xml.rels": (
        f'{_XML}<Relationships xmlns="{_PKG}">'
        + _each_sheet(f'<Relationship Id="rId{{n}}" Type="{_REL}/worksheet" Target="worksheets/sheet{{n}}.xml"/>')
        + '</Relationships>'),
}


_SHEET_START, _SHEET_END = f'{_XML}<worksheet xmlns="{_NS}"><sheetData>'.encode(), b"</sheetData></worksheet>"


def _letter(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _row(number: int, values: Iterable) -> str:
    cells = []
    for i, v in enumerate(values):
        ref = f"{_letter(i)}{number}"
        if v is None or v != v:
            continue
        if isinstance(v, str):
            text = escape(_SPECIAL.sub(lambda m: f"_x{ord(m[0]):04X}_", v))
            cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>')
        else:
            cells.append(f'<c r="{ref}"><v>{int(v) if float(v).is_integer() else v}</v></c>')
    return f'<row r="{number}">{"".join(cells)}</row>'


def _pieces(text: str) -> list[str]:
    """The text in pieces that fit a cell, which counts characters beyond U+FFFF twice."""
    size = MAX_CELL_CHARS if max(text, default="") <= "\uffff" else MAX_CELL_CHARS // 2
    return [text[i:i + size] for i in range(0, len(text), size)] or [""]


class Workbook:
    """A workbook that is written to the open file ``target`` row by row, below a header."""

    def __init__(self, target, columns: list[str]):
        self.columns, self.count, self.more = columns, 0, 1
        self.zip, self.continued = zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED), tempfile.TemporaryFile()
        for name, content in _PARTS.items():
            self.zip.writestr(name, content)
        self.sheet = self.zip.open("xl/worksheets/sheet1.xml", "w", force_zip64=True)
        self.sheet.write(_SHEET_START + _row(1, columns).encode())

    def add(self, row: Iterable) -> None:
        self.count += 1
        cells = []
        for column, value in zip(self.columns, row):
            if isinstance(value, str) and len(value) > MAX_CELL_CHARS // 2:
                value, *rest = _pieces(value)
                for piece in rest:
                    self.more += 1
                    self.continued.write(_row(self.more, [self.count + 1, column, piece]).encode())
            cells.append(value)
        self.sheet.write(_row(self.count + 1, cells).encode())

    def close(self) -> None:
        self.sheet.write(_SHEET_END)
        self.sheet.close()
        self.continued.seek(0)
        with self.zip.open("xl/worksheets/sheet2.xml", "w", force_zip64=True) as sheet:
            sheet.write(_SHEET_START + _row(1, ["row", "column", "text"]).encode())
            while block := self.continued.read(1 << 20):
                sheet.write(block)
            sheet.write(_SHEET_END)
        self.continued.close()
        self.zip.close()


_ROW = re.compile(r'<row r="(\d+)">(.*?)</row>', re.S)
_CELL = re.compile(r'<c r="([A-Z]+)\d+"( t="inlineStr")?>(?:<is><t[^>]*>(.*?)</t></is>|<v>(.*?)</v>)</c>', re.S)


def _sheet_rows(zf: zipfile.ZipFile, name: str) -> Iterator[tuple[int, dict[str, object]]]:
    """Each row's number, and its values by column letter. One block of the sheet is in memory at a time."""
    def value(is_text, text, number):
        if is_text:
            return _NOTED.sub(lambda m: chr(int(m[1], 16)), unescape(text))
        return int(number) if re.fullmatch(r"-?\d+", number) else float(number)

    with io.TextIOWrapper(zf.open(f"xl/worksheets/{name}.xml"), "utf-8", newline="") as sheet:
        held = ""
        while block := sheet.read(BLOCK_CHARS):
            held, end = held + block, 0
            for row in _ROW.finditer(held):
                yield int(row[1]), {col: value(*cell) for col, *cell in _CELL.findall(row[2])}
                end = row.end()
            held = held[end:]


def workbook_rows(file: BinaryIO) -> Iterator[dict[str, object]]:
    """The rows of an open workbook written by ``Workbook``, one by one, each with all columns of the header."""
    with zipfile.ZipFile(file) as zf:
        rows, continued = _sheet_rows(zf, "sheet1"), _sheet_rows(zf, "sheet2")
        columns = {name: letter for letter, name in next(rows)[1].items()}
        next(continued)
        _, more = next(continued, (0, None))
        for number, row in rows:
            while more and more["A"] == number:
                row[columns[more["B"]]] += more["C"]
                _, more = next(continued, (0, None))
            yield {name: row.get(letter) for name, letter in columns.items()}


def export_xlsx(df: DataFrame, out: str, order_by: list[str], rows_per_workbook: int = ROWS_PER_WORKBOOK) -> str:
    """Write the non-key columns of ``df`` as workbooks of at most
    ``rows_per_workbook`` rows, in ``order_by`` order, in place of those that ``out``
    had. Returns the folder written. The ``order_by`` columns are not exported."""
    from presswork.sources.documents import Output, write_documents

    if not 0 < rows_per_workbook <= MAX_SHEET_ROWS:
        raise ValueError("rows_per_workbook must be between 1 and 1,048,575")
    # A range of the order for each workbook, in no more tasks than the configured shuffle width.
    tasks = min(-(-df.count() // rows_per_workbook), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = df.repartitionByRange(max(1, tasks), *order_by).sortWithinPartitions(*order_by)
    folder = new_snapshot(out)
    write_documents(ranged.select(*[c for c in df.columns if c not in order_by]), [Output("xlsx", folder, rows_per_workbook)])
    return folder


def read_xlsx(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Rows of every workbook of the newest export to ``folder``, parsed on the executors."""
    struct = T._parse_datatype_string(schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, inner = fs.FileSystem.from_uri(path)
                with files.open_input_file(inner) as file:
                    rows = enumerate(workbook_rows(file))
                    while some := list(islice(rows, ROWS_AT_ONCE)):
                        yield pa.RecordBatch.from_pydict({
                            "path": [path] * len(some), "_row": pa.array([i for i, _ in some], pa.int32()),
                            "r": [json.dumps(row, ensure_ascii=False) for _, row in some]})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(commits.folders(spark, folder)[-1])
    parsed = files.select("path").mapInArrow(parse, "path string, _row int, r string")
    return parsed.withColumn("r", F.from_json("r", struct)).select("path", "_row", *[F.col(f"r.{f.name}").alias(f.name) for f in struct])
