"""Spreadsheet workbooks (.xlsx) as raw text rows.

A folder of workbooks is listed with Spark's ``binaryFile`` source and each
file is decoded inside an executor task by ``mapInArrow``.  A workbook is a
zip archive and cannot be split, so parallelism comes from the number of
files; Spark never splits one file across tasks.  Cells are returned as the
stored text (shared strings, inline strings, or the cached value of other
cells), without trimming, number or date conversion or formula evaluation.
"""

from __future__ import annotations

import io
import itertools
import posixpath
import re
import zipfile
from collections.abc import Iterator
from typing import IO
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.schemas import WORKBOOK_COLUMNS, WORKBOOK_HEADERS

SCAN_SCHEMA = "path string, file_name string, sheet_name string, row_num int, cells map<string,string>"
_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_ARROW_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("file_name", pa.string()),
        ("sheet_name", pa.string()),
        ("row_num", pa.int32()),
        ("cells", pa.map_(pa.string(), pa.string())),
    ]
)
_CHUNK = 4096
TASKS_PER_CORE = 16
_ROW, _CELL, _VALUE, _INLINE, _T = (_MAIN + tag for tag in ("row", "c", "v", "is", "t"))

# The usual form of a sheet: its start, the start of a row, and a cell with a value, a
# cell without one, or anything else.
_PIECE = 1 << 16
_PLAIN_HEAD = re.compile(rb'<\?xml version="1.0" encoding="(?i:utf-8)"[^>]*>\s*<worksheet xmlns="%b"[^!]*' % re.escape(_MAIN[1:-1].encode()))
_PLAIN_ROW = re.compile(r'<row r="(\d+)"(?: [\w:.]+="[^"<]*")*>')
_PLAIN_CELL = re.compile(
    r'<c r="([A-Z]+)\d+"(?: s="\d+")?(?:(?: t="(?:(s)|str|n|b|e|d)")?>(?:<f>[^<]*</f>)?<v>| t="inlineStr"><is><t(?: xml:space="preserve")?>)([^<\r]*)(?:</v>|</t></is>)</c>'
    r'|<c r="[A-Z]+\d+"(?: s="\d+")?/>|(.)', re.DOTALL
)


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        else:
            break
    return n


def _text_of(node: ET.Element) -> str:
    """Text of a shared or inline string item: plain ``<t>`` or the runs of
    rich text, leaving out phonetic hints."""
    if len(node) == 1 and node[0].tag == _T:
        return node[0].text or ""
    parts = []
    for child in node:
        if child.tag == _T:
            parts.append(child.text or "")
        elif child.tag == _MAIN + "r":
            for t in child.iter(_T):
                parts.append(t.text or "")
    return "".join(parts)


def _sheets(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, archive member) in workbook order."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(_PKG_REL + "Relationship")}
    out = []
    for sheet in wb.iter(_MAIN + "sheet"):
        target = targets[sheet.get(_REL + "id")]
        member = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((sheet.get("name"), member))
    return out


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    strings = []
    with zf.open("xl/sharedStrings.xml") as f:
        for _, elem in ET.iterparse(f):
            if elem.tag == _MAIN + "si":
                strings.append(_text_of(elem))
                elem.clear()
    return strings


def _cell_text(cell: ET.Element, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(_INLINE)
        return _text_of(node) if node is not None else None
    v = cell.find(_VALUE)
    if v is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    return v.text or ""


def _any_rows(source: IO[bytes], shared: list[str]) -> Iterator[tuple[int, dict[int, str]]]:
    """The rows of a sheet in any form."""
    last_row = 0
    columns: dict[str, int] = {}
    for _, row in ET.iterparse(source):
        if row.tag != _ROW:
            continue
        last_row = int(row.get("r") or last_row + 1)
        cells: dict[int, str] = {}
        col = 0
        for c in row.iter(_CELL):
            ref = c.get("r")
            if ref:
                letters = ref.rstrip("0123456789")
                col = columns.get(letters) or columns.setdefault(letters, _column_index(letters))
            else:
                col += 1
            text = _cell_text(c, shared)
            if text is not None:
                cells[col] = text
        row.clear()
        yield last_row, cells


def _plain_rows(source: IO[bytes], shared: list[str]) -> Iterator[tuple[int, dict[int, str]] | None]:
    """The rows of a sheet in the form that spreadsheet programs usually write, read
    without building a tree, which takes most of the time otherwise.  Stops before the
    first row in another form; a final None says that there was none."""
    columns: dict[str, int] = {}
    head, found, rest = source.read(_PIECE).partition(b"<sheetData>")
    if not found or not _PLAIN_HEAD.fullmatch(head):
        return
    while not rest.startswith(b"</sheetData>"):
        piece = source.read(_PIECE)
        *rows, rest = (rest + piece).split(b"</row>")
        for row in rows:
            whole = row.decode()
            start = _PLAIN_ROW.match(whole)
            if not start:
                return
            cells = {}
            for letters, is_shared, text, other in _PLAIN_CELL.findall(whole, start.end()):
                if other:
                    return
                if not letters:
                    continue
                if is_shared:
                    text = shared[int(text)]
                elif "&" in text:
                    text = ET.fromstring(f"<t>{text}</t>").text or ""
                cells[columns.get(letters) or columns.setdefault(letters, _column_index(letters))] = text
            yield int(start[1]), cells
        if not piece and not rest.startswith(b"</sheetData>"):
            return
    yield None


def _sheet_rows(zf: zipfile.ZipFile, member: str, shared: list[str]) -> Iterator[tuple[int, dict[int, str]]]:
    """(row number, {column number: text}) of every row of a sheet."""
    done = 0
    with zf.open(member) as f:
        for row in _plain_rows(f, shared):
            if row is None:
                return
            yield row
            done += 1
    with zf.open(member) as f:
        yield from itertools.islice(_any_rows(f, shared), done, None)


def read_workbook(content: bytes) -> Iterator[tuple[str, int, dict[str, str]]]:
    """Yield (sheet name, data row number, {header: text}) for every data row
    of every sheet; the first row of a sheet is its header."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = _shared_strings(zf)
        for sheet_name, member in _sheets(zf):
            rows = _sheet_rows(zf, member, shared)
            header_row, header = next(rows, (0, {}))
            for r, cells in rows:
                yield sheet_name, r - header_row, {header[i]: t for i, t in cells.items() if i in header}


def _scan(path: str) -> Iterator[pa.RecordBatch]:
    rows = read_workbook(_open(path))
    while chunk := list(itertools.islice(rows, _CHUNK)):
        yield _emit(path, chunk)


def _emit(path: str, rows: list[tuple[str, int, dict[str, str]]]) -> pa.RecordBatch:
    n = len(rows)
    ends = itertools.accumulate((len(cells) for _, _, cells in rows), initial=0)
    names = pa.array([name for _, _, cells in rows for name in cells], pa.string())
    texts = pa.array([text for _, _, cells in rows for text in cells.values()], pa.string())
    return pa.RecordBatch.from_arrays(
        [
            pa.array([path] * n, pa.string()),
            pa.array([posixpath.basename(path)] * n, pa.string()),
            pa.array([sheet for sheet, _, _ in rows], pa.string()),
            pa.array([row_num for _, row_num, _ in rows], pa.int32()),
            pa.MapArray.from_arrays(pa.array(ends, pa.int32()), names, texts),
        ],
        schema=_ARROW_SCHEMA,
    )


def _open(path: str) -> bytes:
    """The bytes of one file, read inside the task through Arrow's file
    systems (local, HDFS, S3 or GCS URIs)."""
    from urllib.parse import quote, urlsplit

    from pyarrow import fs

    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        filesystem, inner = fs.LocalFileSystem(), local
    else:
        # Listed paths are not percent-encoded; Arrow needs a valid URI.
        parts = urlsplit(path)
        filesystem, inner = fs.FileSystem.from_uri(f"{parts.scheme}://{parts.netloc}{quote(parts.path)}")
    with filesystem.open_input_stream(inner) as f:
        return f.read()


def _scan_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            yield from _scan(path)


def scan_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """Every data row of every sheet of every workbook in ``folder``:
    file_name, sheet_name, row_num (1-based after the header) and the cells
    by header name.

    The scan reads only the file listing (the content column is pruned); the
    listing is dealt out to tasks by path, and each task opens and decodes its own
    workbooks, so they are decoded in parallel without shipping their bytes through a
    shuffle.
    """
    listing = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(folder)
    return scan_listed(listing.select("path"))


def scan_listed(paths: DataFrame, keep_path: bool = False) -> DataFrame:
    """Decode the workbooks named in ``paths`` (a ``path`` column), one file
    per task, or a few where there are many more files than cores."""
    tasks = min(paths.count(), TASKS_PER_CORE * paths.sparkSession.sparkContext.defaultParallelism)
    dealt = paths.select("path").repartitionByRange(max(tasks, 1), "path")
    scanned = dealt.mapInArrow(_scan_paths, SCAN_SCHEMA)
    return scanned if keep_path else scanned.drop("path")


def workbook_rows(scanned: DataFrame) -> DataFrame:
    """Scanned rows with the known match columns pulled out by header name
    (a missing column or empty cell reads as NULL)."""
    cells = [F.nullif(F.try_element_at(F.col("cells"), F.lit(h)), F.lit("")).alias(c) for h, c in zip(WORKBOOK_HEADERS, WORKBOOK_COLUMNS)]
    return scanned.select("file_name", "sheet_name", "row_num", *cells)
