"""Read spreadsheet workbooks (.xlsx) of transactions in parallel on the executors.

Spark has no workbook source, so the folder is listed with the ``binaryFile``
source and each workbook is decoded inside a ``mapInArrow`` task: the first
sheet only, its first row as the header. Cells in the form that spreadsheet
programs write are taken apart column by column with Arrow, which is several
times faster than building XML elements; where a sheet holds anything else,
``xml.etree`` reads it cell by cell, with the same result. Headers are
normalised per workbook, so workbooks whose columns come in another order or
spelling still line up. Every cell is emitted as text (numbers in plain decimal
notation, date cells as ISO text) and the declared schema is applied afterwards
with the same lenient casts as any other feed. A workbook cannot be split, so
parallelism comes from the number of workbooks; each task holds one workbook at
a time, packed, and a few thousand of its rows.

The decoding runs in Python workers, so executors must be able to import
``tillroll``: install the package on them or ship it with ``--py-files``.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import islice
from xml.etree import ElementTree as ET

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.config import FEED_SCHEMA
from tillroll.operators.cleaning import conform_schema, header_collisions, normalize_name

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display dates or times (ECMA-376, part 1, 18.8.30).
BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}


#: What follows ``<c `` in a cell as spreadsheet programs write it: a value, a text without formatting or nothing.
#: With more groups, or with a choice that needs looking ahead, matching takes several times longer.
PLAIN_CELL = r'^r="(?P<column>[A-Z]+)[0-9]+"(?P<opening>[^<]*)(?:<(?P<inner>v|is><t[^<>]*)>(?P<value>[^<]*)</(?:v|t></is)></c>\s*)?$'
#: The ``opening`` and ``inner`` of such a cell.
PLAIN_FORM = re.compile(r'(?: s="([0-9]+)")?(?: t="([A-Za-z]+)")?(?:/>\s*<|><(v|is><t(?: xml:space="preserve")?))')
#: What follows ``<si>`` in a shared string without formatting.
PLAIN_STRING = r'^<t(?: xml:space="preserve")?>(?P<text>[^<]*)</t></si>\s*(?:</sst>\s*)?$'
PLAIN_ROW = r"^\s*<row(?: [^<>]*[^/<>])?>\s*$"
#: Comments, CDATA, numbered characters and carriage returns, which only an XML parser reads right.
NOT_PLAIN = (b"<!", b"<?", b"&#", b"\r")
PIECE_BYTES = 4_000_000


def _unescaped(texts: pa.Array) -> pa.Array:
    if not pc.any(pc.match_substring(texts, "&")).as_py():
        return texts
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")):
        texts = pc.replace_substring(texts, entity, char)
    return texts


def _is_utf8(head: bytes) -> bool:
    """Whether an XML file that starts with ``head`` is in UTF-8, with no comments so far."""
    return b"<!" not in head and not re.search(rb"encoding=.(?!utf-8)", head, re.IGNORECASE)


def _is_date_format(code: str) -> bool:
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return bool(re.search(r"[dmyhs]", stripped, re.IGNORECASE))


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _plain_number(text: str) -> str:
    value = float(text)
    if value.is_integer() and abs(value) < 1e16:
        return str(int(value))
    shown = repr(value)
    return format(Decimal(shown), "f") if "e" in shown or "E" in shown else shown


def _serial_to_text(text: str, date1904: bool) -> str:
    epoch = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    moment = epoch + dt.timedelta(milliseconds=round(float(text) * 86_400_000))
    if moment.time() == dt.time(0):
        return moment.strftime("%Y-%m-%d")
    if moment.microsecond:
        return moment.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{MAIN}t"))


def _first_sheet_path(zf: zipfile.ZipFile) -> tuple[str, bool]:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = book.find(f"{MAIN}workbookPr")
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    sheet = book.find(f"{MAIN}sheets/{MAIN}sheet")
    rid = sheet.get(f"{REL}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{PKG_REL}Relationship") if r.get("Id") == rid)
    target = target.lstrip("/")
    return (target if target.startswith("xl/") else f"xl/{target}"), date1904


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    xml = zf.read("xl/sharedStrings.xml")
    head, _, items = xml.partition(b"<si>")
    if _is_utf8(head) and not any(mark in items for mark in NOT_PLAIN):
        texts = pc.extract_regex(pc.split_pattern(pa.array([items], pa.string()), "<si>").flatten(), PLAIN_STRING)
        if not texts.null_count:
            return _unescaped(texts.field("text")).to_pylist()
    return [_text_of(si) for si in ET.fromstring(xml).iter(f"{MAIN}si")]


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in root.iter(f"{MAIN}numFmt")}
    xfs = root.find(f"{MAIN}cellXfs")
    styles = set()
    for i, xf in enumerate(xfs if xfs is not None else []):
        fmt = int(xf.get("numFmtId", "0"))
        if fmt in BUILTIN_DATE_FORMATS or (fmt in custom and _is_date_format(custom[fmt])):
            styles.add(i)
    return styles


@dataclass(frozen=True)
class _Workbook:
    """An open workbook: the path of its first sheet and what the cells there refer to."""

    zf: zipfile.ZipFile
    sheet: str
    date1904: bool
    strings: list[str]
    date_styles: set[int]

    def shown(self, kind: str, style: str, value: str) -> str:
        """A cell's value as text, for all kinds but inline and shared strings."""
        if kind in ("str", "e"):
            return value
        if kind == "b":
            return "true" if value == "1" else "false"
        if int(style or 0) in self.date_styles:
            return _serial_to_text(value, self.date1904)
        return _plain_number(value)


def _open_workbook(content) -> _Workbook:
    zf = zipfile.ZipFile(io.BytesIO(content))
    sheet, date1904 = _first_sheet_path(zf)
    return _Workbook(zf, sheet, date1904, _shared_strings(zf), _date_styles(zf))


def _element_rows(book: _Workbook) -> Iterator[list[str | None]]:
    """Every row of the sheet as text, None for empty cells, whatever way the XML is written."""
    with book.zf.open(book.sheet) as fh:
        for _event, row in ET.iterparse(fh):
            if row.tag != f"{MAIN}row":
                continue
            values: dict[int, str | None] = {}
            for pos, c in enumerate(row.iter(f"{MAIN}c")):
                ref = c.get("r")
                idx = _column_index(ref) if ref else pos
                kind = c.get("t", "n")
                v = c.find(f"{MAIN}v")
                if kind == "inlineStr":
                    node = c.find(f"{MAIN}is")
                    values[idx] = _text_of(node) if node is not None else ""
                elif v is None or v.text is None:
                    values[idx] = None
                elif kind == "s":
                    values[idx] = book.strings[int(v.text)]
                else:
                    values[idx] = book.shown(kind, c.get("s", ""), v.text)
            yield [values.get(i) for i in range(max(values) + 1 if values else 0)]
            row.clear()


def _plain_columns(xml: bytes, book: _Workbook, strings: pa.Array) -> tuple[int, list[pa.Array]] | None:
    """Number of rows in ``xml`` and their columns as text, or None if a row or cell is not in the plain form."""
    if any(mark in xml for mark in NOT_PLAIN):
        return None
    rows = pc.split_pattern(pa.array([xml], pa.string()), "</row>").flatten()[:-1]
    parts = pc.split_pattern(rows, "<c ")
    row_of, parts = pc.list_parent_indices(parts).to_numpy(), parts.flatten()
    opens = np.diff(row_of, prepend=-1) > 0
    cells = pc.extract_regex(parts.filter(pa.array(~opens)), PLAIN_CELL)
    if cells.null_count or not pc.all(pc.match_substring_regex(parts.filter(pa.array(opens)), PLAIN_ROW)).as_py():
        return None
    column, opening, inner, value = cells.flatten()
    forms = pc.binary_join_element_wise(opening, inner, "<").dictionary_encode()
    found = [PLAIN_FORM.fullmatch(form) for form in forms.dictionary.to_pylist()]
    # Texts stand in ``is``, all else in ``v``.
    if not all(f and (f[3] is None or (f[3] == "v") != (f[2] == "inlineStr")) for f in found):
        return None
    form_of = forms.indices.to_numpy()
    # Where each cell's text stands in the pool of inline texts, shared strings and other values; -1 for empty cells.
    inline, shared = (np.array([f[2] == kind for f in found], dtype=bool)[form_of] for kind in ("inlineStr", "s"))
    filled = pc.not_equal(value, "").to_numpy(zero_copy_only=False)
    at = np.where(inline, np.arange(len(cells)), -1)
    shared &= filled
    numbers = value.filter(pa.array(shared)).cast(pa.int64()).to_numpy()
    if numbers.max(initial=-1) >= len(strings):
        return None
    at[shared] = len(cells) + numbers
    others = pa.array(filled & ~inline & ~shared)
    seen = pc.binary_join_element_wise(forms.indices.filter(others).cast(pa.string()), value.filter(others), " ").dictionary_encode()
    at[others.to_numpy(zero_copy_only=False)] = len(cells) + len(strings) + seen.indices.to_numpy()
    keys = [key.split(" ", 1) for key in _unescaped(seen.dictionary).to_pylist()]
    shown = [book.shown(found[int(form)][2] or "n", found[int(form)][1] or "", text) for form, text in keys]
    pool = pa.concat_arrays([_unescaped(value), strings, pa.array(shown, pa.string())])
    letters = column.dictionary_encode()
    places = np.array([_column_index(c) for c in letters.dictionary.to_pylist()], dtype=np.int64)
    grid = np.full((places.max(initial=-1) + 1, len(rows)), -1)
    grid[places[letters.indices.to_numpy()], row_of[~opens]] = at
    return len(rows), [pool.take(pa.array(line, mask=line < 0)) for line in grid]


def _row_columns(rows: list[list[str | None]]) -> tuple[int, list[pa.Array]]:
    width = max(map(len, rows), default=0)
    return len(rows), [pa.array([r[i] if i < len(r) else None for r in rows], pa.string()) for i in range(width)]


def _sheet_columns(book: _Workbook) -> Iterator[tuple[int, list[pa.Array]]]:
    """The sheet in pieces of some thousand rows: their number and their columns as text."""
    done, rest, strings = 0, b"", pa.array(book.strings, pa.string())
    with book.zf.open(book.sheet) as fh:
        head, found, rest = fh.read(PIECE_BYTES).partition(b"<sheetData>")
        plain = bool(found) and _is_utf8(head)
        while plain:
            more = fh.read(PIECE_BYTES)
            rows, end, after = rest.rpartition(b"</row>")
            if end:
                piece = _plain_columns(rows + end, book, strings)
                if piece is None:
                    break
                yield piece
                done += piece[0]
                rest = after
            if re.match(rb"\s*</sheetData>", rest):
                return
            if not more:
                break
            rest += more
    # The rest of a sheet that is written in another way.
    others = islice(_element_rows(book), done, None)
    while rows := list(islice(others, 5000)):
        yield _row_columns(rows)


def decode_workbook(content: bytes) -> tuple[list[str], list[list[str | None]]]:
    """Header and data rows (as text, None for empty cells) of a workbook's first sheet."""
    rows = list(_element_rows(_open_workbook(content)))
    return ([h if h is not None else "" for h in rows[0]], rows[1:]) if rows else ([], [])


def _header_positions(path: str, first: list[str | None]) -> dict[str, int]:
    while first and first[-1] is None:
        first.pop()
    header = [h if h is not None else "" for h in first]
    clashes = header_collisions(header)
    if clashes:
        one, other, norm = clashes[0]
        raise ValueError(f"{path}: headers {one!r} and {other!r} both normalise to {norm!r}")
    return {normalize_name(h): i for i, h in enumerate(header)}


def _decoder(columns: list[str]):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                position = None
                for count, cells in _sheet_columns(_open_workbook(content.as_buffer())):
                    if position is None:
                        position = _header_positions(path.as_py(), [c[0].as_py() for c in cells])
                        count, cells = count - 1, [c[1:] for c in cells]
                    place = [position.get(c, len(cells)) for c in columns]
                    out = [cells[i] if i < len(cells) else pa.nulls(count, pa.string()) for i in place]
                    yield pa.RecordBatch.from_arrays([pa.repeat(path.cast(pa.string()), count), *out], ["source_file", *columns])

    return decode


def read_workbooks(
    spark: SparkSession, path: str, schema: T.StructType = FEED_SCHEMA, glob: str = "*.xlsx"
) -> DataFrame:
    """Every data row of every workbook below ``path``, typed by ``schema``, with its ``source_file``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "content")
    )
    columns = schema.fieldNames()
    text_schema = T.StructType([T.StructField("source_file", T.StringType())] + [T.StructField(c, T.StringType()) for c in columns])
    cells = files.mapInArrow(_decoder(columns), text_schema)
    # Undeclared columns (here source_file) pass through conforming untouched.
    return conform_schema(cells, schema).select("source_file", *columns)
