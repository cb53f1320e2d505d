"""Executor-side XLSX parsing: unzip each workbook and stream the cell values of its first sheet.

This module imports nothing from its package so that it can be pickled by value for executors.
"""

from __future__ import annotations

import io
import posixpath
import re
import zlib
from collections.abc import Iterator
from decimal import Decimal
from itertools import chain
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pyarrow as pa

SHEET_ROW = pa.schema(
    {
        "file_path": pa.string(),
        "row_no": pa.int32(),
        "header": pa.list_(pa.string()),
        "fields": pa.list_(pa.string()),
        "types": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)

# (row number, cell values, cell types)
Row = tuple[int, tuple, tuple]

_EMPTY_HEADER: Row = (1, (), ())
_BATCH_ROWS = 10_000
_MAX_COLUMNS = 16_384
_DAMAGE = (
    ArithmeticError,
    BadZipFile,
    EOFError,
    ElementTree.ParseError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
    zlib.error,
)
# Control characters, and underscores that could be mistaken for an escape, are stored as _xHHHH_.
_ESCAPE = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")


def _iter_elements(
    archive: ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _unescape(code: re.Match) -> str:
    return chr(int(code[1], 16))


def _extract_text(element: ElementTree.Element) -> str:
    """Extract plain or rich text, ignoring phonetic hints."""
    fragments = []
    for child in element:
        tag = child.tag.rpartition("}")[2]
        if tag in ("t", "v"):
            fragments.append(_ESCAPE.sub(_unescape, child.text or ""))
        elif tag in ("is", "r"):
            fragments.append(_extract_text(child))
    return "".join(fragments)


def _parse_cell(
    cell: ElementTree.Element, shared_strings: list[str]
) -> tuple[str, str]:
    cell_type = cell.get("t", "n")
    raw_value = _extract_text(cell)
    if raw_value and cell_type == "s":
        return shared_strings[int(raw_value)], "text"
    if raw_value and cell_type == "b":
        return "TRUE" if raw_value in ("1", "true") else "FALSE", "boolean"
    if raw_value and cell_type == "n":
        if raw_value.isdigit():
            return str(int(raw_value)), "number"
        return format(Decimal(repr(float(raw_value) + 0.0)).normalize(), "f"), "number"
    return raw_value, "text"


def _column_index(address: str) -> int:
    column_no = 0
    for letter in address.rstrip("0123456789"):
        column_no = column_no * 26 + int(letter, 36) - 9
    if not 0 < column_no <= _MAX_COLUMNS:
        raise ValueError(f"no such cell: {address}")
    return column_no - 1


def _find_first_sheet(archive: ZipFile) -> tuple[str, list[str]]:
    """Return the archive path of the first sheet in workbook order, and the shared strings."""
    parts_by_id, shared_strings = {}, []
    for relationship in _iter_elements(
        archive, "xl/_rels/workbook.xml.rels", "Relationship"
    ):
        part = posixpath.normpath(posixpath.join("/xl", relationship.attrib["Target"]))[
            1:
        ]
        parts_by_id[relationship.attrib["Id"]] = part
        if (
            relationship.attrib["Type"].endswith("/sharedStrings")
            and part in archive.namelist()
        ):
            shared_strings = [
                _extract_text(item) for item in _iter_elements(archive, part, "si")
            ]
    relationship_ids = [
        value
        for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet")
        for name, value in sheet.items()
        if name.endswith("}id")
    ]
    return parts_by_id[relationship_ids[0]], shared_strings


def _iter_sheet_rows(workbook: bytes) -> Iterator[Row]:
    """Yield the non-empty rows of the first sheet."""
    row_no = 0
    with ZipFile(io.BytesIO(workbook)) as archive:
        part, shared_strings = _find_first_sheet(archive)
        for row in _iter_elements(archive, part, "row"):
            row_no, index, cells = int(row.get("r", row_no + 1)), -1, {}
            for cell in row:
                index = (
                    _column_index(cell.attrib["r"]) if "r" in cell.attrib else index + 1
                )
                value, cell_type = _parse_cell(cell, shared_strings)
                if value:
                    cells[index] = value, cell_type
            if cells:
                dense_cells = [
                    cells.get(i, (None, None)) for i in range(max(cells) + 1)
                ]
                yield row_no, *zip(*dense_cells)


def _read_validated_rows(workbook: bytes) -> tuple[tuple, Iterator[Row]]:
    """Return the header and rows after verifying that the entire sheet can be parsed.

    Large sheets are parsed a second time rather than buffered in memory. Rows are deduplicated by
    row number, keeping the last occurrence.
    """
    header_row = _EMPTY_HEADER
    buffer = []
    last_positions = {}
    for position, row in enumerate(_iter_sheet_rows(workbook)):
        if row[0] == 1:
            header_row = row
        else:
            last_positions[row[0]] = position
        if position <= _BATCH_ROWS:
            buffer.append(row)
    rows = buffer if len(buffer) <= _BATCH_ROWS else _iter_sheet_rows(workbook)
    data_rows = (
        row
        for position, row in enumerate(rows)
        if last_positions.get(row[0]) == position
    )
    return header_row[1], chain([header_row], data_rows)


def read_sheets(workbooks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse ``(file_path, workbook)`` batches into ``SHEET_ROW`` batches.

    A corrupt file yields a single row with the error in ``problem``.
    """
    buffer = []
    for batch in workbooks:
        for path, workbook in zip(batch.column(0).to_pylist(), batch.column(1)):
            try:
                header, rows, problem = (
                    *_read_validated_rows(workbook.as_py() or b""),
                    None,
                )
            except _DAMAGE as error:
                header, rows, problem = (), [_EMPTY_HEADER], f"unreadable: {error}"
            for row_no, fields, types in rows:
                buffer.append((path, row_no, header, fields, types, problem))
                if len(buffer) >= _BATCH_ROWS:
                    yield pa.record_batch(list(zip(*buffer)), schema=SHEET_ROW)
                    buffer = []
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=SHEET_ROW)
