"""Parse the non-empty cells of an xlsx file. XML is matched by local name, ignoring namespaces."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from functools import lru_cache
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions raised when parsing a truncated, corrupt, encrypted or incomplete file.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_CELL_ADDRESS_PATTERN = re.compile(r"([A-Z]{1,3})(\d{1,7})")
_MAX_ROWS = 1_048_576


def iter_non_empty_cells(content: bytes) -> Iterator[tuple[str, int, int, str, bool]]:
    """Yield ``(sheet name, 1-based row, 0-based column, raw text, is_number)`` for each non-empty cell."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:

        def read_part(target: str) -> Element:
            return ElementTree.fromstring(
                archive.read(
                    posixpath.normpath(posixpath.join("xl", target)).lstrip("/")
                )
            )

        relationships = [rel.attrib for rel in read_part("_rels/workbook.xml.rels")]
        targets = {rel["Id"]: rel["Target"] for rel in relationships}
        string_parts = (
            read_part(rel["Target"])
            for rel in relationships
            if rel["Type"].endswith("sharedStrings")
        )
        shared_strings = [
            _text(item) for part in string_parts for item in part.iterfind("{*}si")
        ]
        for sheet in read_part("workbook.xml").iterfind("{*}sheets/{*}sheet"):
            attributes = {
                _strip_namespace(name): value for name, value in sheet.items()
            }
            for cell in _iter_sheet_cells(
                read_part(targets[attributes["id"]]), shared_strings
            ):
                yield attributes["name"], *cell


def _iter_sheet_cells(
    sheet: Element, shared_strings: list[str]
) -> Iterator[tuple[int, int, str, bool]]:
    """Yield a sheet's non-empty cells. A row or cell without an address directly follows the previous one."""
    row_num = 0
    for row in sheet.iterfind("{*}sheetData/{*}row"):
        row_num = int(row.get("r", row_num + 1))
        col_idx = -1
        if not 0 < row_num <= _MAX_ROWS:
            raise ValueError(f"row {row_num} lies outside a sheet")
        for cell in row.iterfind("{*}c"):
            address = _CELL_ADDRESS_PATTERN.fullmatch(cell.get("r", ""))
            row_num, col_idx = (
                (int(address[2]), _column_index(address[1]))
                if address
                else (row_num, col_idx + 1)
            )
            cell_type, text = cell.get("t", "n"), ""
            for child in cell:
                if (tag := _strip_namespace(child.tag)) == "is":
                    text = _text(child)
                elif tag == "v" and child.text:
                    text = (
                        shared_strings[int(child.text)]
                        if cell_type == "s"
                        else child.text
                    )
            if text:
                yield row_num, col_idx, text, cell_type == "n"


def _text(item: Element) -> str:
    """Return a string item's text, concatenating rich text runs and skipping phonetic runs."""
    handlers = {"t": lambda element: element.text or "", "r": _text}
    return "".join(
        handlers[tag](child)
        for child in item
        if (tag := _strip_namespace(child.tag)) in handlers
    )


@lru_cache(maxsize=1024)
def _column_index(letters: str) -> int:
    index = 0
    for letter in letters:
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


@lru_cache(maxsize=1024)
def _strip_namespace(name: str) -> str:
    return name.rpartition("}")[2]
