"""Decode the cell values of one xlsx sheet. Runs inside tasks, one workbook at a time."""

from __future__ import annotations

import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from typing import BinaryIO
from xml.etree import ElementTree

from gridlake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# What a damaged, encrypted or foreign file raises on its way through the zip and XML readers.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

PIECE_BYTES = 64 * 1024

_NON_FIRST_ROW_PATTERN = re.compile(rb'<row r="(?!1")')
_ESCAPED_CONTROL = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")


def iter_sheet_rows(
    workbook: BinaryIO, sheet: str, share: int = 0, shares: int = 1
) -> Iterator[tuple[int, dict[int, str | float]]]:
    """The number and the non-blank cells, by column number, of each row that has any.

    Unzipping costs little beside parsing. So several tasks can unzip the same sheet, and each
    parses only its ``share`` of the pieces. All give row 1, and together each later row once.
    """
    with zipfile.ZipFile(workbook) as archive:
        sheet_part, strings_part = _locate_parts(archive, sheet)
        items = (
            ElementTree.fromstring(archive.read(strings_part)) if strings_part else []
        )
        shared_text = cache(lambda index: _extract_text(items[int(index)]))
        for row_no, row in _iter_split_rows(archive.open(sheet_part), share, shares):
            if cells := _parse_cells(row, shared_text):
                yield row_no, cells


def _iter_split_rows(
    xml: BinaryIO, share: int, shares: int
) -> Iterator[tuple[int, ElementTree.Element]]:
    parser = ElementTree.XMLPullParser()
    row_no = 0
    is_own = True
    for piece, text in _iter_xml_chunks(xml):
        is_own = piece % shares == share
        # The first piece opens the document and holds row 1, so every task needs it.
        if is_own or piece == 0:
            parser.feed(text)
            parser.flush()
        for _, element in parser.read_events():
            if element.tag.endswith("}row"):
                row_no = int(element.get("r", row_no + 1))
                if is_own or row_no == 1:
                    yield row_no, element
                element.clear()
    if is_own:
        parser.close()


def _iter_xml_chunks(xml: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """The text in order, with its piece. All pieces but the first begin with a numbered row."""
    piece = 0
    while block := xml.read(PIECE_BYTES):
        if cut := _NON_FIRST_ROW_PATTERN.search(block):
            yield piece, block[: cut.start()]
            piece, block = piece + 1, block[cut.start() :]
        yield piece, block


def _locate_parts(archive: zipfile.ZipFile, sheet: str) -> tuple[str, str | None]:
    parts = {}
    for link in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        part = posixpath.normpath(posixpath.join("/xl", link.attrib["Target"])).lstrip(
            "/"
        )
        parts[link.attrib["Id"]] = parts[posixpath.basename(link.attrib["Type"])] = part
    for entry in ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
        "{*}sheets/*"
    ):
        if entry.get("name") == sheet:
            (link_id,) = (
                value for name, value in entry.items() if name.endswith("}id")
            )
            return parts[link_id], parts.get("sharedStrings")
    raise LookupError(f"no sheet named {sheet}")


def _parse_cells(
    row: ElementTree.Element, shared_text: Callable[[str], str]
) -> dict[int, str | float]:
    value_tag = _namespace(row) + "v"
    cells, column = {}, 0
    for cell in row:
        column = _column_number(cell.get("r", "")) or column + 1
        kind = cell.get("t", "n")
        value = (
            "".join(map(_extract_text, cell))
            if kind == "inlineStr"
            else cell.findtext(value_tag)
        )
        if value and kind == "n":
            value = float(value)
        elif value and kind == "s":
            value = shared_text(value)
        elif value and kind == "b":
            value = str(value == "1")
        if value not in (None, ""):
            cells[column] = value
    return cells


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _extract_text(item: ElementTree.Element) -> str:
    """Plain or rich text, without its phonetic guide."""
    text_tag = _namespace(item) + "t"
    run_tag = _namespace(item) + "r"
    text = "".join(
        part.findtext(text_tag, "") for part in (item, *item.findall(run_tag))
    )
    return _ESCAPED_CONTROL.sub(lambda escape: chr(int(escape[1], 16)), text)


def _namespace(element: ElementTree.Element) -> str:
    return element.tag[: element.tag.find("}") + 1]
