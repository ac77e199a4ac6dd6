"""Parse cell text from ``.xlsx`` and ``.xlsm`` bytes. This runs on the executors during the workbook scan.

Formula cells return their cached value. Formulas are not recalculated and macros are not run.
"""

import io
import posixpath
import re
from collections.abc import Iterator
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

Cell = tuple[str, int, int, str]

STREAMED_FROM_BYTES = 4 * 1024 * 1024

# OOXML escape sequences for characters that XML cannot preserve, such as a carriage return.
_ESCAPE = re.compile("(?:_x[0-9A-Fa-f]{4}_)+")


def read_cells(content: bytes) -> Iterator[Cell]:
    """Yield the sheet name, row, column and text of every non-empty cell. Raises if the file is corrupt."""
    with ZipFile(io.BytesIO(content)) as archive:
        (workbook_part,) = (
            target
            for rel_type, target in _read_relationships(archive, "").values()
            if rel_type == "officeDocument"
        )
        relationships = _read_relationships(archive, workbook_part)
        shared_strings = [
            _rich_text(item)
            for rel_type, target in relationships.values()
            if rel_type == "sharedStrings"
            for item in _iter_elements(archive, target, "si")
        ]
        sheets = fromstring(archive.read(workbook_part)).find("{*}sheets")
        if sheets is None:
            raise ValueError("the document is no workbook")
        for sheet in sheets:
            rel_type, target = relationships[
                next(value for name, value in sheet.items() if name.endswith("}id"))
            ]
            if rel_type == "worksheet":
                yield from _iter_sheet_cells(
                    sheet.attrib["name"],
                    _iter_elements(archive, target, "row"),
                    shared_strings,
                )


def _read_relationships(archive: ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Map each relationship id of ``part`` to its type and target archive member."""
    folder, name = posixpath.split(part)
    return {
        relationship.attrib["Id"]: (
            posixpath.basename(relationship.attrib["Type"]),
            posixpath.normpath(
                posixpath.join("/", folder, relationship.attrib["Target"])
            ).lstrip("/"),
        )
        for relationship in fromstring(
            archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        )
    }


def _iter_elements(archive: ZipFile, member: str, name: str) -> Iterator[Element]:
    """Yield the elements with tag ``name``. Large members are streamed, which is slower but uses little memory."""
    if archive.getinfo(member).file_size < STREAMED_FROM_BYTES:
        root = fromstring(archive.read(member))
        yield from root.iter(_namespace(root) + name)
        return
    with archive.open(member) as stream:
        for _, element in iterparse(stream):
            if element.tag == _namespace(element) + name:
                yield element
                element.clear()


def _namespace(element: Element) -> str:
    return element.tag[: element.tag.find("}") + 1]


def _iter_sheet_cells(
    sheet_name: str, rows: Iterator[Element], shared_strings: list[str]
) -> Iterator[Cell]:
    row_no = 0
    for row in rows:
        namespace = _namespace(row)
        # A row or cell without an explicit reference follows the previous one.
        row_no = int(row.get("r") or row_no + 1)
        col_no = 0
        for cell in row.findall(namespace + "c"):
            letters = cell.get("r", "").rstrip("0123456789")
            col_no = _column_number(letters) if letters else col_no + 1
            if not (0 < row_no < 2**31 and 0 < col_no < 2**31):
                raise ValueError("a cell lies outside the sheet")
            if text := _cell_text(cell, namespace, shared_strings):
                yield sheet_name, row_no, col_no, text


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = 26 * number + int(letter, 36) - 9
    return number


def _cell_text(cell: Element, namespace: str, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        return "".join(_rich_text(item) for item in cell.findall(namespace + "is"))
    raw_value = cell.findtext(namespace + "v")
    if not raw_value or cell_type == "e":
        return None
    if cell_type == "s":
        if int(raw_value) < 0:
            raise IndexError("there is no such shared string")
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return "TRUE" if raw_value in ("1", "true") else "FALSE"
    return _unescape(raw_value) if cell_type == "str" else raw_value


def _rich_text(item: Element) -> str:
    """Concatenate plain text and rich text runs, excluding phonetic guides."""
    namespace = _namespace(item)
    return "".join(
        [
            _unescape(run.findtext(namespace + "t", ""))
            for run in (item, *item.findall(namespace + "r"))
        ]
    )


def _unescape(text: str) -> str:
    def decode(match: re.Match) -> str:
        return bytes.fromhex(re.sub("[_x]", "", match.group())).decode(
            "utf-16-be", "replace"
        )

    return _ESCAPE.sub(decode, text) if "_x" in text else text
