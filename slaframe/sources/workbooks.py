"""Excel workbooks (``.xlsx``) as bytes: the cell texts of the first sheet, and new workbooks of text tables.

A workbook is a zip archive of XML parts, so the standard library reads and writes what exports need.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterable, Iterator
from functools import lru_cache
from xml.etree import ElementTree
from xml.parsers import expat
from xml.sax.saxutils import escape, quoteattr

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
LINKS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"

# Elements of a sheet as the parser names them.
ROW, CELL, VALUE, TEXT, AID = (f"{MAIN[1:]}{tag}" for tag in ("row", "c", "v", "t", "rPh"))
PART = 1 << 18  # bytes of a sheet parsed at once

# Characters that XML can't hold are written as _xHHHH_, and so is an underscore that looks like the start of one.
CODED = re.compile(r"_x([0-9A-Fa-f]{4})_")
TO_CODE = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
SPECIAL = re.compile(r"[&<>\x00-\x08\x0b-\x1f\ufffe\uffff]|_x")


def _decoded(text: str) -> str:
    return CODED.sub(lambda code: chr(int(code[1], 16)), text)


def _encoded(text: str) -> str:
    return escape(TO_CODE.sub(lambda char: f"_x{ord(char[0]):04X}_", text))


def _text(node: ElementTree.Element | None) -> str:
    """Text of a string item; runs of differing style are joined, reading aids left out."""
    if node is None:
        return ""
    runs = [node.find(f"{MAIN}t"), *(run.find(f"{MAIN}t") for run in node.findall(f"{MAIN}r"))]
    return _decoded("".join(run.text or "" for run in runs if run is not None))


@lru_cache(maxsize=None)
def _place(letters: str) -> int:
    """Position of a column like ``AB``, from 0."""
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - 64
    return number - 1


def _first_sheet(archive: zipfile.ZipFile) -> str:
    sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).find(f"{MAIN}sheets/{MAIN}sheet")
    for link in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        if link.get("Id") == sheet.get(f"{LINKS}id"):
            target = link.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise ValueError("the first sheet is missing")


def _row_parser(shared: list[str], rows: list[list[str]]) -> expat.XMLParserType:
    """A parser of a sheet's XML that appends each row to ``rows`` and keeps nothing else of the sheet."""
    parser = expat.ParserCreate(namespace_separator="}")
    parser.buffer_text = True
    texts: list[str] = []
    cells: list[str] = []
    kind = reference = None
    value = inline = ""
    aside = False  # in a reading aid, which is no part of the text

    def start(tag: str, attributes: dict[str, str]) -> None:
        nonlocal cells, kind, reference, value, inline, aside
        if tag == TEXT or tag == VALUE:
            texts.clear()
        elif tag == CELL:
            kind, reference = attributes.get("t"), attributes.get("r")
            value = inline = ""
        elif tag == ROW:
            cells = []
        elif tag == AID:
            aside = True

    def end(tag: str) -> None:
        nonlocal value, inline, aside
        if tag == TEXT:
            if not aside:
                inline += "".join(texts)
        elif tag == VALUE:
            value = "".join(texts)
        elif tag == CELL:
            text = shared[int(value)] if kind == "s" else inline if kind == "inlineStr" else value
            if "_x" in text and kind != "s":
                text = _decoded(text)
            place = _place(reference.rstrip("0123456789")) if reference else len(cells)
            cells.extend([""] * (place + 1 - len(cells)))
            cells[place] = text
        elif tag == ROW:
            rows.append(cells)
        elif tag == AID:
            aside = False

    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, texts.append
    return parser


def read_first_sheet(content: bytes) -> Iterator[list[str]]:
    """Rows of the first sheet as lists of texts; numbers, dates among them, stay as they are written."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in archive.namelist():
        shared = [_text(item) for item in ElementTree.fromstring(archive.read("xl/sharedStrings.xml")).findall(f"{MAIN}si")]
    rows: list[list[str]] = []
    parser = _row_parser(shared, rows)
    with archive.open(_first_sheet(archive)) as sheet:
        while part := sheet.read(PART):
            parser.Parse(part)
            yield from rows
            rows.clear()
    parser.Parse(b"", True)


def write_workbook(sheets: dict[str, Iterable[Iterable[str | int | float | None]]]) -> bytes:
    """A workbook with one sheet for each name; numbers become numeric cells, None an empty one."""
    made = io.BytesIO()
    types = "application/vnd.openxmlformats-officedocument.spreadsheetml"
    with zipfile.ZipFile(made, "w", zipfile.ZIP_DEFLATED) as archive:

        def add(name: str, body: str) -> None:
            archive.writestr(zipfile.ZipInfo(name), f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>{body}', zipfile.ZIP_DEFLATED)

        numbers = range(1, len(sheets) + 1)
        parts = "".join(f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="{types}.worksheet+xml"/>' for i in numbers)
        add("[Content_Types].xml", '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{types}.sheet.main+xml"/>{parts}</Types>')
        relation = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
        add("_rels/.rels", f'<Relationships {relation}><Relationship Id="rId1" Type="{LINKS[1:-1]}/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        listed = "".join(f'<sheet name={quoteattr(name)} sheetId="{i}" r:id="rId{i}"/>' for i, name in zip(numbers, sheets, strict=True))
        add("xl/workbook.xml", f'<workbook xmlns="{MAIN[1:-1]}" xmlns:r="{LINKS[1:-1]}"><sheets>{listed}</sheets></workbook>')
        links = "".join(f'<Relationship Id="rId{i}" Type="{LINKS[1:-1]}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i in numbers)
        add("xl/_rels/workbook.xml.rels", f"<Relationships {relation}>{links}</Relationships>")
        for i, rows in zip(numbers, sheets.values(), strict=True):
            add(f"xl/worksheets/sheet{i}.xml", f'<worksheet xmlns="{MAIN[1:-1]}"><sheetData>{"".join(map(_row, rows))}</sheetData></worksheet>')
    return made.getvalue()


BEFORE, AFTER = '<c t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>"


def _row(values: Iterable[str | int | float | None]) -> str:
    """A row; one look tells whether all its cells are plain texts, which need no coding."""
    values = list(values)
    if values and all(type(value) is str for value in values) and not SPECIAL.search("".join(values)):
        return f"<row>{BEFORE}{(AFTER + BEFORE).join(values)}{AFTER}</row>"
    return f"<row>{''.join(map(_cell, values))}</row>"


def _cell(value: str | int | float | None) -> str:
    if value is None:
        return "<c/>"
    if isinstance(value, str):
        return f"{BEFORE}{_encoded(value)}{AFTER}"
    return f"<c><v>{value}</v></c>"
