"""Streaming reader and writer for plain cell values in an XLSX file. Styles, dates and formulas are not supported."""

import posixpath
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from xml.etree import ElementTree
from xml.sax.saxutils import quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.compute as pc

MAX_SHEET_ROWS = 1_048_576
_CHUNK_BYTES = 16 * 1024

# Namespaces and content types defined by the Office Open XML standard.
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"

_VALUE, _TEXT, _RUN, _INLINE = (
    f"{{{_SPREADSHEET_NS}}}{tag}" for tag in ("v", "t", "r", "is")
)

# Characters that XML cannot represent are escaped as _xHHHH_, as are underscores that would be read as such an escape.
_ILLEGAL_XML_CHARS = "[\x00-\x08\x0b-\x1f\ufffe\uffff]"
_NEEDS_ESCAPE_RE = re.compile(_ILLEGAL_XML_CHARS + "|_(?=x[0-9A-Fa-f]{4})")
_ESCAPE_SEQUENCE_RE = re.compile(r"_x([0-9A-Fa-f]{4})_")


def read_sheet(
    file: BinaryIO, sheet: str, num_columns: int
) -> Iterator[list[str | None]]:
    """Yield the first ``num_columns`` cells of each row as strings, or nothing if the sheet does not exist."""
    with ZipFile(file) as archive:
        relationships = {
            rel.get("Id"): rel
            for rel in ElementTree.fromstring(
                archive.read("xl/_rels/workbook.xml.rels")
            )
        }
        sheet_elements = ElementTree.fromstring(archive.read("xl/workbook.xml")).iter(
            f"{{{_SPREADSHEET_NS}}}sheet"
        )
        sheet_rel_ids = {
            element.get("name"): element.get(f"{{{_RELATIONSHIPS_NS}}}id")
            for element in sheet_elements
        }
        if not sheet_rel_ids:
            raise ValueError("no worksheets in the common XLSX format")
        if sheet not in sheet_rel_ids:
            return
        shared_strings = [
            _extract_text(item)
            for rel in relationships.values()
            if rel.get("Type").endswith("/sharedStrings")
            for item in _iter_child_elements(archive, rel, "{*}sst")
        ]
        prev_row_number = 0
        for row in _iter_child_elements(
            archive, relationships[sheet_rel_ids[sheet]], "{*}worksheet/{*}sheetData"
        ):
            row_number = int(row.get("r", prev_row_number + 1))
            for _ in range(prev_row_number + 1, row_number):
                yield [None] * num_columns
            yield _parse_row(row, num_columns, shared_strings)
            prev_row_number = row_number


def write_workbook(
    file: BinaryIO, sheets: Iterable[tuple[str, Iterable[pa.RecordBatch]]]
) -> None:
    """Write a workbook from ``(sheet name, batches)`` pairs of numeric and string data. Nulls and empty strings stay blank."""
    with ZipFile(file, "w", ZIP_DEFLATED, compresslevel=1) as archive:
        sheets_xml, rels_xml, content_types_xml = "", "", ""
        for sheet_id, (name, batches) in enumerate(sheets, start=1):
            sheet_path = f"worksheets/sheet{sheet_id}.xml"
            with archive.open(f"xl/{sheet_path}", "w") as stream:
                _write_sheet(stream, batches)
            sheets_xml += f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
            rels_xml += _build_relationship_xml(sheet_id, "worksheet", sheet_path)
            content_types_xml += f'<Override PartName="/xl/{sheet_path}" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>'
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", _build_relationships_xml(rels_xml)
        )
        archive.writestr(
            "_rels/.rels",
            _build_relationships_xml(
                _build_relationship_xml(1, "officeDocument", "xl/workbook.xml")
            ),
        )
        archive.writestr(
            "[Content_Types].xml",
            f'<Types xmlns="{_PACKAGE_NS}/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>{content_types_xml}</Types>',
        )


def _iter_child_elements(
    archive: ZipFile, rel: ElementTree.Element, parent_path: str
) -> Iterator[ElementTree.Element]:
    """Stream the children of ``parent_path`` in a relationship's target, discarding yielded elements to limit memory use."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(
        posixpath.normpath(posixpath.join("/xl", rel.get("Target")))[1:]
    ) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            for parent in document.findall(parent_path):
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.findall(f"{parent_path}/*")


def _parse_row(
    row: ElementTree.Element, num_columns: int, shared_strings: list[str]
) -> list[str | None]:
    cells = [None] * num_columns
    column_index = -1
    for cell in row:
        cell_ref = cell.get("r")
        column_index = (
            _position(cell_ref.rstrip("0123456789")) if cell_ref else column_index + 1
        )
        if column_index < num_columns:
            cells[column_index] = _parse_cell_value(cell, shared_strings) or None
    return cells


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> str | None:
    if (inline_string := cell.find(_INLINE)) is not None:
        return _extract_text(inline_string)
    cell_type = cell.get("t", "n")
    value = cell.findtext(_VALUE)
    if value and cell_type == "s":
        return shared_strings[int(value)]
    if value and cell_type == "b":
        return "TRUE" if value == "1" else "FALSE"
    if value and cell_type == "n" and not value.lstrip("-").isdigit():
        return repr(float(value)).removesuffix(".0")
    return value


def _extract_text(element: ElementTree.Element) -> str:
    text = element.findtext(_TEXT) or "".join(
        run.findtext(_TEXT, "") for run in element.findall(_RUN)
    )
    return (
        _ESCAPE_SEQUENCE_RE.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _write_sheet(stream: BinaryIO, batches: Iterable[pa.RecordBatch]) -> None:
    stream.write(f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>'.encode())
    start_row = 1
    for batch in batches:
        row_numbers = pa.array(range(start_row, start_row + len(batch))).cast(
            pa.string()
        )
        cells = [
            _build_cell_xml(column, _get_column_letters(index), row_numbers)
            for index, column in enumerate(batch.columns)
        ]
        stream.write(
            "".join(
                _concat_strings(
                    '<row r="', row_numbers, '">', *cells, "</row>"
                ).to_pylist()
            ).encode()
        )
        start_row += len(batch)
    stream.write(b"</sheetData></worksheet>")


def _build_cell_xml(
    values: pa.Array, column_letters: str, numbers: pa.Array
) -> pa.Array:
    strings = values.cast(pa.string())
    if pa.types.is_string(values.type) or pa.types.is_large_string(values.type):
        fragments = (
            '" t="inlineStr"><is><t xml:space="preserve">',
            _escape_xml(strings),
            "</t></is></c>",
        )
    else:
        fragments = ('"><v>', strings, "</v></c>")
    return pc.if_else(
        pc.equal(strings, ""),
        "",
        _concat_strings(f'<c r="{column_letters}', numbers, *fragments),
    ).fill_null("")


def _escape_xml(strings: pa.Array) -> pa.Array:
    if pc.any(pc.match_substring_regex(strings, f"{_ILLEGAL_XML_CHARS}|_x")).as_py():
        escaped = [
            text and _NEEDS_ESCAPE_RE.sub(lambda match: f"_x{ord(match[0]):04X}_", text)
            for text in strings.to_pylist()
        ]
        strings = pa.array(escaped, pa.string())
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        strings = pc.replace_substring(strings, character, entity)
    return strings


def _concat_strings(*fragments: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*fragments, "")


def _build_relationship_xml(rel_id: int, rel_type: str, target: str) -> str:
    return f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'


def _build_relationships_xml(links: str) -> str:
    return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{links}</Relationships>'


def _position(letters: str) -> int:
    return (
        (26 * (_position(letters[:-1]) + 1) if len(letters) > 1 else 0)
        + ord(letters[-1])
        - ord("A")
    )


def _get_column_letters(index: int) -> str:
    return (_get_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )
