"""Decoding of Office Open XML workbooks (ECMA-376) into grid rows.

Only what a report grid needs: the first sheet in workbook order, shared, inline
and rich-text strings, numbers, booleans, errors and cached formula values.  The
sheet XML is parsed incrementally and every finished row element is released,
so memory per file is the shared-string table plus one row.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from xml.etree.ElementTree import iterparse
from rostra.shipping import ship_with_tasks

ship_with_tasks(__name__)

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

_M = "{%s}" % MAIN_NS
_CELL_REF = re.compile(r"([A-Z]+)([0-9]*)")


class UnreadableWorkbook(Exception):
    """The bytes are not a complete workbook archive with a readable first sheet."""


def column_index(ref: str) -> int | None:
    """0-based column of a cell reference such as ``C5``."""
    m = _CELL_REF.match(ref or "")
    if not m:
        return None
    n = 0
    for ch in m.group(1):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def render_number(text: str) -> str:
    """A number as written, with a whole number shown without a decimal part."""
    try:
        d = Decimal(text)
    except InvalidOperation:
        return text
    if d.is_finite() and d == d.to_integral_value():
        return str(int(d))
    return text


def _text_of(elem) -> str:
    """Concatenated text runs of a string item; phonetic runs (``rPh``) are left out."""
    out = []
    for node in elem:
        if node.tag == _M + "t":
            out.append(node.text or "")
        elif node.tag == _M + "r":
            out.extend(t.text or "" for t in node.iter(_M + "t"))
    return "".join(out)


class Workbook:
    def __init__(self, content: bytes):
        try:
            self.zip = zipfile.ZipFile(io.BytesIO(content))
            names = set(self.zip.namelist())
        except (zipfile.BadZipFile, OSError, ValueError, EOFError) as e:
            raise UnreadableWorkbook(f"not a zip archive: {e}") from None
        self.names = names
        self.book_part = self._office_document()
        if self.book_part not in names:
            raise UnreadableWorkbook("no workbook part")
        self.sheets = self._sheets()
        self._strings: list[str] | None = None

    def _read(self, name: str) -> bytes:
        try:
            return self.zip.read(name)
        except (zipfile.BadZipFile, OSError, EOFError, KeyError, zipfile.LargeZipFile) as e:
            raise UnreadableWorkbook(f"cannot read {name}: {e}") from None

    def _rels(self, part: str) -> dict[str, tuple[str, str]]:
        folder, base = posixpath.split(part)
        rels = posixpath.join(folder, "_rels", base + ".rels")
        if rels not in self.names:
            return {}
        out = {}
        for _, el in iterparse(io.BytesIO(self._read(rels))):
            if el.tag == "{%s}Relationship" % PKG_REL_NS:
                target = el.get("Target", "")
                if target.startswith("/"):
                    path = target.lstrip("/")
                else:
                    path = posixpath.normpath(posixpath.join(folder, target))
                out[el.get("Id")] = (el.get("Type", ""), path)
        return out

    def _office_document(self) -> str:
        for typ, path in self._rels("").values():
            if typ.endswith("/officeDocument"):
                return path
        return "xl/workbook.xml"

    def _sheets(self) -> list[tuple[str, str | None]]:
        rels = self._rels(self.book_part)
        out = []
        try:
            for _, el in iterparse(io.BytesIO(self._read(self.book_part))):
                if el.tag == _M + "sheet":
                    rid = el.get("{%s}id" % REL_NS)
                    target = rels.get(rid, ("", None))[1]
                    out.append((el.get("name"), target))
        except Exception as e:
            raise UnreadableWorkbook(f"bad workbook part: {e}") from None
        return out

    def shared_strings(self) -> list[str]:
        if self._strings is None:
            part = next((p for t, p in self._rels(self.book_part).values() if t.endswith("/sharedStrings")),
                        "xl/sharedStrings.xml")
            strings: list[str] = []
            if part in self.names:
                try:
                    for _, el in iterparse(io.BytesIO(self._read(part))):
                        if el.tag == _M + "si":
                            strings.append(_text_of(el))
                            el.clear()
                except Exception as e:
                    raise UnreadableWorkbook(f"bad shared strings: {e}") from None
            self._strings = strings
        return self._strings

    def first_sheet_size(self) -> int:
        if not self.sheets or not self.sheets[0][1] or self.sheets[0][1] not in self.names:
            return 0
        return self.zip.getinfo(self.sheets[0][1]).file_size

    def rows(self, width: int = 14) -> Iterator[tuple[int, list[str | None]]]:
        """``(row_number, cells)`` for each row element of the first sheet."""
        if not self.sheets or not self.sheets[0][1] or self.sheets[0][1] not in self.names:
            raise UnreadableWorkbook("no first sheet")
        strings = self.shared_strings()
        try:
            stream = self.zip.open(self.sheets[0][1])
            last_row, rows_of = 0, None
            for event, el in iterparse(stream, events=("start", "end")):
                if event == "start":
                    rows_of = el if el.tag == _M + "sheetData" else rows_of
                    continue
                if el.tag != _M + "row":
                    continue
                r = el.get("r")
                row_number = int(r) if r else last_row + 1
                last_row = row_number
                cells: list[str | None] = [None] * width
                col = -1
                for c in el.iter(_M + "c"):
                    idx = column_index(c.get("r", ""))
                    col = idx if idx is not None else col + 1
                    if col >= width:
                        continue
                    cells[col] = _cell_value(c, strings)
                (el if rows_of is None else rows_of).clear()
                yield row_number, cells
        except UnreadableWorkbook:
            raise
        except Exception as e:
            raise UnreadableWorkbook(f"bad sheet: {e}") from None


def _cell_value(c, strings: list[str]) -> str | None:
    t = c.get("t", "n")
    v = c.find(_M + "v")
    text = v.text if v is not None else None
    if t == "s":
        value = strings[int(text)] if text is not None else None
    elif t == "inlineStr":
        is_ = c.find(_M + "is")
        value = _text_of(is_) if is_ is not None else None
    elif t == "b":
        value = None if text is None else ("TRUE" if text.strip() == "1" else "FALSE")
    elif t in ("str", "e", "d"):
        value = text
    else:
        value = None if text is None else render_number(text.strip())
    return value if value != "" else None


def is_lock_file(path: str) -> bool:
    """Editor lock files are named ``~$<name>`` beside the workbook."""
    return posixpath.basename(path or "").startswith("~$")
