"""Reading the cells of one ``.xlsx`` workbook row by row, for use inside a task."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from string import ascii_uppercase, digits
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree

Sheet = list[list[str | None]]

# Excel writes characters that XML cannot hold as, for example, _x000D_.
ESCAPE_PATTERN = re.compile(r"_x([0-9A-Fa-f]{4})_")
COLUMN_LETTERS_PATTERN = re.compile(r"[A-Z]{1,3}")
COLUMN_INDEX_BY_LETTER = {letter: index for index, letter in enumerate(ascii_uppercase)}
MAX_ROWS = 2**20
CHUNK_BYTES = 16 << 10

# The built-in number formats that show a date (ECMA-376, part 1, 18.8.30).
DATE_FORMAT_IDS = frozenset([14, 15, 16, 17, 22, *range(27, 32), 36, *range(50, 59)])
# What a format code shows as it is, or uses for colours and conditions.
FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]')
# Day 0 of the two date systems. The 1900 system also counts a 29 February 1900, as day 60.
EPOCH_1900 = datetime(1899, 12, 30)
EPOCH_1904 = datetime(1904, 1, 1)


class Cell(NamedTuple):
    """A cell as text, and its value if it is a date or a number. Dates read month first."""

    text: str
    date: datetime | None = None
    number: float | None = None


class _WorkbookContext(NamedTuple):
    strings: list[str]
    date_styles: set[str]
    epoch: datetime


def read_xlsx(content: bytes) -> list[Sheet]:
    """The texts of :func:`read_cells`."""
    return [
        [[c and c.text for c in row] for row in sheet] for sheet in read_cells(content)
    ]


def read_cells(content: bytes) -> list[list[list[Cell | None]]]:
    """All of :func:`pull_sheets` at once."""
    return [list(rows) for rows in iter_sheets(io.BytesIO(content))]


def iter_sheets(file: BinaryIO) -> Iterator[Iterator[list[Cell | None]]]:
    """The rows of each sheet in order. Skipped rows are empty lists and skipped cells ``None``.

    Rows are parsed as they are asked for, so only the workbook's table of distinct texts is ever
    held whole. A number is a date if its format shows one. No format changes a value.
    """
    with zipfile.ZipFile(file) as archive:

        def opened(name: str) -> BinaryIO:
            return archive.open(posixpath.join("xl", name).lstrip("/"))

        def part(name: str) -> ElementTree.Element:
            with opened(name) as xml:
                return ElementTree.parse(xml).getroot()

        workbook = part("workbook.xml")
        names = archive.namelist()
        flags = [
            settings.get("date1904") for settings in workbook.iterfind("{*}workbookPr")
        ]
        has_strings = "xl/sharedStrings.xml" in names
        book = _WorkbookContext(
            (
                [
                    *map(
                        _extract_text,
                        _iter_elements(opened("sharedStrings.xml"), "sst", "si"),
                    )
                ]
                if has_strings
                else []
            ),
            (
                _find_date_styles(part("styles.xml"))
                if "xl/styles.xml" in names
                else set()
            ),
            EPOCH_1904 if {"1", "true"} & set(flags) else EPOCH_1900,
        )
        targets = {
            link.get("Id"): link.get("Target")
            for link in part("_rels/workbook.xml.rels")
        }
        for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
            link = next(value for name, value in sheet.items() if name.endswith("}id"))
            yield _rows(_iter_elements(opened(targets[link]), "sheetData", "row"), book)


def _iter_elements(
    xml: BinaryIO, parent: str, child: str
) -> Iterator[ElementTree.Element]:
    """The children of one element, each dropped from the tree once it has been handed out."""
    parser = ElementTree.XMLPullParser(["start"])
    holder = None
    has_more = True
    with xml:
        while has_more:
            if has_more := bool(chunk := xml.read(CHUNK_BYTES)):
                parser.feed(chunk)
            else:
                parser.close()
            for _, element in parser.read_events():
                if holder is None and element.tag.rpartition("}")[2] == parent:
                    holder, wanted = element, element.tag.removesuffix(parent) + child
            if holder is not None:
                # The last child may go on in the next chunk.
                whole = holder[:-1] if has_more else holder[:]
                del holder[: len(whole)]
                yield from (element for element in whole if element.tag == wanted)


def _find_date_styles(styles: ElementTree.Element) -> set[str]:
    """The numbers of the cell styles whose format shows a date."""
    shows_date = dict.fromkeys(DATE_FORMAT_IDS, True)
    for custom in styles.iterfind("{*}numFmts/{*}numFmt"):
        signs = set(
            FORMAT_LITERAL_PATTERN.sub("", custom.get("formatCode", "").lower())
        )
        # Beside hours or seconds, an m means minutes.
        dated = signs & set("dy") or "m" in signs and not signs & set("hs")
        shows_date[int(custom.get("numFmtId"))] = bool(dated)
    formats = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(number)
        for number, format_id in enumerate(formats)
        if shows_date.get(format_id)
    }


def _extract_text(item: ElementTree.Element) -> str:
    # Nearly every text is one plain run, and searching by path costs more than parsing it.
    if len(item) == 1 and item[0].tag.endswith("}t"):
        text = item[0].text or ""
    else:
        runs = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
        text = "".join(run.text or "" for run in runs)
    if "_x" not in text:
        return text
    unescaped = ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
    return unescaped.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _column_index(address: str) -> int:
    index = 0
    for letter in COLUMN_LETTERS_PATTERN.match(address)[0]:
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def _rows(
    rows: Iterator[ElementTree.Element], book: _WorkbookContext
) -> Iterator[list[Cell | None]]:
    last = 0
    for row in rows:
        namespace, number = row.tag.removesuffix("row"), int(row.get("r", last + 1))
        if not last < number <= MAX_ROWS:
            raise ValueError(f"Row {number} cannot follow row {last} of a worksheet.")
        yield from ([] for _ in range(number - last - 1))
        cells, last = [], number
        cell_tag = f"{namespace}c"
        inline_tag = f"{namespace}is"
        value_tag = f"{namespace}v"
        for cell in row.iter(cell_tag):
            address = cell.get("r")
            if address and COLUMN_INDEX_BY_LETTER.get(address.rstrip(digits)) != len(
                cells
            ):
                cells.extend([None] * (_column_index(address) - len(cells)))
            if (inline := cell.find(inline_tag)) is not None:
                cells.append(Cell(_extract_text(inline)))
            elif (value := cell.findtext(value_tag)) is not None:
                cells.append(
                    _parse_cell(value, cell.get("t", "n"), cell.get("s", "0"), book)
                )
            else:
                cells.append(None)
        yield cells


def _parse_cell(value: str, kind: str, style: str, book: _WorkbookContext) -> Cell:
    if not value or kind not in ("s", "d", "n"):
        return Cell(value)
    if kind == "s":
        return Cell(book.strings[int(value)])
    if kind == "d":
        return _make_date_cell(datetime.fromisoformat(value).replace(tzinfo=None))
    number = float(value)
    if style in book.date_styles and 0 <= number < (datetime.max - book.epoch).days + 1:
        before_leap_day = book.epoch == EPOCH_1900 and number < 60
        return _make_date_cell(
            book.epoch + timedelta(before_leap_day, round(number * 86_400, 3))
        )
    return Cell(value, number=number)


def _make_date_cell(time: datetime) -> Cell:
    return Cell(f"{time:%m/%d/%Y}", date=time)
