"""Builders for small test inputs. All names, texts and credentials are synthetic."""

import io
import json
import zipfile
from datetime import date, datetime
from itertools import count
from xml.sax.saxutils import escape, quoteattr

import numpy as np

RUN_DATE = date(2026, 3, 2)
NEXT_RUN_DATE = date(2026, 3, 3)
TOKEN = "made-up-token"

BRANDS = [(1, "Alder", "alder", "al"), (2, "Birch", "birch", None)]
ACCOUNTS = [
    (1, 1, "X"),
    (2, 1, "LinkedIn"),
    (3, 1, "Instagram", "900", TOKEN),
    (4, 2, "LinkedIn"),
]
LABELS = [
    (1, "format", None, "Note"),
    (2, "format", None, "Clip"),
    (1, "content_pillar", None, "Helpful"),
    (2, "content_pillar", None, "Offer"),
    (1, "strategy_pillar", 1, "Workshop"),
    (2, "strategy_pillar", 2, "Forest"),
]
CONTENT_HEADER = ["Fecha", "Impresiones (totales)", "Tasa de interacción (total)"]
POSTS_HEADER = [
    "Fecha de creación",
    "Título de la publicación",
    "Impresiones",
    "Tasa de interacción",
]

_response_ids = count(1)


def make_export_row(file_name, content=None, run=RUN_DATE, hour=0):
    """Build an ``export_files`` row from CSV text or a list of sheets."""
    column = "csv_text" if isinstance(content, str) else "sheets"
    modified_at = datetime(2026, 3, 1, hour)
    return {
        "file_name": file_name,
        "run_date": run,
        "modified_at": modified_at,
        column: content,
    }


def make_content_sheets(daily_rows, post_rows=()):
    """Build the daily metrics and posts sheets of a LinkedIn content workbook."""
    return [
        [["Title"], CONTENT_HEADER, *daily_rows],
        [["Title"], POSTS_HEADER, *post_rows],
    ]


def make_api_response(
    endpoint, body, object_id="900", page=None, number=1, status=200, run=RUN_DATE
):
    """Build an ``api_responses`` row with an auto-incrementing ID."""
    body_text = json.dumps(body) if isinstance(body, dict) else body
    return (
        next(_response_ids),
        run,
        endpoint,
        object_id,
        page,
        number,
        status,
        body_text,
    )


def make_media_page(entries, page=None, next_page=None, **kwargs):
    """Build a successful API response for one page of a media listing."""
    return make_api_response(
        "media", {"data": entries, "paging": {"next": next_page}}, page=page, **kwargs
    )


def make_series_entry(name, *points):
    """Build an account time series entry from ``(day, value)`` pairs."""
    values = [
        {"value": value, "end_time": f"{day}T23:00:00-0800"} for day, value in points
    ]
    return {"name": name, "values": values}


def make_xlsx(sheets, use_1904_dates=False):
    """Build an XLSX workbook with shared strings and sheet files numbered in reverse tab order.

    Each cell is a string or a ``(number, format)`` tuple, where ``format`` is a built-in format ID
    or a custom format code.
    """
    shared_strings = []
    formats = [0]
    parts = {}
    sheets_xml = ""
    rels_xml = ""
    for index, rows in enumerate(sheets):
        rows_xml = ""
        for row_number, row in enumerate(rows, start=1):
            cells_xml = ""
            for column, value in zip("ABCDEFGH", row):
                if isinstance(value, tuple):
                    cells_xml += f'<c r="{column}{row_number}" s="{len(formats)}"><v>{value[0]}</v></c>'
                    formats.append(value[1])
                elif value is not None:
                    cells_xml += f'<c r="{column}{row_number}" t="s"><v>{len(shared_strings)}</v></c>'
                    shared_strings.append(
                        f"<si><t>{escape(value).replace(chr(13), '_x000D_')}</t></si>"
                    )
            rows_xml += f'<row r="{row_number}">{cells_xml}</row>' if cells_xml else ""
        name = f"xl/worksheets/sheet{len(sheets) - index}.xml"
        parts[name] = (
            f'<worksheet xmlns="urn:sheet"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        sheets_xml += f'<sheet r:id="r{index}"/>'
        rels_xml += f'<Relationship Id="r{index}" Target="/{name}"/>'
    custom_format_ids = {
        code: 164 + i for i, code in enumerate(formats) if isinstance(code, str)
    }
    formats_xml = "".join(
        f'<numFmt numFmtId="{i}" formatCode={quoteattr(code)}/>'
        for code, i in custom_format_ids.items()
    )
    styles_xml = "".join(
        f'<xf numFmtId="{custom_format_ids.get(code, code)}"/>' for code in formats
    )
    stylesheet_xml = f"<numFmts>{formats_xml}</numFmts><cellXfs>{styles_xml}</cellXfs>"
    parts["xl/styles.xml"] = f"<styleSheet>{stylesheet_xml}</styleSheet>"
    workbook_xml = (
        f'<workbookPr date1904="{use_1904_dates:d}"/><sheets>{sheets_xml}</sheets>'
    )
    parts["xl/workbook.xml"] = f'<workbook xmlns:r="urn:link">{workbook_xml}</workbook>'
    parts["xl/_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    parts["xl/sharedStrings.xml"] = (
        f'<sst xmlns="urn:sheet">{"".join(shared_strings)}</sst>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, value in parts.items():
            archive.writestr(name, value)
    return buffer.getvalue()


def make_clustered_vectors(n_rows, size=8, topics=6, seed=0):
    """Generate float32 vectors clustered around ``topics`` random centroids."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(topics, size))
    noise = 0.3 * rng.normal(size=(n_rows, size))
    return (centroids[rng.integers(topics, size=n_rows)] + noise).astype(np.float32)
