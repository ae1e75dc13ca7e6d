"""Reader for legacy binary Excel workbooks. Requires the optional ``xlrd`` dependency."""

from feedhouse.sources.xlsx import Sheet


def read_xls(content: bytes) -> list[Sheet]:
    """Read all sheets as text, formatting dates as MM/DD/YYYY to match LinkedIn exports."""
    import xlrd

    book = xlrd.open_workbook(file_contents=content)

    def format_cell(cell) -> str:
        if cell.ctype == xlrd.XL_CELL_DATE:
            return f"{xlrd.xldate_as_datetime(cell.value, book.datemode):%m/%d/%Y}"
        return "" if cell.ctype == xlrd.XL_CELL_ERROR else str(cell.value)

    return [
        [[format_cell(cell) for cell in row] for row in sheet.get_rows()]
        for sheet in book.sheets()
    ]
