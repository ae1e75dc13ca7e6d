"""Tests for reading drop folder files from disk. The corrupt files are synthetic."""

import csv
import io
import random
import sys
import tracemalloc
import zipfile
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import flatten, size

from feedhouse.channels import routing
from feedhouse.plans.extraction import EXPORTED_METRIC_FEEDS, Extraction, Inputs
from feedhouse.sources import drop_folder, folder_stream
from feedhouse.sources.xls import read_xls
from feedhouse.sources.xlsx import iter_sheets, read_cells, read_xlsx
from feedhouse.storage.files import qualify_path
from tests.samples import ACCOUNTS, BRANDS, RUN_DATE, make_content_sheets, make_xlsx
from tests.support import make_df, rows_of


def make_listing(spark, tmp_path, files):
    run_dir = tmp_path / str(RUN_DATE)
    run_dir.mkdir()
    for name, content in files.items():
        (run_dir / name).write_bytes(content)
    return drop_folder.list_files(spark, str(tmp_path))


def test_reads_csv_files_with_different_layouts(spark, tmp_path):
    files = {
        "a 100% (1).csv": 'x,,z\r\n\r\n1," é\n",,beyond\r\n'.encode("utf-8-sig"),
        "b.csv": b"z\n\xff",
        "empty.csv": b"",
        "header.csv": b"x,y\n",
        "notes.txt": b"x\n1",
    }
    cells_df = drop_folder.extract_csv_cells(
        drop_folder.read_files(make_listing(spark, tmp_path, files))
    )
    assert rows_of(cells_df) == [
        (RUN_DATE, "a 100% (1).csv", 29, 1, 1, "x", "1"),
        (RUN_DATE, "a 100% (1).csv", 29, 1, 2, None, " é\n"),
        (RUN_DATE, "b.csv", 3, 1, 1, "z", "\N{REPLACEMENT CHARACTER}"),
    ]


def test_workbook_reader_preserves_gaps_and_text_and_reports_corrupt_files(
    spark, tmp_path
):
    text = " <a> & 🌲\r\n"
    files = {
        "content.xls": make_xlsx(
            [[[], ["h"], ["one"]], [["title"], ["k"], ["two"]], [[], [], ["no"]]]
        ),
        "plain.xlsx": make_xlsx(
            [[["h", None, "j"], [], [None, text, "", "far"]], [["h"], ["no"]]]
        ),
        "binary.xls": b"old format",
        "cut.xlsx": make_xlsx([[["h"], ["v"]]])[:60],
    }
    files_df = drop_folder.read_files(
        make_listing(spark, tmp_path, files),
        lambda content: [[["h"], [content.decode()]]],
    )
    assert rows_of(drop_folder.extract_workbook_cells(files_df).drop("run_date")) == [
        ("binary.xls", 1, 1, 1, "h", "old format"),
        ("content.xls", 1, 1, 1, "h", "one"),
        ("content.xls", 2, 1, 1, "k", "two"),
        ("plain.xlsx", 1, 2, 2, None, text),
        ("plain.xlsx", 1, 2, 4, None, "far"),
    ]
    ((code, detail),) = rows_of(drop_folder.get_read_issues(files_df), "code", "detail")
    assert code == "unreadable_file" and "cut.xlsx" in detail


@pytest.mark.parametrize("split_bytes", [5, 300])
def test_byte_range_splits_match_stdlib_csv_reader(spark, tmp_path, split_bytes):
    rng = random.Random(0)
    cells = [
        "a",
        "é",
        "",
        '5" disk',
        '""',
        '"x,y"',
        '"one\ntwo"',
        '"\n""\r\n,""\n\n"',
        '"\n"',
    ]

    def make_random_csv():
        lines = (",".join(rng.choices(cells, k=3)) for _ in range(rng.randrange(1, 80)))
        return "".join(line + rng.choice(["\n", "\r\n", "\n\n"]) for line in lines)

    texts = {
        f"{i}.csv": "\n" * (i % 3) + make_random_csv() + "z" * (i % 2)
        for i in range(12)
    }
    files = {
        name: text.encode(rng.choice(["utf-8", "utf-8-sig"]))
        for name, text in texts.items()
    }
    split_size = drop_folder.SplitSize(csv_bytes=split_bytes)
    splits_df = drop_folder.read_files(
        make_listing(spark, tmp_path, files), size=split_size
    )
    assert (
        max(len(text) for (text,) in rows_of(splits_df, "csv_text")) < split_bytes + 100
    )
    expected = []
    for name, text in texts.items():
        header, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
        for row_no, record in enumerate(records, start=1):
            non_empty_cells = [(i, cell) for i, cell in enumerate(record) if cell]
            expected += [
                (name, row_no, i + 1, header[i] or None, cell)
                for i, cell in non_empty_cells
            ]
    actual_df = drop_folder.extract_csv_cells(splits_df).drop("run_date", "file_bytes")
    assert rows_of(actual_df) == sorted(expected)


def test_split_exports_match_unsplit_and_corrupt_file_is_skipped_entirely(
    spark, tmp_path
):
    daily_rows = [[f"1/{day % 20 + 1}/2026", str(day + 1)] for day in range(30)]
    corrupt_xlsx = io.BytesIO()
    with zipfile.ZipFile(
        io.BytesIO(make_xlsx(make_content_sheets(daily_rows)))
    ) as source_zip:
        with zipfile.ZipFile(corrupt_xlsx, "w") as target_zip:
            for name in source_zip.namelist():
                target_zip.writestr(
                    name, source_zip.read(name).replace(b'<row r="30">', b'<row r="3">')
                )
    lines = "".join(f'"Mon, Jan {day % 20 + 1}, 2026",{day}\n' for day in range(30))
    files = {
        "alder_overview.csv": f"Date,Impressions\n{lines}Total,9".encode(),
        "alder_content.xlsx": make_xlsx(
            make_content_sheets(daily_rows, [[day, "a", "1"] for day, _ in daily_rows])
        ),
        "birch_content.xlsx": corrupt_xlsx.getvalue(),
    }
    listing_df = make_listing(spark, tmp_path, files)
    brands_df = make_df(spark, "brands", BRANDS)

    def load_exports(split_size):
        files_df = drop_folder.read_files(listing_df, size=split_size)
        inputs = Inputs(
            files_df, brands_df, make_df(spark, "social_accounts", ACCOUNTS)
        )
        extraction = Extraction(inputs, EXPORTED_METRIC_FEEDS)
        return [
            *map(
                rows_of,
                (
                    extraction.metrics,
                    extraction.issues(),
                    routing.build_ledger_rows(files_df, brands_df),
                ),
            )
        ]

    metrics, *other_outputs = load_exports(
        drop_folder.SplitSize(csv_bytes=64, sheet_rows=4)
    )
    assert [metrics, *other_outputs] == load_exports(drop_folder.SplitSize()) and len(
        metrics
    ) == 40


def test_large_sheet_is_streamed_with_bounded_memory(spark, tmp_path):
    content = make_xlsx([[["n"], *[[str(number)] for number in range(1, 200_001)]]])
    splits_df = drop_folder.read_files(
        make_listing(spark, tmp_path, {"long.xlsx": content})
    )
    assert splits_df.agg(F.max(size(flatten("sheets")))).first()[0] <= 2001
    cells_df = drop_folder.extract_workbook_cells(splits_df).filter(
        "header = 'n' AND cell_text = row_no"
    )
    assert cells_df.select("row_no").distinct().count() == 200_000

    workbook = io.BytesIO(make_xlsx([[[""] * 8] * 5000]))
    tracemalloc.start()
    assert [sum(map(len, rows)) for rows in iter_sheets(workbook)] == [40_000]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 3 << 20


def test_empty_files_and_special_file_names_are_not_skipped(spark, tmp_path):
    csv_files = dict.fromkeys(
        ["_b.csv", "b 08:30.csv", "[a]*?#%41.csv", "b.csv.gz"], b"h\nv"
    )
    workbooks = dict.fromkeys(["_b.xlsx", ".c.xlsx"], make_xlsx([[["h"], ["v"]]]))
    listing_df = make_listing(
        spark, tmp_path, {**csv_files, **workbooks, "empty.csv": b""}
    )
    assert ("empty.csv", 0) in rows_of(listing_df, "file_name", "file_bytes")
    files_df = drop_folder.read_files(listing_df)
    assert rows_of(drop_folder.extract_csv_cells(files_df), "file_name") == sorted(
        zip(csv_files)
    )
    assert rows_of(drop_folder.extract_workbook_cells(files_df), "file_name") == sorted(
        zip(workbooks)
    )


def test_reads_only_selected_files_and_reports_missing_ones(spark, tmp_path):
    listing_df = make_listing(spark, tmp_path, {"a.csv": b"x\n1", "b.csv": b"x\n2"})
    (tmp_path / str(RUN_DATE) / "a.csv").unlink()
    assert (
        drop_folder.read_files(
            listing_df.filter("run_date = DATE '2026-01-01'")
        ).collect()
        == []
    )
    files_df = drop_folder.read_files(listing_df)
    assert rows_of(files_df, "csv_text") == [(None,), ("x\n2",)]
    ((detail,),) = rows_of(drop_folder.get_read_issues(files_df), "detail")
    assert "FileNotFoundError" in detail


def test_path_without_scheme_uses_default_file_system(spark):
    assert qualify_path(spark, "/some/where/") == "file:/some/where"


@pytest.mark.parametrize("from_1904", [False, True])
def test_typed_workbook_matches_equivalent_text_workbook(from_1904):
    date_serial = 46027 - 1462 * from_1904
    dates = [
        (date_serial, 14),
        (date_serial, r"[$-409]d\ mmmm\ yyyy;@"),
        (date_serial + 0.75, "m/d/yy h:mm"),
    ]
    numbers = [(0.2915, 10), (date_serial, '0 "days"'), (1.5, "[h]:mm"), (-7, "[Red]0")]
    content = make_xlsx([[dates, numbers]], from_1904)
    text_sheets = [[["01/05/2026"] * 3, ["0.2915", str(date_serial), "1.5", "-7"]]]
    assert read_xlsx(content) == read_xlsx(make_xlsx(text_sheets)) == text_sheets
    ((date_row, number_row),) = read_cells(content)
    assert [cell.date for cell in date_row] == [
        datetime(2026, 1, 5, hour) for hour in (0, 0, 18)
    ]
    assert [cell.number for cell in number_row] == [value for value, _ in numbers]


def test_xls_cells_are_converted_to_text(monkeypatch):
    # Stub the optional xlrd package with one text, number, date and error cell.
    cells = [
        SimpleNamespace(ctype=k, value=v)
        for k, v in [(1, "a"), (2, 7.0), (3, 0), (5, 42)]
    ]
    workbook = SimpleNamespace(
        datemode=0, sheets=lambda: [SimpleNamespace(get_rows=lambda: [cells])]
    )
    xlrd_stub = SimpleNamespace(
        XL_CELL_DATE=3,
        XL_CELL_ERROR=5,
        open_workbook=lambda file_contents: workbook,
        xldate_as_datetime=lambda value, mode: datetime(2026, 1, 5),
    )
    monkeypatch.setitem(sys.modules, "xlrd", xlrd_stub)
    assert read_xls(b"") == [[["a", "7.0", "01/05/2026", ""]]]


def test_folder_stream_uses_bounded_memory_per_file(tmp_path, monkeypatch):
    monkeypatch.setattr(folder_stream, "FILES_PER_TASK", 500)
    (tmp_path / "folder").mkdir()
    for i in range(5000):
        (tmp_path / "folder" / f"{i}.csv").touch()
    options = {name: f"file:{tmp_path}/{name}" for name in ("folder", "listings")}
    reader = folder_stream.ChangedFilesDataSource(options).streamReader(
        drop_folder.ENTRY
    )
    first_offset = reader.latestOffset()
    tracemalloc.start()
    second_offset, (_, peak_bytes) = (
        reader.latestOffset(),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert second_offset == first_offset and peak_bytes < 250 * 5000

    (tmp_path / "folder" / "77.csv").write_text("x")
    partitions = reader.partitions(first_offset, reader.latestOffset())
    changed_files = [
        row
        for partition in partitions
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]
    assert [(row["path"], row["file_bytes"]) for row in changed_files] == [
        ("77.csv", 1)
    ]


def test_python_calls_per_text_cell_are_bounded():
    rows = [[f"{row} {column}" for column in range(8)] for row in range(600)]
    content, events = make_xlsx([rows]), []
    sys.setprofile(lambda _frame, event, _value: events.append(event))
    try:
        sheets = read_xlsx(content)
    finally:
        sys.setprofile(None)
    assert sheets == [rows] and events.count("call") < 15 * 8 * 600
