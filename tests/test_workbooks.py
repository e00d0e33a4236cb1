"""Tests for workbook conversion and the strict rebuild from workbook sources."""

from __future__ import annotations

import io
import os

import pytest

from gridlake.plans.exports import convert_workbooks
from gridlake.sources import xlsx
from gridlake.sources.workbooks import WorkbookFolder
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import write_file, make_workbook

SHEET = [
    ["remarks", "frequency", "datetime", "gas", "gas"],
    [' a, "b"\n計器 ', 50, 45292.770833333, 12.0, 99],
    [],
    ["nan", None, "2024-1-2 3:00", 1e-07],
    ["", None, 45292.999999, 1.5e22],
    [None, 50],
    ["NA", None, 1e9, "null"],
    [None, None, None],
]
SHEET_AS_TEXT = [
    (2, "2024-01-01 18:30:00", "12", None, ' a, "b"\n計器 '),
    (4, "2024-1-2 3:00", "0.0000001", None, None),
    (5, "2024-01-02 00:00:00", "15000000000000000000000", None, None),
    (6, None, None, None, None),
    (7, "1000000000", None, None, "NA"),
]


def convert(lake, tmp_path, files: dict[str, bytes], **options):
    for name, content in files.items():
        write_file(tmp_path / "books", name, content)
    folder = WorkbookFolder(lake.spark, str(tmp_path / "books"), **options)
    return convert_workbooks(lake, folder, str(tmp_path / "csv"))


def test_converts_cells_to_strings_and_reports_unreadable_workbooks(lake, tmp_path):
    valid_workbook = make_workbook({"Cover": [["title"]], "Sheet1": SHEET})
    # Simulate corruption: a truncated file, and a sheet with malformed XML after a valid row.
    unreadable_files = {
        "cut.xlsx": valid_workbook[:-40],
        "broken.xlsx": make_workbook(
            {"Sheet1": '<row r="2"><c><v>1</v></c></row><row>'}
        ),
        "other.xlsx": make_workbook({"sheet1": SHEET}),
        "empty.xlsx": b"",
    }
    readable_files = {
        "a.xlsx": valid_workbook,
        "deep/_b.xlsx": make_workbook({"Sheet1": SHEET}, inline=True),
        "header.xlsx": make_workbook({"Sheet1": SHEET[:1]}),
    }
    conversion = convert(lake, tmp_path, readable_files | unreadable_files)
    actual_df = conversion.rows.select("row_no", "datetime", "gas", "coal", "remarks")
    assert_same_rows(actual_df, SHEET_AS_TEXT * 2)
    assert conversion.row_count == 10
    assert {row.filepath for row in conversion.unreadable.collect()} == set(
        unreadable_files
    )


LONG_SHEET = [
    ["gas", "remarks"],
    *([n, f'<row r="{n}">'] if n % 7 else [] for n in range(2, 3000)),
]


@pytest.mark.parametrize("piece_bytes", [13, 500, xlsx.PIECE_BYTES])
@pytest.mark.parametrize("shares", [2, 5])
def test_sheet_splits_cover_each_row_exactly_once(monkeypatch, piece_bytes, shares):
    monkeypatch.setattr(xlsx, "PIECE_BYTES", piece_bytes)
    cell = "<c><v>1</v></c></row>"
    partly_numbered_xml = "".join(
        f'<row>{cell}<row>{cell}<row r="{n}">{cell}' for n in range(9, 99, 9)
    )
    for sheet in (LONG_SHEET, partly_numbered_xml):
        workbook = io.BytesIO(make_workbook({"Sheet1": sheet}, inline=True))
        header, *rows = xlsx.iter_sheet_rows(workbook, "Sheet1")
        splits = [
            list(xlsx.iter_sheet_rows(workbook, "Sheet1", index, shares))
            for index in range(shares)
        ]
        assert [split[0] for split in splits] == [header] * shares
        assert sorted(row for split in splits for row in split[1:]) == rows


def test_large_workbook_conversion_is_parallel_and_all_or_nothing(lake, tmp_path):
    # Corrupt the last row, which only one of the tasks reads.
    cells = [*(["<v>1</v>"] * 5000), "<v>one</v>"]
    corrupt_xml = "".join(
        f'<row r="{n}"><c>{cell}</c></row>' for n, cell in enumerate(cells, 2)
    )
    workbooks = {
        "a.xlsx": make_workbook({"Sheet1": LONG_SHEET}),
        "b.xlsx": make_workbook({"Sheet1": corrupt_xml}),
    }
    conversion = convert(lake, tmp_path, workbooks, bytes_per_share=4000)
    expected = [(row[0], str(row[0]), row[1]) for row in LONG_SHEET[1:] if row]
    assert_same_rows(conversion.rows.select("row_no", "gas", "remarks"), expected)
    assert conversion.row_count == len(expected)
    assert conversion.rows.select("_metadata.file_name").distinct().count() > 1
    assert collect_rows(conversion.unreadable.select("filepath")) == [("b.xlsx",)]


def test_conversion_handles_huge_files_and_special_filenames(lake, tmp_path):
    # ZIP archives allow leading bytes, so a sparse prefix makes the file huge without filling the disk.
    write_file(tmp_path / "books", "_huge.xlsx", b"")
    os.truncate(tmp_path / "books/_huge.xlsx", 3 * 1024**3)
    with (tmp_path / "books/_huge.xlsx").open("ab") as file:
        file.write(make_workbook({"Sheet1": SHEET}))
    conversion = convert(
        lake, tmp_path, {"s 10:30.xlsx": make_workbook({"Sheet1": SHEET})}
    )
    assert (
        conversion.row_count == 2 * len(SHEET_AS_TEXT)
        and conversion.unreadable.isEmpty()
    )


def test_parses_rich_text_formulas_and_cells_without_references(lake, tmp_path):
    def make_inline_cell(xml: str) -> str:
        return f'<c t="inlineStr"><is>{xml}</is></c>'

    header = "".join(
        make_inline_cell(f"<t>{name}</t>")
        for name in ("gas", "coal", "hydro", "remarks")
    )
    values = '<c><f>1+1</f><v>2</v></c><c t="e"><v>#N/A</v></c><c t="b"><v>1</v></c>'
    remark = make_inline_cell(
        "<r><t>a_x000D_</t></r><r><t>b</t></r><rPh><t>sound</t></rPh>"
    )
    workbook = make_workbook(
        {"Sheet1": f"<row>{header}</row><row>{values}{remark}</row>"}
    )
    actual_df = convert(lake, tmp_path, {"a.xlsx": workbook}).rows
    assert collect_rows(
        actual_df.select("row_no", "gas", "coal", "hydro", "remarks")
    ) == [(2, "2", "#N/A", "True", "a\rb")]
