"""Test data builders. All values are synthetic, and malformed ones are intentional."""

from __future__ import annotations

import csv
import io
import json
import math
import random
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from string import ascii_uppercase
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from gridlake.schema import MEASURES, READING_COLUMNS

_ID = pa.int64()
_TIME = pa.timestamp("us")
_TEXT = pa.string()
SCHEMAS = {
    "raw_readings": pa.schema(
        {"seq": _ID, "batch_id": _ID, "grid_id": _ID, "received_at": _TIME}
        | dict.fromkeys(READING_COLUMNS, _TEXT)
    ),
    "reading_history": pa.schema(
        {"grid_id": _ID, "datetime": _TIME}
        | dict.fromkeys(MEASURES, pa.float64())
        | {"remarks": _TEXT}
    ),
    "inbox_files": pa.schema(
        {"file_id": _ID, "grid_id": _ID, "filepath": _TEXT, "csv_text": _TEXT}
    ),
    "file_notices": pa.schema(
        {"notice_id": _ID, "published_at": _TIME, "payload": pa.binary()}
    ),
    "file_events": pa.schema(
        {
            "event_id": _ID,
            "occurred_at": _TIME,
            "event_type": _TEXT,
            "is_directory": pa.bool_(),
        }
        | {"src_path": _TEXT, "dest_path": _TEXT}
    ),
}

EDGE_CASE_TIMES = (
    *(
        None,
        "",
        "nan",
        "NULL",
        "junk",
        "2024-02-30",
        "2024-13-01",
        "2024-01-01 24:00",
        "12:00",
    ),
    *("2024", "2024-3", "2024-3-9 2:05", " 2024-03-10 02:30:00 ", "2024-03-10T02:30Z"),
    *(
        "2024-03-10 02:30:00.1234567+06:00",
        "2024-03-10Z",
        "2024-03-10 02",
        "2024-03-10\n",
    ),
)
EDGE_CASE_NUMBERS = (
    *(
        None,
        "",
        "nan",
        "NULL",
        "NaN",
        "Infinity",
        "-Infinity",
        " 12 ",
        "+12",
        "0012",
        "12.0",
    ),
    *(
        "12e0",
        ".5",
        "5.",
        "2147483648",
        "-2147483648",
        "null",
        "inf",
        "1d",
        "1,250",
        "1|2",
        " ",
    ),
    *("\t12", " nan", "0x10", "12\n"),
)
EDGE_CASE_REMARKS = (
    *(
        None,
        "",
        "nan",
        "NULL",
        "Evening_Peak",
        "Day_Peak",
        "EP",
        " evening-PEAK ",
        "DayPea\u212a",
    ),
    *(
        "a,b",
        'say "no"',
        "back\\slash",
        "two\nlines",
        "two\r\nlines",
        "   ",
        "計器 🌫",
        '"',
    ),
    "x" * 9000,
)


def make_df(spark: SparkSession, dataset: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the dataset's schema. Columns omitted from a row are null."""
    table = pa.Table.from_pylist(list(rows), SCHEMAS[dataset])
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def add_to_dataset(data_dir: Path, dataset: str, rows: Iterable[dict]) -> None:
    """Add a Parquet file to a dataset atomically, so running streams never see a partial file."""
    dataset_dir = data_dir / f"{dataset}.parquet"
    dataset_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(list(rows), SCHEMAS[dataset])
    pq.write_table(table, dataset_dir / "_upload")
    (dataset_dir / "_upload").rename(
        dataset_dir / f"{len(list(dataset_dir.iterdir()))}.parquet"
    )


def make_bronze_row(seq: int, time: str | None, **values) -> dict:
    """Build a bronze row whose defaults pass strict validation. ``values`` overrides them."""
    metadata = {
        "seq": seq,
        "batch_id": 1,
        "grid_id": 1,
        "received_at": datetime(2024, 4, 1),
    }
    return metadata | record(time) | values


def record(time: str | None, **values) -> dict:
    """Build the raw string fields of one reading."""
    defaults = {"generation_mw": "100", "demand_mw": "110", "load_shedding": "0"}
    return {"datetime": time} | defaults | values


def make_reading(time: datetime | str, **values) -> dict:
    """Build a silver row."""
    return {"grid_id": 1, "datetime": datetime.fromisoformat(str(time))} | values


def make_notice(
    notice_id: int, filepath: str | bytes | None, filename: str | None = None
) -> dict:
    """Build a file notice for ``filepath``. Bytes or None are used directly as the payload."""
    payload = filepath
    if isinstance(filepath, str):
        fields = {
            "filepath": filepath,
            "filename": filename or filepath.rpartition("/")[2],
        }
        payload = json.dumps(fields).encode()
    published_at = datetime(2024, 4, 1) + timedelta(minutes=notice_id * 37 % 101)
    return {"notice_id": notice_id, "published_at": published_at, "payload": payload}


def csv_text(*records: dict, header: Sequence[str] = READING_COLUMNS, **dialect) -> str:
    """Serialize ``records`` to a CSV string with a header row."""
    buffer = io.StringIO()
    dialect = {"lineterminator": "\n", **dialect}
    writer = csv.DictWriter(buffer, header, extrasaction="ignore", **dialect)
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def write_file(root: Path, filepath: str, content: str | bytes) -> None:
    """Write a file under ``root``."""
    (root / filepath).parent.mkdir(parents=True, exist_ok=True)
    (root / filepath).write_bytes(
        content.encode() if isinstance(content, str) else content
    )


def corrupt_files(files: Iterable[Path]) -> None:
    """Overwrite files with invalid bytes so that any job reading them fails."""
    assert (files := list(files))
    for file in files:
        file.write_bytes(b"?" * file.stat().st_size)


def make_workbook(
    sheets: dict[str, list[list] | str], *, inline: bool = False
) -> bytes:
    """Build an XLSX file. Each sheet is a list of rows (None for blank cells) or raw row XML."""
    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings = []

    def render_cell(address: str, value) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value!r}</v></c>'
        if inline:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_no: int, values: list) -> str:
        cells = (
            render_cell(f"{letter}{row_no}", value)
            for letter, value in zip(ascii_uppercase, values)
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    sheet_entries = []
    relationships = []
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for index, (name, rows) in enumerate(sheets.items()):
            rows_xml = (
                rows
                if isinstance(rows, str)
                else "".join(render_row(*r) for r in enumerate(rows, 1))
            )
            sheet_xml = f'<worksheet xmlns="{main_ns}"><sheetData>{rows_xml}</sheetData></worksheet>'
            archive.writestr(f"xl/worksheets/{index}.xml", sheet_xml)
            sheet_entries.append(f'<sheet name="{name}" r:id="s{index}"/>')
            target = f"worksheets/{index}.xml"
            relationships.append(
                f'Id="s{index}" Type="{rels_ns}/worksheet" Target="{target}"'
            )
        if shared_strings:
            archive.writestr(
                "xl/strings.xml",
                f'<sst xmlns="{main_ns}">{"".join(shared_strings)}</sst>',
            )
            relationships.append(
                f'Id="t" Type="{rels_ns}/sharedStrings" Target="/xl/strings.xml"'
            )
        workbook_xml = f'<workbook xmlns="{main_ns}" xmlns:r="{rels_ns}"><sheets>{"".join(sheet_entries)}</sheets>'
        archive.writestr("xl/workbook.xml", f"{workbook_xml}</workbook>")
        rels_xml = "".join(f"<Relationship {target}/>" for target in relationships)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
    return buffer.getvalue()


def edge_case_history(seed: int) -> list[dict]:
    """Generate short series with ties, runs, gaps and NaN/inf across year and DST boundaries."""
    rng, rows = random.Random(seed), []
    step_minutes = (
        [60] * 24 + [30] * 6 + [0.01, 59.99, 60.01, 120, 180, 181, 420, 480, 1440, 3000]
    )
    values = [95.0, 98.0, 100.0, 102.0, 110.0] * 4 + [0.0, -5.0, 1000.0, None, None]
    start_times = [
        "2023-12-27",
        "2024-03-06",
        "2023-11-02",
        "2024-02-25 11:00",
        "1969-12-29",
    ]
    for grid_id, start in enumerate(start_times):
        time = datetime.fromisoformat(start)
        measures = dict.fromkeys(MEASURES, 100.0)
        non_finite = [math.nan, math.inf, -math.inf] if grid_id % 2 else []
        for index in range(220):
            for name in MEASURES:
                if rng.random() < (0.01 if grid_id == 0 else 0.15):
                    extra_zeros = [0.0] * 15 if name == "load_shedding" else []
                    measures[name] = rng.choice(values + non_finite + extra_zeros)
            rows.append(
                make_reading(
                    time,
                    grid_id=grid_id,
                    remarks=rng.choice(EDGE_CASE_REMARKS),
                    **measures,
                )
            )
            step = 60 if grid_id == 0 else rng.choice(step_minutes)
            time += (
                timedelta(days=345)
                if (grid_id, index) == (2, 150)
                else timedelta(minutes=step)
            )
    rows.append(make_reading("2024-03-10 02:30", grid_id=8))
    rows.append(make_reading("2024-04-01 06:00", grid_id=9, demand_mw=0.0))
    rng.shuffle(rows)
    return rows


def edge_case_bronze(seed: int) -> list[dict]:
    """Generate batches with duplicate rows and timestamps, history overlap and malformed values."""
    rng, rows = random.Random(seed), []
    history = edge_case_history(seed)[:90]
    edge_cases = [{"datetime": text} for text in EDGE_CASE_TIMES]
    edge_cases += [
        {name: text} for text in EDGE_CASE_NUMBERS for name in ("generation_mw", "gas")
    ]
    for batch_id, edge_case in enumerate(edge_cases + [{}] * 40):
        received_at = datetime(2024, rng.randint(1, 4), rng.randint(1, 28))
        for index, history_row in enumerate(rng.sample(history, 3)):
            raw_values = (
                {name: _format_value(history_row.get(name)) for name in MEASURES}
                if index == 1
                else {}
            )
            time = (
                history_row["datetime"].replace(month=12)
                if index == 2
                else history_row["datetime"]
            )
            row = make_bronze_row(
                rng.getrandbits(62), time.isoformat(rng.choice(" T")), **raw_values
            )
            row |= {
                "batch_id": batch_id,
                "grid_id": history_row["grid_id"],
                "received_at": received_at,
            }
            row |= {"remarks": rng.choice(EDGE_CASE_REMARKS)} | (
                edge_case if index == 0 else {}
            )
            rows += [row] * rng.choice([1, 1, 1, 2, 5])
    rng.shuffle(rows)
    return rows


def edge_case_notices() -> list[dict]:
    """Generate notices with redeliveries, duplicate filenames and null or malformed payloads."""
    paths = [
        "data/incoming/a.csv",
        "data/incoming/held/a.csv",
        'data/incoming/é ".csv',
        None,
    ]
    paths += [b"", b"\xff\xfe{}", b"[1]", b'{"filepath": 1, "filename": "a"}']
    paths += ["data/incoming/a.csv"] * 6
    notices = [make_notice(index, path) for index, path in enumerate(paths, 1)]
    return notices[::-1] + notices[:3]


def edge_case_events() -> list[dict]:
    """Generate file watcher events for every combination of event type and path variant."""
    names = [
        "a.csv",
        "A.CSV",
        ".csv",
        "_b.csv",
        "held/c.csv",
        "d.csv ",
        "e.csv\n",
        'é "f".csv',
    ]
    events = [
        {
            "event_type": event_type,
            "is_directory": is_directory,
            "src_path": f"data/incoming/{prefix}{name}",
            "dest_path": (
                f"data/incoming/to-{prefix}{name}" if name != "_b.csv" else None
            ),
        }
        for name in names
        for event_type in (
            "existing",
            "created",
            "Created",
            "modified",
            "moved",
            "deleted",
        )
        for is_directory, prefix in ((False, ""), (False, event_type), (True, "folder"))
    ]
    random.Random(0).shuffle(events)
    start = datetime(2024, 4, 1)
    return [
        event
        | {"event_id": event_id, "occurred_at": start + timedelta(minutes=event_id % 7)}
        for event_id, event in enumerate(events)
    ]


def _format_value(value: float | None) -> str | None:
    return None if value is None else json.dumps(value).removesuffix(".0")
