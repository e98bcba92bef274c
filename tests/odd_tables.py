"""Generate a data directory of tables filled with edge-case values.

All text is synthetic and much of it is deliberately malformed. Values are sampled from short
lists so that nulls, ties, duplicate rows and duplicate keys occur frequently.
"""

from datetime import date
from pathlib import Path
from random import Random

from doortime.measures import ED_MEASURES, MODELLED_CONDITIONS
from doortime.schema import (
    HOSPITAL_TABLE,
    MEASURE_KEY,
    MEASURE_TABLE,
    SOURCE_HEADERS,
    WAREHOUSE_TABLES,
)
from tests.tables import csv_text, hospital, measure_row, update, write_data_dir

BLANKS = [None, "", " ", "\t\n"]
TEXTS = [
    'a "b", c',
    "back\\",
    "two\nlines",
    " padded\t",
    "NULL",
    "é",
    "É",
    "\U0001f3e5",
    "￮",
]
MEASURE_IDS = (
    [measure.id for measure in ED_MEASURES] + ["OP_18b"] * 4 + ["op_18b", "EDV_PILOT"]
)
NUMBERS = ["0", "-0", "3", "+3", "3.", ".5", "1e2", "-2.5E-1", "145", "145.0"]
INVALID_NUMBERS = [
    "1e999",
    "NaN",
    "Infinity",
    "12d",
    "0x1p3",
    "1_0",
    "1,046",
    "3%",
    "<1",
    "٣",
    "3\n4",
]
MISSING_VALUE_MARKERS = ["Not Available", "N/A", "not available", "n/a"]
VALID_DATES = ["01/01/2024", "12/31/2024", "02/29/2024", " 01/01/2024\t"]
INVALID_DATES = [
    "02/29/2023",
    "1/1/2024",
    "2024-01-01",
    "01/01/0000",
    "01/01/+12345",
    "13/01/2024",
]
PERIODS = [
    *[(date(year, 1, 1), date(year, 12, 31)) for year in range(2019, 2025)],
    (date(2024, 1, 1), date(2024, 6, 30)),
    (date(2024, 7, 1), date(2024, 12, 31)),
    (date(2024, 12, 31), date(2024, 1, 1)),
    (date(2022, 3, 1), date(2023, 2, 28)),
    (date(2023, 3, 1), date(2024, 2, 28)),
    (date(2023, 3, 1), date(2024, 2, 29)),
]
NEW_PERIODS = [
    (date(2025, 1, 1), date(2025, 12, 31)),
    (date(2024, 1, 1), date(2024, 3, 31)),
]

# Covers a month boundary, an interval of exactly one day, and the DST gap in the test time zone.
TIMESTAMPS = [
    "2025-07-31T23:59:59.999999",
    "2025-08-01T00:00:00",
    "2025-08-01T00:00:30",
    "2025-08-02T00:00:00",
    "2026-03-08T01:59:00",
    "2026-03-08T02:30:00",
    "2026-03-08T03:10:00",
]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = Random(seed)
    facility_ids = [f"{i:03d}" for i in range(70)] + [
        "b01",
        "B01",
        "B01 ",
        "\U0001f3e5",
        "￮",
    ]
    measure_rows = [
        _random_measure_row(rng, facility_ids, PERIODS) for _ in range(4000)
    ]
    skewed_ids = facility_ids + facility_ids[:1] * 35
    return write_data_dir(
        data_dir,
        care_extract=[_random_source_row(rng) for _ in range(1500)],
        landing_hospitals=[_random_source_row(rng) for _ in range(200)],
        landing_measures=[_random_source_row(rng) for _ in range(1500)] * 2,
        source_files=[
            (file_id, "delivery.csv", _random_delivery(rng)) for file_id in range(60)
        ],
        staged_records=[
            row for file_id in range(150) for row in _random_staged_file(rng, file_id)
        ],
        warehouse_hospitals=[
            _random_hospital_row(rng, facility_id)
            for facility_id in facility_ids[:60] + facility_ids[-5:]
        ],
        warehouse_measures={
            tuple(map(row.get, MEASURE_KEY)): row for row in measure_rows
        }.values(),
        hospital_updates=_random_updates(
            rng,
            [
                _random_hospital_row(rng, rng.choice(skewed_ids), varied=False)
                for _ in range(200)
            ],
        ),
        measure_updates=_random_updates(
            rng,
            [
                _random_measure_row(rng, skewed_ids, PERIODS[4:8] + NEW_PERIODS)
                for _ in range(900)
            ],
        ),
        hospital_listings=[_random_hospital_row(rng, f"L{i}") for i in range(40)],
    )


def _sample_with_edge_cases(
    rng: Random, typical_values: list, edge_cases: list
) -> object:
    return rng.choice(edge_cases if rng.random() < 0.15 else typical_values)


def _random_source_row(rng: Random) -> dict:
    facility_ids = ["010000"] * 12 + [f"0{i}" for i in range(25)]
    return {
        "facility_id": _sample_with_edge_cases(
            rng, facility_ids, [*BLANKS, " 01", "01\t", "NULL", "01234567890"]
        ),
        "facility_name": _sample_with_edge_cases(rng, TEXTS, BLANKS),
        "address": rng.choice(TEXTS + BLANKS + ["cr\r\nlf", "lone\rreturn"]),
        "city": rng.choice(["Alder", "Alder\xa0", None]),
        "state": _sample_with_edge_cases(
            rng, ["QA", " qb ", "qa"], [*BLANKS, "null", "QQQ"]
        ),
        "zip_code": rng.choice(["601", "12345-6789", "NULL", *BLANKS]),
        "county": rng.choice(["Birch", "NULL", *BLANKS]),
        "telephone_number": rng.choice(["555-0100", *BLANKS]),
        "condition_name": _sample_with_edge_cases(
            rng,
            [*MODELLED_CONDITIONS, *MODELLED_CONDITIONS[:1] * 2],
            [*BLANKS, " Emergency Department", "emergency department", "Other"],
        ),
        "measure_id": _sample_with_edge_cases(
            rng, MEASURE_IDS, [*BLANKS, " OP_18b", "NULL"]
        ),
        "measure_name": rng.choice(["ED time", "Former wording", None]),
        "score": _sample_with_edge_cases(
            rng,
            NUMBERS + [" 145 ", "high"],
            INVALID_NUMBERS + MISSING_VALUE_MARKERS + BLANKS,
        ),
        "sample_size": rng.choice(["50", "<11", None]),
        "footnote": _sample_with_edge_cases(
            rng, [None, "5"], ["1, 2, 3, 4, 5", *BLANKS]
        ),
        "start_date": _sample_with_edge_cases(rng, VALID_DATES, INVALID_DATES + BLANKS),
        "end_date": _sample_with_edge_cases(
            rng, VALID_DATES[:2], INVALID_DATES + BLANKS
        ),
    }


def _random_delivery(rng: Random) -> str:
    header = rng.sample(list(SOURCE_HEADERS), _sample_with_edge_cases(rng, [16], [15]))
    header += _sample_with_edge_cases(
        rng, [[], ['Owner, "legal"'], ["", "X", "X"]], [["Score"], [" State"]]
    )
    rows = [_random_source_row(rng) for _ in range(rng.choice([0, 1, 8]))]
    records = [
        [row.get(SOURCE_HEADERS.get(name)) for name in header] + ["surplus"]
        for row in rows
    ]
    records = [
        record[: _sample_with_edge_cases(rng, [len(header)], [0, 1, 5, 99])]
        for record in records
    ]
    line_terminator = rng.choice(["\n", "\r\n"])
    text = csv_text(
        [header, *records], lineterminator=line_terminator, quoting=rng.choice([0, 1])
    )
    text = rng.choice(["", "\N{BOM}"]) + rng.choice(["", line_terminator]) + text
    return _sample_with_edge_cases(
        rng, [text, text.removesuffix(line_terminator)], ["", "\N{BOM}", "\r\n"]
    )


def _random_staged_file(rng: Random, file_id: int) -> list[tuple]:
    table = rng.choice(WAREHOUSE_TABLES)
    valid_row = {HOSPITAL_TABLE: hospital("01"), MEASURE_TABLE: measure_row("01", 90)}[
        table
    ]
    edge_cases = [
        *TEXTS,
        *NUMBERS,
        *INVALID_NUMBERS,
        "",
        "tRuE",
        "yes",
        "2024-02-30",
        "2024-1-1",
        "x" * 11,
    ]

    def generate_record() -> str:
        fields = [valid_row[name] for name in table.columns]
        if rng.random() < 0.5:
            fields[rng.randrange(len(fields))] = rng.choice(edge_cases)
        text = csv_text([fields], quoting=rng.choice([0, 1])).removesuffix("\r\n")
        return _sample_with_edge_cases(
            rng, [text], [text + ",", text + "\n", '"' + text, 'a"' + text, "", "01"]
        )

    target = _sample_with_edge_cases(rng, [table.target], [table.name, "OTHER"])
    records = ['any "header', *[generate_record() for _ in range(rng.randrange(4))]]
    return [
        (file_id, record_number, target, text)
        for record_number, text in enumerate(records, 1)
    ]


def _random_hospital_row(rng: Random, facility_id: str, varied: bool = True) -> dict:
    row = hospital(facility_id, state=rng.choice(["QA", "QA", "qa", None]))
    if not varied:
        return row
    number = rng.randrange(40)
    return row | {
        "county": rng.choice(["Birch", "Birch", "Cedar", "UNKNOWN", None]),
        "zip_code": rng.choice(["1", "11", "", None]),
        "address": rng.choice(
            [None, "", "1 É Way", "1 é way", "1 é WAY", f"{number} Elm"]
        ),
        "telephone_number": rng.choice(
            [
                f"(000) 555-01{number:02d}",
                f"00055501{number:02d}",
                "555-0100",
                "UNKNOWN",
                None,
            ]
        ),
    }


def _random_measure_row(
    rng: Random, facility_ids: list[str], periods: list[tuple[date, date]]
) -> dict:
    facility_id, (start_date, end_date) = rng.choice(facility_ids), rng.choice(periods)
    typical_scores = (
        [900.0, 950.0]
        if facility_id in facility_ids[1:4]
        else [100.0, 100.0, 125.0, 130.5, 240.0]
    )
    return {
        "facility_id": facility_id,
        "measure_id": rng.choice(MEASURE_IDS),
        "measure_name": rng.choice(["Time", None]),
        "start_date": start_date,
        "end_date": end_date,
        "score_numeric": _sample_with_edge_cases(
            rng, typical_scores, [None, 0.0, -0.0, -5.0, 100.01, 1e-3]
        ),
        "score_raw": _sample_with_edge_cases(
            rng, ["3", "high", "1e2"], [None, " 3", "3\n", "", *INVALID_NUMBERS]
        ),
        "score_available": rng.random() < 0.85,
        "sample_size": _sample_with_edge_cases(
            rng, ["50", "007"], [None, "0", "<11", "1234567890", "5\n"]
        ),
        "footnote": _sample_with_edge_cases(
            rng, [None, "5"], ["", " , ", "2, 3", "3,3 ", "\t2", "a b"]
        ),
    }


def _random_updates(rng: Random, rows: list[dict]) -> list[dict]:
    updates = [
        update(update_id, rng.choice(TIMESTAMPS), row, rng.choice(TIMESTAMPS))
        for update_id, row in enumerate(rows, -20)
    ]
    return updates + rng.choices(updates, k=len(updates) // 3)
