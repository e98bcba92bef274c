"""Test the CSV readers against Python's CSV writer using synthetic edge-case data."""

import csv
import io
from itertools import pairwise
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from doortime.operators.checks import ValidationError
from doortime.queries.ingestion import read_source_blocks
from doortime.schema import SOURCE_COLUMNS, SOURCE_HEADERS
from doortime.sources import deliveries
from doortime.sources.csv_files import read_csv, write_csv
from doortime.sources.records import read_records, read_records_from_blocks, with_fields
from doortime.sources.tables import table_path
from tests.tables import csv_text, create_df, source_csv, source_row, values

FRAGMENTS = [
    "a",
    "007",
    " ",
    "\t",
    ",",
    '"',
    "\\",
    "\n",
    "\r\n",
    "\r",
    "#",
    "NULL",
    "é",
    "\U0001f3e5",
]
PARSER_SENTINELS = ["\x00", "\ufeff", "\uffff"]


def generate_edge_case_rows(
    num_rows: int, width: int, fragments: list[str] = FRAGMENTS
) -> list[tuple]:
    rng = Random(num_rows)
    return [
        tuple(
            "".join(rng.choices(fragments, k=rng.randrange(5))) or None
            for _ in range(width)
        )
        for _ in range(num_rows)
    ]


def rows_match(actual_df, expected) -> bool:
    return sorted(map(tuple, actual_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_round_trip_preserves_values(spark, tmp_path, single_file):
    rows = generate_edge_case_rows(2000, 3, FRAGMENTS + PARSER_SENTINELS)
    df = create_df(spark, "a string, b string, c string", rows).repartition(3)
    write_csv(df, str(tmp_path), single_file=single_file)
    assert len(list(tmp_path.glob("*.csv"))) == (1 if single_file else 3)
    assert rows_match(read_csv(spark, str(tmp_path), "abc"), rows)


def test_columns_are_selected_by_header_name(spark, tmp_path):
    path = tmp_path / "source.csv"
    path.write_text('\ufeff"Score",Owner,Facility ID\r\n12,x,001\r\n', newline="")
    assert values(read_csv(spark, str(path), ["facility_id", "score"])) == [
        ("001", "12")
    ]
    with pytest.raises(ValidationError, match="exactly one column for: state"):
        read_csv(spark, str(path), ["facility_id", "state"])
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv(spark, str(tmp_path / "absent.csv"), ["score"])


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text(max_size=6), min_size=3, max_size=3), min_size=20, max_size=60
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_parses_arbitrary_text_fields(spark, rows, quoting):
    texts = [csv_text([row], quoting=quoting).removesuffix("\r\n") for row in rows]
    parsed_df = with_fields(create_df(spark, "record_text string", zip(texts)), 3)
    expected = [[value or None for value in row] for row in rows]
    assert [row.fields for row in parsed_df.collect()] == expected


def test_malformed_record_does_not_affect_next_record(spark):
    malformed_records = [
        "a\nb,c",
        "a\uffffb,c",
        '"open,b',
        'a,"b"c"',
        "a\rb",
        "," * 30_000,
        "",
    ]
    texts = [text for record in malformed_records for text in (record, "x,y")]
    parsed_df = with_fields(
        create_df(spark, "record_text string", zip(texts)).repartition(1), 2
    )
    valid_fields = [
        row.fields for row in parsed_df.collect() if row.record_text == "x,y"
    ]
    assert valid_fields == [["x", "y"]] * len(malformed_records)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("extra_columns", [0, 30])
def test_delivery_rows_match_between_table_and_block_reads(
    spark, tmp_path, configure, line_end, extra_columns
):
    rows = generate_edge_case_rows(
        300, len(SOURCE_COLUMNS), FRAGMENTS + PARSER_SENTINELS
    )
    records = [
        ["extra"] * extra_columns + list(row)[::-1] for row in [SOURCE_HEADERS, *rows]
    ]
    content = "\ufeff" + line_end + csv_text(records, lineterminator=line_end)
    (tmp_path / "delivery.csv").write_text(content, newline="")
    configure({"spark.sql.files.maxPartitionBytes": "1500"})

    files_df = create_df(spark, "source_files", [(1, "delivery.csv", content)])
    assert rows_match(deliveries.from_contents(files_df).rows.drop("file_id"), rows)
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
    assert rows_match(
        deliveries.from_path(spark, str(tmp_path)).rows.drop("file_id"), rows
    )


def test_delivery_with_header_drift_is_reported_and_skipped(spark, tmp_path):
    (tmp_path / "sound file.csv").write_text(source_csv([source_row("01")]))
    (tmp_path / "drifted.csv").write_text(
        source_csv([source_row("02")]).replace("Sample", "N")
    )
    delivery = deliveries.from_path(spark, str(tmp_path))
    assert values(delivery.rows, "facility_id") == [("01",)]
    assert values(deliveries.detect_header_drift(delivery.headers).drop("file_id")) == [
        ("drifted.csv", "N", "unexpected"),
        ("drifted.csv", "Sample", "missing"),
    ]


def test_stray_quotes_do_not_merge_records(spark, tmp_path):
    lines = [
        "id,part",
        '1,5" pipe',
        '2,"val\nve"',
        '3,7" pipe',
        '4,"t\n\nap"',
        '5,9" pipe',
        "6,hose",
    ]
    (tmp_path / "parts.csv").write_text("\n".join(lines))
    records_df = read_records(spark, str(tmp_path))
    assert values(records_df, "record_no", "record_text") == list(enumerate(lines, 1))


def test_reads_records_across_arbitrary_block_boundaries(
    spark, tmp_path, configure, monkeypatch
):
    rng = Random(3)
    fields = [
        "a",
        '5" pipe',
        '"b,c"',
        '"d""\r\n"',
        '"\n\n1,2\n"',
        '"e"f"',
        '"' + "g,h\n" * 60 + '"',
    ]
    texts = [",".join(rng.choices(fields, k=3)) for _ in range(150)]
    content = "\ufeff" + "".join(
        text + rng.choice(["\n", "\r\n", "\n\n"]) for text in texts
    )
    (tmp_path / "parts.csv").write_text(content, newline="")
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    monkeypatch.setattr("doortime.sources.records._LINES_PER_BLOCK", 7)

    offsets = [0, *sorted(rng.sample(range(1, len(content)), 900)), len(content)]
    block_rows = [
        ("parts", start * 50, content[start:stop]) for start, stop in pairwise(offsets)
    ]
    blocks_df = create_df(
        spark, "file_id string, block_id bigint, content string", block_rows[::-1]
    )
    for records_df in (
        read_records(spark, str(tmp_path)),
        read_records_from_blocks(blocks_df),
    ):
        assert values(records_df, "record_no", "record_text") == list(
            enumerate(texts, 1)
        )


def test_sample_blocks_match_python_csv_reader(spark, sample_dir):
    blocks_pdf = (
        pq.read_table(table_path(sample_dir, "source_blocks"))
        .sort_by("block_id")
        .to_pandas()
    )
    expected = []
    for file_name, content in (
        blocks_pdf.groupby("file_name").content.agg("".join).items()
    ):
        csv.field_size_limit(len(content) + 1)
        reader = csv.DictReader(io.StringIO(content.lstrip("\ufeff\r\n"), newline=""))
        if all(reader.fieldnames.count(header) == 1 for header in SOURCE_HEADERS):
            expected += [
                (file_name, *[row[header] or None for header in SOURCE_HEADERS])
                for row in reader
            ]
    assert expected and rows_match(read_source_blocks(spark, sample_dir), expected)


def test_long_record_is_not_truncated(spark, tmp_path):
    address = ("x" * 1023 + "\n") * 17 * 1024
    rows = [source_row("01"), source_row("02", address=address), source_row("03")]
    (tmp_path / "long.csv").write_text(source_csv(rows), newline="")
    parsed_df = deliveries.from_path(spark, str(tmp_path)).rows
    actual = values(parsed_df.selectExpr("facility_id", "length(address)"))
    assert actual == [("01", 12), ("02", len(address)), ("03", 12)]


def test_file_with_unclosed_quote_is_reported_and_skipped(spark, tmp_path):
    (tmp_path / "sound.csv").write_text(source_csv([source_row("01")]))
    rows = [source_row("02"), source_row("03"), source_row("04")]
    (tmp_path / "open.csv").write_text(source_csv(rows).replace("\n03", '\n"03'))
    delivery = deliveries.from_path(spark, str(tmp_path))
    assert values(delivery.rows, "facility_id") == [("01",)]
    report_df = deliveries.find_invalid_files(delivery)
    assert values(report_df, "file_name", "reason") == [("open.csv", "unclosed_quote")]


def test_field_parsing_is_independent_of_record_length(spark):
    texts = [
        prefix + "x" * length
        for prefix in ('"ab"c,"d,e"f,', '"a,b",,')
        for length in (1, 30_000)
    ]
    parsed_rows = with_fields(
        create_df(spark, "record_text string", zip(texts)), 3
    ).collect()
    malformed, long_malformed, valid, long_valid = (
        row.fields[:-1] for row in parsed_rows
    )
    assert malformed == long_malformed and valid == long_valid == ["a,b", None]
