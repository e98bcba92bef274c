"""Test the output, quarantine and validation of the ingest and standardization jobs."""

import logging

import pytest
from pyspark.errors import AnalysisException

from doortime.jobs import ingest
from doortime.jobs.quarantine import quarantine_table
from doortime.jobs.standardize import read_curated, run_standardize
from doortime.operators.checks import ValidationError
from doortime.schema import MEASURE_TABLE, SOURCE_COLUMNS, SOURCE_HEADERS
from tests.tables import create_df, source_csv, source_row, values

# Synthetic rows: a duplicate key, an ID that differs only by whitespace, and one error of each type.
ROWS = [
    source_row("001", "200", facility_name='Alder "North",\nWing \\'),
    source_row("001", "150"),
    source_row(" 001", "90", end_date="06/30/2024"),
    source_row("002", "145 min"),
    source_row("003", start_date="02/30/2024"),
    source_row(" "),
    source_row(None),
    source_row("004", measure_id=None),
    source_row("005", condition_name="emergency department"),
]


@pytest.fixture
def source(tmp_path) -> str:
    path = tmp_path / "source.csv"
    path.write_text(source_csv(ROWS), newline="")
    return str(path)


@pytest.fixture
def landing(tmp_path) -> str:
    return str(tmp_path / "landing")


@pytest.fixture
def curated(tmp_path):
    return tmp_path / "curated"


@pytest.mark.parametrize("source_format", ["csv", "deliveries"])
def test_ingest_row_counts_reconcile(spark, source, landing, caplog, source_format):
    with caplog.at_level(logging.INFO, "doortime"):
        counts = ingest.run_ingest(spark, source, landing, source_format=source_format)
    assert counts == (9, 8, 2, 6, 5)
    assert str(counts) in caplog.text

    hospitals_df, measures_df = ingest.read_landing(spark, landing)
    assert ("001", 'Alder "North",\nWing \\') in values(
        hospitals_df, "facility_id", "facility_name"
    )
    assert values(measures_df.filter("facility_id = '001'"), "score") == [
        ("150",),
        ("200",),
    ]
    rejected_df = quarantine_table(spark, landing, ingest.MEASURE_EXTRACT).read()
    assert values(rejected_df, "reason") == [
        ("missing_facility_id",),
        ("missing_measure_id",),
    ]


@pytest.mark.parametrize(
    ("source_format", "header"),
    [("csv", SOURCE_HEADERS), ("csv", SOURCE_COLUMNS), ("deliveries", SOURCE_HEADERS)],
)
def test_stray_quote_before_multiline_fields_does_not_drop_rows(
    spark, tmp_path, landing, source_format, header
):
    rows = [source_row("00", facility_name="PIPE")]
    rows += [source_row(f"1{i}", address="two\nlines") for i in range(10)]
    _, records = source_csv(rows).replace("PIPE", '5" PIPE').split("\r\n", 1)
    path = tmp_path / "source.csv"
    path.write_text(f"{','.join(header)}\r\n{records}", newline="")
    counts = ingest.run_ingest(spark, str(path), landing, source_format=source_format)
    assert counts == (11, 11, 0, 11, 11)


def test_both_jobs_execute_expected_number_of_queries(
    spark, source, landing, curated, executed_plans
):
    with executed_plans() as plans:
        ingest.run_ingest(spark, source, landing)
    assert len(plans) == 4
    plans_using_cache = [plan for plan in plans if "InMemoryRelation" in plan]
    assert len(plans_using_cache) == 3
    assert all(
        "EqualTo(Condition,Emergency Department)" in plan for plan in plans_using_cache
    )
    with executed_plans() as plans:
        run_standardize(spark, landing, str(curated))
    assert len(plans) == 6


def test_parquet_source_is_read_twice_and_not_cached(
    spark, landing, tmp_path, executed_plans, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    path = str(tmp_path / "source.parquet")
    create_df(spark, "care_extract", ROWS).write.parquet(path)
    with executed_plans() as plans:
        assert ingest.run_ingest(spark, path, landing, source_format="parquet") == (
            9,
            8,
            2,
            6,
            5,
        )
    assert sum(path in plan for plan in plans) == 2
    assert not any("InMemoryRelation" in plan for plan in plans)


def test_source_preaggregation_preserves_counts_and_rows(spark, tmp_path):
    # Synthetic rows with empty strings and nulls. Each appears twice in the source.
    edge_case_rows = [
        source_row("", footnote=""),
        source_row("006", measure_id=""),
        source_row(None, measure_id="*"),
        source_row("007", facility_name="", city="Birch"),
        source_row("007", facility_name=None, city="Alder"),
        dict.fromkeys(SOURCE_COLUMNS),
    ]
    source_df = create_df(spark, "care_extract", (ROWS + edge_case_rows) * 2)

    def ingest_and_collect(name: str, **options: bool) -> list:
        landing_dir = str(tmp_path / name)
        assert ingest.ingest(source_df, landing_dir, **options) == (30, 26, 10, 16, 6)
        rejected_df = quarantine_table(
            spark, landing_dir, ingest.MEASURE_EXTRACT
        ).read()
        return [
            (df.dtypes, values(df))
            for df in (*ingest.read_landing(spark, landing_dir), rejected_df)
        ]

    assert ingest_and_collect("condensed") == ingest_and_collect(
        "whole", cache_selection=True
    )


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([], "hospital is empty"),
        (ROWS[-2:] * 2, r"measure has 2 row\(s\) with a null measure_id"),
    ],
)
def test_invalid_preaggregated_source_is_rejected_before_writing(
    spark, landing, tmp_path, rows, message
):
    with pytest.raises(ValidationError, match=message):
        ingest.ingest(create_df(spark, "care_extract", rows), landing, strict=True)
    assert not (tmp_path / "landing").exists()


def test_second_ingest_overwrites_previous_output(spark, source, landing, tmp_path):
    ingest.run_ingest(spark, source, landing)
    ingest.ingest(create_df(spark, "care_extract", ROWS[:4]), landing, single_file=True)
    assert [
        extract_df.count() for extract_df in ingest.read_landing(spark, landing)
    ] == [3, 4]
    assert len(list(tmp_path.glob("landing/*/*.csv"))) == 2
    assert quarantine_table(spark, landing, ingest.MEASURE_EXTRACT).read().isEmpty()


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"strict": True}, r"hospital has 1 row\(s\) with a null facility_id"),
        ({"conditions": ["Sepsis Care"]}, "hospital is empty"),
    ],
)
def test_ingest_writes_nothing_when_validation_fails(
    spark, source, landing, tmp_path, options, message
):
    with pytest.raises(ValidationError, match=message):
        ingest.run_ingest(spark, source, landing, **options)
    assert not (tmp_path / "landing").exists()


def test_invalid_delivery_is_quarantined_or_raises_in_strict_mode(
    spark, source, landing, tmp_path
):
    (tmp_path / "renamed.csv").write_text(source_csv(ROWS).replace("Score", "Result"))
    source_glob = str(tmp_path / "*.csv")
    with pytest.raises(ValidationError, match=r"source files: missing \(1\)"):
        ingest.run_ingest(
            spark, source_glob, landing, source_format="deliveries", strict=True
        )
    assert ingest.run_ingest(
        spark, source_glob, landing, source_format="deliveries"
    ).source == len(ROWS)
    report_df = quarantine_table(spark, landing, ingest.SOURCE_FILES).read()
    assert values(report_df, "file_name", "header_name") == [("renamed.csv", "Score")]


@pytest.mark.parametrize("job", [ingest.run_ingest, run_standardize])
def test_missing_input_raises_error(spark, tmp_path, job):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        job(spark, str(tmp_path / "absent"), str(tmp_path / "output"))


def test_standardization_row_counts_reconcile_on_every_run(
    spark, source, landing, curated
):
    ingest.run_ingest(spark, source, landing)
    for _ in range(2):
        assert run_standardize(spark, landing, str(curated), single_file=True) == [
            ("hospital_standardized", 5, 1, 1, 3),
            ("ed_throughput_standardized", 6, 2, 1, 3),
        ]
    measures_df = read_curated(spark, str(curated), MEASURE_TABLE)
    assert values(measures_df, "facility_id", "score_numeric", "score_available") == [
        ("001", 90.0, True),
        ("001", 150.0, True),
        ("002", None, True),
    ]
    (output_file,) = curated.glob(f"{MEASURE_TABLE.name}/*.csv")
    assert output_file.read_text().splitlines()[0] == ",".join(MEASURE_TABLE.columns)
    rejected_df = quarantine_table(spark, str(curated), MEASURE_TABLE.name).read()
    assert values(rejected_df, "facility_id", "reason") == [
        (" ", "missing_facility_id"),
        ("003", "bad_start_date"),
    ]


@pytest.mark.parametrize(
    ("row", "strict", "message"),
    [
        (source_row("001", "145 min"), True, r"bad_score \(1\)"),
        (source_row("001", end_date="2024-12-31"), True, r"bad_end_date \(1\)"),
        (
            source_row("001", end_date="2024-12-31"),
            False,
            "ed_throughput_standardized is empty",
        ),
    ],
)
def test_neither_table_is_written_if_one_fails_validation(
    spark, landing, curated, row, strict, message
):
    ingest.ingest(create_df(spark, "care_extract", [row]), landing)
    with pytest.raises(ValidationError, match=message):
        run_standardize(spark, landing, str(curated), strict=strict)
    assert not curated.exists()
