"""Transform the landing layer into the curated layer: trim, deduplicate and cast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doortime.functions.dates import parse_source_date, period_order
from doortime.functions.scores import is_available, is_measure, minutes, parse_decimal
from doortime.functions.text import (
    five_digit_zip,
    or_unknown,
    state_code,
    trimmed,
    trimmed_columns,
)
from doortime.measures import TIME_MEASURES
from doortime.operators.checks import KeyRules, build_check_report, validate_tables
from doortime.operators.dedup import (
    DEDUP_AUDIT_COLUMNS,
    deduplicate,
    deduplicate_with_audit,
)
from doortime.operators.frames import with_columns_no_pushdown
from doortime.plans.landing import missing_id_reason
from doortime.schema import (
    HOSPITAL_COLUMNS,
    HOSPITAL_KEY,
    LANDING_MEASURE_COLUMNS,
    MEASURE_KEY,
    PERIOD_COLUMNS,
)

_MISSING_FACILITY_REASON = "missing_facility_id"


def standardize_hospitals(landing: DataFrame, *per: str) -> DataFrame:
    """Clean and deduplicate hospitals to one row per facility, never mixing values across rows.

    Throughout this module, ``per`` names extra grouping columns, such as a file ID. Each group is
    processed independently.
    """
    df = landing.select(*trimmed_columns(*HOSPITAL_COLUMNS), *per)
    return _clean_hospitals(
        deduplicate(df.filter(F.isnotnull("facility_id")), [*HOSPITAL_KEY, *per])
    )


def keyless_hospitals(landing: DataFrame, *per: str) -> DataFrame:
    """Return the raw hospital rows that have no facility ID, with a rejection ``reason``."""
    return landing.filter(trimmed("facility_id").isNull()).select(
        *HOSPITAL_COLUMNS, *per, F.lit(_MISSING_FACILITY_REASON).alias("reason")
    )


def sort_out_hospitals(landing: DataFrame) -> DataFrame:
    """Standardize hospitals and capture rejected rows using ``dedup.deduplicate_with_audit``.

    Combines the results of :func:`standardize_hospitals` and :func:`keyless_hospitals`.
    """
    raw_record = F.struct(
        *HOSPITAL_COLUMNS, F.lit(_MISSING_FACILITY_REASON).alias("reason")
    )
    rejected = F.when(trimmed("facility_id").isNull(), raw_record).alias("rejected")
    df = landing.select(*trimmed_columns(*HOSPITAL_COLUMNS), rejected)
    return _clean_hospitals(deduplicate_with_audit(df, HOSPITAL_KEY))


def clean_measures(landing: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Trim the landing measure rows and parse their dates. Unparseable dates become null."""
    df = landing.select(*trimmed_columns(*LANDING_MEASURE_COLUMNS), *extra_columns)
    return with_columns_no_pushdown(
        df, {name: parse_source_date(F.col(name)) for name in PERIOD_COLUMNS}
    )


def deduplicate_measures(
    landing: DataFrame, key: Sequence[str] = MEASURE_KEY, *, latest_only: bool = False
) -> DataFrame:
    """Keep the first cleaned row per complete key by condition, name, score, sample and footnote.

    Among keys that differ only by period, ``latest_only`` keeps the latest by end date, then start
    date. Each map task then drops its earlier periods before the shuffle.
    """
    extra_columns = [name for name in key if name not in LANDING_MEASURE_COLUMNS]
    cleaned = clean_measures(landing, *extra_columns).dropna(subset=list(key))
    if latest_only:
        series_key = [name for name in key if name not in PERIOD_COLUMNS]
        return deduplicate(
            cleaned, key, within=series_key, order=[period_order().desc()]
        )
    return deduplicate(cleaned, key)


def cast_measures(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert cleaned measures to the curated schema, parsing scores as minutes where applicable."""
    score = F.col("score")
    return df.select(
        "facility_id",
        "measure_id",
        "measure_name",
        *PERIOD_COLUMNS,
        minutes(score).alias("score_numeric"),
        score.alias("score_raw"),
        is_available(score).alias("score_available"),
        "sample_size",
        "footnote",
        *extra_columns,
    )


def standardize_measures(landing: DataFrame, *per: str) -> DataFrame:
    """Return one typed row per facility, measure and reporting period."""
    return cast_measures(deduplicate_measures(landing, [*MEASURE_KEY, *per]), *per)


def find_invalid_key_measures(landing: DataFrame, *per: str) -> DataFrame:
    """Return the raw measure rows dropped for an invalid key, each with its first ``reason``."""
    return _select_rejected_rows(landing, _invalid_key_reason(), *per)


def sort_out_measures(landing: DataFrame) -> DataFrame:
    """Standardize measures and capture rejected rows using ``dedup.deduplicate_with_audit``.

    Combines the results of :func:`standardize_measures` and :func:`find_invalid_key_measures`.
    """
    df = _with_rejected(landing, _invalid_key_reason())
    return cast_measures(deduplicate_with_audit(df, MEASURE_KEY), *DEDUP_AUDIT_COLUMNS)


def faulty_measures(landing: DataFrame) -> DataFrame:
    """Return the raw measure rows with an invalid key or a non-numeric time score.

    Standardization keeps rows whose only problem is the score.
    """
    score = F.col("score")
    unparseable = (
        is_measure(TIME_MEASURES) & is_available(score) & parse_decimal(score).isNull()
    )
    return _select_rejected_rows(
        landing, F.coalesce(_invalid_key_reason(), F.when(unparseable, "bad_score"))
    )


def landing_rules(
    hospitals: DataFrame, measures: DataFrame, *, allow_repeats: bool = False
) -> list[KeyRules]:
    """Return the curated layer's key rules for the landing extracts, before any row is dropped."""
    facilities = hospitals.select(trimmed_columns(*HOSPITAL_KEY))
    return [
        KeyRules(
            "landing_hospitals", facilities, HOSPITAL_KEY, allow_repeats=allow_repeats
        ),
        KeyRules(
            "landing_measures",
            clean_measures(measures),
            MEASURE_KEY,
            allow_repeats=allow_repeats,
        ),
    ]


def build_landing_report(hospitals: DataFrame, measures: DataFrame) -> DataFrame:
    """Return one row per check in :func:`landing_rules`, with a ``passed`` flag."""
    report = build_check_report(*landing_rules(hospitals, measures))
    return report.drop("rows_checked").withColumn("passed", F.col("violations") == 0)


def validate_landing(hospitals: DataFrame, measures: DataFrame) -> None:
    """Raise on the first failed :func:`build_landing_report` check, with its columns and count."""
    validate_tables(*landing_rules(hospitals, measures))


def _invalid_key_reason() -> Column:
    date_reasons = [F.when(F.isnull(name), f"bad_{name}") for name in PERIOD_COLUMNS]
    return F.coalesce(missing_id_reason(), *date_reasons)


def _clean_hospitals(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "state": state_code(F.col("state")),
            "zip_code": five_digit_zip(F.col("zip_code")),
            "county": or_unknown(F.col("county")),
            "telephone_number": or_unknown(F.col("telephone_number")),
        }
    )


def _with_rejected(landing: DataFrame, reason: Column, *per: str) -> DataFrame:
    """Validate cleaned rows, keeping the raw record in ``rejected`` where ``reason`` is set."""
    df = clean_measures(
        landing, F.struct(*LANDING_MEASURE_COLUMNS, *per).alias("rejected")
    )
    raw_record = F.col("rejected").withField("reason", reason)
    return df.withColumn("rejected", F.when(reason.isNotNull(), raw_record))


def _select_rejected_rows(landing: DataFrame, reason: Column, *per: str) -> DataFrame:
    return (
        _with_rejected(landing, reason, *per)
        .filter(reason.isNotNull())
        .select("rejected.*")
    )
