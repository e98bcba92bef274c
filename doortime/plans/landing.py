"""Source-to-landing transformations: filter by condition and split into hospital and measure extracts.

No cleaning happens here. Values land as delivered, except that empty strings become null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doortime.functions.text import null_if_empty
from doortime.measures import EMERGENCY
from doortime.operators.checks import (
    KeyRules,
    build_check_report,
    validate_tables,
    with_first_failure,
)
from doortime.operators.dedup import deduplicate
from doortime.schema import (
    HOSPITAL_COLUMNS,
    HOSPITAL_KEY,
    LANDING_MEASURE_COLUMNS,
    MEASURE_ID_COLUMNS,
    SOURCE_COLUMNS,
)

# Placeholder measure id for a pre-aggregated row, which may cover any number of measures.
_ANY_MEASURE = "*"


def filter_by_conditions(
    source: DataFrame,
    conditions: Sequence[str] = (EMERGENCY,),
    extra: Sequence[str] = (),
) -> DataFrame:
    """Return the source rows that match one of ``conditions`` exactly, including case and whitespace."""
    return source.filter(F.col("condition_name").isin(*conditions)).select(
        *[null_if_empty(name).alias(name) for name in SOURCE_COLUMNS], *extra
    )


def preaggregate_source(source: DataFrame, conditions: Sequence[str]) -> DataFrame:
    """Pre-aggregate the source for the ingest counts, the hospital extract and the quarantine.

    ``copies`` is the number of source rows in each group. Rows of other conditions form one group,
    and valid rows are grouped by hospital attributes. Rows missing an id are kept unaggregated.
    """
    is_selected = F.col("condition_name").isin(*conditions)
    is_missing_id = (
        null_if_empty("facility_id").isNull() | null_if_empty("measure_id").isNull()
    )
    group_columns = ("condition_name", *HOSPITAL_COLUMNS)
    detail_columns = [name for name in SOURCE_COLUMNS if name not in group_columns]
    rejected = F.struct(
        *detail_columns, F.monotonically_increasing_id().alias("rejection_no")
    )
    measure_id = F.when(F.isnull("rejection_no"), _ANY_MEASURE).otherwise(
        F.col("measure_id")
    )
    return (
        source.select(
            F.when(is_selected & is_missing_id, rejected).alias("rejected"),
            *[F.when(is_selected, F.col(name)).alias(name) for name in group_columns],
        )
        .groupBy("rejected", *group_columns)
        .agg(F.count("*").alias("copies"))
        .select(*group_columns, "rejected.*", "copies")
        .withColumn("measure_id", measure_id)
    )


def compute_ingest_counts(
    source: DataFrame, conditions: Sequence[str], *, condensed: bool = False
) -> DataFrame:
    """Return one row with the read, selected, rejected and per-extract row counts, using one scan.

    Throughout this module, ``condensed`` means that the input comes from :func:`preaggregate_source`.
    """
    row_weight = F.col("copies") if condensed else F.lit(1)
    is_selected = F.col("condition_name").isin(*conditions)
    is_eligible = is_selected & F.isnotnull(null_if_empty("measure_id"))
    facility_id = F.when(is_eligible, null_if_empty("facility_id")).alias("facility_id")
    facility_counts = source.groupBy(facility_id).agg(
        F.sum(row_weight).alias("source"),
        F.sum(F.when(is_selected, row_weight)).alias("selected"),
    )
    selected_count = F.col("selected")
    has_ids = F.isnotnull("facility_id")
    counts = [
        "source",
        selected_count,
        F.when(~has_ids, selected_count),
        F.when(has_ids, selected_count),
    ]
    return facility_counts.agg(
        *[F.zeroifnull(F.sum(count)) for count in counts], F.count("facility_id")
    )


def select_rows_with_ids(df: DataFrame) -> DataFrame:
    """Return the rows that have both a facility id and a measure id."""
    return df.filter(F.isnotnull("facility_id") & F.isnotnull("measure_id"))


def select_rows_missing_ids(df: DataFrame) -> DataFrame:
    """Return the rows missing a facility id or measure id, with a rejection ``reason``."""
    return df.withColumn("reason", missing_id_reason()).filter(F.isnotnull("reason"))


def missing_id_reason() -> Column:
    """Return the rejection reason for a measure row's first missing id, or null if it has both."""
    return F.coalesce(
        *[F.when(F.isnull(name), f"missing_{name}") for name in MEASURE_ID_COLUMNS]
    )


def build_hospital_extract(
    df: DataFrame, *extra_keys: str, condensed: bool = False
) -> DataFrame:
    """Deduplicate hospital attributes to one row per facility id and any ``extra_keys``.

    The source repeats a facility's attributes on all of its rows.
    """
    hospitals = df.select(*HOSPITAL_COLUMNS, *extra_keys)
    return deduplicate(
        hospitals if condensed else hospitals.distinct(), [*HOSPITAL_KEY, *extra_keys]
    )


def measure_extract(df: DataFrame) -> DataFrame:
    """Drop the facility attributes. Duplicates are kept so that standardization can count them."""
    return df.select(*LANDING_MEASURE_COLUMNS)


def extract_rules(df: DataFrame) -> list[KeyRules]:
    """Return the validation rules that both extracts must pass before either is written."""
    facilities = df.select(*HOSPITAL_KEY).distinct()
    return [
        KeyRules("hospital", facilities, HOSPITAL_KEY, allow_repeats=True),
        KeyRules("measure", df, MEASURE_ID_COLUMNS, allow_repeats=True),
    ]


def build_ingest_report(source: DataFrame) -> DataFrame:
    """Report the ingest checks on the raw source; ``stops_job`` marks where a strict run fails."""
    return with_first_failure(
        build_check_report(*extract_rules(filter_by_conditions(source))), "stops_job"
    )


def validate_source(source: DataFrame) -> None:
    """Raise on the first failed check of :func:`build_ingest_report`, with the column and count."""
    validate_tables(*extract_rules(filter_by_conditions(source)))
