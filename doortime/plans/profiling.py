"""Profiling reports on raw deliveries, including issues that ingest and deduplication would hide."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doortime.functions.scores import parse_decimal
from doortime.functions.text import state_code, trimmed, trimmed_columns
from doortime.measures import EMERGENCY, MISSING_SCORE_MARKERS
from doortime.operators.frames import (
    expand_to_grains,
    create_literal_df,
    null_safe_join,
    union_by_name,
)
from doortime.plans.curated import clean_measures
from doortime.plans.landing import filter_by_conditions, select_rows_with_ids
from doortime.schema import (
    HOSPITAL_ATTRIBUTES,
    HOSPITAL_COLUMNS,
    LANDING_MEASURE_COLUMNS,
    MEASURE_KEY,
    PERIOD_COLUMNS,
    SOURCE_COLUMNS,
)
from doortime.sources.workspace import materialize

DELIVERY_GRAINS = {
    "state_condition": ("state", "condition_name"),
    "state": ("state",),
    "condition": ("condition_name",),
    "national": (),
}

_CORRELATED_COLUMN_GROUPS = (
    HOSPITAL_COLUMNS,
    ("condition_name", "measure_id", "measure_name", *PERIOD_COLUMNS),
    ("score", "footnote"),
    ("sample_size",),
)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14

# A frequent-items sketch of this size miscounts an item by less than 0.1% of all rows.
MAX_TRACKED_FACILITIES = 4096
HEAVY_HITTER_SHARE = 0.015


def stage_row_counts(source: DataFrame) -> DataFrame:
    """Count the rows left after each ingest and standardization step, without running either job.

    A deduplicated table has one row per key, so only key columns are read and nothing is sorted.
    """

    def unpivot_counts(counts: DataFrame) -> DataFrame:
        return counts.unpivot([], counts.columns, "stage_name", "row_count")

    valid_df = select_rows_with_ids(filter_by_conditions(source))
    source_counts = source.agg(
        F.count("*").alias("source"),
        F.count_if(F.col("condition_name") == EMERGENCY).alias("ed_rows"),
    )
    extract_counts = (
        valid_df.groupBy("facility_id")
        .count()
        .agg(
            F.zeroifnull(F.sum("count")).alias("measure_extract"),
            F.count("*").alias("hospital_reference"),
            F.count_distinct(trimmed("facility_id")).alias("hospital_standardized"),
        )
    )
    measure_counts = (
        clean_measures(valid_df)
        .select(*MEASURE_KEY)
        .distinct()
        .agg(F.count_if(_all_not_null(*MEASURE_KEY)).alias("measure_standardized"))
    )
    return union_by_name(
        map(unpivot_counts, [source_counts, extract_counts, measure_counts])
    )


def profile_columns(source: DataFrame) -> DataFrame:
    """Profile each source column: null, blank and padded rows, exact distinct count and max length.

    Correlated columns are pre-aggregated together, so a facility's attributes are unpivoted and
    trimmed once per facility rather than once per row. Each column is read once.
    """
    text, value = F.col("text"), F.col("value")
    unpivoted = union_by_name(
        source.groupBy(*columns)
        .count()
        .unpivot("count", list(columns), "column_name", "text")
        for columns in _CORRELATED_COLUMN_GROUPS
    )
    value_counts = (
        unpivoted.withColumn("value", trimmed("text"))
        .groupBy("column_name", "value")
        .agg(
            F.sum("count").alias("row_count"),
            _count_rows_where(text.isNull()).alias("null_rows"),
            _count_rows_where(text.isNotNull() & value.isNull()).alias("blank_rows"),
            _count_rows_where(text != value).alias("padded_rows"),
        )
    )
    column_names_df = create_literal_df(
        source.sparkSession, zip(SOURCE_COLUMNS), "column_name string"
    )
    count_columns = ["row_count", "null_rows", "blank_rows", "padded_rows"]
    return (
        union_by_name([value_counts, column_names_df])
        .groupBy("column_name")
        .agg(
            *[F.zeroifnull(F.sum(name)).alias(name) for name in count_columns],
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).cast("bigint").alias("max_length"),
        )
    )


def profile_score_kinds(source: DataFrame) -> DataFrame:
    """Profile the kinds of score value by measure and raw, untrimmed condition name."""
    score, number = F.col("score"), F.col("number")
    is_missing_marker = score.isin(*MISSING_SCORE_MARKERS)
    return (
        source.groupBy("condition_name", "measure_id", "score")
        .count()
        .select("condition_name", *trimmed_columns("measure_id", "score"), "count")
        .withColumn("number", parse_decimal(score))
        .groupBy("condition_name", "measure_id")
        .agg(
            F.sum("count").alias("row_count"),
            _count_rows_where(score.isNull()).alias("missing_rows"),
            _count_rows_where(is_missing_marker).alias("marker_rows"),
            _count_rows_where(number.isNotNull()).alias("number_rows"),
            _count_rows_where(~is_missing_marker & number.isNull()).alias("text_rows"),
            F.min(number).alias("min_number"),
            F.max(number).alias("max_number"),
        )
    )


def find_duplicate_measure_keys(landing: DataFrame) -> DataFrame:
    """Return duplicate measure keys with their counts of versions and distinct scores."""
    return (
        landing.groupBy(trimmed_columns(*LANDING_MEASURE_COLUMNS))
        .count()
        .groupBy(*MEASURE_KEY, "score")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("versions"))
        .groupBy(*MEASURE_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("versions").alias("versions"),
            F.count("*").alias("distinct_scores"),
        )
        .filter(_all_not_null(*MEASURE_KEY) & (F.col("row_count") > 1))
    )


def find_attribute_conflicts(source: DataFrame) -> DataFrame:
    """Return facility attributes that have conflicting values, each with its most frequent value."""
    most_frequent = F.min(F.struct((-F.col("rows")).alias("rarity"), "value"))["value"]
    return (
        source.groupBy(*HOSPITAL_COLUMNS)
        .count()
        .select(*trimmed_columns(*HOSPITAL_COLUMNS), "count")
        .unpivot(
            ["facility_id", "count"], list(HOSPITAL_ATTRIBUTES), "column_name", "value"
        )
        .filter(_all_not_null("facility_id", "value"))
        .groupBy("facility_id", "column_name", "value")
        .agg(F.sum("count").alias("rows"))
        .groupBy("facility_id", "column_name")
        .agg(
            F.count("*").alias("distinct_values"),
            F.sum("rows").alias("filled_rows"),
            most_frequent.alias("commonest_value"),
            F.max("rows").alias("commonest_rows"),
        )
        .filter(F.col("distinct_values") > 1)
    )


def estimate_distinct_facilities(source: DataFrame) -> DataFrame:
    """Return exact row counts and approximate facility counts by state and condition, with totals.

    HyperLogLog sketches are built once at the finest grain and merged for the totals. Only
    sketches are shuffled, so the shuffle cost does not grow with the number of facilities.
    """
    sketches = (
        source.select(trimmed_columns("facility_id", "state", "condition_name"))
        .filter(F.isnotnull("facility_id"))
        .groupBy(state_code(F.col("state")).alias("state"), "condition_name")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("facility_id", SKETCH_PRECISION).alias("sketch"),
        )
    )
    return (
        expand_to_grains(sketches, DELIVERY_GRAINS)
        .groupBy("grain", "state", "condition_name")
        .agg(
            F.zeroifnull(F.sum("row_count")).alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_facilities"),
        )
    )


def find_heavy_submitters(
    source: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the facilities whose estimated share of all rows is at least ``min_share``.

    Each task keeps one fixed-size frequent-items sketch, so no rows are shuffled.
    """
    k = F.lit(int(1 / min_share) + 1)
    top_k = F.call_function(
        "approx_top_k", "facility_id", k, F.lit(MAX_TRACKED_FACILITIES)
    )
    return (
        source.select(trimmed_columns("facility_id"))
        .dropna()
        .agg(top_k.alias("top"), F.count("*").alias("total_rows"))
        .select(F.inline("top").alias("facility_id", "approx_rows"), "total_rows")
        .filter(F.col("approx_rows") >= F.col("total_rows") * min_share)
    )


def find_duplicate_deliveries(files: DataFrame) -> DataFrame:
    """Return files that are byte-for-byte duplicates of an earlier file, given as ``first_file_id``.

    Only digests of the contents are shuffled.
    """
    digest = F.unhex(F.sha2("content", 256)).alias("digest")
    size = F.octet_length("content").cast("bigint").alias("bytes")
    digests = materialize(files.select("file_id", "file_name", size, digest), "digests")
    originals = digests.groupBy("digest").agg(F.min("file_id").alias("first_file_id"))
    joined = null_safe_join(digests, originals, ["digest"])
    return joined.filter(F.col("file_id") > F.col("first_file_id")).drop("digest")


def summarize_rule_effect(
    df: DataFrame, input_columns: Sequence[str], **results: Column
) -> DataFrame:
    """Return each distinct input to a rule with the rule's results and the input's ``row_count``."""
    input_counts = df.groupBy(*input_columns).agg(F.count("*").alias("row_count"))
    return input_counts.withColumns(results).select(
        *input_columns, *results, "row_count"
    )


def _count_rows_where(condition: Column) -> Column:
    """Sum ``count`` over the pre-aggregated groups that match ``condition``."""
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def _all_not_null(*names: str) -> Column:
    return F.least(F.lit(True), *map(F.isnotnull, names))
