"""Merge updates published after the initial warehouse load and build their change history.

An update takes precedence over the loaded row. Among updates, the greatest ``published_at`` wins,
with ties broken by the greatest ``update_id``. Merges are thus order-independent and idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doortime.functions.dates import period_order
from doortime.functions.scores import is_measure, reported_value
from doortime.measures import ED_MEASURES, ED_TIME, Measure
from doortime.operators.dedup import keep_latest
from doortime.operators.frames import (
    null_safe_join,
    prefilter_by_keys,
    split_by_keys,
    union_by_name,
    with_prefilter_flag,
)
from doortime.operators.running import (
    with_previous,
    with_running_totals,
    with_range_segments,
)
from doortime.plans.kpis import ed_time_summary
from doortime.plans.mart import RANK_COLUMNS
from doortime.plans.star import (
    DIMENSION_COLUMNS,
    USAGE_KEY,
    build_measure_fact,
    count_measure_usage,
    stage_hospitals,
)
from doortime.schema import (
    HOSPITAL_ATTRIBUTES,
    HOSPITAL_KEY,
    MEASURE_KEY,
    PERIOD_COLUMNS,
    VERSION_COLUMNS,
    TableSpec,
)
from doortime.sources.workspace import materialize


def with_version_columns(df: DataFrame) -> DataFrame:
    """Add missing version columns as nulls, so that any update compares as newer."""
    types = {"published_at": "timestamp_ntz", "update_id": "bigint"}
    return df.withColumns(
        {
            name: F.lit(None).cast(dtype)
            for name, dtype in types.items()
            if name not in df.columns
        }
    )


def select_newer_versions(
    current: DataFrame, updates: DataFrame, table: TableSpec, *, narrowed: bool = False
) -> DataFrame:
    """Return the latest update per key, unless ``current`` has the same or a later version.

    ``change_kind`` is ``inserted``, ``updated`` or ``unchanged``. ``current`` is first filtered to
    the updated keys to avoid shuffling unaffected rows. Set ``narrowed`` if it has already been
    filtered.
    """
    values = F.struct(*[name for name in table.columns if name not in table.key])
    version = F.struct(*VERSION_COLUMNS)
    affected = with_version_columns(current)
    if not narrowed:
        updated_keys = updates.select(*table.key)
        candidates, _ = prefilter_by_keys(affected, updated_keys)
        affected = null_safe_join(
            candidates, updated_keys.distinct(), table.key, "left_semi"
        )
    existing = keep_latest(affected, table.key, VERSION_COLUMNS).select(
        *table.key, values.alias("old_values"), version.alias("old_version")
    )
    change_kind = (
        F.when(F.isnull("old_version"), "inserted")
        .when(values == F.col("old_values"), "unchanged")
        .otherwise("updated")
    )
    return (
        keep_latest(updates, table.key, VERSION_COLUMNS)
        .join(existing, list(table.key), "left")
        .filter(F.isnull("old_version") | (version > F.col("old_version")))
        .select(*table.columns, *VERSION_COLUMNS, change_kind.alias("change_kind"))
    )


def update_measure_usage(
    usage: DataFrame, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Incrementally update stored ``count_measure_usage`` counts, dropping unused measure names."""
    decrements = count_measure_usage(removed).withColumn("count", -F.col("count"))
    counts = union_by_name([usage, count_measure_usage(added), decrements])
    return (
        counts.groupBy(*USAGE_KEY)
        .agg(F.sum("count").alias("count"))
        .filter("count > 0")
    )


def table_changes(
    before: DataFrame,
    after: DataFrame,
    key: Sequence[str],
    summed: Column | str,
    upserted: DataFrame | None = None,
) -> DataFrame:
    """Diff two table versions by key into one row of counts and the ``summed`` total of ``after``.

    If the versions share all files except those holding the ``upserted`` rows, only the upserted
    keys can differ. The shared files are then scanned once for both versions, and unaffected rows
    are counted and summed map-side.
    """
    values = F.struct(*[name for name in before.columns if name not in key])
    if upserted is None:
        old_rows = before.select(*key, values.alias("before"))
        new_rows = after.select(*key, values, summed).toDF(*key, "after", "summed")
        diff = null_safe_join(old_rows, new_rows, key, "full").withColumn(
            "_count", F.lit(1)
        )
    else:
        join_key = [*key, "_contested"]
        groups = _aggregate_unaffected_rows(before, upserted.select(*key), summed)
        old_rows = groups.select(*join_key, values.alias("before"), "_count", "_sum")
        new_rows = upserted.select(*key, F.lit(True), values, summed).toDF(
            *join_key, "after", "summed"
        )
        diff = null_safe_join(old_rows, new_rows, join_key, "full").select(
            "before",
            F.coalesce("after", "before").alias("after"),
            F.when(F.isnull("after"), F.col("_sum"))
            .otherwise(F.col("summed"))
            .alias("summed"),
            F.coalesce("_count", F.lit(1)).alias("_count"),
        )
    count_predicates = {
        "rows_before": F.isnotnull("before"),
        "rows_after": F.isnotnull("after"),
        "rows_added": F.isnull("before"),
        "rows_removed": F.isnull("after"),
        "rows_changed": F.col("before") != F.col("after"),
    }
    counts = [
        F.zeroifnull(F.sum(F.when(predicate, F.col("_count")))).alias(name)
        for name, predicate in count_predicates.items()
    ]
    return diff.agg(*counts, F.sum("summed").alias("sum_after"))


def build_new_period_facts(updates: DataFrame, loaded_periods: DataFrame) -> DataFrame:
    """Build fact rows from the latest update per key for reporting periods not yet loaded."""
    new_period_updates = null_safe_join(
        updates, loaded_periods, PERIOD_COLUMNS, "left_anti"
    )
    return build_measure_fact(
        keep_latest(new_period_updates, MEASURE_KEY, VERSION_COLUMNS)
    )


def build_hospital_history(loaded: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 hospital dimension with one row per interval of unchanged attributes.

    ``valid_from`` is null for the loaded row and ``valid_to`` is null for the current row. A no-op
    update does not create a version, but an update that reverts a change does.
    """
    attributes = F.struct(*HOSPITAL_ATTRIBUTES).alias("attributes")
    initial_versions = loaded.select("facility_id", attributes)
    deduped_updates = keep_latest(
        updates, ["facility_id", "published_at"], ["update_id"]
    ).select("facility_id", attributes, F.col("published_at").alias("valid_from"))
    segment = F.col("stretch")
    changed = with_previous(
        with_range_segments(deduped_updates, *HOSPITAL_KEY, "valid_from"),
        "attributes",
        by=HOSPITAL_KEY,
        order=["valid_from"],
        segment=segment,
        initial=initial_versions,
    ).filter(~F.equal_null("attributes", "attributes_previous"))
    changed = materialize(changed.drop("attributes_previous"), "changes")

    # Most hospitals never change, so split them off to avoid sorting them.
    superseded, unchanged = split_by_keys(
        initial_versions, changed.select("facility_id").distinct()
    )
    numbered = with_running_totals(
        union_by_name([superseded, changed]).withColumn("versions", F.lit(1)),
        ["versions"],
        by=HOSPITAL_KEY,
        order=["valid_from"],
        segment=segment,
    )
    end_dated = with_previous(
        numbered,
        "valid_from",
        by=HOSPITAL_KEY,
        order=[F.desc("valid_from")],
        segment=segment,
    )
    return union_by_name([end_dated, unchanged]).select(
        "facility_id",
        "attributes.*",
        (F.zeroifnull("versions_before") + 1).alias("version_no"),
        "valid_from",
        F.col("valid_from_previous").alias("valid_to"),
        F.isnull("valid_from_previous").alias("is_current"),
    )


def with_hospital_at_publication(updates: DataFrame, history: DataFrame) -> DataFrame:
    """Join distinct measure updates to the hospital's version, name and state as of publication.

    ``history`` is a stored :func:`build_hospital_history` result. A range join would pair every
    update of a frequently updated facility with all of its versions. Instead, a running count of
    version starts along the facility's timeline gives the version number for an equi-join.
    """
    published = updates.select(*VERSION_COLUMNS, *MEASURE_KEY, "score_raw").distinct()
    version_starts = history.select(
        "facility_id",
        F.col("valid_from").alias("published_at"),
        F.lit(1).alias("versions"),
    )
    timeline = with_running_totals(
        with_range_segments(
            union_by_name([published, version_starts]), *HOSPITAL_KEY, *VERSION_COLUMNS
        ),
        ["versions"],
        by=HOSPITAL_KEY,
        order=VERSION_COLUMNS,
        segment=F.col("stretch"),
    )
    versioned = timeline.filter(F.isnotnull("update_id")).select(
        *published.columns, F.nullifzero("versions_before").alias("version_no")
    )
    join_key = ["facility_id", "version_no"]
    return null_safe_join(
        versioned, history.select(*join_key, "facility_name", "state"), join_key
    )


def find_restated_scores(loaded: DataFrame, updates: DataFrame) -> DataFrame:
    """Return changes to published scores, labelled ``withdrawn``, ``supplied`` or ``restated``."""
    score = F.struct("score_raw", "score_available").alias("score")
    affected = null_safe_join(
        loaded, updates.select(*MEASURE_KEY).distinct(), MEASURE_KEY, "left_semi"
    )
    published = updates.select(*VERSION_COLUMNS, *MEASURE_KEY, score).distinct()
    history = with_previous(
        with_range_segments(published, *MEASURE_KEY, *VERSION_COLUMNS),
        "score",
        by=MEASURE_KEY,
        order=VERSION_COLUMNS,
        segment=F.col("stretch"),
        initial=affected.select(*MEASURE_KEY, score),
    )
    old, new = F.col("score_previous"), F.col("score")
    change_kind = (
        F.when(old["score_available"] & ~new["score_available"], "withdrawn")
        .when(~old["score_available"] & new["score_available"], "supplied")
        .otherwise("restated")
    )
    return history.filter(
        old.isNotNull() & ~old["score_raw"].eqNullSafe(new["score_raw"])
    ).select(
        "update_id",
        "published_at",
        *MEASURE_KEY,
        old["score_raw"].alias("old_score"),
        new["score_raw"].alias("new_score"),
        change_kind.alias("change_kind"),
    )


def versioned_value(measure: Measure) -> Column:
    """Return a struct of period, version and ``value`` whose maximum holds the current value."""
    return F.struct(
        "end_date",
        "start_date",
        *VERSION_COLUMNS,
        reported_value(measure).alias("value"),
    )


def ed_time_by_month(
    hospitals: DataFrame, loaded: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute the dashboard's national ED time as of the end of each publication month.

    To avoid replaying the data per month, each facility's value is computed once per validity
    interval. Only the counts per interval and value are exploded into months.
    """
    month = F.trunc(F.col("published_at").cast("date"), "month")
    months = updates.select(month.alias("month_start")).distinct()

    # Aggregating to at most one row per facility and month bounds the window partition size.
    monthly = (
        union_by_name([loaded, updates])
        .filter(is_measure([ED_TIME]))
        .groupBy("facility_id", month.alias("since"))
        .agg(F.max(versioned_value(ED_TIME)).alias("reading"))
        .join(hospitals.select("facility_id"), "facility_id")
    )
    facility_window = Window.partitionBy("facility_id").orderBy("since")
    intervals = (
        monthly.select(
            "since",
            F.lead("since").over(facility_window).alias("until"),
            F.max("reading").over(facility_window)["value"].alias("ed_minutes"),
        )
        .groupBy("since", "until", "ed_minutes")
        .count()
    )
    snapshots = (
        intervals.withColumn(
            "months", months.agg(F.collect_list("month_start")).scalar()
        )
        .withColumn("month_start", F.explode_outer("months"))
        .filter(F.isnotnull("month_start"))
        .filter(F.isnull("since") | (F.col("since") <= F.col("month_start")))
        .filter(F.isnull("until") | (F.col("month_start") < F.col("until")))
    )
    summary = ed_time_summary(
        union_by_name([snapshots, months]), ["month_start"], F.col("count")
    )
    return summary.drop("max_minutes")


def merge_mart_updates(
    inputs: DataFrame, hospital_updates: DataFrame, measure_updates: DataFrame
) -> DataFrame:
    """Merge updates into the stored mart inputs, keeping the latest values per facility.

    Attributes and scores are stored with their versions and merged by taking the maximum, so the
    merge is order-independent and idempotent.
    """
    version = F.struct(*VERSION_COLUMNS)
    hospitals = stage_hospitals(hospital_updates).withColumns(
        {"listed": F.lit(True), "listed_version": version}
    )
    field_groups = {"hospital": ["listed", "listed_version", *DIMENSION_COLUMNS[1:]]}

    period, score_columns = period_order(), {}
    for measure in ED_MEASURES:
        fields = {
            measure.period_column: period,
            f"{measure.column}_version": version,
            measure.column: reported_value(measure),
        }
        matches_measure = is_measure([measure])
        score_columns |= {
            name: F.when(matches_measure, field) for name, field in fields.items()
        }
        field_groups[measure.column] = list(fields)
    measures = measure_updates.filter(is_measure(ED_MEASURES)).withColumns(
        score_columns
    )
    return (
        union_by_name([inputs, hospitals, measures])
        .groupBy("facility_id")
        .agg(
            *[
                F.max(F.struct(*fields)).alias(name)
                for name, fields in field_groups.items()
            ]
        )
        .select("facility_id", *[f"{name}.*" for name in field_groups])
    )


def rank_movements(mart: DataFrame, previous_mart: DataFrame) -> DataFrame:
    """Return current and previous ED times and ranks. New hospitals have null previous values."""
    metrics = ["ed_minutes", *RANK_COLUMNS]
    previous_metrics = [F.col(name).alias(f"previous_{name}") for name in metrics]
    return mart.select("facility_id", "name", "state", *metrics).join(
        previous_mart.select("facility_id", *previous_metrics), "facility_id", "left"
    )


def _aggregate_unaffected_rows(
    df: DataFrame, keys: DataFrame, summed: Column | str
) -> DataFrame:
    """Flag rows that may match ``keys`` as ``_contested`` and collapse the rest into one null row.

    Each output row includes the ``_count`` and ``_sum`` of the input rows it represents.
    """
    may_match = F.col("_contested")
    return (
        with_prefilter_flag(df, keys, "_contested")
        .groupBy(
            may_match,
            *[F.when(may_match, F.col(name)).alias(name) for name in df.columns],
        )
        .agg(F.count("*").alias("_count"), F.sum(summed).alias("_sum"))
    )
