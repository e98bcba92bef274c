"""Imputation of a hospital's missing time measures from the measures it reported.

One log-linear regression is fitted per measure and missingness *pattern*, so missing features never
need to be filled in. Hospitals are hashed into folds and predicted out of fold, so a hospital's own
score for a measure never leaks into its estimate.
All models are fitted from a single aggregation.
"""

from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doortime.measures import (
    LEFT_WITHOUT_BEING_SEEN,
    TIME_MEASURES,
    VOLUME,
    VOLUME_LABELS,
    Measure,
)
from doortime.operators.frames import explode_variants
from doortime.operators.regression import (
    CrossProducts,
    compute_cross_products,
    linear_prediction,
)
from doortime.sources.workspace import materialize

_NUM_FOLDS = 5

# Times are modelled as multiples of a typical stay. Outliers, such as zero minutes, are clipped to
# within this factor of it so that data errors cannot dominate a fit.
_TYPICAL_MINUTES = 200
_CLIP_FACTOR = 6

_MEASURE_BITS = {measure: 1 << index for index, measure in enumerate(TIME_MEASURES)}


def impute_missing_minutes(mart: DataFrame) -> DataFrame:
    """Return an estimate per hospital and time measure, with ``reported_minutes`` if available."""
    features = _base_features()
    log_times = {
        _log_column_name(measure): _log_minutes(measure) for measure in TIME_MEASURES
    }
    pattern = sum(
        F.isnotnull(_log_column_name(measure)).cast("int") * bit
        for measure, bit in _MEASURE_BITS.items()
    )
    reported_columns = [
        measure.column for measure in (VOLUME, *TIME_MEASURES, LEFT_WITHOUT_BEING_SEEN)
    ]
    hospitals = materialize(mart.select("facility_id", *reported_columns), "reported")
    hospitals = hospitals.withColumns({**features, **log_times}).withColumns(
        {"fold": F.pmod(F.hash("facility_id"), F.lit(_NUM_FOLDS)), "pattern": pattern}
    )

    stats = compute_cross_products(
        hospitals, [*features, *log_times], by=["fold", "pattern"]
    )
    models = [
        {"fold": fold, "pattern": reported_mask, "measure_id": target.id}
        | {
            "coefficients": _fit_coefficients(
                stats, list(features), fold, reported_mask, target
            )
        }
        for fold, reported_mask, target in product(
            range(_NUM_FOLDS), range(1 << len(_MEASURE_BITS)), TIME_MEASURES
        )
    ]
    model_table = mart.sparkSession.createDataFrame(pa.Table.from_pylist(models))

    reports = explode_variants(
        {"measure_id": measure.id, "reported_minutes": F.col(measure.column)}
        for measure in TIME_MEASURES
    )
    estimate = linear_prediction(
        {name: F.col("coefficients")[i] for i, name in enumerate(stats.terms)}
    )
    return (
        hospitals.select("*", reports)
        .join(F.broadcast(model_table), ["fold", "pattern", "measure_id"], "left")
        .select(
            "facility_id",
            "measure_id",
            "reported_minutes",
            (F.exp(estimate) * _TYPICAL_MINUTES).alias("estimated_minutes"),
        )
    )


def _fit_coefficients(
    stats: CrossProducts,
    features: list[str],
    fold: int,
    reported_mask: int,
    target: Measure,
) -> list[float]:
    """Fit the model for one fold, pattern and target, and return its coefficients in term order.

    Trains on hospitals in other folds that report at least the target and the pattern's measures.
    When there are few, the ridge penalty shrinks the estimate toward the typical stay.
    """
    predictors = [
        measure
        for measure, bit in _MEASURE_BITS.items()
        if reported_mask & bit and measure != target
    ]
    required = reported_mask | _MEASURE_BITS[target]
    groups = [
        (k, mask)
        for k, mask in stats.groups
        if k != fold and mask & required == required
    ]
    coefficients = stats.fit(
        _log_column_name(target),
        [*features, *map(_log_column_name, predictors)],
        groups,
    )
    return [coefficients.get(term, 0.0) for term in stats.terms]


def _base_features() -> dict[str, Column]:
    """Build the features defined for every hospital: volume and left-without-being-seen rate."""
    volume = F.lower("ed_volume")
    left_unseen = F.when(
        F.col("left_unseen_pct").between(0, 100), F.log1p("left_unseen_pct")
    )
    return {
        **{
            f"volume_{index}": volume.eqNullSafe(label).cast("double")
            for index, label in enumerate(VOLUME_LABELS)
        },
        "left_unseen": F.zeroifnull(left_unseen),
        "left_unseen_missing": left_unseen.isNull().cast("double"),
    }


def _log_minutes(measure: Measure) -> Column:
    ratio = F.col(measure.column) / _TYPICAL_MINUTES
    clipped = F.least(F.greatest(ratio, F.lit(1 / _CLIP_FACTOR)), F.lit(_CLIP_FACTOR))
    return F.when(ratio.isNotNull(), F.log(clipped))


def _log_column_name(measure: Measure) -> str:
    return f"log_{measure.column}"
