"""Tests for queries with no reference SQL, using brute-force baselines or holdout accuracy.

All hospitals and their misspellings are synthetic.
"""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from doortime.measures import TIME_MEASURES, VOLUME_LABELS
from doortime.models.forecast import build_forecast_features
from doortime.queries import estimates, history, ingestion
from doortime.queries.definitions import definition
from doortime.queries.inputs import read_warehouse_measures
from tests.comparison import run_sql
from tests.tables import hospital, measure_row, source_row, values, write_data_dir

PROFILE_COLUMNS = ["ed_minutes", "psych_minutes", "transfer_minutes"]
TRIM_CHARS = "".join(map(chr, range(33)))


def simulate_tables(num_hospitals: int = 900) -> dict[str, list[dict]]:
    """Generate hospitals and scores with per-hospital baselines, noise, nulls and rare outliers."""
    rng = np.random.default_rng(11)
    hospitals, rows = [], []
    for i in range(num_hospitals):
        facility_id = f"{i:05d}"
        baseline = rng.lognormal(math.log(180), 0.35)
        hospitals.append(hospital(facility_id, state=["QA", "QB", None][i % 3]))
        rows.append(
            measure_row(
                facility_id, 0, measure_id="EDV", score_raw=VOLUME_LABELS[i % 4]
            )
        )
        for year in range(2024 - rng.integers(9), 2025):
            for measure, factor in zip(TIME_MEASURES, (1.1, 1.0, 1.6, 2.0)):
                typical = round(baseline * factor * rng.lognormal(0, 0.1))
                minutes = rng.choice(
                    [typical, None, 0, 9 * typical], p=[0.89, 0.1, 0.005, 0.005]
                )
                rows.append(
                    measure_row(facility_id, minutes, year, measure_id=measure.id)
                )
    return {
        "warehouse_hospitals": [*hospitals, hospital("silent")],
        "warehouse_measures": rows,
    }


@pytest.fixture(scope="module")
def simulated_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("simulated"), **simulate_tables())


@pytest.fixture(params=["odd_dir", "sample_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["simulated_dir", "sample_dir"])
def realistic_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_sql(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(definition(name), data_dir).to_pandas()


def load_ed_times(data_dir: str) -> pd.DataFrame:
    return run_reference_sql("parts/time_scores", data_dir).query(
        "measure_id == 'OP_18b'"
    )


def index_by_facility(df) -> pd.DataFrame:
    return df.toPandas().set_index("facility_id").sort_index()


def one_hot_encode(*categories: pd.Series) -> np.ndarray:
    return np.hstack(
        [pd.get_dummies(column.map(repr), dtype=float) for column in categories]
    )


def test_period_adjustment_matches_alternating_means(spark, any_dir):
    scores = load_ed_times(any_dir)
    minutes, period_effect = scores.score_minutes, 0
    for _ in range(300):
        facility_effect = (
            (minutes - period_effect).groupby(scores.facility_id).transform("mean")
        )
        period_effect = (
            (minutes - facility_effect)
            .groupby([scores.start_date, scores.end_date])
            .transform("mean")
        )
    result = index_by_facility(estimates.period_adjusted_ed_time(spark, any_dir))
    expected = facility_effect.groupby(scores.facility_id).mean()
    assert result.adjusted_minutes.to_dict() == pytest.approx(
        expected.to_dict(), abs=1e-6
    )
    assert result.observations.to_dict() == Counter(scores.facility_id)


def test_reliability_matches_expectation_maximization(spark, any_dir):
    groups = load_ed_times(any_dir).groupby("facility_id").score_minutes
    count, mean, variance = np.array([groups.size(), groups.mean(), groups.var(ddof=0)])
    national_mean = mean.mean()
    between_var = mean.var()
    within_var = variance.mean()
    for _ in range(5000):
        reliability = count * between_var / (count * between_var + within_var)
        posterior_mean = national_mean + reliability * (mean - national_mean)
        posterior_var = between_var * (1 - reliability)
        national_mean = posterior_mean.mean()
        between_var = posterior_mean.var() + posterior_var.mean()
        within_var = np.average(
            variance + (mean - posterior_mean) ** 2 + posterior_var, weights=count
        )
    result = index_by_facility(estimates.reliability_adjusted_ed_time(spark, any_dir))
    assert result.reliability.to_numpy() == pytest.approx(reliability, rel=1e-6)
    assert result.adjusted_minutes.to_numpy() == pytest.approx(posterior_mean, rel=1e-6)


@pytest.mark.parametrize(
    ("scores", "reliability", "adjusted"),
    [
        ([(100, 100), (300, 300)], 1, [100, 300]),
        ([(100, 300), (102, 302)], 0, [201, 201]),
    ],
    ids=["no noise", "only noise"],
)
def test_reliability_boundary_cases(spark, tmp_path, scores, reliability, adjusted):
    rows = [
        measure_row(str(facility_id), minutes, year)
        for facility_id, reports in enumerate(scores)
        for year, minutes in enumerate(reports, 2020)
    ]
    data_dir = write_data_dir(tmp_path, warehouse_measures=rows)
    result = index_by_facility(estimates.reliability_adjusted_ed_time(spark, data_dir))
    assert result.reliability.to_numpy() == pytest.approx(reliability, abs=1e-9)
    assert result.adjusted_minutes.tolist() == pytest.approx(adjusted)


def test_expected_time_matches_least_squares_fit(spark, any_dir):
    mart = (
        run_reference_sql("hospital_mart", any_dir)
        .dropna(subset="ed_minutes")
        .sort_values("facility_id")
    )
    design_matrix = one_hot_encode(mart.state, mart.ed_volume)
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, mart.ed_minutes)[0]
    result = index_by_facility(estimates.expected_ed_time(spark, any_dir))
    assert result.expected_minutes.to_numpy() == pytest.approx(fitted, abs=1e-6)
    assert result.excess_minutes.tolist() == pytest.approx(
        list(mart.ed_minutes - fitted), abs=1e-6
    )


def test_forecasts_hold_out_latest_report_per_facility(spark, any_dir):
    sorted_scores = load_ed_times(any_dir).sort_values(["end_date", "start_date"])
    reports = sorted_scores.groupby("facility_id").score_minutes.agg(list)
    forecasts = index_by_facility(estimates.forecast_ed_time(spark, any_dir))
    last_two = [scores[-2:] for scores in reports if len(scores) >= 4]
    assert (
        forecasts[["previous_minutes", "actual_minutes"]].to_numpy().tolist()
        == last_two
    )
    assert np.isfinite(forecasts.predicted_minutes).all()

    risks = index_by_facility(estimates.predict_bottleneck_risk(spark, any_dir))
    slow_flags = [
        [minutes > 240 for minutes in scores[-2:]]
        for scores in reports
        if len(scores) >= 2
    ]
    assert risks[["previously_slow", "was_slow"]].to_numpy().tolist() == slow_flags
    assert risks.risk.between(0, 1).all()


def test_training_set_excludes_only_first_and_last_reports(spark, any_dir):
    report_counts = load_ed_times(any_dir).groupby("facility_id").size()
    features_df = build_forecast_features(read_warehouse_measures(spark, any_dir))
    assert (
        features_df.where("NOT held_out").count()
        == (report_counts - 2).clip(lower=0).sum()
    )


def test_forecast_outperforms_naive_baseline(spark, realistic_dir):
    result = index_by_facility(estimates.forecast_ed_time(spark, realistic_dir))
    mae = (result.predicted_minutes - result.actual_minutes).abs().mean()
    assert mae <= 0.97 * (result.previous_minutes - result.actual_minutes).abs().mean()


def test_bottleneck_risk_meets_auc_and_brier_score_thresholds(spark, realistic_dir):
    result = index_by_facility(estimates.predict_bottleneck_risk(spark, realistic_dir))
    positive_risks = result.risk[result.was_slow].to_numpy()
    negative_risks = result.risk[~result.was_slow].to_numpy()
    assert (positive_risks[:, None] > negative_risks).mean() >= 0.9
    naive_error = (result.previously_slow != result.was_slow).mean()
    assert ((result.risk - result.was_slow) ** 2).mean() < naive_error


def test_held_out_scores_do_not_leak_into_predictions(spark, simulated_dir, tmp_path):
    tables = simulate_tables()
    scored_rows = [
        row for row in tables["warehouse_measures"] if row["score_available"]
    ]
    latest_reports = {
        row["facility_id"]: row for row in scored_rows if row["measure_id"] == "OP_18b"
    }
    for row in latest_reports.values():
        row["score_numeric"] = 999.0
    modified_dir = write_data_dir(tmp_path, **tables)
    for query, column in [
        (estimates.forecast_ed_time, "predicted_minutes"),
        (estimates.predict_bottleneck_risk, "risk"),
    ]:
        before, after = (
            index_by_facility(query(spark, data_dir))
            for data_dir in (simulated_dir, modified_dir)
        )
        assert after[column].to_dict() == pytest.approx(before[column].to_dict())


def test_imputation_outperforms_median_baseline(spark, realistic_dir):
    result = estimates.impute_missing_minutes(spark, realistic_dir).toPandas()
    medians = result.groupby("measure_id").reported_minutes.transform("median")
    mae = (result.estimated_minutes - result.reported_minutes).abs().mean()
    assert mae <= 0.8 * (medians - result.reported_minutes).abs().mean()


def test_imputation_estimates_every_time_measure(spark, odd_dir):
    result = estimates.impute_missing_minutes(spark, odd_dir).toPandas()
    assert np.isfinite(result.estimated_minutes).all()
    mart = run_reference_sql("hospital_mart", odd_dir).sort_values("facility_id")
    np.testing.assert_array_equal(
        result.pivot(
            index="facility_id", columns="measure_id", values="reported_minutes"
        ),
        mart[[measure.column for measure in TIME_MEASURES]],
    )


def test_score_does_not_leak_into_its_own_estimate(spark, simulated_dir, tmp_path):
    tables = simulate_tables()
    for row in tables["warehouse_measures"]:
        if (row["facility_id"], row["measure_id"]) == ("00007", "OP_18c"):
            row.update(score_numeric=1500.0, score_available=True)
    before, after = (
        estimates.impute_missing_minutes(spark, data_dir)
        .where("facility_id = '00007' AND measure_id = 'OP_18c'")
        .first()
        for data_dir in (simulated_dir, write_data_dir(tmp_path, **tables))
    )
    assert after.reported_minutes != before.reported_minutes
    assert after.estimated_minutes == pytest.approx(before.estimated_minutes)


def test_similar_facilities_returns_five_nearest_neighbors(spark, any_dir):
    profiles = (
        run_reference_sql("hospital_mart", any_dir)
        .set_index("facility_id")[PROFILE_COLUMNS]
        .dropna()
    )
    points = profiles.sort_index().to_numpy()
    expected_distances = np.sort(np.linalg.norm(points[:, None] - points, axis=2))[
        :, 1:6
    ]
    result = estimates.similar_facilities(spark, any_dir).toPandas()
    result = result.sort_values(["facility_id", "peer_no"])
    assert result.distance.to_numpy() == pytest.approx(expected_distances.ravel())
    diffs = (
        profiles.loc[result.facility_id].to_numpy()
        - profiles.loc[result.peer_id].to_numpy()
    )
    assert result.distance.to_numpy() == pytest.approx(np.linalg.norm(diffs, axis=1))
    assert (result.facility_id != result.peer_id).all()


def test_cluster_inertia_is_close_to_best_kmeans_restart(spark, realistic_dir):
    result = index_by_facility(
        estimates.cluster_facility_profiles(spark, realistic_dir)
    )
    points = (
        (result[PROFILE_COLUMNS] - result[PROFILE_COLUMNS].mean())
        / result[PROFILE_COLUMNS].std(ddof=0)
    ).to_numpy()

    def squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_inertia(seed: int) -> float:
        initial_centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(50):
            labels = squared_distances(labels).argmin(axis=1)
        return squared_distances(labels).min(axis=1).sum()

    labels = result.cluster_no.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    assert (squared_distances(labels).argmin(axis=1) == labels).mean() >= 0.98
    assert np.choose(labels, squared_distances(labels).T).sum() <= 1.05 * min(
        map(compute_kmeans_inertia, range(40))
    )


def test_matches_misspellings_but_not_distinct_facilities_with_same_name(
    spark, tmp_path
):
    listings = [
        ("01", "Marrowgate Memorial Hospital", "12 Quince Avenue", "00100"),
        ("02", "MARROWGATE MEM HOSP", "12 Quince Ave", "00100"),
        ("03", "Marowgate Memorial Hospital, East Wing", "12 Qunice Avenue", None),
        ("04", "Marrowgate Memorial Hospital", "900 Tansy Road", "00900"),
        ("05", "Fennelby Children's Hospital", "12 Quince Avenue", "00100"),
        ("06", "Sorrel District 1 Hospital", "1 Rue Lane", "00200"),
        ("07", "Sorrel District 2 Hospital", "77 Dill Drive", "00200"),
        ("08", "Hospital", None, "00300"),
        ("09", "Medical Center", None, "00300"),
    ]
    rows = [
        hospital(facility_id, facility_name=name, address=address, zip_code=zip_code)
        for facility_id, name, address, zip_code in listings
    ]
    data_dir = write_data_dir(tmp_path, warehouse_hospitals=rows)
    result = estimates.match_misspelled_facilities(spark, data_dir)
    assert values(result, "facility_id", "group_id", "group_size") == [
        (facility_id, "01", 3) for facility_id in ("01", "02", "03")
    ]


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, any_dir):
    groups = run_reference_sql("parts/time_scores", any_dir).groupby(
        ["measure_id", "start_date", "end_date"]
    )
    result = history.approx_minute_quantiles(spark, any_dir).collect()
    assert len(result) == groups.ngroups
    for row in result:
        scores = np.sort(groups.get_group(row[:3]).score_minutes)
        assert row.facilities == len(scores)
        for probability, value in zip((0.25, 0.5, 0.75, 0.95), row[4:]):
            ranks = np.flatnonzero(scores == value) + 1
            assert (
                np.abs(ranks - probability * len(scores)).min()
                <= 0.005 * len(scores) + 1
            )


def test_approx_distinct_facility_counts_are_within_five_percent(spark, any_dir):
    groups = defaultdict(list)
    source = run_sql(
        "SELECT facility_id, upper(state), condition_name FROM care_extract", any_dir
    )
    for row in source.to_pylist():
        facility_id, state, condition = [
            (text or "").strip(TRIM_CHARS) or None for text in row.values()
        ]
        if facility_id:
            groups["state_condition", state, condition].append(facility_id)
            groups["state", state, None].append(facility_id)
            groups["condition", None, condition].append(facility_id)
            groups["national", None, None].append(facility_id)
    result = ingestion.approx_reporting_facilities(spark, any_dir).collect()
    assert {row[:3]: row[3:] for row in result} == {
        group: (len(ids), pytest.approx(len(set(ids)), rel=0.05))
        for group, ids in groups.items()
    }


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    ids = ["busy"] * 5000 + [" busy\t"] * 2000 + ["Busy"] * 420 + ["light"] * 190
    ids += [str(i) for i in range(13_000)]
    rows = map(
        source_row, [*np.random.default_rng(0).permutation(ids).tolist(), None, " "]
    )
    result = ingestion.approx_heavy_submitters(
        spark, write_data_dir(tmp_path, care_extract=rows)
    )
    assert values(result) == [
        (facility_id, pytest.approx(count, abs=0.005 * len(ids)), len(ids))
        for facility_id, count in [("Busy", 420), ("busy", 7000)]
    ]
