"""Tests for model quality on held-out data and for leakage of future data."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from hfc_analytics.plans import predictions
from hfc_analytics.plans.predictions_sql import HELD_OUT_OUTCOMES, MEAN_PEAKS_BY_HOUR
from hfc_analytics.schemas import DOWN_SAMPLES, READINGS, STATUS, UP_SAMPLES
from tests.odd_network import generate_edge_case_network
from tests.support import (
    INF,
    assert_rows_equal,
    read_csv_records,
    jan,
    make_source,
    run_sql,
)

predict_failures = partial(
    predictions.modem_failure_prediction, last_training_day=jan(25)
)
forecast_week = partial(predictions.utilization_forecast, start=jan(22))


def test_failure_model_auc_and_calibration_on_held_out_days(
    spark, generated_source, tmp_path
):
    scored_df = predict_failures(spark, generated_source, output=tmp_path)
    assert_rows_equal(
        scored_df.drop("risk"), run_sql(generated_source, HELD_OUT_OUTCOMES)[1]
    )

    labeled_pdf = pd.DataFrame(scored_df.dropna().collect(), columns=scored_df.columns)
    n_pos = labeled_pdf.turned_critical.sum()
    n_neg = (~labeled_pdf.turned_critical).sum()
    roc_auc = (
        labeled_pdf.risk.rank()[labeled_pdf.turned_critical].sum()
        - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert min(n_pos, n_neg) >= 100 and roc_auc >= 0.70
    assert labeled_pdf.risk.mean() == pytest.approx(
        labeled_pdf.turned_critical.mean(), rel=0.3
    )
    (report,) = read_csv_records(tmp_path / "failure_model_quality")
    assert float(report["roc_area"]) == pytest.approx(roc_auc, abs=0.005)

    model_path = f"{tmp_path}/failure_model"
    rescored_df = predictions.modem_failure_scores(
        spark, generated_source, model=model_path, first_day=jan(29)
    )
    assert_rows_equal(rescored_df, scored_df.where("ptime >= '2024-01-29'"))


def test_failure_model_does_not_leak_future_data(spark, odd_source, tmp_path):
    network = generate_edge_case_network()
    history = {
        table: [row for row in network[table] if row[0] and row[0] <= jan(25)]
        for table in (READINGS, STATUS)
    }
    scored_df = predict_failures(spark, odd_source)
    history_scored_df = predict_failures(spark, make_source(tmp_path, history))

    assert_rows_equal(scored_df.drop("risk"), run_sql(odd_source, HELD_OUT_OUTCOMES)[1])
    assert all(0 <= row.risk <= 1 for row in scored_df.collect())
    risks = dict(
        scored_df.where("ptime = '2024-01-25'").select("cm_mac", "risk").collect()
    )
    assert dict(history_scored_df.select("cm_mac", "risk").collect()) == pytest.approx(
        risks, rel=1e-6
    )


def test_clusters_are_compact_around_centroids(spark, generated_source, tmp_path):
    assignments = predictions.load_shape_clusters(
        spark, generated_source, output=tmp_path
    ).collect()
    hourly_means = {
        row[:3]: np.array(row[3])
        for row in run_sql(generated_source, MEAN_PEAKS_BY_HOUR)[1]
    }
    shapes = np.array(
        [hourly_means[row[:3]] / hourly_means[row[:3]].mean() for row in assignments]
    )
    labels = np.array([row.cluster_id for row in assignments])
    centroids = np.array([shapes[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(assignments)), labels]

    assert len(assignments) == len(hourly_means) and set(labels) == {0, 1, 2, 3}
    assert [row.distance for row in assignments] == pytest.approx(assigned_distances)
    assert [row.busy_hour for row in assignments] == list(shapes.argmax(axis=1))
    assert (distances.argmin(axis=1) == labels).all()
    assert (assigned_distances**2).sum() <= 0.2 * (
        (shapes - shapes.mean(axis=0)) ** 2
    ).sum()
    saved_centroids = (
        spark.read.parquet(f"{tmp_path}/load_shape_centres")
        .orderBy("cluster_id")
        .collect()
    )
    assert np.allclose([row.centre for row in saved_centroids], centroids)


@pytest.mark.parametrize("peaks", [[50.0], [50.0, 20.0], [90.0, 20.0, 10.5, 10.25]])
def test_up_to_k_distinct_shapes_get_separate_clusters(spark, tmp_path, peaks):
    def make_hourly_samples(domain, group, values):
        return [
            ("h", "c", domain, group, value, jan(1, f"{hour:02d}:00"))
            for hour, value in enumerate(values)
        ]

    valid_series = [
        make_hourly_samples(f"m{i}", group, [10.0] * 23 + [peak])
        for group, peak in enumerate(peaks)
        for i in range(5)
    ]
    invalid_series = [
        make_hourly_samples("idle", 1, [0.0] * 24),
        make_hourly_samples("holed", 1, [5.0] * 23 + [INF]),
        make_hourly_samples(None, 1, [5.0] * 24),
    ]
    assignments_df = predictions.load_shape_clusters(
        spark,
        make_source(tmp_path, {UP_SAMPLES: sum(valid_series + invalid_series, [])}),
    )

    cluster_sizes_df = assignments_df.groupBy("sg_id", "cluster_id").count()
    assert_rows_equal(
        cluster_sizes_df.drop("sg_id"), [(cluster, 5) for cluster in range(len(peaks))]
    )


@pytest.mark.parametrize(
    "job", [predict_failures, forecast_week, predictions.load_shape_clusters]
)
def test_empty_training_data_returns_no_rows(spark, empty_source, job):
    assert job(spark, empty_source).isEmpty()
