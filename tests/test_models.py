"""Tests that evaluate estimators and ML models against exact results and holdout data."""

import math
import random
from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest

from tests.support import SourceTables, assert_same_rows, run_sql, collect_tuples
from tests.test_eoi import make_edge_case_records
from tests.test_extracts import make_csv_line, make_payload
from visatide.catalog import get_sql_statement
from visatide.plans.models import invitations, page_status, queries
from visatide.plans.pool import sketches
from visatide.plans.pool.queries import approx_pool_size
from visatide.sources.sinks import write_report

DATED_RECORDS_SQL = f"({get_sql_statement('dated_records')})"


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return SourceTables(tmp_path_factory.mktemp("models") / "tables").put(
        "eoi_records", make_edge_case_records()
    )


def test_sketch_pool_size_estimates_are_within_tolerance(spark, data_dir, out):
    def assert_within_tolerance(estimates_df, exact_sql):
        exact_counts = {row[:-1]: row[-1] for row in run_sql(data_dir, exact_sql)[1]}
        errors = [
            (abs(row[-1] - exact_counts[row[:-1]]), exact_counts[row[:-1]])
            for row in collect_tuples(estimates_df)
        ]
        assert len(errors) == len(exact_counts)
        assert all(error <= max(0.15 * size, 3) for error, size in errors)
        assert np.mean([error <= max(0.05 * size, 2) for error, size in errors]) >= 0.95

    assert_within_tolerance(
        approx_pool_size(spark, data_dir, out),
        f"""SELECT occupation_group, year(period) AS y, count(DISTINCT eoi_id)
            FROM {DATED_RECORDS_SQL} GROUP BY occupation_group, ROLLUP (y)""",
    )
    assert_within_tolerance(
        sketches.estimate_pool_size_between(
            spark.read.parquet(f"{out}/pool_sketches"),
            date(2024, 7, 1),
            date(2025, 12, 1),
        ),
        f"""SELECT occupation_group, count(DISTINCT eoi_id)
            FROM {DATED_RECORDS_SQL} WHERE period BETWEEN '2024-07-01' AND '2025-12-01' GROUP BY 1""",
    )


def test_pool_raking_matches_reference_implementation(spark, data_dir):
    _, cells = run_sql(
        data_dir,
        f"""WITH named AS (FROM {DATED_RECORDS_SQL} WHERE nominated_state <> '' AND occupation_group <> '')
            SELECT nominated_state, occupation_group,
                   count(DISTINCT eoi_id) FILTER (period = (SELECT max(period) FROM named)), count(DISTINCT eoi_id)
            FROM named GROUP BY 1, 2""",
    )
    for margin in [0, 1] * 20:
        target_totals, fitted_totals = Counter(), Counter()
        for cell in cells:
            target_totals[cell[margin]] += cell[2]
            fitted_totals[cell[margin]] += cell[3]
        cells = [
            (
                *cell[:3],
                cell[3]
                * target_totals[cell[margin]]
                / (fitted_totals[cell[margin]] or 1),
            )
            for cell in cells
        ]
    assert_same_rows(queries.pool_raking(spark, data_dir), cells)


def test_invitation_model_auc_and_calibration_on_holdout_months(spark, sample_dir, out):
    scored_df = queries.invitation_likelihood(spark, sample_dir, out)
    _, holdout_rows = run_sql(
        sample_dir,
        f"""SELECT eoi_id, period, coalesce(next_status = 'INVITED', false) FROM ({get_sql_statement("monthly_steps")})
            WHERE eoi_status = 'SUBMITTED' AND period >= '2025-03-01'""",
    )
    assert_same_rows(scored_df.drop("probability"), holdout_rows)

    scored_pdf = scored_df.toArrow().to_pandas()
    positive_count = scored_pdf["invited"].sum()
    negative_count = (~scored_pdf["invited"]).sum()
    rank_sum = scored_pdf["probability"].rank()[scored_pdf["invited"]].sum()
    area_under_roc = (rank_sum - positive_count * (positive_count + 1) / 2) / (
        positive_count * negative_count
    )
    assert area_under_roc >= 0.7
    assert scored_pdf["probability"].mean() == pytest.approx(
        scored_pdf["invited"].mean(), rel=0.25
    )

    unseen_df = spark.createDataFrame(
        [("n/a", None, "0000"), ("110", "new visa", None)], invitations.PREDICTORS
    )
    model_path = f"{out}/invitation_model"
    baseline_prob, high_points_prob = (
        row[-1] for row in collect_tuples(invitations.score(model_path, unseen_df))
    )
    assert 0 < baseline_prob < high_points_prob < 1
    assert_same_rows(
        queries.invitation_likelihood(spark, sample_dir, saved_model=model_path),
        collect_tuples(scored_df),
    )


def test_model_scores_after_write_report_in_same_session(spark, tables, out):
    write_report(spark.range(1), out, "findings")
    input_dir = tables.put(
        "eoi_records", [{"as_at_month": "12/2025"}, {"as_at_month": "01/2026"}]
    )
    assert_same_rows(
        queries.invitation_likelihood(spark, input_dir).select("probability"), [(0.5,)]
    )


def test_invitation_model_trains_only_on_earlier_months(spark, tables):
    rows = []
    for year, invited_points in ((2024, "95"), (2025, "65")):
        for n, points in enumerate(["65", "95", "75+", None] * 40):
            eoi = {
                "eoi_id": year * 1000 + n,
                "points": points,
                "occupation_group": str(year) if n % 3 else None,
            }
            outcome = "INVITED" if points == invited_points else None
            rows += [
                eoi | {"as_at_month": f"06/{year}"},
                eoi | {"as_at_month": f"07/{year}", "eoi_status": outcome},
            ]
    scored_df = queries.invitation_likelihood(spark, tables.put("eoi_records", rows))
    probabilities = dict(collect_tuples(scored_df.select("eoi_id", "probability")))
    low_prob, high_prob, invalid_prob, missing_prob = (
        probabilities[2025_000 + n] for n in range(4)
    )
    assert len(probabilities) == 160
    assert (
        0 < low_prob < invalid_prob < 0.5 < high_prob < 1
        and missing_prob == pytest.approx(invalid_prob)
    )


def test_forecast_outperforms_last_value_baseline(spark, sample_dir):
    _, holdout_rows = run_sql(
        sample_dir,
        """WITH figures AS (
               SELECT *, obs_month <= release_month - INTERVAL 3 MONTH AS known FROM employment_rows
               WHERE release_month = (SELECT max(release_month) FROM employment_rows)
                 AND region_id NOT NULL AND occupation_group NOT NULL AND obs_month NOT NULL AND employed NOT NULL
               QUALIFY row_id = max(row_id) OVER (PARTITION BY region_id, occupation_group, obs_month))
           SELECT region_id, occupation_group, obs_month, employed,
                  arg_max(employed, obs_month) FILTER (known) OVER series
           FROM figures WINDOW series AS (PARTITION BY region_id, occupation_group)
           QUALIFY NOT known AND count(*) FILTER (known) OVER series >= 12""",
    )
    forecasts_df = queries.employment_forecast(spark, sample_dir)
    assert_same_rows(forecasts_df.drop("forecast"), [row[:-1] for row in holdout_rows])

    def mean_relative_error(rows):
        return np.mean(
            [abs(predicted - actual) / max(actual, 1) for *_, actual, predicted in rows]
        )

    assert mean_relative_error(
        collect_tuples(forecasts_df)
    ) <= 0.9 * mean_relative_error(holdout_rows)


def test_holdout_months_do_not_leak_into_forecast(spark, tables):
    months = [date(2024 + n // 12, n % 12 + 1, 1) for n in range(26)]
    series = {1: [100] * 23 + [9000] * 3, 2: [0] * 26, 3: [-5] * 22 + [2**62] * 4}
    rows = [
        {"region_id": region, "obs_month": month, "employed": value}
        for region, values in series.items()
        for month, value in zip(months, values)
    ]
    tables.put("employment_rows", rows)
    forecasts = {
        row[0]: row[-1]
        for row in collect_tuples(queries.employment_forecast(spark, tables.path))
    }
    assert (
        forecasts[1] == pytest.approx(100)
        and forecasts[2] == 0
        and 0 <= forecasts[3] < math.inf
    )


def test_page_status_model_generalizes_to_later_pages(spark, sample_dir, out):
    predictions = collect_tuples(queries.status_text_model(spark, sample_dir, out))
    _, holdout_pages = run_sql(
        sample_dir,
        "FROM program_pages WHERE http_status = 200 AND html NOT NULL AND fetched_at >= '2026-01-01'",
    )
    assert len(predictions) == len(holdout_pages)
    for *_, predicted, confidence in predictions:
        assert predicted in ("open", "closed", "paused") and 0 <= confidence <= 1
    assert (
        np.mean([label == predicted for _, label, predicted, _ in predictions if label])
        >= 0.8
    )

    model_path = f"{out}/page_status_model"
    unseen_df = spark.createDataFrame(
        [("",), ("<p>unheard kangaroos</p>",)], "html string"
    )
    assert page_status.predict(model_path, unseen_df).distinct().count() == 1
    assert_same_rows(
        queries.status_text_model(spark, sample_dir, saved_model=model_path),
        predictions,
    )


def test_page_status_model_uses_only_visible_text(spark, tables):
    # Synthetic notices for this test.
    notices = {"open": "forms welcome", "closed": "list shut", "paused": "please wait"}
    train_pages = [
        {"html": text, "reviewed_status": status} for status, text in notices.items()
    ] * 9
    train_pages += [
        {"html": None, "reviewed_status": "lost"},
        {"html": "", "reviewed_status": "down", "http_status": 503},
    ]
    holdout_pages = [
        {
            "page_id": 101,
            "html": "<script>forms welcome</script>List <b>SHUT",
            "reviewed_status": "open",
        },
        {"page_id": 102, "html": "<a title='list shut'>please&nbsp;wait"},
        {"page_id": 103, "html": None},
    ]
    tables.put(
        "program_pages",
        [page | {"fetched_at": datetime(2025, 12, 31)} for page in train_pages]
        + holdout_pages,
    )
    predictions_df = queries.status_text_model(spark, tables.path).drop("confidence")
    assert_same_rows(predictions_df, [(101, "open", "closed"), (102, None, "paused")])


def test_page_status_model_requires_labelled_pages(spark, tables):
    with pytest.raises(ValueError, match="no labelled pages"):
        queries.status_text_model(
            spark, tables.put("program_pages", [{"html": "open"}])
        )


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    segments_df = queries.occupation_segments(spark, sample_dir)
    _, profiles = run_sql(
        sample_dir,
        """SELECT occupation, count(*), avg((p < 75)::INT), avg((p BETWEEN 75 AND 89)::INT), avg((p >= 90)::INT)
           FROM (SELECT DISTINCT record_id, occupation, try_cast(points AS INT) AS p FROM eoi_records
                 WHERE regexp_full_match(points, '[0-9]{1,3}') AND occupation <> '')
           GROUP BY 1 HAVING count(*) >= 20""",
    )
    assert_same_rows(segments_df.drop("segment"), profiles)
    segments_pdf = segments_df.toArrow().to_pandas()
    shares_pdf = segments_pdf.filter(like="_share")
    inertia = (
        (
            (shares_pdf - shares_pdf.groupby(segments_pdf["segment"]).transform("mean"))
            ** 2
        )
        .to_numpy()
        .sum()
    )
    assert set(segments_pdf["segment"]) == set(range(5))
    assert inertia <= 0.3 * ((shares_pdf - shares_pdf.mean()) ** 2).to_numpy().sum()


def test_segment_ids_are_ordered_by_competitiveness(spark, tables):
    scores = {
        "easy": ["65"] * 20,
        "Easy": ["65"] * 19 + ["75"],
        "fair": ["80"] * 20,
        "hard": ["090"] * 20,
    }
    scores |= {"rare": ["65"] * 19 + ["75+", None], "": ["65"] * 20, None: ["65"] * 20}
    rows = [
        {"occupation": name, "points": points}
        for name, raw_points in scores.items()
        for points in raw_points
    ]
    duplicated_rows = [row | {"record_id": n} for n, row in enumerate(rows)] * 2
    segments_df = queries.occupation_segments(
        spark, tables.put("eoi_records", duplicated_rows), count=3
    )
    expected = [("easy", 20, 0), ("Easy", 20, 0), ("fair", 20, 1), ("hard", 20, 2)]
    assert_same_rows(
        segments_df.select("occupation", "record_count", "segment"), expected
    )


def test_single_occupation_produces_one_segment(spark, tables):
    assert_same_rows(
        queries.occupation_segments(spark, tables.put("eoi_records", [{}] * 20)).select(
            "segment"
        ),
        [(0,)],
    )


def test_suppressed_count_estimates_outperform_midpoint_baseline(spark, tables):
    rng, true_counts = random.Random(11), {}
    for occupation in range(30):
        occupation_log_mean = rng.gauss(2.5, 1.0)
        for points in range(12):
            cell_log_mean = rng.gauss(occupation_log_mean, 0.7)
            for month in range(1, 7):
                count = max(1, round(math.exp(rng.gauss(cell_log_mean, 0.2))))
                true_counts[f"0{month}/2025", f"job {occupation}", str(points)] = count
    lines = [
        make_csv_line(count if count >= 20 else "<20", occupation_name, month).replace(
            ",75,", f",{points},", 1
        )
        for (month, occupation_name, points), count in true_counts.items()
    ]

    estimates_df = queries.suppressed_count_estimates(
        spark, tables.put("eoi_extracts", [{"payload": make_payload(*lines)}])
    )
    rows = collect_tuples(
        estimates_df.select(
            "as_at_month",
            "occupation",
            "points",
            "estimated_count",
            "published_neighbours",
        )
    )
    assert sorted(row[:3] for row in rows) == sorted(
        cell for cell, count in true_counts.items() if count < 20
    )
    assert all(1 <= row[3] <= 19 for row in rows)
    for subset, max_error_ratio in (
        (rows, 0.8),
        ([row for row in rows if row[4]], 0.5),
    ):
        model_error = np.mean([abs(row[3] - true_counts[row[:3]]) for row in subset])
        midpoint_error = np.mean([abs(10 - true_counts[row[:3]]) for row in subset])
        assert model_error < max_error_ratio * midpoint_error


def test_estimate_errors_cover_all_published_small_counts(spark, data_root):
    errors_pdf = (
        queries.withheld_estimate_errors(spark, str(data_root / "sf0.01"))
        .toArrow()
        .to_pandas()
    )
    assert sorted(errors_pdf["true_count"]) == list(range(1, 20))
    model_error, midpoint_error = (
        errors_pdf[name] @ errors_pdf["cell_count"]
        for name in ("mean_error", "midpoint_error")
    )
    assert model_error < midpoint_error
