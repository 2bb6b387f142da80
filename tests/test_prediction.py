"""Tests for prediction accuracy on holdout data and for data leakage."""

from __future__ import annotations

from datetime import date, timedelta

import pandas as pd
import pytest

from tests.comparison import run_sql, sample_dir
from tests.odd_rows import generate_edge_case_tables
from tests.rows import make_dfs, collect_tuples, write_input_tables
from visitmart.prediction import queries
from visitmart.prediction.forecast import forecast_visits
from visitmart.prediction.payer_mix import project_payer_mix
from visitmart.prediction.risk import ConversionModel, DenialModel, NoShowModel
from visitmart.warehouse.star import Star

MONDAY = date(2026, 6, 15)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    ("query", "least_area"),
    [(queries.no_show_risk, 0.65), (queries.claim_denial_risk, 0.72)],
)
def test_risk_scores_meet_holdout_auc_and_calibration_thresholds(
    spark, query, least_area
):
    scored_pdf = (
        query(spark, sample_dir("sf0.01"))
        .toDF("id", "time", "label", "score")
        .toPandas()
    )
    assert scored_pdf.score.between(0, 1).all()
    labelled_pdf = scored_pdf.dropna(subset="label").astype({"label": bool})
    assert roc_auc(labelled_pdf.label, labelled_pdf.score) >= least_area
    assert labelled_pdf.score.mean() == pytest.approx(
        labelled_pdf.label.mean(), abs=0.04
    )


def test_conversion_scores_meet_holdout_auc_and_calibration_thresholds(spark):
    scored_pdf = queries.referral_conversion_score(
        spark, sample_dir("sf0.1")
    ).toPandas()
    assert roc_auc(scored_pdf.converted, scored_pdf.score) >= 0.68
    # Exclude recent referrals from the calibration check because they haven't had time to convert.
    mature_pdf = scored_pdf[
        scored_pdf.referral_date <= scored_pdf.referral_date.max() - timedelta(days=45)
    ]
    assert mature_pdf.score.mean() == pytest.approx(
        mature_pdf.converted.mean(), abs=0.02
    )


@pytest.mark.parametrize(
    ("model", "tables", "outcome"),
    [
        (NoShowModel, ["encounters", "payers"], {"status": "no_show", "end_ts": None}),
        (
            DenialModel,
            ["claims", "encounters"],
            {
                "claim_status": "denied",
                "paid_at": None,
                "allowed_amount": 0.0,
                "reimbursement_amount": 0.0,
            },
        ),
        (
            ConversionModel,
            ["referrals"],
            {
                "referral_status": "new",
                "intake_scheduled_at": None,
                "converted_at": None,
            },
        ),
    ],
)
def test_saved_model_scores_all_edge_case_rows_without_target_leakage(
    spark, tmp_path, model, tables, outcome
):
    records = generate_edge_case_tables(seed=5)
    masked_records = records | {
        tables[0]: [row | outcome for row in records[tables[0]]]
    }
    star_schemas = (Star(make_dfs(spark, rows)) for rows in (records, masked_records))
    inputs, masked_inputs = (
        [star[f"stg_{name}"] for name in tables] for star in star_schemas
    )

    fitted_scores_df = model.fit(*inputs, str(tmp_path)).score(*inputs)
    loaded_scores_df = model.load(spark, str(tmp_path)).score(*masked_inputs)
    scores = [
        sorted(row[-1] for row in df.collect())
        for df in (fitted_scores_df, loaded_scores_df)
    ]
    assert scores[0] == scores[1]
    assert (
        len(scores[0]) == len(records[tables[0]])
        and 0 < scores[0][0] <= scores[0][-1] < 1
    )


def test_score_defaults_to_one_half_without_training_data(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path,
        {"referrals": [{"referral_date": "2026-05-01", "source_channel": "new"}, {}]},
    )
    assert collect_tuples(
        queries.referral_conversion_score(spark, input_dir), "converted", "score"
    ) == [(False, 0.5)]


def test_forecast_error_is_within_tolerance_of_trailing_mean_baseline(spark):
    input_dir = sample_dir("sf0.01")
    baseline_sql = """
        SELECT clinic_id, count(*) FILTER (start_ts >= '2026-04-20' AND start_ts < '2026-06-15') / 8 AS baseline,
               count(*) FILTER (start_ts >= '2026-06-15' AND start_ts < '2026-08-10') AS visits
        FROM encounters WHERE status = 'completed' GROUP BY ALL
    """
    weekly_pdf = (
        queries.clinic_visit_forecast(spark, input_dir)
        .toPandas()
        .merge(run_sql(baseline_sql, input_dir).to_pandas())
    )
    assert (weekly_pdf.groupby("clinic_id").week_start.nunique() == 8).all()
    assert (
        weekly_pdf.groupby("clinic_id").actual_visits.transform("sum")
        == weekly_pdf.visits
    ).all()
    errors = (
        weekly_pdf[["forecast_visits", "baseline"]]
        .sub(weekly_pdf.actual_visits, axis="index")
        .abs()
        .sum()
    )
    assert errors.forecast_visits <= 1.1 * errors.baseline


def test_forecast_captures_holiday_seasonality_and_ignores_future_data(spark):
    weekly_counts = {("old", week): 10 if week == -50 else 50 for week in range(-60, 0)}
    weekly_counts |= {
        ("old", 0): 500,
        ("young", -1): 4,
        ("unopened", 1): 9,
        ("unknown", -1): 1,
    }
    visits = [
        {
            "clinic_id": clinic,
            "status": "completed",
            "start_ts": f"{MONDAY + timedelta(weeks=week, days=n % 7)}T09:00",
        }
        for (clinic, week), count in weekly_counts.items()
        for n in range(count)
    ]
    clinics = [
        {"clinic_id": name} for name in ("old", "old", "young", "unopened", None)
    ]
    star = Star(
        make_dfs(
            spark,
            {
                "encounters": [*visits, visits[0] | {"start_ts": None}],
                "clinics": clinics,
            },
        )
    )
    forecast_df = forecast_visits(
        star["stg_encounters"], star["stg_clinics"], MONDAY, horizon=3
    )
    assert collect_tuples(
        forecast_df,
        "clinic_id",
        "day(week_start)",
        "actual_visits",
        "round(forecast_visits, 6)",
    ) == [
        ("old", 15, 500, 50),
        ("old", 22, 0, 50),
        ("old", 29, 0, 10),
        ("young", 15, 0, 4),
        ("young", 22, 0, 4),
        ("young", 29, 0, 0.8),
    ]


def test_payer_mix_projection_includes_payers_without_transitions(spark):
    rows = generate_edge_case_tables(seed=5)["patient_profile_history"]
    rows.append(
        {
            "patient_id": "newcomer",
            "payer_id": "never left",
            "effective_from": "2026-07-15",
        }
    )
    expired_period = {"effective_from": "2025-07-15", "effective_to": "2025-08-02"}
    rows.append({"patient_id": "gone", "payer_id": "emptied", **expired_period})
    history_df = Star(make_dfs(spark, {"patient_profile_history": rows}))[
        "stg_patient_profile_history"
    ]
    projection_df = project_payer_mix(history_df, date(2026, 8, 1), months=4)
    projected_counts = {
        (month, payer): count for month, payer, count in projection_df.collect()
    }
    totals = [
        sum(
            count
            for (month, _), count in projected_counts.items()
            if month == months_ahead
        )
        for months_ahead in range(6)
    ]
    assert totals == pytest.approx([totals[0]] * 5 + [0])
    assert (projected_counts[4, "never left"], projected_counts[4, "emptied"]) == (1, 0)
