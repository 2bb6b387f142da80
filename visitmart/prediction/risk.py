"""Models for no-show risk, claim denial risk and referral conversion.

Each model is fitted once and saved under a root path, from which a later job can load it. Scores use
only features available at prediction time. All inputs must already have typed columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from visitmart.functions.dates import to_date_sql, month_start
from visitmart.functions.rates import ratio
from visitmart.functions.text import first_matching_label
from visitmart.operators.frames import deduplicate_by_key, summarize
from visitmart.operators.skew import RangeSalt, lookup_join
from visitmart.operators.temporal import INFINITY_DATE, point_in_time_join
from visitmart.prediction.classifier import Classifier, load_weights

_NO_SHOW_CLASSIFIER = Classifier(
    "no_show",
    {
        "payer_type": "payer_type",
        "session": "session_type",
        "weekday": "string(dayofweek(day))",
        "time_of_day": "string(hour(start_ts) DIV 2)",
        # The patient's no-show log-odds, smoothed so that a new patient gets 0 and rounded to the nearest 0.25.
        "record": "rint(4 * (log1p(coalesce(missed, 0) / 0.3D) - log1p(coalesce(others, 0) / 3D))) / 4",
    },
)
_DENIAL_CLASSIFIER = Classifier(
    "denied",
    {
        "payer": "payer_id",
        "session": "session_type",
        "other_payer": "string(payer_id <> visit_payer_id)",
        "filing_delay": first_matching_label(
            {
                "prompt": "delay_days <= 14",
                "slow": "delay_days < 30",
                "late": "delay_days >= 30",
            }
        ),
        "part_of_price": f"string(least(floor(4 * {ratio('billed_amount_cents', 'base_encounter_cost_cents')}), 4))",
    },
)
_CONVERSION_CLASSIFIER = Classifier(
    "converted", {"channel": "source_channel", "clinic": "clinic_id"}
)


@dataclass(frozen=True)
class NoShowModel:
    """Scores a booking by its time slot, its payer type and the patient's attendance in the training data."""

    weights: LogisticRegressionModel
    attendance: DataFrame

    @classmethod
    def fit(cls, encounters: DataFrame, payers: DataFrame, root: str) -> NoShowModel:
        """Train on historical bookings and save each patient's attendance history with the weights."""
        attendance_df = _build_attendance_history(_label_bookings(encounters))
        attendance_df.write.parquet(f"{root}/attendance")
        attendance_df = encounters.sparkSession.read.schema(
            attendance_df.schema
        ).parquet(f"{root}/attendance")
        return cls(
            _NO_SHOW_CLASSIFIER.fit(
                _build_booking_features(encounters, payers, attendance_df),
                f"{root}/weights",
            ),
            attendance_df,
        )

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> NoShowModel:
        return cls(
            load_weights(spark, f"{root}/weights"),
            spark.read.parquet(f"{root}/attendance"),
        )

    def score(self, encounters: DataFrame, payers: DataFrame) -> DataFrame:
        """Return one row per booking with its predicted ``risk`` and its actual outcome for comparison."""
        scored_df = _NO_SHOW_CLASSIFIER.score(
            self.weights,
            _build_booking_features(encounters, payers, self.attendance),
            "risk",
        )
        return scored_df.select("encounter_id", "start_ts", "no_show", "risk")


@dataclass(frozen=True)
class DenialModel:
    """Scores a claim by its payer, its filing delay and features derived from the associated encounter."""

    weights: LogisticRegressionModel

    @classmethod
    def fit(cls, claims: DataFrame, encounters: DataFrame, root: str) -> DenialModel:
        """Train on adjudicated claims."""
        return cls(
            _DENIAL_CLASSIFIER.fit(
                _build_claim_features(claims, encounters), f"{root}/weights"
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> DenialModel:
        return cls(load_weights(spark, f"{root}/weights"))

    def score(self, claims: DataFrame, encounters: DataFrame) -> DataFrame:
        """Return one row per claim with its predicted ``risk`` and, if adjudicated, its outcome."""
        scored_df = _DENIAL_CLASSIFIER.score(
            self.weights, _build_claim_features(claims, encounters), "risk"
        )
        return scored_df.select("claim_id", "submitted_at", "denied", "risk")


@dataclass(frozen=True)
class ConversionModel:
    """Scores a referral by its channel and clinic."""

    weights: LogisticRegressionModel

    @classmethod
    def fit(cls, referrals: DataFrame, root: str) -> ConversionModel:
        """Train on historical referrals, ideally ones that have had enough time to convert."""
        return cls(
            _CONVERSION_CLASSIFIER.fit(_label_referrals(referrals), f"{root}/weights")
        )

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> ConversionModel:
        return cls(load_weights(spark, f"{root}/weights"))

    def score(self, referrals: DataFrame) -> DataFrame:
        """Return one row per referral with its predicted ``score`` and its outcome to date."""
        scored_df = _CONVERSION_CLASSIFIER.score(
            self.weights, _label_referrals(referrals), "score"
        )
        return scored_df.select("referral_id", "referral_date", "converted", "score")


def _label_bookings(encounters: DataFrame) -> DataFrame:
    return encounters.selectExpr(
        "*",
        f"{to_date_sql('start_ts')} AS day",
        "encounter_status <=> 'no_show' AS no_show",
    )


def _build_attendance_history(bookings: DataFrame) -> DataFrame:
    """Build a versioned history of each patient's cumulative no-show and other visit counts.

    Each version takes effect the following month, which prevents target leakage: as with a future
    booking, a training row's features never include its own outcome.
    """
    monthly_df = summarize(
        bookings.filter("patient_id IS NOT NULL"),
        ["patient_id", f"add_months({month_start('day')}, 1) AS effective_from"],
        "count_if(no_show) AS missed",
        "count_if(NOT no_show) AS others",
    )
    patient_window = "OVER (PARTITION BY patient_id ORDER BY effective_from)"
    return monthly_df.selectExpr(
        "patient_id",
        "effective_from",
        f"lead(effective_from) {patient_window} AS effective_to",
        f"sum(missed) {patient_window} AS missed",
        f"sum(others) {patient_window} AS others",
    )


def _build_booking_features(
    encounters: DataFrame, payers: DataFrame, attendance_df: DataFrame
) -> DataFrame:
    payer_types_df = summarize(payers, ["payer_id"], "max(payer_type) AS payer_type")
    with_attendance_df = point_in_time_join(
        _label_bookings(encounters),
        attendance_df,
        "patient_id",
        "day",
        "left",
        open_end=INFINITY_DATE,
    )
    return lookup_join(
        with_attendance_df, payer_types_df, "payer_id", "left", source=encounters
    )


def _build_claim_features(claims: DataFrame, encounters: DataFrame) -> DataFrame:
    visits_df = encounters.selectExpr(
        "encounter_id",
        f"{to_date_sql('start_ts')} AS visit_date",
        "session_type",
        "payer_id AS visit_payer_id",
        "base_encounter_cost_cents",
    )
    deduped_visits_df = deduplicate_by_key(visits_df, ["encounter_id"], ["visit_date"])
    return lookup_join(
        claims,
        deduped_visits_df,
        "encounter_id",
        "left",
        scatter=RangeSalt.by("submitted_at"),
    ).selectExpr(
        "*",
        f"datediff({to_date_sql('submitted_at')}, visit_date) AS delay_days",
        "CASE WHEN claim_status = 'denied' THEN true WHEN claim_status IN ('paid', 'partial') THEN false END AS denied",
    )


def _label_referrals(referrals: DataFrame) -> DataFrame:
    return referrals.selectExpr("*", "converted_at IS NOT NULL AS converted")
