"""Validate the models against brute-force implementations, known results and holdout accuracy."""

import datetime
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql.functions import col, explode, expr, lit, sequence

from claimtrail.models import classify, hazards, matching, outcomes, risk
from claimtrail.models.forecast import forecast_new_patients
from claimtrail.plans import modelling
from claimtrail.plans.terms import (
    DIAGNOSIS_ARRAY_SQL,
    STUDY_CTES_SQL,
    Study,
    restrict_to_plausible_lines,
)
from tests.samples import make_pharmacy_line, make_medical_line, write_input_tables
from tests.support import (
    query_duckdb,
    assert_rows_equal,
    assert_tables_equal,
    collect_rows,
)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (
        scores.rank()[labels == 1].sum() / positives - (positives + 1) / 2
    ) / negatives


@pytest.mark.parametrize(
    "job",
    [
        modelling.progression_risk,
        modelling.uncoded_metastasis_score,
        modelling.patient_segments,
        modelling.new_patient_forecast,
        modelling.matched_controls,
        modelling.therapy_outcome_comparison,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert collect_rows(job(spark, empty)) == []


class TestRiskScores:
    LABELS = f"""{STUDY_CTES_SQL}
    SELECT patient_id, coalesce(metastasis_date - index_date <= 730, false)::INT AS label
    FROM patients WHERE index_date > DATE '2018-07-01' AND NOT metastatic_at_index
    """

    def test_progression_risk_meets_holdout_auc_threshold(self, spark, large):
        scored = modelling.progression_risk(spark, large)
        assert_tables_equal(scored.drop("risk"), query_duckdb(large, self.LABELS))
        scored = scored.toPandas()
        assert scored.risk.between(0, 1).all()
        assert roc_auc(scored.label, scored.risk) > 0.67

    def test_post_index_claims_do_not_leak_into_risk(self, spark, dirty):
        study = Study(spark, dirty)
        patients = study.patients()

        def filter_through_index_date(claims, date_col):
            return claims.join(patients, "patient_id").where(
                col(date_col) <= col("index_date")
            )

        baseline_scores = risk.score_progression(
            patients,
            filter_through_index_date(study.medical, "service_from_date"),
            filter_through_index_date(study.pharmacy, "date_of_service"),
            datetime.date(2018, 7, 1),
        )
        assert_tables_equal(
            baseline_scores.drop("risk"), query_duckdb(dirty, self.LABELS)
        )
        assert_rows_equal(
            modelling.progression_risk(spark, dirty), collect_rows(baseline_scores)
        )

    def test_risk_defaults_to_half_without_training_data(self, spark, tmp_path):
        folder = write_input_tables(
            tmp_path, mx_claims=[make_medical_line("A", "2020-01-01")]
        )
        assert_rows_equal(modelling.progression_risk(spark, folder), [("A", 0, 0.5)])

    def test_rare_feature_stays_predictive_in_large_training_set(self, spark):
        patients = spark.range(300_000).selectExpr(
            "id < 200 AS carrier",
            "int(id < 200 OR id % 10 = 0) AS label",
            "array(if(id < 200, 'rare drug', string(id % 7)), string(id % 7)) AS facts",
        )
        hashing_tf = HashingTF(
            inputCol="facts", outputCol="features", binary=True, numFeatures=4096
        )
        train_df = hashing_tf.transform(patients)
        scored = classify.predict(train_df, train_df, "label", "score")
        mean_scores = dict(collect_rows(scored.groupBy("carrier").avg("score")))
        assert mean_scores[True] > 0.9
        assert mean_scores[False] == pytest.approx(0.1, abs=0.005)

    def test_metastasis_score_meets_auc_threshold(self, spark, large):
        scored = modelling.uncoded_metastasis_score(spark, large).toPandas()
        assert roc_auc(scored.label, scored.score) > 0.85

    def test_every_cohort_patient_gets_a_score(self, spark, dirty):
        scored = modelling.uncoded_metastasis_score(spark, dirty)
        labels_sql = f"{STUDY_CTES_SQL} SELECT patient_id, metastatic::INT AS label FROM patients"
        assert_tables_equal(
            scored.where("score BETWEEN 0 AND 1").drop("score"),
            query_duckdb(dirty, labels_sql),
        )

    def test_label_change_only_affects_other_patients_scores(self, spark, tmp_path):
        lines = [
            make_medical_line(f"P{n}", 0, procedure_code=f"{n % 2}") for n in range(200)
        ]
        lines += [
            make_medical_line(f"P{n}", 1, second="C787") for n in range(1, 150, 2)
        ]
        relabeled_lines = [*lines, make_medical_line("P0", 1, second="C787")]

        def compute_scores(subdir, claims):
            folder = write_input_tables(tmp_path / subdir, mx_claims=claims)
            return dict(
                collect_rows(
                    modelling.uncoded_metastasis_score(spark, folder).drop("label")
                )
            )

        before = compute_scores("before", lines)
        after = compute_scores("after", relabeled_lines)
        assert after["P0"] == before["P0"]
        assert after != before


class TestHazardRatios:
    FOLLOWED = f"""{STUDY_CTES_SQL}
    SELECT coalesce(metastasis_date, (SELECT max(service_from_date) FROM mx_claims
                                      WHERE patient_id = p.patient_id)) - index_date AS days,
           metastasis_date IS NOT NULL AS event,
           count(*) FILTER (procedure_code = '60240') > 0 AS surgery,
           count(*) FILTER (vendor_type_coverage = 'MEDICARE') > 0 AS medicare,
           count(diagnosis_code_2) > 0 AS second_code, index_date > DATE '2018-07-01' AS recent
    FROM patients p JOIN cohort c ON c.patient_id = p.patient_id AND service_from_date = index_date
    WHERE NOT metastatic_at_index GROUP BY p.patient_id, index_date, metastasis_date
    """

    @staticmethod
    def gradient(patients: pd.DataFrame, coefficients: dict[str, float]) -> np.ndarray:
        """Sum the penalized log-likelihood gradient over events. By concavity, 0 implies the maximum."""
        x = patients[list(coefficients)].to_numpy(float)
        beta = np.array(list(coefficients.values()))
        total = -beta
        for row in np.flatnonzero(patients.event):
            at_risk = x[patients.days >= patients.days[row]]
            total = (
                total
                + x[row]
                - np.average(at_risk, axis=0, weights=np.exp(at_risk @ beta))
            )
        return total

    @pytest.mark.parametrize("data", ["large", "dirty", "empty"])
    def test_ratios_maximize_the_penalized_likelihood(self, spark, request, data):
        folder = request.getfixturevalue(data)
        ratios = dict(collect_rows(modelling.progression_hazard_ratios(spark, folder)))
        assert list(ratios) == ["surgery", "medicare", "second_code", "recent"]
        coefficients = {covariate: np.log(ratio) for covariate, ratio in ratios.items()}
        grad = self.gradient(
            query_duckdb(folder, self.FOLLOWED).to_pandas(), coefficients
        )
        assert grad == pytest.approx(np.zeros(4), abs=1e-6)

    def test_converges_under_perfect_separation(self, spark):
        days = np.arange(1, 201)
        patients = pd.DataFrame(
            {"days": days, "event": days <= 20, "frail": days <= 20}
        )
        df = spark.createDataFrame(patients).withColumnRenamed("days", "duration_days")
        coefficients = hazards.cox_coefficients(df, ["frail"])
        assert self.gradient(patients, coefficients) == pytest.approx([0], abs=1e-6)


class TestSegments:
    HELD = f"""{STUDY_CTES_SQL},
    held AS (
        SELECT DISTINCT patient_id, unnest({DIAGNOSIS_ARRAY_SQL}[2:]) AS code
        FROM mx_claims SEMI JOIN patients USING (patient_id)
    )
    FROM held WHERE code IN (
        SELECT code FROM held WHERE code <> '' GROUP BY code ORDER BY count(*) DESC, code LIMIT 50
    )
    """

    def test_patients_are_assigned_to_nearest_centroid(self, spark, large):
        segments = modelling.patient_segments(spark, large).toPandas()
        diagnoses = query_duckdb(large, self.HELD).to_pandas()
        vectors = pd.crosstab(diagnoses.patient_id, diagnoses.code).reindex(
            segments.patient_id, fill_value=0
        )
        centroids = vectors.groupby(segments.segment.to_numpy()).mean()
        distances = ((vectors.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
            axis=2
        )
        assigned_distances = distances[segments.index, segments.segment]
        assert list(centroids.index) == [0, 1, 2, 3, 4]
        assert np.mean(assigned_distances == distances.min(axis=1)) > 0.97
        assert assigned_distances.mean() < 0.89 * vectors.var(ddof=0).sum()

    def test_segments_are_independent_of_partitioning(self, spark, dirty, configure):
        baseline = modelling.patient_segments(spark, dirty)
        assert_tables_equal(
            baseline.drop("segment"),
            query_duckdb(dirty, f"{STUDY_CTES_SQL} SELECT patient_id FROM patients"),
        )
        configure("spark.sql.shuffle.partitions", "3")
        configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
        assert_rows_equal(
            modelling.patient_segments(spark, dirty), collect_rows(baseline)
        )

    def test_patients_without_secondary_codes_share_a_segment(self, spark, tmp_path):
        folder = write_input_tables(
            tmp_path,
            mx_claims=[
                make_medical_line("A", 0),
                make_medical_line("B", None, second=""),
            ],
        )
        assert_rows_equal(
            modelling.patient_segments(spark, folder), [("A", 0), ("B", 0)]
        )


class TestForecast:
    MONTHS = f"""{STUDY_CTES_SQL},
    new AS (
        SELECT min(vendor_payer_state) AS state, date_trunc('month', index_date) AS month
        FROM patients JOIN cohort USING (patient_id)
        WHERE service_from_date = index_date GROUP BY patient_id, index_date
    ),
    grid AS (
        SELECT state, make_date(2021, unnest(range(1, 13)), 1) AS month_start
        FROM new WHERE year(month) < 2021 GROUP BY state
    )
    SELECT state AS vendor_payer_state, month_start,
           count(*) FILTER (month = month_start) AS num_of_new_patients,
           count(*) FILTER (month = month_start - INTERVAL 1 YEAR) AS year_before
    FROM grid JOIN new USING (state) GROUP BY ALL
    """

    def test_forecast_beats_seasonal_naive_baseline(self, spark, large):
        result = modelling.new_patient_forecast(spark, large).toPandas()
        naive = query_duckdb(large, self.MONTHS).to_pandas()
        squared_error = ((result.forecast - result.num_of_new_patients) ** 2).sum()
        assert (
            squared_error
            < 0.7 * ((naive.year_before - naive.num_of_new_patients) ** 2).sum()
        )

    def test_recovers_trend_and_state_seasonality_from_large_counts(self, spark):
        def get_patient_count(state, year, month):
            return round(
                1000 * 1.1 ** (year - 2017) * (2 if (state, month) == ("AZ", 1) else 1)
            )

        monthly_counts = [
            (
                state,
                datetime.date(year, month, 1),
                get_patient_count(state, year, month),
            )
            for state, year, month in product(
                ["AZ", "NY"], range(2017, 2022), range(1, 13)
            )
        ]
        lines = (
            spark.createDataFrame(
                monthly_counts, ["vendor_payer_state", "service_from_date", "size"]
            )
            .withColumn("number", explode(sequence(lit(1), "size")))
            .withColumn("patient_id", expr("concat_ws(' ', *)"))
        )
        result = forecast_new_patients(lines, 2021).toPandas()
        assert list(result.forecast) == pytest.approx(
            list(result.num_of_new_patients), rel=0.03
        )

    def test_every_known_state_gets_twelve_months(self, spark, dirty):
        result = modelling.new_patient_forecast(spark, dirty).where("forecast >= 0")
        assert_tables_equal(
            result.drop("forecast"),
            query_duckdb(dirty, self.MONTHS).drop_columns("year_before"),
        )

    def test_target_year_does_not_leak_into_forecast(self, spark, dirty):
        lines = Study(spark, dirty).cohort_lines()
        with_target_year = forecast_new_patients(lines, 2021).drop(
            "num_of_new_patients"
        )
        without_target_year = forecast_new_patients(
            lines.where("year(service_from_date) < 2021"), 2021
        )
        assert_rows_equal(
            without_target_year.drop("num_of_new_patients"),
            collect_rows(with_target_year),
        )


class TestMatching:
    TREATED = f"""{STUDY_CTES_SQL}
    SELECT patient_id, year(metastasis_date) AS year, EXISTS (
        FROM fills WHERE patient_id = p.patient_id AND fill_date >= metastasis_date
    )::INT AS treated
    FROM patients p WHERE metastasis_date IS NOT NULL
    """

    @staticmethod
    def assert_valid_and_maximal(patients: pd.DataFrame) -> None:
        patients = patients.set_index("patient_id", verify_integrity=True)
        matched = patients[patients.partner_id.notna()]
        partners = patients.loc[matched.partner_id].set_index(matched.index)
        assert len(matched) > 0
        assert (partners.partner_id == matched.index).all()
        assert (partners.year == matched.year).all()
        assert (partners.treated != matched.treated).all()
        assert ((partners.propensity - matched.propensity).abs() <= 0.05).all()
        unmatched = patients[patients.partner_id.isna()]
        candidate_pairs = unmatched[unmatched.treated == 1].merge(
            unmatched[unmatched.treated == 0], on="year"
        )
        assert (
            (candidate_pairs.propensity_x - candidate_pairs.propensity_y).abs() > 0.05
        ).all()

    @pytest.mark.parametrize(("data", "least_area"), [("large", 0.7), ("dirty", 0.5)])
    def test_metastatic_patients_are_matched(self, spark, request, data, least_area):
        folder = request.getfixturevalue(data)
        result = modelling.matched_controls(spark, folder).toPandas()
        expected = query_duckdb(folder, self.TREATED).to_pandas()
        joined = result.merge(expected, on=["patient_id", "treated"])
        assert len(joined) == len(result) == len(expected)
        assert roc_auc(result.treated, result.propensity) >= least_area
        self.assert_valid_and_maximal(joined)

    def test_handles_heavily_tied_propensity_scores(self, spark):
        rng = np.random.default_rng(0)
        propensity = np.where(rng.random(3000) < 1 / 3, 0.5, rng.random(3000).round(2))
        patients = pd.DataFrame(
            {
                "patient_id": [f"P{i}" for i in range(3000)],
                "year": rng.choice([2019, 2020, 2020, 2020], 3000),
                "treated": (rng.random(3000) < propensity).astype(int),
                "propensity": propensity,
            }
        )
        result = matching.match_pairs(spark.createDataFrame(patients)).toPandas()
        assert len(result) == 3000
        self.assert_valid_and_maximal(result.merge(patients[["patient_id", "year"]]))


class TestOutcomes:
    def test_restricted_mean_without_censoring_equals_clipped_mean(self, spark):
        days = np.array([10, 10, 25, 40, 90, 300])
        patients = spark.createDataFrame(
            [(0, int(duration), True) for duration in days],
            ["arm", "duration_days", "event"],
        )
        ((_, mean, variance),) = collect_rows(
            outcomes.restricted_mean(patients, horizon_days=100)
        )
        assert mean == pytest.approx(days.clip(max=100).mean())
        assert variance == pytest.approx(days.clip(max=100).var() / len(days))

    def test_weighting_removes_confounding_by_frailty(self, spark, tmp_path):
        """Frail patients switch early and mostly receive BETA; the true treatment effect is zero."""
        rng = np.random.default_rng(0)
        visits, fills = [], []
        for i in range(4000):
            patient_id, is_frail = f"P{i}", rng.random() < 0.4
            first_therapy = (
                "BETA" if rng.random() < (0.8 if is_frail else 0.2) else "ALPHA"
            )
            switch_day = 60 + int(rng.exponential(150 if is_frail else 600))
            censor_day = int(rng.integers(300, 1500))
            visits += [
                make_medical_line(
                    patient_id,
                    0,
                    second="C787",
                    diagnosis_code_3="R54" if is_frail else None,
                ),
                make_medical_line(patient_id, censor_day),
            ]
            fills.append(make_pharmacy_line(patient_id, 10, first_therapy))
            if switch_day < censor_day:
                fills.append(make_pharmacy_line(patient_id, switch_day, "GAMMA"))
        folder = write_input_tables(tmp_path, mx_claims=visits, rx_claims=fills)
        arms = modelling.therapy_outcome_comparison(spark, folder).toPandas()
        alpha, beta = arms.sort_values("first_therapy").itertuples()
        assert (beta.first_therapy, beta.comparator) == ("BETA", "ALPHA")
        assert beta.crude_mean_days - alpha.crude_mean_days < -120
        assert beta.imbalance < 0.1
        assert beta.difference_low < 0 < beta.difference_high
        assert beta.difference_high - beta.difference_low < 60

    def test_every_treated_patient_is_in_one_arm(self, spark, dirty):
        arms = modelling.therapy_outcome_comparison(spark, dirty).toPandas()
        treated = (
            query_duckdb(dirty, restrict_to_plausible_lines(TestMatching.TREATED))
            .to_pandas()
            .treated
        )
        assert arms.num_of_patients.sum() == treated.sum()
        assert (arms.adjusted_mean_days.notna() == (arms.num_of_patients >= 5)).all()
        arms = modelling.therapy_outcome_comparison(spark, dirty, pool=True).toPandas()
        assert arms.num_of_patients.sum() == treated.sum()
        assert arms.adjusted_mean_days.between(
            arms.adjusted_low, arms.adjusted_high
        ).all()

    def test_rare_therapy_is_reported_separately(self, spark, tmp_path):
        therapies = {f"P{n}": "ALPHA" if n else "BETA" for n in range(200)}
        folder = write_input_tables(
            tmp_path,
            mx_claims=[
                make_medical_line(patient_id, 0, second="C787")
                for patient_id in therapies
            ],
            rx_claims=[
                make_pharmacy_line(patient_id, 9, therapy)
                for patient_id, therapy in therapies.items()
            ],
        )
        arms = modelling.therapy_outcome_comparison(spark, folder)
        result = arms.select("first_therapy", "num_of_patients", "adjusted_mean_days")
        assert_rows_equal(result, [("ALPHA", 199, 730), ("BETA", 1, None)])
