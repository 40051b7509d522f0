"""Tests for model training, validated against NumPy reference implementations and held-out data."""

import random

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    to_multiset,
    run_sql_definition,
    make_salary_record,
    table,
)
from wagemill.errors import EmptyInputError
from wagemill.models import evaluation, queries
from wagemill.models.categorical import CategoryModel
from wagemill.models.features import MODEL_INPUTS, derive_features
from wagemill.models.least_squares import fit_least_squares
from wagemill.models.linear import LinearModel, get_latest_model, register_model
from wagemill.models.robust import fit_huber
from wagemill.models.title_families import assign_families
from wagemill.models.training import train_category_model, train_interaction_model
from wagemill.models.validation import backtest, cross_validate_ridge
from wagemill.schemas import DOUBLE, LONG, REQUEST_FIELDS, ROLE_COLUMNS, SALARY, schema
from wagemill.session import create_small_dataframe
from wagemill.sources.data_folder import DataFolder

TRAINING_SCHEMA = schema(**dict.fromkeys([*MODEL_INPUTS, "salary_in_usd"], LONG))
METRIC_COLUMNS = ["median_salary", "remote_ratio_mean", "senior_share"]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture
def salaries(data_dir):
    return run_sql_definition(data_dir, "scored_salaries").to_pandas()


def build_design_matrix(pdf):
    features = pdf[["work_year", *MODEL_INPUTS[1:]]].to_numpy(float)
    return np.column_stack([np.ones(len(pdf)), features])


def fit_reference_least_squares(pdf, penalty=0.0):
    x = build_design_matrix(pdf)
    y = pdf.salary_in_usd.to_numpy(float)
    penalty_matrix = np.diag(np.sqrt(penalty * len(y)) * x.std(axis=0))
    return np.linalg.lstsq(
        np.vstack([x, penalty_matrix]), np.append(y, np.zeros(7)), rcond=None
    )[0]


def fit_reference_huber(x, y, threshold=50_000):
    sqrt_weights = np.ones(len(y))
    for _ in range(300):
        coefficients = np.linalg.lstsq(
            x * sqrt_weights[:, None], y * sqrt_weights, rcond=None
        )[0]
        sqrt_weights = np.sqrt(
            threshold / np.maximum(np.abs(y - x @ coefficients), threshold)
        )
    return coefficients


def test_least_squares_matches_reference(spark, data_dir, salaries):
    terms_pdf = queries.fit_linear(spark, data_dir).toPandas()
    assert terms_pdf.coefficient.to_numpy() == pytest.approx(
        fit_reference_least_squares(salaries), rel=1e-7
    )
    assert set(terms_pdf.training_rows) == {len(salaries)}


def test_huber_regression_matches_reference(spark, data_dir, salaries):
    expected = fit_reference_huber(
        build_design_matrix(salaries), salaries.salary_in_usd.to_numpy(float)
    )
    terms_pdf = queries.fit_robust_linear(spark, data_dir).toPandas()
    assert terms_pdf.coefficient.to_numpy() == pytest.approx(expected, rel=1e-6)


def test_huber_regression_converges_when_outlier_distorts_initial_fit(spark):
    rng = random.Random(3)
    rows = [
        [2020 + rng.randrange(6), *(rng.randrange(4) for _ in range(5))]
        for _ in range(200)
    ]
    rows = [[*row, 50_000 + 9000 * row[1]] for row in rows]
    rows[0][-1] = 10**15
    fit = fit_huber(create_small_dataframe(spark, rows, TRAINING_SCHEMA))
    matrix = np.array(rows, float)
    expected = fit_reference_huber(
        np.column_stack([np.ones(200), matrix[:, :-1]]), matrix[:, -1]
    )
    assert [fit.model.intercept, *fit.model.weights] == pytest.approx(
        expected, rel=1e-4
    )


def test_least_squares_handles_constant_and_collinear_features(spark):
    rows = [(2024, n, n, 50, -1, 1, 1000 + 10 * n) for n in range(5)]
    train_df = create_small_dataframe(spark, rows, TRAINING_SCHEMA)
    model = fit_least_squares(train_df).model
    assert (model.intercept, *model.weights) == pytest.approx((1000, 0, 5, 5, 0, 0, 0))
    assert backtest(train_df).isEmpty() and cross_validate_ridge(train_df).isEmpty()
    with pytest.raises(EmptyInputError):
        fit_least_squares(train_df.limit(0))


def test_backtest_matches_reference(spark, data_dir, salaries):
    results = sorted(queries.backtest_by_year(spark, data_dir).collect())
    assert [row.test_year for row in results] == sorted(set(salaries.work_year))[2:]
    for year, *metrics in results:
        train_pdf = salaries[salaries.work_year < year]
        test_pdf = salaries[salaries.work_year == year]
        actual = test_pdf.salary_in_usd.to_numpy(float)
        predicted = build_design_matrix(test_pdf) @ fit_reference_least_squares(
            train_pdf
        )
        errors = np.abs(predicted - actual)
        expected_metrics = [
            actual.mean(),
            predicted.mean(),
            errors.mean(),
            np.sqrt(np.mean(errors**2)),
        ]
        assert metrics == pytest.approx(
            [len(train_pdf), len(test_pdf), *expected_metrics], rel=1e-7
        )


def test_ridge_cross_validation_matches_reference(spark, data_dir, salaries):
    results = queries.tune_ridge_penalty(spark, data_dir).collect()
    assert [row.penalty for row in results] == [0.001, 0.01, 0.1, 1, 10]
    for row in results:
        errors = []
        for year, test_pdf in salaries.groupby("work_year"):
            coefficients = fit_reference_least_squares(
                salaries[salaries.work_year != year], row.penalty
            )
            errors.extend(
                build_design_matrix(test_pdf) @ coefficients - test_pdf.salary_in_usd
            )
        assert row.held_out_rows == len(salaries)
        assert row.rmse == pytest.approx(np.sqrt(np.mean(np.square(errors))), rel=1e-8)
        assert row.is_best == (row.rmse == min(other.rmse for other in results))


def test_retrained_model_scores_with_refitted_label_encodings(
    spark, data_dir, salaries
):
    requests_pdf = run_sql_definition(data_dir, "scored_requests").to_pandas()
    label_cols = {
        "x_experience_level": "level_label",
        "x_employment_type": "employment_label",
        "x_company_location": "company_location",
        "x_company_size": "size_label",
    }
    for feature_col, label_col in label_cols.items():
        label_to_code = {
            label: code for code, label in enumerate(sorted(set(salaries[label_col])))
        }
        for pdf in (salaries, requests_pdf):
            pdf[feature_col] = pdf[label_col].map(label_to_code).fillna(-1)
    predictions = build_design_matrix(requests_pdf) @ fit_reference_least_squares(
        salaries
    )
    expected = dict(zip(requests_pdf.request_id, predictions, strict=True))
    assert dict(queries.retrain_and_score(spark, data_dir).collect()) == pytest.approx(
        expected
    )


def test_registry_returns_latest_model_version(spark, tmp_path):
    registry_path = str(tmp_path / "models")
    models = [LinearModel(float(n), (0.1,) * 6) for n in range(2)]
    assert [register_model(spark, model, registry_path) for model in models] == [1, 2]
    assert get_latest_model(spark.read.parquet(registry_path)) == models[1]


def test_location_pay_index_matches_reference(spark, data_dir, salaries):
    positive_salaries_pdf = salaries[salaries.salary_in_usd > 0]
    log_salary = np.log(positive_salaries_pdf.salary_in_usd)
    location_effect = 0.0
    for _ in range(10):
        role_effect = (
            (log_salary - location_effect)
            .groupby([positive_salaries_pdf[name] for name in ROLE_COLUMNS])
            .transform("mean")
        )
        location_effect = (
            (log_salary - role_effect)
            .groupby(positive_salaries_pdf.company_location)
            .transform("mean")
        )
    results = queries.location_pay_index(spark, data_dir).collect()
    assert {row.company_location for row in results} == set(
        positive_salaries_pdf.company_location
    )
    for location, *metrics in results:
        location_mask = positive_salaries_pdf.company_location == location
        pay_indices = np.exp(
            [
                log_salary[location_mask].mean() - log_salary.mean(),
                location_effect[location_mask].iloc[0],
            ]
        )
        assert metrics == pytest.approx([location_mask.sum(), *pay_indices], rel=1e-9)


def test_title_clustering_converges_with_low_inertia(spark, data_dir, salaries):
    actual_pdf = (
        queries.cluster_titles(spark, data_dir)
        .toPandas()
        .set_index("job_title")
        .sort_index()
    )
    expected_pdf = (
        salaries.assign(senior=salaries.experience_level.isin(["SE", "EX"]))
        .groupby("job_title")
        .agg(
            dict(
                row_id="size",
                salary_in_usd="median",
                remote_ratio="mean",
                senior="mean",
            )
        )
        .query("row_id >= 10")
    )
    assert actual_pdf[["total_jobs", *METRIC_COLUMNS]].to_numpy() == pytest.approx(
        expected_pdf.to_numpy()
    )

    points = (
        actual_pdf[METRIC_COLUMNS] - actual_pdf[METRIC_COLUMNS].mean()
    ) / actual_pdf[METRIC_COLUMNS].std(ddof=0)
    centroids = points.groupby(actual_pdf.family).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(actual_pdf)), actual_pdf.family]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12) >= 0.98
    assert assigned_sq_distances.sum() <= 0.55 * points.size


@pytest.mark.parametrize("distinct", [0, 1, 3, 5])
def test_few_distinct_profiles_yield_one_cluster_per_profile(spark, distinct):
    rows = [(10.0**n, 50.0, 0.5) for n in range(distinct)] * 4
    profiles_df = create_small_dataframe(
        spark, rows, schema(**dict.fromkeys(METRIC_COLUMNS, DOUBLE))
    )
    assert to_multiset(assign_families(profiles_df), "family") == dict.fromkeys(
        range(distinct), 4
    )


def test_category_models_outperform_mean_baseline_on_held_out_year(spark, sample_dir):
    salaries_pdf = run_sql_definition(sample_dir, "complete_salaries").to_pandas()
    test_pdf = salaries_pdf[salaries_pdf.work_year >= 2025]
    training_mean = salaries_pdf[salaries_pdf.work_year < 2025].salary_in_usd.mean()
    baseline_mae = (test_pdf.salary_in_usd - training_mean).abs().mean()
    model_maes = []
    for query in (queries.fit_all_features, queries.fit_nonlinear_model):
        scored_pdf = test_pdf.merge(
            query(spark, sample_dir).toPandas(), "outer", validate="1:1"
        )
        assert (
            len(scored_pdf) == len(test_pdf)
            and np.isfinite(scored_pdf.predicted_salary).all()
        )
        assert (
            scored_pdf.groupby(list(REQUEST_FIELDS)).predicted_salary.nunique().max()
            == 1
        )
        model_maes.append(
            (scored_pdf.predicted_salary - scored_pdf.salary_in_usd).abs().mean()
        )
    assert model_maes[1] < model_maes[0] < 0.5 * baseline_mae


def test_saved_category_model_returns_finite_predictions_for_extreme_inputs(
    spark, awkward_dir
):
    predictions = dict(queries.score_all_features(spark, awkward_dir).collect())
    valid_ids = run_sql_definition(awkward_dir, "scored_requests")["request_id"]
    assert set(predictions) == set(valid_ids.to_pylist())
    assert np.isfinite(list(predictions.values())).all()


def test_request_predictions_match_fitted_model(spark, tiny_dir, tmp_path):
    data_folder = DataFolder(spark, tiny_dir)
    scorer = train_category_model(
        data_folder.read("job_salaries"), data_folder.read("country_codes"), tmp_path
    )
    valid_requests_pdf = (
        run_sql_definition(tiny_dir, "parsed_requests")
        .to_pandas()
        .query("error.isna()")
    )
    requests_df = spark.createDataFrame(
        valid_requests_pdf[["request_id", *REQUEST_FIELDS]]
    )
    scored_df = scorer.score(requests_df).select("request_id", "predicted_salary")
    expected = dict(scored_df.dropna().collect())
    p10, p90 = np.percentile(list(expected.values()), [10, 90])
    assert p90 > 3 * p10
    assert dict(queries.score_all_features(spark, tiny_dir).collect()) == pytest.approx(
        expected
    )


def test_rare_categories_affect_predictions_at_high_cardinality(
    spark, tiny_dir, tmp_path
):
    def make_record(title, amount, **overrides):
        return make_salary_record(job_title=title, salary_in_usd=amount, **overrides)

    common_records = [
        make_record(f"Title {n}", 200_000 if n % 2 else 50_000) for n in range(5200)
    ]
    rare_records = [
        make_record("Rare", 200_000),
        make_record("Title 1", 50_000, company_location="Atlantis"),
    ]
    countries_df = DataFolder(spark, tiny_dir).read("country_codes")
    train_df = table(spark, common_records * 12 + rare_records * 10, SALARY)
    scorer = train_category_model(train_df, countries_df, tmp_path)

    requests = [
        row | {"row_id": n}
        for n, row in enumerate(
            [make_record("Unseen", 0), *rare_records, common_records[1]]
        )
    ]
    requests_df = table(spark, requests, schema(SALARY, row_id=LONG))
    results = scorer.score(requests_df).orderBy("row_id").collect()
    unseen_title_pred, rare_title_pred, rare_location_pred, common_location_pred = (
        row.predicted_salary for row in results
    )
    assert unseen_title_pred == pytest.approx(100_000, rel=0.02)
    assert (
        rare_title_pred > 1.6 * unseen_title_pred
        and rare_location_pred < 0.7 * common_location_pred
    )


def test_multi_pass_model_ranking_matches_reference(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(evaluation, "_MODELS_PER_PASS", 3)
    ranked_df = queries.evaluate_models(spark, tiny_dir)
    assert_same_rows(ranked_df, run_sql_definition(tiny_dir, "evaluate_models"))


def test_saved_challenger_model_captures_feature_interaction(spark, tmp_path):
    salary_by_level_and_size = {
        ("EN", "S"): 50_000,
        ("EN", "L"): 50_000,
        ("SE", "S"): 60_000,
        ("SE", "L"): 150_000,
    }
    records = [
        make_salary_record(
            experience_level=level,
            company_size=size,
            salary_in_usd=amount,
            job_title=f"T{n}",
        )
        for (level, size), amount in salary_by_level_and_size.items()
        for n in range(150)
    ]
    train_interaction_model(table(spark, records, SALARY), str(tmp_path / "model"))
    features_df = derive_features(table(spark, records[::150], SALARY))
    for row in (
        CategoryModel.load(spark, str(tmp_path / "model"))
        .transform(features_df)
        .collect()
    ):
        assert row.predicted_salary == pytest.approx(row.salary_in_usd, rel=0.1)
