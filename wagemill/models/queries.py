"""Feature engineering, training and model evaluation queries over a data folder.

Trained models are saved in a new folder under ``spark.checkpoint.dir``; the data folder's own
encoders and registry are never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from wagemill.models import evaluation, training, validation
from wagemill.models.encoders import LabelEncoders
from wagemill.models.features import (
    FEATURE_COLUMNS,
    derive_features,
    build_encoded_features,
    with_model_inputs,
)
from wagemill.models.least_squares import fit_least_squares
from wagemill.models.location_index import compute_location_index
from wagemill.models.robust import fit_huber
from wagemill.models.scoring import CategoryScorer, Scorer
from wagemill.models.title_families import assign_families, build_title_profiles
from wagemill.operators.requests import well_formed_requests
from wagemill.plans.predict import PredictionTables, predict_batch
from wagemill.session import new_scratch_path
from wagemill.sources.data_folder import DataFolder

FIRST_HOLDOUT_YEAR = 2025

_HOLDOUT_COLUMNS = ("row_id", "salary_in_usd", "predicted_salary")


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the encoded eleven-column feature row for each request that has all eight keys."""
    data = DataFolder(spark, data_dir)
    requests = well_formed_requests(data.read("prediction_requests"))
    features = build_encoded_features(
        requests, _load_encoders(data), data.read("country_codes")
    )
    return features.select("request_id", *FEATURE_COLUMNS)


def fit_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save label encoders for the four categorical features; return the saved table."""
    path = _create_model_folder(spark).path("label_encoders")
    return training.train_encoders(
        DataFolder(spark, data_dir).read("job_salaries"), path
    )


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the six-feature least-squares model, and return its coefficients."""
    return _train_and_get_coefficients(DataFolder(spark, data_dir), fit_least_squares)


def fit_robust_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the six-feature model with the Huber loss, and return its coefficients."""
    return _train_and_get_coefficients(DataFolder(spark, data_dir), fit_huber)


def retrain_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit and save encoders and model, then score all valid requests with the saved copies."""
    data = DataFolder(spark, data_dir)
    model_folder = _create_model_folder(spark).root
    training.retrain(data.read("job_salaries"), model_folder)
    scored = Scorer.load(spark, model_folder).scored_requests(
        data.read("prediction_requests")
    )
    return scored.select("request_id", "predicted_salary")


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved models by their error on the reported salaries."""
    data = DataFolder(spark, data_dir)
    registry = data.read("salary_models")
    return evaluation.rank_models(
        data.complete_salaries(), _load_encoders(data), registry
    )


def model_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the active model's prediction bias by job title and region."""
    salaries = DataFolder(spark, data_dir).complete_salaries()
    return evaluation.error_by_segment(salaries, Scorer.load(spark, data_dir))


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions with 90% intervals, estimated from residuals on reported salaries."""
    data = DataFolder(spark, data_dir)
    return evaluation.predict_with_intervals(
        data.read("prediction_requests"),
        data.complete_salaries(),
        Scorer.load(spark, data_dir),
    )


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear model on each year, training on all earlier years."""
    return validation.backtest(_load_training_data(DataFolder(spark, data_dir)))


def tune_ridge_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate five ridge penalties with leave-one-year-out cross-validation."""
    return validation.cross_validate_ridge(
        _load_training_data(DataFolder(spark, data_dir))
    )


def fit_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the eleven-feature linear model on years before 2025 and score the holdout years."""
    data = DataFolder(spark, data_dir)
    train_df, holdout_df = _split_by_year(data.complete_salaries())
    countries = data.read("country_codes")
    scorer = training.train_category_model(
        train_df, countries, new_scratch_path(spark, "model")
    )
    return scorer.score(holdout_df).select(*_HOLDOUT_COLUMNS)


def score_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the eleven-feature model, then score and log the requests with the saved copy."""
    data = DataFolder(spark, data_dir)
    path = new_scratch_path(spark, "model")
    training.train_category_model(
        data.read("job_salaries"), data.read("country_codes"), path
    )
    tables = PredictionTables.in_folder(spark, new_scratch_path(spark, "predictions"))
    predict_batch(
        data.read("prediction_requests"),
        CategoryScorer.load(spark, path),
        tables,
        "all",
    )
    return (
        tables.replies.read()
        .filter(isnull("error"))
        .select("request_id", "predicted_salary")
    )


def fit_nonlinear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the interaction model on years before 2025 and score the holdout years."""
    train_df, holdout_df = _split_by_year(
        DataFolder(spark, data_dir).complete_salaries()
    )
    model = training.train_interaction_model(train_df, new_scratch_path(spark, "model"))
    return model.transform(derive_features(holdout_df)).select(*_HOLDOUT_COLUMNS)


def location_pay_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a pay index for each company location, adjusted for role mix."""
    return compute_location_index(DataFolder(spark, data_dir).complete_salaries())


def cluster_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster job titles into five families by pay, remote work and seniority."""
    return assign_families(
        build_title_profiles(DataFolder(spark, data_dir).complete_salaries())
    )


def _load_encoders(data: DataFolder) -> LabelEncoders:
    return LabelEncoders(data.read("label_encoders"))


def _load_training_data(data: DataFolder) -> DataFrame:
    return with_model_inputs(data.complete_salaries(), _load_encoders(data))


def _create_model_folder(spark: SparkSession) -> DataFolder:
    return DataFolder(spark, new_scratch_path(spark, "model"))


def _train_and_get_coefficients(
    data: DataFolder, fit_method: training.FitMethod
) -> DataFrame:
    registry_path = _create_model_folder(data.spark).path("salary_models")
    result = training.train_linear(
        data.read("job_salaries"), _load_encoders(data), registry_path, fit_method
    )
    return result.terms(data.spark)


def _split_by_year(salaries: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_training_year = col("work_year") < FIRST_HOLDOUT_YEAR
    return salaries.filter(is_training_year), salaries.filter(~is_training_year)
