"""Training jobs. Each fits on the complete rows of a salary table and saves the result."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from wagemill.models.categorical import (
    CategoryModel,
    fit_category_model,
    fit_interaction_model,
)
from wagemill.models.encoders import LabelEncoders, fit_label_encoders
from wagemill.models.features import (
    derive_features,
    with_model_inputs,
    with_residence_iso3,
)
from wagemill.models.least_squares import fit_least_squares
from wagemill.models.linear import FitResult, register_model
from wagemill.models.scoring import CategoryScorer, Scorer
from wagemill.operators.cleaning import complete_salaries
from wagemill.schemas import LABEL_ENCODER_SCHEMA
from wagemill.session import materialize
from wagemill.sources.files import escaped

FitMethod = Callable[[DataFrame], FitResult]


def train_encoders(salary_table: DataFrame, path: str) -> DataFrame:
    """Fit label encoders on the salary table and save them under a new path."""
    fit_label_encoders(complete_salaries(salary_table)).write.parquet(
        path, mode="errorifexists"
    )
    return salary_table.sparkSession.read.schema(LABEL_ENCODER_SCHEMA).parquet(
        escaped(path)
    )


def train_linear(
    salary_table: DataFrame,
    encoders: LabelEncoders,
    registry_path: str,
    fit_method: FitMethod = fit_least_squares,
) -> FitResult:
    """Fit the six-feature model using existing encoders and add it to their model registry."""
    result = fit_method(with_model_inputs(complete_salaries(salary_table), encoders))
    register_model(salary_table.sparkSession, result.model, registry_path)
    return result


def retrain(
    salary_table: DataFrame,
    model_folder: str,
    fit_method: FitMethod = fit_least_squares,
) -> FitResult:
    """Fit new encoders, train a model on the encoded features, and save both for scoring."""
    salaries = complete_salaries(salary_table)
    encoders = LabelEncoders(materialize(fit_label_encoders(salaries)))
    result = fit_method(with_model_inputs(salaries, encoders))
    Scorer(encoders, result.model).save(model_folder)
    return result


def train_category_model(
    salary_table: DataFrame, country_codes: DataFrame, path: str
) -> CategoryScorer:
    """Fit the linear model on all eleven features and save it under a new path."""
    salaries = with_residence_iso3(complete_salaries(salary_table), country_codes)
    scorer = CategoryScorer(
        country_codes, fit_category_model(derive_features(salaries))
    )
    scorer.save(path)
    return scorer


def train_interaction_model(salary_table: DataFrame, path: str) -> CategoryModel:
    """Fit the challenger model with feature interactions and save it under a new path."""
    model = fit_interaction_model(derive_features(complete_salaries(salary_table)))
    model.save(path)
    return model
