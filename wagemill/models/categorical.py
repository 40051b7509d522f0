"""Salary models that treat labels as unordered categories and can therefore use the job title.

Both models predict log salary, since level, role and country act multiplicatively, and both learn
a regularised weight for every label seen in training. Well-formed codes (at most about 2,000) are
fitted together with the numeric features in one regression. Weights for titles and all other labels
are stored in an effects table. The two parts are trained by backfitting, each on the residuals of
the other. An unseen label has zero effect, so its row is predicted from the remaining features.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    when,
)

from wagemill.errors import EmptyInputError
from wagemill.functions.labels import (
    COMPANY_SIZES,
    EMPLOYMENT_CODES,
    EXPERIENCE_NAMES,
    REGION_COUNTRIES,
)
from wagemill.models.effects import (
    fit_effects,
    token_set,
    with_label_effect,
    with_summed_effects,
)
from wagemill.models.features import FEATURE_COLUMNS
from wagemill.operators.lookup import Lookup
from wagemill.session import materialize

_NUMERIC_FEATURES = ("work_year", "remote_ratio")
# Known labels of each low-cardinality feature, formatted as an SQL list.
_KNOWN_LABELS_SQL = {
    name: ", ".join(f"'{label}'" for label in labels)
    for name, labels in {
        "experience_level": map(str.upper, EXPERIENCE_NAMES.values()),
        "employment_type": EMPLOYMENT_CODES.values(),
        "company_size": COMPANY_SIZES,
        "company_region": REGION_COUNTRIES,
    }.items()
}
# SQL predicates that check whether each feature's label is a well-formed code.
_IS_CODE_SQL = {
    name: f"{name} IN ({labels})" for name, labels in _KNOWN_LABELS_SQL.items()
} | {
    "job_title": "false",
    "employee_residence": r"employee_residence RLIKE '^[A-Z]{2}\\z'",
    "company_location": r"company_location RLIKE '^[A-Z]{2}\\z'",
    "employee_residence_iso3": r"employee_residence RLIKE '^[A-Za-z]{2}\\z'",
    "remote_category": "true",
    "company_region": "true",
}
# Salaries are clipped to these quantiles, as values outside them are mostly monthly pay or typos.
_SALARY_OUTLIER_QUANTILES = [0.01, 0.995]
# Keeps the prediction finite for extreme years and ratios: e ** 30 is ten trillion dollars.
_MAX_LOG_SALARY = 30


@dataclass(frozen=True)
class CategoryModel:
    """A label effects table and the MLlib stages that turn summed effects into a prediction."""

    effects: Lookup
    stages: PipelineModel

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CategoryModel":
        effects = Lookup.of(spark.read.parquet(f"{folder}/label_effects.parquet"))
        return cls(effects, PipelineModel.load(f"{folder}/stages"))

    def save(self, folder: str) -> None:
        """Save the model, vocabularies and preprocessing stages without overwriting any files."""
        self.effects.table.write.parquet(f"{folder}/label_effects.parquet")
        self.stages.save(f"{folder}/stages")

    def transform(self, features: DataFrame) -> DataFrame:
        """Add ``predicted_salary`` to ``derive_features`` output; null if ``work_year`` is null."""
        token_groups = [_title_word_tokens(), _free_text_label_tokens(features.columns)]
        with_effects_df = with_summed_effects(features, token_groups, self.effects)
        imputed_df = with_effects_df.withColumn("_given_year", col("work_year")).fillna(
            0, ["work_year"]
        )
        prediction = when(isnotnull("_given_year"), col("predicted_salary"))
        return (
            self.stages.transform(imputed_df)
            .withColumns(
                {"work_year": col("_given_year"), "predicted_salary": prediction}
            )
            .select(*features.columns, "predicted_salary")
        )


def fit_category_model(features: DataFrame, n_iterations: int = 2) -> CategoryModel:
    """Fit a linear model on the two numeric and nine categorical features."""
    train_df = _aggregate_training_rows(features, FEATURE_COLUMNS)
    stages, effects, _ = _fit_additive(
        train_df, [_free_text_label_tokens(FEATURE_COLUMNS)], n_iterations
    )
    return CategoryModel(
        effects,
        PipelineModel([*stages, _build_log_to_salary_stage("coded + label_effect")]),
    )


def fit_interaction_model(
    features: DataFrame, n_iterations: int = 2, n_trees: int = 12, seed: int = 0
) -> CategoryModel:
    """Fit an additive model that includes job title words, then a random forest on its residuals.

    Trees alone can neither extrapolate the yearly trend nor handle thousands of titles. They learn
    interactions that the additive model misses, such as seniority paying more at large companies.
    """
    columns = [name for name in FEATURE_COLUMNS if name != "employee_residence_iso3"]
    train_df = _aggregate_training_rows(features, columns)
    stages, effects, fitted_df = _fit_additive(
        train_df, [_title_word_tokens(), _free_text_label_tokens(columns)], n_iterations
    )
    tree_input_stages = _build_tree_input_stages()
    residuals_df = (
        PipelineModel(tree_input_stages)
        .transform(fitted_df)
        .select(
            "tree_inputs", "jobs", (col("log_pay") - col("additive")).alias("leftover")
        )
    )
    # Consider all features at each split: an uninformative random subset would end a branch early.
    forest = RandomForestRegressor(
        featuresCol="tree_inputs",
        labelCol="leftover",
        weightCol="jobs",
        predictionCol="correction",
        numTrees=n_trees,
        maxDepth=6,
        minInstancesPerNode=50,
        featureSubsetStrategy="all",
        seed=seed,
    ).fit(materialize(residuals_df))
    stages += [
        *tree_input_stages,
        forest,
        _build_log_to_salary_stage("additive + correction"),
    ]
    return CategoryModel(effects, PipelineModel(stages))


def _aggregate_training_rows(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Aggregate to one weighted row per feature combination, preserving the least-squares fit."""
    bounds = features.approxQuantile("salary_in_usd", _SALARY_OUTLIER_QUANTILES, 0.001)
    if not bounds:
        raise EmptyInputError("there are no rows to train on")
    low, high = (lit(max(bound, 1.0)) for bound in bounds)
    log_salary = log(least(greatest("salary_in_usd", low), high))
    return materialize(
        features.groupBy(*columns).agg(
            avg(log_salary).alias("log_pay"), count("*").alias("jobs")
        )
    )


def _fit_additive(
    train_df: DataFrame, token_groups: Sequence[Column], n_iterations: int
) -> tuple[list[Transformer], Lookup, DataFrame]:
    """Fit the linear regression and the token effects by backfitting.

    Returns the stages that produce ``coded``, the token effects, and the training rows with both
    components added. Labels are encoded as indicators and tokens once, before the first iteration.
    """
    encoding_stages = _build_encoding_stages(train_df)
    encoded_df = PipelineModel(encoding_stages).transform(train_df).drop("codes")
    input_df = materialize(encoded_df.withColumn("token_set", token_set(token_groups)))
    # A feature's one-hot indicators sum to a constant; a small penalty makes the solution unique.
    regression = LinearRegression(
        featuresCol="coded_inputs",
        labelCol="unexplained",
        weightCol="jobs",
        predictionCol="coded",
        solver="normal",
        regParam=0.002,
        aggregationDepth=3,
    )
    regression_target = col("log_pay") - col("label_effect")
    residual = col("log_pay") - col("coded")
    with_effects_df = input_df.withColumn("label_effect", lit(0.0))
    for _ in range(n_iterations):
        linear_model = regression.fit(
            with_effects_df.withColumn("unexplained", regression_target)
        )
        effects, effect_sums = fit_effects(
            linear_model.transform(input_df), residual, len(token_groups)
        )
        with_effects_df = with_label_effect(input_df, effect_sums)
    return (
        [*encoding_stages, linear_model],
        effects,
        linear_model.transform(with_effects_df),
    )


def _label_tokens_sql(columns: Sequence[str], are_codes: bool) -> str:
    token_exprs = [
        f"if(coalesce({is_code}, false) = {are_codes}, concat_ws('=', '{name}', {name}), null)"
        for name, is_code in _IS_CODE_SQL.items()
        if name in columns
    ]
    return f"array_compact(array({', '.join(token_exprs)}))"


def _free_text_label_tokens(columns: Sequence[str]) -> Column:
    return F.expr(_label_tokens_sql(columns, are_codes=False))


def _title_word_tokens() -> Column:
    title = lower(coalesce("job_title", lit("")))
    words = array_distinct(regexp_extract_all(title, lit(r"[\p{L}\p{N}]+"), 0))
    return F.transform(words, lambda word: concat(lit("word="), word))


def _build_encoding_stages(train_df: DataFrame) -> list[Transformer]:
    codes_sql = _label_tokens_sql(train_df.columns, are_codes=True)
    vocabulary = sorted(
        code
        for (code,) in train_df.selectExpr(f"explode({codes_sql})").distinct().collect()
    )
    return [
        SQLTransformer(statement=f"SELECT *, {codes_sql} AS codes FROM __THIS__"),
        CountVectorizerModel.from_vocabulary(
            vocabulary, "codes", "indicators", binary=True
        ),
        VectorAssembler(
            inputCols=[*_NUMERIC_FEATURES, "indicators"], outputCol="coded_inputs"
        ),
    ]


def _build_tree_input_stages() -> list[Transformer]:
    feature_exprs = {
        "additive": "coded + label_effect",
        "is_domestic": "int(employee_residence <=> company_location)",
    }
    for name, labels in _KNOWN_LABELS_SQL.items():
        feature_exprs[f"{name}_place"] = (
            f"coalesce(array_position(array({labels}), {name}), 0)"
        )
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in feature_exprs.items())
    return [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(
            inputCols=[*_NUMERIC_FEATURES, *feature_exprs], outputCol="tree_inputs"
        ),
    ]


def _build_log_to_salary_stage(log_salary_sql: str) -> SQLTransformer:
    salary_sql = f"exp(least({log_salary_sql}, {_MAX_LOG_SALARY}))"
    return SQLTransformer(
        statement=f"SELECT *, {salary_sql} AS predicted_salary FROM __THIS__"
    )
