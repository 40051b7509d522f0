"""Average salary aggregations for dashboards and analysts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    getbit,
    lag,
    lit,
    lower,
    min_by,
    regexp_replace,
    row_number,
    struct,
    trim,
    upper,
    when,
)

from wagemill.functions.labels import (
    map_company_region,
    normalize_labels,
    remote_category,
)
from wagemill.models.features import with_residence_iso3
from wagemill.operators.summary import PAY_TOTALS_SCHEMA, merge_pay_totals, pay_totals
from wagemill.schemas import ROLE_COLUMNS

# Spaces, tabs, line breaks and non-breaking spaces.
_WHITESPACE_PATTERN = r"[ \t\n\r\xA0]+"
_CUBE_DIMENSIONS = ("work_year", "experience_level", "company_size", "company_location")


def summarize_by_employment(salaries: DataFrame) -> DataFrame:
    """Summarize pay by normalized role and employment type, with the most frequent company size."""
    group_keys = ("experience_level", "employment_type", "job_title")
    return (
        salaries.withColumns(normalize_labels())
        .groupBy(*group_keys, "company_size")
        .agg(*pay_totals())
        .groupBy(*group_keys)
        .agg(*merge_pay_totals(), _most_frequent("company_size").alias("company_size"))
    )


def summarize_by_clean_title(salaries: DataFrame) -> DataFrame:
    """Summarize pay by job title, ignoring differences in case and whitespace.

    Titles are normalized after pre-aggregation, so once per spelling rather than once per row.
    """
    clean_title = lower(trim(regexp_replace("job_title", _WHITESPACE_PATTERN, " ")))
    return (
        salaries.groupBy("job_title")
        .agg(*pay_totals())
        .groupBy(clean_title.alias("clean_title"))
        .agg(
            _most_frequent("job_title").alias("usual_title"),
            count("*").alias("spellings"),
            *merge_pay_totals(),
        )
    )


def summarize_by_region_and_remote(salaries: DataFrame) -> DataFrame:
    """Summarize pay and job share for onsite, hybrid and remote work by year and region."""
    region_jobs = F.sum("total_jobs").over(
        Window.partitionBy("work_year", "company_region")
    )
    return (
        salaries.groupBy(
            "work_year",
            map_company_region(col("company_location")).alias("company_region"),
            remote_category(col("remote_ratio")).alias("remote_category"),
        )
        .agg(*_count_and_mean_pay())
        .withColumn("job_share", col("total_jobs") / region_jobs)
    )


def summarize_by_residence_country(
    salaries: DataFrame, country_codes: DataFrame
) -> DataFrame:
    """Summarize pay by ISO alpha-3 country of residence, for domestic and foreign employers.

    Residences with no matching country are grouped under a null code.
    """
    totals = salaries.groupBy("employee_residence", "company_location").agg(
        *pay_totals()
    )
    is_foreign = upper("company_location") != upper("employee_residence")

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(col_name)))

    return (
        with_residence_iso3(totals, country_codes)
        .groupBy("employee_residence_iso3")
        .agg(
            F.sum("total_jobs").alias("total_jobs"),
            (F.sum("usd_sum") / F.sum("total_jobs")).alias("average_salary"),
            coalesce(sum_if("total_jobs", is_foreign), lit(0)).alias("foreign_jobs"),
            (sum_if("usd_sum", is_foreign) / sum_if("total_jobs", is_foreign)).alias(
                "foreign_average"
            ),
            (sum_if("usd_sum", ~is_foreign) / sum_if("total_jobs", ~is_foreign)).alias(
                "domestic_average"
            ),
        )
    )


def cube(salaries: DataFrame) -> DataFrame:
    """Summarize pay over all 16 grouping sets of four dimensions. Null marks a subtotal.

    A cube expands each input row 16 times, so salaries are pre-aggregated by title. The totals are
    then repartitioned by title, so the expanded rows can be merged without a shuffle. Skew is
    bounded because each title has at most one row per combination of dimension values.

    ``DataFrame.cube`` does not preserve input partitioning and would shuffle the expanded rows.
    """
    # Rows are exploded after the shuffle, so its partitions must not be coalesced by size. Each
    # task holds hash tables for both partial and final aggregation, so double the partition count.
    num_partitions = 2 * int(
        salaries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Each bit of a mask indicates whether the grouping set includes that dimension.
    grouping_masks = lit(list(range(2 ** len(_CUBE_DIMENSIONS))))
    grouping_cols = [
        when(getbit("subset", lit(bit_index)) == 1, col(name)).alias(name)
        for bit_index, name in enumerate(_CUBE_DIMENSIONS)
    ]
    return (
        salaries.groupBy(*_CUBE_DIMENSIONS, "job_title")
        .agg(*pay_totals())
        .repartition(num_partitions, "job_title")
        .withColumn("subset", explode(grouping_masks))
        .groupBy("subset", *grouping_cols, "job_title")
        .agg(*(F.sum(name).alias(name) for name in PAY_TOTALS_SCHEMA.names))
        .groupBy("subset", *_CUBE_DIMENSIONS)
        .agg(*merge_pay_totals(), count("job_title").alias("distinct_titles"))
        .drop("subset")
    )


def compute_yearly_growth(salaries: DataFrame) -> DataFrame:
    """Compute year-over-year pay growth per role. Growth is null if the prior year has no data."""
    role_window = Window.partitionBy(*ROLE_COLUMNS).orderBy("work_year")
    is_consecutive = lag("work_year").over(role_window) + 1 == col("work_year")

    def get_prior_year_value(col_name: str) -> Column:
        return when(is_consecutive, lag(col_name).over(role_window))

    return (
        salaries.groupBy(*ROLE_COLUMNS, "work_year")
        .agg(*_count_and_mean_pay())
        .withColumns(
            {
                "previous_jobs": coalesce(get_prior_year_value("total_jobs"), lit(0)),
                "previous_average": get_prior_year_value("average_salary"),
            }
        )
        .withColumn("growth_factor", _safe_ratio("average_salary", "previous_average"))
    )


def rank_titles_by_pay(
    salaries: DataFrame, top_n: int = 10, min_jobs: int = 5
) -> DataFrame:
    """Return the ``top_n`` titles by mean pay for each year and location.

    Spark applies the limit in each task before the shuffle, so no task sorts all the titles of
    a large location.
    """
    rank_window = Window.partitionBy("work_year", "company_location").orderBy(
        desc("average_salary"), desc("total_jobs"), "job_title"
    )
    return (
        salaries.groupBy("work_year", "company_location", "job_title")
        .agg(*_count_and_mean_pay())
        .filter(col("total_jobs") >= min_jobs)
        .select(
            "work_year",
            "company_location",
            row_number().over(rank_window).alias("pay_rank"),
            "job_title",
            "total_jobs",
            "average_salary",
        )
        .filter(col("pay_rank") <= top_n)
    )


def compute_remote_pay_gap(salaries: DataFrame) -> DataFrame:
    """Compare remote and onsite pay per location, matching jobs on year and role.

    Onsite means are weighted by the remote job counts, so both averages reflect the same job mix.
    """
    category = remote_category(col("remote_ratio"))
    is_remote = category == "Remote"
    is_onsite = category == "Onsite"
    matched_groups = (
        salaries.groupBy("company_location", "work_year", *ROLE_COLUMNS)
        .agg(
            count_if(is_remote).alias("remote_jobs"),
            count_if(is_onsite).alias("onsite_jobs"),
            avg(when(is_remote, col("salary_in_usd"))).alias("remote_mean"),
            avg(when(is_onsite, col("salary_in_usd"))).alias("onsite_mean"),
        )
        .filter("remote_jobs > 0 AND onsite_jobs > 0")
    )

    def compute_weighted_mean(mean_col: str) -> Column:
        return F.sum(col(mean_col) * col("remote_jobs")) / F.sum("remote_jobs")

    return (
        matched_groups.groupBy("company_location")
        .agg(
            count("*").alias("matched_cells"),
            F.sum("remote_jobs").alias("remote_jobs"),
            F.sum("onsite_jobs").alias("onsite_jobs"),
            compute_weighted_mean("remote_mean").alias("remote_average"),
            compute_weighted_mean("onsite_mean").alias("onsite_average"),
        )
        .withColumn("pay_ratio", _safe_ratio("remote_average", "onsite_average"))
    )


def _count_and_mean_pay() -> list[Column]:
    return [
        count("*").alias("total_jobs"),
        avg("salary_in_usd").alias("average_salary"),
    ]


def _most_frequent(label_col: str) -> Column:
    """Return the label with the highest ``total_jobs``, breaking ties by ascending label."""
    return min_by(label_col, struct(-col("total_jobs"), label_col))


def _safe_ratio(numerator: str, denominator: str) -> Column:
    return when(col(denominator) > 0, col(numerator) / col(denominator))
