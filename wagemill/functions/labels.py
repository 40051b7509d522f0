"""Categorical mappings for salary records: label normalization, remote-work bands and regions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_from_arrays,
    try_element_at,
    upper,
    when,
)

# The codes and groupings that saved encoders and models were trained with.
EXPERIENCE_NAMES = {"EN": "Entry", "MI": "Mid", "SE": "Senior", "EX": "Executive"}
EMPLOYMENT_CODES = {
    "Full-time": "FT",
    "Part-time": "PT",
    "Freelance": "FL",
    "Contract": "CT",
}
COMPANY_SIZES = ("S", "M", "L")
REGION_COUNTRIES = {
    "North America": ("US", "CA"),
    "Europe": ("GB", "FR", "DE", "ES", "IT"),
    "Asia-Pacific": ("IN", "CN"),
    "Oceania": ("AU",),
    "South America": ("BR",),
}
OTHER_REGION = "Other"
# Remote-work percentage as (exclusive lower bound, inclusive upper bound).
REMOTE_BANDS = {"Onsite": (-1, 0), "Hybrid": (0, 50), "Remote": (50, 100)}


def map_label(label: Column, mapping: Mapping[str, str | int]) -> Column:
    """Return the value for ``label``, or null. Keep ``mapping`` small: Spark scans it linearly."""
    if not mapping:
        return lit(None)
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return try_element_at(lookup_map, label)


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    candidates = [when(condition, name) for name, condition in conditions.items()]
    return coalesce(*candidates, lit(None).cast("string"))


def expand_experience(level: Column) -> Column:
    """Map an exact experience code to its full name. Other values are unchanged."""
    return coalesce(map_label(level, EXPERIENCE_NAMES), level)


def abbreviate_employment(employment: Column) -> Column:
    """Map an exact employment name to its code. Other values are unchanged."""
    return coalesce(map_label(employment, EMPLOYMENT_CODES), employment)


def normalize_labels() -> dict[str, Column]:
    """Return the four categorical features normalized for the encoders, keyed by column name.

    Labels are mapped before they are uppercased, so ``SE`` and ``Senior`` both become
    ``SENIOR`` while ``se`` becomes ``SE``. The location is unchanged.
    """
    return {
        "experience_level": upper(expand_experience(col("experience_level"))),
        "employment_type": upper(abbreviate_employment(col("employment_type"))),
        "company_location": col("company_location"),
        "company_size": upper("company_size"),
    }


def remote_category(ratio: Column) -> Column:
    """Bucket ``ratio`` as Onsite, Hybrid or Remote, or return null if it is out of range."""
    return first_matching_label(
        {
            name: (ratio > low) & (ratio <= high)
            for name, (low, high) in REMOTE_BANDS.items()
        }
    )


def map_company_region(location: Column) -> Column:
    """Map an exact country code to its region. Unlisted and null codes map to ``Other``."""
    region = first_matching_label(
        {
            name: location.isin(*countries)
            for name, countries in REGION_COUNTRIES.items()
        }
    )
    return coalesce(region, lit(OTHER_REGION))
