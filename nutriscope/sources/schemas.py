"""Explicit schemas of the raw extracts, the lookup and the indicator tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One row per published estimate, in load order.
RAW_EXTRACT = StructType(
    [
        StructField("record_id", LongType()),
        StructField("loc_code", StringType()),
        StructField("parent_loc", StringType()),
        StructField("period", IntegerType()),
        StructField("sex", StringType()),
        StructField("age_code", StringType()),
        StructField("value", DoubleType()),
        StructField("low", DoubleType()),
        StructField("high", DoubleType()),
        StructField("value_text", StringType()),
        StructField("comments", StringType()),
        StructField("published_at", TimestampType()),
        StructField("loaded_at", TimestampType()),
    ]
)

COUNTRY_CODES = StructType(
    [StructField("code", StringType()), StructField("name", StringType())]
)

LOCATION_REGIONS = StructType(
    [StructField("code", StringType()), StructField("region", StringType())]
)

# Persons per location, year, gender and age group; a later count has a larger id.
POPULATION = StructType(
    [
        StructField("population_id", LongType()),
        StructField("code", StringType()),
        StructField("Year", IntegerType()),
        StructField("Gender", StringType()),
        StructField("age_group", StringType()),
        StructField("Persons", LongType()),
    ]
)

INDICATOR_KEY = ("Country", "Year", "Gender", "age_group")

# Level column of each indicator table.
LEVEL_COLUMN = {"obesity": "obesity_level", "malnutrition": "malnutrition_level"}


def indicator_schema(level_column: str) -> StructType:
    """Schema of a prepared indicator table with its own level column."""
    return StructType(
        [
            StructField("Country", StringType()),
            StructField("Region", StringType()),
            StructField("Year", IntegerType()),
            StructField("Gender", StringType()),
            StructField("age_group", StringType()),
            StructField("Mean_Estimate", DoubleType()),
            StructField("CI_Width", DoubleType()),
            StructField(level_column, StringType()),
        ]
    )


OBESITY = indicator_schema("obesity_level")
MALNUTRITION = indicator_schema("malnutrition_level")

# Indicator rows of both tables stacked, with the table named in `indicator`.
STACKED_INDICATORS = StructType(
    [StructField("indicator", StringType())]
    + [f for f in indicator_schema("level").fields]
)

# Location code and revision columns stored next to a prepared table so that later
# revisions (streaming micro-batches) can be merged without the raw extract. Two codes
# may share a name, so cells are told apart by code.
REVISION_FIELDS = StructType(
    [
        StructField("code", StringType()),
        StructField("published_at", TimestampType()),
        StructField("record_id", LongType()),
    ]
)

QUARANTINE = StructType(
    list(RAW_EXTRACT.fields)
    + [StructField("source", StringType()), StructField("reason", StringType())]
)

__all__ = [
    "RAW_EXTRACT",
    "COUNTRY_CODES",
    "LOCATION_REGIONS",
    "POPULATION",
    "INDICATOR_KEY",
    "LEVEL_COLUMN",
    "OBESITY",
    "MALNUTRITION",
    "STACKED_INDICATORS",
    "REVISION_FIELDS",
    "QUARANTINE",
    "indicator_schema",
]
