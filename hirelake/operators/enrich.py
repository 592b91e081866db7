"""Enrichment: the fifteen fields derived from a posting's free text.

The operators here are ``DataFrame -> DataFrame`` transformations that only add
or replace columns. None of them filters, joins or shuffles, so an enrichment
plan is a single scan plus projections and runs fully in parallel per input
split, whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions import text
from hirelake.schema import (
    AWS_PHRASES,
    AZURE_PHRASES,
    ENRICHED_COLUMNS,
    GCP_PHRASES,
    LANGUAGE_TERMS,
    WORK_MODE_TERMS,
)

_LOWER = "__description_lower"
_PHRASE = "__experience_phrase"
_KEYWORD = "__level_keyword"


def rewrite_number_words(df: DataFrame, column: str = "job_description") -> DataFrame:
    """Replace the number words one .. twenty in ``column`` with digits."""
    return df.withColumn(column, text.number_words(column))


def keep_first_line(df: DataFrame, column: str = "company_name") -> DataFrame:
    """Drop everything from the first line feed of ``column`` on."""
    return df.withColumn(column, text.first_line(column))


def add_experience(df: DataFrame, column: str = "job_description", cap: int = 20) -> DataFrame:
    """Add ``job_experience`` (text) and ``min_years_experience`` (int)."""
    phrase = text.experience_phrase(column)
    return (
        df.withColumn(_PHRASE, phrase)
        .withColumns(
            {
                "job_experience": text.experience_text(_PHRASE),
                "min_years_experience": text.min_years(_PHRASE, cap),
            }
        )
        .drop(_PHRASE)
    )


def add_language_flags(
    df: DataFrame, column: str = "job_description", case_sensitive: bool = False
) -> DataFrame:
    """Add python / scala / java / sql substring flags (null for null text)."""
    source = F.col(column) if case_sensitive else F.lower(F.col(column))
    return df.withColumns(
        {name: text.contains_any(source, terms) for name, terms in LANGUAGE_TERMS.items()}
    )


def add_cloud_flags(df: DataFrame, column: str = "job_description") -> DataFrame:
    """Add aws (whole word), azure and gcp (substring) flags, never null."""
    lowered = F.lower(F.col(column))
    false = F.lit(False)
    return df.withColumns(
        {
            "aws": F.coalesce(text.contains_word(lowered, AWS_PHRASES), false),
            "azure": F.coalesce(text.contains_any(lowered, AZURE_PHRASES), false),
            "gcp": F.coalesce(text.contains_any(lowered, GCP_PHRASES), false),
        }
    )


def add_work_mode_flags(df: DataFrame, column: str = "job_description") -> DataFrame:
    """Add is_remote and is_relocation substring flags, never null."""
    lowered = F.lower(F.col(column))
    return df.withColumns(
        {
            name: F.coalesce(lowered.contains(term), F.lit(False))
            for name, term in WORK_MODE_TERMS.items()
        }
    )


def add_salary(
    df: DataFrame, column: str = "salary_estimate", strict_min: bool = False, scale: int = 1000
) -> DataFrame:
    """Add min_salary, max_salary (int) and their midpoint avg_salary (double)."""
    low, high = text.salary_bounds(column, strict_min=strict_min, scale=scale)
    return df.withColumns({"min_salary": low, "max_salary": high}).withColumn(
        "avg_salary", text.midpoint("min_salary", "max_salary")
    )


def add_level_keyword(
    df: DataFrame, column: str = "job_description", name: str = "level_keyword"
) -> DataFrame:
    """Add the label of the first seniority word of ``column``."""
    return df.withColumn(name, text.level_keyword(column))


def add_job_level(
    df: DataFrame, column: str = "job_description", years: str = "min_years_experience"
) -> DataFrame:
    """Add job_level: keyword label, else the fallback from minimum years."""
    return (
        df.withColumn(_KEYWORD, text.level_keyword(column))
        .withColumn("job_level", text.fill_level(_KEYWORD, years))
        .drop(_KEYWORD)
    )


def derive_fields(
    df: DataFrame,
    *,
    case_sensitive_languages: bool = False,
    strict_min_salary: bool = False,
) -> DataFrame:
    """Rewrite number words and company names, then add the 15 derived fields.

    The description is lowered once and the experience phrase matched once in
    an inner projection; Catalyst collapses the layers into one projection.
    """
    df = df.withColumns(
        {
            "job_description": text.number_words("job_description"),
            "company_name": text.first_line("company_name"),
        }
    )
    df = df.withColumns(
        {
            _LOWER: F.lower(F.col("job_description")),
            _PHRASE: text.experience_phrase("job_description"),
        }
    )
    languages_source = F.col("job_description") if case_sensitive_languages else F.col(_LOWER)
    low, high = text.salary_bounds("salary_estimate", strict_min=strict_min_salary)
    lowered = F.col(_LOWER)
    false = F.lit(False)
    df = df.withColumns(
        {
            "job_experience": text.experience_text(_PHRASE),
            "min_years_experience": text.min_years(_PHRASE),
            **{
                name: text.contains_any(languages_source, terms)
                for name, terms in LANGUAGE_TERMS.items()
            },
            "aws": F.coalesce(text.contains_word(lowered, AWS_PHRASES), false),
            "azure": F.coalesce(text.contains_any(lowered, AZURE_PHRASES), false),
            "gcp": F.coalesce(text.contains_any(lowered, GCP_PHRASES), false),
            "min_salary": low,
            "max_salary": high,
            _KEYWORD: text.level_keyword("job_description"),
            **{
                name: F.coalesce(lowered.contains(term), false)
                for name, term in WORK_MODE_TERMS.items()
            },
        }
    )
    return df.withColumns(
        {
            "avg_salary": text.midpoint("min_salary", "max_salary"),
            "job_level": text.fill_level(_KEYWORD, "min_years_experience"),
        }
    ).drop(_LOWER, _PHRASE, _KEYWORD)


def enrich(df: DataFrame) -> DataFrame:
    """The transform job's projection: derived fields in publishing order."""
    return derive_fields(df).select(*ENRICHED_COLUMNS)
