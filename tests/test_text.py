"""Edge cases of the text expressions, worked out by hand from the job's rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirelake.functions import text
from hirelake.operators import enrich


def _one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "s string")
    return df.select(expr(F.col("s")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "value, expected",
    [
        ("three to five years", "3 to 5 years"),
        ("Five years", "Five years"),
        ("seventeen, seven", "17, 7"),
        ("twenty-five", "20-5"),
        ("one-on-one", "1-on-1"),
        ("someone often zero thirty", "someone often zero thirty"),
        ("éten ten_x\nten", "éten ten_x\n10"),
        ("TEN ten.", "TEN 10."),
        ("", ""),
        (None, None),
    ],
)
def test_number_words(spark, value, expected):
    assert _one(spark, value, text.number_words) == expected


def test_number_words_are_found_between_any_other_characters(spark):
    kept = ["", "someone", "phone", "one_", "éone", "oneß", "One", "sixteenth", "\n", "\U0001d400 x"]
    rewritten = {"one": "1", "one two": "1 2", "\none,sixteen six\t": "\n1,16 6\t", "x-one": "x-1", "someone one": "someone 1", "ten\u00a0ten": "10\u00a010"}
    want = {t: t for t in kept} | rewritten
    rows = spark.createDataFrame([(t,) for t in want], "t string").select("t", text.number_words("t")).collect()
    assert {r[0]: r[1] for r in rows} == want


def test_number_words_idempotent(spark):
    once = _one(spark, "one two twenty-one", text.number_words)
    assert _one(spark, once, text.number_words) == once == "1 2 20-1"


@pytest.mark.parametrize(
    "value, expected",
    [
        ("Acme\n4.1", "Acme"),
        ("Acme 4.1", "Acme 4.1"),
        ("Acme\nLabs\n4.1", "Acme"),
        ("Acme\r\n4.1", "Acme\r"),
        (None, None),
    ],
)
def test_first_line(spark, value, expected):
    assert _one(spark, value, text.first_line) == expected


@pytest.mark.parametrize(
    "value, low, high, avg, strict_low",
    [
        ("$80K-$150K (est.)", 80000, 150000, 115000.0, 80000),
        (" $81K - $90K", 81000, 90000, 85500.0, 81000),
        ("$90K-$80K", 90000, 80000, 85000.0, 90000),
        ("$95K", 95000, None, None, 95000),
        ("$95K (est.)", 95000, None, None, None),
        ("$25-$40 Per Hour(est.)", 25000, None, None, 25000),
        ("$80.5K-$90K", None, 90000, None, None),
        ("$80k-$90k", None, None, None, None),
        ("$80,000-$90,000", None, None, None, None),
        ("80000-90000", 80000000, 90000000, 85000000.0, 80000000),
        ("$184K–$236K", None, None, None, None),
        ("$3000000K-$1K", None, 1000, None, None),
        ("+5K- 6K ", 5000, 6000, 5500.0, 5000),
        ("-1", None, 1000, None, None),
        ("", None, None, None, None),
        (None, None, None, None, None),
    ],
)
def test_salary(spark, value, low, high, avg, strict_low):
    df = spark.createDataFrame([(value,)], "salary_estimate string")
    row = enrich.add_salary(df).first()
    assert (row["min_salary"], row["max_salary"], row["avg_salary"]) == (low, high, avg)
    strict = enrich.add_salary(df, strict_min=True).first()
    assert strict["min_salary"] == strict_low
    assert strict["max_salary"] == high


@pytest.mark.parametrize(
    "value, flags, cased",
    [
        ("Python and SQL", {"python", "sql"}, set()),
        ("scalable JavaScript, NoSQL", {"scala", "java", "sql"}, {"scala"}),
        ("AWS/GCP", {"aws", "gcp"}, set()),
        ("Amazon Web Services", {"aws"}, set()),
        ("state laws, Google Cloud", set(), set()),
        ("Azure or Google Cloud Platform", {"azure", "gcp"}, set()),
        ("No remote work, no Relocation", {"is_remote", "is_relocation"}, set()),
        ("willing to relocate", set(), set()),
        ("Microsoft Azure, PySpark, MySQL", {"azure", "sql"}, set()),
    ],
)
def test_flags(spark, value, flags, cased):
    names = ["python", "scala", "java", "sql", "aws", "azure", "gcp", "is_remote", "is_relocation"]
    df = spark.createDataFrame([(value,)], "job_description string")
    df = enrich.add_work_mode_flags(enrich.add_cloud_flags(enrich.add_language_flags(df)))
    row = df.first()
    assert {n for n in names if row[n]} == flags
    cased_row = enrich.add_language_flags(
        spark.createDataFrame([(value,)], "job_description string"), case_sensitive=True
    ).first()
    assert {n for n in ["python", "scala", "java", "sql"] if cased_row[n]} == cased


def test_null_description_flags(spark):
    df = spark.createDataFrame([(None,)], "job_description string")
    row = enrich.add_work_mode_flags(enrich.add_cloud_flags(enrich.add_language_flags(df))).first()
    assert [row[n] for n in ["python", "scala", "java", "sql"]] == [None] * 4
    assert [row[n] for n in ["aws", "azure", "gcp", "is_remote", "is_relocation"]] == [False] * 5


def test_tokens(spark):
    assert _one(spark, "Über-clear 3D data_lake, ÉTÉ", text.tokens) == [
        "über", "clear", "d", "data", "lake", "été"
    ]
    assert _one(spark, None, text.tokens) == []
