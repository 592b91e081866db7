"""Current postings as linked tables for reporting tools: postings, companies, locations, skills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions import keys
from hirelake.operators import enrich, history, skills
from hirelake.plans import raw_reports
from hirelake.sources import catalog
from hirelake.sources.tables import load_table
from hirelake.sources.workspace import new_work_dir, shared_root, unique_name


def check_key(facts: DataFrame, key: str, dimension: DataFrame) -> None:
    """Raise unless every ``key`` of ``facts`` that is not null leads to exactly one row of ``dimension``."""
    used = facts.select(key).where(F.col(key).isNotNull()).distinct()
    led_to = used.join(dimension.groupBy(key).agg(F.count(F.lit(1)).alias("__rows")), key, "left")
    wrong = led_to.where(F.coalesce("__rows", F.lit(0)) != 1).limit(5).collect()
    if wrong:
        found = ", ".join(f"{r[key]!r}: {r['__rows'] or 0}" for r in wrong)
        raise ValueError(f"rows found by {key} where one is needed: {found}")


def star_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four tables by name, from the current row of every listing."""
    current = history.current_postings(load_table(spark, root, "raw_postings"), load_table(spark, root, "landing_files"))
    vocabulary = skills.load_vocabulary(load_table(spark, root, "skill_terms"))
    with_skills = current.withColumn("skills", vocabulary.mentioned_skills("job_description"))
    levelled = enrich.add_job_level(enrich.add_experience(enrich.rewrite_number_words(enrich.add_salary(with_skills))))
    # Two tables come from these rows. They are kept without the descriptions, so that current postings are found once.
    shared_root(spark)
    postings = levelled.select(
        "listing_id",
        "job_title",
        keys.company("company_name").alias("company"),
        "location",
        F.to_date("first_scraped_at").alias("posted_on"),
        "job_level",
        "avg_salary",
        "skills",
    ).checkpoint()
    return {
        "companies": raw_reports.company_profile_latest(spark, root),
        "locations": raw_reports.location_city_state(spark, root),
        "posting_skills": postings.select("listing_id", F.explode("skills").alias("skill")),
        "postings": postings.drop("skills"),
    }


def publish_star(spark: SparkSession, root: str, database: str, folder: str) -> dict[str, DataFrame]:
    """Write and publish the four tables below ``folder`` and check the keys that link them."""
    published = {
        name: catalog.replace_table(df, f"{database}.{name}", f"{folder}/{name}") for name, df in star_tables(spark, root).items()
    }
    check_key(published["postings"], "company", published["companies"])
    check_key(published["postings"], "location", published["locations"])
    check_key(published["posting_skills"], "listing_id", published["postings"])
    return published


def publish_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Publish the linked tables and read them back joined, one row per listing."""
    tables = publish_star(spark, root, unique_name("postings"), new_work_dir(spark, "star"))
    # A listing has no more skills than the vocabulary.
    skill_lists = tables["posting_skills"].groupBy("listing_id").agg(F.sort_array(F.collect_set("skill")).alias("skills"))
    return (
        tables["postings"]
        .join(tables["companies"].select("company", "sector", "size"), "company", "left")
        .join(tables["locations"].select("location", "city", "state"), "location", "left")
        .join(skill_lists, "listing_id", "left")
        .select(
            "listing_id",
            "job_title",
            "company",
            "sector",
            "size",
            "city",
            "state",
            "posted_on",
            "job_level",
            "avg_salary",
            F.coalesce("skills", F.array().cast("array<string>")).alias("skills"),
        )
    )
