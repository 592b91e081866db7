"""Reports over raw postings as landed: data quality, companies, listings.

Company-level reports take the company as the name before the rating line,
stripped. Because one staffing company can hold a large share of all rows,
they aggregate with ``min_by`` / ``max_by`` and distinct counts, which Spark
reduces map-side, rather than sorting each company's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.functions import keys, text
from hirelake.operators import conform, enrich, history
from hirelake.operators.drift import value_drift
from hirelake.schema import POSTING_FIELDS
from hirelake.sources.tables import load_table

# Reference SQL (DuckDB dialect, tables as views under their names) for some
# of the reports below; the tests compare the Spark jobs with them.
COMPANY_PROFILE_LATEST_SQL = r"""
WITH c AS (
    SELECT *, regexp_replace(split_part(company_name, chr(10), 1), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS company
    FROM raw_postings
),
f AS (SELECT * FROM c WHERE company IS NOT NULL AND company <> ''),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY company
        ORDER BY scraped_at DESC NULLS LAST, source_file, listing_id, rating NULLS FIRST, headquarters NULLS FIRST, "size" NULLS FIRST, founded NULLS FIRST,
                 type_of_ownership NULLS FIRST, industry NULLS FIRST, sector NULLS FIRST, revenue NULLS FIRST
    ) AS rn
    FROM f
),
agg AS (SELECT company, count(DISTINCT listing_id) AS n_listings, max(scraped_at) AS last_scraped_at FROM f GROUP BY company)
SELECT r.company, r.rating, r.headquarters, r."size", r.founded, r.type_of_ownership, r.industry, r.sector, r.revenue,
       a.n_listings, a.last_scraped_at
FROM ranked r JOIN agg a USING (company)
WHERE r.rn = 1
"""

LATE_ROWS_REPORT_SQL = r"""
SELECT r.listing_id, r.source_file, r.scraped_at, l.landed_at,
       epoch_us(l.landed_at - r.scraped_at) / 3600e6 AS delay_hours
FROM raw_postings r JOIN landing_files l ON r.source_file = l.file_path
WHERE r.scraped_at IS NOT NULL AND l.landed_at - r.scraped_at > INTERVAL 24 HOUR
"""

DAILY_LOAD_COUNTS_SQL = r"""
WITH totals AS (
    SELECT source_date, count(*) AS n_rows, count(DISTINCT listing_id) AS n_listings
    FROM staged_postings GROUP BY source_date
),
distinct_rows AS (
    SELECT source_date, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM staged_postings) GROUP BY source_date
)
SELECT source_date, n_rows, n_distinct, n_rows - n_distinct AS n_repeated, n_listings
FROM totals JOIN distinct_rows USING (source_date)
"""


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "raw_postings")


def _landing(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "landing_files")


def column_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, empty, blank, -1 and distinct values of every posting field.

    The fields are unpivoted into (column, value) pairs and counted per pair
    first; the shuffle then carries each distinct value once per task.
    """
    raw = _raw(spark, root)
    pairs = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in POSTING_FIELDS])
        ).alias("p")
    ).select("p.column_name", "p.v")
    counted = pairs.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("c"))
    v = F.col("v")
    blank = (v != F.lit("")) & (keys.strip(v) == F.lit(""))
    return counted.groupBy("column_name").agg(
        F.sum("c").cast("bigint").alias("n_rows"),
        F.sum(F.when(v.isNull(), F.col("c")).otherwise(0)).cast("bigint").alias("n_null"),
        F.sum(F.when(v == F.lit(""), F.col("c")).otherwise(0)).cast("bigint").alias("n_empty"),
        F.sum(F.when(blank, F.col("c")).otherwise(0)).cast("bigint").alias("n_blank"),
        F.sum(F.when(v == F.lit("-1"), F.col("c")).otherwise(0)).cast("bigint").alias("n_sentinel"),
        F.count(v).cast("bigint").alias("n_distinct"),
    )


def field_drift_monthly(spark: SparkSession, root: str) -> DataFrame:
    """How far each posting field's values in a month differ from the month before.

    A broken or changed scraper shows as a jump. Every distinct record counts
    once, in the month in which its first file landed.
    """
    landing = _landing(spark, root)
    files = landing.select(F.col("file_path").alias("source_file"), keys.month_of("landed_at").alias("month"))
    records = history.dedup_records(_raw(spark, root), landing).join(files, "source_file")
    return value_drift(records, "month", POSTING_FIELDS).withColumnRenamed("previous", "previous_month")


def salary_class(estimate: str = "salary_estimate") -> F.Column:
    """How an estimate parses: missing, blank, sentinel, hourly, range, single, unparsable."""
    c = F.col(estimate)
    low, high = text.salary_bounds(c)
    return (
        F.when(c.isNull(), "missing")
        .when(keys.strip(c) == F.lit(""), "blank")
        .when(c == F.lit("-1"), "sentinel")
        .when(F.lower(c).contains("per hour"), "hourly")
        .when(low.isNotNull() & high.isNotNull(), "range")
        .when(low.isNotNull() & high.isNull(), "single")
        .otherwise("unparsable")
    )


def salary_format_classes(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct estimates per salary parse class."""
    df = _raw(spark, root).select("salary_estimate", salary_class().alias("salary_class"))
    return df.groupBy("salary_class").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("salary_estimate").alias("n_distinct")
    )


def location_city_state(spark: SparkSession, root: str) -> DataFrame:
    """City, state code and remote marker of each distinct location."""
    df = _raw(spark, root).where(F.col("location").isNotNull())
    counted = df.groupBy("location").agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(
        "location",
        keys.city_of("location").alias("city"),
        keys.state_of("location").alias("state"),
        (F.lower(keys.strip("location")) == F.lit("remote")).alias("is_remote_location"),
        "n_rows",
    )


def company_size_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Employee bounds of each size label, with rows and companies."""
    df = _raw(spark, root).select("size", keys.strip(text.first_line("company_name")).alias("company"))
    counted = df.groupBy("size").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("company").alias("n_companies")
    )
    size = F.col("size")
    rng = r"^([0-9]+) to ([0-9]+) employees\z"
    plus = r"^([0-9]+)\+ employees\z"
    low = F.when(size.rlike(rng), F.regexp_extract(size, rng, 1)).when(
        size.rlike(plus), F.regexp_extract(size, plus, 1)
    )
    high = F.when(size.rlike(rng), F.regexp_extract(size, rng, 2))
    return counted.select(
        "size",
        low.try_cast("bigint").alias("min_employees"),
        high.try_cast("bigint").alias("max_employees"),
        "n_rows",
        "n_companies",
    )


def title_normalized_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and listings per normalised job title."""
    df = _raw(spark, root).withColumn("title", keys.normalized_title("job_title"))
    return df.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("listing_id").alias("n_listings")
    )


def _with_company(df: DataFrame) -> DataFrame:
    return df.withColumn("company", keys.company("company_name")).where(F.col("company").isNotNull())


def top_companies_by_postings(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` companies with the most distinct listings, ranked.

    ``orderBy(...).limit(k)`` plans as a per-task top-k merged once, so only
    ``k`` rows per task reach the final step.
    """
    df = _with_company(_raw(spark, root))
    counted = df.groupBy("company").agg(
        F.count_distinct("listing_id").alias("n_listings"), F.count(F.lit(1)).alias("n_rows")
    )
    top = counted.orderBy(F.col("n_listings").desc(), F.col("company").asc()).limit(k)
    w = Window.orderBy(F.col("n_listings").desc(), F.col("company").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "company", "n_listings", "n_rows"
    )


PROFILE_FIELDS = [
    "rating",
    "headquarters",
    "size",
    "founded",
    "type_of_ownership",
    "industry",
    "sector",
    "revenue",
]


def company_profiles(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per company from its latest scrape (null scrape times last).

    Ties go to the smaller source file, then the smaller listing id, then the
    smaller field values. The pick is a ``min_by`` over an ordering struct,
    reduced map-side.
    """
    fields = PROFILE_FIELDS + (extra or [])
    df = _with_company(raw)
    # Rows tied on all three keys can still differ; the smallest field values
    # (nulls first) then win, so the pick never depends on task order.
    order = F.struct(
        F.col("scraped_at").isNull().alias("no_ts"),
        (-keys.micros("scraped_at")).alias("neg_ts"),
        F.col("source_file").alias("file"),
        F.col("listing_id").alias("id"),
        F.struct(*[F.col(c) for c in fields]).alias("values"),
    )
    agg = df.groupBy("company").agg(
        F.min_by(F.struct(*[F.col(c) for c in fields]), order).alias("__p"),
        F.count_distinct("listing_id").alias("n_listings"),
        F.max("scraped_at").alias("last_scraped_at"),
    )
    return agg.select(
        "company", *[F.col(f"__p.{c}").alias(c) for c in fields], "n_listings", "last_scraped_at"
    )


def company_profile_latest(spark: SparkSession, root: str) -> DataFrame:
    """Company profile fields from each company's most recent scrape."""
    return company_profiles(_raw(spark, root))


def company_rank_in_sector(spark: SparkSession, root: str) -> DataFrame:
    """Companies ranked by distinct listings within each sector.

    Only the distinct numbers of listings are put in order, of which a sector
    has few however many companies it holds.
    """
    df = _with_company(_raw(spark, root))
    per_company = df.groupBy("sector", "company").agg(F.count_distinct("listing_id").alias("n_listings"))
    per_sector = df.groupBy("sector").agg(F.count_distinct("listing_id").alias("__sector_listings"))
    joined = per_company.join(per_sector, per_company["sector"].eqNullSafe(per_sector["sector"]))
    joined = joined.select(per_company["sector"], "company", "n_listings", "__sector_listings")
    sizes = per_company.select(F.col("sector").alias("__sector"), F.col("n_listings").alias("__size")).distinct()
    w = Window.partitionBy("__sector").orderBy(F.col("__size").desc())
    ranks = sizes.withColumn("sector_rank", F.dense_rank().over(w).cast("int"))
    same = F.col("sector").eqNullSafe(F.col("__sector")) & (F.col("n_listings") == F.col("__size"))
    return joined.join(ranks, same).select(
        "sector",
        "company",
        "n_listings",
        "sector_rank",
        (F.col("n_listings") / F.col("__sector_listings")).cast("double").alias("share"),
    )


RATING_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def rating_by_sector(spark: SparkSession, root: str) -> DataFrame:
    """Average company rating per sector, one vote per company."""
    profiles = company_profiles(_raw(spark, root))
    rating = F.when(F.col("rating").rlike(RATING_PATTERN), F.col("rating").try_cast("double"))
    rating = F.when(rating != F.lit(-1.0), rating)
    df = profiles.withColumn("__r", rating)
    return df.groupBy("sector").agg(
        F.count(F.lit(1)).alias("n_companies"),
        F.count("__r").alias("n_rated"),
        F.avg("__r").alias("avg_rating"),
        F.min("__r").alias("min_rating"),
        F.max("__r").alias("max_rating"),
    )


def postings_running_total(spark: SparkSession, root: str) -> DataFrame:
    """New listings per company and day with the company's running total."""
    raw = _raw(spark, root).where(F.col("scraped_at").isNotNull())
    first = raw.groupBy("listing_id").agg(
        F.min_by(
            F.struct("scraped_at", "company_name"), F.struct("scraped_at", "source_file")
        ).alias("__f")
    )
    first = first.select(
        F.to_date("__f.scraped_at").alias("day"), keys.company("__f.company_name").alias("company")
    ).where(F.col("company").isNotNull())
    daily = first.groupBy("company", "day").agg(F.count(F.lit(1)).alias("new_listings"))
    w = Window.partitionBy("company").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_total", F.sum("new_listings").over(w).cast("bigint"))


def listing_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """Visibility span and scrape counts of every listing."""
    out = _raw(spark, root).groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("scraped_at").alias("n_scrapes"),
        F.count_distinct("source_file").alias("n_files"),
        F.min("scraped_at").alias("first_scraped_at"),
        F.max("scraped_at").alias("last_scraped_at"),
    )
    return out.withColumn("active_days", keys.days_between("first_scraped_at", "last_scraped_at"))


def late_rows_report(spark: SparkSession, root: str, max_delay_hours: float = 24.0) -> DataFrame:
    """Raw rows scraped more than a day before their file landed."""
    raw = _raw(spark, root).where(F.col("scraped_at").isNotNull())
    files = _landing(spark, root).select(F.col("file_path").alias("source_file"), "landed_at")
    df = raw.join(files, "source_file").withColumn(
        "delay_hours", keys.hours_between("scraped_at", "landed_at")
    )
    return df.where(F.col("delay_hours") > F.lit(max_delay_hours)).select(
        "listing_id", "source_file", "scraped_at", "landed_at", "delay_hours"
    )


def dedup_raw_postings(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw records with their first file and number of copies."""
    return history.dedup_records(_raw(spark, root), _landing(spark, root))


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    """Files that repeat an earlier file's records exactly."""
    return history.redelivered(_raw(spark, root), _landing(spark, root))


def upsert_current_postings(spark: SparkSession, root: str) -> DataFrame:
    """Current-postings table: the latest scrape of every listing."""
    return history.current_postings(_raw(spark, root), _landing(spark, root))


def posting_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Version history of every listing with validity intervals."""
    return history.version_history(_raw(spark, root))


def salary_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes of a listing's salary estimate between consecutive versions."""
    versions = history.version_history(_raw(spark, root)).select(
        "listing_id", "version", "valid_from", "salary_estimate"
    )
    w = Window.partitionBy("listing_id").orderBy("version")
    df = versions.withColumn("old_estimate", F.lag("salary_estimate").over(w))
    changed = df.where(
        (F.col("version") > 1) & ~F.col("salary_estimate").eqNullSafe(F.col("old_estimate"))
    )
    old_low, old_high = text.salary_bounds("old_estimate")
    new_low, new_high = text.salary_bounds("salary_estimate")
    return changed.select(
        "listing_id",
        "version",
        F.col("valid_from").alias("changed_at"),
        "old_estimate",
        F.col("salary_estimate").alias("new_estimate"),
        text.midpoint(old_low, old_high).alias("old_avg_salary"),
        text.midpoint(new_low, new_high).alias("new_avg_salary"),
    )


def approx_distinct_companies(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct companies and listings per month."""
    raw = _raw(spark, root).where(F.col("scraped_at").isNotNull())
    df = raw.select(keys.month_of("scraped_at").alias("month"), keys.company("company_name").alias("c"), "listing_id")
    return df.groupBy("month").agg(
        F.approx_count_distinct("c", rsd).cast("double").alias("est_companies"),
        F.approx_count_distinct("listing_id", rsd).cast("double").alias("est_listings"),
    )


def daily_load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows, repeated rows and listings per load date."""
    staged = load_table(spark, root, "staged_postings")
    per_row = (
        conform.with_row_digest(staged)
        .groupBy("source_date", "listing_id", conform.ROW_DIGEST)
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    out = per_row.groupBy("source_date").agg(
        F.sum("__c").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_distinct("listing_id").alias("n_listings"),
    )
    return out.select(
        "source_date",
        "n_rows",
        "n_distinct",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
        "n_listings",
    )


def keyword_level_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Confusion table of reviewers' levels against the rule-based level."""
    current = upsert_current_postings(spark, root).select("listing_id", "job_description")
    current = enrich.add_job_level(enrich.add_experience(enrich.rewrite_number_words(current)))
    reviewed = load_table(spark, root, "reviewed_levels").where(F.col("reviewed_level").isNotNull())
    df = reviewed.select("listing_id", "reviewed_level").join(current, "listing_id")
    return df.groupBy("reviewed_level", "job_level").agg(F.count(F.lit(1)).alias("n_listings"))
