"""Reports over the enriched, de-duplicated staged postings.

Every report starts from :func:`enriched_postings`: staged rows with exact
repeats removed (reruns of a load date stage every row twice), enriched by the
transform job's rules. Reports are single aggregations with map-side partial
aggregation, so a company or level holding a large share of the rows is
combined within each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.functions import keys, text
from hirelake.operators import conform, enrich, skills
from hirelake.operators.rules import association_rules
from hirelake.schema import LEVELS
from hirelake.sources.tables import load_table

STAGED_DESCRIPTION = "staged_description"


def digested_staged(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows, exact repeats included, with the digest that tells repeats."""
    return conform.with_row_digest(load_table(spark, root, "staged_postings"))


def distinct_staged(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows without exact repeats."""
    return conform.distinct_rows(digested_staged(spark, root))


def enrich_with_description(staged: DataFrame) -> DataFrame:
    """Derived fields, keeping the staged description and the scrape time."""
    return enrich.derive_fields(
        staged.withColumn(STAGED_DESCRIPTION, F.col("job_description"))
    )


def enriched_postings(spark: SparkSession, root: str) -> DataFrame:
    """Enriched distinct staged rows (all staged columns plus derived fields).

    Fields are derived before repeats are removed, so a report that reads only
    derived fields never shuffles a description.
    """
    return conform.distinct_rows(enrich_with_description(digested_staged(spark, root)))


def _ratio(num: str, den: str) -> F.Column:
    return F.col(num).cast("double") / F.col(den).cast("double")


def salary_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Offered salary summary per seniority level."""
    return enriched_postings(spark, root).groupBy("job_level").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.count("avg_salary").alias("n_with_range"),
        F.avg("min_salary").alias("avg_min_salary"),
        F.avg("max_salary").alias("avg_max_salary"),
        F.avg("avg_salary").alias("avg_salary"),
        F.min("min_salary").alias("lowest"),
        F.max("max_salary").alias("highest"),
    )


def salary_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Postings and salaries per location as written."""
    return enriched_postings(spark, root).groupBy("location").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.count_if("is_remote").alias("n_remote"),
        F.avg("avg_salary").alias("avg_salary"),
        F.min("min_salary").alias("lowest"),
        F.max("max_salary").alias("highest"),
    )


def salary_by_company(spark: SparkSession, root: str) -> DataFrame:
    """Postings, listings and salary per company.

    The distinct listing count is planned by Spark as a two-level aggregation
    (company, listing) then company, each with partial aggregation, so the
    dominant staffing company never lands its raw rows in one task.
    """
    df = enriched_postings(spark, root).withColumn("company", keys.company("company_name"))
    return df.groupBy("company").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.count_distinct("listing_id").alias("n_listings"),
        F.avg("avg_salary").alias("avg_salary"),
        F.count_if("is_remote").alias("n_remote"),
    )


def level_experience_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Postings by final level and minimum years (null years is a value)."""
    return (
        enriched_postings(spark, root)
        .groupBy("job_level", "min_years_experience")
        .agg(F.count(F.lit(1)).alias("n_postings"))
    )


def remote_share_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of postings offering remote work, and relocation counts."""
    df = enriched_postings(spark, root).withColumn("month", keys.month_of("scraped_at"))
    out = df.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.count_if("is_remote").alias("n_remote"),
        F.count_if("is_relocation").alias("n_relocation"),
    )
    return out.withColumn("remote_share", _ratio("n_remote", "n_postings"))


def headquarters_location_match(spark: SparkSession, root: str) -> DataFrame:
    """Share of postings located at the company's headquarters, per size."""
    df = enriched_postings(spark, root)
    at_hq = (
        F.col("location").isNotNull()
        & F.col("headquarters").isNotNull()
        & (F.lower(keys.strip("location")) == F.lower(keys.strip("headquarters")))
    )
    out = df.groupBy("size").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.count_if(F.coalesce(at_hq, F.lit(False))).alias("n_at_hq"),
    )
    return out.withColumn("share", _ratio("n_at_hq", "n_postings"))


def easy_apply_share_by_size(spark: SparkSession, root: str) -> DataFrame:
    """Share of one-click applications per company size."""
    df = enriched_postings(spark, root)
    out = df.groupBy("size").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.count_if(F.coalesce(F.col("easy_apply") == F.lit("True"), F.lit(False))).alias("n_easy"),
    )
    return out.withColumn("share", _ratio("n_easy", "n_postings"))


def level_column(level: str) -> str:
    """Column name of a level in the state pivot: lower case, '-' as '_'."""
    return level.lower().replace("-", "_")


def level_mix_by_state(spark: SparkSession, root: str) -> DataFrame:
    """One row per state with a count column per seniority level.

    The levels are a fixed list, so the pivot is a set of conditional counts
    in one aggregation, with no extra pass to discover pivot values.
    """
    df = enriched_postings(spark, root).withColumn("state", keys.state_of("location"))
    counts = [F.count_if(F.col("job_level") == F.lit(lv)).alias(level_column(lv)) for lv in LEVELS]
    return df.groupBy("state").agg(*counts, F.count(F.lit(1)).alias("n_postings"))


def salary_by_sector_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Postings and salary by sector and industry, sector subtotals, grand total."""
    df = enriched_postings(spark, root)
    out = df.rollup("sector", "industry").agg(
        F.grouping_id().alias("__gid"),
        F.count(F.lit(1)).alias("n_postings"),
        F.avg("avg_salary").alias("avg_salary"),
    )
    level = F.when(F.col("__gid") == 0, 0).when(F.col("__gid") == 1, 1).otherwise(2)
    return out.select(
        "sector", "industry", level.cast("int").alias("grouping_level"), "n_postings", "avg_salary"
    )


def salary_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Daily average salary with a trailing seven-calendar-day average.

    Days are aggregated first (one row per day), so the ordered window runs
    over a table whose size is the number of days, not the number of rows.
    """
    df = enriched_postings(spark, root).where(F.col("avg_salary").isNotNull())
    daily = df.groupBy(F.to_date("scraped_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.sum("avg_salary").alias("__sum"),
    )
    day_number = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    w = Window.orderBy(day_number).rangeBetween(-6, 0)
    return daily.select(
        "day",
        "n_postings",
        (F.col("__sum") / F.col("n_postings")).alias("avg_salary"),
        (F.sum("__sum").over(w) / F.sum("n_postings").over(w)).alias("avg_7d"),
    )


def approx_salary_quantiles(spark: SparkSession, root: str, accuracy: int = 100000) -> DataFrame:
    """Approximate quartiles and 90th percentile of salary per level.

    ``percentile_approx`` keeps a bounded-size quantile summary per group and
    merges the summaries across tasks; its rank error is 1 / ``accuracy``.
    """
    df = enriched_postings(spark, root).where(F.col("avg_salary").isNotNull())
    q = F.percentile_approx("avg_salary", [0.25, 0.5, 0.75, 0.9], accuracy)
    out = df.groupBy("job_level").agg(F.count(F.lit(1)).alias("n_values"), q.alias("__q"))
    return out.select(
        "job_level",
        "n_values",
        *[F.col("__q")[i].cast("double").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])],
    )


def sample_postings_by_level(
    spark: SparkSession, root: str, seed: int = 42, fraction: float = 0.01
) -> DataFrame:
    """A reproducible Bernoulli sample of postings for review, in every level.

    Each row is kept when a seeded hash of its own content falls below the
    fraction, so the sample depends only on seed and data, not on how the
    input happens to be split into tasks.
    """
    df = enriched_postings(spark, root)
    scale = 1_000_000_000
    content = [F.col(c) for c in load_table(spark, root, "staged_postings").columns]
    draw = F.pmod(F.xxhash64(F.lit(seed), *content), F.lit(scale))
    kept = df.where(draw < F.lit(int(fraction * scale)))
    return kept.select("listing_id", "job_level", "job_title", "salary_estimate")


def description_length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Description length in code points per seniority level."""
    df = enriched_postings(spark, root)
    length = F.char_length(STAGED_DESCRIPTION)
    return df.groupBy("job_level").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.count_if(F.col(STAGED_DESCRIPTION).isNull()).alias("n_null"),
        F.avg(length).alias("avg_chars"),
        F.max(length).cast("bigint").alias("max_chars"),
        F.sum(length).cast("bigint").alias("total_chars"),
    )


def title_level_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Postings whose title names a different level than the description."""
    df = enriched_postings(spark, root).withColumn("title_level", text.level_keyword("job_title"))
    return df.where(
        F.col("title_level").isNotNull() & (F.col("title_level") != F.col("job_level"))
    ).select("listing_id", "job_title", "title_level", "job_level")


def _vocabulary(spark: SparkSession, root: str) -> skills.SkillVocabulary:
    return skills.load_vocabulary(load_table(spark, root, "skill_terms"))


def experience_by_skill(spark: SparkSession, root: str) -> DataFrame:
    """Minimum years asked for by postings mentioning each skill."""
    vocab = _vocabulary(spark, root)
    rows = enrich_with_description(digested_staged(spark, root))
    df = conform.distinct_rows(vocab.with_mention_flags(rows, STAGED_DESCRIPTION))
    aggs = []
    years = F.col("min_years_experience")
    for i in range(len(vocab.skills)):
        m = vocab.flag(i)
        aggs += [
            F.count_if(m).alias(f"n_postings__{i}"),
            F.count_if(m & years.isNotNull()).alias(f"n_with_years__{i}"),
            F.avg(F.when(m, years)).alias(f"avg_years__{i}"),
            F.max(F.when(m, years)).alias(f"max_years__{i}"),
        ]
    wide = df.agg(*aggs)
    return skills.unpivot_skills(
        wide, vocab, [], ["n_postings", "n_with_years", "avg_years", "max_years"], "__"
    )


def skill_salary_premium(spark: SparkSession, root: str) -> DataFrame:
    """Average salary of postings with and without each skill."""
    vocab = _vocabulary(spark, root)
    rows = enrich_with_description(digested_staged(spark, root)).where(F.col("avg_salary").isNotNull())
    df = conform.distinct_rows(vocab.with_mention_flags(rows, STAGED_DESCRIPTION))
    salary = F.col("avg_salary")
    aggs = [F.count(F.lit(1)).alias("__n"), F.sum(salary).alias("__sum")]
    for i in range(len(vocab.skills)):
        m = vocab.flag(i)
        aggs += [F.count_if(m).alias(f"n_with__{i}"), F.sum(F.when(m, salary)).alias(f"sum_with__{i}")]
    wide = df.agg(*aggs)
    long = skills.unpivot_skills(wide, vocab, ["__n", "__sum"], ["n_with", "sum_with"], "__")
    n_without = F.col("__n") - F.col("n_with")
    avg_with = F.when(F.col("n_with") > 0, F.col("sum_with") / F.col("n_with"))
    avg_without = F.when(
        n_without > 0, (F.col("__sum") - F.coalesce(F.col("sum_with"), F.lit(0.0))) / n_without
    )
    return long.select(
        "skill",
        F.col("n_with").cast("bigint").alias("n_with"),
        avg_with.alias("avg_with"),
        n_without.cast("bigint").alias("n_without"),
        avg_without.alias("avg_without"),
        (avg_with - avg_without).alias("premium"),
    )


def skill_demand_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Postings per month mentioning each skill, with zero months included."""
    vocab = _vocabulary(spark, root)
    rows = digested_staged(spark, root).select(
        conform.ROW_DIGEST, keys.month_of("scraped_at").alias("month"), "job_description"
    )
    df = conform.distinct_rows(vocab.with_mention_flags(rows, "job_description"))
    aggs = [F.count(F.lit(1)).alias("n_postings")]
    aggs += [F.count_if(vocab.flag(i)).alias(f"n_mentions__{i}") for i in range(len(vocab.skills))]
    wide = df.groupBy("month").agg(*aggs)
    long = skills.unpivot_skills(wide, vocab, ["month", "n_postings"], ["n_mentions"], "__")
    return long.select(
        "skill", "month", "n_mentions", "n_postings", _ratio("n_mentions", "n_postings").alias("share")
    )


def title_salary_premium(spark: SparkSession, root: str) -> DataFrame:
    """What naming a seniority level in a title adds to the median salary of the same title without one.

    Tasks count distinct salaries, of which there are few, so the medians are
    exact and a common title stays small.
    """
    unlevelled = keys.normalized_title(F.regexp_replace("job_title", text.LEVEL_PATTERN + r"\.?", ""))
    offers = enriched_postings(spark, root).where(F.col("avg_salary").isNotNull()).select(
        F.regexp_replace(unlevelled, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "").alias("base_title"),
        text.level_keyword("job_title").alias("title_level"),
        "avg_salary",
    )
    medians = offers.where(F.col("base_title") != "").groupBy("base_title", "title_level").agg(
        F.count(F.lit(1)).alias("n_with"), F.percentile("avg_salary", F.lit(0.5)).alias("median_with")
    )
    plain = medians.where(F.col("title_level").isNull()).select(
        "base_title", F.col("n_with").alias("n_without"), F.col("median_with").alias("median_without")
    )
    return (
        medians.where(F.col("title_level").isNotNull())
        .join(plain, "base_title")
        .withColumn("premium", F.col("median_with") - F.col("median_without"))
    )


def skill_association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which skill postings ask for once they ask for others, over sets of any size.

    Sets count from a twentieth of all postings on.
    """
    vocab = _vocabulary(spark, root)
    mentioned = digested_staged(spark, root).select(conform.ROW_DIGEST, vocab.mentioned_skills("job_description").alias("skills"))
    return association_rules(conform.distinct_rows(mentioned), "skills", percent=5)


def skill_pair_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Postings mentioning two skills together, with the Jaccard overlap.

    Postings are first counted per distinct set of mentioned skills (combined
    map-side, so the shuffle holds one row per set per task). Each set then
    emits its pairs ``a <= b``; the pair ``(a, a)`` counts the postings
    mentioning ``a``. One aggregate thus yields both the pair counts and the
    single-skill counts, and the scan and text tests run once. The result
    holds at most one row per pair of vocabulary skills, so attaching the
    single-skill counts with a window over it stays small at any data size.
    """
    vocab = _vocabulary(spark, root)
    names = vocab.skills
    mentioned = F.filter(
        F.array(*[F.when(vocab.flag(i), F.lit(i)) for i in range(len(names))]),
        lambda x: x.isNotNull(),
    )
    rows = digested_staged(spark, root).select(conform.ROW_DIGEST, "job_description")
    sets = (
        conform.distinct_rows(vocab.with_mention_flags(rows, "job_description"))
        .select(mentioned.alias("skills"))
        .groupBy("skills")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = sets.select(
        F.inline(
            F.flatten(
                F.transform(
                    "skills",
                    lambda a: F.transform(
                        F.filter("skills", lambda b: b >= a),
                        lambda b: F.struct(a.alias("a"), b.alias("b")),
                    ),
                )
            )
        ),
        "n",
    ).groupBy("a", "b").agg(F.sum("n").alias("n_both"))
    single = F.max(F.when(F.col("a") == F.col("b"), F.col("n_both")))
    with_singles = counts.select(
        "a",
        "b",
        "n_both",
        single.over(Window.partitionBy("a")).alias("n_a"),
        single.over(Window.partitionBy("b")).alias("n_b"),
    ).where(F.col("a") < F.col("b"))
    skill_names = F.array(*[F.lit(n) for n in names])
    union = F.col("n_a") + F.col("n_b") - F.col("n_both")
    return with_singles.select(
        F.element_at(skill_names, F.col("a") + 1).alias("skill_a"),
        F.element_at(skill_names, F.col("b") + 1).alias("skill_b"),
        "n_a",
        "n_b",
        "n_both",
        (F.col("n_both").cast("double") / union.cast("double")).alias("jaccard"),
    )
