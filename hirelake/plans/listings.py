"""Jobs over the state of every listing: changes, reviews, open vacancies, salary ranks.

A listing's rows are reduced to its current row or its versions first, so what
follows is joined and counted per listing. Ranks and medians are taken over
distinct salaries with their counts; a group of comparable listings of any size
then has no more rows than there are salaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.functions import keys
from hirelake.operators import enrich, history
from hirelake.operators.changes import table_changes
from hirelake.sources.tables import load_table


def _current(spark: SparkSession, root: str, landed_before: str | None = None) -> DataFrame:
    landing = load_table(spark, root, "landing_files")
    return history.current_postings(load_table(spark, root, "raw_postings"), landing, landed_before)


def current_postings_changes(spark: SparkSession, root: str, since: str = "2024-07-01 00:00:00") -> DataFrame:
    """Current postings that files landed from ``since`` on have added or changed.

    A copy of the table as it was at ``since`` catches up by replacing these rows.
    """
    return table_changes(_current(spark, root, since), _current(spark, root), "listing_id")


def versions_at(events: DataFrame, versions: DataFrame, at: str) -> DataFrame:
    """Join every row of ``events`` with the version of its listing that was valid at time ``at``.

    A version is valid from ``valid_from`` until just before ``valid_to``. Events
    without such a version keep their row, with nulls. Columns of ``versions``
    must not occur in ``events``, except for ``listing_id``.
    """
    found = versions.withColumnRenamed("listing_id", "__listing")
    valid = (F.col("valid_from") <= F.col(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col(at)))
    return events.join(found, (events["listing_id"] == found["__listing"]) & valid, "left").drop("__listing")


def reviewed_posting_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every seniority review with the posting as the reviewer saw it, and the level that the rules give it."""
    reviews = load_table(spark, root, "reviewed_levels").select("listing_id", "reviewed_level", "reviewed_at")
    # Only listings with a review need a history.
    raw = load_table(spark, root, "raw_postings").join(reviews.select("listing_id"), "listing_id", "left_semi")
    versions = history.version_history(raw).select("listing_id", "version", "valid_from", "valid_to", "job_title", "job_description")
    seen = versions_at(reviews, versions, "reviewed_at").withColumn("__text", F.col("job_description"))
    levelled = enrich.add_job_level(enrich.add_experience(enrich.rewrite_number_words(seen, "__text"), "__text"), "__text")
    found = F.col("version").isNotNull()
    return levelled.select(
        "listing_id",
        "reviewed_level",
        "reviewed_at",
        "version",
        "valid_from",
        "job_title",
        "job_description",
        F.when(found, F.col("job_level")).alias("job_level"),
        F.when(found, F.col("valid_to").isNotNull()).alias("changed_since"),
    )


def open_per_day(spans: DataFrame, group: str) -> DataFrame:
    """Stock per ``group`` and day of things that are open from ``first_day`` to ``last_day``, both included.

    Output: ``group``, ``day``, ``n_open``, ``n_opened`` and ``n_last_seen`` for
    every day with anything open. Only openings and closings are counted and
    summed up; the days between them are filled in afterwards.
    """

    def event(day: str, opened: int, last_seen: int) -> F.Column:
        return F.struct(F.col(day).alias("day"), F.lit(opened).alias("opened"), F.lit(last_seen).alias("last_seen"))

    events = spans.select(group, F.inline(F.array(event("first_day", 1, 0), event("last_day", 0, 1))))
    daily = events.groupBy(group, "day").agg(F.sum("opened").alias("n_opened"), F.sum("last_seen").alias("n_last_seen"))
    # One row per day at most, however many things a group holds.
    in_time = Window.partitionBy(group).orderBy("day")
    left = F.sum(F.col("n_opened") - F.col("n_last_seen")).over(in_time)
    stocks = daily.select("*", left.alias("left"), F.lead("day").over(in_time).alias("next_day"))
    quiet = F.when(F.col("left") > 0, F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1)))
    # Two events on adjacent days have no day between them.
    quiet = F.when(F.date_add("day", 1) < F.col("next_day"), quiet)
    nothing = F.lit(0).cast("bigint")
    rows = F.concat(
        F.array(
            F.struct(F.col("day"), (F.col("left") + F.col("n_last_seen")).alias("n_open"), F.col("n_opened"), F.col("n_last_seen"))
        ),
        F.transform(
            F.coalesce(quiet, F.array().cast("array<date>")),
            lambda d: F.struct(d.alias("day"), F.col("left").alias("n_open"), nothing.alias("n_opened"), nothing.alias("n_last_seen")),
        ),
    )
    return stocks.select(group, F.inline(rows))


def open_vacancies_daily(spark: SparkSession, root: str) -> DataFrame:
    """Open vacancies per state and day, with those that opened and those seen for the last time."""
    current = _current(spark, root).where(F.col("scraped_at").isNotNull())
    spans = current.select(
        keys.state_of("location").alias("state"),
        F.to_date("first_scraped_at").alias("first_day"),
        F.to_date("scraped_at").alias("last_day"),
    )
    return open_per_day(spans, "state")


def rank_among_peers(rows: DataFrame, group: list[str], value: str) -> DataFrame:
    """Add ``n_peers``, ``median`` and ``share_below`` of ``value`` within ``group`` (null equals null)."""
    counts = rows.groupBy(*group, value).agg(F.count(F.lit(1)).alias("__n"))
    peers = Window.partitionBy(*group)
    below = F.sum("__n").over(peers.orderBy(value).rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("*", F.coalesce(below, F.lit(0)).alias("__below"), F.sum("__n").over(peers).alias("n_peers"))

    def at(place: F.Column) -> F.Column:
        return F.max(F.when(F.col("__below") <= place, F.col(value))).over(peers)

    middle = (at(F.floor((F.col("n_peers") - 1) / 2)) + at(F.floor(F.col("n_peers") / 2))) / 2
    ranks = counts.select(
        *[F.col(c).alias(f"__{c}") for c in [*group, value]],
        "n_peers",
        middle.alias("median"),
        (F.col("__below") / F.col("n_peers")).alias("share_below"),
    )
    same = F.lit(True)
    for c in [*group, value]:
        same = same & rows[c].eqNullSafe(ranks[f"__{c}"])
    return rows.join(ranks, same).select(*rows.columns, "n_peers", "median", "share_below")


def salary_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Every listing's offered salary among the listings of the same title and state."""
    offers = enrich.add_salary(_current(spark, root)).where(F.col("avg_salary").isNotNull())
    offers = offers.select(
        "listing_id", keys.normalized_title("job_title").alias("title"), keys.state_of("location").alias("state"), "avg_salary"
    )
    return rank_among_peers(offers, ["title", "state"], "avg_salary").withColumnRenamed("median", "median_salary")
