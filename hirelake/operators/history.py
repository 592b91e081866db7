"""Listing state over time: record de-duplication, current rows, version history.

All operators are aggregations keyed by listing (or by record content) and use
order-carrying aggregates (``max_by`` / ``min_by`` over struct keys) instead of
sorting every row of a key in one task, so a listing or a group of identical
copies that holds a large share of the rows is reduced map-side before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.keys import hours_between, order_free_sum
from hirelake.operators import conform
from hirelake.schema import POSTING_FIELDS

RECORD_COLUMNS = ["listing_id", "scraped_at"] + POSTING_FIELDS


def with_file_order(raw: DataFrame, landing: DataFrame) -> DataFrame:
    """Attach each row's landing time and its position in load order.

    Files are applied in ``landed_at`` order, ties by ``file_path``; inside a
    file, rows keep the order in which they were stored. The landing table is
    one row per file; Spark broadcasts it when its statistics are small and
    otherwise uses a sort-merge join.
    """
    files = landing.select(F.col("file_path").alias("source_file"), "landed_at")
    ordered = raw.select(
        "*",
        F.col("_metadata.file_path").alias("__part"),
        F.col("_metadata.row_index").alias("__row"),
    )
    return ordered.join(files, "source_file", "left")


def _file_rank(prefix: str = "") -> Column:
    return F.struct(
        F.col(f"{prefix}landed_at").alias("landed_at"),
        F.col(f"{prefix}source_file").alias("source_file"),
    )


def dedup_records(raw: DataFrame, landing: DataFrame) -> DataFrame:
    """One row per distinct record with its first file and its copy count."""
    df = raw.join(
        landing.select(F.col("file_path").alias("source_file"), "landed_at"), "source_file", "left"
    )
    return df.groupBy(*RECORD_COLUMNS).agg(
        F.min_by("source_file", _file_rank()).alias("source_file"),
        F.count(F.lit(1)).alias("n_copies"),
    )


def current_postings(raw: DataFrame, landing: DataFrame, landed_before: str | None = None) -> DataFrame:
    """The latest scrape of every listing, as an upsert of all files would leave it.

    With ``landed_before``, only files that landed before that time count.

    The winner has the greatest ``scraped_at`` (null loses), then the latest
    applied file, then the last row of that file. ``source_file`` is the file
    that first brought the winner's values; ``first_scraped_at`` the smallest
    scrape time of the listing.
    """
    rows = with_file_order(raw, landing)
    if landed_before is not None:
        rows = rows.where(F.col("landed_at") < F.lit(landed_before).cast("timestamp_ntz"))
    return _latest_scrapes(rows, raw)


def _latest_scrapes(df: DataFrame, raw: DataFrame) -> DataFrame:
    """The winning row of each listing among rows of :func:`with_file_order`, which come from ``raw``.

    Winners are found by digests of the records and then joined with their row
    in ``raw``, so texts are shuffled once, by places that no two rows share.
    """
    records = distinct_records(
        conform.with_row_digest(df, RECORD_COLUMNS), ["listing_id", "scraped_at", conform.ROW_DIGEST]
    )
    winners = winning_records(records, ["source_file", "__key"])
    placed = winners.select(
        "listing_id", "source_file", "first_scraped_at", F.col("__key.part").alias("__part"), F.col("__key.row").alias("__row")
    )
    rows = raw.select(
        F.col("_metadata.file_path").alias("__part"),
        F.col("_metadata.row_index").alias("__row"),
        *POSTING_FIELDS,
        "scraped_at",
    )
    return rows.join(placed, ["__part", "__row"]).select(
        "listing_id", *POSTING_FIELDS, "scraped_at", "source_file", "first_scraped_at"
    )


def distinct_records(df: DataFrame, identity: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """One row per distinct record: the file that first brought it, and ``__key``, its latest place in load order.

    Records are the same when they agree in the columns ``identity``.
    """
    win_key = F.struct(
        F.col("scraped_at").isNotNull().alias("has_ts"),
        F.col("scraped_at").alias("ts"),
        F.col("landed_at").alias("landed_at"),
        F.col("source_file").alias("file"),
        F.col("__part").alias("part"),
        F.col("__row").alias("row"),
    )
    return df.groupBy(*identity).agg(
        F.max(win_key).alias("__key"),
        F.min_by("source_file", _file_rank()).alias("source_file"),
    )


def winning_records(
    records: DataFrame, columns: Sequence[str] = (*POSTING_FIELDS, "scraped_at", "source_file")
) -> DataFrame:
    """``columns`` of each listing's record with the greatest ``__key``, and the listing's first scrape time."""
    payload = F.struct(*[F.col(c) for c in columns])
    best = records.groupBy("listing_id").agg(
        F.max_by(payload, F.col("__key")).alias("__w"),
        F.min("scraped_at").alias("first_scraped_at"),
    )
    return best.select(
        "listing_id",
        *[F.col(f"__w.{c}").alias(c) for c in columns],
        "first_scraped_at",
    )


def merge_current(current: DataFrame, batch: DataFrame, raw: DataFrame, landing: DataFrame) -> DataFrame:
    """Upsert one landed batch into a current-postings table.

    ``raw`` holds all rows landed so far, those of ``batch`` included. Listings
    that the batch touches are settled anew from their raw rows, so late
    scrapes find their place and applying a batch twice changes nothing; all
    other listings keep their rows.
    """
    touched = batch.select("listing_id").distinct()
    renewed = _latest_scrapes(with_file_order(raw, landing).join(touched, "listing_id", "left_semi"), raw)
    return current.join(touched, "listing_id", "left_anti").unionByName(renewed)


def version_history(raw: DataFrame) -> DataFrame:
    """SCD type 2 history: one row per distinct consecutive state of a listing.

    Exact in-file repeats are collapsed first (they can never start a
    version), then a window per listing, ordered by scrape time and file,
    marks the rows whose fields differ from the previous row's.
    """
    rows = raw.where(F.col("scraped_at").isNotNull()).select(
        "listing_id", "scraped_at", "source_file", *POSTING_FIELDS
    )
    rows = rows.dropDuplicates()
    state = F.struct(*[F.col(c) for c in POSTING_FIELDS])
    w = Window.partitionBy("listing_id").orderBy("scraped_at", "source_file")
    marked = rows.withColumn("__prev", F.lag(state).over(w)).where(
        F.col("__prev").isNull() | ~state.eqNullSafe(F.col("__prev"))
    )
    wv = Window.partitionBy("listing_id").orderBy("scraped_at", "source_file")
    versions = marked.select(
        "listing_id",
        F.row_number().over(wv).cast("int").alias("version"),
        F.col("scraped_at").alias("valid_from"),
        F.lead("scraped_at").over(wv).alias("valid_to"),
        *POSTING_FIELDS,
    )
    return versions.select(
        "listing_id",
        "version",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *POSTING_FIELDS,
    )


def extend_history(history: DataFrame, batch: DataFrame, raw: DataFrame) -> DataFrame:
    """Apply one landed batch to a version history table.

    ``raw`` holds all rows landed so far, those of ``batch`` included. The
    versions of listings that the batch touches are built anew from their raw
    rows, so a scrape that lands late splits the version it falls into;
    all other listings keep their rows.
    """
    touched = batch.select("listing_id").distinct()
    renewed = version_history(raw.join(touched, "listing_id", "left_semi"))
    return history.join(touched, "listing_id", "left_anti").unionByName(renewed)


def file_fingerprints(raw: DataFrame) -> DataFrame:
    """Per file: row count and two order-free 64-bit content sums.

    Each row is hashed twice (independent seeds) over all columns but the
    file name; summing the hashes as decimals gives a multiset fingerprint
    that repeats a file's content exactly when the content repeats. Spark's
    hash passes over nulls, so which values are null is hashed beside them.
    """
    cols = [F.col(c) for c in RECORD_COLUMNS] + [F.col(c).isNull() for c in RECORD_COLUMNS]
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        order_free_sum(F.xxhash64(F.lit(1), *cols)).alias("__h1"),
        order_free_sum(F.xxhash64(F.lit(2), *cols)).alias("__h2"),
    )


def redelivered(raw: DataFrame, landing: DataFrame) -> DataFrame:
    """Files whose record multiset equals an earlier file's, with the original."""
    prints = file_fingerprints(raw)
    files = landing.select(F.col("file_path").alias("source_file"), "landed_at")
    df = prints.join(files, "source_file")
    group = Window.partitionBy("n_rows", "__h1", "__h2").orderBy("landed_at", "source_file")
    ranked = df.select(
        "*",
        F.first("source_file").over(group).alias("original_path"),
        F.first("landed_at").over(group).alias("__orig_landed"),
        F.row_number().over(group).alias("__pos"),
    )
    return ranked.where(F.col("__pos") > 1).select(
        F.col("source_file").alias("file_path"),
        "original_path",
        "n_rows",
        hours_between("__orig_landed", "landed_at").alias("delay_hours"),
    )
