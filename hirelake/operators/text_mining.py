"""Word statistics, heavy hitters and near-duplicate detection over text columns.

Everything here is expressed with built-in column functions except the
heavy-hitter summary, which needs per-partition state and runs as an
Arrow-batched ``mapInPandas`` step. Each operator shuffles once per
aggregation level, always after a map-side combine:

* word counts emit (token, occurrences, 1) per distinct token of a text, so a
  token used everywhere is pre-summed inside every task;
* the heavy-hitter summary holds at most ``capacity`` counters per task, so its
  shuffle is bounded by ``partitions x capacity`` rows whatever the text size;
* MinHash near-duplicate search collapses identical shingle sets first, so a
  posting copied thousands of times costs one signature, and the only pairs
  materialised are LSH candidates and the pairs the result must list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions import text
from hirelake.sources.workspace import shared_root


def token_counts(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Per ``keys`` and token: total occurrences and number of rows using it.

    Every row emits (token, 1, 0) per occurrence and (token, 0, 1) per
    distinct token; one aggregation then sums both, combined map-side.
    """
    toks = F.col("__toks")
    entries = F.concat(
        F.transform(toks, lambda t: F.struct(t.alias("token"), F.lit(1).alias("occ"), F.lit(0).alias("used"))),
        F.transform(
            F.array_distinct(toks),
            lambda t: F.struct(t.alias("token"), F.lit(0).alias("occ"), F.lit(1).alias("used")),
        ),
    )
    exploded = df.select(*keys, text.tokens(column).alias("__toks")).select(*keys, F.inline(entries))
    return exploded.groupBy(*keys, "token").agg(
        F.sum("occ").cast("bigint").alias("n_occurrences"),
        F.sum("used").cast("bigint").alias("n_rows"),
    )


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group under ``order``, numbered 1..k.

    ``row_number() <= k`` lets Spark plan a partial per-task top-k before the
    shuffle, so a group holding most of the rows sends only k rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def tfidf_by_group(df: DataFrame, group: str, column: str, k: int = 10) -> DataFrame:
    """The ``k`` tokens with the highest positive TF-IDF per value of ``group``.

    All rows of one group form one document: tf = occurrences of the token in
    the group / all token occurrences of the group; idf = ln(N / groups
    containing the token), N = number of groups present. Ties go to the
    smaller token.
    """
    # The counts feed three aggregates; written once to the session's shared
    # checkpoint folder, the text is tokenised in one pass, not three.
    shared_root(df.sparkSession)
    counts = token_counts(df, column, [group]).select(group, "token", "n_occurrences").checkpoint(eager=True)
    per_group = counts.groupBy(group).agg(F.sum("n_occurrences").alias("__total"))
    # The number of groups is one scalar; the per-group totals are joined as
    # any table, broadcast by Spark only when its size estimate is small.
    n_groups = per_group.count()
    spread = counts.groupBy("token").agg(F.count(F.lit(1)).alias("__df"))
    scored = (
        counts.join(spread, "token")
        .join(per_group, group)
        .select(
            group,
            "token",
            (
                (F.col("n_occurrences") / F.col("__total"))
                * F.log(F.lit(float(n_groups)) / F.col("__df"))
            ).alias("score"),
        )
        .where(F.col("score") > 0)
    )
    top = top_per_group(scored, [group], [F.col("score").desc(), F.col("token")], k)
    return top.select(group, F.col("rank").cast("int"), "token", "score")


def bigrams(tokens: Column) -> Column:
    """Consecutive token pairs of an array, joined by one space.

    ``tokens`` should be a column reference; it is read three times.
    """
    n = F.size(tokens)
    return F.when(
        n >= 2,
        F.zip_with(F.slice(tokens, 1, n - 1), F.slice(tokens, 2, n - 1), lambda a, b: F.concat(a, F.lit(" "), b)),
    ).otherwise(F.array().cast("array<string>"))


def _misra_gries(capacity: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per-partition Misra-Gries summary with at most ``capacity`` counters.

    Each Arrow batch is counted exactly and merged into the running summary;
    whenever the merge holds more than ``capacity`` items, the
    (capacity+1)-th largest count is subtracted from all and non-positive
    counters are dropped. Counts are underestimates by at most
    items_seen / (capacity + 1).
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            items = batch["item"].dropna()
            if items.empty:
                continue
            merged = summary.add(items.value_counts(), fill_value=0)
            if len(merged) > capacity:
                cut = merged.nlargest(capacity + 1).iloc[-1]
                merged = merged[merged > cut] - cut
            summary = merged.astype("int64")
        yield pd.DataFrame({"item": summary.index.astype(str), "est_count": summary.to_numpy(dtype="int64")})

    return run


def heavy_hitters(items: DataFrame, column: str, k: int, epsilon: float = 0.0005) -> DataFrame:
    """Approximate ``k`` most frequent values of ``column`` in one pass.

    Each partition keeps a Misra-Gries summary of ``ceil(1/epsilon)``
    counters; summaries are summed by value in one small shuffle. Every
    estimate undercounts by at most ``epsilon * N`` (N = non-null values).
    """
    capacity = int(-(-1 // epsilon))
    summaries = items.select(F.col(column).alias("item")).mapInPandas(
        _misra_gries(capacity), "item string, est_count bigint"
    )
    merged = summaries.groupBy("item").agg(F.sum("est_count").alias("est_count"))
    return merged.orderBy(F.col("est_count").desc(), F.col("item")).limit(k)


def shingle_set(tokens: Column, width: int = 5) -> Column:
    """Sorted distinct 64-bit hashes of the ``width``-token windows; null when too short.

    ``tokens`` should be a column reference, not an expression: it is read
    once per window.
    """
    n = F.size(tokens)
    windows = F.transform(
        F.sequence(F.lit(0), n - width),
        lambda i: F.xxhash64(F.concat_ws(" ", *[F.get(tokens, i + k) for k in range(width)])),
    )
    return F.when(n >= width, F.sort_array(F.array_distinct(windows)))


def _seeded_hash(seed: int) -> Callable[[Column], Column]:
    return lambda x: F.xxhash64(x, F.lit(seed))


def minhash_signature(shingles: Column, n_hashes: int, first_seed: int = 0) -> Column:
    """MinHash signature: for each seed, the smallest seeded hash of the set."""
    seeds = range(first_seed, first_seed + n_hashes)
    return F.array(*[F.array_min(F.transform(shingles, _seeded_hash(s))) for s in seeds])


def band_buckets(sets: DataFrame, keys: Sequence[str], shingles: str, bands: int, rows: int) -> DataFrame:
    """``keys``, ``band`` and ``bucket`` of every set: one LSH bucket per band of ``rows`` MinHash values.

    ``keys`` must be unique and no set empty. The hashes are taken from exploded
    elements and reduced within each task, so only signatures are shuffled.
    """
    elements = sets.select(*keys, F.explode(shingles).alias("__x"))
    seeds = range(bands * rows)
    signatures = elements.groupBy(*keys).agg(*[F.min(_seeded_hash(s)(F.col("__x"))).alias(f"__{s}") for s in seeds])
    buckets = [
        F.struct(
            F.lit(b).alias("band"),
            F.xxhash64(F.lit(b), F.array(*[f"__{s}" for s in seeds[b * rows : (b + 1) * rows]])).alias("bucket"),
        )
        for b in range(bands)
    ]
    return signatures.select(*keys, F.inline(F.array(*buckets)))


def jaccard(a: Column, b: Column) -> Column:
    """Exact Jaccard similarity of two distinct-element arrays."""
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def near_duplicates(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    width: int = 5,
    bands: int = 8,
    rows: int = 4,
    threshold: float = 0.8,
) -> DataFrame:
    """Pairs of ids whose texts' ``width``-token shingle sets have Jaccard >= ``threshold``.

    Identical shingle sets are grouped first (one representative each); LSH
    over MinHash signatures (``bands`` x ``rows``) proposes candidate pairs of
    representatives, whose exact Jaccard is then computed. With 8 x 4, a pair
    at similarity 0.9 becomes a candidate with probability above 0.999.
    The per-set table is checkpointed once, since four later steps read it.
    Output: ``<id_col>_a < <id_col>_b`` and their exact similarity.
    """
    sets = (
        docs.select(F.col(id_col).alias("id"), text.tokens(text_col).alias("toks"))
        .select("id", shingle_set(F.col("toks"), width).alias("sh"))
        .where(F.col("sh").isNotNull())
    )
    # A ~96-bit fingerprint names each distinct set; its members share it.
    fingerprint = F.struct(F.xxhash64("sh").alias("h1"), F.hash("sh").alias("h2"), F.size("sh").alias("n"))
    sets = sets.withColumn("fp", fingerprint).checkpoint(eager=True)
    reps = sets.groupBy("fp").agg(F.min("id").alias("set_id"), F.first("sh").alias("sh")).checkpoint(eager=True)
    member_of = sets.select("fp", "id").join(reps.select("fp", "set_id"), "fp").select("set_id", "id")

    buckets = band_buckets(reps, ["fp", "set_id"], "sh", bands, rows).drop("fp").checkpoint(eager=True)
    left = buckets.select(F.col("set_id").alias("set_a"), "band", "bucket")
    right = buckets.select(F.col("set_id").alias("set_b"), "band", "bucket")
    candidates = (
        left.join(right, ["band", "bucket"]).where(F.col("set_a") < F.col("set_b")).select("set_a", "set_b").distinct()
    )
    sh_a = reps.select(F.col("set_id").alias("set_a"), F.col("sh").alias("sh_a"))
    sh_b = reps.select(F.col("set_id").alias("set_b"), F.col("sh").alias("sh_b"))
    similar = (
        candidates.join(sh_a, "set_a")
        .join(sh_b, "set_b")
        .select("set_a", "set_b", jaccard(F.col("sh_a"), F.col("sh_b")).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    ma = member_of.select(F.col("set_id").alias("set_a"), F.col("id").alias("x"))
    mb = member_of.select(F.col("set_id").alias("set_b"), F.col("id").alias("y"))
    across = similar.join(ma, "set_a").join(mb, "set_b").select("x", "y", "similarity")
    within = (
        ma.join(mb, F.col("set_a") == F.col("set_b"))
        .where(F.col("x") < F.col("y"))
        .select("x", "y", F.lit(1.0).alias("similarity"))
    )
    pairs = across.unionByName(within)
    return pairs.select(
        F.least("x", "y").alias(f"{id_col}_a"),
        F.greatest("x", "y").alias(f"{id_col}_b"),
        F.col("similarity").cast("double"),
    )
