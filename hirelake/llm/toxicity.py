"""Score texts for toxicity by weak supervision.

Many weak voters each say "toxic" when a text holds their pattern: a lexicon of
insults, and word beginnings that labelled examples tie to toxic texts. No voter
is reliable alone. A generative model explains the votes on unlabelled texts by
a hidden class: it estimates how often each voter fires in either class and how
far voters fire together beyond what the class explains, so that voters which
repeat each other are not counted twice. Its posterior is the training label of
a linear classifier over how often the patterns occur, which scores every text.

Voters, model and classifier are fitted on bounded samples; their size is a
parameter. Scoring reads every whole text once, without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.staging import without_ids, write_once

#: Insults in English; a word counts wherever it stands alone.
LEXICON = tuple(
    "clown coward creep disgusting dumb fool garbage idiot imbecile jerk liar loser "
    "moron pathetic scum stupid trash ugly vermin worthless".split()
)

WORDS = re.compile(r"[^\W\d_]+")
#: Lengths of word beginnings that may become voters. A trailing * marks them.
STEMS = (4, 5, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """Patterns that vote and the linear classifier over their counts."""

    patterns: tuple[str, ...]
    weights: np.ndarray
    bias: float


def word_patterns(word: str) -> list[str]:
    """All patterns that ``word`` can match: itself and its beginnings."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


class _Matcher(dict):
    """From a word to the numbers of the patterns it matches; remembers words it has seen."""

    MOST_WORDS = 300_000

    def __init__(self, patterns: Sequence[str]) -> None:
        self.number = {pattern: i for i, pattern in enumerate(patterns)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        hits = tuple(self.number[p] for p in word_patterns(word) if p in self.number)
        if len(self) < self.MOST_WORDS:
            self[word] = hits
        return hits


def pattern_counts(text: str | None, matcher: _Matcher) -> Counter:
    """How often each pattern occurs in the whole text."""
    counts: Counter = Counter()
    for hits in map(matcher.__getitem__, WORDS.findall((text or "").lower())):
        if hits:
            counts.update(hits)
    return counts


def _count_patterns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per batch: number of toxic and of other texts that hold each pattern."""
    for batch in batches:
        toxic, other = Counter(), Counter()
        for text, is_toxic in zip(batch["text"], batch["toxic"]):
            words = set(WORDS.findall((text or "").lower()))
            (toxic if is_toxic else other).update({p for word in words for p in word_patterns(word)})
        patterns = list(toxic | other)
        yield pd.DataFrame(
            {"pattern": patterns, "in_toxic": [toxic[p] for p in patterns], "in_other": [other[p] for p in patterns]}
        )


def sample_by_id(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """About ``most`` rows at most, chosen by a hash of the id; all of them if there are fewer."""
    share = min(1.0, most / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1_000_000)) < share * 1_000_000)


def find_voters(labelled: DataFrame, most: int, evidence: float = 8.0) -> pd.DataFrame:
    """Patterns that mark toxic texts, with the numbers of labelled texts that hold them.

    ``labelled`` has ``text`` and ``toxic``. The insults of the lexicon come
    first, then the patterns whose texts are toxic far more often than others. The
    evidence for that is a log-likelihood ratio; among many thousand patterns,
    chance alone hardly reaches its threshold. A pattern is left out if a shorter
    beginning of it is a voter already.
    """
    n = labelled.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other")).first()
    counted = write_once(
        labelled.mapInPandas(_count_patterns, "pattern string, in_toxic bigint, in_other bigint")
        .groupBy("pattern")
        .agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_other").alias("in_other"))
        .where((F.col("in_toxic") > 1) | F.col("pattern").isin(list(LEXICON))),
        "word-patterns",
    )
    base = n["toxic"] / max(n["toxic"] + n["other"], 1)
    share = F.col("in_toxic") / (F.col("in_toxic") + F.col("in_other"))
    ratio = F.col("in_toxic") * F.log(share / base) + F.when(
        F.col("in_other") > 0, F.col("in_other") * F.log((1 - share) / (1 - base))
    ).otherwise(0.0)
    telling = counted.withColumn("ratio", ratio).where((share > (1 + base) / 2) & (F.col("ratio") > evidence))
    ranked = telling.orderBy(F.col("ratio").desc(), "pattern").limit(20 * most).toPandas()
    chosen = {word: (0, 0) for word in LEXICON}
    chosen |= {r.pattern: (r.in_toxic, r.in_other) for r in counted.where(F.col("pattern").isin(list(LEXICON))).collect()}
    for row in ranked.itertuples():
        if len(chosen) >= most + len(LEXICON):
            break
        word = row.pattern.rstrip("*")
        if not any(word[:length] + "*" in chosen for length in STEMS if length <= len(word)):
            chosen[row.pattern] = (row.in_toxic, row.in_other)
    voters = pd.DataFrame([(p, *c) for p, c in chosen.items()], columns=["pattern", "in_toxic", "in_other"])
    return voters.assign(n_toxic=n["toxic"], n_other=n["other"])


def posterior_labels(votes: np.ndarray, voters: pd.DataFrame, rounds: int = 15) -> np.ndarray:
    """Probability of the toxic class for each row of ``votes``, from a generative model.

    The hidden class has a prior and each voter a firing rate in either class,
    estimated by expectation maximisation that starts from, and keeps counting,
    the labelled texts. A voter that does not fire abstains; one more voter
    speaks when all others abstain. A voter's evidence is divided by its summed
    correlation with the voters that mostly fire together with it inside the
    classes, so k voters that always agree weigh as one.
    """
    votes = np.hstack([votes, votes.sum(axis=1, keepdims=True) == 0])
    # The last voter has no labelled counts; it starts from a weak guess.
    fired = np.stack([[*(voters["in_other"] + 0.05), 16.0], [*(voters["in_toxic"] + 0.5), 1.0]])
    seen = np.stack([[*(voters["n_other"] + 5.0), 20.0], [*(voters["n_toxic"] + 5.0), 20.0]])
    rates, prior = fired / seen, seen[1, 0] / seen[:, 0].sum()
    weight = np.ones(votes.shape[1])
    for _ in range(rounds):
        logit = np.log(prior / (1 - prior)) + votes @ (np.log(rates[1] / rates[0]) * weight)
        toxic = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        both = np.stack([1 - toxic, toxic])
        rates = (both @ votes + fired) / (both.sum(axis=1, keepdims=True) + seen)
        prior = (toxic.sum() + seen[1, 0]) / (len(toxic) + seen[:, 0].sum())
        left = votes - both.T @ rates
        spread = np.sqrt((left**2).sum(axis=0)) + 1e-9
        agree = (left.T @ left) / np.outer(spread, spread)
        agree[agree < 0.5] = 0
        np.fill_diagonal(agree, 1)
        weight = 1 / agree.sum(axis=0)
    return toxic


def fit_linear(features: np.ndarray, target: np.ndarray, ridge: float = 1.0, steps: int = 25) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on soft labels, by Newton's method."""
    x = np.hstack([features, np.ones((len(features), 1))]).astype(np.float64)
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - target) + penalty * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), gradient)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def _counts_of(patterns: Sequence[str]) -> Callable[[pd.Series], pd.Series]:
    """Column function: pattern numbers and their counts of a text, one after the other."""

    def run(texts: pd.Series) -> pd.Series:
        matcher = _Matcher(patterns)
        return pd.Series([[int(x) for pair in pattern_counts(t, matcher).items() for x in pair] for t in texts], dtype=object)

    return run


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    voters: int = 150,
    labelled_rows: int = 20_000,
    unlabelled_rows: int = 20_000,
) -> ToxicityModel:
    """Fit voters, label model and classifier.

    ``labels`` has ``id`` and ``toxic`` (0 or 1; null is ignored). At most about
    ``labelled_rows`` labelled and ``unlabelled_rows`` other texts are used,
    equal texts once. Without labels only the lexicon votes.
    """
    known = labels.where(F.col("toxic").isNotNull()).select(F.col("id").alias("__id"), (F.col("toxic") == 1).alias("__toxic"))
    sample = F.broadcast(write_once(sample_by_id(known, "__id", labelled_rows), "labelled-sample"))
    labelled = (
        docs.join(sample, docs[id_col] == sample["__id"])
        .select(F.col(text_col).alias("text"), F.col("__toxic").alias("toxic"))
        .dropDuplicates(["text"])
    )
    found = find_voters(write_once(labelled, "labelled-texts"), voters)
    patterns = tuple(found["pattern"])
    counts = F.pandas_udf(_counts_of(patterns), "array<int>")
    texts = sample_by_id(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", unlabelled_rows)
    rows = texts.dropDuplicates(["text"]).select(counts("text").alias("counts")).toPandas()["counts"]
    features = np.zeros((len(rows), len(patterns)))
    for row, pairs in enumerate(rows):
        features[row, np.asarray(pairs[::2], dtype=int)] = pairs[1::2]
    features = np.log1p(features)
    target = posterior_labels((features > 0).astype(float), found)
    weights, bias = fit_linear(features, target)
    return ToxicityModel(patterns, weights, bias)


def score_texts(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1) of every row, from its whole text alone.

    Null and empty texts get the score of a text without any pattern.
    """

    def score(texts: pd.Series) -> pd.Series:
        matcher = _Matcher(model.patterns)
        sums = [sum(model.weights[p] * np.log1p(n) for p, n in pattern_counts(t, matcher).items()) for t in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float) + model.bias, -30, 30))))

    return docs.select(F.col(id_col).alias("id"), F.pandas_udf(score, "double")(F.col(text_col)).alias("score"))


def training_labels(labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Labels of the three quarters of ids that models may learn from."""
    return labels.where(~held_out(F.col(id_col))).select(F.col(id_col).alias("id"), "toxic")


def held_out(key: Column) -> Column:
    """Whether a row belongs to the quarter of ids that is kept for evaluation."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def drop_toxic(
    docs: DataFrame, labels: DataFrame, threshold: float, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more, columns unchanged."""
    scores = score_texts(docs, fit_toxicity(docs, labels, id_col, text_col), id_col, text_col)
    return without_ids(docs, id_col, write_once(scores.where(F.col("score") >= threshold).select("id"), "toxic-ids"))
