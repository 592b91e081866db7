"""Find credentials in texts through an inverted index of character trigrams.

Every text that matches a rule must hold certain literal strings, hence their
trigrams. A Boolean query over trigrams is derived from each rule's pattern; the
index lists the documents of every trigram that occurs in a query, the lists are
intersected, and only the candidates are searched with the pattern. Patterns
without such literals are run over every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from re import _parser as pattern_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.columns import let, sums_before
from hirelake.llm.staging import small, write_once


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds matches, leftmost first and without overlap; those whose
    ``group`` has fewer than ``at_least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    at_least: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        at_least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", at_least=20),
    # Matches are whole runs, so the length can stand in the pattern.
    Rule("hex", r"[0-9a-f]{24,}"),
)
EXTRA_RULES = (
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
)

#: Most strings that a part of a pattern may stand for before it counts as free text.
MOST_STRINGS = 64


def _strings(nodes: Sequence) -> list[set[str] | None]:
    """For each part of a parsed pattern, all strings it can match, or None if too many."""
    found: list[set[str] | None] = []
    for kind, value in nodes:
        name = str(kind)
        options: set[str] | None = None
        if name == "LITERAL":
            options = {chr(value)}
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            options = {chr(v) for _, v in value}
        elif name == "SUBPATTERN":
            options = _joined(_strings(value[-1]))
        elif name == "BRANCH":
            branches = [_joined(_strings(branch)) for branch in value[1]]
            options = None if None in branches else set().union(*branches)
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            once = _joined(_strings(value[2]))
            options = None if once is None else once | {""}
        found.append(options if options is None or len(options) <= MOST_STRINGS else None)
    return found


def _joined(parts: list[set[str] | None]) -> set[str] | None:
    """All strings of a whole sequence of parts, or None if any part is free text."""
    if None in parts:
        return None
    strings = {""}
    for part in parts:
        strings = {a + b for a, b in product(strings, part)}
        if len(strings) > MOST_STRINGS:
            return None
    return strings


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Trigrams that a text must hold to match ``pattern``, in lower case.

    The outer list is a conjunction, each inner list a disjunction of sets of
    trigrams that must all be there. An empty query means that any text may match.
    """
    query, run = [], {""}

    def close() -> None:
        if all(len(s) >= 3 for s in run):
            choices = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run}
            # A choice that asks for more than another one adds nothing.
            query.append(sorted((c for c in choices if not any(other < c for other in choices)), key=sorted))

    for part in [*_strings(pattern_parser.parse(pattern)), None]:
        joined = None if part is None else {a + b.lower() for a, b in product(run, part)}
        if joined is None or len(joined) > MOST_STRINGS:
            close()
            run = {""} if part is None else {s.lower() for s in part}
        else:
            run = joined
    return query


def trigram_index(texts: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Postings (``trigram``, ``id``) of the given trigrams over lower-cased texts."""
    lowered = texts.select("id", F.lower("text").alias("lowered"))
    held = F.filter(F.array(*[F.lit(t) for t in trigrams]), lambda t: F.contains(F.col("lowered"), t))
    return lowered.select("id", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, list[list[frozenset[str]]]]) -> DataFrame:
    """Ids whose postings satisfy a query, with the ``kinds`` of the rules they may match."""
    spark = index.sparkSession
    parts = [
        (kind, clause, choice, trigram, len(grams))
        for kind, query in queries.items()
        for clause, choices in enumerate(query)
        for choice, grams in enumerate(choices)
        for trigram in sorted(grams)
    ]
    wanted = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("kind", "clause", "choice", "gram", "needs"), p)]) for p in parts])
    # As many rows as the rules have trigrams.
    table = F.broadcast(spark.range(1).select(F.inline(wanted)))
    clauses = spark.range(1).select(
        F.inline(F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(len(q)).alias("clauses")) for k, q in queries.items()]))
    )
    met = (
        index.join(table, index["trigram"] == table["gram"])
        .groupBy("id", "kind", "clause", "choice")
        .agg(F.count(F.lit(1)).alias("n"), F.first("needs").alias("needs"))
        .where(F.col("n") >= F.col("needs"))
        .groupBy("id", "kind")
        .agg(F.countDistinct("clause").alias("met"))
    )
    return (
        met.join(F.broadcast(clauses), "kind")
        .where(F.col("met") == F.col("clauses"))
        .groupBy("id")
        .agg(F.collect_list("kind").alias("kinds"))
    )


def match_spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of a rule's matches in code points, from the lengths of the matches and of the texts between them."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    parts = {"gaps": F.split(text, rule.pattern, -1), "own": matches, "judged": judged}
    lengths = F.struct(*[F.transform(part, F.length).alias(name) for name, part in parts.items()])

    def spans(found: Column) -> Column:
        def span(before: Column, own: Column, i: Column) -> Column:
            start = before + F.get(found["gaps"], i)
            return F.struct(
                start.alias("start"),
                F.lit(order).alias("order"),
                (start + own).alias("end"),
                F.lit(rule.kind).alias("kind"),
                F.get(found["judged"], i).alias("n"),
            )

        # The text after the last match has no match of its own.
        steps = F.zip_with(found["gaps"], found["own"], lambda gap, own: gap + F.coalesce(own, F.lit(0)))
        return let(sums_before(steps), lambda before: F.transform(found["own"], lambda own, i: span(F.get(before, i), own, i)))

    return F.filter(let(lengths, spans), lambda s: s["n"] >= rule.at_least)


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + EXTRA_RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All matches of ``rules`` in every whole text.

    Output, one row per input row: ``id`` and ``spans``, an array of (start,
    order, end, kind, n) by start, then by the order of ``rules``; ``end`` is
    exclusive and positions count code points. Null and empty texts have no
    spans, rows that repeat an id are searched each, an empty table gives no
    rows, and other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    trigrams = sorted({t for query in queries.values() for choices in query for grams in choices for t in grams})
    index = write_once(trigram_index(texts, trigrams), "trigram-index")
    found = write_once(candidates(index, queries), "secret-candidates").withColumnRenamed("id", "candidate")
    joined = texts.join(small(found), F.col("id").eqNullSafe(F.col("candidate")), "left")
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,n:int>>")
    spans = []
    for order, rule in enumerate(rules):
        may_match = F.array_contains("kinds", rule.kind) if rule.kind in queries else F.col("text").rlike(rule.pattern)
        spans.append(F.when(may_match, match_spans(F.col("text"), rule, order)).otherwise(none))
    return joined.select("id", F.sort_array(F.concat(*spans)).alias("spans"))


def of_kinds(spans: Column, kinds: Sequence[str]) -> Column:
    """The spans of the given kinds."""
    return F.filter(spans, lambda s: s["kind"].isin(list(kinds)))


def written_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
