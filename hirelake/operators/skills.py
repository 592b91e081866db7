"""Skill mentions from a vocabulary table of phrases.

The vocabulary (``skill_terms``) is a small, fixed table: one row per phrase
with its skill, match kind (substring or whole word) and case rule. It is read
once on the driver, with its size checked, and turned into one boolean
expression per skill; a posting's mentions are then plain column expressions
evaluated in the scan, so the postings are never joined or exploded against
the vocabulary.

Reports over skills aggregate conditional counts per skill in a single pass
and unpivot the result, which keeps every shuffle at one row per group per
task and never builds posting x skill pairs.
"""

from __future__ import annotations

from collections import OrderedDict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions import text

MAX_VOCABULARY = 2000


@dataclass(frozen=True)
class SkillVocabulary:
    """Skills in code-point order, each with its (phrase, kind, case) terms."""

    terms: "OrderedDict[str, list[tuple[str, str, bool]]]"

    @property
    def skills(self) -> list[str]:
        return list(self.terms)

    def mention(self, skill: str, description: Column | str, lowered: Column | None = None) -> Column:
        """True when the description mentions ``skill``; false for null text.

        ``lowered`` may carry the description already lower-cased, so that a
        caller testing many skills lower-cases each text only once.
        """
        desc = F.col(description) if isinstance(description, str) else description
        lowered = F.lower(desc) if lowered is None else lowered
        hits = []
        groups: dict[tuple[str, bool], list[str]] = {}
        for phrase, kind, case_sensitive in self.terms[skill]:
            key = (kind, case_sensitive)
            groups.setdefault(key, []).append(phrase if case_sensitive else phrase.lower())
        for (kind, case_sensitive), phrases in groups.items():
            source = desc if case_sensitive else lowered
            if kind == "word":
                hits.append(text.contains_word(source, phrases))
            else:
                hits.append(text.contains_any(source, phrases))
        out = hits[0]
        for h in hits[1:]:
            out = out | h
        return F.coalesce(out, F.lit(False))

    def with_mention_flags(self, df: DataFrame, description: str, prefix: str = "__m_") -> DataFrame:
        """Add one boolean column ``<prefix><i>`` per skill ``i``.

        The description is lower-cased once per row in its own projection
        (Spark keeps a non-trivial expression used many times in a separate
        projection rather than inlining it), and every skill test reads it.
        """
        lowered = f"{prefix}lowered"
        staged = df.withColumn(lowered, F.lower(F.col(description)))
        flags = [
            self.mention(s, description, F.col(lowered)).alias(f"{prefix}{i}")
            for i, s in enumerate(self.skills)
        ]
        return staged.select(*df.columns, *flags)

    def flag(self, i: int, prefix: str = "__m_") -> Column:
        """The flag column of skill ``i`` added by :meth:`with_mention_flags`."""
        return F.col(f"{prefix}{i}")

    def mentioned_skills(self, description: Column | str) -> Column:
        """Array of the skills the description mentions, in vocabulary order."""
        desc = F.col(description) if isinstance(description, str) else description
        lowered = F.lower(desc)
        flags = [F.when(self.mention(s, desc, lowered), F.lit(s)) for s in self.skills]
        # Unlike filter(), array_except() is compiled, so Spark lower-cases the description once for all skills.
        return F.array_except(F.array(*flags), F.array(F.lit(None).cast("string")))


def load_vocabulary(terms: DataFrame) -> SkillVocabulary:
    """Read the phrase table on the driver, refusing one above ``MAX_VOCABULARY``."""
    rows = (
        terms.select("skill", "phrase", "match_kind", "case_sensitive")
        .limit(MAX_VOCABULARY + 1)
        .collect()
    )
    if len(rows) > MAX_VOCABULARY:
        raise ValueError(f"skill vocabulary has more than {MAX_VOCABULARY} phrases")
    grouped: "OrderedDict[str, list[tuple[str, str, bool]]]" = OrderedDict()
    for r in sorted(rows, key=lambda r: (r["skill"], r["phrase"])):
        grouped.setdefault(r["skill"], []).append(
            (r["phrase"], r["match_kind"], bool(r["case_sensitive"]))
        )
    return SkillVocabulary(grouped)


def unpivot_skills(df: DataFrame, vocab: SkillVocabulary, keys: list[str], fields: list[str], prefix: str) -> DataFrame:
    """Turn ``<field><prefix><i>`` columns into one row per skill.

    ``df`` holds, for skill ``i`` and each field ``f``, a column named
    ``f + prefix + str(i)``; the output has ``keys``, ``skill`` and ``fields``.
    """
    entries = [
        F.struct(F.lit(s).alias("skill"), *[F.col(f"{f}{prefix}{i}").alias(f) for f in fields])
        for i, s in enumerate(vocab.skills)
    ]
    return df.select(*keys, F.explode(F.array(*entries)).alias("__e")).select(
        *keys, "__e.skill", *[f"__e.{f}" for f in fields]
    )
