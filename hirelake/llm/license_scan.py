"""Recognise licence texts by the digest of their canonical form.

A text and the known licences are normalised alike: lower case, no copyright
lines, no punctuation, one space between words, one spelling for words that
have several. Texts whose canonical forms have equal digests carry the same
licence, so recognising them is one hash join. A document is looked up as a
whole, by each of its lines as a whole, which finds notices inside it, and by
every passage that opens like a known text and is as long, which finds full
texts inside it however their lines are broken.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

#: Spellings and phrasings that licence texts use alike, first form kept.
SAME_WORDS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "copyright holder": "copyright owner",
    "copyright holders": "copyright owners",
    "acknowledgement": "acknowledgment",
    "favour": "favor",
    "wilful": "willful",
    "fulfil": "fulfill",
    "v2": "version 2",
    "v3": "version 3",
    "https": "http",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _bsd(title: str, terms: str) -> list[str]:
    """``terms`` with numbers or bullets, alone and below the lines that usually stand above them."""
    heads = ("", "All rights reserved.\n\n", f"{title}\n\n", f"{title}\n\nAll rights reserved.\n\n")
    return [head + body for body in (terms, re.sub(r"(?m)^[0-9]\. ", "* ", terms)) for head in heads]


def _stored(name: str) -> list[str]:
    """The full text kept for a licence, and the parts of it that are also passed on alone."""
    text = (files("hirelake.llm") / "licenses" / f"{name}.txt").read_text("utf-8")
    # Ruled lines set the terms apart from a title and from remarks about them.
    parts = [text, max(re.split(r"\n=+\n", text), key=len)]
    # What follows the terms explains how to apply them.
    if ended := re.search(r"(?s).*?(TERMS AND CONDITIONS.*?END OF TERMS AND CONDITIONS)", text):
        parts += [ended[0], ended[1]]
    # The publisher's address above this sentence has changed over the years.
    if headed := re.search(r"(?s)changing it is not allowed\.(.*)", text):
        parts.append(headed[1])
    return list(dict.fromkeys(parts))


#: Licence identifiers with the full texts and the notices that grant them.
KNOWN_LICENSES: dict[str, Sequence[str]] = {
    "MIT": (
        _MIT,
        f"MIT License\n\n{_MIT}",
        f"The MIT License\n\n{_MIT}",
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
    ),
    "ISC": (_ISC, f"ISC License\n\n{_ISC}", "Licensed under the ISC License.", "SPDX-License-Identifier: ISC"),
    "Apache-2.0": (
        *_stored("Apache-2.0"),
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD-2-Clause": (
        *_bsd("BSD 2-Clause License", _BSD_CONDITIONS + _BSD_DISCLAIMER),
        "Licensed under the BSD 2-Clause License.",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "BSD-3-Clause": (
        *_bsd("BSD 3-Clause License", _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER),
        "Licensed under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "GPL-2.0-only": (
        *_stored("GPL-2.0-only"),
        "This work is licensed under the GNU General Public License, version 2.",
        "SPDX-License-Identifier: GPL-2.0-only",
    ),
    "GPL-3.0-only": (
        *_stored("GPL-3.0-only"),
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-only",
    ),
    "LGPL-2.1-only": (
        *_stored("LGPL-2.1-only"),
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "SPDX-License-Identifier: LGPL-2.1-only",
    ),
    "LGPL-3.0-only": (
        *_stored("LGPL-3.0-only"),
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "SPDX-License-Identifier: LGPL-3.0-only",
    ),
    "MPL-2.0": (
        *_stored("MPL-2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "SPDX-License-Identifier: CC-BY-4.0"),
    "CC-BY-SA-4.0": (
        *_stored("CC-BY-SA-4.0"),
        "Licensed under CC BY-SA 4.0.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "SPDX-License-Identifier: CC-BY-NC-4.0"),
    "CC0-1.0": (
        *_stored("CC0-1.0"),
        "Dedicated to the public domain under CC0 1.0.",
        "SPDX-License-Identifier: CC0-1.0",
    ),
}

#: Words by which a passage is first recognised; more if they occur again in its text.
OPENING_WORDS = 12


def canonical(text: Column) -> Column:
    """The form in which licence texts are compared; empty if nothing is left."""
    lowered = F.lower(text)
    # A copyright line names owners and years, not terms.
    terms = F.when(
        F.contains(lowered, F.lit("copyright")),
        F.regexp_replace(lowered, r"(?m)^[ \t]*copyright[ \t]+(?:\(c\)|©|[0-9])[^\n]*$", ""),
    ).otherwise(lowered)
    words = F.concat(F.lit(" "), F.regexp_replace(terms, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    same = reduce(lambda t, pair: F.replace(t, F.lit(f" {pair[0]} "), F.lit(f" {pair[1]} ")), SAME_WORDS.items(), words)
    return F.trim(same)


def known_forms(spark: SparkSession, known: Mapping[str, Sequence[str]]) -> list[Row]:
    """``license``, canonical ``form`` and ``has_lines`` (more than one line) of every known text."""
    listed = [
        F.struct(F.lit(name).alias("license"), F.lit(text).alias("text"), F.lit("\n" in text.strip()).alias("has_lines"))
        for name, texts in known.items()
        for text in texts
    ]
    forms = spark.range(1).select(F.inline(F.array(*listed))).select("license", canonical(F.col("text")).alias("form"), "has_lines")
    return [row for row in forms.collect() if row["form"]]


def license_digests(spark: SparkSession, forms: Sequence[Row]) -> DataFrame:
    """``digest`` and ``license`` of every known text."""
    listed = [
        F.struct(F.lit(hashlib.sha256(row["form"].encode()).hexdigest()).alias("digest"), F.lit(row["license"]).alias("license"))
        for row in forms
    ]
    return spark.range(1).select(F.inline(F.array(*listed))).groupBy("digest").agg(F.min("license").alias("license"))


def passage_openings(forms: Sequence[Row]) -> dict[str, set[int]]:
    """First words of the known texts of several lines, with the lengths of the texts that begin so.

    An opening occurs once in its text, so each passage ends before the next one
    opens. A text that holds another of the same licence is left to that one.
    """
    passages = {(row["license"], f" {row['form']} ") for row in forms if row["has_lines"]}
    openings = defaultdict(set)
    for name, form in passages:
        if any(name == other and form != part and part in form for other, part in passages):
            continue
        words = form.split()
        starts = (" ".join(words[:n]) for n in range(min(OPENING_WORDS, len(words)), len(words) + 1))
        openings[next(start for start in starts if form.count(f" {start} ") == 1)].add(len(form) - 2)
    return dict(openings)


def _passages(form: Column, openings: Mapping[str, set[int]]) -> Column:
    """Every part of ``form`` that opens like a known text, cut to the length of that text."""
    none = F.array().cast("array<string>")

    def opened_by(opening: str, lengths: set[int]) -> Column:
        # Canonical forms hold letters, digits and spaces only, so they are patterns of themselves.
        after = F.split(F.concat(F.lit(" "), form, F.lit(" ")), f" {opening}(?= )")
        # One more character tells whether the last word ends there.
        cut = lambda rest: F.array(
            *[F.rtrim(F.substring(F.concat(F.lit(opening), rest, F.lit(" ")), 1, length + 1)) for length in sorted(lengths)]
        )
        return F.when(F.contains(form, F.lit(opening)), F.flatten(F.transform(F.slice(after, 2, F.size(after)), cut))).otherwise(none)

    return F.concat(none, *[opened_by(*item) for item in sorted(openings.items())])


def find_licenses(
    docs: DataFrame,
    known: Mapping[str, Sequence[str]] = KNOWN_LICENSES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Known licences that each document carries.

    Output, one row per input row: ``id``, ``document_license`` (the licence
    that the whole text is, or null), ``licenses`` (sorted, without repeats,
    those of single lines and of passages included) and ``n_notices`` (lines
    that are a notice).
    Null and empty texts carry none, rows that repeat an id share what any of
    them carries, and an empty table gives no rows. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    whole = F.array(F.struct(F.lit("text").alias("part"), F.col("text").alias("unit")))
    lines = F.transform(F.split("text", "\n"), lambda line: F.struct(F.lit("line").alias("part"), line.alias("unit")))
    units = texts.select("id", F.inline(F.concat(whole, lines))).select("id", "part", canonical(F.col("unit")).alias("form"))
    forms = known_forms(docs.sparkSession, known)
    inside = F.when(F.col("part") == "text", _passages(F.col("form"), passage_openings(forms)))
    passages = F.transform(inside, lambda passage: F.struct(F.lit("passage").alias("part"), passage.alias("form")))
    itself = F.array(F.struct("part", "form"))
    candidates = units.select("id", F.inline(F.when(passages.isNull(), itself).otherwise(F.concat(itself, passages))))
    # As many rows as there are known texts.
    digests = F.broadcast(license_digests(docs.sparkSession, forms))
    found = (
        candidates.select("id", "part", F.sha2("form", 256).alias("digest"))
        .join(digests, "digest")
        .groupBy(F.col("id").alias("carrier"))
        .agg(
            F.min(F.when(F.col("part") == "text", F.col("license"))).alias("document_license"),
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.count_if(F.col("part") == "line").alias("n_notices"),
        )
    )
    return texts.select("id").join(found, F.col("id").eqNullSafe(F.col("carrier")), "left").select(
        "id",
        "document_license",
        F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
    )
