"""Licence texts and notices recognised by the digest of their canonical form.

Two wordings have the same canonical form if they differ only in case,
punctuation, white space, copyright lines or equivalent spellings.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spellings that count as the same word.
EQUIVALENT = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense", "sub license": "sublicense",
    "organisation": "organization", "organisations": "organizations", "authorised": "authorized", "authorisation": "authorization",
    "favour": "favor", "honour": "honor", "programme": "program", "recognised": "recognized", "realise": "realize",
    "analogue": "analog", "artefact": "artifact", "judgement": "judgment", "labour": "labor", "centre": "center",
    "copyright owner": "copyright holder", "copyright owners": "copyright holders", "https": "http", "non commercial": "noncommercial",
}
_PERMISSION = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED '
    "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR "
    "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, "
    "NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
# Headings that short licences are often given.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License"],
}
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def long_licences() -> list[tuple[str, str]]:
    """Licence and wording of each file in ``wordings``, in the forms in which it is handed on.

    These are the whole file, the file without list numbers, with its blank
    copyright line filled in, and without what follows the terms.
    """
    out = []
    for file in sorted(files("stratus.llm").joinpath("wordings").iterdir(), key=lambda f: f.name):
        text = file.read_text("utf-8")
        terms, end, _ = text.partition(END_OF_TERMS)
        forms = [text, re.sub(r"(?m)^\s*\d\. ", "", text), re.sub(r"(?m)^\s*Copyright \[yyyy\].*$", "", text), terms, terms + end]
        out += [(file.name.removesuffix(".txt"), form) for form in dict.fromkeys(forms)]
    return out


# Licence and one wording each: whole licences, then the notices that refer to one.
KNOWN = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR
ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", f"{_PERMISSION}, provided that the above copyright notice and this permission notice appear in all copies.\n{_ISC_DISCLAIMER}"),
    ("0BSD", f"{_PERMISSION}.\n{_ISC_DISCLAIMER}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((f"CC-{kind.replace(' ', '-')}-4.0".replace("CC-CC", "CC"), f"Licensed under CC {kind} 4.0.") for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")),
    *((name, f"SPDX-License-Identifier: {name}") for name in ("MIT", "ISC", "0BSD", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "GPL-2.0-only", "GPL-3.0-only")),
]
KNOWN += long_licences()
KNOWN += [(name, f"{title}\n{text}") for name, text in KNOWN if len(text) > 500 for title in TITLES.get(name, [])]


def canonical(line: Column) -> Column:
    """One line in canonical form; a copyright line becomes empty."""
    words = F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}©]+", " "))
    out = F.concat(F.lit(" "), words, F.lit(" "))
    for spelling, same in EQUIVALENT.items():
        out = F.replace(out, F.lit(f" {spelling} "), F.lit(f" {same} "))
    return F.when(words.rlike(r"^(©|copyright (c |©|\d|by )|c \d{4} |all rights reserved$)"), "").otherwise(F.trim(out))


def joined(lines: Column) -> Column:
    """Canonical lines as one text; spellings of two words may span a line's end."""
    out = F.array_join(F.filter(lines, lambda x: x != ""), " ")
    for spelling, same in EQUIVALENT.items():
        if " " in spelling:
            out = F.replace(out, F.lit(f" {spelling} "), F.lit(f" {same} "))
    return out


def known_digests(licences: DataFrame) -> DataFrame:
    """``licence``, ``digest`` and canonical length of each wording in ``licences`` (``licence``, ``text``)."""
    whole = joined(F.transform(F.split("text", "\n"), canonical))
    return licences.withColumn("whole", whole).where("whole <> ''").groupBy(F.sha2("whole", 256).alias("digest"), F.length("whole").alias("size")).agg(F.min("licence").alias("licence"))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", known: list[tuple[str, str]] | None = None) -> DataFrame:
    """Licences that a document consists of or names in a line of its own.

    Returns every row's ``id`` with ``whole_text`` (the licence its entire text
    is, else null), ``notices`` (sorted licences of its lines, maybe empty) and
    ``n_notices`` (lines found).  Null and empty texts have none.  A repeated row
    counts its own lines; other columns are ignored.  ``known`` is a short list
    of wordings, so its digests go to every task.
    """
    wordings = known_digests(docs.sparkSession.createDataFrame(KNOWN if known is None else known, "licence string, text string"))
    names = {(r["size"], r["digest"]): r["licence"] for r in wordings.collect()}
    sizes = sorted({size for size, _ in names})
    digests = F.create_map(*(F.lit(x) for (_, digest), licence in sorted(names.items()) for x in (digest, licence)))

    def licence_of(text: Column) -> Column:
        # Only a text of a known length is digested.
        return F.when(F.length(text).isin(sizes), F.try_element_at(digests, F.sha2(text, 256)))

    lines = F.filter(F.transform(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n"), canonical), lambda x: x != "")
    out = docs.select(F.col(id_col).alias("id"), lines.alias("lines"))
    found = F.filter(F.transform("lines", licence_of), lambda x: x.isNotNull())
    out = out.select("id", joined(F.col("lines")).alias("whole"), found.alias("found"))
    out = out.select("id", "found", F.when(F.length("whole").isin(sizes), F.sha2("whole", 256)).alias("digest"))
    whole = docs.sparkSession.createDataFrame([(digest, licence) for (_, digest), licence in names.items()], "digest string, whole_text string")
    return out.join(F.broadcast(whole), "digest", "left").select("id", "whole_text", F.array_sort(F.array_distinct("found")).alias("notices"), F.size("found").alias("n_notices"))
