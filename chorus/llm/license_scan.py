"""Finds known licence texts by the digest of their canonical form.

A text is put into canonical form (ASCII case, punctuation, copyright lines and
equivalent spellings no longer matter), hashed, and joined to the digests of
the known licences.  Whole documents are looked up, and each of their lines, as
a licence often stands as a notice of one line in another text.

Null and empty texts match nothing.  Rows that repeat a doc_id, or have none, give
one row with the licences of all.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm.tables import ascii_lower

# Spellings that licence matching treats as equal: (variant, canonical).
SPELLINGS = [
    ("licence", "license"), ("licences", "licenses"), ("licenced", "licensed"), ("sublicence", "sublicense"),
    ("acknowledgement", "acknowledgment"), ("analogue", "analog"), ("favour", "favor"), ("fulfil", "fulfill"),
    ("organisation", "organization"), ("per cent", "percent"),
    ("sub license", "sublicense"), ("non commercial", "noncommercial"), ("non infringement", "noninfringement"),
    ("copyright holder", "copyright owner"), ("copyright holders", "copyright owners"), ("https", "http"),
    ("59 temple place suite 330 boston ma 02111 1307", "51 franklin street fifth floor boston ma 02110 1301"),
]

# After these words a line that starts with "copyright" or "(c)" is part of the terms, not a copyright line.
PROSE = ("licen[cs]es?|holders?|owners?|notices?|laws?|lines?|interest|disclaimer|permission|statements?|conditions|treat(y|ies)|patent|trademark|"
         "on|also|means|like|and|or|in|you|under|representations|the licenses")

# Licence notices of one line: (SPDX identifier, text).
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    # The first line of the header that the licence recommends.
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
]

# More whole texts, one file each: the SPDX identifier, then "_" and a name for a further wording.
FOLDER = Path(__file__).parent / "licences"

# Titles in use besides those that the texts begin with.
TITLES = {
    "MIT": ["The MIT License (MIT)", "The MIT License", "MIT License (MIT)"],
    "ISC": ["The ISC License", "ISC License (ISC)"],
    "BSD-2-Clause": ["The BSD 2-Clause License", "The 2-Clause BSD License", "Simplified BSD License", "BSD License"],
    "BSD-3-Clause": ["The BSD 3-Clause License", "The 3-Clause BSD License", "New BSD License", "BSD License"],
}

# Short whole licence texts, without their copyright lines: (SPDX identifier, text).
TEXTS = [
    ("MIT", """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""),
    ("ISC", """ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""),
]


def wordings(license: str, text: str) -> set[str]:
    """`text` with each usual title and without one, with and without what follows
    its terms, and with its list numbers or without (as for bullets)."""
    title, body = text.split("\n\n", 1)
    lines = title.split("\n")
    titles = ["\n".join(lines[i:]) for i in range(len(lines) + 1)] + TITLES.get(license, [])
    terms = re.match(r"(?s)(.*)\n\s*END OF TERMS AND CONDITIONS", body)
    bodies = {body, *([terms[0], terms[1]] if terms else [])}
    if license.startswith("BSD"):
        bodies |= {re.sub(r"(?m)^\s*\d\. ", "", x) for x in bodies}
    return {f"{t}\n\n{x}" for t in titles for x in bodies}


def known_licences() -> list[tuple[str, str]]:
    """(SPDX identifier, text) of all notices and of all wordings of the whole texts."""
    files = [(f.stem.split("_")[0], f.read_text(encoding="utf-8")) for f in sorted(FOLDER.glob("*.txt"))]
    # The tag that source files carry in place of a notice.
    tags = [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in NOTICES + TEXTS + files})]
    return NOTICES + tags + [(name, x) for name, text in TEXTS + files for x in sorted(wordings(name, text))]


def canonical(text: Column) -> Column:
    """`text` in the form in which licences are compared."""
    lines = F.regexp_replace(ascii_lower(text), rf"(?m)^\W*((copyright\b|\(c\))(?!\W+({PROSE})\b)|©|all rights reserved)[^\n]*$", "")
    words = F.concat(F.lit(" "), F.btrim(F.regexp_replace(lines, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for variant, one in SPELLINGS:
        words = F.replace(words, F.lit(f" {variant} "), F.lit(f" {one} "))
    return F.btrim(words)


def licence_digests(spark: SparkSession, licences: list[tuple[str, str]] | None = None) -> DataFrame:
    """license, canonical_sha256 for (identifier, text) pairs; by default `known_licences`."""
    known = spark.createDataFrame(licences or known_licences(), "license string, text string")
    return known.select("license", F.sha2(canonical(F.col("text")), 256).alias("canonical_sha256")).distinct()


def license_matches(docs: DataFrame, digests: DataFrame) -> DataFrame:
    """doc_id, licenses (sorted identifiers), whole_text (the document is a licence and nothing else).

    One row per doc_id; `licenses` is empty where nothing matches.  The digest
    table is as small as the list of known licences and is broadcast.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = docs.select("doc_id", F.explode(F.split(text, "\n", -1)).alias("unit"), F.lit(False).alias("whole"))
    units = lines.unionByName(docs.select("doc_id", text.alias("unit"), F.lit(True).alias("whole")))
    # A digest is never null here.  Saying so spares Spark a filter that would work out each one twice.
    digest = F.coalesce(F.sha2(canonical(F.col("unit")), 256), F.lit(""))
    found = (units.withColumn("canonical_sha256", digest)
             .join(F.broadcast(digests), "canonical_sha256").select("doc_id", "license", "whole"))
    return (docs.select("doc_id", F.lit(None).cast("string").alias("license"), F.lit(False).alias("whole")).unionByName(found)
            .groupBy("doc_id").agg(F.sort_array(F.collect_set("license")).alias("licenses"), F.max("whole").alias("whole_text")))
