"""Licence scanning by canonical digest.

Licence texts are copied with other line breaks, quotes, names and spellings. Each
text is brought to a canonical form: lower case, no title or copyright lines, one
spelling of equivalent words, words separated by single spaces. Its digest is then joined with
the digests of known texts. Whole documents match licence files; whole lines match
the notices that name a licence.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import small_or_shuffled
from panelcast.sources.tables import read_table

#: Spellings that licence matching treats as the same word.
EQUIVALENT = {"licence": "license", "sub license": "sublicense", "non commercial": "noncommercial",
              "copyright owner": "copyright holder", "merchantibility": "merchantability", "https": "http"}

#: Canonical titles that may stand before a licence text.
TITLES = ["(the )?mit license( mit)?", "(the )?(isc|internet systems consortium) license( isc)?",
          "(the )?(bsd )?zero clause bsd( license)?( 0bsd)?", "(the )?bsd zero clause license( 0bsd)?",
          "(the )?bsd [23] clause( (new or revised|simplified))?( license)?", "(the )?[23] clause bsd license",
          "(the )?(new |modified |simplified |revised )?bsd license", "(the )?unlicense", "license"]

#: Texts that end their terms with this line are also copied without what follows.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Short licence texts, and the notices that name a licence in one line. The long texts are files.
KNOWN = [
    ("MIT", """MIT License
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """ISC License
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
""" + _AS_IS),
    ("0BSD", """Zero-Clause BSD
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.
""" + _AS_IS),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]


def full_texts() -> list[tuple[str, str]]:
    """The licence texts of the folder ``license_texts``, which has a folder for each licence id."""
    texts = [(folder.name, file.read_text("utf-8")) for folder in files(__package__).joinpath("license_texts").iterdir()
             for file in folder.iterdir()]
    return texts + [(name, text[:text.index(END_OF_TERMS) + len(END_OF_TERMS)]) for name, text in texts
                    if END_OF_TERMS in text]


def canonical_lines(text: Column) -> Column:
    """The canonical form of each line, without copyright lines and empty ones."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}©\r\n]+", " ")
    for spelling, word in EQUIVALENT.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(word))
    # A line that states an owner: the sign, or the word followed by the sign, a year or "by". A "(c)"
    # without either can also number a clause.
    owned = r"^(©|copyright ?(©|c( |$)|copyright|\d{4}|yyyy|by |$)|c (©|copyright|\d{4}))"
    return F.filter(F.transform(F.split(plain, r"[\r\n]+"), lambda line: F.trim(line)),
                    lambda line: (line != "") & (line != "all rights reserved") & ~line.rlike(owned))


def canonical_text(lines: Column) -> Column:
    """The canonical form of a whole text, from that of its lines: joined, without titles before it."""
    return F.regexp_replace(F.array_join(lines, " "), f"^(({'|'.join(TITLES)}) )+", "")


def known_digests(spark: SparkSession, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """``license_id``, ``digest`` and ``size`` (code points of the canonical form) of known texts."""
    rows = spark.createDataFrame(known or KNOWN + full_texts(), "license_id string, text string")
    form = canonical_text(canonical_lines(F.col("text")))
    return (rows.select("license_id", F.sha2(form, 256).alias("digest"), F.length(form).alias("size"))
            .groupBy("digest", "size").agg(F.min("license_id").alias("license_id")))


def scan_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Match whole texts and whole lines with ``known`` digests; one row per id.

    Returns ``id_col``, ``license_id`` (the licence that the whole text is, else
    null), ``notices`` (sorted ids of the licences that its lines name) and
    ``text_digest`` (of the canonical form). A null text counts as empty; texts
    without letters or digits match nothing. Repeated ids are scanned together.
    """
    id_type = docs.schema[id_col].dataType
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = docs.select(F.col(id_col).alias("id"), canonical_lines(text).alias("lines"))
    parts = lines.select("id", canonical_text(F.col("lines")).alias("whole"), "lines")
    # Only a part as long as some known text can have its digest, so the others needn't be hashed.
    sizes = [r.size for r in known.select("size").distinct().collect()]
    fits = F.filter("lines", lambda line: F.length(line).isin(sizes))
    pieces = parts.select(
        "id", F.sha2("whole", 256).alias("text_digest"),
        F.explode(F.concat(F.array(F.struct(F.lit(True).alias("is_whole"), F.sha2("whole", 256).alias("digest"))),
                           F.transform(fits, lambda line: F.struct(F.lit(False).alias("is_whole"),
                                                                   F.sha2(line, 256).alias("digest"))))).alias("part"))
    found = pieces.join(small_or_shuffled(known.select("digest", "license_id"), 160),
                        F.col("part.digest") == F.col("digest"), "left")
    return (found.groupBy(F.col("id").cast(id_type).alias(id_col))
            .agg(F.min(F.when(F.col("part.is_whole"), F.col("license_id"))).alias("license_id"),
                 F.sort_array(F.collect_set(F.when(~F.col("part.is_whole"), F.col("license_id")))).alias("notices"),
                 F.min("text_digest").alias("text_digest")))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence of every document: as a whole text and as named in its lines."""
    return scan_licenses(read_table(spark, root, "documents"), known_digests(spark))
