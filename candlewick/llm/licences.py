"""Licence notices and licence texts found by the digest of their canonical form.

A text is brought into a canonical form in which case, punctuation, copyright lines
and equivalent spellings do not matter, and its digest is looked up among those of
known licences. Looked up are runs of paragraphs as long as a known text, and single
lines, so a licence file, a file header, a licence inside a longer document and a
one-line notice are all found, each only if the entire stretch is the known text.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.session import prepare
from candlewick.sources.tables import read_table

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR
THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF
USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License."""

#: Short notices and texts: SPDX identifier and wording. Every wording contains "licen" or "permi".
KNOWN_LICENCES = [
    ("MIT", _MIT),
    ("MIT", "MIT License\n" + _MIT),
    ("MIT", "The MIT License (MIT)\n" + _MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", _ISC),
    ("ISC", "ISC License\n" + _ISC),
    ("Apache-2.0", _APACHE_HEADER),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]

#: Closes the terms of the GNU and Apache licences; what follows is advice that many copies leave out.
_END = "END OF TERMS AND CONDITIONS"
#: Between paragraphs stand lines without a letter or digit: blank ones, or bare comment marks.
_GAP = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"
#: A known text is tried where a paragraph begins with its first words.
OPENING_WORDS = 3

#: Spellings taken as equal, applied in this order to lower-case text in single spaces.
SPELLINGS = [
    (r"licenc", "licens"),
    (r"sub-licens", "sublicens"),
    (r"non-?commercial", "nc"),
    (r"creative commons", "cc"),
    (r"attribution", "by"),
    (r"https:", "http:"),
    (r"\bv(?:ersion|\.)? ?(?=[0-9])", "version "),
    (r"\bcopyright owner", "copyright holder"),
    (r"&", " and "),
    (r"\bneither the names? of .{1,200}? nor the names? of (?:its |any |the )?contributors", "neither name nor contributors"),
]


def licence_texts() -> list[tuple[str, str]]:
    """All known texts: the short ones and the full texts of the folder licence_texts, named by SPDX identifier.

    Full texts also count without the advice after their terms, and without the head
    before their preamble, where copies give different addresses.
    """
    known = list(KNOWN_LICENCES)
    for file in sorted(files(__package__).joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        licence, text = file.name.removesuffix(".txt").split("__")[0], file.read_text(encoding="utf-8")
        known.append((licence, text))
        if _END in text:
            terms = text[: text.index(_END) + len(_END)]
            known += [(licence, terms), (licence, terms.removesuffix(_END))]
            if "Preamble" in text:
                known += [(licence, part[part.index("Preamble") :]) for part in (text, terms)]
    return known


def canonical(text: Column) -> Column:
    """Lower case, no copyright lines or list marks, one spelling, and single spaces for all that is no letter or digit."""
    text = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\p{N}\n(©]*+(?:copyright|\(c\)|©)[^\n]*?[0-9]{4}[^\n]*+$", " ")
    text = F.regexp_replace(text, r"(?m)^[^\p{L}\p{N}\n]*+all rights reserved[^\p{L}\p{N}\n]*+$", " ")
    text = F.regexp_replace(text, r"(?m)^[^\p{L}\p{N}\n]*+[0-9a-z][.)][ \t]", " ")
    text = F.regexp_replace(text, r"\n[^\p{L}\p{N}\n]*+|\s++", " ")
    for pattern, replacement in SPELLINGS:
        text = F.regexp_replace(text, pattern, replacement)
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def _paragraphs(text: Column) -> Column:
    return F.filter(F.transform(F.split(text, _GAP), canonical), lambda p: p != "")


def _opening(text: Column) -> Column:
    return F.substring_index(text, " ", OPENING_WORDS)


def known_digests(spark: SparkSession, licences: list[tuple[str, str]] | None = None) -> DataFrame:
    """Known texts as digest, licence, opening (first words) and size (characters), all of the canonical form."""
    known = spark.createDataFrame(licences or licence_texts(), "licence string, text string")
    known = known.select("licence", F.array_join(_paragraphs(F.col("text")), " ").alias("text"))
    return known.select(F.sha2("text", 256).alias("digest"), "licence", _opening(F.col("text")).alias("opening"), F.length("text").alias("size")).distinct()


def _mentions(text: Column) -> Column:
    return F.lower(text).contains("licen") | F.lower(text).contains("permi")


def scan_licences(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences whose text a document consists of or holds as paragraphs or a line of its own.

    Returns id_col, licences (sorted SPDX identifiers, empty if none), n_notices (different
    wordings found, without those inside a longer one) and whole (the entire document is a
    licence text), one row per input row. Null texts are empty. Rows that share an id share
    their result; rows without an id are left out. Other columns are ignored. known is a
    result of known_digests; wordings in it must contain "licen" or "permi", as only texts
    that do are taken apart.
    """
    spark = docs.sparkSession
    known = known_digests(spark) if known is None else known
    by_digest = known.groupBy("digest").agg(F.collect_set("licence").alias("names"))
    sizes: dict[str, set[int]] = {}
    for row in known.select("opening", "size").distinct().collect():
        sizes.setdefault(row.opening, set()).add(row.size)
    tried = F.create_map(*(x for opening, own in sizes.items() for x in (F.lit(opening), F.array(*map(F.lit, sorted(own))))))

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    likely = texts.where(_mentions(F.col("text"))).withColumn("row", F.monotonically_increasing_id())
    parts = likely.select("id", "row", "text", _paragraphs(F.col("text")).alias("parts"))

    def runs(place: Column) -> Column:
        """Stretches from one paragraph on that are as long as a known text with the same opening and end with a paragraph."""

        def run(size: Column) -> Column:
            # Every paragraph has a character and a separator, so no more than these are needed.
            return F.array_join(F.slice("parts", place, (size / 2).cast("int") + 2), "\n")

        def stretch(size: Column) -> Column:
            text = F.substring(run(size), F.lit(1), size)
            last = place + F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
            ends = F.substring(run(size), size + 1, F.lit(1)).isin("", "\n") & (F.length(text) == size)
            digest = F.when(ends, F.sha2(F.translate(text, "\n", " "), 256))
            return F.struct(digest.alias("digest"), place.alias("first"), last.alias("last"), ((place == 1) & (last == F.size("parts"))).alias("whole"))

        # A first paragraph may be shorter than the opening, so those behind it are read as well.
        opening = _opening(F.array_join(F.slice("parts", place, OPENING_WORDS), " "))
        return F.transform(F.coalesce(F.try_element_at(tried, opening), F.array().cast("array<int>")), stretch)

    places = F.when(F.size("parts") > 0, F.sequence(F.lit(1), F.size("parts"))).otherwise(F.array().cast("array<int>"))
    found = parts.select("id", "row", F.explode(F.flatten(F.transform(places, runs))).alias("run")).select("id", "row", "run.*")
    found = found.where("digest IS NOT NULL").join(F.broadcast(by_digest), "digest")
    before = Window.partitionBy("id", "row").orderBy("first", F.desc("last")).rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("reached", F.max("last").over(before)).where("reached IS NULL OR reached < last")

    lines = likely.select("id", F.explode(F.split("text", r"\n")).alias("line")).where(_mentions(F.col("line")))
    lines = lines.select("id", F.sha2(canonical(F.col("line")), 256).alias("digest"), F.lit(False).alias("whole")).join(F.broadcast(by_digest), "digest")
    hits = found.select("id", "digest", "whole", "names").unionByName(lines.select("id", "digest", "whole", "names"))
    hits = hits.withColumn("licence", F.explode("names")).groupBy("id").agg(
        F.sort_array(F.collect_set("licence")).alias("licences"),
        F.count_distinct("digest").alias("n_notices"),
        F.max("whole").alias("whole"),
    )
    return texts.select("id").join(hits, "id", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
        F.coalesce("whole", F.lit(False)).alias("whole"),
    )


def licence_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that every document states."""
    return scan_licences(read_table(prepare(spark), base_dir, "documents"))
