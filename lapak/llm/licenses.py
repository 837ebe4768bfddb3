"""Find licence notices in documents by comparing lines with licence templates.

Text is lower-cased and reduced to words. A line matches a template when the
Dice coefficient of their word bigrams, twice the shared ones over all, reaches
a threshold t. That is possible only if their sizes differ by a factor of at
most r = (2 - t) / t, so most lines are ruled out by their length. The same bound
says that a match shares at least 1 / r of a template's bigrams. It must thus hold
one of any selection that leaves out fewer than that; texts and lines without such
an anchor are passed over before their bigrams are built. The whole text is compared
as well, for files that are nothing but a licence.

Passages are found wherever they stand, also wrapped over many lines or inside a
sentence: every run of as many bigrams as a template has is compared with it. All
work is done by Spark expressions; the templates are constants of the plan.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

THRESHOLD = 0.8
WORD = re.compile("[a-z0-9]+")

#: How notices name each licence.
NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "MIT": ["the MIT License", "MIT"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "ISC": ["the ISC License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the MPL 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPL v3"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the LGPL v3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the AGPL v3"],
    "CC0-1.0": ["CC0 1.0", "the Creative Commons Zero 1.0 Universal licence"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
}
OPENINGS = ["Licensed under", "Released under", "Distributed under", "This work is licensed under", "This software is released under"]
#: Opening paragraphs of licence texts.
PARAGRAPHS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
           "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
           "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met:",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                  "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
}


#: What the MIT licence and both BSD licences say at their end.
MIT_END = (
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
    "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
    "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
    "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
BSD_END = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, "
    "BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT "
    "SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL "
    "DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
    "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
    "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
BSD_CONDITIONS = (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution.")
BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission.")
#: The notice that the GNU licences ask for in every file.
GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
       "Free Software Foundation, either version {} of the License, or (at your option) any later version.")
#: Whole licence texts, and the notices that stand for the longer ones in source files.
TEXTS = {
    "MIT": f"{PARAGRAPHS['MIT']} The above copyright notice and this permission notice shall be included in all copies or substantial "
           f"portions of the Software. {MIT_END}",
    "ISC": f"{PARAGRAPHS['ISC']} THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE "
           "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
           "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER "
           "IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE "
           "OF THIS SOFTWARE.",
    "BSD-2-Clause": f"{PARAGRAPHS['BSD']} {BSD_CONDITIONS} {BSD_END}",
    "BSD-3-Clause": f"{PARAGRAPHS['BSD']} {BSD_CONDITIONS} {BSD_NAMES} {BSD_END}",
    "Apache-2.0": f"{PARAGRAPHS['Apache-2.0']} Unless required by applicable law or agreed to in writing, software distributed under the "
                  "License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
                  "See the License for the specific language governing permissions and limitations under the License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
               "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "GPL-2.0": GNU.format("General Public License", 2),
    "GPL-3.0": GNU.format("General Public License", 3),
    "LGPL-3.0": GNU.format("Lesser General Public License", 3),
    "AGPL-3.0": GNU.format("Affero General Public License", 3),
}


def templates() -> list[tuple[str, str]]:
    """(licence, text) of every template: all openings with all names, and the paragraphs."""
    notices = [(licence, f"{opening} {name}") for licence, names in NAMES.items() for name in names for opening in OPENINGS]
    return notices + list(PARAGRAPHS.items())


def bigrams(text: str) -> list[str]:
    words = WORD.findall(text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def anchors(pairs: tuple[str, ...], reach: float) -> list[str]:
    """The longest bigrams of a template, as many as are needed for every match to hold one of them."""
    least_shared = math.ceil(len(pairs) / reach - 1e-9)
    return sorted(pairs, key=lambda pair: (-len(pair), pair))[:len(pairs) - least_shared + 1]


def _in_order(text: Column) -> Column:
    """The word bigrams of a text in order, and a null for the last word."""
    words = F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), "")
    return F.get(F.transform(F.array(words), lambda w: F.transform(w, lambda x, i: F.concat(x, F.lit(" "), F.get(w, i + 1)))), F.lit(0))


def _pairs(text: Column) -> Column:
    """Distinct word bigrams of a text, as an array."""
    return F.array_distinct(F.filter(_in_order(text), lambda x: x.isNotNull()))


def licence_notices(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Notices in (doc_id, text) as (doc_id, line, licence, dice), one for each matching line.

    ``line`` counts from 0; -1 stands for the whole text, which is compared too if
    it has several lines. The most similar template names the licence, and ties
    go to the first name in alphabetical order. A missing or empty text has no
    notices. Rows that repeat an id are scanned each.
    """
    spark = docs.sparkSession
    known = sorted({(tuple(bigrams(text)), licence) for licence, text in templates()})
    reach = (2 - threshold) / threshold
    # The templates are constants of this module, so they are small enough to send to every task.
    wanted = F.broadcast(spark.createDataFrame(
        [(pair, number, licence, len(pairs)) for number, (pairs, licence) in enumerate(known) for pair in pairs],
        "pair string, template int, licence string, template_size int"))
    every = sorted({pair for pairs, _ in known for pair in pairs})
    chosen = sorted({pair.replace(" ", "[^a-z0-9]+") for pairs, _ in known for pair in anchors(pairs, reach)})
    anchor = f"(?<![a-z0-9])(?:{'|'.join(chosen)})(?![a-z0-9])"

    lines = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line"), x.alias("part")))
    whole = F.array(F.struct(F.lit(-1).alias("line"), F.col("text").alias("part")))
    parts = docs.where(F.lower("text").rlike(anchor)).select("doc_id", F.monotonically_increasing_id().alias("row"), F.explode(
        F.when(F.contains("text", F.lit("\n")), F.concat(lines, whole)).otherwise(lines)).alias("p")).where(F.lower("p.part").rlike(anchor))
    compared = F.get(F.transform(F.array(_pairs(F.col("p.part"))), lambda x: F.struct(
        F.size(x).alias("size"), F.filter(x, lambda pair: pair.isin(every)).alias("shared"))), F.lit(0))
    found = parts.select("doc_id", "row", "p.line", compared.alias("c")).select(
        "doc_id", "row", "line", "c.size", F.explode("c.shared").alias("pair"))
    highest = 2 * F.least("size", "template_size") / (F.col("size") + F.col("template_size"))
    near = (found["pair"] == wanted["pair"]) & (highest >= threshold)
    scored = found.join(wanted, near).groupBy("doc_id", "row", "line", "size", "template", "licence", "template_size").agg(
        (2 * F.count("*") / (F.col("size") + F.col("template_size"))).alias("dice")).where(F.col("dice") >= threshold)
    best = scored.groupBy("doc_id", "row", "line").agg(F.min(F.struct((-F.col("dice")).alias("d"), "licence")).alias("b"))
    return best.select("doc_id", "line", "b.licence", (-F.col("b.d")).alias("dice"))


def telling_words(known: list[tuple[str, ...]], threshold: float) -> list[str]:
    """Words of which every passage that is similar enough to a template holds one.

    Such a passage lacks at most a share ``1 - threshold`` of the template's bigrams,
    so words that stand in more of them than that are enough. Long words are rare in
    other texts and come first.
    """
    chosen: set[str] = set()
    for pairs in sorted(known, key=len):
        spare = len(pairs) - math.ceil(threshold * len(pairs) - 1e-9)
        words = iter(sorted({word for pair in pairs for word in pair.split()}, key=lambda word: (-len(word), word)))
        while sum(not chosen.isdisjoint(pair.split()) for pair in pairs) <= spare:
            chosen.add(next(words))
    return sorted(chosen)


def licence_passages(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Licence texts and notices anywhere in (doc_id, text), as (doc_id, first_word, n_words, licence, dice).

    A passage has as many words as its template, and each of its bigrams counts for
    ``dice``, also if it repeats an earlier one. Of passages that overlap by more than half of the
    shorter one, that with the most bigrams of its template stays, then the more
    similar, then the first. ``first_word`` counts the text's words from 0. A missing or
    empty text has no passages. Rows that repeat an id are scanned each.
    """
    known = sorted({(tuple(bigrams(text)), len(WORD.findall(text.lower())) - 1, licence) for licence, text in [*templates(), *TEXTS.items()]})
    # The templates are constants of this module, so they are small enough to send to every task.
    wanted = F.broadcast(docs.sparkSession.createDataFrame(
        [(pair, number, licence, length, len(pairs) + length) for number, (pairs, length, licence) in enumerate(known) for pair in pairs],
        "pair string, template int, licence string, length int, both int"))
    telling = f"(?<![a-z0-9])(?:{'|'.join(telling_words([pairs for pairs, *_ in known], threshold))})(?![a-z0-9])"
    # Numbered in a step of its own: beside posexplode, every word would get another number.
    told = docs.where(F.lower("text").rlike(telling)).select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    pairs = told.select("doc_id", "row", F.posexplode(_in_order(F.col("text"))).alias("first", "pair"))
    # In units of the template's length, two bigrams of one passage are less than 1 apart, by at least 1 / length.
    longest = max(length for _, length, _ in known)
    scale = 4 * longest * longest
    passage = Window.partitionBy("row", "template").orderBy("place").rangeBetween(0, scale - 2 * longest)
    hits = pairs.join(wanted, "pair").withColumn("place", F.floor(F.col("first").cast("long") * scale / F.col("length")))
    near = hits.withColumn("shared", F.size(F.collect_set("pair").over(passage))).where(2 * F.col("shared") >= threshold * F.col("both") - 1e-9)
    order = F.struct("first", (-F.col("shared")).alias("lacking"), "both", "length", "licence")
    each = near.groupBy("doc_id", "row").agg(F.array_sort(F.collect_set(order)).alias("passages"))

    def add(kept: Column, new: Column) -> Column:
        last = F.element_at(kept, -1)
        common = F.least(last["first"] + last["length"], new["first"] + new["length"]) - new["first"]
        same = 2 * common > F.least(last["length"], new["length"])
        better = F.struct(new["lacking"], new["both"]) < F.struct(last["lacking"], last["both"])
        return (F.when(F.size(kept) == 0, F.array(new)).when(~same, F.concat(kept, F.array(new)))
                .when(better, F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(new))).otherwise(kept))

    none = F.array().cast("array<struct<first: int, lacking: int, both: int, length: int, licence: string>>")
    found = each.select("doc_id", F.explode(F.aggregate("passages", none, add)).alias("p"))
    return found.select("doc_id", F.col("p.first").alias("first_word"), (F.col("p.length") + 1).alias("n_words"), "p.licence",
                        (-2 * F.col("p.lacking") / F.col("p.both")).alias("dice"))
