"""Licence scans by canonical digest.

A text is brought to a canonical form that ignores what licence copies differ
in: case, punctuation, spacing, copyright lines and equivalent spellings. Its
digest is then looked up among those of known licences with a hash join. Both
the entire text and each of its lines, which hold notices, are looked up.

The folder ``licence_texts`` has the full texts, named by licence. Usual copies
of them, such as those with a title or without the appendix, are known too.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words of licence texts that count as the same.
EQUIVALENT_SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "copyright holder": "copyright owner",
    "copyright holders": "copyright owners",
    "merchantibility": "merchantability",
    "acknowledgement": "acknowledgment",
    "favour": "favor",
    "fulfil": "fulfill",
    "organisation": "organization",
    "v2": "version 2",
    "v3": "version 3",
}

#: Public licence texts and the notices that name a licence in one line.
KNOWN_LICENCES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.""",
    ),
]
#: Titles that copies of texts without one of their own start with.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "MIT", "License: MIT", "Expat License"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "ISC", "ISC License (ISCL)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "BSD License", "The BSD License", "Simplified BSD License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": [
        "BSD 3-Clause License", "The BSD 3-Clause License", "BSD License", "The BSD License", "New BSD License", "Modified BSD License",
        'BSD 3-Clause "New" or "Revised" License', "Revised BSD License",
    ],
}
#: Addresses of the Free Software Foundation in copies of its licences.
_ADDRESS = r"51 Franklin Street, Fifth Floor, Boston, MA\s+02110-1301,?\s+USA"
_OLD_ADDRESSES = ["59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA"]
#: Known digests sent to every task; a larger collection is joined with a shuffle.
BROADCAST_LICENCES = 100_000


def usual_copies(licence: str, text: str) -> list[str]:
    """The text as it is usually copied: titled, with old addresses, or without what follows its terms."""
    copies = [text]
    if licence in TITLES:
        if licence.startswith("BSD"):
            copies.append(re.sub(r"(?m)^\d\. ", "* ", text))
        copies += [f"All rights reserved.\n{copy}" for copy in copies]
        return copies + [f"{title}\n{copy}" for title in TITLES[licence] for copy in copies]
    copies += [re.sub(_ADDRESS, address, text) for address in _OLD_ADDRESSES]
    # A filled-in copyright line is dropped from a copy, so the one to fill in must go as well.
    copies += [re.sub(r"(?m)^\s*Copyright (?:\[yyyy\]|\{yyyy\}).*$", "", copy) for copy in copies]
    copies += [copy.replace("https://", "http://") for copy in copies]
    terms = re.compile(r"(?s)(.*?)(\s*END OF TERMS AND CONDITIONS).*")
    ended = [found for copy in copies if (found := terms.fullmatch(copy))]
    return list(dict.fromkeys(copies + [m[1] for m in ended] + [m[1] + m[2] for m in ended]))


def known_texts() -> list[tuple[str, str]]:
    """(licence, text) of all notices and full texts that are built in."""
    full = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files("tillroll.llm").joinpath("licence_texts").iterdir()]
    full += [(licence, text) for licence, text in KNOWN_LICENCES if "\n" in text]
    return KNOWN_LICENCES + [(licence, copy) for licence, text in full for copy in usual_copies(licence, text)]


def canonical_text(text: Column) -> Column:
    """Lower-cased words with one space between them, in one spelling.

    Lines that start with a copyright sign or the word, followed by a year or
    a sign, are dropped. Whom a text forbids to name as endorser doesn't matter.
    """
    lines = F.regexp_replace(F.lower(text), r"(?m)^[\W_]*(?:copyright\s+(?:\(c\)|©|\d{4})|©|\(c\)\s).*$", " ")
    words = F.concat(F.lit(" "), F.regexp_replace(lines, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    spellings = F.regexp_replace(words, " neither the name of .{1,200}? nor the names of ", " neither the name of the copyright owner nor the names of ")
    for old, new in EQUIVALENT_SPELLINGS.items():
        spellings = F.replace(spellings, F.lit(f" {old} "), F.lit(f" {new} "))
    return F.trim(F.regexp_replace(spellings, " +", " "))


def known_digests(spark: SparkSession, licences: DataFrame | None = None) -> DataFrame:
    """(digest, licence) of known texts: those built in, or rows of (licence, text)."""
    if licences is None:
        licences = spark.createDataFrame(known_texts(), "licence string, text string")
    canonical = licences.where("licence is not null").select("licence", canonical_text(F.col("text")).alias("text"))
    digests = canonical.where("text <> ''").groupBy(F.md5("text").alias("digest"))
    return digests.agg(F.min("licence").alias("licence"))


def scan_licences(documents: DataFrame, licences: DataFrame | None = None) -> DataFrame:
    """Per doc_id: text_licence, that of the entire text, and notices, the
    distinct licences that its lines name, in order.

    A text or line that is no known licence gives null or nothing; so do null
    and blank texts. A doc_id names one text: repeated rows give one result.
    Rows without a doc_id are left out. Of licences with equal canonical texts
    the first name counts. An empty table gives an empty result.
    """
    known = known_digests(documents.sparkSession, licences)
    if licences is None or licences.count() <= BROADCAST_LICENCES:
        known = F.broadcast(known)
    texts = documents.where("doc_id is not null")
    lines = F.array_distinct(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""))
    pieces = F.transform(lines, lambda x: F.struct(F.lit(False).alias("whole"), x.alias("text")))
    pieces = F.concat(F.array(F.struct(F.lit(True).alias("whole"), F.col("text").alias("text"))), pieces)
    looked_up = texts.select("doc_id", F.explode(pieces).alias("piece")).select(
        "doc_id", F.col("piece.whole").alias("whole"), F.md5(canonical_text(F.col("piece.text"))).alias("digest")
    )
    found = looked_up.join(known, "digest").groupBy("doc_id").agg(
        F.max(F.when(F.col("whole"), F.col("licence"))).alias("text_licence"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"),
    )
    rows = texts.select("doc_id").distinct().join(found, "doc_id", "left")
    return rows.select("doc_id", "text_licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
