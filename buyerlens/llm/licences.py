"""Recognise known licence texts and licence notices, alone or inside a longer document.

Texts are brought to one canonical form, so that case, punctuation, copyright lines, line
lengths and equivalent spellings do not matter.  The digests of runs of whole lines are
joined to those of known texts; only runs that begin and are as long as a known text count.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.llm.tables import read

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_GNU = """This program is free software{colon} you can redistribute it and/or modify it under the terms of the GNU {name}
as published by the Free Software Foundation{comma} either version {version} of the License, or (at your option) any later version."""


def _full_texts() -> list[tuple[str, str]]:
    """The licences in the folder ``licence_texts``, each also without what may be left off around its terms."""
    found = []
    for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        if path.stem.startswith("BSD"):
            text = text[text.index("Redistribution and use") :]
            forms = [text, re.sub(r"(?m)^[0-9]\. ", "", text)]
        else:
            terms = re.split(r"END OF (?:THE )?TERMS AND CONDITIONS", text)[0]
            forms = [text, terms]
            # The address above this sentence has changed over the years.
            forms += [t[t.index("Everyone is permitted") :] for t in forms if "Everyone is permitted" in t]
        found += [(path.stem, form) for form in dict.fromkeys(forms)]
    return found


def _notices() -> list[tuple[str, str]]:
    """Usual notices of the licences that are mostly named in file headers."""
    found = []
    for short, name, versions in (
        ("GPL", "General Public License", ("2", "3")),
        ("LGPL", "Lesser General Public License", ("2.1", "3")),
        ("AGPL", "Affero General Public License", ("3",)),
    ):
        for version in versions:
            licence = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            for colon, comma in ((":", ","), (";", ";")):
                found.append((licence, _GNU.format(name=name, version=version, colon=colon, comma=comma)))
            found += [(licence, f"SPDX-License-Identifier: {licence}{end}") for end in ("", "-only", "-or-later")]
            found += [(licence, f"{verb} under the GNU {name}, version {version}.") for verb in ("Licensed", "Released")]
    for licence in ("BSD-2-Clause", "BSD-3-Clause", "MPL-1.1", "MPL-2.0", "CC0-1.0"):
        found.append((licence, f"SPDX-License-Identifier: {licence}"))
    return found


#: Licence names with their texts and usual notices.
KNOWN_TEXTS = [
    *_full_texts(),
    *_notices(),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MIT", _MIT),
    ("MIT", "MIT License\n" + _MIT),
    ("MIT", "The MIT License (MIT)\n" + _MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", _ISC),
    ("ISC", "ISC License\n" + _ISC),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
]

#: Spellings that licence texts use for one word.
EQUIVALENT = [
    ("licence", "license"),
    ("sub license", "sublicense"),
    ("non infringement", "noninfringement"),
    ("copyright owner", "copyright holder"),
    ("merchantibility", "merchantability"),
    ("organisation", "organization"),
    ("favour", "favor"),
    ("https", "http"),
]

#: Places where a licence text names its holder, and what stands there in canonical form.
_HOLDERS = [
    (r"\bneither\s+the\s+name\s+of\s+(?:\S+\s+){1,20}?nor\s+the\s+names\s+of\b", "neither the name of the holder nor the names of"),
    (r"\bprovided\s+by\s+(?:\S+\s+){1,20}?and\s+contributors\s+as\s+is\b", "provided by the holder and contributors as is"),
    (r"\bshall\s+(?:\S+\s+){1,20}?or\s+contributors\s+be\s+liable\b", "shall the holder or contributors be liable"),
]

#: A line that only says who holds the copyright, and when.
_COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n]*(?:copyright|\(c\)|©)[^\n]*(?:[0-9]{4}|\(c\)|©|all rights reserved)[^\n]*$"


def canonical(text: Column) -> Column:
    """The canonical form of a text; line breaks stay."""
    text = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    for spelling, usual in EQUIVALENT:
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    for named, usual in _HOLDERS:
        text = F.regexp_replace(text, named, usual)
    return text


def _words(text: Column) -> Column:
    """The words of a text in canonical form; the first of each line begins with a line break."""
    text = F.regexp_replace(F.concat(F.lit("\n"), canonical(text)), r"\s*\n\s*", " \n")
    return F.filter(F.split(text, " "), lambda word: ~word.isin("", "\n"))


def _digest(words: Column) -> Column:
    return F.md5(F.replace(F.array_join(words, " "), F.lit("\n"), F.lit("")).cast("binary"))


def known_digests(spark: SparkSession, texts: list[tuple[str, str]]) -> DataFrame:
    """The first word, number of words and digest of each known text: licence, first, n, digest."""
    words = spark.createDataFrame(texts, "licence string, text string").select("licence", _words(F.col("text")).alias("words"))
    return words.where(F.size("words") > 0).select(
        "licence", F.get("words", F.lit(0)).alias("first"), F.size("words").alias("n"), _digest(F.col("words")).alias("digest")
    ).distinct()


def digests(text: Column, lengths: dict[str, list[int]]) -> Column:
    """Digests of the runs of whole lines that have a length which ``lengths`` gives for their first word."""
    sizes = F.create_map(*(x for word, ns in lengths.items() for x in (F.lit(word), F.array(*map(F.lit, ns)))))

    def of(words: Column) -> Column:
        def runs(start: Column) -> Column:
            def whole(n: Column) -> Column:
                after = start + n
                return (after == F.size(words)) | F.coalesce(F.startswith(F.get(words, after), F.lit("\n")), F.lit(False))

            ends = F.filter(F.element_at(sizes, F.get(words, start)), whole)
            return F.transform(ends, lambda n: _digest(F.slice(words, start + 1, n)))

        places = F.transform(words, lambda word, i: F.when(word.isin(list(lengths)), i))
        return F.array_distinct(F.flatten(F.transform(F.filter(places, lambda i: i.isNotNull()), runs)))

    return F.transform(F.array(_words(text)), of)[0]


def licences(docs: DataFrame, texts: list[tuple[str, str]] = KNOWN_TEXTS) -> DataFrame:
    """Return the licences that each document (doc_id, text) states: doc_id, licences, licensed.

    A licence is found where the whole document, or a run of its lines, is a known text.
    Null and empty texts have none.  Rows that repeat a doc_id make one row, with the
    licences of all of them; so do rows without a doc_id.
    """
    # The table of known texts is a constant of a few rows.
    known = known_digests(docs.sparkSession, texts).collect()
    lengths = {first: sorted({k.n for k in known if k.first == first}) for first in sorted({k.first for k in known})}
    runs = docs.select("doc_id", F.explode_outer(digests(F.col("text"), lengths)).alias("digest"))
    table = docs.sparkSession.createDataFrame([(k.digest, k.licence) for k in known], "digest string, licence string")
    found = runs.join(F.broadcast(table.distinct()), "digest", "left")
    found = found.groupBy("doc_id").agg(F.sort_array(F.collect_set("licence")).alias("licences"))
    return found.withColumn("licensed", F.size("licences") > 0)


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences that each document states."""
    return licences(read(spark, source_dir, "documents"))
