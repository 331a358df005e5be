"""Licence recognition from known sentences.

Known licence sentences are looked up in a text without punctuation and letter
case.  They begin and end where a sentence or a line does, and may be wrapped
over several lines in between.  What is found forms a sequence of
sentence names, which ordered rules turn into licences: the first rule that fits
at a place wins, so full texts come before their parts.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of licence texts and of the notices that go into source files.
SENTENCES = {
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
    "mit-keep-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-as-is": 'The software is provided "as is", without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement',
    "mit-liability": "In no event shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection with the software or the use or other dealings in the software",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-as-is": 'This software is provided by the copyright holders and contributors "as is" and any express or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed',
    "json-good": "The Software shall be used for Good, not Evil",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "unlicense-free": "This is free and unencumbered software released into the public domain",
    "apache-title": "Apache License Version 2.0, January 2004",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-comply": "you may not use this file except in compliance with the License",
    "apache-as-is": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    "gpl2-title": "GNU General Public License Version 2, June 1991",
    "gpl3-title": "GNU General Public License Version 3, 29 June 2007",
    "lgpl21-title": "GNU Lesser General Public License Version 2.1, February 1999",
    "lgpl3-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "agpl3-title": "GNU Affero General Public License Version 3, 19 November 2007",
    "gnu-how-to-apply": "How to Apply These Terms to Your New Programs",
    "gnu-how-to-apply-library": "How to Apply These Terms to Your New Libraries",
    "gpl2-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "gpl3-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "lgpl21-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "lgpl3-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "agpl3-later": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "mpl-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

#: Licence names as short notices write them.
NAMES = {
    "MIT": ["the MIT License", "MIT License", "the MIT license terms"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License"],
    "GPL-2.0-only": ["the GNU General Public License, version 2", "the GNU GPL v2", "GPLv2"],
    "GPL-3.0-only": ["the GNU General Public License, version 3", "the GNU GPL v3", "GPLv3"],
    "GPL-2.0-or-later": ["the GNU General Public License, version 2 or later"],
    "GPL-3.0-or-later": ["the GNU General Public License, version 3 or later"],
    "LGPL-2.1-only": ["the GNU Lesser General Public License, version 2.1", "LGPLv2.1"],
    "LGPL-2.1-or-later": ["the GNU Lesser General Public License, version 2.1 or later"],
    "LGPL-3.0-or-later": ["the GNU Lesser General Public License, version 3 or later"],
    "AGPL-3.0-or-later": ["the GNU Affero General Public License, version 3 or later"],
    "LGPL-3.0-only": ["the GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0-only": ["the GNU Affero General Public License, version 3", "AGPLv3"],
    "BSD-4-Clause": ["the BSD 4-Clause License", "the 4-Clause BSD License", "the Original BSD License"],
    "ISC": ["the ISC License"],
    "Unlicense": ["the Unlicense"],
    "MPL-2.0": ["the Mozilla Public License 2.0", "the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
}

#: How short notices begin.
OPENINGS = [
    "Licensed under", "Released under", "Distributed under", "Available under", "This work is licensed under",
    "This software is licensed under", "This project is licensed under", "This file is licensed under", "SPDX-License-Identifier:",
]

#: Sequences of sentences and the licence they stand for; the first that fits wins.
RULES = [
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names", "bsd-as-is"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "bsd-as-is"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-as-is"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("JSON", ["mit-grant", "mit-keep-notice", "json-good", "mit-as-is", "mit-liability"]),
    ("JSON", ["mit-grant", "mit-keep-notice", "json-good"]),
    ("MIT", ["mit-grant", "mit-keep-notice", "mit-as-is", "mit-liability"]),
    ("MIT", ["mit-grant", "mit-keep-notice"]),
    ("ISC", ["isc-grant"]),
    ("Unlicense", ["unlicense-free"]),
    ("Apache-2.0", ["apache-title"]),
    ("Apache-2.0", ["apache-grant", "apache-comply", "apache-as-is"]),
    ("Apache-2.0", ["apache-grant"]),
    # Whole texts end with a sample notice, which grants nothing by itself.
    ("GPL-2.0-only", ["gpl2-title", "gnu-how-to-apply", "gpl2-later"]),
    ("GPL-3.0-only", ["gpl3-title", "gnu-how-to-apply", "gpl3-later"]),
    ("LGPL-2.1-only", ["lgpl21-title", "gnu-how-to-apply-library", "lgpl21-later"]),
    ("AGPL-3.0-only", ["agpl3-title", "gnu-how-to-apply", "agpl3-later"]),
    ("GPL-2.0-only", ["gpl2-title"]),
    ("GPL-3.0-only", ["gpl3-title"]),
    ("LGPL-2.1-only", ["lgpl21-title"]),
    ("LGPL-3.0-only", ["lgpl3-title"]),
    ("AGPL-3.0-only", ["agpl3-title"]),
    ("LGPL-2.1-or-later", ["lgpl21-later"]),
    ("LGPL-3.0-or-later", ["lgpl3-later"]),
    ("AGPL-3.0-or-later", ["agpl3-later"]),
    ("GPL-2.0-or-later", ["gpl2-later"]),
    ("GPL-3.0-or-later", ["gpl3-later"]),
    ("MPL-2.0", ["mpl-terms"]),
    *((name, [f"notice-{name}"]) for name in NAMES),
]

#: Words around the holder's name, which any name may replace, in the sentences that have one.
HOLDERS = [
    ("neither the name of", "the copyright holder", "nor the names of"),
    ("this software is provided by", "the copyright holders and contributors", "as is and any"),
]

#: The longest holder's name, or list of names, in characters.
HOLDER_LENGTH = 2000

#: Every known sentence has one of these words.
KEYWORDS = r"(?i)licen[cs]e|warrant|copyright|permission|redistribut|SPDX|liable|GPL|unencumbered|not evil"


def plain(sentence: str) -> str:
    return re.sub(r"[^a-z0-9]+", " ", sentence.lower().replace("licence", "license")).strip()


def known_sentences() -> dict[str, str]:
    """Names of all known sentences by their plain text."""
    known = {}
    for name, text in SENTENCES.items():
        known[plain(text)] = name
    for licence, names in NAMES.items():
        for opening in OPENINGS:
            for name in [*names, licence]:
                known[plain(f"{opening} {name}")] = f"notice-{licence}"
    return known


#: An identifier line may join licences by "or" and "and"; each becomes a line of its own.
IDENTIFIER = "spdx-license-identifier:"
EXPRESSION = rf"({IDENTIFIER}[^\n]*?|(?!^)\G[^\n]*?)[ \t]+(?:or|and)[ \t]+"

#: Where sentences end: closing marks and blank lines.
BREAKS = r"(?<=[.!?:])(?<!license-identifier:)(?<!\bv\.)\s+|;\s+(?!\W*either\W+version)|\n\s*\n"


def _pattern(known: dict[str, str]) -> str:
    """Any known sentence between two line ends, with a space or a line end between its words."""
    sentences = []
    for sentence in sorted(known, key=len, reverse=True):  # a sentence before the ones it begins with
        words = sentence.replace(" ", r"[ \n]")
        for before, holder, after in HOLDERS:
            own, free = (" ".join(x).replace(" ", r"[ \n]") for x in ((before, holder, after), (before, "", after)))
            words = words.replace(own, free.replace(r"[ \n][ \n]", rf"[ \n][\s\S]{{1,{HOLDER_LENGTH}}}?[ \n]"))
        sentences.append(words)
    return rf"(?:^|\n)({'|'.join(sentences)})(?=\n|$)"


def license_sentences(text: Column) -> Column:
    """Names of the known licence sentences of a text, in order."""
    known = known_sentences()
    names = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    lines = F.regexp_replace(F.lower(text), "licence", "license")
    lines = F.when(lines.contains(IDENTIFIER), F.regexp_replace(lines, EXPRESSION, f"$1\n{IDENTIFIER} ")).otherwise(lines)
    lines = F.regexp_replace(lines, BREAKS, "\n\n")
    lines = F.trim(F.regexp_replace(F.regexp_replace(lines, r"[^\p{L}\p{N}\n]+", " "), r" ?\n ?", "\n"))

    def name(found: Column) -> Column:
        sentence = F.regexp_replace(found, r"\n+", " ")
        for before, holder, after in HOLDERS:
            sentence = F.regexp_replace(sentence, f"^{before} .+? {after} ", f"{before} {holder} {after} ")
        return names[sentence]

    found = F.transform(F.regexp_extract_all(lines, F.lit(_pattern(known)), F.lit(1)), name)
    return F.when(text.rlike(KEYWORDS), found).otherwise(F.array().cast("array<string>"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences of every document.

    Returns doc_id, licenses (SPDX names, each once, in the order of their
    first notice), sentences (the known sentences found, in order) and
    unresolved (those that no rule takes).  All three are empty for null or
    empty texts and for texts without a known sentence.
    """
    rules = {" ".join(sequence): licence for licence, sequence in reversed(RULES)}
    pattern = r"(?<!\S)(?:" + "|".join(re.escape(" ".join(s)) for _, s in RULES) + r")(?!\S)"
    licences = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    found = docs.select("doc_id", F.coalesce(license_sentences(docs["text"]), F.array().cast("array<string>")).alias("sentences"))
    line = F.array_join("sentences", " ")
    return found.select(
        "doc_id",
        F.array_distinct(F.transform(F.regexp_extract_all(line, F.lit(pattern), F.lit(0)), lambda s: licences[s])).alias("licenses"),
        "sentences",
        F.filter(F.split(F.regexp_replace(line, pattern, ""), " +"), lambda s: s != "").alias("unresolved"),
    )
