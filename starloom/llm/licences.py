"""Licence recognition by sentences.

A text is freed of comment marks and cut into sentences, each normalised to lower-case words and looked up among known
licence sentences. What is left is a short sequence of sentence names, which is matched
against ordered rules: the first rule found takes its sentences out of the sequence, so a
longer licence is named before the parts it shares with others.
"""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Normalised sentences of public licences and licence notices, and their names.
SENTENCES = {
    "released under the mit license": "mit-notice",
    "licensed under the mit license": "mit-notice",
    "this project is licensed under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice-kept",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement": "mit-warranty",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-endorse",
    "you may not use this file except in compliance with the license": "apache-use",
    "you may obtain a copy of the license at": "apache-copy",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version": "gpl-2-later",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version": "gpl-3-later",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2-notice",
    "all rights reserved": "reserved",
}
for _start, _version in product(("", "this work is ", "this program is ", "this file is "), ("1.0", "1.1", "2.0")):
    for _end in ("", " the license"):
        SENTENCES[f"{_start}licensed under the apache license version {_version.replace('.', ' ')}{_end}"] = f"apache-{_version}"
for _start, _version in product(("", "this work is ", "this program is "), "123"):
    SENTENCES[f"{_start}licensed under the gnu general public license version {_version}"] = f"gpl-{_version}-notice"
for _kind, _version in product(("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd"), ("2.0", "2.5", "3.0", "4.0")):
    SENTENCES[f"licensed under cc {_kind} {_version}".replace("-", " ").replace(".", " ")] = f"cc-{_kind}-{_version}"

#: How a notice may begin; what follows is the licence's title.
NOTICE = r"^(?:this (?:work|project|program|file|software|code|library|repository) is )?(?:licensed|released|distributed|available|provided) under (?:the terms of )?(?:the |an? )?"
#: Titles of public licences as notices give them.
TITLES = {
    "mit license": "MIT", "isc license": "ISC", "unlicense": "Unlicense", "boost software license version 1 0": "BSL-1.0",
    "apache license 2 0": "Apache-2.0", "apache 2 0 license": "Apache-2.0", "mozilla public license 2 0": "MPL-2.0",
    "mozilla public license version 2 0": "MPL-2.0", "bsd 2 clause license": "BSD-2-Clause", "bsd 3 clause license": "BSD-3-Clause",
}
for _kind, _title in (("BY", "attribution"), ("BY-SA", "attribution sharealike"), ("BY-NC", "attribution noncommercial"), ("BY-ND", "attribution noderivatives"),
                      ("BY-NC-SA", "attribution noncommercial sharealike"), ("BY-NC-ND", "attribution noncommercial noderivatives")):
    TITLES[f"creative commons {_title} 4 0 international license"] = f"CC-{_kind}-4.0"
SENTENCES |= {f"licensed under the {title}": f"notice-{name}" for title, name in TITLES.items() if name != "MIT"}
SENTENCES["this is free and unencumbered software released into the public domain"] = "notice-Unlicense"
SENTENCES["permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license the software to use reproduce display distribute execute and transmit the software and to prepare derivative works of the software and to permit third parties to whom the software is furnished to do so all subject to the following"] = "notice-BSL-1.0"
#: Identifiers that a tag line may give.
TAGGED = ["MIT", "ISC", "Unlicense", "BSL-1.0", "Apache-2.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0"]
TAGGED += [f"{name}-{which}" for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0") for which in ("only", "or-later")]
SENTENCES |= {"spdx license identifier " + re.sub("[^a-z0-9]+", " ", name.lower()): f"tag-{name}" for name in TAGGED}

#: GNU notices name the licence and its version in one sentence or, after a semicolon, in two.
GNU = [("GPL", "general", "1"), ("GPL", "general", "2"), ("GPL", "general", "3"), ("LGPL", "library general", "2")]
GNU += [("LGPL", "lesser general", "2.1"), ("LGPL", "lesser general", "3"), ("AGPL", "affero general", "3")]
GNU_RULES = []
for _kind, _title, _version in GNU:
    _grant = f"you can redistribute it and or modify it under the terms of the gnu {_title} public license as published by the free software foundation"
    _number, _name = _version.replace(".", " "), f"{_kind}-{_version if '.' in _version else _version + '.0'}"
    SENTENCES[_grant] = f"{_kind.lower()}-grant"
    for _which, _words in (("or-later", f"either version {_number} of the license or at your option any later version"), ("only", f"version {_number} of the license")):
        SENTENCES[_words] = f"version-{_version}-{_which}"
        SENTENCES[f"{_grant} {_words}"] = f"{_name}-{_which}".lower()
        GNU_RULES += [(f"{_name}-{_which}", [f"{_kind.lower()}-grant", f"version-{_version}-{_which}"]), (f"{_name}-{_which}", [f"{_name}-{_which}".lower()])]

#: Licence and the sentence names that state it, in the order in which rules apply.
RULES = [
    ("MIT", ["mit-grant", "mit-notice-kept", "mit-warranty"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-2.0", "apache-use", "apache-copy"]),
    ("MIT", ["mit-grant"]),
    ("MIT", ["mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("GPL-2.0-or-later", ["gpl-2-later"]),
    ("GPL-3.0-or-later", ["gpl-3-later"]),
    *GNU_RULES,
    ("MPL-2.0", ["mpl-2-notice"]),
    *((f"Apache-{v}", [f"apache-{v}"]) for v in ("1.0", "1.1", "2.0")),
    *((f"GPL-{v}.0-only", [f"gpl-{v}-notice"]) for v in "123"),
    *((name.upper(), [name]) for name in dict.fromkeys(SENTENCES.values()) if name.startswith("cc-")),
    *((name, [f"notice-{name}"]) for name in dict.fromkeys(TITLES.values())),
    *((name, [f"tag-{name}"]) for name in TAGGED),
    ("all-rights-reserved", ["reserved"]),
]


#: Marks that comments put before each line.
MARKS = r"(?m)^[ \t]*(?:/\*+|\*+/?|//+|#+|--+|;+|%+|<!--)[ \t]*"
#: A sentence ends at a stop, but not that of "v. 2.0", or at a blank line.
ENDS = r"(?<!\b[vV])[.!?:;]+(?=\s|$)|\n(?=\s*\n)"
#: Where no stop ends a line, a new sentence may start on the next one that has a capital.
CAPITALS = r"\n(?=\s*\p{Lu})"
#: A tag is a sentence of its own, whatever stands around it.
TAG = r"(?i)SPDX-License-Identifier:[ \t]*([\w.+-]+)"


def _openings(sentences: dict[str, str]) -> str:
    """Line ends after which a known sentence may start."""
    starts = "|".join(sorted({r"[^\p{L}\p{N}]+".join(s.split()[:3]) for s in sentences} | {r"\w+ under (?:the|an?)", r"this \w+ is \w+ under"}))
    return rf"\n(?=[^\p{{L}}\p{{N}}\n]*(?i:{starts})\b)"


def sentence_names(text: str = "text", sentences: dict[str, str] = SENTENCES) -> Column:
    """Names of the licence sentences of a text, in order, however its lines are wrapped.

    What is no known sentence up to its stop is cut at line ends and looked up again."""
    titled = {re.sub(NOTICE, "under ", sentence): name for sentence, name in sentences.items()}
    known = F.create_map(*(F.lit(x) for pair in titled.items() for x in pair))
    none = F.array().cast("array<string>")

    def names(part: Column, *cuts: str) -> Column:
        words = F.trim(F.regexp_replace(F.lower(part), r"[^\p{L}\p{N}]+", " "))
        name = F.try_element_at(known, F.regexp_replace(words, NOTICE, "under "))
        if not cuts:
            return F.array(name)
        smaller = F.flatten(F.transform(F.split(part, cuts[0]), lambda p: F.coalesce(names(p, *cuts[1:]), none)))
        return F.when(name.isNotNull(), F.array(name)).when(F.contains(part, F.lit("\n")), smaller)

    body = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), MARKS, "")
    body = F.regexp_replace(body, TAG, "\n\nspdx license identifier $1\n\n")
    found = F.flatten(F.transform(F.split(body, ENDS), lambda p: F.coalesce(names(p, _openings(sentences), CAPITALS, "\n"), none)))
    return F.filter(found, lambda name: name.isNotNull())


def scan_licences(
    docs: DataFrame, text: str = "text", sentences: dict[str, str] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES
) -> DataFrame:
    """All columns of `docs` but the text, with `licences` (in rule order) and `licence_sentences`.

    `sentences` maps lower-case sentences without punctuation to names, and `rules` lists licences
    with the names that state them, longer ones first; pass others to recognise more.

    Both are empty arrays for null or empty texts and texts without a licence sentence.
    Columns of `docs` with these names are replaced. Each row is handled where it is read."""
    kept = [c for c in docs.columns if c not in (text, "licences", "licence_sentences")]
    ordered = F.array(*(F.struct(F.lit(name).alias("licence"), F.lit(f" {'  '.join(s)} ").alias("sentences")) for name, s in rules))
    start = F.struct(F.concat(F.lit(" "), F.array_join("licence_sentences", "  "), F.lit(" ")).alias("left"), F.array().cast("array<string>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        hit = F.contains(state["left"], rule["sentences"])
        rest = F.struct(F.replace(state["left"], rule["sentences"], F.lit("|")).alias("left"), F.array_append(state["found"], rule["licence"]).alias("found"))
        return F.when(hit, rest).otherwise(state)

    named = docs.select(*kept, sentence_names(text, sentences).alias("licence_sentences"))
    found = F.array_distinct(F.aggregate(ordered, start, apply, lambda state: state["found"]))
    none = F.array().cast("array<string>")
    return named.select(*kept, F.when(F.size("licence_sentences") > 0, found).otherwise(none).alias("licences"), "licence_sentences")
