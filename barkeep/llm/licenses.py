"""Licences declared in documents, recognised from known sentences in the order that a licence rule states.

Everything is built-in functions on one row: the text is cut into sentences, each known one becomes its
identifier, and the document's identifiers are compared with the rules. Nothing is shuffled.
"""

from __future__ import annotations

import re
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.llm.quality import let

#: What a notice may call each licence, lower-cased, with every other character than letters and digits as one space,
#: without "the" before it, "license" after it or "version" before a number. `_creative_commons` and `_gnu` add names that follow a rule.
NAMES = {
    "MIT": ("mit", "expat", "mit open source", "mit x11"),
    "Apache-2.0": ("apache license 2 0", "apache 2 0", "apache 2", "apache software license 2 0"),
    "MPL-2.0": ("mozilla public license 2 0", "mpl 2 0", "mpl 2"),
    "BSD-2-Clause": ("bsd 2 clause", "2 clause bsd", "simplified bsd", "freebsd"),
    "BSD-3-Clause": ("bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd", "revised bsd"),
    "ISC": ("isc",),
    "EPL-2.0": ("eclipse public license 2 0", "epl 2 0"),
    "BSL-1.0": ("boost software license 1 0", "bsl 1 0"),
    "Unlicense": ("unlicense",),
    "Zlib": ("zlib",),
    "CC0-1.0": ("cc0", "cc0 1 0", "cc0 1 0 universal", "creative commons zero 1 0 universal"),
}


#: The GNU families: their names and versions.
GNU = {"GPL": ("general", ("2.0", "3.0")), "LGPL": ("lesser general", ("2.1", "3.0")), "AGPL": ("affero general", ("3.0",))}


def _gnu() -> dict[str, tuple[str, ...]]:
    """The names of the GNU licences, written out or as initials, of one version or also of later ones."""
    names = {}
    for family, (kind, versions) in GNU.items():
        for version in versions:
            numbers = sorted({version.replace(".", " "), version.removesuffix(".0").replace(".", " ")})
            stems = (f"gnu {kind} public license", f"gnu {family.lower()}", family.lower())
            forms = tuple(f"{stem} {number}" for stem in stems for number in numbers)
            names[f"{family}-{version}"] = forms
            names[f"{family}-{version}-or-later"] = tuple(f"{form} or later" for form in forms)
    return names


def _creative_commons() -> dict[str, tuple[str, ...]]:
    """The names of the attribution licences: their code, or their elements written out."""
    elements = {"nc": "noncommercial", "sa": "sharealike", "nd": "noderivatives"}
    names = {}
    for version in ("3.0", "4.0"):
        for codes in ((), ("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd")):
            number = version.replace(".", " ")
            long = " ".join(["creative commons attribution", *(elements[code] for code in codes), number])
            kinds = ("", " international") if version == "4.0" else ("", " unported")
            short = " ".join(["cc by", *codes, number])
            names["-".join(["CC-BY", *map(str.upper, codes), version])] = (short, *(long + kind for kind in kinds))
    return names


NAMES |= _gnu() | _creative_commons()

#: Sentences of licence texts and file headers, written like NAMES and cut where `_SENTENCE_END` cuts them.
SENTENCES = {
    "mit-grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation "
        "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
        "permit persons to whom the software is furnished to do so subject to the following conditions"
    ),
    "mit-notice": (
        "the above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the software"
    ),
    "isc-grant": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "isc-grant-2": (
        "permission to use copy modify and distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "bsd-redistribution": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met"
    ),
    "bsd-endorsement": (
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission"
    ),
    "bsd-warranty": (
        "this software is provided by the copyright holders and contributors as is and any express or implied "
        "warranties including but not limited to the implied warranties of merchantability and fitness for a "
        "particular purpose are disclaimed"
    ),
    "apache-asf": "the asf licenses this file to you under the apache license version 2 0",
    "mpl-terms": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "unlicense-release": "this is free and unencumbered software released into the public domain",
}

#: (licence, sentences in their order). Sentences that are not known may stand between them.
RULES = [
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-2",)),
    ("Apache-2.0", ("apache-asf",)),
    ("MPL-2.0", ("mpl-terms",)),
    ("BSD-3-Clause", ("bsd-redistribution", "bsd-endorsement")),
    ("BSD-2-Clause", ("bsd-redistribution", "bsd-warranty")),
    ("Unlicense", ("unlicense-release",)),
]


def _add_gnu_notices() -> None:
    """The notice of a GNU licence is one, two or three sentences, depending on its punctuation."""
    for what in ("program", "library"):
        SENTENCES[f"gnu-free-{what}"] = f"this {what} is free software"
    for family, (kind, versions) in GNU.items():
        terms = f"{family}-terms"
        SENTENCES[terms] = (
            f"you can redistribute it and or modify it under the terms of the gnu {kind} public license as published by "
            "the free software foundation"
        )
        for version in versions:
            later, both, name = f"gnu-{version}-later", f"{family}-{version}-terms", f"{family}-{version}-or-later"
            number = version.removesuffix(".0").replace(".", " ")
            SENTENCES[later] = f"either version {number} of the license or at your option any later version"
            SENTENCES[both] = f"{SENTENCES[terms]} {SENTENCES[later]}"
            for free in ("gnu-free-program", "gnu-free-library"):
                SENTENCES[f"{free}-{both}"] = f"{SENTENCES[free]} {SENTENCES[both]}"
                RULES.extend([(name, (free, both)), (name, (free, terms, later)), (name, (f"{free}-{both}",))])


_add_gnu_notices()
RULES += [(name, (f"{name}-named",)) for name in NAMES]

#: Capitalised words within notices; after a full line they go on with its sentence.
_INNER = "Apache|Attribution|Commons|Creative|Foundation|Free|General|International|License|Public|Software|Version"
#: After a closing mark, at an empty line, or at a line that starts like a sentence (wrapped lines go on).
_SENTENCE_END = (
    r"(?<=[.!?:;])(?<!\bv\.)\s+|\n\s*\n|\n(?=[^\p{L}\p{N}\n]*\p{Lu}[\p{Ll} ])"
    rf"(?!(?<=[^\n]{{40}}\n)[^\p{{L}}\p{{N}}\n]*(?:{_INNER})\b)"
)
#: What comes before the name in a short notice, and what may follow it.
_GRANT = (
    r"^(?:(?:(?:this|the|all|our) )?(?:source )?(?:app|application|book|code|content|data|dataset|document|documentation|file|"
    r"framework|library|material|module|package|plugin|program|project|repo|repository|script|site|software|source|text|tool|"
    r"work)s? (?:is|are) |it is |this is )?(?:distributed|licensed|made available|available|open sourced|published|released)"
    r" under (?:the )?(?:terms (?:and conditions )?of (?:the )?)?(?:an? )?"
)
_REST = r"(?: only)?(?: (?:the )?license)*(?: see (?:the )?(?:file )?license(?: (?:license|file|md|txt))* for (?:more )?(?:details|information))?$"
#: How a version may be written before its number.
_VERSION = r" ?(?:version |v ?)(?=\d)"
#: A tag or field that names licences, and what joins several of them.
_TAG = r"(?:SPDX-License-Identifier|\n[^\p{L}\n]{0,9}[Ll]icen[sc]e[\"']?):[ \t\"']*([\w.+()][\w.+() \t-]*)"
_JOINTS = r"[()]|\s(?:AND|OR|WITH)\s"


def _plain(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def _short_notice(sentence: Column) -> Column:
    """`under` and the licence's name for a plain sentence that puts something under a licence; others stay."""
    named = F.regexp_replace(F.regexp_replace(F.regexp_replace(sentence, "licence", "license"), _GRANT, "under "), _REST, "")
    return F.when(F.contains(sentence, F.lit(" under ")), named).otherwise(sentence)


def _one_spelling(name: Column) -> Column:
    """Versions of licences written in one way."""
    return F.regexp_replace(F.regexp_replace(name, _VERSION, " "), "or any later.*", "or later")


@cache
def known_sentences() -> dict[str, str]:
    """The identifier of every plain sentence that is looked up. A title such as "MIT License" names its licence too."""
    known = {sentence: name for name, sentence in SENTENCES.items()}
    for license, names in NAMES.items():
        for name in {*names, license.lower().replace("-", " ").replace(".", " ")}:
            title = name if " license" in name else f"{name} license"
            versions = (re.sub(r" (?=\d)", mark, title, count=1) for mark in (" ", " version ", " v"))
            known |= dict.fromkeys((f"under {name}", f"tag {name}", *versions), f"{license}-named")
    return known


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences in a text: first those of tags, then the others in text order."""
    known = known_sentences()
    tags = F.flatten(F.transform(F.regexp_extract_all(F.concat(F.lit("\n"), text), F.lit(_TAG)), lambda tag: F.split(tag, _JOINTS)))
    tags = F.transform(tags, lambda tag: F.concat(F.lit("tag "), F.regexp_replace(_one_spelling(_plain(tag)), _REST, "")))
    sentences = F.transform(F.transform(F.split(text, _SENTENCE_END), _plain), _short_notice)
    sentences = F.transform(sentences, lambda s: F.when(F.startswith(s, F.lit("under ")), _one_spelling(s)).otherwise(s))
    # A long list of literals is searched as a hash set, so only known sentences are looked up one by one.
    found = F.filter(F.concat(tags, sentences), lambda sentence: sentence.isin(*known))
    place = lambda sentence: F.array_position(F.lit([*known]), sentence).cast("int")
    return F.transform(found, lambda sentence: F.get(F.lit([*known.values()]), place(sentence) - 1))


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (key, license, sentences) once for each licence that a document declares.

    `sentences` holds all known sentence identifiers of the document. Documents without a licence, with a null
    or an empty text have no row; repeated rows are reported each. Other columns are ignored.
    """

    def licenses(ids: Column) -> Column:
        line = F.concat(F.lit(","), F.array_join(ids, ","), F.lit(","))
        found = [F.when(F.contains(line, F.lit(f",{','.join(order)},")), F.lit(name)) for name, order in RULES]
        names = F.when(F.size(ids) > 0, F.array_distinct(F.array_compact(F.array(*found))))
        return F.struct(ids.alias("ids"), names.alias("names"))

    scanned = docs.select(F.col(key), let(sentence_ids(F.col(text)), licenses).alias("scan"))
    return scanned.select(F.col(key), F.explode("scan.names").alias("license"), F.col("scan.ids").alias("sentences"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that documents declare."""
    return find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
