"""Licences recognised by their sentences.

A text is cut into sentences and clauses, which are normalised and looked up
among known licence sentences. The identifiers found, in order, are then held
against rules, longest first: a full licence text is a run of several
sentences, a notice a single one. Sentences that a rule has used are not
available to later ones. Every text is handled where it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripaudit.llm.columns import let

#: What comes before and after the name of a licence in a notice.
_UNDER = ("(?:.* )?(?<!not )(?:released|licensed|distributed|available|licenses this file to you) under (?:the )?"
          "(?:terms (?:and conditions )?of )?(?:the |an? )?")
_REST = "(?: .*)?"
_GNU = [("agpl", "affero general", ["3(?: 0)?"]), ("lgpl", "lesser general", ["3(?: 0)?", "2 1"]),
        ("gpl", "general", ["3(?: 0)?", "2(?: 0)?"])]
#: Identifier and pattern of each normalised sentence: lower case, words joined by single spaces.
SENTENCES = {
    "mit-grant": "(?:.* )?permission is hereby granted free of charge to any person obtaining a copy of "
                 "this software and associated documentation files .*",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all "
                  "copies or substantial portions of the software",
    "as-is": "(?:.* )?the software is provided as is without warranty of any kind .*",
    "isc-grant": "(?:.* )?permission to use copy modify and or distribute this software for any purpose "
                 "with or without fee is hereby granted .*",
    "bsd-grant": "(?:.* )?redistribution and use in source and binary forms with or without modification "
                 "are permitted provided that the following conditions are met.*",
    "bsd-source": "(?:1 )?redistributions of source code must retain the above copyright notice .*",
    "bsd-binary": "(?:2 )?redistributions in binary form must reproduce the above copyright notice .*",
    "bsd-endorse": "(?:3 )?neither the name of .* may be used to endorse or promote products .*",
    "apache-notice": f"{_UNDER}apache(?: software)?(?: license)? ?(?:version |v ?)?2(?: 0)?{_REST}",
    "apache-copy": "you may obtain a copy of the license at .*apache.*",
    "mit-named": f"{_UNDER}mit license{_REST}",
    "bsd2-named": f"{_UNDER}(?:2 clause |simplified )bsd license{_REST}",
    "bsd-named": f"{_UNDER}(?:3 clause |new |modified )?bsd license{_REST}",
    **{f"{short}{version[0]}-{kind}": f"{_UNDER}(?:gnu )?(?:{name} public license|{short})(?: {short})? ?"
                                      f"(?:version |v ?)?{version}{end}"
       for short, name, versions in _GNU for version in versions
       for kind, end in (("later", f" or (?:at your option )?(?:any )?later{_REST}"), ("named", _REST))},
    **{f"{short}{version[0]}-fixed": "(?:.* )?you can redistribute it and or modify it under the terms of (?:version "
                                     f"{version} of the gnu {name} public license|the gnu {name} public license "
                                     f"(?:version |v ?){version}){_REST}"
       for short, name, versions in _GNU for version in versions},
    "gpl-redistribute": "(?:.* )?you can redistribute it and or modify it under the terms of the gnu general "
                        "public license .*",
    "lgpl-redistribute": "(?:.* )?you can redistribute it and or modify it under the terms of the gnu lesser "
                         "general public license .*",
    "agpl-redistribute": "(?:.* )?you can redistribute it and or modify it under the terms of the gnu affero "
                         "general public license .*",
    "gpl-version-3": "either version 3 of the license or at your option any later version",
    "gpl-version-2": "either version 2 of the license or at your option any later version",
    "lgpl-version-2": "either version 2 1 of the license or at your option any later version",
    "gpl-fixed-3": f"version 3(?: 0)? of the license{_REST}",
    "gpl-fixed-2": f"version 2(?: 0)? of the license{_REST}",
    "lgpl-fixed-2": f"version 2 1 of the license{_REST}",
    "mpl-notice": f"(?:.* )?this source code form is subject to the terms of the mozilla public license v 2 0{_REST}",
    "mpl-named": f"{_UNDER}mozilla public license ?(?:version |v ?)?2(?: 0)?{_REST}",
    "epl2-named": f"{_UNDER}eclipse public license ?(?:version |v ?)?2(?: 0)?{_REST}",
    "epl1-named": f"{_UNDER}eclipse public license ?(?:version |v ?)?1(?: 0)?{_REST}",
    "cc-by": f"{_UNDER}(?:cc by|creative commons attribution) 4 0{_REST}",
    "cc-by-sa": f"{_UNDER}(?:cc by sa|creative commons attribution share ?alike) 4 0{_REST}",
    "cc-by-nc": f"{_UNDER}(?:cc by nc|creative commons attribution non ?commercial) 4 0{_REST}",
    "cc0": f"{_UNDER}(?:creative commons )?(?:cc0|zero){_REST}|.* waived all copyright and related or "
           "neighboring rights .*",
    "unlicense": f"this is free and unencumbered software released into the public domain|{_UNDER}unlicense{_REST}",
    "spdx": "(?:.* )?spdx license identifier(?: .*)?",
    "reserved": "all rights reserved",
}
#: Licence and the sentences that make it up, in the order in which the rules apply.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("GPL-3.0-or-later", ["gpl-redistribute", "gpl-version-3"]),
    ("GPL-2.0-or-later", ["gpl-redistribute", "gpl-version-2"]),
    ("LGPL-3.0-or-later", ["lgpl-redistribute", "gpl-version-3"]),
    ("LGPL-2.1-or-later", ["lgpl-redistribute", "lgpl-version-2"]),
    ("AGPL-3.0-or-later", ["agpl-redistribute", "gpl-version-3"]),
    ("GPL-3.0-only", ["gpl-redistribute", "gpl-fixed-3"]),
    ("GPL-2.0-only", ["gpl-redistribute", "gpl-fixed-2"]),
    ("LGPL-3.0-only", ["lgpl-redistribute", "gpl-fixed-3"]),
    ("LGPL-2.1-only", ["lgpl-redistribute", "lgpl-fixed-2"]),
    ("AGPL-3.0-only", ["agpl-redistribute", "gpl-fixed-3"]),
    ("Apache-2.0", ["apache-notice", "apache-copy"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-notice"]),
    ("MIT", ["mit-named"]),
    ("BSD-3-Clause", ["bsd-named"]),
    ("BSD-2-Clause", ["bsd2-named"]),
    *((f"{name}-{end}", [f"{short}-{kind}"]) for name, short in (
        ("GPL-3.0", "gpl3"), ("GPL-2.0", "gpl2"), ("LGPL-3.0", "lgpl3"), ("LGPL-2.1", "lgpl2"), ("AGPL-3.0", "agpl3"))
      for end, kind in (("or-later", "later"), ("only", "named"), ("only", "fixed"))),
    ("MPL-2.0", ["mpl-notice"]),
    ("MPL-2.0", ["mpl-named"]),
    ("EPL-2.0", ["epl2-named"]),
    ("EPL-1.0", ["epl1-named"]),
    ("CC0-1.0", ["cc0"]),
    ("Unlicense", ["unlicense"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("all-rights-reserved", ["reserved"]),
]
#: Every known sentence holds one of these words.
CUES = "licen[sc]|cc0|released|distributed|available|waived|permission|permitted|redistribut|copyright|software|endorse|reserved"

#: The expression behind an SPDX tag, and the licences in it: neither operators nor exceptions.
TAG = (r"(?i)SPDX-License-Identifier:[ \t]*(\(*[\w.+-]*[\w+]\)*"
       r"(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]*[\w+]\)*)*+)")
TAGGED = r"(?i)(?<![\w.+-])(?<!WITH )(?!(?:AND|OR|WITH|NONE|NOASSERTION)(?![\w.+-]))[\w.+-]+"
#: Other spellings of GNU licences in tags.
_OLD = {f"{name}{old}": f"{name}-{new}" for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")
        for old, new in (("", "only"), ("+", "or-later"))}


def normalise(sentence: Column) -> Column:
    """Lower-case words and numbers, joined by single spaces."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def sentences(text: Column) -> Column:
    """Sentences, normalised; lines that a comment or a narrow page has wrapped are joined.

    A sentence ends at a full stop, colon or semicolon before white space, but
    not after an abbreviation, at an empty line, and behind a short line if the
    next one starts like a new sentence.
    """
    flat = F.regexp_replace(text, r"\n[ \t]*+(?:[*#;]++|//++|--)*+[ \t]*+(?:(?=[\p{Ll}(\"])|(?<=[^\n]{45}\n.{0,9})(?=[^\s]))", " ")
    return F.transform(F.split(flat, r"(?<!\b(?i:v|inc|ltd|co|corp|llc))[.:;]+(?=\s|$)|,(?=\s+either version)|\n"), normalise)


def _tagged(text: Column) -> Column:
    """Licences that SPDX tags name, in the spelling of the rules where these know them."""
    spelling = {name.lower(): name for name, _ in RULES} | {old.lower(): new for old, new in _OLD.items()}
    names = F.create_map(*(F.lit(x) for pair in spelling.items() for x in pair))
    found = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(TAG), F.lit(1)),
                                  lambda e: F.regexp_extract_all(e, F.lit(TAGGED), F.lit(0))))
    return F.transform(found, lambda n: F.coalesce(F.try_element_at(names, F.lower(n)), n))


def _identify(sentence: Column) -> Column:
    """Identifier of a known sentence, else null."""
    known = F.lit(None).cast("string")
    for name, pattern in reversed(SENTENCES.items()):
        known = F.when(sentence.rlike(f"^(?:{pattern})$"), name).otherwise(known)
    return known


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the recognised sentences and the licences they amount to.

    ``license_sentences`` lists identifiers in text order, ``licenses`` the
distinct licences in rule order, then those of SPDX tags; both are empty for a null or empty text or
    one without licence. Columns that bear these names already are replaced.
    """
    cue = F.col(text).rlike(f"(?i){CUES}")  # spares most texts the cutting
    likely = F.filter(sentences(F.col(text)), lambda s: s.rlike(CUES))
    found = F.filter(F.transform(likely, _identify), lambda s: s.isNotNull())
    none = F.array().cast("array<string>")
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(f" {'  '.join(run)} ").alias("run"))
                      for name, run in RULES))

    def apply(state: Column, rule: Column) -> Column:
        return F.when(state["left"].contains(rule["run"]), F.struct(
            F.replace(state["left"], rule["run"], F.lit(" | ")).alias("left"),
            F.array_append(state["named"], rule["name"]).alias("named"))).otherwise(state)

    def named(ids: Column) -> Column:
        left = F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" "))
        return F.array_distinct(F.aggregate(
            rules, F.struct(left.alias("left"), none.alias("named")), apply, lambda s: s["named"]))

    result = let(F.coalesce(F.when(cue, found), none), lambda ids: F.struct(
        ids.alias("license_sentences"), F.when(F.size(ids) > 0, F.array_union(named(ids), F.when(
            F.array_contains(ids, "spdx"), _tagged(F.col(text))).otherwise(none))).otherwise(none).alias("licenses")))
    own = [c for c in docs.columns if c not in ("license_sentences", "licenses")]
    # The row travels as one column, so that no name of its own can clash with a step's.
    return docs.select(F.struct("*").alias("row"), result.alias("result")).select(
        *(F.col("row")[c].alias(c) for c in own), "result.license_sentences", "result.licenses")


def document_licenses(docs: DataFrame) -> DataFrame:
    """The licences that each document names or carries."""
    return scan_licenses(docs.select("doc_id", "text")).drop("text")
