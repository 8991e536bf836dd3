"""Recognise licences by the sentences they are made of, with built-in functions.

A text is cut into sentences, which are reduced to their words. A sentence is known by
its opening words, if it belongs to a licence's own text, or as a notice, if it says that
something is under a named licence. The ids of the known sentences, in their order, are
matched against rules: a rule names the sentences that a licence consists of.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Comment marks at the start and end of lines.
MARKS = r"(?m)^[\x20\t#*/;%<!>|-]+|[\x20\t*#|\r]+$"

# Where a sentence ends: at a full stop (not that of "v. 2"), at a colon that ends a line, at an empty
# line, and before a line or phrase that commonly opens a notice.
CUT = (
    r"(?i)(?<!\bv)[.!?]+[\"')\]]*(?=\s|$)|:(?=\n)|\n\s*\n|\s(?=all rights reserved)"
    r"|\n(?=(?:licensed|released|distributed|permission|redistributions?|copyright|spdx|you may|this (?:program|file|work|project|software|source|is)) )"
)

# Words of a notice before the name of the licence.
NOTICE = (
    r"(?:(?:[^ ]+ )*?(?<!not |never )(?:(?:licensed|released|distributed|redistributed|published|provided|available|covered|modify it) under|(?:is|are) subject to)"
    r" (?:either (?:of )?)?(?:the )?(?:terms (?:and conditions )?of )?(?:either )?(?:the |an |a )?"
    r"|(?:spdx )?licen[cs]e (?:identifier )?(?:is )?(?:the )?"
    r"|(?:[^ ]+ ){1,6}?uses (?:the |an |a ))"
)

# After a name without the word license or a version, such as MIT, only these may follow.
AFTER_SHORT = r"(?= licen[cs]e\b| or | and | see | as published| with | which |$)"


def _gnu(*names: str, version: str) -> tuple[str, ...]:
    forms = ("{} version {}", "{} v{}", "{} {}", "{}v{}", "{} as published by the free software foundation either version {}", "{} as published by the free software foundation version {}")
    return tuple(form.format(name, version) for name in names for form in forms)


# Names of licences in notices, in lower case, words only.
NAMES = {
    "apache-notice": ("apache license version 2 0", "apache license 2 0", "apache 2 0", "apache 2 0 license", "apache license v2 0"),
    "mit-notice": ("mit license", "mit licence", "mit"),
    "gpl3-notice": _gnu("gnu general public license", "gnu gpl", "gpl", version="3"),
    "gpl2-notice": _gnu("gnu general public license", "gnu gpl", "gpl", version="2"),
    "gpl-notice": ("gnu general public license", "gnu gpl", "gpl"),
    "lgpl3-notice": _gnu("gnu lesser general public license", "gnu lgpl", "lgpl", version="3"),
    "lgpl21-notice": _gnu("gnu lesser general public license", "gnu lgpl", "lgpl", version="2 1"),
    "lgpl-notice": ("gnu lesser general public license", "gnu library general public license", "gnu lgpl", "lgpl"),
    "agpl3-notice": _gnu("gnu affero general public license", "gnu agpl", "agpl", version="3"),
    "mpl-notice": ("mozilla public license version 2 0", "mozilla public license v 2 0", "mozilla public license 2 0", "mpl 2 0"),
    "epl2-notice": ("eclipse public license 2 0", "eclipse public license v 2 0", "eclipse public license version 2 0", "eclipse public license v2 0", "epl 2 0"),
    "epl1-notice": ("eclipse public license 1 0", "eclipse public license v 1 0", "eclipse public license version 1 0", "eclipse public license v1 0", "epl 1 0"),
    "isc-notice": ("isc license", "isc"),
    "bsd2-notice": ("bsd 2 clause", "2 clause bsd", "simplified bsd license"),
    "bsd3-notice": ("bsd 3 clause", "3 clause bsd", "new bsd license", "modified bsd license"),
    "bsd-notice": ("bsd license", "bsd style license"),
    "unlicense-notice": ("unlicense",),
    "cc-by-nc-notice": ("cc by nc 4 0", "creative commons attribution noncommercial 4 0", "creative commons attribution non commercial 4 0"),
    "cc-by-notice": ("cc by 4 0", "creative commons attribution 4 0"),
    "cc-by-sa-notice": ("cc by sa 4 0", "creative commons attribution sharealike 4 0", "creative commons attribution share alike 4 0"),
    "cc0-notice": ("cc0 1 0", "cc0", "creative commons zero v1 0 universal"),
}

# Opening words of the sentences of well-known licences.
SENTENCES = {
    "apache-use": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-title": "apache license version 2 0 january 2004",
    "gpl-free": "this program is free software",
    "gpl-hope": "this program is distributed in the hope that it will be useful but without any warranty",
    "gpl3-title": "gnu general public license version 3 29 june 2007",
    "gpl2-title": "gnu general public license version 2 june 1991",
    "lgpl3-title": "gnu lesser general public license version 3 29 june 2007",
    "lgpl21-title": "gnu lesser general public license version 2 1 february 1999",
    "agpl3-title": "gnu affero general public license version 3 19 november 2007",
    "mpl-terms": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "mpl-title": "mozilla public license version 2 0",
    "epl2-title": "eclipse public license v 2 0",
    "epl1-title": "eclipse public license v 1 0",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "unlicense-free": "this is free and unencumbered software released into the public domain",
    "cc0-title": "cc0 1 0 universal",
    "cc0-long-title": "creative commons cc0 1 0 universal",
    "bsd-conditions": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation",
    "bsd-names": "neither the name of",
    "mit-title": "mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "mit-notice-kept": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "rights-reserved": "all rights reserved",
}

# Licence or notice: the sentences it needs, in order; others may stand between.
RULES = {
    "Apache-2.0": [["apache-notice"], ["apache-use", "apache-copy"], ["apache-title"]],
    "MIT": [["mit-notice"], ["mit-title"], ["mit-grant"], ["mit-notice-kept"]],
    "GPL-3.0": [["gpl3-notice"], ["gpl3-title"]],
    "GPL-2.0": [["gpl2-notice"], ["gpl2-title"]],
    "GPL": [["gpl-notice"], ["gpl-free  gpl-hope"]],  # with a notice between them, that one counts
    "LGPL-3.0": [["lgpl3-notice"], ["lgpl3-title"]],
    "LGPL-2.1": [["lgpl21-notice"], ["lgpl21-title"]],
    "LGPL": [["lgpl-notice"]],
    "AGPL-3.0": [["agpl3-notice"], ["agpl3-title"]],
    "MPL-2.0": [["mpl-notice"], ["mpl-terms"], ["mpl-title"]],
    "EPL-2.0": [["epl2-notice"], ["epl2-title"]],
    "EPL-1.0": [["epl1-notice"], ["epl1-title"]],
    "ISC": [["isc-notice"], ["isc-grant"]],
    "Unlicense": [["unlicense-notice"], ["unlicense-free"]],
    "CC-BY-NC-4.0": [["cc-by-nc-notice"]],
    "CC-BY-4.0": [["cc-by-notice"]],
    "CC-BY-SA-4.0": [["cc-by-sa-notice"]],
    "CC0-1.0": [["cc0-notice"], ["cc0-title"], ["cc0-long-title"]],
    "BSD-3-Clause": [["bsd3-notice"], ["bsd-conditions", "bsd-source", "bsd-binary", "bsd-names"]],
    "BSD-2-Clause": [["bsd2-notice"], ["bsd-conditions", "bsd-source", "bsd-binary"]],
    "BSD": [["bsd-notice"]],
    "all-rights-reserved": [["rights-reserved"]],
}

# A licence whose sentences are part of another's counts only without that one.
PART_OF = {"BSD-2-Clause": "BSD-3-Clause"}

# Every known sentence and notice holds one of these in lower case, so other texts and sentences need no closer look.
CUES = (
    r"licen|rights[^a-z]+reserved|free[^a-z]+software|warranty|redistributions?[^a-z]|permission|public[^a-z]+domain|cc0|subject[^a-z]+to|neither[^a-z]+the[^a-z]+name"
    r"|(?:released|distributed|published|provided|available|covered|modify[^a-z]+it)[^a-z]+under|copyright[^a-z]+notice|uses[^a-z]+(?:the|an?)[^a-z]"
)


def sentences(text: Column) -> Column:
    """The sentences of a text, each in lower case with everything but letters and digits as single spaces."""
    parts = F.split(F.regexp_replace(text, MARKS, ""), CUT)
    return F.transform(parts, lambda x: F.trim(F.regexp_replace(F.lower(x), r"[^\p{L}\p{N}]+", " ")))


def _any(phrases: list[str]) -> str:
    return "(?:" + "|".join(sorted(phrases, key=len, reverse=True)) + ")"


def scan_licences(docs: DataFrame) -> DataFrame:
    """Add licence_sentences and licences, two arrays of names, to the documents.

    licence_sentences has the ids of the known sentences of the text in order, with
    repeats; a notice that names two licences has an id for each. licences has the rules
    that they fulfil, in the order of RULES. A null or empty text has neither. Columns of
    these names are replaced; rows are otherwise left as they are.
    """
    names = {phrase: name for name, phrases in NAMES.items() for phrase in phrases}
    openings = {phrase: name for name, phrase in SENTENCES.items()}
    short = [x for x in names if not any(c.isdigit() for c in x) and "licen" not in x]
    name = f"(?:{_any([x for x in names if x not in short])}\\b|{_any(short)}{AFTER_SHORT})"
    notice = f"^{NOTICE}({name})(?:(?: licen[cs]e)? (?:or|and) (?:the )?({name}))?"
    opening = rf"^(?:\d+ |[a-z] )?({_any([*openings])})\b"
    by_name, by_opening = [F.create_map(*[F.lit(x) for pair in table.items() for x in pair]) for table in (names, openings)]

    def ids(sentence: Column) -> Column:
        named = [F.try_element_at(by_name, F.regexp_extract(sentence, notice, k)) for k in (1, 2)]
        return F.array_compact(F.array(F.try_element_at(by_opening, F.regexp_extract(sentence, opening, 1)), *named))

    found = F.flatten(F.transform(F.filter(sentences(F.col("text")), lambda x: x.rlike(CUES)), ids))
    docs = docs.withColumn("licence_sentences", F.when(F.lower("text").rlike(CUES), found).otherwise(F.expr("cast(array() as array<string>)")))

    def met(line: Column, licence: str) -> Column:
        return line.rlike("|".join(".*".join(f" {s} " for s in way) for way in RULES[licence]))

    def fulfilled(line: Column) -> Column:
        return F.array_compact(F.array(*[F.when(met(line, x) & ~met(line, PART_OF[x]) if x in PART_OF else met(line, x), F.lit(x)) for x in RULES]))

    # As an element of an array the line is made once, not once for each rule.
    line = F.concat(F.lit(" "), F.array_join("licence_sentences", "  "), F.lit(" "))
    return docs.withColumn("licences", F.element_at(F.transform(F.array(line), fulfilled), 1))
