"""Licences recognised by their sentences, with DataFrame functions alone."""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known licence sentences by identifier, as published.
SENTENCES = {
    "mit-name": "MIT License",
    "mit-notice": "Released under the MIT License.",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"
    ),
    "mit-condition": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software."
    ),
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License."
    ),
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-grant-3": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."
    ),
    "gpl-grant-2": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version."
    ),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer."
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution."
    ),
    "bsd-names": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."
    ),
    "bsd-author": (
        "The name of the author may not be used to endorse or promote products derived from this software without "
        "specific prior written permission."
    ),
    "bsd-as-is": (
        'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
        "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
        "PARTICULAR PURPOSE ARE DISCLAIMED."
    ),
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "reserved": "All rights reserved.",
    "0bsd-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted."
    ),
    "mpl-header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
    "mpl-header-https": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    "cc0-title": "CC0 1.0 Universal",
    "cc0-dedication": (
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring "
        "rights to this software to the public domain worldwide."
    ),
    "cc0-waiver": (
        "To the extent possible under law, the person who associated CC0 with this work has waived all copyright and "
        "related or neighboring rights to this work."
    ),
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "zlib-grant": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely, subject to the following restrictions"
    ),
    "boost-notice": "Distributed under the Boost Software License, Version 1.0.",
    "boost-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "epl-title": "Eclipse Public License - v 2.0",
}

#: What each sequence of licence sentences stands for.  Between them may lie unknown sentences, and those that
#: name a licence by themselves, such as "All rights reserved."
RULES = [
    ("MIT", ["mit-name"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-header"]),
    ("GPL-3.0-only", ["gpl3-notice"]),
    ("GPL-3.0-or-later", ["gpl-grant-3"]),
    ("GPL-2.0-or-later", ["gpl-grant-2"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-as-is"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "bsd-as-is"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("LicenseRef-all-rights-reserved", ["reserved"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-author", "bsd-as-is"]),
    ("0BSD", ["0bsd-grant"]),
    ("MPL-2.0", ["mpl-header"]),
    ("MPL-2.0", ["mpl-header-https"]),
    ("CC0-1.0", ["cc0-title"]),
    ("CC0-1.0", ["cc0-dedication"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("Unlicense", ["unlicense"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-notice"]),
    ("BSL-1.0", ["boost-title"]),
    ("EPL-2.0", ["epl-title"]),
]


def _add(license: str, name: str, sentence: str) -> None:
    words = lambda text: re.findall(r"\w+", text.lower())
    if words(sentence) not in map(words, SENTENCES.values()):
        SENTENCES[name] = sentence
        RULES.append((license, [name]))


#: The GNU licences share their notice but for the licence's name and version.
for _id, _name, _version in [
    ("GPL-1.0", "General", "1"),
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
]:
    for _work in ("program", "library"):
        _start = f"This {_work} is free software: you can redistribute it and/or modify it under the terms of the GNU "
        _by = "as published by the Free Software Foundation"
        _key = f"{_id.lower()}-{_work}"
        for _i, _which in enumerate([f"version {_version} of the License", f"version {_version}"]):
            _later = f"{_start}{_name} Public License {_by}, either {_which}, or (at your option) any later version."
            _add(f"{_id}-or-later", f"{_key}-later-{_i}", _later)
            _add(f"{_id}-only", f"{_key}-only-{_i}", f"{_start}{_name} Public License {_by}, {_which}.")
        _add(f"{_id}-only", f"{_key}-only-2", f"{_start}{_name} Public License version {_version} {_by}.")
    _add(f"{_id}-only", f"{_id.lower()}-notice", f"This work is licensed under the GNU {_name} Public License, version {_version}.")

#: One-line notices by the licence's name, and tags by its identifier.
for _id, _name in {
    "Apache-2.0": "Apache License 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "ISC": "ISC License",
    "MPL-2.0": "Mozilla Public License 2.0",
    "EPL-2.0": "Eclipse Public License 2.0",
    "BSL-1.0": "Boost Software License 1.0",
    "Zlib": "zlib License",
    "Unlicense": "Unlicense",
    "CC0-1.0": "CC0 1.0",
}.items():
    _add(_id, f"{_id.lower()}-licensed", f"Licensed under the {_name}.")
for _terms in ("", "-ShareAlike", "-NonCommercial", "-NoDerivatives", "-NonCommercial-ShareAlike", "-NonCommercial-NoDerivatives"):
    _short = "".join({"ShareAlike": "-SA", "NonCommercial": "-NC", "NoDerivatives": "-ND"}[part] for part in _terms.split("-")[1:])
    for _i, _kind in enumerate([" International License", " International", " License", ""]):
        _notice = f"This work is licensed under a Creative Commons Attribution{_terms} 4.0{_kind}."
        _add(f"CC-BY{_short}-4.0", f"cc-by{_short.lower()}-notice-{_i}", _notice)
for _id in sorted({name for name, _ in RULES if not name.startswith("LicenseRef")}):
    _add(_id, f"{_id.lower()}-tag", f"SPDX-License-Identifier: {_id}")

#: The record separator, which parts sentences in other text too.
MARK = "\x1e"
#: A sentence ends at a stop before white space, and at a line without letters or digits.  The colons of licence tags
#: and of "free software: you can", which is often written with a semicolon, end none.
_END = r"(?<!license-identifier)(?!:[^\p{L}\p{N}]+you can)[.!?:]+(?=\s|$)|\R[^\p{L}\p{N}\r\n]*\R"

#: What stands between words, and up to forty words of a holder's name.
_GAP = r"[^\p{L}\p{N}]+"
_NAME = rf"(?:{_GAP}[\p{{L}}\p{{N}}]+){{1,40}}?{_GAP}"
#: Where a licence names its holder, the words before and after, and what the catalogue has between.
_HOLDERS = [
    ("neither the name of", "may be used to endorse", "the copyright holder nor the names of its contributors"),
    ("this software is provided by", "as is and any express", "the copyright holders and contributors"),
]


#: How a notice begins, before it names the licence: "This project is licensed under the terms of the ...".
_NOTICE = (
    rf"(^ ?|{MARK})(?:(?:(?:this|the|our) (?:[\p{{L}}\p{{N}}]+ ){{1,3}}?|it )is )?(?:released|licensed|distributed) under "
    r"(?:the terms of )?(?:the |an? )?"
)


def normalise(text: Column, end: str = _END) -> Column:
    """The sentences of a text: words in lower case with one space between, ``MARK`` after each sentence.

    Notices that differ only in what they call the work, or in "released" and "licensed", become the same.
    """
    marked = F.regexp_replace(F.lower(text), end, MARK)
    plain = F.regexp_replace(F.regexp_replace(marked, rf"[^\p{{L}}\p{{N}}{MARK}]+", " "), rf" ?{MARK}[ {MARK}]*", MARK)
    return F.regexp_replace(plain, _NOTICE, "$1licensed under ")


def _without_holders(text: Column) -> Column:
    """Put the catalogue's words where licences name their holders, whose names may have stops."""
    for before, after, words in _HOLDERS:
        start, end = (_GAP.join(part.split()) for part in (before, after))
        text = F.regexp_replace(text, rf"(?i)\b{start}\b{_NAME}(?={end}\b)", f"{before} {words} ")
    return text


def _catalogue(spark: SparkSession) -> DataFrame:
    """One row: ``known``, what the parts of ``SENTENCES`` stand for, ``rules``, as sequences of parts, and the parts
    that are a rule ``alone``.

    Stops within a sentence part it as they part the texts.  The last part has
    the sentence's identifier, those before it have a number added.  A sentence
    written without its inner stops stands for all of its parts.
    """
    plain = spark.createDataFrame(list(SENTENCES.items()), "name string, sentence string")
    known, parts = {}, {}
    for name, text in plain.select("name", normalise(F.col("sentence"))).collect():
        # Numbers alone are no part: texts are full of them.
        found = [part.strip() for part in text.split(MARK) if any(c.isalpha() for c in part)]
        for i, part in enumerate(found, 1):
            known.setdefault(part, [name if i == len(found) else f"{name}.{i}"])
        parts[name] = [known[part][0] for part in found]
        known.setdefault(" ".join(text.replace(MARK, " ").split()), parts[name])
    rules = [{"license": license, "parts": f" {' '.join(x for name in names for x in parts[name])} "} for license, names in RULES]
    alone = sorted({rule["parts"].strip() for rule in rules if " " not in rule["parts"].strip()})
    types = "known map<string, array<string>>, rules array<struct<license: string, parts: string>>, alone array<string>"
    row = json.dumps({"known": known, "rules": rules, "alone": alone})
    return spark.range(1).select(F.from_json(F.lit(row), types).alias("x")).select("x.*")


def _known(text: Column, end: str, known: Column) -> Column:
    """The identifiers of the licence sentences of a text, in order."""
    sentences = F.transform(F.split(normalise(text, end), MARK), lambda s: F.trim(s))
    return F.flatten(F.filter(F.transform(sentences, lambda s: F.try_element_at(known, s)), lambda x: x.isNotNull()))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Name the licences whose sentences stand in ``docs(doc_id, text)``, in the order that a rule asks for.

    Each text is read twice: once with every line as sentences of its own, and
    once with sentences running on over line breaks, as in wrapped notices.
    Case, punctuation and comment marks make no difference.

    Returns a row per row of ``docs``: ``doc_id``, ``licenses`` (distinct SPDX
    identifiers, sorted; empty for null and empty texts) and ``sentences`` (the
    identifiers of the licence sentences, or their parts, found in the reading
    that finds more, or in the second one if both find as many).
    """
    read = docs.select("doc_id", _without_holders(F.col("text")).alias("text"))
    # The catalogue is a table of one row.
    read = read.crossJoin(F.broadcast(_catalogue(docs.sparkSession)))
    none = F.array().cast("array<string>")
    read = read.select(
        *("doc_id", "rules", "alone"),
        F.coalesce(_known(F.col("text"), rf"{_END}|\R", F.col("known")), none).alias("lines"),
        F.coalesce(_known(F.col("text"), _END, F.col("known")), none).alias("wrapped"),
    )
    sequence = lambda names: F.concat(F.lit(" "), F.array_join(names, " "), F.lit(" |"))
    clauses = lambda names: F.filter(names, lambda name: ~F.array_contains("alone", name))
    text = F.concat(*(sequence(part) for name in ("lines", "wrapped") for part in (F.col(name), clauses(name))))
    found = F.transform(F.filter("rules", lambda rule: F.contains(F.col("text"), rule["parts"])), lambda rule: rule["license"])
    more = F.when(F.size("wrapped") >= F.size("lines"), F.col("wrapped")).otherwise(F.col("lines"))
    return read.select("doc_id", "rules", text.alias("text"), more.alias("sentences")).select(
        "doc_id", F.array_sort(F.array_distinct(found)).alias("licenses"), "sentences"
    )
