"""Licences named in texts: known sentences first, then ordered rules over them."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinpulse.llm.tables import read_table

#: Licence sentences as they are usually written, by the identifier of what they say.
SENTENCES = {
    "apache-2-header": "Licensed under the Apache License, Version 2.0",
    "apache-2-header-the-license": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-compliance": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-as-is": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    "mit-released": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-title": "The MIT License (MIT)",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "gpl-3": "This work is licensed under the GNU General Public License, version 3",
    "gpl-2": "This work is licensed under the GNU General Public License, version 2",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-hope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-name": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "cc-by-4": "Licensed under CC BY 4.0",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0",
    "cc-by-4-long": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    "all-rights": "All rights reserved",
    "gpl-2-free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "lgpl-3-free": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "lgpl-2-free": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "agpl-3-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "mpl-2-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "mpl-2-copy": "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/",
    "mpl-2-copy-https": "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "epl-2-terms": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "unlicense": "This is free and unencumbered software released into the public domain",
}

#: Openings of a one-line notice; the name of a licence follows.
NOTICES = [
    "SPDX-License-Identifier:", "License:", "Licensed under", "Released under", "Distributed under", "Available under",
    *[f"This {work} is {given} under" for work in ("project", "software", "work", "code", "program", "library", "file", "package")
      for given in ("licensed", "released", "distributed", "made available")],
]

#: What a one-line notice calls each licence, its SPDX identifier aside. An article and "the terms of" may stand before it.
NAMES = {
    "MIT": ["MIT License", "MIT licence"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPLv2"],
    "GPL-2.0-or-later": ["GNU General Public License, version 2 or later", "GNU General Public License v2.0 or later", "GPLv2+"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPLv3"],
    "GPL-3.0-or-later": ["GNU General Public License, version 3 or later", "GNU General Public License v3.0 or later", "GPLv3 or later"],
    "LGPL-2.1-only": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPLv2.1"],
    "LGPL-2.1-or-later": ["GNU Lesser General Public License, version 2.1 or later"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "LGPLv3"],
    "LGPL-3.0-or-later": ["GNU Lesser General Public License, version 3 or later"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "AGPLv3"],
    "AGPL-3.0-or-later": ["GNU Affero General Public License, version 3 or later"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "Unlicense": ["The Unlicense"],
}

#: Licences by the run of sentences that grants them. Longer rules come first and
#: take their sentences, so that a part of a long grant isn't read as another one.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-name"]),
    ("Apache-2.0", ["apache-2-header-the-license", "apache-compliance", "apache-copy", "apache-as-is"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-title", "mit-grant", "mit-notice"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-hope"]),
    ("GPL-3.0-or-later", ["gpl-free"]),
    ("Apache-2.0", ["apache-2-header-the-license"]),
    ("Apache-2.0", ["apache-2-header"]),
    ("MIT", ["mit-released"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-title"]),
    ("GPL-3.0-only", ["gpl-3"]),
    ("GPL-2.0-only", ["gpl-2"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-4.0", ["cc-by-4-long"]),
    ("CC0-1.0", ["cc0"]),
    ("GPL-2.0-or-later", ["gpl-2-free", "gpl-hope"]),
    ("GPL-2.0-or-later", ["gpl-2-free"]),
    ("LGPL-3.0-or-later", ["lgpl-3-free"]),
    ("LGPL-2.1-or-later", ["lgpl-2-free"]),
    ("AGPL-3.0-or-later", ["agpl-3-free", "gpl-hope"]),
    ("AGPL-3.0-or-later", ["agpl-3-free"]),
    ("MPL-2.0", ["mpl-2-form", "mpl-2-copy"]),
    ("MPL-2.0", ["mpl-2-form", "mpl-2-copy-https"]),
    ("MPL-2.0", ["mpl-2-form"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("EPL-2.0", ["epl-2-terms"]),
    ("Unlicense", ["unlicense"]),
    *[(name, [f"notice-{name}"]) for name in NAMES],
]


def normalised(sentence: Column) -> Column:
    """Lower case, with every run of other than letters and digits as one space."""
    return F.trim(F.regexp_replace(F.lower(sentence), "[^\\p{L}\\p{N}]+", " "))


_GAP = "[^\\p{L}\\p{N}]"
_FILLING = "(?:the terms of )?(?:the |an? )?"


def _plain(words: str) -> str:
    """``normalised`` for the tables above, which are ASCII."""
    return " ".join(re.findall("[a-z0-9]+", words.lower()))


def _one_of(phrases: list[str]) -> str:
    """Pattern of any of the phrases, the longest first, with anything but letters and digits between words."""
    return "|".join(sorted((_plain(p).replace(" ", f"{_GAP}++") for p in phrases), key=len, reverse=True))


def _notice() -> tuple[str, str]:
    """Patterns of the opening of a one-line notice, up to the licence, and of the licence's name."""
    filling = _FILLING.replace(" ", f"{_GAP}++")
    return f"(?:{_one_of(NOTICES)}){_GAP}++{filling}", _one_of([call for name, calls in NAMES.items() for call in (name, *calls)])


def _known_runs() -> str:
    """Pattern of every known sentence that fills whole lines.

    A sentence may be wrapped anywhere and its lines may start with comment marks,
    but it starts and ends with a line. So the lines next to it never matter.
    """
    opening, name = _notice()
    edge = "[^\\p{L}\\p{N}\\n]*+"
    return f"(?md)^{edge}({_one_of(list(SENTENCES.values()))}|{opening}(?:{name})){edge}$"


def known_sentences(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in its order.

    No sentence goes on after a blank line or after ``. ! ?`` and white space, except in ``v. 2.0``.
    """
    known = F.create_map(*[part for name, words in SENTENCES.items() for part in (F.lit(_plain(words)), F.lit(name))])
    calls = {_plain(call): name for name, all_calls in NAMES.items() for call in (name, *all_calls)}
    named = F.create_map(*[part for call, name in calls.items() for part in (F.lit(call), F.lit(f"notice-{name}"))])
    opening = f"^(?:{'|'.join(sorted(map(_plain, NOTICES), key=len, reverse=True))}) {_FILLING}(?=(?:{'|'.join(sorted(calls, key=len, reverse=True))})$)"
    parts = F.split(F.lower(text), "\\n\\s*\\n|(?<=[.!?])(?<!\\bv\\.)\\s+")
    runs = F.flatten(F.transform(parts, lambda part: F.regexp_extract_all(part, F.lit(_known_runs()), F.lit(1))))

    def identify(run: Column) -> Column:
        return F.coalesce(F.try_element_at(known, run), F.try_element_at(named, F.regexp_replace(run, opening, "")))

    return F.transform(F.transform(runs, normalised), identify)


def matched_rules(sentences: Column) -> Column:
    """Apply ``RULES`` in order to a sequence of identifiers; each match uses its sentences up.

    Returns ``licenses``, without repeats, and ``rest``, the identifiers no rule used.
    """
    rules = F.array(*[F.struct(F.lit(name).alias("license"), F.lit("".join(f"<{s}>" for s in run)).alias("run")) for name, run in RULES])
    sequence = F.concat(F.lit(""), F.array_join(F.transform(sentences, lambda s: F.concat(F.lit("<"), s, F.lit(">"))), ""))
    start = F.struct(sequence.alias("rest"), F.array().cast("array<string>").alias("licenses"))

    def apply(state: Column, rule: Column) -> Column:
        found = F.contains(state["rest"], rule["run"])
        return F.struct(
            F.when(found, F.replace(state["rest"], rule["run"], F.lit("|"))).otherwise(state["rest"]).alias("rest"),
            F.when(found, F.array_union(state["licenses"], F.array(rule["license"]))).otherwise(state["licenses"]).alias("licenses"),
        )

    return F.aggregate(rules, start, apply)


def find_licenses(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Licences of every whole text: ``sentences`` (known ones in order), ``licenses``, ``unmatched``.

    A text that is null, empty or without a known sentence has empty lists, and an
    empty table gives an empty one. Repeated rows give repeated rows. Other columns of ``docs`` are not read. Everything happens within the row, so there
    is no shuffle and no group to grow.
    """
    none = F.array().cast("array<string>")
    found = docs.select(id_column, F.coalesce(known_sentences(F.col("text")), none).alias("sentences"))
    matched = F.when(F.size("sentences") > 0, matched_rules(F.col("sentences")))
    found = found.withColumn("_matched", matched)
    return found.select(
        id_column, "sentences", F.coalesce("_matched.licenses", none).alias("licenses"),
        F.coalesce(F.regexp_extract_all("_matched.rest", F.lit("<([^>]+)>"), 1), none).alias("unmatched"),
    )


def license_findings(spark, source_dir: str) -> DataFrame:
    """Licences that each document names."""
    return find_licenses(read_table(spark, source_dir, "documents"))
