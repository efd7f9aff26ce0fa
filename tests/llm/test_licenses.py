from coinpulse.llm.licenses import SENTENCES, find_licenses
from tests.llm.texts import ODD, documents


def licenses(spark, *texts):
    rows = find_licenses(documents(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    return [(r.licenses, r.unmatched) for r in rows]


def test_sentences_and_ordered_rules(spark):
    grant = ". ".join(SENTENCES[s] for s in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-name")) + "."
    wrapped = "x\n\n" + SENTENCES["mit-title"] + "\n\n" + SENTENCES["mit-grant"].replace(" software ", "\nsoftware ", 1) + "\n\n" + SENTENCES["mit-notice"] + ".\n"
    found = licenses(
        spark,
        "Some words.\nReleased under the MIT License.\nMore words.",
        "LICENSED under the apache license; version 2.0!",
        grant.replace(": ", ":\n"),
        wrapped,
        "Licensed under CC BY-NC 4.0. Released under the MIT License. Released under the MIT License.",
        "All rights reserved.",
        "They spoke of the MIT License at length, which grants nothing.",
    )
    assert found[0] == (["MIT"], [])
    assert found[1] == (["Apache-2.0"], [])
    assert found[2] == (["BSD-3-Clause"], [])
    assert found[3] == (["MIT"], [])
    assert found[4] == (["MIT", "CC-BY-NC-4.0"], [])
    assert found[5] == ([], ["all-rights"])
    assert found[6] == ([], [])


def test_a_long_grant_hides_no_short_notice(spark):
    grant = SENTENCES["mit-grant"].replace(" software ", "\n * software ", 1) + "\n\n" + SENTENCES["mit-notice"] + ".\n"
    found = licenses(
        spark,
        "Licensed under CC BY 4.0\nby the authors\n\n" + grant,
        "Licensed under CC BY 4.0\n" + grant,
        'Licensed under the Apache License, Version 2.0\n(the "License")\nLicensed under CC BY-SA 4.0\nby the authors',
    )
    assert [sorted(names) for names, _ in found] == [["CC-BY-4.0", "MIT"], ["CC-BY-4.0", "MIT"], ["Apache-2.0", "CC-BY-SA-4.0"]]


def test_usual_wordings(spark):
    mozilla = """/* This Source Code Form is subject to the terms of the Mozilla Public
     * License, v. 2.0. If a copy of the MPL was not distributed with this
     * file, You can obtain one at http://mozilla.org/MPL/2.0/. */"""
    expected = {
        "This project is licensed under the MIT License.": "MIT",
        "# SPDX-License-Identifier: Apache-2.0\nimport os": "Apache-2.0",
        mozilla: "MPL-2.0",
        "This library is distributed under the terms of the GNU Lesser General Public License, version 2.1 or later.": "LGPL-2.1-or-later",
        "Words before. This software is released under the 3-Clause BSD License.": "BSD-3-Clause",
        "License: GPLv3": "GPL-3.0-only",
        "// SPDX-License-Identifier: AGPL-3.0-or-later": "AGPL-3.0-or-later",
        SENTENCES["isc-grant"] + ".": "ISC",
        "Distributed under the Eclipse Public License 2.0": "EPL-2.0",
        "Released under the\n-- Apache License 2.0!": "Apache-2.0",
    }
    assert licenses(spark, *expected) == [([name], []) for name in expected.values()]
    nothing = ["A license: MIT has one", "This project is licensed under a MIT License of sorts", "Licensed under", "MIT", "License: none"]
    assert licenses(spark, *nothing) == [([], [])] * len(nothing)


def test_odd_documents(spark):
    rows = find_licenses(documents(spark, ODD)).collect()
    assert len(rows) == len(ODD)
    assert all(r.licenses == r.sentences == r.unmatched == [] for r in rows)
    assert find_licenses(documents(spark, [])).count() == 0
