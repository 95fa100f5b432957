"""Licence notices and tags as they are commonly written."""

from tripaudit.llm import licenses


def test_common_notices_and_tags(spark):
    again = "you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published"
    cases = {
        "// SPDX-License-Identifier: MIT\nint x;": ["MIT"],
        "/* SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0) OR apache-2.0 */":
            ["GPL-2.0-or-later", "Apache-2.0"],
        "SPDX-License-Identifier: Zlib.": ["Zlib"], "The SPDX-License-Identifier: ": [],
        "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "It is not licensed under the MIT License.": [],
        "Licensed under the Apache License, Version 2.0 (the \"License\");": ["Apache-2.0"],
        "Distributed under the GNU Lesser General Public License v2.1 or later.": ["LGPL-2.1-or-later"],
        "Released under the GNU General Public License version 3.": ["GPL-3.0-only"],
        "Released under the AGPLv3.": ["AGPL-3.0-only"],
        again.format("Lesser") + ", either version 2.1 of the License, or (at your option) any later version.":
            ["LGPL-2.1-or-later"],
        again.format("Affero") + ", either version 3 of the License, or (at your option) any later version.":
            ["AGPL-3.0-or-later"],
        "Released under CC0 1.0 Universal.": ["CC0-1.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "This is made available under the terms of the Eclipse Public License 2.0 which comes with it.": ["EPL-2.0"],
    }
    docs = spark.createDataFrame([(t,) for t in cases], "text string")
    assert {r.text: r.licenses for r in licenses.scan_licenses(docs).collect()} == cases
