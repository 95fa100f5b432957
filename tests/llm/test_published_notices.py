"""Notices of widely used licences, wrapped as they are published."""

from tripaudit.llm import licenses

GNU = """This {what} is free software; you can redistribute it and/or
modify it under the terms of the GNU {name}General Public
License as published by the Free Software Foundation; {version}
"""
LATER = "either\nversion {} of the License, or (at your option) any later version."
NOTICES = {
    "LGPL-2.1-or-later": GNU.format(what="library", name="Lesser ", version=LATER.format("2.1")),
    "GPL-2.0-or-later": GNU.format(what="program", name="", version=LATER.format("2")),
    "AGPL-3.0-or-later": GNU.format(what="program", name="Affero ", version=LATER.format("3")),
    "GPL-2.0-only": """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License version 2 as
 * published by the Free Software Foundation.""",
    "LGPL-3.0-only": GNU.format(what="library", name="Lesser ", version="version 3\nof the License."),
    "Apache-2.0": """# Licensed to the Apache Software Foundation (ASF) under one or more
# contributor license agreements.  See the NOTICE file distributed with
# this work for additional information regarding copyright ownership.
# The ASF licenses this file to You under the Apache License, Version 2.0
# (the "License"); you may not use this file except in compliance with
# the License.  You may obtain a copy of the License at
#
#    http://www.apache.org/licenses/LICENSE-2.0""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation.

3. Neither the name of Example Inc. nor the names of its contributors may be used
   to endorse or promote products derived from this software.""",
}


def test_published_notices_are_recognised(spark):
    docs = spark.createDataFrame([*NOTICES.items()], "name string, text string")
    found = {r.name: r.licenses for r in licenses.scan_licenses(docs).collect()}
    assert found == {name: [name] for name in NOTICES}


def test_texts_of_a_megabyte_are_read(spark):
    parts = ["SPDX-License-Identifier: MIT", " OR MIT", " AND (", "licensed under ", "\n * ", "\n", "v. ", "license ", "a b. "]
    docs = spark.createDataFrame([(parts[0] + p * (1_000_000 // len(p)),) for p in parts], "text string")
    assert licenses.scan_licenses(docs).count() == len(parts)
    assert licenses.scan_licenses(docs).where("size(licenses) >= 0").count() == len(parts)
