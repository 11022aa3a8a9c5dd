"""Tests for licence detection based on sentence content and order. The copyright holders are fictional."""

from cupel.llm.licenses import scan_licenses
from tests.llm.support import documents, generate_text

BSD_HEADER = """/* Copyright (c) 2020 Nobody Ltd.
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above\n *    copyright notice.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = " * 3. The name may not be used to endorse or promote\n *    products without prior written permission.\n"
MIT_HEADER = "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software.\n\n"
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies.\n\n"
AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GPL = """# This program is free software; you can redistribute it and/or modify it under the terms of the
# GNU General Public License as published by the Free Software Foundation; either version 2 of the
# License, or (at your option) any later version."""

CASES = [
    (None, [], None),
    ("", [], None),
    ("She lost her driving licence near MIT.", [], None),
    ("This code is not released under the MIT License.", [], None),
    ("All rights reserved.", ["All-Rights-Reserved"], "proprietary"),
    (
        f"{generate_text(0, 20_000)}\nReleased under the MIT Licence.\nAll rights reserved.",
        ["MIT"],
        "permissive",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Available under a Creative Commons Attribution-ShareAlike 3.0 licence",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], "permissive"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (GPL, ["GPL-2.0-or-later"], "copyleft"),
    ("// SPDX-License-Identifier: LGPL-2.1+", ["LGPL-2.1-or-later"], "weak_copyleft"),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    (
        "Released under GPLv3. Released under the MIT License. " * 2,
        ["GPL-3.0-only", "MIT"],
        "copyleft",
    ),
    ("Licensed under the Nobody Community Terms.", ["Unknown"], "unknown"),
    (
        BSD_HEADER
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE
        + AS_IS,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        BSD_HEADER + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + AS_IS,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (BSD_HEADER + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE, ["Unknown"], "unknown"),
    (
        BSD_HEADER
        + BSD_SOURCE_CLAUSE
        + " * Military use needs permission.\n"
        + BSD_BINARY_CLAUSE,
        ["Unknown"],
        "unknown",
    ),
    (MIT_HEADER + MIT_NOTICE + AS_IS, ["MIT"], "permissive"),
    (MIT_HEADER + AS_IS, ["MIT-0"], "permissive"),
]


def test_detects_license_notices(spark):
    results = sorted(
        scan_licenses(documents(spark, [text for text, _, _ in CASES])).collect()
    )
    assert [(row.licenses, row.category) for row in results] == [
        case[1:] for case in CASES
    ]
    assert results[-2].sentence_ids == ["MIT_GRANT", "MIT_NOTICE", "AS_IS"]
