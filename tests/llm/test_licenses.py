"""Licence statements in the wordings that people use. All texts are made up for the test."""

import pytest

from tidemark.llm import licenses

BODY = (
    'Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated '
    'documentation files (the "Software"), to deal in the Software without restriction.'
)
FOUNDATION = (
    "it under the terms of the GNU General Public License as published by\nthe Free Software Foundation, "
    "either version 3 of the License, or\n(at your option) any later version."
)


@pytest.mark.parametrize(("text", "expected"), [
    ("// SPDX-License-Identifier: MIT", ["MIT"]),
    ("SPDX-License-Identifier: CC-BY-SA-4.0", ["CC-BY-SA-4.0"]),
    (BODY, ["MIT"]),
    ("This work is under the Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
    ("Creative Commons Attribution-NonCommercial-ShareAlike 3.0", ["CC-BY-NC-SA-3.0"]),
    ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007", ["GPL-3.0"]),
    (FOUNDATION, ["GPL-3.0"]),
    ("licensed under the GNU General\nPublic License, version 2", ["GPL-2.0"]),
    ("Licensed under the GNU Lesser General Public Licence, version 2.1.", ["LGPL-2.1"]),
    ("Licensed under the GNU General Public License, version 2.5", []),
    ("Licensed under CC BY-NC 4.0. Code is released under the MIT License.", ["CC-BY-NC-4.0", "MIT"]),
    ("Ours is GPLv3, theirs the Apache License 2.0. All rights reserved.", ["GPL-3.0", "Apache-2.0", "all-rights-reserved"]),
    ("A license to dream, an MIT course, all rights of way reserved.", []),
    ("", []),
])
def test_statements_by_their_usual_wordings(text, expected):
    assert [x[2] for x in licenses.statements(text, licenses.TEMPLATES)] == expected


def test_the_wording_there_saves_most():
    (saving, best), (second, _), *_ = licenses.rank("released under the mit license", licenses.TEMPLATES)
    assert best.license == "MIT" and saving > second > 0


def test_statements_inside_long_lines_of_odd_tables(spark):
    filler = "plain words without any meaning here " * 3000
    rows = [
        (1, filler + "Released under the MIT License. " + filler + "All rights reserved." + filler, "x"),
        (2, None, None), (None, "One.\nTwo.\n\nLicensed under\nCC BY 4.0", "x"), (3, "", "x"), (4, filler, None),
        (5, "MIT License", "x"), (5, "MIT License", "x"),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, license string"))
    assert sorted((r.doc_id or 0, r.line, r.license, r.statement) for r in found.collect()) == [
        (0, 5, "CC-BY-4.0", "CC BY 4.0"), (1, 1, "MIT", "MIT License"), (1, 1, "all-rights-reserved", "All rights reserved"),
        (5, 1, "MIT", "MIT License"), (5, 1, "MIT", "MIT License"),
    ]
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
