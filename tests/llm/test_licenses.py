"""Licence scans of a small made-up tree of files."""

from __future__ import annotations

from headway.llm import licenses


def test_notices_and_inheritance(spark):
    files = {
        "a/LICENSE": "Some heading\n  Licensed under the Apache License, Version 2.0.\nmore",
        "a/b/c/one.py": "import this", "a/b/COPYING.txt": "GNU General Public License, version 3", "a/b/two.py": None,
        "a/three.py": "# SPDX-License-Identifier: MIT\nimport this", "top.py": "", "d/four.py": "a license plate on a car",
        "d/e/five.py": "This work is licensed under CC BY-NC 4.0.", None: "Released under the MIT License.",
    }
    table = spark.createDataFrame([(p, t, "x") for p, t in files.items()], "path string, text string, license string")
    got = {r.path: (r.license, r.origin) for r in licenses.scan(table).collect()}
    assert got == {
        "a/LICENSE": ("Apache-2.0", "notice"), "a/b/c/one.py": ("GPL-3.0", "directory"),
        "a/b/COPYING.txt": ("GPL-3.0", "notice"), "a/b/two.py": ("GPL-3.0", "directory"), "a/three.py": ("MIT", "notice"),
        "top.py": (None, None), "d/four.py": (None, None), "d/e/five.py": ("CC-BY-NC-4.0", "notice"), None: (None, None),
    }
    assert licenses.scan(table.limit(0)).count() == 0
