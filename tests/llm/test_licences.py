"""Licence texts and notices in documents."""

from __future__ import annotations

from pathlib import Path

import pytest

from riskloom.llm import licences
from riskloom.llm.licences import KNOWN, canonical_lines, find_licences, known_licences


def test_whole_texts_and_notices(spark):
    mit = KNOWN[0][1]
    rows = [
        (1, "MIT Licence\n\nCopyright (c) 2020 Someone\n(C) 2021 Another\n© Third\n\n" + mit.upper().replace(",", " ;")),
        (2, mit.replace("\n", " ").replace("Permission", "  PERMISSION")),
        (3, mit + "\nand more"),
        (4, "A story.\nlicensed under the apache license version 2.0\nEnd.\nReleased under the MIT licence!"),
        (5, "It says: Licensed under the Apache License, Version 2.0. Fine."),
        (6, None), (7, ""), (8, "Copyright 2020\n...\n"), (9, "All Rights Reserved"), (9, "All Rights Reserved"),
        (10, "x\n" * 100_000),
    ]
    docs = spark.createDataFrame([(*r, "a") for r in rows], "doc_id long, text string, licence string")
    found = {r.doc_id: (r.licence, r.notices) for r in find_licences(docs, known_licences(spark)).collect()}
    none = (None, [])
    own = "LicenseRef-all-rights-reserved"
    assert found == {1: ("MIT", []), 2: ("MIT", ["MIT"]), 3: none, 4: (None, ["Apache-2.0", "MIT"]), 5: none, 6: none,
                     7: none, 8: none, 9: (own, [own]), 10: none}


def test_own_registry_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "Do what you like."), (None, "hm")], "doc_id long, text string")
    known = known_licences(spark, [("B", "do WHAT you like"), ("A", "Do what you like!"), ("C", ""), ("D", None)])
    assert {r.doc_id: r.licence for r in find_licences(docs, known).collect()} == {1: "A", None: None}
    assert {r.doc_id: r.licence for r in find_licences(docs, known.limit(0)).collect()} == {1: None, None: None}
    assert find_licences(docs.limit(0), known).count() == 0


def test_full_texts_of_common_licences():
    form = lambda text: b" ".join(canonical_lines(text.encode()))
    known = {form(text): licence for licence, text in KNOWN}
    texts = Path(licences.__file__).with_name("licence_texts")
    for name in ("Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"):
        text = (texts / f"{name}.txt").read_text()
        assert known[form(text.upper())] == name
        assert known[form(text.partition("END OF TERMS AND CONDITIONS")[0])] == name


@pytest.mark.parametrize("n", [2, 3])
def test_bsd_licences(n):
    form = lambda text: b" ".join(canonical_lines(text.encode()))
    text = next(text for licence, text in KNOWN if licence == f"BSD-{n}-Clause")
    known = {form(text): licence for licence, text in KNOWN}
    assert known[form("Copyright (c) 2020, Someone\n" + text.partition("reserved.")[2])] == f"BSD-{n}-Clause"
