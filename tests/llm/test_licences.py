from __future__ import annotations

from importlib.resources import files

from tillroll.llm.licences import KNOWN_LICENCES, scan_licences


def test_canonical_copies_are_found(spark):
    mit = KNOWN_LICENCES[-2][1]
    rows = [
        (1, "Copyright (c) 2020 Some Author\n\n" + mit.upper().replace(" ", "   ")),
        (2, "© 1999-2003 A. N. Other\n" + mit.replace("sublicense", "sub-licence").replace('"', "'")),
        (3, mit + " And more."),
        (4, "Some prose.\n  * released under the M.I.T licence\n  * Released under the MIT Licence!\nLicensed under CC-BY-NC 4.0\nEnd"),
        (5, "released under the mit license"),
        (6, None),
        (7, " \n "),
        (8, "A licence to cook."),
        (8, "A licence to cook."),
        (None, mit),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.text_licence, r.notices) for r in scan_licences(table).collect()}
    assert found == {
        1: ("MIT", []),
        2: ("MIT", []),
        3: (None, []),
        4: (None, ["CC-BY-NC-4.0", "MIT"]),
        5: ("MIT", ["MIT"]),
        6: (None, []),
        7: (None, []),
        8: (None, []),
    }
    assert scan_licences(table.limit(0)).count() == 0


def test_own_collection(spark):
    own = spark.createDataFrame([("House", "Use as you like."), ("Zed", "use AS you like"), (None, "x"), ("Empty", " ")], "licence string, text string")
    table = spark.createDataFrame([(1, "USE, as you like"), (2, " ")], "doc_id long, text string")
    assert {r.doc_id: r.text_licence for r in scan_licences(table, own).collect()} == {1: "House", 2: None}


def test_complete_licence_files(spark):
    """Whole files as projects hold them; the authors are made up for the test."""
    full = {f.name.removesuffix(".txt"): f.read_text() for f in files("tillroll.llm").joinpath("licence_texts").iterdir()}
    mit, isc = KNOWN_LICENCES[-2][1], KNOWN_LICENCES[-1][1]
    bsd = full["BSD-3-Clause"].replace("the copyright holder nor", "Example Works Ltd. nor")
    texts = [*full.items()] + [
        ("MIT", f"MIT License\n\nCopyright (c) 2021 Some Author\n\n{mit}\n"),
        ("MIT", f"# The MIT License (MIT)\n\nCopyright © 2021 Some Author\n\n{mit}\n"),
        ("ISC", f"ISC License\n\nCopyright (c) 2021, Some Author\n\n{isc}\n"),
        ("BSD-3-Clause", f"BSD 3-Clause License\n\nCopyright (c) 2021, Example Works\nAll rights reserved.\n\n{bsd}"),
        ("Apache-2.0", full["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2021 Some Author")),
        ("Apache-2.0", full["Apache-2.0"].split("APPENDIX:")[0]),
    ]
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.text_licence for r in scan_licences(table).collect()}
    assert [found[i] for i in range(len(texts))] == [licence for licence, _ in texts]
