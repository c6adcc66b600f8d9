"""Licence digests on reworded and odd texts."""

from stratus.llm.licences import KNOWN, find_licences, long_licences


def test_whole_texts_notices_and_odd_rows(spark):
    mit = KNOWN[0][1]
    rows = {
        1: (f"Copyright (c) 2020 A. Person\n\n{mit.upper()}", "MIT", [], 0),
        2: (mit.replace("sublicense", "sublicence").replace("\n", " \r\n "), "MIT", [], 0),
        3: (mit + " More.", None, [], 0),
        4: ("Some text.\n  released under the MIT licence\nMore.\nLicensed under CC BY-NC 4.0.\nReleased under the MIT License.", None, ["CC-BY-NC-4.0", "MIT"], 3),
        5: ("Released under the MIT License.", "MIT", ["MIT"], 1),
        6: ("", None, [], 0),
        7: (None, None, [], 0),
    }
    docs = spark.createDataFrame([(i, r[0], "x") for i, r in rows.items()] + [(5, rows[5][0], "x")], "doc_id long, text string, lines string")
    found = find_licences(docs).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        assert (r.whole_text, r.notices, r.n_notices) == rows[r.id][1:], r.id
    assert find_licences(docs.limit(0)).count() == 0


def test_long_licences_in_other_forms(spark):
    texts = dict(reversed(long_licences()))
    bsd = texts["BSD-3-Clause"]
    apache = texts["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 A. Person")
    cases = list(texts.items())
    cases += [("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2020, A. Person\nAll rights reserved.\n\n" + bsd)]
    # One word a line, so that every spelling of two words is broken.
    cases += [("BSD-2-Clause", "\n".join(texts["BSD-2-Clause"].replace("COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR").split()))]
    cases += [("BSD-3-Clause", bsd.replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* "))]
    cases += [("Apache-2.0", apache), ("Apache-2.0", apache.partition("APPENDIX")[0]), ("MIT", "MIT License\n\n" + KNOWN[0][1])]
    cases += [("GPL-3.0", texts["GPL-3.0"].partition("How to Apply These Terms")[0].rstrip()), (None, bsd[:-30])]
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "CC-BY-SA-4.0"} <= set(texts)
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    found = {r.id: r.whole_text for r in find_licences(docs).collect()}
    assert [found[i] for i in range(len(cases))] == [name for name, _ in cases]
