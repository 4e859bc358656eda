"""License notices: patience alignment against brute force, and planted notices."""

import itertools
import random

from eventide.llm.licenses import TEMPLATES, _increasing, align, scan_licenses


def test_increasing_is_longest():
    rng = random.Random(1)
    for _ in range(200):
        values = [rng.randrange(12) for _ in range(rng.randrange(9))]
        found = [values[i] for i in _increasing(values)]
        best = max((n for n in range(len(values) + 1) for c in itertools.combinations(values, n)
                    if all(a < b for a, b in itertools.pairwise(c))), default=0)
        assert len(found) == best and all(a < b for a, b in itertools.pairwise(found))


def test_alignment_keeps_order_and_matches_equal_words():
    rng = random.Random(2)
    for _ in range(300):
        a, b = ([rng.choice(b"abcdefgh") for _ in range(rng.randrange(12))] for _ in range(2))
        pairs = align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in itertools.pairwise(pairs))
    assert len(align(list(b"xaybzc"), list(b"aybqzc"))) == 5


def test_planted_notices(spark):
    rng = random.Random(3)
    filler = lambda n: " ".join(rng.choice(["the", "of", "under", "license", "version", "word", "2", "public"]) for _ in range(n))
    rows, want = [], {}
    for i, (name, text) in enumerate((n, t) for n, texts in TEMPLATES.items() for t in texts):
        rows.append((i, f"{filler(i * 7)}\n{text.upper()}. {filler(50)}", 1))
        want[i] = [name]
    mit, gpl = TEMPLATES["MIT"][0], TEMPLATES["GPL-3.0"][0]
    rows += [(100, f"{gpl} {gpl}. {mit}\n{gpl}", 1), (101, None, 1), (102, "", 1), (None, mit, 1), (103, filler(30_000), 1),
             (104, "The license says nothing about who released it under what", 1), (105, mit, 1), (105, mit, 1),
             (106, gpl.replace("General", "great General"), 1)]
    want |= {100: ["GPL-3.0", "MIT"], 101: [], 102: [], None: ["MIT"], 103: [], 104: [], 105: ["MIT"], 106: ["GPL-3.0"]}
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, notices int")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.licenses == want[r.doc_id], r
    assert len(next(r for r in got if r.doc_id == 100).notices) == 4


def test_headers_and_full_texts(spark):
    """Usual notices in made-up documents, each under its own name."""
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
           "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    rows = [("All rights reserved.", "LicenseRef-All-Rights-Reserved"), (gnu.format("General", 3), "GPL-3.0"),
            (gnu.format("General", 2).replace(", either", "; either"), "GPL-2.0"), (gnu.format("Lesser General", 2.1), "LGPL-2.1"),
            (gnu.format("Lesser General", 3), "LGPL-3.0"), (gnu.format("Affero General", 3), "AGPL-3.0")]
    full = {name: texts[-1] for name, texts in TEMPLATES.items() if len(texts[-1]) > 500}
    assert {"AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0",
            "MIT", "MPL-2.0"} <= full.keys()
    rows += [(f"Copyright (c) 2020 Some Author\n{text}", name) for name, text in full.items()]
    docs = [(i, f"A story about a program.\n\n{text}\nIt goes on after the notice.") for i, (text, _) in enumerate(rows)]
    for r in scan_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect():
        assert r.licenses == [rows[r.doc_id][1]], r.doc_id
        assert len(r.notices) == 1


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
