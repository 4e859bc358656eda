"""License notices in documents, found by patience alignment with templates.

Words that occur once in both the template and the text are anchors. The
longest increasing subsequence of their positions is kept, and the gaps between
them are aligned the same way. The share of the template's words that are
matched is the notice's coverage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping
from importlib.resources import files

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.decontamination import words_of
from eventide.llm.session import prepare


def _gnu(kind: str, version: str) -> list[str]:
    """Statement and standard headers of a GNU license."""
    name = f"GNU {kind} Public License"
    return [f"licensed under the {name}, version {version}",
            f"under the terms of the {name} as published by the Free Software Foundation, either version {version}",
            f"under the terms of the {name} version {version} as published by the Free Software Foundation"]


def _creative_commons(short: str, terms: str) -> list[str]:
    """Statements of a Creative Commons license, and how its legal code begins: the variants share most of the rest."""
    name = f"Creative Commons {terms} 4.0 International"
    return [f"Licensed under CC {short} 4.0", f"licensed under a {name} License",
            f"you accept and agree to be bound by the terms and conditions of this {name} Public License"]


#: Statements and headers of common notices by SPDX identifier.
_STATEMENTS = {
    "AGPL-3.0": _gnu("Affero General", "3"),
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": ["Licensed under CC0 1.0", "has waived all copyright and related or neighboring rights to"],
    "GPL-1.0": _gnu("General", "1"),
    "GPL-2.0": _gnu("General", "2"),
    "GPL-3.0": _gnu("General", "3"),
    "ISC": ["Licensed under the ISC License", "Released under the ISC License"],
    "LGPL-2.0": _gnu("Library General", "2"),
    "LGPL-2.1": _gnu("Lesser General", "2.1"),
    "LGPL-3.0": _gnu("Lesser General", "3"),
    "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}


def _full_texts() -> dict[str, str]:
    """Terms of common licenses, without copyright lines and appendices, by SPDX identifier."""
    folder = files("eventide.llm") / "license_texts"
    return {text.name.removesuffix(".txt"): text.read_text(encoding="utf-8") for text in folder.iterdir()}


_FULL = _full_texts()
#: What is looked for by default: statements, headers and full texts.
TEMPLATES = {name: texts + ([_FULL[name]] if name in _FULL else []) for name, texts in _STATEMENTS.items()}


def _increasing(values: list[int]) -> list[int]:
    """Indexes of a longest increasing subsequence, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    below = [-1] * len(values)
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        below[i] = piles[pile - 1] if pile else -1
        tops[pile:pile + 1], piles[pile:pile + 1] = [value], [i]
    found, at = [], piles[-1] if piles else -1
    while at >= 0:
        found.append(at)
        at = below[at]
    return found[::-1]


def align(template: list[bytes], text: list[bytes]) -> list[tuple[int, int]]:
    """Matched positions (template, text), increasing in both."""
    matched, gaps = [], [(0, len(template), 0, len(text))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and template[a] == text[b]:
            matched.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and template[a_end - 1] == text[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matched.append((a_end, b_end))
        once_a, once_b = Counter(template[a:a_end]), Counter(text[b:b_end])
        place = {w: i for i, w in enumerate(text[b:b_end], b) if once_b[w] == 1}
        anchors = [(i, place[w]) for i, w in enumerate(template[a:a_end], a) if once_a[w] == 1 and w in place]
        anchors = [anchors[k] for k in _increasing([j for _, j in anchors])]
        matched += anchors
        for (i, j), (i_end, j_end) in zip([(a - 1, b - 1), *anchors], [*anchors, (a_end, b_end)], strict=True):
            if anchors and i + 1 < i_end and j + 1 < j_end:
                gaps.append((i + 1, i_end, j + 1, j_end))
    return sorted(matched)


def find_notices(words: list[bytes], templates: list[tuple[str, list[bytes]]], coverage: float) -> list[tuple]:
    """Notices (license, first word, end, coverage), none overlapping a better one."""
    found, distinct = [], set(words)
    for name, template in templates:
        size = len(template)
        if len(words) < coverage * size or sum(w in distinct for w in template) < coverage * size:
            continue
        # Windows of one and a half templates, half a template apart: each copy lies whole in one.
        own, step = set(template), max(1, size // 2)
        for start in sorted({max(0, i // step + k) * step for i, w in enumerate(words) if w in own for k in (-1, 0)}):
            part = words[start:start + size + step]
            if sum(w in own for w in part) >= coverage * size:
                matched = align(template, part)
                if len(matched) >= coverage * size:
                    found.append((len(matched) / size, len(matched), name, start + matched[0][1], start + matched[-1][1] + 1))
    taken: list[tuple] = []
    for share, _, name, first, end in sorted(found, key=lambda f: (-f[1] * f[0], f[4] - f[3], f[3], f[2])):
        if all(end <= t[1] or t[2] <= first for t in taken):
            taken.append((name, first, end, share))
    return sorted(taken, key=lambda t: t[1])


def _scan(templates: Mapping[str, list[str]], coverage: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = [(name, words_of(text)) for name, texts in templates.items() for text in texts]
        for batch in batches:
            notices = [find_notices(words_of(text), known, coverage) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "notices": [
                [{"license": n, "first_word": a, "end_word": b, "coverage": c} for n, a, b, c in some] for some in notices]})
    return run


def scan_licenses(docs: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES, coverage: float = 0.85,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find license notices that cover ``coverage`` or more of a template's words.

    Returns one row per document: ``id_col``, ``licenses`` (distinct names,
    sorted) and ``notices`` (license, first_word, end_word, coverage) in text
    order. Where notices overlap, the one with more matched words counts. Null
    and empty texts have none; null ids and repeated rows are scanned like any
    other; other columns are ignored.
    """
    prepare(docs.sparkSession)
    found = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(
        _scan(dict(templates), coverage),
        "id long, notices array<struct<license string, first_word long, end_word long, coverage double>>")
    return found.select(F.col("id").alias(id_col), F.sort_array(F.array_distinct("notices.license")).alias("licenses"), "notices")
