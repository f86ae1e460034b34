"""License notices in text, retrieved by MinHash bands over overlapping windows.

The templates are short notices and the full texts in ``license_texts``, cut into
overlapping passages. A window is at most 1.5 times as long as the template it is
meant for. It is looked at if two of 12 minhashes agree; for a whole copy the
chance that fewer do is below 0.0001. A match is then confirmed by exact
containment of the template's word pairs, among them all those of the license's name.
"""

from __future__ import annotations

import re
from functools import lru_cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkcast.llm.words import hash_words, hashed_rows, mix, text_bytes, with_id

#: How a license is named after "under the" or "under". Each name has to match word by word.
NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License"],
    "BSD": ["the BSD License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "ISC": ["the ISC License"],
    "Unlicense": ["the Unlicense"],
    "GPL": ["the GNU General Public License", "the terms of the GNU General Public License", "the GPL"],
    "LGPL": ["the GNU Lesser General Public License", "the terms of the GNU Lesser General Public License",
             # These also begin "LGPL v2.1".
             "the LGPL", "the LGPL v2", "the LGPLv2"],
    "AGPL": ["the GNU Affero General Public License", "the terms of the GNU Affero General Public License"],
    "MPL-1.1": ["the Mozilla Public License, Version 1.1", "the Mozilla Public License 1.1"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0", "the Mozilla Public License, v. 2.0", "the Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0 1.0", "the CC0 1.0 Universal"],
}
for _name, _title, _versions in (("GPL", "General", "123"), ("LGPL", "Lesser General", ("2.1", "3")), ("LGPL", "Library General", ("2.0",)),
                                 ("AGPL", "Affero General", "3")):
    for _version in _versions:
        NAMES.setdefault(f"{_name}-{float(_version)}", []).extend(
            [f"the GNU {_title} Public License, version {_version}", f"the GNU {_title} Public License v{_version}",
             f"the {_name} v{_version}", f"the {_name}v{_version}", f"the {_name}-{float(_version)}"])
for _kind, _title in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                      ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                      ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _version, _scope in (("4.0", "International"), ("3.0", "Unported")):
        NAMES[f"CC-{_kind}-{_version}"] = [f"CC {_kind} {_version}", f"a Creative Commons {_title} {_version} {_scope} License",
                                           f"the Creative Commons {_title} {_version} {_scope} License"]

#: Notices by license. Words between asterisks have to match exactly.
NOTICES = [(_name, f"under *{_title}*") for _name, _titles in NAMES.items() for _title in _titles] + [
    ("All-rights-reserved", "*All rights reserved.*"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
] + [(f"{_name}-{_version}.0", f"redistribute it and/or modify it under the terms of the *GNU {_title} Public License* as published by "
      f"the Free Software Foundation, either *version {_version} of the License*, or (at your option) any later version")
     for _name, _title, _version in (("GPL", "General", 2), ("GPL", "General", 3), ("LGPL", "Lesser General", 3), ("AGPL", "Affero General", 3))]
#: Pairs of words in a passage of a full text, and steps between windows.
PASSAGE, STEPS, BANDS = 40, (1, 2, 4, 10), 12


def _shingles(words: np.ndarray) -> np.ndarray:
    """A hash for each pair of neighbouring words."""
    return mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]) if len(words) > 1 else words[:0]


def _factors() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 63, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _pairs(text: str) -> np.ndarray:
    return _shingles(hash_words(*text_bytes(pa.array([text.lower()])), marks=False)[0])


@lru_cache(maxsize=4)
def _passages(least: float) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """License, word pairs and telling pairs of each passage of the full texts.

    A passage that several licenses hold names them all, joined by " or ".
    """
    titles = np.concatenate([_pairs(t.removeprefix("the terms of ")) for titles in NAMES.values() for t in titles])
    texts = {f.name.removesuffix(".txt"): _pairs(f.read_text("utf-8"))
             for f in sorted(files("rinkcast.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name) if f.name.endswith(".txt")}
    found = {}
    for name, pairs in texts.items():
        inside = {other: np.isin(pairs, own) for other, own in texts.items()}
        end = max(0, len(pairs) - PASSAGE)
        for at in {*range(0, end, PASSAGE // 2), end}:
            part = slice(at, at + PASSAGE)
            telling = np.isin(pairs[part], titles)
            holders = [other for other, same in inside.items() if same[part].mean() >= least and same[part][telling].all()]
            found[pairs[part].tobytes()] = (" or ".join(holders), pairs[part], pairs[part][telling])
    return list(found.values())


def _sought(templates: list[tuple[str, np.ndarray, np.ndarray]]) -> dict[int, dict[int, tuple[np.ndarray, np.ndarray]]]:
    """Templates and their minhashes, both in the order of the minhashes of each band, by step and steps in a window."""
    groups: dict[int, dict[int, list]] = {}
    for row, (_, pairs, _) in enumerate(templates):
        if len(pairs):
            step = max(s for s in STEPS if s <= max(1, len(pairs) // 4))
            groups.setdefault(step, {}).setdefault(-(-len(pairs) // step) + 1, []).append(row)
    found: dict[int, dict] = {}
    for step, spans in groups.items():
        for span, rows in spans.items():
            keys = np.array([(templates[r][1][None] * _factors()[:, None]).min(axis=1) for r in rows]).T
            order = np.argsort(keys, axis=1, kind="stable")
            found.setdefault(step, {})[span] = np.array(rows)[order], np.take_along_axis(keys, order, axis=1)
    return found


def _met(pairs: np.ndarray, blocks: np.ndarray, spans: dict) -> np.ndarray:
    """Places in ``blocks`` and templates that agree in two minhashes or more."""
    met = []
    for band, factor in enumerate(_factors()):
        low = np.minimum.reduceat(pairs * factor, blocks)
        window = low.copy()
        for k in range(1, max(spans) + 1):
            if k in spans:
                rows, keys = spans[k][0][band], spans[k][1][band]
                first = np.searchsorted(keys, window)
                at = np.flatnonzero(keys[np.minimum(first, len(keys) - 1)] == window)
                n = np.searchsorted(keys, window[at], side="right") - first[at]
                place = np.repeat(first[at] - np.cumsum(n) + n, n) + np.arange(n.sum())
                met.append(np.repeat(at, n) << 32 | rows[place])
            np.minimum(window[:-k], low[k:], out=window[:-k])
    found, n = np.unique(np.concatenate(met), return_counts=True)
    return found[n > 1]


def _settled(names: set[str]) -> set[str]:
    """Leave out names without a version, and choices between licenses, that a more exact name settles."""
    exact = {n for n in names if " or " not in n}
    return {n for n in names if not any(e != n and (e == own or e.startswith(own + "-")) for own in n.split(" or ") for e in exact)}


def _matched(templates: list[tuple[str, np.ndarray, np.ndarray]], least: float):
    def run(batches):
        sought = _sought(templates)
        distinct = [np.unique(pairs) for _, pairs, _ in templates]
        # Eight pairs of each template, and how many of them a window with a large enough share holds at least.
        probes = np.array([np.resize(pairs, 8) for pairs in distinct])
        need = np.array([8 - int((1 - least) * len(pairs) + 1e-6) * -(-8 // max(1, len(pairs))) for pairs in distinct])
        for batch in batches:
            found: dict[int, dict[str, tuple[float, int]]] = {}
            for first, last, words, rows in hashed_rows(batch.column(1), marks=False):
                pairs = _shingles(words)
                if not len(pairs):
                    continue
                for step, spans in sought.items():
                    # Blocks of ``step`` pairs, begun anew in each row; a pair across two rows does no harm,
                    # as matches are confirmed within the row.
                    blocks = np.concatenate([np.arange(a, b, step) for a, b in zip(rows[:-1].tolist(), rows[1:].tolist())])
                    blocks = blocks[blocks < len(pairs)]
                    met = _met(pairs, blocks, spans)
                    near = pairs[np.minimum(blocks[met >> 32][:, None] + np.arange(max(spans) * step), len(pairs) - 1)]
                    sample = probes[met & 0xFFFFFFFF]
                    held = sum((near == sample[:, k, None]).any(axis=1).astype(int) for k in range(8))
                    for code in met[held >= need[met & 0xFFFFFFFF]].tolist():
                        start, (name, own, telling) = int(blocks[code >> 32]), templates[code & 0xFFFFFFFF]
                        doc = int(np.searchsorted(rows, start, side="right")) - 1
                        part = pairs[start:min(start + (-(-len(own) // step) + 1) * step, max(start, rows[doc + 1] - 1))]
                        share = np.isin(distinct[code & 0xFFFFFFFF], part).mean()
                        if share >= least and np.isin(telling, part).all():
                            known, at = found.setdefault(first + doc, {}).get(name, (0.0, len(pairs)))
                            found[first + doc][name] = max(known, float(share)), min(at, start - int(rows[doc]))
            rows = [(doc, name, *names[name]) for doc, names in found.items() for name in sorted(_settled(set(names)))]
            if rows:
                doc, name, share, start = zip(*rows)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc)), *map(pa.array, (name, share, start))],
                                                 names=["id", "license", "share", "first_word"])
    return run


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, id_col: str = "doc_id",
                  text_col: str = "text", least: float = 0.9) -> DataFrame:
    """License notices that each whole text holds.

    ``notices`` lists (license, text) pairs. By default these are short notices and the full
    texts of common licenses: MIT, ISC, BSD with 2 and 3 clauses, Apache 2.0, GPL 1 to 3,
    LGPL 2 to 3, AGPL 3, MPL 1.1 and 2.0, GFDL 1.2 and 1.3, Artistic 1.0, CC0 and the Unlicense.
    Of GFDL and Artistic only the full text is known, of the other Creative Commons
    licenses (3.0 and 4.0) only the notices. "All rights reserved" is reported as well.

    A notice is found where a window holds ``least`` of its distinct word pairs, without
    regard to case and punctuation, and all words that the notice has between asterisks.
    Wording that several licenses share is reported as "one or other", unless the text
    also holds a notice that tells which.

    Returns one row per document row and license: the id, ``license``, ``share`` (the
    largest share of a notice found) and ``first_word`` (where the earliest window
    begins). A text that is NULL, empty or without a notice has no row. Other columns
    are ignored. Rows that repeat an id are reported as one document.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    templates = [(name, _pairs(text), np.concatenate([_pairs(""), *map(_pairs, re.findall(r"\*(.+?)\*", text))]))
                 for name, text in notices or NOTICES]
    if not notices:
        templates += _passages(least)
    rows = texts.mapInArrow(_matched(templates, least), with_id(texts, "license string, share double, first_word bigint"))
    return rows.groupBy("id", "license").agg(F.max("share").alias("share"), F.min("first_word").alias("first_word")) \
        .withColumnRenamed("id", id_col)
