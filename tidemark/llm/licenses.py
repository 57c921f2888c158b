"""Licence statements in documents, recognised by conditional compression.

A statement compresses better when the compressor already knows its wording. The text around
each word that may belong to a statement is compressed with every template as a raw zstandard
dictionary, and the templates are ranked by the bytes they save. The first one whose exact
wording is there wins: a text that leaves out, adds or replaces a telling word, such as a
version, is not that statement. Case, line breaks and words such as "under the terms of" are free.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.buffers import text_slices

#: Words that may differ: they say that a licence applies, not which.
_LINKING = frozenset(
    "a an and are by dedicated is it licensed of or released subject terms the this to under v version".split()
)
#: Words by which a statement is noticed. A template without any is noticed by its longest word.
_CUES = frozenset("cc commons endorse gpl gplv hereby lgpl lgplv agpl agplv license reserved unencumbered".split())
#: Version numbers stay whole, so that 2.1 is not 2.
_TOKEN = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")


def _plain(word: str) -> str:
    """One spelling for each word: lower case, "license", and 2 for 2.0."""
    word = word.lower().replace("licence", "license")
    return re.sub(r"(\.0)+$", "", word) if word[0].isdigit() else word


@dataclass(frozen=True)
class Template:
    """A wording by which a licence is declared."""

    license: str
    wording: str

    @cached_property
    def telling(self) -> tuple[str, ...]:
        return tuple(w for w in map(_plain, _TOKEN.findall(self.wording)) if w not in _LINKING)

    @cached_property
    def cue(self) -> str:
        return next((w for w in self.telling if w in _CUES), max(self.telling, key=len))


def _creative_commons() -> Iterator[Template]:
    names = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
    for parts in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        for version in ("3.0", "4.0"):
            full = "-".join(names[p] for p in parts.split("-"))
            yield Template(f"CC-{parts}-{version}", f"Licensed under CC {parts} {version}")
            yield Template(f"CC-{parts}-{version}", f"Licensed under a Creative Commons {full} {version}")


def _gnu() -> Iterator[Template]:
    for short, name, versions in (
        ("GPL", "GNU General", ("2.0", "3.0")),
        ("LGPL", "GNU Lesser General", ("2.1", "3.0")),
        ("AGPL", "GNU Affero General", ("3.0",)),
    ):
        for version in versions:
            number = version.removesuffix(".0")
            for wording in (
                f"Licensed under the {name} Public License, version {number}",
                f"{name} Public License as published by the Free Software Foundation, either version {number}",
                f"{name} Public License as published by the Free Software Foundation, version {number}",
                f"version {number} of the {name} Public License",
                f"Licensed under the {short} {version}",
                f"Licensed under the {short}v{number}",
            ):
                yield Template(f"{short}-{version}", wording)


#: Names and opening words of other licences.
_NAMED = (
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Template("Apache-2.0", "Licensed under the Apache 2.0 License"),
    Template("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    Template("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    Template("BSD-3-Clause", "may be used to endorse or promote products derived from this software"),
    Template("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    Template("CC0-1.0", "Licensed under CC0 1.0"),
    Template("EPL-2.0", "Licensed under the Eclipse Public License, version 2.0"),
    Template("ISC", "Released under the ISC License"),
    Template("MIT", "Released under the MIT License"),
    Template("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    Template("MPL-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("Unlicense", "This is free and unencumbered software released into the public domain"),
    Template("all-rights-reserved", "All rights reserved"),
)


def _with_identifiers(templates: Sequence[Template]) -> tuple[Template, ...]:
    """The templates, and the machine-readable declaration of each of their licences."""
    licenses = dict.fromkeys(t.license for t in templates if t.license != "all-rights-reserved")
    return (*templates, *(Template(x, f"SPDX-License-Identifier: {x}") for x in licenses))


#: Usual declarations, by SPDX identifier where there is one.
TEMPLATES = _with_identifiers((*_NAMED, *_creative_commons(), *_gnu()))


@lru_cache
def _compressors(templates: tuple[Template, ...]) -> list[zstandard.ZstdCompressor]:
    def compressor(wording: str | None) -> zstandard.ZstdCompressor:
        known = wording and zstandard.ZstdCompressionDict(
            wording.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        return zstandard.ZstdCompressor(level=1, dict_data=known or None, write_content_size=False)

    return [compressor(None), *(compressor(t.wording) for t in templates)]


def rank(block: str, templates: tuple[Template, ...]) -> list[tuple[float, Template]]:
    """The templates by the share of the block's compressed size that knowing them saves, best first."""
    data = " ".join(block.lower().replace("licence", "license").split()).encode()
    plain, *known = (len(c.compress(data)) for c in _compressors(templates))
    order = sorted(range(len(known)), key=lambda i: (known[i], -len(templates[i].wording), i))
    return [(1 - known[i] / plain, templates[i]) for i in order]


def statements(text: str, templates: tuple[Template, ...]) -> Iterator[tuple[int, int, str, float]]:
    """Start, end, licence and saving of each statement in a text, in order."""
    cues = {t.cue for t in templates}
    longest = max(len(t.telling) for t in templates)
    telling = [
        (word, m.start(), m.end()) for m in _TOKEN.finditer(text) if (word := _plain(m[0])) not in _LINKING
    ]
    said = [word for word, _, _ in telling]
    done = 0
    for at, word in enumerate(said):
        if word not in cues or at < done:
            continue
        # A statement with this word lies within its neighbours.
        low, high = max(done, at - longest + 1), min(len(said), at + longest)
        for saving, template in rank(text[telling[low][1] : telling[high - 1][2]], templates):
            size = len(template.telling)
            fits = (
                i for i in range(max(low, at - size + 1), min(at, high - size) + 1)
                if tuple(said[i : i + size]) == template.telling
            )
            if (first := next(fits, None)) is not None:
                done = first + size
                yield telling[first][1], telling[done - 1][2], template.license, saving
                break


def _cue_pattern(templates: Sequence[Template]) -> str:
    """Matches every text that may hold a statement."""
    cues = sorted({re.escape(t.cue).replace("license", "licen[sc]e") for t in templates})
    return r"(?iu)(?<!\p{L})(" + "|".join(cues) + r")(?!\p{L})"


def scan_licenses(documents: DataFrame, templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """Licence statements: doc_id, line (from 1), license, saving and the statement's text.

    One row per statement, several in a line included; ``line`` is where it begins. Documents
    without one, null and empty texts have no row. Rows that repeat a document are scanned
    each on its own.
    """
    chosen = tuple(templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                found = []
                for row, text in enumerate(rows.column("text").to_pylist()):
                    breaks = [m.start() for m in re.finditer("\n", text)]
                    found += [
                        (row, bisect_right(breaks, start) + 1, license, saving, text[start:end])
                        for start, end, license, saving in statements(text, chosen)
                    ]
                row, line, license, saving, statement = zip(*found, strict=True) if found else ((),) * 5
                yield pa.record_batch(
                    [
                        rows.column("doc_id").take(pa.array(row, pa.int64())), pa.array(line, pa.int32()),
                        pa.array(license, pa.string()), pa.array(saving, pa.float64()), pa.array(statement, pa.string()),
                    ],
                    names=["doc_id", "line", "license", "saving", "statement"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.where(F.col("text").rlike(_cue_pattern(chosen))).select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, line int, license string, saving double, statement string"
    )
