"""Licence texts and notices in documents, by the Dice coefficient of word pairs."""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import read_table, text_column, text_slices
from sensorlake.llm.words import mixed, words

# Short notices as projects write them.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
LEADS = ("Licensed under", "Released under", "Distributed under", "Available under")
# What follows such a lead.
NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License version 3", "the GNU Affero General Public License v3.0", "the AGPL-3.0", "the AGPLv3 license"),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache-2.0"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License"),
    "CC-BY-4.0": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "GPL-2.0": ("the GNU General Public License version 2", "the GNU General Public License v2.0", "the GPL-2.0", "the GPLv2 license"),
    "GPL-3.0": ("the GNU General Public License version 3", "the GNU General Public License v3.0", "the GPL-3.0", "the GPLv3 license"),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License version 2.1", "the GNU Lesser General Public License v2.1", "the LGPL-2.1"),
    "LGPL-3.0": ("the GNU Lesser General Public License version 3", "the GNU Lesser General Public License v3.0", "the LGPL-3.0", "the LGPLv3 license"),
    "MIT": ("the MIT License", "an MIT License"),
    "MPL-2.0": ("the Mozilla Public License, v. 2.0", "the Mozilla Public License 2.0", "the Mozilla Public License, version 2.0", "the MPL-2.0"),
}
# Templates of this many words are texts of licences; these may quote notices of others.
TEXT_WORDS = 50


def common_licenses() -> dict[str, list[str]]:
    """Full texts and usual notices of common licences; of AGPL-3.0, the section that GPL-3.0 lacks."""
    found = {name: [text] for name, text in NOTICES.items()}
    for file in sorted(files("sensorlake.llm").joinpath("license_texts").iterdir(), key=lambda x: x.name):
        found.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text("utf-8"))
    for name, variants in NAMES.items():
        found.setdefault(name, []).extend([f"{lead} {x}" for lead in LEADS for x in variants] + [f"SPDX-License-Identifier: {name}"])
    return found


def _pairs(hashes: np.ndarray) -> np.ndarray:
    return mixed(hashes[:-1] * np.uint64(3) + hashes[1:])


def window_counts(ids: np.ndarray, places: np.ndarray, wanted: np.ndarray, size: int, n: int) -> np.ndarray:
    """For each of ``n`` starts, how many pairs the next ``size`` places share with a template.

    ``ids`` are the pairs at ``places`` that the template holds, ``wanted`` how often it holds each.
    """
    # A pair counts unless the window already has as many of its kind as the template.
    order = np.lexsort((places, ids))
    kind, at = ids[order], places[order]
    before = np.arange(len(order)) - wanted[kind]
    same = (before >= 0) & (kind[before] == kind)
    least = np.maximum(at - size + 1, np.where(same, at[before] + 1, 0))
    inside = least <= at
    steps = np.bincount(np.maximum(least[inside], 0), minlength=n + 1) - np.bincount(at[inside] + 1, minlength=n + 1)
    return np.cumsum(steps)[:n]


def license_matches(docs: DataFrame, templates: dict[str, str | list[str]] | None = None, least: float = 0.8) -> DataFrame:
    """Licence texts and notices in each text: ``doc_id``, ``license``, ``start_word``, ``dice``.

    A template matches where a run of as many words as it has shares word pairs
    with it at a Dice coefficient of at least ``least``; case and punctuation do
    not count.  At the end of a text the run is shorter, but must still hold that share of the template's pairs.  Each text and
    licence give one row, the best and then first match; of licences that match
    the same words only the best stays, all of them if equal, and a full text
    goes before the notices in it.  Null or empty texts match nothing.
    A licence may have several templates, of two words or more; the common licences are the default.
    """
    listed = [(name, x) for name, given in (common_licenses() if templates is None else templates).items() for x in ([given] if isinstance(given, str) else given)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, _, _, bounds = words(text_column(pa.array([x for _, x in listed], pa.string())))
        known = [(name, _pairs(hashes[a:b])) for (name, _), a, b in zip(listed, bounds, bounds[1:]) if b - a > 1]
        every = np.unique(np.concatenate([np.zeros(0, np.uint64), *(x for _, x in known)]))
        counts = [np.bincount(np.searchsorted(every, x), minlength=len(every)) for _, x in known]
        for batch in batches:
            for at, texts in text_slices(text_column(batch.column(1))):
                hashes, _, _, bounds = words(texts)
                if len(hashes) < 2 or not known:
                    continue
                pairs = _pairs(hashes)
                ids = np.minimum(np.searchsorted(every, pairs), len(every) - 1)
                real = every[ids] == pairs
                real[bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(hashes))] - 1] = False
                hits = np.flatnonzero(real)
                ids = ids[hits]
                found: list[tuple[int, bool, float, int, int, str]] = []
                for (name, template), wanted in zip(known, counts):
                    size, own = len(template), wanted[ids] > 0
                    places, kinds = hits[own], ids[own]
                    near = places[np.searchsorted(places, places + size) - np.arange(len(places)) >= least * size]
                    for text in np.unique(np.searchsorted(bounds, near, "right") - 1).tolist():
                        first, n = int(bounds[text]), int(bounds[text + 1] - bounds[text]) - 1
                        a, b = np.searchsorted(places, (first, first + n))
                        common = window_counts(kinds[a:b], places[a:b] - first, wanted, size, n)
                        starts = np.flatnonzero(common >= least * size)
                        dice = 2 * common[starts] / (np.minimum(size, n - starts) + size)
                        found += [(text, size < TEXT_WORDS - 1, -x, first + i, first + i + size + 1, name) for x, i in zip(dice.tolist(), starts.tolist())]
                kept: dict[int, list[tuple[int, bool, float, int, int, str]]] = {}
                for match in sorted(found):
                    rivals = kept.setdefault(match[0], [])
                    if all(x[5] != match[5] and (x[1:3] == match[1:3] or x[4] <= match[3] or match[4] <= x[3]) for x in rivals):
                        rivals.append(match)
                rows = [
                    {"doc_id": batch.column(0)[at + text].as_py(), "license": name, "start_word": start - int(bounds[text]), "dice": -dice}
                    for matches in kept.values() for text, _, dice, start, _, name in matches
                ]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        search, "doc_id long, license string, start_word long, dice double"
    )


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licences found in the documents."""
    return license_matches(read_table(spark, base, "documents"))
