"""Licence scans: parts of texts compared with licence templates by their word pairs.

A text is compared as a whole, by paragraph, by line, and by runs of a template's length that hold its
word pairs; where matches overlap, the closest one counts.  Words are runs of letters and
digits, in lower case for A to Z.  The Dice coefficient of two sets of word pairs cannot
reach the bound if one set is much larger, so sizes rule out most templates; and only texts
that hold some template's word pair are looked at closely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from benchmart.llm.batches import BREAKS, Words, binary, map_slices, windows

#: Least Dice coefficient of a match, in percent.
DICE_PERCENT = 80

_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT '
    "NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL "
    "THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES "
    "(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
    "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE "
    "OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_CC_KINDS = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

#: Names and texts of licences and of the usual notices that name one.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        'applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License.",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice "
        "and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
        "version.",
    ),
    *[
        (name, f"This work is licensed under the GNU {kind}General Public License, version {version}.")
        for name, kind, version in (
            ("GPL-2.0", "", "2"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"),
        )
    ],
    *[
        (
            name,
            f"This {work} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {kind}General "
            f"Public License as published by the Free Software Foundation{comma} either version {version} of the License, or (at your "
            "option) any later version.",
        )
        for name, work, mark, kind, comma, version in (
            ("GPL-2.0", "program", ";", "", ";", "2"), ("LGPL-2.1", "library", ";", "Lesser ", ";", "2.1"),
            ("LGPL-3.0", "program", ":", "Lesser ", ",", "3"), ("AGPL-3.0", "program", ":", "Affero ", ",", "3"),
        )
    ],
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-2-Clause", f"{_BSD_TERMS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    (
        "BSD-3-Clause",
        f"{_BSD_TERMS} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        f"products derived from this software without specific prior written permission. {_BSD_DISCLAIMER}",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, "
        "sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or "
        "non-commercial, and by any means.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *[
        (f"CC-{short}-{version}", text)
        for short, long in _CC_KINDS
        for version, area in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"))
        for text in (
            f"This work is licensed under a Creative Commons {long} {version} {area} License.",
            f"Licensed under CC {short} {version}.",
        )
    ],
    ("CC0-1.0", "Licensed under CC0 1.0."),
)


class Matcher:
    """The templates' word pairs, and the sizes of sets that can match each."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES, percent: int = DICE_PERCENT):
        self.percent = percent
        words = Words([text.encode() for _, text in templates], BREAKS, lower=True)
        self.names = [name for name, _ in templates]
        self.pairs = [np.unique(windows(words.hash[a:b], 2)) for a, b in zip(words.first[:-1], words.first[1:])]
        self.lengths = np.diff(words.first).tolist()
        self.all_pairs = np.unique(np.concatenate(self.pairs))

    def best(self, pairs: np.ndarray) -> tuple[float, str] | None:
        """The closest template that reaches the bound; the first of equally close ones."""
        found = None
        for name, own in zip(self.names, self.pairs):
            total = len(own) + len(pairs)
            # The common part is at most the smaller set.
            if 200 * min(len(own), len(pairs)) < self.percent * total:
                continue
            common = len(np.intersect1d(own, pairs, assume_unique=True))
            if 200 * common >= self.percent * total and (found is None or 2 * common / total > found[0]):
                found = 2 * common / total, name
        return found

    def scan(self, texts: list[bytes | None]) -> list[dict[str, float]]:
        """For each text the licences found and their highest coefficients."""
        words = Words(texts, BREAKS, lower=True)
        pairs = windows(words.hash, 2)
        at = np.searchsorted(self.all_pairs, pairs)
        at[at == len(self.all_pairs)] = 0
        hit = np.flatnonzero(self.all_pairs[at] == pairs)
        matches = list(self._runs(words, pairs, hit))
        for k in np.unique(np.searchsorted(words.first, hit, side="right") - 1):
            for first, end in self._parts(words, int(k), texts[k] or b"", hit):
                match = self.best(np.unique(pairs[first : end - 1]))
                if match:
                    matches.append((*match, first, end))
        found: list[dict[str, float]] = [{} for _ in texts]
        taken = np.zeros(len(words.start), bool)
        for dice, name, first, end in sorted(matches, key=lambda m: (-m[0], m[2] - m[3])):
            if not taken[first:end].any():
                taken[first:end] = True
                own = found[int(np.searchsorted(words.first, first, side="right")) - 1]
                own[name] = max(dice, own.get(name, 0))
        return found

    def _runs(self, words: Words, pairs: np.ndarray, hit: np.ndarray) -> Iterator[tuple[float, str, int, int]]:
        """Matches among runs of each template's length: coefficient, name, first word and end."""
        for name, own, length in zip(self.names, self.pairs, self.lengths):
            at = np.minimum(np.searchsorted(own, pairs[hit]), len(own) - 1)
            places = hit[own[at] == pairs[hit]]
            held = np.searchsorted(places, places + length - 1) - np.arange(len(places))
            # A run with fewer of the template's pairs cannot reach the bound.
            for first in places[(200 - self.percent) * held >= self.percent * len(own)].tolist():
                end = min(first + length, int(words.first[np.searchsorted(words.first, first, side="right")]))
                run = np.unique(pairs[first : end - 1])
                common, total = len(np.intersect1d(own, run, assume_unique=True)), len(own) + len(run)
                if 200 * common >= self.percent * total:
                    yield 2 * common / total, name, first, end

    @staticmethod
    def _parts(words: Words, text: int, data: bytes, hit: np.ndarray) -> Iterator[tuple[int, int]]:
        """First and last word of the whole text, its paragraphs and its lines, where they hold a template's pair."""
        first, end = int(words.first[text]), int(words.first[text + 1])
        start = words.start[first:end] - words.offsets[text]
        breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == 10)
        blank = np.array([not data[a:b].strip() for a, b in zip(breaks[:-1], breaks[1:])], bool)
        seen = {(first, end)}
        yield first, end
        for ends in (breaks[:-1][blank], breaks):
            edges = first + np.searchsorted(start, np.concatenate([[-1], ends, [len(data)]]))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if b - a > 1 and (a, b) not in seen and np.searchsorted(hit, a) < np.searchsorted(hit, b - 1):
                    seen.add((a, b))
                    yield a, b


def scanned(documents: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, percent: int = DICE_PERCENT) -> DataFrame:
    """Licences of every row: their names in order, the closest one and its coefficient.

    Null and empty texts, and texts without a licence, have none; repeated rows are all scanned.
    """
    matcher = Matcher(templates, percent)

    def run(part: pa.RecordBatch) -> dict:
        found = matcher.scan(binary(part, "text"))
        closest = [min(f, key=lambda name: (-f[name], name)) if f else None for f in found]
        return {
            "doc_id": part.column("doc_id"),
            "n_licenses": pa.array(map(len, found), pa.int64()),
            "licenses": pa.array([sorted(f) for f in found], pa.list_(pa.string())),
            "closest": pa.array(closest, pa.string()),
            "dice": pa.array([f[c] if c else None for f, c in zip(found, closest)], pa.float64()),
        }

    return map_slices(
        documents.select("doc_id", "text"), run, "doc_id bigint, n_licenses bigint, licenses array<string>, closest string, dice double"
    )
