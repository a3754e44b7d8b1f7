"""Licence notices in texts, found by the Dice coefficient over word bigrams.

Short licences have whole templates.  Long ones are found by their titles and by the
headers that source files carry; further templates can be passed in."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_DICE = 0.8
FOUND = "array<struct<license:string,dice:double,first_word:int,n_words:int>>"

_GNU = ("This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
        "published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version.")
_AS_IS = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, "
          "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
          "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
          "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
          "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
          "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
          "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. ")
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
        "and to permit persons to whom the Software is furnished to do so, subject to the following conditions")
_ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.")

# What short notices call a licence.
_NAMES = {
    "Apache-2.0": ("Apache License 2.0", "Apache 2.0 License", "Apache 2.0"),
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "GPL-2.0": ("GPLv2", "GPL v2", "GPL 2.0", "GNU GPLv2", "GNU GPL v2", "GNU General Public License v2.0"),
    "GPL-3.0": ("GPLv3", "GPL v3", "GPL 3.0", "GNU GPLv3", "GNU GPL v3", "GNU General Public License v3.0"),
    "LGPL-2.1": ("LGPLv2.1", "LGPL v2.1", "GNU LGPL v2.1"),
    "LGPL-3.0": ("LGPLv3", "LGPL v3", "GNU LGPL v3"),
    "AGPL-3.0": ("AGPLv3", "AGPL v3", "GNU AGPL v3"),
    "MPL-2.0": ("MPL 2.0", "Mozilla Public License 2.0"),
    "Unlicense": ("Unlicense",),
}
_SPDX = (*_NAMES, "LGPL-2.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", "CC-BY-ND-4.0", "BSL-1.0", "EPL-2.0", "Zlib")

# SPDX name of a licence and the notices by which texts state it: short statements,
# headers of source files, short licences whole, and the titles of long ones.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", _MIT),
    ("MIT", _MIT + ": The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software. THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, "
            "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
            "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
            "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE "
            "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", _BSD + "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                            "or promote products derived from this software without specific prior written permission. " + _AS_IS),
    ("BSD-2-Clause", _BSD + _AS_IS),
    ("BSD-2-Clause", _BSD),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("ISC", _ISC),
    ("ISC", _ISC + " THE SOFTWARE IS PROVIDED AS IS AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE "
            "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY "
            "SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR "
            "PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION "
            "WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", _GNU.format("program", ":", "General", ",", "3")),
    ("GPL-2.0", _GNU.format("program", ";", "General", ";", "2")),
    ("LGPL-3.0", _GNU.format("program", ":", "Lesser General", ",", "3")),
    ("LGPL-2.1", _GNU.format("library", ";", "Lesser General", ";", "2.1")),
    ("LGPL-2.0", _GNU.format("library", ";", "Library General", ";", "2")),
    ("AGPL-3.0", _GNU.format("program", ":", "Affero General", ",", "3")),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("proprietary", "All rights reserved."),
    *((name, f"SPDX-License-Identifier: {name}") for name in _SPDX),
    *((name, f"{verb} under {the}{called}") for name, names in _NAMES.items() for called in names
      for verb in ("Licensed", "Released") for the in ("", "the ")),
)

_WORDS = re.compile(r"\w+").findall
SHORT = 8               # words


def _bigrams(words: list[str]) -> set[tuple[str, str]]:
    return set(zip(words, words[1:]))


class Scanner:
    """Compares parts of a text with templates."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES, min_dice: float = MIN_DICE):
        self.min_dice = min_dice
        worded = [(name, _WORDS(text.lower())) for name, text in templates]
        self.templates = [(name, _bigrams(words)) for name, words in worded]
        # Other versions differ from a template in a number only, so its numbers must be
        # there, and so must the end of a short notice, which names the licence.
        self.numbers = [{w for w in words if w.isdigit()} for _, words in worded]
        self.ends = [set(zip(words[-2:], words[-1:])) if len(words) < SHORT else set() for _, words in worded]
        self.starts = [tuple(words[:2]) for _, words in worded]
        self.having: dict[tuple[str, str], list[int]] = {}
        for i, (_, pairs) in enumerate(self.templates):
            for pair in pairs:
                self.having.setdefault(pair, []).append(i)
        # A part of n bigrams reaches at most 2 min(n, m) / (n + m) with a template of m.
        wide = (2 - min_dice) / min_dice
        self.bounds = [(len(pairs) / wide, len(pairs) * wide) for _, pairs in self.templates]

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """Notices in a text, in order and without overlap: licence, Dice
        coefficient, first word and number of words."""
        words = _WORDS(text.lower())
        pairs = list(zip(words, words[1:]))
        places: dict[int, list[int]] = {}       # of each template's bigrams
        for at, pair in enumerate(pairs):
            for t in self.having.get(pair, ()):
                places.setdefault(t, []).append(at)
        found = []
        for t, at in places.items():
            low, high = self.bounds[t]
            if len(at) < low or len({pairs[i] for i in at}) < low:
                continue
            need = math.ceil(low) - 1
            for k in range(len(at) - need):
                # A part that could start one common bigram earlier is no better than the longer one,
                # unless a new notice follows the last without a gap.
                if k and at[k - 1] == at[k] - 1 and pairs[at[k]] != self.starts[t]:
                    continue
                # Bigrams that a text repeats count once, so a part may be longer than its bound.
                if at[k + need] - at[k] <= 2 * high and (best := self._extend(words, pairs, at[k], t)):
                    found.append((best[0], best[1], self.templates[t][0], at[k], best[2]))
        out: list[tuple[str, float, int, int]] = []
        taken = bytearray(len(words))
        # Of notices that overlap, the one that explains most of the text most closely stays.
        for dice, _, name, at, n in sorted(found, key=lambda x: (-x[0] * x[1], -x[0], -x[4], x[3], x[2])):
            if not any(taken[at:at + n]):
                taken[at:at + n] = b"\1" * n
                out.append((name, dice, at, n))
        return sorted(out, key=lambda x: x[2])

    def _extend(self, words: list[str], pairs: list[tuple[str, str]], start: int, t: int) -> tuple[float, int, int] | None:
        """The best part from a word on for a template: coefficient, common bigrams and words."""
        high, template, best = self.bounds[t][1], self.templates[t][1], None
        seen: set[tuple[str, str]] = set()
        common = 0
        for i in range(start, min(len(pairs), start + 2 * math.ceil(high))):
            if pairs[i] in seen:
                continue
            seen.add(pairs[i])
            if len(seen) > high:
                break
            if pairs[i] in template:
                common += 1
                dice = 2 * common / (len(seen) + len(template))
                if dice >= self.min_dice and (best is None or dice > best[0]) and self.ends[t] <= seen and (
                        self.numbers[t].issubset(words[start:i + 2])):
                    best = (dice, common, i + 2 - start)
        return best


def notices(text: Column, templates: tuple[tuple[str, str], ...] = TEMPLATES, min_dice: float = MIN_DICE) -> Column:
    """Licence notices of a text column: an array of license, dice, first_word and
    n_words, empty for texts without any and for null."""

    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner(templates, min_dice)
        names = ("license", "dice", "first_word", "n_words")
        for texts in batches:
            yield texts.map(lambda t: [dict(zip(names, x)) for x in scanner.scan(t)])

    return scan(F.coalesce(text, F.lit("")))
