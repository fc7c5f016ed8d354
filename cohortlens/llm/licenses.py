"""License statements in texts, found by patience alignment with known wordings.

Template and text are aligned on words that occur once in either; the longest increasing
subsequence of these anchors stays, and the gaps between anchors are aligned the same way.
The share of the template's words that align is its coverage of that place. Versions have to
match whatever the coverage, and where several templates fit, the best-aligned one wins."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from importlib.resources import files

import pandas as pd
from pyspark.sql import DataFrame

GNU = "you can redistribute it and/or modify it under the terms of the GNU"
REDISTRIBUTION = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
KEEP_NOTICE = """Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
ADVERTISING = "All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the organization."
NO_ENDORSEMENT = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
MIT_REST = """, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

#: The GNU licenses by SPDX name, the name in their notices and the version.
GNU_LICENSES = (
    ("GPL-1.0", "General Public License", "1"), ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"), ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"), ("AGPL-3.0", "Affero General Public License", "3"),
)

#: Public license notices, by SPDX identifier.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", MIT),
    ("MIT", MIT + MIT_REST),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    *((name, f"This work is licensed under the GNU {title}, version {version}.") for name, title, version in GNU_LICENSES),
    *((name, f"This program is free software; {GNU} {title} version {version} as published by the Free Software Foundation.") for name, title, version in GNU_LICENSES),
    *(
        (f"{name}-or-later", f"This program is free software: {GNU} {title} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
        for name, title, version in GNU_LICENSES
    ),
    ("AGPL-3.0", "Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently offer all users interacting with it remotely through a computer network (if your version supports such interaction) an opportunity to receive the Corresponding Source of your version"),
    # This sentence alone opens each of the BSD licenses.
    ("BSD-2-Clause OR BSD-3-Clause", REDISTRIBUTION),
    ("BSD-2-Clause", f"{REDISTRIBUTION} {KEEP_NOTICE}"),
    ("BSD-2-Clause", f"{REDISTRIBUTION} {KEEP_NOTICE} {BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{REDISTRIBUTION} {KEEP_NOTICE} {NO_ENDORSEMENT}"),
    ("BSD-3-Clause", f"{REDISTRIBUTION} {KEEP_NOTICE} {NO_ENDORSEMENT} {BSD_DISCLAIMER}"),
    ("BSD-4-Clause", f"{REDISTRIBUTION} {KEEP_NOTICE} {ADVERTISING} {NO_ENDORSEMENT} {BSD_DISCLAIMER}"),
    ("0BSD", f"{ISC}."),
    ("ISC", f"{ISC}, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)
MIN_COVERAGE = 0.85
WORD = re.compile(r"\w+(?:[.-]\w+)*")
#: Templates of more words are looked for by phrases of PHRASE words, not by single words.
LONG = 400
PHRASE = 6
#: The name and version of a full text stand among so many words at its start.
TITLE = 12


def known_notices() -> tuple[tuple[str, str], ...]:
    """NOTICES and the full license texts that come with the package."""
    texts = sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files("cohortlens.llm").joinpath("license_texts").iterdir())
    return (*NOTICES, *texts)


def words_of(text: str) -> list[str]:
    return [m.lower() for m in WORD.findall(text)]


def longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest run of pairs, given by rising first part, whose second parts rise too."""
    tops, ends, back = [], [], [-1] * len(pairs)
    for n, (_, value) in enumerate(pairs):
        pile = bisect_left(tops, value)
        back[n] = ends[pile - 1] if pile else -1
        tops[pile : pile + 1], ends[pile : pile + 1] = [value], [n]
    at, out = ends[-1] if ends else -1, []
    while at >= 0:
        out.append(pairs[at])
        at = back[at]
    return out[::-1]


def patience_align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Matching positions of two word lists, both rising. Next to an anchor, equal words
    match even when they are not unique."""
    matched, todo = [], [(0, len(a), 0, len(b), False, False)]
    while todo:
        a0, a1, b0, b1, after_anchor, before_anchor = todo.pop()
        while after_anchor and a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matched.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while before_anchor and a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matched.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {b[j]: j for j in range(b0, b1) if in_b[b[j]] == 1}
        anchors = longest_increasing([(i, place[a[i]]) for i in range(a0, a1) if in_a[a[i]] == 1 and a[i] in place])
        if anchors:
            matched += anchors
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            todo += [
                (i + 1, k, j + 1, m, after_anchor or n > 0, before_anchor or n < len(anchors))
                for n, ((i, j), (k, m)) in enumerate(zip(edges, edges[1:]))
                if i + 1 < k and j + 1 < m
            ]
    return sorted(matched)


class LicenseScanner:
    """Finds the notices in texts. A place is only aligned where a telltale word stands:
    every notice has so many that it can't reach the coverage without any of them. Long
    texts also use common words, so a phrase of theirs has to stand there instead."""

    def __init__(self, notices=None, coverage: float = MIN_COVERAGE):
        notices = known_notices() if notices is None else notices
        self.coverage, self.notices, self.telltale, self.phrases = coverage, [], {}, {}
        used = Counter(w for _, text in notices for w in set(words_of(text)))
        for n, (name, text) in enumerate(notices):
            words = words_of(text)
            missing, places = int(len(words) * (1 - coverage)) + 1, 0
            versions = {at for at, w in enumerate(words[: TITLE if len(words) > LONG else None]) if any(c.isdigit() for c in w)}
            self.notices.append((name, words, versions))
            if len(words) > LONG:
                for at in range(0, len(words) - PHRASE + 1, PHRASE):
                    self.phrases.setdefault(tuple(words[at : at + PHRASE]), []).append((n, at))
                continue
            # Long words that few notices use are the least common in other texts.
            for word in sorted(set(words), key=lambda w: (-len(w), used[w], w)):
                self.telltale.setdefault(word, []).extend((n, at) for at, w in enumerate(words) if w == word)
                places += words.count(word)
                if places >= missing:
                    break
        self.seek = re.compile("|".join(re.escape(w) for w in sorted(self.telltale, key=len, reverse=True)))

    def scan(self, text: str) -> list[tuple[str, int, int, float]]:
        """(license, start, end, coverage) of the notices in a text, without overlaps."""
        lower = text.lower()
        long = bool(self.phrases) and "license" in lower
        if not long and not self.seek.search(lower):
            return []
        spans = [m.span() for m in WORD.finditer(text)]
        words, found, tried = [text[a:b].lower() for a, b in spans], [], set()
        places = [(at, place) for at, word in enumerate(words) if word in self.telltale for place in self.telltale[word]]
        if long:
            runs = zip(*(words[k:] for k in range(PHRASE)))
            places += [(at, place) for at, run in enumerate(runs) if run in self.phrases for place in self.phrases[run]]
        for at, (n, inside) in places:
            name, notice, versions = self.notices[n]
            slack = len(notice) // 8 + 1
            low = max(0, at - inside - slack)
            if (n, low // slack) in tried:
                continue
            tried.add((n, low // slack))
            matched = patience_align(words[low : at - inside + len(notice) + 2 * slack], notice)
            share = len(matched) / len(notice)
            if share >= self.coverage and versions <= {b for _, b in matched}:
                # Words that align count for a template, words that it misses against it.
                found.append((2 * len(matched) - len(notice), share, name, low + matched[0][0], low + matched[-1][0]))
        kept: list[tuple[int, int, str, float]] = []
        for _, share, name, first, last in sorted(found, key=lambda f: (-f[0], -f[1], f[2:])):
            if all(last < a or first > b for a, b, *_ in kept):
                kept.append((first, last, name, share))
        return [(name, spans[a][0], spans[b][1], share) for a, b, name, share in sorted(kept)]


def find_licenses(docs: DataFrame, notices=None, coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row per document: how many notices it holds, their licenses in order of the text
    and comma-joined ``license:start:end``, and the lowest coverage among them (null if
    there is none). A null text counts as empty."""
    notices = known_notices() if notices is None else notices
    columns = ["doc_id", "n_notices", "licenses", "spans", "coverage"]

    def run(batches):
        scanner = LicenseScanner(notices, coverage)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = scanner.scan(text or "")
                spans = ",".join(f"{name}:{a}:{b}" for name, a, b, _ in found)
                rows.append((doc_id, len(found), [f[0] for f in found], spans, min((f[3] for f in found), default=None)))
            yield pd.DataFrame(rows, columns=columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, n_notices long, licenses array<string>, spans string, coverage double"
    )
