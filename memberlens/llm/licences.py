"""Licence notices in documents, found by a trained paragraph classifier.

Sentences are classified by a sparse logistic regression over runs of one to three words, with a class for
text that is no licence. Its probabilities are calibrated on lines held back from training. A
prediction counts only if at least half of the word pairs stand in notices of that family or in those of several, and if the
sentence doesn't name another licence. Licences that aren't among the families so stay unknown. In a
sentence that says more than its notice, the stretches that share their wording with notices are classified.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from memberlens.llm.rows import add_columns

#: Usual notices by family, as projects and web pages give them.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
        "This project is released under the Apache 2.0 license. SPDX-License-Identifier: Apache-2.0",
        "Apache licensed. This code is Apache 2.0 licensed.",
    ],
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license. SPDX-License-Identifier: MIT",
        "MIT licensed. This code is MIT licensed.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.',
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "bsd": [
        "Released under the BSD License. Licensed under the 3-clause BSD license. SPDX-License-Identifier: BSD-3-Clause",
        "BSD licensed. This code is BSD licensed.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program. If not, see https://www.gnu.org/licenses/.",
        "See the GNU General Public License for more details.",
        "Released under the GPL. Licensed under the GPLv2 or later. SPDX-License-Identifier: GPL-3.0-or-later",
        "GPL licensed. This code is GPL licensed.",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
        "See the GNU Lesser General Public License for more details.",
        "Licensed under the LGPL. SPDX-License-Identifier: LGPL-2.1-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
        "See the GNU Affero General Public License for more details.",
        "Released under the AGPL. Licensed under the AGPLv3. SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "isc": [
        "Released under the ISC License. This code is ISC licensed. SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.',
    ],
    "epl": [
        "Licensed under the Eclipse Public License, version 2.0. SPDX-License-Identifier: EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Released under the Mozilla Public License 2.0. SPDX-License-Identifier: MPL-2.0",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0. Available under CC BY-NC-SA 4.0 and CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Dieses Werk ist lizenziert unter einer Creative Commons Namensnennung - Nicht kommerziell 4.0 International Lizenz.",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0. Text is available under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Dieses Werk ist lizenziert unter einer Creative Commons Namensnennung - Weitergabe unter gleichen Bedingungen 4.0 International Lizenz.",
        "Der Text ist unter der Lizenz Creative Commons Namensnennung 4.0 verfügbar. Lizenziert unter CC BY-SA 4.0.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work. Released under CC0 1.0. Dedicated to the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Copyright the authors. All rights reserved. No part of this publication may be reproduced, distributed or transmitted in any form without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and confidential.",
    ],
}
#: How sentences name a licence: each of these with each of the titles.
GRANTS = ["Licensed under", "Released under", "Distributed under", "Available under the terms of", "The code is free software under"]
TITLES = {
    "apache-2.0": ["the Apache License", "the Apache Software License 2.0"],
    "mit": ["the MIT License", "an MIT license"],
    "bsd": ["the BSD License", "the new BSD license", "the simplified BSD license"],
    "gpl": ["the GNU General Public License", "the GNU GPL", "the GPL version 2"],
    "lgpl": ["the GNU Lesser General Public License", "the GNU LGPL", "the LGPL version 2.1"],
    "agpl": ["the GNU Affero General Public License", "the GNU AGPL", "the AGPL version 3"],
    "isc": ["the ISC License", "an ISC license"],
    "epl": ["the Eclipse Public License", "the EPL 2.0"],
    "mpl-2.0": ["the Mozilla Public License", "the MPL 2.0"],
    "cc-by-nc": ["a Creative Commons Attribution-NonCommercial license", "CC BY-NC 4.0"],
    "cc-by": ["a Creative Commons Attribution license", "CC BY 4.0"],
    "unknown": ["the Artistic License", "the zlib License", "the Python Software Foundation License", "the Common Public License", "a licence of our own", "the following conditions"],
}
#: Ordinary sentences that use the notices' words.
OTHERS = """The driver showed his license at the border and was free to go.
All rights of the child are protected by law in this country.
The public was warned of the general conditions on the road.
A copy of the report was given to the press without any comment.
They reserved all the rooms of the hotel for the week.
The commons voted on the bill, and the creative part was left to others.
You may use the kitchen and the garden of the house at any time.
The software was written by students and is used in schools.
This version of the song is better than the one on the album.
The apache helicopter landed near the village under the hill.
He was granted permission to work in the building for a year.
The work is published by the university and sold in shops.
Conditions of work and the terms of the contract were met.
The foundation gives money for free education to any person in need.
On the other hand, it is said that the most of them will not be there.
Version 2 of the game is out, and version 3 is to follow.
Der Vertrag ist mit den Gesetzen des Landes nicht vereinbar.
La licence du bar a été retirée par la ville pour un mois.
El público general no tiene permiso para entrar en la obra.""".split("\n")
#: Words of which a sentence needs one if it calls its licence by a name.
NAMED = {
    "apache-2.0": "apache",
    "mit": "mit",
    "bsd": "bsd",
    "gpl": "gnu gpl gplv2 gplv3",
    "lgpl": "lesser lgpl lgplv2.1 lgplv3",
    "agpl": "affero agpl agplv3",
    "isc": "isc",
    "epl": "eclipse epl",
    "mpl-2.0": "mozilla mpl",
    "cc-by-nc": "cc creative",
    "cc-by": "cc creative",
    "public-domain": "cc0 domain unlicense",
    "proprietary": "proprietary",
}
#: A licence called by a name, such as "artistic license", but not "the license" or "this license".
NAME = re.compile(r"\b(?!(?:the|this|that|a|an|of|its|our|your|any|same|above|following|spdx|and|or|such|under|see|public|software|free) )[^\W\d_]\w* (?:(?:public|software|free|source|development) )*licen[sc]e\b")
DENIED = re.compile(r"\b(?:not|never|no longer) (?:yet |currently |be |been )?(?:licen[sc]ed|released|available|published) under\b")
UNKNOWN = "unknown"
FAMILIES = [*NOTICES, UNKNOWN]
WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
SENTENCE = re.compile(r"(?<=[.!?])[\"')\]]*\s+")
#: How a notice within a longer sentence names its licence, in lower-case words.
GRANT = re.compile(
    r"\b(?:under|terms of|subject to) (?:[\w.]+ ){0,6}?(?:apache (?:license|software|version|2)|mit license|bsd|isc license|gnu|[al]?gpl|eclipse public|mpl|mozilla public|cc by|cc0|creative commons)"
    r"|\b(?:in|into|to) the public domain\b|\ball rights reserved\b|\bspdx license identifier\b"
)
#: Words of which GRANT needs one; quick to look up.
NAMES = frozenset("apache license bsd isc gnu gpl gplv2 gplv3 agpl agplv3 lgpl lgplv2.1 lgplv3 mpl mozilla cc cc0 commons domain reserved spdx".split())
MIN_SHARE = 0.5  # of the word pairs that stand in notices of the family
GAPS = 0, 2  # word pairs of other wording within a stretch: none, or as many as one changed word makes
MIN_PROBABILITY = 0.5


def pieces_of(notice: str) -> list[str]:
    """A notice whole, by sentence, and wrapped as in source files."""
    words = notice.split()
    wrapped = [" ".join(words[i : i + n]) for n in (9, 13) for i in range(0, len(words), n) if len(words) - i >= 5]
    return [notice, *re.split(r"(?<=[a-z0-9.][.;:]) (?=[A-Z])", notice), *(wrapped if len(words) > 13 else [])]


def contradicted(words: list[str], family: str) -> bool:
    """Whether a sentence calls its licence by a name that isn't the family's, or says that it does not apply."""
    sentence = " ".join(words)
    return bool(DENIED.search(sentence)) or bool(NAME.search(sentence)) and set(NAMED[family].split()).isdisjoint(words)


@dataclass
class LicenceModel:
    """Weights of known word runs per family; runs are kept as tuples of word numbers."""

    words: dict[str, int]
    runs: dict[int, int]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    notice_pairs: dict[str, frozenset[tuple[str, str]]]
    all_pairs: frozenset[tuple[str, str]]

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Numbers of the runs of one, two and three known words."""
        base = len(self.words) + 2
        runs = [codes] + [codes[: 1 - n] for n in (2, 3)]
        for n in (2, 3):
            for k in range(1, n):
                runs[n - 1] = np.where((runs[n - 1] > 0) & (codes[k : len(codes) - n + 1 + k] > 0), runs[n - 1] * base + codes[k : len(codes) - n + 1 + k], 0)
        return np.concatenate(runs)

    def features(self, codes: np.ndarray) -> list[int]:
        found = (self.runs.get(k) for k in set(self.keys(codes).tolist()))
        return [f for f in found if f is not None]

    def classify(self, line: str) -> tuple[str, float]:
        """Family and calibrated probability of a line; unknown unless the family's notices confirm it."""
        return self.classify_words(WORD.findall(line.lower()))

    def within(self, words: list[str]) -> list[tuple[str, float]]:
        """Results for the parts of a sentence that share their wording with notices and name a licence."""
        if NAMES.isdisjoint(words) or not GRANT.search(" ".join(words)):
            return []
        known = [i for i, pair in enumerate(zip(words, words[1:])) if pair in self.all_pairs]
        for gap in GAPS:
            starts = [k for k, i in enumerate(known) if k == 0 or i - known[k - 1] > gap + 1]
            parts = [(known[a], known[b - 1] + 2) for a, b in zip(starts, [*starts[1:], len(known)])]
            parts = [words[a:b] for a, b in parts if GRANT.search(" ".join(words[a:b])) and not DENIED.search(" ".join(words[max(0, a - 3) : b]))]
            found = [f for f in map(self.classify_words, parts) if f[0] != UNKNOWN]
            if found:
                return found
        return []

    def notices(self, paragraph: str) -> dict[str, float]:
        """The families of the notices anywhere in a paragraph, with the highest probability of each."""
        found: dict[str, float] = {}
        for sentence in SENTENCE.split(paragraph):
            words = WORD.findall(sentence.lower())
            whole = self.classify_words(words)
            for family, chance in self.within(words) if whole[0] == UNKNOWN else [whole]:
                found[family] = max(chance, found.get(family, 0.0))
        return found

    def classify_words(self, words: list[str]) -> tuple[str, float]:
        if len(words) < 2 or 2 * sum(map(self.words.__contains__, words)) < len(words):
            return UNKNOWN, 1.0  # no notice could confirm a line most of whose words are in none
        codes = np.fromiter((self.words.get(w, 0) for w in words), dtype=np.int64, count=len(words))
        used = self.features(codes)
        score = (self.bias + self.weights[used].sum(axis=0) / max(1, len(words)) ** 0.5) / self.temperature
        chances = np.exp(score - score.max())
        chances /= chances.sum()
        best = int(chances.argmax())
        pairs = set(zip(words, words[1:]))
        confirmed = len(pairs & self.notice_pairs.get(FAMILIES[best], frozenset())) >= MIN_SHARE * len(pairs)
        if FAMILIES[best] == UNKNOWN or chances[best] < MIN_PROBABILITY or not confirmed or contradicted(words, FAMILIES[best]):
            return UNKNOWN, float(chances[-1])
        return FAMILIES[best], float(chances[best])


def train(others: list[str] = OTHERS, rounds: int = 400) -> LicenceModel:
    """Fit the classifier on the notices and on lines that are no licence.

    Every fifth line is held back to set the temperature of the probabilities.
    """
    lines = [(p, FAMILIES.index(family)) for family, notices in NOTICES.items() for n in notices for p in pieces_of(n)]
    lines += [(p, len(FAMILIES) - 1) for line in others for p in pieces_of(line)]
    grants = {family: [f"{grant} {title}" for grant in GRANTS for title in titles] for family, titles in TITLES.items()}
    lines += [(line, FAMILIES.index(family)) for family, named in grants.items() for line in named]
    split = [WORD.findall(line.lower()) for line, _ in lines]
    words = {w: i + 1 for i, w in enumerate(dict.fromkeys(chain.from_iterable(split)))}
    own = {family: {p for n in [*notices, *grants.get(family, [])] for t in [WORD.findall(n.lower())] for p in zip(t, t[1:])} for family, notices in NOTICES.items()}
    shared = {p for p, n in Counter(chain.from_iterable(own.values())).items() if n > 2}  # what notices of any licence say
    pairs = {family: frozenset(found | shared) for family, found in own.items()}
    model = LicenceModel(words, {}, np.zeros((0, 0)), np.zeros(len(FAMILIES)), 1.0, pairs, frozenset().union(*pairs.values()))
    keys = [set(model.keys(np.array([words[w] for w in t], dtype=np.int64)).tolist()) - {0} if t else set() for t in split]
    model.runs = {k: i for i, k in enumerate(dict.fromkeys(chain.from_iterable(keys)))}
    x = np.zeros((len(lines), len(model.runs)), dtype=np.float32)
    for i, own in enumerate(keys):
        x[i, [model.runs[k] for k in own]] = 1 / max(1, len(split[i])) ** 0.5
    y = np.eye(len(FAMILIES), dtype=np.float32)[[family for _, family in lines]]

    def fit(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, bias = np.zeros((x.shape[1], len(FAMILIES)), np.float32), np.zeros(len(FAMILIES), np.float32)
        for _ in range(rounds):
            error = y[rows] - softmax(x[rows] @ weights + bias)
            weights += 4 * (x[rows].T @ error / len(rows) - 2e-4 * weights)
            bias += error.mean(axis=0)
        return weights, bias

    held = np.arange(len(lines)) % 5 == 0
    weights, bias = fit(np.flatnonzero(~held))
    scores = x[held] @ weights + bias
    loss = lambda t: -float(np.log((softmax(scores / t) * y[held]).sum(axis=1) + 1e-9).mean())
    model.temperature = min(np.geomspace(0.2, 5, 30), key=loss)
    model.weights, model.bias = fit(np.arange(len(lines)))
    return model


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def scan_licences(df: DataFrame, text_col: str = "text", model: LicenceModel | None = None) -> DataFrame:
    """``df`` with licence, licences, n_notices and confidence of each whole text.

    licences lists the families found, in alphabetical order; licence is the surest one, and
    confidence its probability. n_notices counts each family once per line. All are null or empty for texts without a notice, null ones included.
    """
    model = model or train()
    fields = [
        T.StructField("licence", T.StringType()), T.StructField("licences", T.ArrayType(T.StringType())),
        T.StructField("n_notices", T.LongType()), T.StructField("confidence", T.DoubleType()),
    ]

    def scan(text: str) -> tuple[str | None, list[str], int, float | None]:
        found = [f for paragraph in text.split("\n") for f in model.notices(paragraph).items()]
        if not found:
            return None, [], 0, None
        family, chance = max(found, key=lambda f: (f[1], f[0]))
        return family, sorted({f[0] for f in found}), len(found), chance

    return add_columns(df, text_col, fields, lambda: lambda texts: [list(c) for c in zip(*map(scan, texts))] if texts else [[]] * 4)
