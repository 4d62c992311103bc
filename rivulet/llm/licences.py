"""Recognising licence notices in documents.

Lines and paragraphs with a word that licence notices use are classified by
logistic regression on their words and word pairs. The model is fitted on the notices
below and on variants of them when a job starts. A prediction counts as
confirmed if the text there also holds most words of one of that family's
notices, in order, and neither denies the grant nor adds a condition of another
family. A line that is only a licence's title confirms its family, too. Notices of
no known family come out as ``unknown``. How likely a family must be is set by
notices of licences that the model has never seen.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import chain, groupby, pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from rivulet.llm.arrow import map_rows
from rivulet.sources.tables import read_table

# Short notices by family, as projects commonly write them.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
               "SPDX-License-Identifier: Apache-2.0", "This project is released under the Apache 2.0 license.",
               "Released under Apache-2.0.", "Apache-2.0"],
    "mit": ["Released under the MIT License.", "Released under MIT.", "Under MIT.", "Licensed under the MIT license.", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
            "SPDX-License-Identifier: GPL-3.0-or-later", "Released under the GPL license.",
            "Released under GPL-3.0.", "Distributed under the terms of the GNU GPL v3", "GPL-3.0", "GPLv3", "LGPL-2.1", "AGPL-3.0"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
            "Licensed under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause",
            "Use of this source code is governed by a BSD-style license.", "BSD-3-Clause", "Released under BSD-2-Clause."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "SPDX-License-Identifier: MPL-2.0", "Licensed under the Mozilla Public License, version 2.0.",
            "Mozilla Public 2.0", "MPL-2.0", "Released under MPL 2.0."],
    "cc-by": ["Licensed under CC BY 4.0.", "Text: CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "Text: CC BY-SA 4.0",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "Text: CC BY-NC 4.0",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-nc-sa": ["Licensed under CC BY-NC-SA 4.0.", "Text: CC BY-NC-SA 4.0",
                    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "cc-by-nd": ["Licensed under CC BY-ND 4.0.", "Text: CC BY-ND 4.0",
                 "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "cc-by-nc-nd": ["Licensed under CC BY-NC-ND 4.0.", "Text: CC BY-NC-ND 4.0",
                    "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            "Released under the ISC License.", "Licensed under the ISC license.", "SPDX-License-Identifier: ISC"],
    "epl": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
            "Licensed under the Eclipse Public License, version 2.0.", "Released under the Eclipse Public License 2.0.",
            "SPDX-License-Identifier: EPL-2.0", "Released under EPL-2.0."],
    "public-domain": ["This work has been dedicated to the public domain under the CC0 license.",
                      "This is free and unencumbered software released into the public domain.", "CC0 1.0", "Released under CC0."],
}
# Titles of licence texts. They count only as a line of their own, as prose names licences without granting them.
TITLES = {"apache": ["Apache License"], "mit": ["MIT License", "The MIT License"], "isc": ["ISC License"],
          "gpl": ["GNU General Public License", "GNU Lesser General Public License", "GNU Affero General Public License"],
          "bsd": ["BSD License", "BSD 3-Clause License", "The 3-Clause BSD License"], "mpl": ["Mozilla Public License"],
          "epl": ["Eclipse Public License"]}
BESIDE_TITLES = {"0", "v", "version", "mit", "january", "february", "june", "november"}
# Conditions that make one Creative Commons licence another.
CONDITIONS = {"nc", "nd", "sa", "noncommercial", "noderivatives", "noderivs", "sharealike"}
# A grant is denied by one of the former words before it, with only the latter between.
DENIALS = {"not", "never", "t"}
GRANTING = set("licensed released distributed available made published provided offered currently under the terms of a any".split())
# Notices of licences without a family here; the model is not fitted on them.
STRANGERS = ["Distributed under the Boost Software License, Version 1.0.", "SPDX-License-Identifier: Zlib",
             "Licensed under the European Union Public Licence, version 1.2.", "Released under the Artistic License 2.0.",
             "This font software is licensed under the SIL Open Font License, Version 1.1.",
             "Licensed under the Academic Free License version 3.0.", "Released under the PostgreSQL License."]
# Paragraphs that use the same words for something else, or name no family.
OTHER = {
    "none": ["The driver lost the license after the accident.", "She has a license to teach in two states.",
             "A fishing licence is required at the lake.", "He asked for permission to leave the public meeting.",
             "The warranty of the car ended in version 2 of the contract.", "Please renew your dog license by May.",
             "Free software was the topic of the public talk, and the source was a student.", "The cc line of the letter was empty.",
             "Send the letter to her, cc by Friday to all 3 of us.", "The Apache lived there in 1800.", "An Apache 64 helicopter landed.",
             "FreeBSD and other BSD systems had 3 users.", "The GPL is discussed in chapter 2.", "The mpl of the road is 5.",
             "The server runs Apache 2.4 on port 80.", "They had no permission to stay.", "Her permission was not needed.",
             "The general public was not asked.", "The children slept under the tree."],
    "unknown": ["Licensed under the terms in the file LICENSE.", "All rights reserved. Copyright the authors.",
                "This software is distributed under a proprietary license.", "See the license file for the terms of use.",
                "Licensed under the Example Public License, version 1.", "Use is subject to the license terms."],
}
# As words_of writes them: a family's bare name can mean something else, so most names need what follows or leads to it.
CUES = ("licen", "permi", "redistribut", "copyright", " public domain ", " spdx ", " gpl", " lgpl", " agpl", " general public ",
        " mozilla public ", " mpl 0 ", " epl 0 ", " creative commons ", " cc by ", " cc 0 ", " apache 0 0 ", " bsd 0 ", " bsd style ",
        *(f" under {the}{name} " for the in ("", "the ") for name in ("mit", "bsd", "apache", "mpl")))
# A text without any of these has no cue.
HINTS = ("licen", "permi", "redistribut", "copyright", "public", "spdx", "gpl", "mpl", "epl", "commons", "cc", "apache", "bsd", "under")
WORD = re.compile(r"[^\W\d_]+|\d+")
VARIANTS = 24  # of each notice
CONFIRMED = 0.8  # share of a notice's words that a text holds in order


def words_of(paragraph: str) -> list[str]:
    """Lower-case words; every number is the same word, since versions differ."""
    return ["0" if w.isdigit() else w.replace("licence", "license") for w in WORD.findall(paragraph.lower())]


def grams(words: list[str]) -> set[str]:
    return {*words, *map(" ".join, zip(words, words[1:]))}


class NoticeClassifier:
    """Multinomial logistic regression on sparse words and word pairs."""

    def __init__(self, seed: int = 5):
        rng = random.Random(seed)
        self.classes = [*NOTICES, *OTHER]
        rows, uses = [], {label: {w for n in notices for w in words_of(n)} for label, notices in (NOTICES | OTHER).items()}
        for label, notices in (NOTICES | OTHER).items():
            # Without the words that only this family has, a variant could be another family's notice.
            names = uses[label].difference(*(own for other, own in uses.items() if other in NOTICES and other != label))
            for notice in notices:
                words = words_of(notice)
                rows.append((label, grams(words)))
                for _ in range(VARIANTS):  # lost words, and strange ones around them
                    kept = [w for w in words if rng.random() > 0.1 or w in names or w in CONDITIONS]
                    strange = [f"~{rng.randrange(99)}" for _ in range(rng.randrange(6))]
                    rows.append((label, grams(kept + strange)))
        rows += [(family, grams(words_of(title))) for family, titles in TITLES.items() for title in titles] * VARIANTS
        known = sorted({g for _, own in rows for g in own if "~" not in g})
        self.column = {g: i for i, g in enumerate(known)}
        x = np.zeros((len(rows), len(known)))
        y = np.zeros((len(rows), len(self.classes)))
        for i, (label, own) in enumerate(rows):
            columns = [self.column[g] for g in own if g in self.column]
            x[i, columns] = 1 / np.sqrt(max(len(columns), 1))
            y[i, self.classes.index(label)] = 1
        self.weights = np.zeros((len(known), len(self.classes)))
        for _ in range(150):
            self.weights += 4.0 * (x.T @ (y - self._chances(x @ self.weights)) / len(rows) * 5 - 1e-4 * self.weights)
        # Below this chance a notice may be one of an unseen licence.
        self.least = max([0.5, *(c for notice in STRANGERS for name, c in [self._best(grams(words_of(notice)))] if name in NOTICES)])
        self.templates = {family: [words_of(n) for n in notices] for family, notices in NOTICES.items()}
        self.titles = {family: [words_of(title) for title in titles] for family, titles in TITLES.items()}

    @staticmethod
    def _chances(score: np.ndarray) -> np.ndarray:
        odds = np.exp(score - score.max(-1, keepdims=True))
        return odds / odds.sum(-1, keepdims=True)

    def _best(self, own: set[str]) -> tuple[str, float]:
        columns = [self.column[g] for g in own if g in self.column]
        if not columns:
            return "none", 1.0
        chances = self._chances(self.weights[columns].sum(0) / np.sqrt(len(columns)))
        return self.classes[int(chances.argmax())], float(chances.max())

    def classify(self, words: list[str]) -> tuple[str, float, bool, int] | None:
        """Family, its chance, whether a notice confirms it and at which word; None if it is no licence notice."""
        family, chance = self._best(grams(words))
        if family == "none":
            return None
        if family == "unknown" or chance <= self.least:
            return "unknown", chance, False, first_cue(words)
        if any(words[:len(title)] == title and BESIDE_TITLES.issuperset(words[len(title):]) for title in self.titles.get(family, ())):
            return family, chance, True, 0
        held = [run for notice in self.templates[family] if (run := self._longest_run(words, notice))]
        granted = bool(held) and all(as_meant and not denied(words, at) for _, at, as_meant in held)
        return family, chance, granted, max(held)[1] if held else first_cue(words)

    @staticmethod
    def _longest_run(words: list[str], notice: list[str]) -> tuple[int, int, bool] | None:
        """If most of the notice's words are there in order: length and place of their longest run, and whether
        no condition stands among them that the notice lacks."""
        same = SequenceMatcher(None, words, notice, autojunk=False).get_matching_blocks()[:-1]
        if sum(block.size for block in same) < CONFIRMED * len(notice):
            return None
        size, at = max((block.size, block.a) for block in same)
        between = (words[one.a + one.size:other.a] for one, other in pairwise(same))
        return size, at, CONDITIONS.isdisjoint(chain.from_iterable(between))


def denied(words: list[str], at: int) -> bool:
    """Whether the grant at this word is denied right before it."""
    while at and words[at - 1] in GRANTING:
        at -= 1
    return at > 0 and words[at - 1] in DENIALS


def first_cue(words: list[str]) -> int | None:
    """The first word that belongs to a cue."""
    text = f" {' '.join(words)} "
    found = [at for cue in CUES if (at := text.find(cue)) >= 0]
    return text.count(" ", 0, min(found) + 1) - 1 if found else None


def windows(text: str) -> Iterator[tuple[list[int], list[str]]]:
    """Windows of 60 words with a cue, and the line of each word, numbered from 0.

    They are cut from each line and from where two lines meet, since a notice may
    stand between lines about something else, and from whole paragraphs, since it
    may be wrapped more often. A paragraph ends at a line without words.
    """
    lower = text.lower()
    if not any(hint in lower for hint in HINTS):
        return
    lines = ((number, words_of(line)) for number, line in enumerate(text.split("\n")))
    for filled, block in groupby(lines, lambda line: bool(line[1])):
        parts = [([number] * len(words), words) for number, words in block] if filled else []
        if len(parts) > 1:
            whole = tuple(list(chain.from_iterable(part)) for part in zip(*parts))
            meet = [(n[-30:] + m[:30], v[-30:] + w[:30]) for (n, v), (m, w) in pairwise(parts)]
            parts += [*meet, whole]
        for numbers, words in parts:
            if first_cue(words) is not None:
                for at in range(0, max(1, len(words) - 30), 30):
                    if first_cue(words[at:at + 60]) is not None:
                        yield numbers[at:at + 60], words[at:at + 60]


def scan_licences(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its ``licence`` and every notice found.

    ``licence`` is the family of the likeliest confirmed notice, ``unknown`` if
    notices were found but none was confirmed, and null without notices, as for
    null texts. ``notices`` has the line, family, chance and ``confirmed`` of each:
    of a family's notices in one line, the likeliest, confirmed ones first.
    """
    classifier = NoticeClassifier()

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            found = {}
            for lines, words in windows(text or ""):
                if notice := classifier.classify(words):
                    family, chance, confirmed, at = notice
                    line = lines[at]
                    found[line, family] = max(found.get((line, family), (False, 0.0)), (confirmed, chance))
            notices = [{"line": line, "family": f, "chance": c, "confirmed": ok} for (line, f), (ok, c) in found.items()]
            sure = [n for n in notices if n["confirmed"]]
            licence = max(sure, key=lambda n: n["chance"])["family"] if sure else "unknown" if notices else None
            yield doc_id, licence, notices

    id_type = documents.schema[id_col].dataType.simpleString()
    return map_rows(documents.select(id_col, text_col), run, f"`{id_col}` {id_type}, licence string, "
                    "notices array<struct<line:int,family:string,chance:double,confirmed:boolean>>")


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices in every document of the corpus."""
    return scan_licences(read_table(spark, base, "documents"))
