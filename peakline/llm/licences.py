"""Licence notices found in texts by templates.

A template is the wording of a notice with markup, as licence lists publish it::

    licensed under the <<optional: terms of the>> mit license <<any: 3>>

Plain words must stand in the text one after another. ``<<optional: words>>`` may be missing as a
whole, and ``<<any: n>>`` stands for up to n words of any kind. A template is compiled once into
an automaton over words; the words of a text drive it from every place where it could begin.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from peakline.llm.rows import id_type, keyed_texts
from peakline.llm.words import ALPHANUMERIC, chunks, hash_spans, split_words

#: Phrases that name a licence wherever they stand, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: What both BSD licences begin and end with.
_BSD_START = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the"
    " following conditions are met <<any: 1>> redistributions of source code must retain the above copyright notice this"
    " list of conditions and the following disclaimer <<any: 1>> redistributions in binary form must reproduce the above"
    " copyright notice this list of conditions and the following disclaimer in the documentation and or other materials"
    " provided with the distribution "
)
_BSD_END = (
    "this software is provided by the copyright holders and contributors as is and any express or implied warranties"
    " including but not limited to the implied warranties of merchantability and fitness for a particular purpose are"
    " disclaimed in no event shall the copyright <<any: 2>> or contributors be liable for any direct indirect incidental"
    " special exemplary or consequential damages including but not limited to procurement of substitute goods or services"
    " loss of use data or profits or business interruption however caused and on any theory of liability whether in"
    " contract strict liability or tort including negligence or otherwise arising in any way out of the use of this"
    " software even if advised of the possibility of such damage"
)
_GPL = (
    "under the <<optional: terms of the>> gnu general public license <<optional: as published by the free software"
    " foundation>> <<optional: either>> version "
)
_CC = "creative commons attribution "

#: Notices whose label says more than the phrase alone, and whole licences.
TEMPLATES = [
    (_GPL + "3", "gpl-3.0"),
    (_GPL + "2", "gpl-2.0"),
    ("licensed under the apache license version 2 0", "apache-2.0"),
    ("cc by nc 4 0", "cc-by-nc-4.0"),
    ("cc by sa 4 0", "cc-by-sa-4.0"),
    ("cc by 4 0", "cc-by-4.0"),
    (_CC + "noncommercial 4 0", "cc-by-nc-4.0"),
    (_CC + "sharealike 4 0", "cc-by-sa-4.0"),
    (_CC + "4 0", "cc-by-4.0"),
    (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
        " documentation files the software to deal in the software without restriction including without limitation the"
        " rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit"
        " persons to whom the software is furnished to do so subject to the following conditions the above copyright"
        " notice and this permission notice <<optional: including the next paragraph>> shall be included in all copies or"
        " substantial portions of the software the software is provided as is without warranty of any kind express or"
        " implied including but not limited to the warranties of merchantability fitness for a particular purpose and"
        " noninfringement in no event shall the authors or copyright holders be liable for any claim damages or other"
        " liability whether in an action of contract tort or otherwise arising from out of or in connection with the"
        " software or the use or other dealings in the software",
        "mit",
    ),
    (_BSD_START + _BSD_END, "bsd-2-clause"),
    (
        _BSD_START + "<<any: 1>> neither the name of <<any: 12>> may be used to endorse or promote products derived from"
        " this software without specific prior written permission " + _BSD_END,
        "bsd-3-clause",
    ),
    (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
        " granted provided that the above copyright notice and this permission notice appear in all copies the software"
        " is provided as is and the author disclaims all warranties with regard to this software including all implied"
        " warranties of merchantability and fitness in no event shall the author be liable for any special direct"
        " indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits whether"
        " in an action of contract negligence or other tortious action arising out of or in connection with the use or"
        " performance of this software",
        "isc",
    ),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl-2.0"),
    ("copyright <<any: 8>> all rights reserved", "all-rights-reserved"),
]


@dataclass
class Automaton:
    """States of one template; the last state accepts.

    ``steps[s]`` maps a word to the next states, ``free[s]`` holds the next states for any word,
    and ``skips[s]`` those reached without a word.
    """

    label: str
    steps: list[dict[str, set[int]]] = field(default_factory=lambda: [{}])
    free: list[set[int]] = field(default_factory=lambda: [set()])
    skips: list[set[int]] = field(default_factory=lambda: [set()])

    def _state(self) -> int:
        self.steps.append({})
        self.free.append(set())
        self.skips.append(set())
        return len(self.steps) - 1

    def add_words(self, words: list[str]) -> None:
        for word in words:
            here = len(self.steps) - 1
            self.steps[here].setdefault(word, set()).add(self._state())

    def close(self, states: set[int]) -> set[int]:
        """The states with all that are reached from them without a word."""
        todo, seen = list(states), set(states)
        while todo:
            for state in self.skips[todo.pop()] - seen:
                seen.add(state)
                todo.append(state)
        return seen

    def first_words(self) -> set[str]:
        return {word for state in self.close({0}) for word in self.steps[state]}

    def matches(self, words: list[str]) -> bool:
        """Whether the words begin with an accepted wording."""
        states = self.close({0})
        last = len(self.steps) - 1
        for word in words:
            states = self.close({t for s in states for t in self.steps[s].get(word, set()) | self.free[s]})
            if last in states or not states:
                break
        return last in states


def compile_template(template: str, label: str) -> Automaton:
    """The automaton of a template; it has to begin with a fixed or an optional word."""
    automaton = Automaton(label)
    for plain, kind, value in re.findall(r"([^<]+)|<<(optional|any):\s*([^>]*)>>", template):
        here = len(automaton.steps) - 1
        if kind == "any":
            for _ in range(int(value)):
                state = len(automaton.steps) - 1
                automaton.free[state].add(automaton._state())
        else:
            automaton.add_words((plain or value).split())
        if kind:
            last = len(automaton.steps) - 1
            for state in range(here, last) if kind == "any" else [here]:
                automaton.skips[state].add(last)
    if not automaton.first_words() or any(automaton.free[s] for s in automaton.close({0})):
        raise ValueError(f"the template must begin with a word: {template}")
    return automaton


def longest_wording(template: str) -> int:
    """Most words that the template can take up."""
    free = sum(int(n) for n in re.findall(r"<<any:\s*(\d+)>>", template))
    return free + len(re.sub(r"<<any:[^>]*>>|<<optional:|>>", " ", template).split())


def _hashes(words: list[str]) -> np.ndarray:
    data = "".join(words).encode()
    end = np.cumsum([len(w.encode()) for w in words])
    return hash_spans(np.frombuffer(data, np.uint8), np.r_[0, end[:-1]], end)


def _scan(phrases: dict[str, str], templates: list[tuple[str, str]]):
    reach = max([longest_wording(t) for t, _ in templates], default=0)
    by_word: dict[str, list[Automaton]] = defaultdict(list)
    for automaton in (compile_template(*t) for t in templates):
        for word in automaton.first_words():
            by_word[word].append(automaton)
    listed = [(_hashes(phrase.split()), label) for phrase, label in phrases.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begins = np.sort(_hashes(list(by_word))) if by_word else np.zeros(0, np.uint64)
        for rows, texts in chunks(batches, "text"):
            texts = texts.lowered()
            words = split_words(texts, ALPHANUMERIC)
            hashes = hash_spans(texts.data, words.start, words.end)
            row_of = words.rows
            n = rows.num_rows
            base: list[set[str]] = [set() for _ in range(n)]
            more: list[set[str]] = [set() for _ in range(n)]
            places = []
            for phrase, label in listed:
                at = np.flatnonzero(hashes[: max(0, len(hashes) - len(phrase) + 1)] == phrase[0])
                for k, word in enumerate(phrase[1:], 1):
                    at = at[(hashes[at + k] == word) & (row_of[at + k] == row_of[at])]
                places.append(at)
                for row in np.unique(row_of[at]).tolist():
                    base[row].add(label)
            at = np.concatenate(places) if places else np.zeros(0, np.int64)
            row = row_of[at]
            count = np.bincount(row, minlength=n)
            lowest, highest = np.full(n, len(hashes)), np.full(n, -1)
            np.minimum.at(lowest, row, at - words.first[row])
            np.maximum.at(highest, row, at - words.first[row])
            for i in np.flatnonzero(np.isin(hashes, begins)).tolist():
                row = int(row_of[i])
                stop = min(i + reach, int(words.first[row + 1]))
                # Most places fall away at their second word, so words are decoded as they are asked for.
                following = (
                    texts.data[words.start[k] : words.end[k]].tobytes().decode() for k in range(i, stop)
                )
                head = next(following)
                second = next(following, None)
                able = [a for a in by_word.get(head, ()) if second is None or a.close({0}) and _goes_on(a, head, second)]
                if able:
                    found = [head, *([] if second is None else [second]), *following]
                    more[row].update(a.label for a in able if a.matches(found))
            none = count == 0
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(np.diff(words.first).astype(np.int64)),
                    pa.array(count.astype(np.int64)),
                    pa.array(lowest.astype(np.int64), mask=none),
                    pa.array(highest.astype(np.int64), mask=none),
                    pa.array([",".join(sorted(x)) for x in base]),
                    pa.array([",".join(sorted(x | y)) for x, y in zip(base, more, strict=True)]),
                    pa.array([1.0 if y else 0.5 if x else 0.0 for x, y in zip(base, more, strict=True)]),
                ],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    return run


def _goes_on(automaton: Automaton, head: str, second: str) -> bool:
    states = automaton.close({t for s in automaton.close({0}) for t in automaton.steps[s].get(head, ())})
    return len(automaton.steps) - 1 in states or any(
        automaton.free[s] or second in automaton.steps[s] for s in states
    )


def find_licences(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    templates: list[tuple[str, str]] = TEMPLATES,
) -> DataFrame:
    """Per document the licences that its text names.

    Words are runs of digits, letters a-z (upper case counts as lower) and characters beyond
    ASCII. ``n_base`` counts the places of all phrases, ``first_word`` and ``last_word`` are the
    smallest and largest of them, null where there are none. ``labels`` adds those of matching
    templates to the phrases' ``base_labels``. ``score``: 1 if a whole notice matched, 0.5 if only a phrase did,
    else 0. A null text counts as empty; repeated rows each get a row; an empty table gives no rows.
    """
    texts = keyed_texts(documents, id_col, text_col)
    return texts.mapInArrow(
        _scan(phrases, templates),
        f"doc_id {id_type(texts)}, n_words long, n_base long, first_word long, last_word long,"
        " base_labels string, labels string, score double",
    )


def licence_report(documents: DataFrame) -> DataFrame:
    """``find_licences`` with the built-in phrases and templates."""
    return find_licences(documents)
