"""Licence scan by matching templates with markup.

A template is the wording of a licence notice in which ``[ ... ]`` encloses words that may be missing and ``{n}``
stands for up to n words that differ from text to text, such as a name or a version. Each template is compiled into
an automaton over words; a text carries the licence where the automaton accepts, which takes every word outside the
markup, in order and unchanged. A plain phrase is a template without markup.

Words are runs of ASCII letters and digits and of all characters beyond ASCII; letter case does not count. Null and
empty texts have no words and no labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import regex
from pyspark.sql import DataFrame

from tidemark.llm.texts import LOWER_ASCII, text_function, with_text_fields

# Phrases that name a licence, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
_BSD_OPENING = """
    redistribution and use in source and binary forms with or without modification are permitted provided that the
    following conditions are met
    {1} redistributions of source code must retain the above copyright notice this list of conditions and the
    following disclaimer
    {1} redistributions in binary form must reproduce the above copyright notice this list of conditions and the
    following disclaimer in the documentation and or other materials provided with the distribution """
_BSD_ADVERTISING = """
    {1} all advertising materials mentioning features or use of this software must display the following
    acknowledgement this product includes software developed by {20} """
_BSD_ENDORSEMENT = """
    {1} neither the name of {20} nor the names of {2} contributors may be used to endorse or promote products derived
    from this software without specific prior written permission """
_BSD_DISCLAIMER = """
    this software is provided by {20} as is and any express or implied warranties including but not limited to the
    implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {20} be
    liable for any direct indirect incidental special exemplary or consequential damages including but not limited to
    procurement of substitute goods or services loss of use data or profits or business interruption however caused and
    on any theory of liability whether in contract strict liability or tort including negligence or otherwise arising in
    any way out of the use of this software even if advised of the possibility of such damage"""
# The whole wording of licence notices, with a label that says more than the phrases do.
TEMPLATES = {
    "gnu general public license [as published by the free software foundation] [either] version 3": "gpl-3.0",
    "gnu general public license [as published by the free software foundation] [either] version 2": "gpl-2.0",
    "apache license version 2 0": "apache-2.0",
    "cc by nc {1} 0": "cc-by-nc",
    "cc by sa {1} 0": "cc-by-sa",
    "cc by nd {1} 0": "cc-by-nd",
    "released under [the terms of] the mit license": "mit-notice",
    """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
    documentation files the software to deal in the software without restriction including without limitation the rights
    to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to
    whom the software is furnished to do so subject to the following conditions
    the above copyright notice and this permission notice [including the next paragraph] shall be included in all copies
    or substantial portions of the software
    the software is provided as is without warranty of any kind express or implied including but not limited to the
    warranties of merchantability fitness for a particular purpose and noninfringement in no event shall {20} be liable
    for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in
    connection with the software or the use or other dealings in the software""": "mit-text",
    _BSD_OPENING + _BSD_DISCLAIMER: "bsd-2-clause-text",
    _BSD_OPENING + _BSD_ENDORSEMENT + _BSD_DISCLAIMER: "bsd-3-clause-text",
    _BSD_OPENING + _BSD_ADVERTISING + _BSD_ENDORSEMENT + _BSD_DISCLAIMER: "bsd-4-clause-text",
    """licensed under the apache license version 2 0 the license you may not use this file except in compliance with the
    license you may obtain a copy of the license at {1} www apache org licenses license 2 0 {1}
    unless required by applicable law or agreed to in writing software distributed under the license is distributed on an
    as is basis without warranties or conditions of any kind either express or implied see the license for the specific
    language governing permissions and limitations under the license""": "apache-2.0-header",
    """this program is free software you can redistribute it and or modify it under the terms of the gnu general public
    license as published by the free software foundation either version {1} of the license or at your option any later
    version
    this program is distributed in the hope that it will be useful but without any warranty without even the implied
    warranty of merchantability or fitness for a particular purpose see the gnu general public license for more details
    you should have received a copy of the gnu general public license along with this program""": "gpl-header",
}

_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
SPLIT_ASCII = bytes(_WORD_BYTES[b] for b in LOWER_ASCII)
ANY = object()


class TemplateAutomaton:
    """The states of one template: per state the word it takes (or any) and the states that may follow."""

    def __init__(self, template: str):
        self.words: list = []
        self.follow: list[set[int]] = []
        parts = regex.findall(r"[\[\]]|\{\d+\}|[^\s\[\]{}]+", template)
        self.start: set[int] = set()
        ends, outer = [-1], []  # ends: the states that the next part follows; -1 is the start
        for part in parts:
            if part == "[":
                outer.append(list(ends))
            elif part == "]":
                ends = ends + outer.pop()
            elif part[0] == "{":
                for _ in range(int(part[1:-1])):
                    ends = ends + [self._add(ANY, ends)]
            else:
                ends = [self._add(part.encode(), ends)]
        self.accepting = set(ends)
        # The words before any markup, by which a text is searched for places to start.
        self.opening = b" ".join(regex.split(r"[\[{]", template, maxsplit=1)[0].encode().split())

    def _add(self, word: object, after: list[int]) -> int:
        state = len(self.words)
        self.words.append(word)
        self.follow.append(set())
        for end in after:
            (self.start if end < 0 else self.follow[end]).add(state)
        return state

    def accepts(self, words: list[bytes], at: int) -> bool:
        """Whether the template's wording starts at word ``at``."""
        states = self.start
        for word in words[at:at + len(self.words)]:
            taken = {s for s in states if self.words[s] is ANY or self.words[s] == word}
            if taken & self.accepting:
                return True
            if not taken:
                return False
            states = set().union(*(self.follow[s] for s in taken))
        return False

    def places(self, joined: bytes, words: list[bytes]) -> Iterator[int]:
        """Word numbers where the template starts; ``joined`` has the words with a space before and after each."""
        opening = b" " + self.opening + b" "
        at, seen, number = joined.find(opening), 0, 0
        while at >= 0:
            number += joined.count(b" ", seen, at)
            seen = at
            if self.accepts(words, number):
                yield number
            at = joined.find(opening, at + 1)


def scanner(phrases: dict[str, str], templates: dict[str, str]):
    """A function from a text to its licence findings; the fields are those of ``scan``."""
    plain = [(TemplateAutomaton(p), label) for p, label in phrases.items()]
    marked = [(TemplateAutomaton(t), label) for t, label in templates.items()]

    def scan_text(text: str) -> tuple:
        words = text.encode().translate(SPLIT_ASCII).split()
        joined = b" " + b" ".join(words) + b" "
        found = [(place, label) for automaton, label in plain for place in automaton.places(joined, words)]
        base = {label for _, label in found}
        more = {label for automaton, label in marked if any(True for _ in automaton.places(joined, words))}
        places = [place for place, _ in found]
        score = 1.0 if more else 0.5 if base else 0.0
        return (len(words), len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(base)), ",".join(sorted(base | more)), score)

    return scan_text


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Per document: words, places of phrases, first and last of them, labels, and a score.

    The score is 1 where a whole notice matches, 0.5 where only a phrase names a licence, and 0 otherwise.
    """
    find = text_function(lambda: scanner(phrases, templates),
                         "n_words long, n_base long, first_word long, last_word long, base_labels string, "
                         "labels string, score double")
    return with_text_fields(docs, find)
