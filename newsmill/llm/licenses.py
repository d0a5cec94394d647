"""Finding licence notices with marked-up templates.

A template is the wording of a notice with two kinds of regions: optional text,
``<<beginOptional>> ... <<endOptional>>``, which may be missing, and replaceable
text, ``<<var;max=N>>``, which stands for up to N words. A template is compiled
into an automaton over words. It accepts a passage only if all other words stand
there exactly and in order; punctuation, case and line breaks don't matter.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmill.llm.words import read_table

# Phrases that name a licence, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_BSD_OPENING = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"
)
_BSD_COPIES = (
    " <<beginOptional>>1<<endOptional>> redistributions of source code must retain the above copyright notice this list of conditions and "
    "the following disclaimer <<beginOptional>>2<<endOptional>> redistributions in binary form must reproduce the above copyright notice "
    "this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution "
)
_BSD_ADVERTISING = (
    "<<beginOptional>>3<<endOptional>> all advertising materials mentioning features or use of this software must display the following "
    "acknowledgement this product includes software developed by <<var;max=20>> "
)
_BSD_NAMES = (
    "<<var;max=10>> nor the names of <<var;max=1>> contributors may be used to endorse or promote products derived from this software "
    "without specific prior written permission "
)
_BSD_DISCLAIMER = (
    "this software is provided by <<var;max=12>> as is and any express or implied warranties including but not limited to the implied "
    "warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall <<var;max=12>> be liable for any "
    "direct indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute goods or "
    "services loss of use data or profits or business interruption however caused and on any theory of liability whether in contract strict "
    "liability or tort including negligence or otherwise arising in any way out of the use of this software even if advised of the "
    "possibility of such damage"
)
_MIT_OPENING = (
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
    "the software to deal in the software without restriction"
)

# Notices and terms in the wording of the licences, with the label of each.
TEMPLATES = {
    "apache-notice": "licensed under the apache license version <<var;max=2>><<beginOptional>> the license you may not use this "
    "file except in compliance with the license<<endOptional>>",
    "apache-terms": "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the "
    "license you may obtain a copy of the license at <<var;max=10>> unless required by applicable law or agreed to in writing software "
    "distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied "
    "see the license for the specific language governing permissions and limitations under the license",
    "bsd-notice": _BSD_OPENING,
    "bsd-2-clause": _BSD_OPENING + _BSD_COPIES + _BSD_DISCLAIMER,
    "bsd-3-clause": _BSD_OPENING + _BSD_COPIES + "<<beginOptional>>3<<endOptional>> neither the name of " + _BSD_NAMES + _BSD_DISCLAIMER,
    "bsd-4-clause": _BSD_OPENING
    + _BSD_COPIES
    + _BSD_ADVERTISING
    + "<<beginOptional>>4<<endOptional>> neither the name of "
    + _BSD_NAMES
    + _BSD_DISCLAIMER,
    "cc-notice": "licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>creative commons<<endOptional>> cc by <<var;max=4>>",
    "gpl-notice": "<<beginOptional>>this work is<<endOptional>> licensed under the gnu <<beginOptional>>lesser<<endOptional>> general "
    "public license <<beginOptional>>version <<var;max=2>><<endOptional>>",
    "gpl-terms": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation either version <<var;max=2>> of the license or at your option any later version "
    "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of "
    "merchantability or fitness for a particular purpose see the gnu general public license for more details",
    "mit-notice": "<<beginOptional>>released<<endOptional>> <<beginOptional>>licensed<<endOptional>> under the mit license",
    "mit-opening": _MIT_OPENING,
    "mit-terms": _MIT_OPENING + " including without limitation the rights to use copy modify merge publish distribute sublicense and or "
    "sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions the "
    "above copyright notice and this permission notice <<beginOptional>>including the next paragraph<<endOptional>> shall be included in all "
    "copies or substantial portions of the software the software is provided as is without warranty of any kind express or implied including "
    "but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall "
    "<<var;max=12>> be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of "
    "or in connection with the software or the use or other dealings in the software",
}
# Openings of longer terms. Without the rest, which may have been altered, they only name a licence.
OPENINGS = {"bsd-notice", "mit-opening"}

# Words are runs of digits, lower-case letters and all characters beyond ASCII.
_TABLE = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20 for c in range(256)
)
_MARK = re.compile(r"<<(beginOptional|endOptional|var;max=\d+)>>")
ANY = None


def licence_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_TABLE).split() if text else []


class Automaton(NamedTuple):
    steps: list[dict]  # for each state the states that follow on a word, or on ANY word
    free: list[set[int]]  # for each state all states that it reaches without a word, itself included
    final: int
    first: frozenset  # words that a passage can start with


def compile_template(template: str) -> Automaton:
    """Compile a template; it must have a word before its first replaceable region."""
    steps: list[dict] = [{}]
    skips: list[tuple[int, int]] = []
    open_regions: list[int] = []

    def add(word: bytes | None) -> None:
        steps[-1][word] = len(steps)
        steps.append({})

    for part in _MARK.split(template):
        if part == "beginOptional":
            open_regions.append(len(steps) - 1)
        elif part == "endOptional":
            skips.append((open_regions.pop(), len(steps) - 1))
        elif part.startswith("var;max="):
            start = len(steps) - 1
            for _ in range(int(part[8:])):
                add(ANY)
            skips += [(state, len(steps) - 1) for state in range(start, len(steps) - 1)]
        else:
            for word in licence_words(part):
                add(word)
    free = []
    for state in range(len(steps)):
        reached, todo = {state}, [state]
        while todo:
            at = todo.pop()
            new = {end for start, end in skips if start == at} - reached
            reached |= new
            todo += new
        free.append(reached)
    first = frozenset(word for state in free[0] for word in steps[state])
    if ANY in first or len(steps) - 1 in free[0]:
        raise ValueError("a template must start with a fixed word")
    return Automaton(steps, free, len(steps) - 1, first)


def match_from(automaton: Automaton, words: list[bytes], start: int) -> int | None:
    """End of the longest passage from ``start`` that the automaton accepts; None if there is none."""
    states, end = automaton.free[0], None
    for at in range(start, len(words)):
        following = {step[key] for state in states for key in (words[at], ANY) if key in (step := automaton.steps[state])}
        if not following:
            break
        states = set().union(*(automaton.free[state] for state in following))
        if automaton.final in states:
            end = at + 1
    return end


class LicenceFinder:
    """Finds phrases and template matches in the words of one text after the other."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]):
        self.phrases = [(licence_words(phrase), label) for phrase, label in phrases.items()]
        self.automata = [(label, compile_template(template)) for label, template in templates.items()]

    def find(self, text: str | None) -> tuple:
        words = licence_words(text)
        known = set(words)
        places: list[int] = []
        named: set[str] = set()
        for phrase, label in self.phrases:
            if known.issuperset(phrase):
                found = [i for i, word in enumerate(words) if word == phrase[0] and words[i : i + len(phrase)] == phrase]
                places += found
                named |= {label} if found else set()
        accepted, covered = set(), 0  # the words of the longest notice that is more than an opening
        for label, automaton in self.automata:
            if not known.isdisjoint(automaton.first):
                for start in (i for i, word in enumerate(words) if word in automaton.first):
                    end = match_from(automaton, words, start)
                    if end is not None:
                        accepted.add(label)
                        covered = max(covered, 0 if label in OPENINGS else end - start)
        # A phrase alone names a licence; an accepted notice grants it, the more surely the longer it is.
        score = 1 - 0.5 / (1 + covered) if covered else 0.5 if named or accepted else 0.0
        labels = ",".join(sorted(named | accepted))
        ends = (min(places), max(places)) if places else (None, None)
        return len(words), len(places), *ends, ",".join(sorted(named)), labels, score


def licences_of(text: Column, phrases: dict[str, str] | None = None, templates: dict[str, str] | None = None) -> Column:
    """Struct column ``n_words, n_base, first_word, last_word, base_labels, labels, score`` of a text; null counts as empty."""
    phrases, templates = phrases or PHRASES, templates or TEMPLATES
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    @F.pandas_udf("n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double")
    def find(texts: pd.Series) -> pd.DataFrame:
        finder = LicenceFinder(phrases, templates)
        found = pd.DataFrame([finder.find(text) for text in texts], columns=names)
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return find(text)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", licences_of(F.col("text")).alias("found")).select("doc_id", "found.*")
