"""Picking out the passages of a text that may hold a licence, with built-in functions only and in linear time.

A text is cut into numbered sentences, and each passage carries the numbers of its first and its last. A sentence with
a cue gives itself, its lines, the grant in it without what is granted, and itself with the next sentence. One that
opens like a long wording also gives the runs that are about as long as such wordings, wherever in the text it stands.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.llm.frames import bind
from foldwise.llm.license_templates import (
    GRANT_PATTERN,
    REFERENCE_PATTERNS,
    RESTRICTION_PATTERNS,
    STATEMENT_PATTERNS,
)

# A wording of up to this many words is a notice. Longer ones are headers or whole licences.
NOTICE_WORDS = 20
# Sentences end at a blank line, and at a stop that white space follows, unless it shortens "version".
SENTENCE_BREAK = r"\n(?:[^\p{L}\d\n]*+\n)++|(?<=[.!?])(?<!\bv\.)\s++"

_OPENING_WORDS = 4
_SPDX_TAG = r"spdx-license-identifier:[\t\x20(]*+"

Templates = Mapping[str, Sequence[str]]


def any_of(phrases: Iterable[str]) -> str:
    """A pattern for any of some phrases, however they are wrapped into lines and comments."""
    return rf"(?s)(?<!\w)(?:{'|'.join(phrases) or '(?!)'})".replace(" ", r"\W++")


class LicensePatterns:
    """The patterns that follow from a collection of templates."""

    # What a grant names, up to the word "license" and a version right after it.
    granted = (
        any_of([GRANT_PATTERN])
        + r"(.{1,120}?(?:licen[cs]e\b(?:\W{1,8}(?:version|v)?\W{0,8}\d[\d.]*+)?|\z))"
    )
    restriction, statement, pointer = (
        any_of(RESTRICTION_PATTERNS),
        any_of(STATEMENT_PATTERNS),
        any_of(REFERENCE_PATTERNS),
    )

    def __init__(self, templates: Templates):
        long = [
            text.lower()
            for texts in templates.values()
            for text in texts
            if len(text.split()) > NOTICE_WORDS
        ]
        self.opening = any_of(
            sorted(
                {" ".join(re.findall(r"\w+", text)[:_OPENING_WORDS]) for text in long}
            )
        )
        sizes = {len(re.split(r"[.!?]\s", text)) for text in long}
        self.run_lengths = sorted(
            {length for size in sizes for length in range(max(size - 2, 3), size + 5)}
        )
        names = "|".join(re.escape(name.lower()) for name in templates)
        alone = r"(?:-only|-or-later|\+)?+(?![\w+-]|\.\w|[^\n]{0,200}\band\b)"
        self.known_tag = (
            rf"(?:{_SPDX_TAG}|licen[cs]e[:=][\t\x20]*+)({names})(?={alone})"
        )
        self.unknown_tag = rf"{_SPDX_TAG}(?!(?:{names}){alone})"


def _passage_struct(text: Column, first: Column, last: Column) -> Column:
    return F.struct(text.alias("passage"), first.alias("first"), last.alias("last"))


def _extract_all_with_prefix(text: Column, pattern: str, lead: str) -> Column:
    return F.transform(
        F.regexp_extract_all(text, F.lit(pattern), 1),
        lambda found: F.concat(F.lit(lead), found),
    )


def extract_license_passages(
    text: Column, is_license_file: Column, templates: Templates, cues: Sequence[str]
) -> Column:
    """A struct of the ``passages`` to compare, the sentence of the ``first_statement``, and ``is_restricted``.

    A licence file is also a passage as a whole.
    """
    patterns = LicensePatterns(templates)

    def has_cue(part: Column) -> Column:
        return reduce(operator.or_, map(part.contains, cues))

    def from_sentence(sentences: Column, first: Column) -> Column:
        sentence = sentences[first]
        from_opening = F.regexp_extract(sentence, patterns.opening + ".*", 0)
        parts = F.concat(
            F.array(sentence, from_opening),
            F.filter(F.split(sentence, "\n"), has_cue),
            _extract_all_with_prefix(sentence, patterns.granted, "licensed under "),
            _extract_all_with_prefix(
                sentence, patterns.known_tag, "spdx-license-identifier: "
            ),
        )
        lengths = F.when(
            from_opening != "", F.lit([2, *patterns.run_lengths])
        ).otherwise(F.lit([2]))

        def run(length: Column) -> Column:
            last = first + length - 1
            members = F.transform(F.sequence(first, last), lambda i: sentences[i])
            return _passage_struct(F.array_join(members, "\n"), first, last)

        runs = F.transform(
            F.filter(lengths, lambda length: first + length <= F.size(sentences)), run
        )
        singles = F.transform(
            F.array_except(parts, F.lit([""])),
            lambda part: _passage_struct(part, first, first),
        )
        return F.concat(singles, runs)

    def describe(sentences: Column, cued: Column) -> Column:
        def states(i: Column) -> Column:
            return sentences[i].rlike(patterns.statement) & ~sentences[i].rlike(
                patterns.pointer
            )

        def restricts(i: Column) -> Column:
            return sentences[i].rlike(patterns.restriction) | sentences[i].rlike(
                patterns.unknown_tag
            )

        whole = F.when(
            is_license_file & text.isNotNull(),
            _passage_struct(text, F.lit(0), F.size(sentences)),
        )
        passages = F.flatten(
            F.transform(cued, lambda first: from_sentence(sentences, first))
        )
        return F.struct(
            F.array_compact(F.array_append(passages, whole)).alias("passages"),
            F.array_min(F.filter(cued, states)).alias("first_statement"),
            F.exists(cued, restricts).alias("is_restricted"),
        )

    def of_sentences(sentences: Column) -> Column:
        cued = F.array_compact(
            F.transform(sentences, lambda sentence, i: F.when(has_cue(sentence), i))
        )
        return bind(cued, lambda numbers: describe(sentences, numbers))

    def split(lower: Column) -> Column:
        pieces = F.when(has_cue(lower), F.split(lower, SENTENCE_BREAK)).otherwise(
            F.array()
        )
        return F.filter(pieces, lambda piece: piece.rlike(r"\p{L}"))

    return bind(bind(F.lower(text), split), of_sentences)
