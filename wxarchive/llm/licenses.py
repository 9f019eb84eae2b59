"""Finding licences and rights statements in texts with ordered signature rules.

A text is first reduced to its lower-case words, one space apart, so rules are patterns over
words and ignore punctuation and line breaks. A rule's regex runs only where its keyword occurs.
Of overlapping detections one inside another of the same or a higher priority is dropped,
except for the phrases that must always be reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.shared import texts

#: Bytes of words: digits, lower-case letters and all that isn't ASCII. The rest parts words.
WORD_BYTES = bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
TO_SPACES = bytes(b if b in WORD_BYTES else 0x20 for b in range(256))
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    priority: int
    score: float
    always: bool = False


def numbered(version: str) -> str:
    """A version as words: 4.0 is `4 0`, with or without a `v` or the word before it."""
    major, _, minor = version.partition(".")
    return rf"(?:version |v )?v?{major}{f' {minor}' if minor != '0' else '(?: 0)?'}"


def creative_commons() -> Iterator[Rule]:
    terms = {"by": "attribution", "by sa": "attribution share ?alike", "by nd": "attribution no ?deriv(?:ative)?s?"}
    terms |= {"by nc": "attribution non ?commercial", "by nc sa": "attribution non ?commercial share ?alike"}
    terms |= {"by nc nd": "attribution non ?commercial no ?deriv(?:ative)?s?"}
    for short, long in terms.items():
        label = f"cc-{short.replace(' ', '-')}"
        yield Rule(label, "cc", rf"cc {short}", 40 + len(short), 0.8)
        yield Rule(label, "creative commons", rf"creative commons {long}", 40 + len(short), 0.9)
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            named = f"{label}-{version}"
            yield Rule(named, "cc", rf"cc {short} {numbered(version)}", 60 + len(short), 0.95)
            yield Rule(named, "creative commons", rf"creative commons {long} (?:international |unported )?{numbered(version)}", 60 + len(short), 1.0)
            yield Rule(named, "creativecommons", rf"creativecommons org licenses {short} {version.replace('.', ' ')}", 60 + len(short), 1.0)
    yield Rule("cc0-1.0", "cc0", r"cc0(?: 1 0)?", 50, 0.9)
    yield Rule("cc0-1.0", "creativecommons", r"creativecommons org publicdomain zero", 60, 1.0)
    yield Rule("creative-commons", "creative commons", r"creative commons(?: licen[sc]e)?", 10, 0.5)


def gnu() -> Iterator[Rule]:
    kinds = {"gpl": ("", "gpl", ("1.0", "2.0", "3.0")), "lgpl": ("(?:lesser|library) ", "lgpl", ("2.0", "2.1", "3.0"))}
    kinds |= {"agpl": ("affero ", "agpl", ("1.0", "3.0"))}
    for label, (long, short, versions) in kinds.items():
        named = rf"(?:gnu )?{long}general public licen[sc]e"
        yield Rule(label, "general public", named, 30 + len(long), 0.9)
        yield Rule(label, short, rf"(?:gnu )?{short}", 20, 0.6)
        for version in versions:
            v = numbered(version)
            yield Rule(f"{label}-{version}-only", "general public", rf"{named} {v} only", 80, 1.0)
            yield Rule(f"{label}-{version}-or-later", "general public", rf"{named} {v} or (?:any )?later", 80, 1.0)
            yield Rule(f"{label}-{version}", "general public", rf"{named} {v}", 60, 0.95)
            yield Rule(f"{label}-{version}-only", short, rf"{short} {v} only", 70, 0.95)
            yield Rule(f"{label}-{version}-or-later", short, rf"{short} {v} or (?:any )?later", 70, 0.95)
            yield Rule(f"{label}-{version}", short, rf"{short} {v}", 50, 0.9)
    for version in ("1.1", "1.2", "1.3"):
        yield Rule(f"gfdl-{version}", "free documentation", rf"(?:gnu )?free documentation licen[sc]e {numbered(version)}", 60, 0.95)
    yield Rule("gfdl", "free documentation", r"(?:gnu )?free documentation licen[sc]e", 40, 0.9)


#: Other licence families: label, name as a pattern over words, keyword, versions.
FAMILIES = [
    ("apache", r"apache (?:software )?licen[sc]e", "apache", ("1.0", "1.1", "2.0")),
    ("mpl", r"mozilla public licen[sc]e", "mozilla public", ("1.0", "1.1", "2.0")),
    ("epl", r"eclipse public licen[sc]e", "eclipse public", ("1.0", "2.0")),
    ("eupl", r"european union public licen[sc]e", "european union public", ("1.1", "1.2")),
    ("cddl", r"common development and distribution licen[sc]e", "common development", ("1.0", "1.1")),
    ("cpl", r"common public licen[sc]e", "common public", ("1.0",)),
    ("artistic", r"artistic licen[sc]e", "artistic", ("1.0", "2.0")),
    ("afl", r"academic free licen[sc]e", "academic free", ("2.1", "3.0")),
    ("osl", r"open software licen[sc]e", "open software", ("1.0", "2.1", "3.0")),
    ("ofl", r"(?:sil )?open font licen[sc]e", "open font", ("1.0", "1.1")),
    ("odbl", r"open (?:data commons open )?database licen[sc]e", "database licen", ("1.0",)),
    ("odc-by", r"open data commons attribution licen[sc]e", "open data commons", ("1.0",)),
    ("pddl", r"public domain dedication and licen[sc]e", "public domain dedication", ("1.0",)),
    ("boost", r"boost software licen[sc]e", "boost", ("1.0",)),
    ("python", r"python software foundation licen[sc]e", "python software", ("2.0",)),
    ("zlib", r"zlib(?: libpng)? licen[sc]e", "zlib", ()),
    ("isc", r"isc licen[sc]e", "isc", ()),
    ("mit", r"mit licen[sc]e", "mit", ()),
    ("bsd-2-clause", r"(?:2 clause|simplified) bsd(?: licen[sc]e)?", "bsd", ()),
    ("bsd-3-clause", r"(?:3 clause|new|revised|modified) bsd(?: licen[sc]e)?", "bsd", ()),
    ("bsd-2-clause", r"bsd 2 clause(?: licen[sc]e)?", "bsd", ()),
    ("bsd-3-clause", r"bsd 3 clause(?: licen[sc]e)?", "bsd", ()),
    ("unlicense", r"(?:the )?unlicense", "unlicense", ()),
    ("wtfpl", r"do what the fuck you want to public licen[sc]e", "do what the fuck", ()),
]

#: Sentences that identify a licence, or a statement of rights, without its name.
SENTENCES = [
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy", "hereby granted"),
    ("isc", r"permission to use copy modify and or distribute this software for any purpose", "permission to use"),
    ("bsd", r"redistribution and use in source and binary forms with or without modification", "redistribution and use"),
    ("bsd", r"bsd licen[sc]e", "bsd"),
    ("apache-2.0", r"licensed under the apache licen[sc]e version 2 0", "apache"),
    ("gpl", r"this program is free software you can redistribute it and or modify it", "free software"),
    ("zlib", r"this software is provided as is without any express or implied warranty", "as is"),
    ("unlicense", r"this is free and unencumbered software released into the public domain", "unencumbered"),
    ("public-domain", r"(?:released|dedicated|placed) (?:in|into|to) the public domain", "public domain"),
    ("public-domain", r"(?:is|are) in the public domain", "public domain"),
    ("copyright", r"(?:copyright|copr)(?: c| ©)? (?:19|20)\d\d", "cop"),
    ("copyright", r"© (?:19|20)\d\d", "©"),
    ("reserved", r"(?:no|some) rights reserved", "rights reserved"),
    ("reserved", r"alle rechte vorbehalten", "rechte vorbehalten"),
    ("reserved", r"tous droits réservés", "droits"),
    ("reserved", r"todos los derechos reservados", "derechos"),
    ("no-reuse", r"(?:may|must) not be (?:reproduced|copied|republished|redistributed)", "not be"),
    ("no-reuse", r"no part of this (?:publication|book|work|site) may be reproduced", "no part"),
    ("proprietary", r"(?:proprietary and confidential|confidential and proprietary)", "proprietary"),
    ("reprint", r"reprinted (?:with|by) (?:the )?(?:kind )?permission", "reprinted"),
]


def signature_rules() -> list[Rule]:
    """All rules, those of the highest priority first."""
    rules = [Rule(label, phrase, phrase, 0, 0.5, always=True) for phrase, label in PHRASES.items()]
    rules += [*creative_commons(), *gnu()]
    for label, name, keyword, versions in FAMILIES:
        rules.append(Rule(label, keyword, name, 40, 0.9))
        rules += [Rule(f"{label}-{v}", keyword, rf"{name} {numbered(v)}", 60, 1.0) for v in versions]
        rules += [Rule(f"{label}-{v}", label, rf"{re.escape(label)} {numbered(v)}", 50, 0.8) for v in versions if "-" not in label]
    rules += [Rule(label, keyword, pattern, 30, 0.7) for label, pattern, keyword in SENTENCES]
    return sorted(rules, key=lambda r: -r.priority)


@cache
def compiled() -> dict[bytes, list[tuple[Rule, re.Pattern]]]:
    """The rules by keyword."""
    found: dict[bytes, list[tuple[Rule, re.Pattern]]] = {}
    for rule in signature_rules():
        pattern = re.compile(rb"(?<= )(?:" + rule.pattern.encode() + rb")(?= )")
        found.setdefault(rule.keyword.encode(), []).append((rule, pattern))
    return found


class Detection(NamedTuple):
    """A rule's match from word `start` up to, not including, word `end`."""

    label: str
    start: int
    end: int
    score: float
    always: bool


def resolve(found: list[tuple[Rule, int, int]]) -> list[tuple[Rule, int, int]]:
    """Detections that no other of the same or a higher priority contains, and all constant ones."""
    order = sorted(found, key=lambda x: (x[1], -x[2], -x[0].priority))
    kept: list[tuple[Rule, int, int]] = []
    open_: list[tuple[Rule, int, int]] = []  # those that may still contain a later one
    for x in order:
        open_ = [o for o in open_ if o[2] > x[1]]
        inside = any(o[2] >= x[2] and o[0].priority >= x[0].priority for o in open_)
        if x[0].always or not inside:
            kept.append(x)
        if not inside:
            open_.append(x)
    return kept


def detect(text: str) -> tuple[int, list[Detection]]:
    """The number of words in a text and its detections in text order."""
    words = text.encode().lower().translate(TO_SPACES).split()
    joined = b" " + b" ".join(words) + b" "
    found = []
    for keyword, rules in compiled().items():
        if keyword in joined:
            found += [(r, m.start(), m.end()) for r, p in rules for m in p.finditer(joined)]
    out, at, word = [], 0, 0
    for rule, start, end in sorted(resolve(found), key=lambda x: x[1:]):
        word += joined.count(b" ", at, start)
        at = start
        out.append(Detection(rule.label, word - 1, word + joined.count(b" ", start, end), rule.score, rule.always))
    return len(words), out


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its `key`, `n_words` and `detections`: label, first word, end, score and whether constant.

    Whole texts are searched. Null and empty texts have no words and no detections; repeated rows
    are scanned each; other columns are ignored.
    """

    kind = "n_words long, detections array<struct<label: string, start: long, end: long, score: double, always: boolean>>"

    @F.pandas_udf(kind)
    def detections(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [detect(x) for x in batch]
            yield pd.DataFrame({"n_words": [n for n, _ in found], "detections": [[d._asdict() for d in ds] for _, ds in found]})

    rows = texts(docs, key, text).withColumn("d", detections("text"))
    return rows.select(F.col("key").alias(key), "d.n_words", "d.detections")
