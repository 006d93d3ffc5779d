"""Find licence notices in text by ordered signature rules.

Texts are reduced to lower-case words joined by single spaces, so one pattern covers all
spellings of a name.  Each rule has a keyword that must occur before its pattern
is tried.  Of overlapping detections one that lies within another is dropped
unless its rule comes first in the order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillcast.session import ship_package

# ASCII other than digits and letters parts words.
_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

#: Phrases that are reported wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Label, keyword, patterns from the most to the least telling.
SIGNATURES = [
    ("mit", "mit", ["(?:spdx license identifier )mit", "opensource org licenses mit", "(?:the )?mit licen[cs]e", "mit licensed"]),
    ("mit", "permission", ["permission is hereby granted free of charge to any person obtaining a copy of this software"]),
    ("mit-0", "mit", ["mit 0", "mit no attribution"]),
    ("apache-1.1", "apache", ["apache 1 1", "apache software licen[cs]e version 1 1"]),
    ("apache-2", "apache", ["apache 2 0", "apache org licenses license 2 0", "apache licen[cs]e (?:version |v)?2(?: 0)?", "apache2"]),
    ("apache", "apache", ["apache (?:software )?licen[cs]e", "apache licensed"]),
    ("bsd-2-clause", "bsd", ["bsd 2 clause", "2 clause bsd", "simplified bsd", "freebsd licen[cs]e"]),
    ("bsd-3-clause", "bsd", ["bsd 3 clause", "3 clause bsd", "(?:new|revised|modified) bsd"]),
    ("bsd-4-clause", "bsd", ["bsd 4 clause", "4 clause bsd", "original bsd licen[cs]e"]),
    ("bsd-0-clause", "bsd", ["0bsd", "bsd zero clause", "zero clause bsd"]),
    ("bsd", "bsd", ["bsd (?:style )?licen[cs]e", "bsd licensed"]),
    ("bsd", "redistribution", ["redistribution and use in source and binary forms with or without modification are permitted"]),
    ("isc", "isc", ["isc licen[cs]e", "opensource org licenses isc"]),
    ("isc", "permission", ["permission to use copy modify and or distribute this software for any purpose"]),
    ("mpl-1.1", "mozilla", ["mozilla public licen[cs]e (?:version |v)?1 1", "mozilla org mpl 1 1"]),
    ("mpl-2.0", "mozilla", ["mozilla public licen[cs]e (?:version |v)?2(?: 0)?", "mozilla org mpl 2 0"]),
    ("mpl", "mozilla", ["mozilla public licen[cs]e"]),
    ("mpl", "mpl", ["mpl (?:v|version )?[12] [01]", "mpl licensed"]),
    ("epl-1.0", "eclipse", ["eclipse public licen[cs]e (?:version |v)?1(?: 0)?", "eclipse org legal epl v10"]),
    ("epl-2.0", "eclipse", ["eclipse public licen[cs]e (?:version |v)?2(?: 0)?", "eclipse org legal epl (?:v20|2 0)"]),
    ("epl", "eclipse", ["eclipse public licen[cs]e", "eclipse distribution licen[cs]e"]),
    ("eupl", "european", ["european union public licen[cs]e"]),
    ("eupl", "eupl", ["eupl (?:v|version )?1 [012]", "eupl licensed"]),
    ("cddl", "cddl", ["cddl (?:v|version )?1 [01]", "cddl licen[cs]e"]),
    ("cddl", "common development", ["common development and distribution licen[cs]e"]),
    ("cpl", "common public", ["common public licen[cs]e"]),
    ("artistic-1.0", "artistic", ["artistic licen[cs]e (?:version |v)?1(?: 0)?"]),
    ("artistic-2.0", "artistic", ["artistic licen[cs]e (?:version |v)?2(?: 0)?"]),
    ("artistic", "artistic", ["artistic licen[cs]e"]),
    ("zlib", "zlib", ["zlib (?:libpng )?licen[cs]e"]),
    ("zlib", "express", ["provided as is without any express or implied warranty in no event will the authors be held liable"]),
    ("boost", "boost", ["boost software licen[cs]e", "boost org license 1 0"]),
    ("unlicense", "unlicense", ["unlicense org", "the unlicense", "unlicensed? licen[cs]e"]),
    ("unlicense", "unencumbered", ["free and unencumbered software released into the public domain"]),
    ("wtfpl", "wtfpl", ["wtfpl"]),
    ("beerware", "beer", ["beer ?ware licen[cs]e", "buy me a beer in return"]),
    ("python", "python", ["python software foundation licen[cs]e", "psf licen[cs]e agreement for python"]),
    ("php", "php", ["php licen[cs]e (?:version |v)?3(?: 0[01]?)?", "php licen[cs]e"]),
    ("ruby", "ruby", ["ruby licen[cs]e", "same terms as ruby"]),
    ("perl", "perl", ["same terms as perl"]),
    ("openssl", "openssl", ["openssl licen[cs]e", "openssl toolkit"]),
    ("postgresql", "postgresql", ["postgresql licen[cs]e"]),
    ("x11", "x11", ["x11 licen[cs]e", "mit x11"]),
    ("ncsa", "ncsa", ["ncsa open source licen[cs]e", "illinois ncsa"]),
    ("ms-pl", "microsoft", ["microsoft public licen[cs]e"]),
    ("ms-rl", "microsoft", ["microsoft reciprocal licen[cs]e"]),
    ("afl", "academic", ["academic free licen[cs]e"]),
    ("osl", "open software", ["open software licen[cs]e"]),
    ("ofl", "font", ["sil open font licen[cs]e", "open font licen[cs]e"]),
    ("odbl", "database", ["open database licen[cs]e", "odc open database"]),
    ("odc-by", "commons", ["open data commons attribution", "opendatacommons org licenses by"]),
    ("pddl", "domain", ["public domain dedication and licen[cs]e"]),
    ("cc0", "cc0", ["cc0(?: 1 0)?(?: universal)?"]),
    ("cc0", "zero", ["creative ?commons (?:org publicdomain )?zero"]),
    ("openrail", "rail", ["(?:creativeml |bigscience )?open ?rail(?: m)?(?: licen[cs]e)?"]),
    ("llama", "llama", ["llama [234] community licen[cs]e"]),
    ("sspl", "server side", ["server side public licen[cs]e"]),
    ("busl", "business", ["business source licen[cs]e"]),
    ("elastic", "elastic", ["elastic licen[cs]e(?: 2 0)?"]),
    ("commons-clause", "commons clause", ["commons clause"]),
    ("public-domain", "public domain", ["(?:released|placed|dedicated) (?:in|into|to) the public domain"]),
    ("proprietary", "all rights", ["all rights reserved"]),
    ("proprietary", "proprietary", ["proprietary and confidential", "proprietary licen[cs]e"]),
]
#: Family, names, versions.
GNU = [
    ("agpl", ["gnu affero general public licen[cs]e", "affero general public licen[cs]e", "agpl"], ["1", "3"]),
    ("lgpl", ["gnu (?:lesser|library) general public licen[cs]e", "(?:lesser|library) general public licen[cs]e", "lgpl"],
     ["2", "2 1", "3"]),
    ("gpl", ["gnu general public licen[cs]e", "general public licen[cs]e", "gpl"], ["1", "2", "3"]),
    ("fdl", ["gnu free documentation licen[cs]e", "free documentation licen[cs]e", "gfdl"], ["1 1", "1 2", "1 3"]),
]
#: Terms of the Creative Commons licences and how they are spelt out.
CREATIVE_COMMONS = {
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?", "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc": "attribution non ?commercial", "by-nd": "attribution no ?deriv(?:ative)?s?",
    "by-sa": "attribution share ?alike", "by": "attribution",
}


class Rule(NamedTuple):
    """A signature: its place in the order, label, keyword, pattern and how sure a match is."""

    order: int
    label: str
    keyword: str
    pattern: re.Pattern
    certainty: float
    phrase: bool


def build_rules() -> list[Rule]:
    """All rules in order: fixed phrases, versioned families, then the named signatures."""
    found: list[tuple[str, str, str, float, bool]] = [
        (label, phrase.split()[-1] if label != "cc-by-nc" else "cc by", phrase, 1.0, True) for phrase, label in PHRASES.items()]
    for family, names, versions in GNU:
        for name in names:
            keyword = "gpl" if name.endswith("gpl") else "gfdl" if name == "gfdl" else "general public" if "public" in name else "free doc"
            found += [(f"{family}-{v.replace(' ', '.')}", keyword, f"{name}(?: as published by the free software foundation)?"
                       f"(?: either)? ?(?:version |v )?v?{v}(?: 0)?", 0.95, False) for v in reversed(versions)]
            found.append((family, keyword, name, 0.8, False))
    for terms, spelt in CREATIVE_COMMONS.items():
        short = terms.replace("-", " ")
        for version in ("4 0", "3 0", "2 5", "2 0", "1 0"):
            found.append((f"cc-{terms}-{version.replace(' ', '.')}", "cc by", f"cc {short} {version}", 0.95, False))
            found.append((f"cc-{terms}-{version.replace(' ', '.')}", "creative", f"creative ?commons (?:org licenses {short}|{spelt})"
                          f"(?: \\w+)? {version}", 0.95, False))
        found.append((f"cc-{terms}", "cc by", f"cc {short}", 0.8, False))
        found.append((f"cc-{terms}", "creative", f"creative ?commons (?:org licenses {short}|{spelt})", 0.8, False))
    for label, keyword, patterns in SIGNATURES:
        found += [(label, keyword, p, round(0.9 - 0.1 * min(i, 4), 1), False) for i, p in enumerate(patterns)]
    return [Rule(i, label, keyword, re.compile(f"(?<= ){pattern}(?= )"), certainty, phrase)
            for i, (label, keyword, pattern, certainty, phrase) in enumerate(found)]


def detect(words: str, rules: dict[str, list[Rule]]) -> list[tuple[int, int, Rule]]:
    """Detections ``(start, end, rule)`` in words joined by spaces, a space at either end.

    Fixed phrases are all kept.  Of the others, one that lies within a detection that is
    longer or, at equal length, comes earlier in the order is dropped.
    """
    found = [(m.start(), m.end(), r) for keyword, group in rules.items() if keyword in words
             for r in group for m in r.pattern.finditer(words)]
    found.sort(key=lambda d: (d[0], -d[1], d[2].order))
    kept, reach = [], -1
    for d in found:
        if d[1] > reach or d[2].phrase:
            kept.append(d)
            reach = max(reach, d[1])
    return kept


def _places(words: str, found: list[tuple[int, int, Rule]]) -> Iterator[tuple[str, int, int, float, bool]]:
    """Detections in order of their start, counted in words."""
    at = before = 0
    for start, end, rule in found:
        before, at = before + words.count(" ", at, start), start
        yield rule.label, before - 1, words.count(" ", start, end) + 1, rule.certainty, rule.phrase


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rules: dict[str, list[Rule]] = {}
    for rule in build_rules():
        rules.setdefault(rule.keyword, []).append(rule)
    place = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()),
                       ("certainty", pa.float64()), ("phrase", pa.bool_())])
    for batch in batches:
        counts, places = [], []
        for text in batch.column(1).to_pylist():
            words = (text or "").encode("utf-8", "replace").lower().translate(_WORDS).split()
            counts.append(len(words))
            joined = f" {b' '.join(words).decode('utf-8', 'replace')} "
            places.append(list(_places(joined, detect(joined, rules))))
        yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(places, pa.list_(place))],
                              ["id", "n_words", "notices"])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices in every row of ``docs``.

    Returns ``id_col``, ``n_words`` and ``notices``: label, first word (from 0), number of
    words, certainty and whether it is one of the fixed ``PHRASES``.  Texts are scanned whole; a null,
    empty or blank one has no words and no notices.  Repeated rows each get their row, a
    null id stays null, other columns are ignored.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _scan, f"id {id_type}, n_words long, notices array<struct<label:string,first_word:long,n_words:long,"
               "certainty:double,phrase:boolean>>")
    return rows.withColumnRenamed("id", id_col)


def license_summary(notices: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per row of ``scan_licenses``: places of the fixed phrases, all labels and the highest certainty."""
    base = F.expr("filter(notices, n -> n.phrase)")
    labels = lambda c: F.array_join(F.array_sort(F.array_distinct(c["label"])), ",")
    return notices.withColumn("base", base).select(
        id_col, "n_words", F.size("base").cast("long").alias("n_base"), F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"), labels(F.col("base")).alias("base_labels"),
        labels(F.col("notices")).alias("labels"), F.coalesce(F.array_max("notices.certainty"), F.lit(0.0)).alias("score"))
