"""Block and allow lists for web addresses, looked up by the rarest word of each rule.

A rule is a pattern in the notation of browser filter lists:

* ``||host/path`` fits the host and all its subdomains where the address' path starts with the given one, and ``||host``
  fits any path; of several such rules that fit, the longest decides;
* any other pattern fits where it stands in the address, in any case; these decide only where no host rule fits;
* ``*`` stands for any characters, ``^`` for one character other than a letter or digit, or for the end;
* a leading ``@@`` allows instead of blocking.

Each rule is filed under that whole word of its pattern which the fewest addresses hold.  The words of an
address fetch the rules filed under them, and only those run their regular expressions.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillcast.session import ship_package
from quillcast.sources.sinks import materialize

#: Addresses with little text worth reading: accounts, shops' baskets, searches, feeds, files, adverts, adult and betting pages.
PATTERNS = (
    "/login^", "/signin^", "/signup^", "/register^", "/logout^", "/cart^", "/checkout^", "/basket^", "/wp-admin^", "/cgi-bin^",
    "/search^", "/feed^", "/rss^", "/print^", "^replytocom=", "^sessionid=", "/adserver^", "/banners^", "^porn^", "^xxx^",
    "^casino^", "^poker^", ".jpg^", ".jpeg^", ".png^", ".gif^", ".mp4^", ".zip^", ".exe^", "@@/casino/history^",
)
#: Rules that a task holds at once; longer lists take several passes over the addresses.
RULES_PER_PASS = 200_000

_LOWER = {i: i + 32 for i in range(65, 91)}
_HOST = re.compile(r"[^/?#]*")
_PATH = re.compile(r"[^?#]*")
_WORD = re.compile(r"[a-z0-9]+")


class Rule(NamedTuple):
    """A parsed pattern; ``words`` stand whole in every address that it fits."""
    text: str
    allows: bool
    of_host: bool
    regex: str
    words: tuple[str, ...]


def parse_rule(pattern: str) -> Rule:
    allows, text = pattern.startswith("@@"), pattern.removeprefix("@@")
    of_host, text = text.startswith("||"), text.removeprefix("||")
    host, slash, path = text.partition("/")
    shown = host.translate(_LOWER) + slash + path if of_host else text.translate(_LOWER)
    regex = "".join({"*": ".*", "^": "(?:[^A-Za-z0-9]|$)"}.get(c) or re.escape(c) for c in shown)
    if of_host:
        regex = r"(?:[^/]*\.)?" + regex + ("" if slash else "(?:/|$)")
    # A word that touches a wildcard or an open end may go on in the address, so it can't be looked up.
    around = f".{shown}*" if slash else f".{shown}/"
    runs = re.findall(r"[a-z0-9*]+", (around if of_host else f"*{shown}*").translate(_LOWER))
    return Rule(text, allows, of_host, regex, tuple(sorted({w for w in runs if "*" not in w})))


def split_address(url: str | None) -> tuple[str, str, str]:
    """Host (A-Z lower-cased), path, and all from the path on; empty without ``://``."""
    rest = (url or "").partition("://")[2]
    host = _HOST.match(rest)[0]
    rest = rest[len(host):]
    return host.translate(_LOWER), _PATH.match(rest)[0], rest


def address_words(host: str, rest: str) -> set[str]:
    return set(_WORD.findall((host + rest).translate(_LOWER)))


def file_rules(rules: Iterable[Rule], held: dict[str, int]) -> dict[str, list[Rule]]:
    """Rules by their word with the smallest count in ``held``; those without one are filed under ``""``."""
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.words, key=lambda w: (held.get(w, 0), w), default="")].append(rule)
    return dict(index)


def fitting_rules(index: dict[str, list[Rule]], host: str, path: str, rest: str) -> Iterator[Rule]:
    """Those of the rules fetched by the address' words whose regular expression fits."""
    for word in ("", *address_words(host, rest)):
        for rule in index.get(word, ()):
            if re.match(rule.regex, host + path, re.S) if rule.of_host else re.search(rule.regex, (host + rest).translate(_LOWER), re.S):
                yield rule


def _preference(rule: tuple[str, bool]) -> tuple:
    """Longer rules come first, then those that allow, then by text."""
    return -len(rule[0]), not rule[1], rule[0]


def _count_words(batches: Iterator[pa.RecordBatch], wanted: frozenset[str]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in batches:
        for url in batch.column("url").to_pylist():
            host, _, rest = split_address(url)
            counts.update(address_words(host, rest) & wanted)
    yield pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


_FOUND = ["host", "path", "rule", "rule_allows", "pattern", "pattern_allows"]
_TYPES = [pa.string(), pa.string(), pa.string(), pa.bool_(), pa.string(), pa.bool_()]


def _judge(batches: Iterator[pa.RecordBatch], index: dict[str, list[Rule]]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for url, *earlier in zip(*(batch.column(n).to_pylist() for n in ("url", *_FOUND[2:])), strict=True):
            host, path, rest = split_address(url)
            fits = list(fitting_rules(index, host, path, rest))
            sites = [(r.text, r.allows) for r in fits if r.of_host] + [earlier[:2]]
            others = [(r.text, r.allows) for r in fits if not r.of_host] + [earlier[2:]]
            site = min((r for r in sites if r[0] is not None), key=lambda r: (-len(r[0]), not r[1], r[0]), default=(None, None))
            other = min((r for r in others if r[0] is not None), key=lambda r: (not r[1], -len(r[0]), r[0]), default=(None, None))
            found.append((host, path, *site, *other))
        columns = [pa.array([f[i] for f in found], t) for i, t in enumerate(_TYPES)]
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), *columns], ["page_id", "url", *_FOUND])


def judge_addresses(pages: DataFrame, patterns: Iterable[str]) -> DataFrame:
    """Which pages to read by their address: ``page_id, url, host, path, rule, verdict, pattern``.

    ``rule`` is the host rule that decides, without ``||`` and ``@@``, and ``pattern`` the other rule that fits best: one that allows
    before one that blocks, then the longest.  ``verdict`` is ``block`` or ``allow``; where no rule fits, it is ``allow``.

    * A null address, or one without ``://``, has an empty host and path, which only patterns without any word can fit.
    * Repeated rows are judged each on their own.  Other columns of ``pages`` are not read, so they may have any name.
    """
    spark = pages.sparkSession
    ship_package(spark)
    rules = [parse_rule(p) for p in dict.fromkeys(patterns)]
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"))
    out = pages.selectExpr("*", *(f"cast(null as {t}) as {n}" for n, t in zip(_FOUND, ("string", "string", "string", "boolean", "string", "boolean"), strict=True)))
    for at in range(0, max(1, len(rules)), RULES_PER_PASS):
        own = rules[at:at + RULES_PER_PASS]
        words = frozenset(w for rule in own for w in rule.words)
        counted = pages.select("url").mapInArrow(lambda b, words=words: _count_words(b, words), "word string, n long")
        held = {r.word: r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}
        out = materialize(out, spark, "addresses") if at else out
        out = out.mapInArrow(lambda b, index=file_rules(own, held): _judge(b, index), out.schema)
    allows = F.coalesce("rule_allows", "pattern_allows", F.lit(True))
    return out.select("page_id", "url", "host", "path", "rule", F.when(allows, "allow").otherwise("block").alias("verdict"), "pattern")
