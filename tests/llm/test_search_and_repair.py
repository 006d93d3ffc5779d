"""Ranked search, conversation repair and address rules against brute-force versions."""

import hashlib
import math
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from quillcast.llm import lexical_search, turn_repair, url_filter

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, k):
    own = [(doc, Counter(terms(text))) for doc, text in docs]
    n, total = sum(1 for _, c in own if c), sum(c.total() for _, c in own)
    df = Counter(t for _, c in own for t in c)
    out = []
    for item, wanted in items.items():
        scores = []
        for doc, c in own:
            m = 100 - 90 + 90 * c.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if c[t])
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores, key=lambda s: (s[0], s[1] is None, s[1] or 0))[:k], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def corpus():
    rng = np.random.default_rng(4)
    names = ["".join(rng.choice(list("abcdé9"), 3)) for _ in range(120)]
    share = 1 / np.arange(1, 121)
    docs = [(i, " ".join(rng.choice(names, int(rng.integers(1, 60)), p=share / share.sum()))) for i in range(400)]
    docs += [(500, None), (501, ""), (502, " .,\x7f "), (None, docs[3][1]), docs[3], docs[3], (503, "ÉÀ abc_ABC " * 4000), (504, docs[9][1])]
    items = [(i, " ".join(rng.choice(names, 12))) for i in range(30)] + [(40, None), (41, "?"), (42, "missing"), (None, names[0]), (5, names[7])]
    return docs, items


@pytest.mark.parametrize("slice_bytes", [7, 1 << 20])
def test_search_equals_scoring_every_document(spark, corpus, slice_bytes, monkeypatch):
    docs, items = corpus
    monkeypatch.setattr(lexical_search, "SLICE_BYTES", slice_bytes)
    assert lexical_search.term_counts(docs[-2][1]) == Counter(t.encode() for t in terms(docs[-2][1]))
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, score string, rank int").repartition(5)
    queries = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, doc_id string")
    got = lexical_search.search_documents(table, queries, k=10).collect()
    assert sorted(map(tuple, got), key=str) == ranked(docs, asked, 10)


def test_search_in_blocks_and_without_rows(spark, corpus, monkeypatch):
    docs, items = corpus
    table = spark.createDataFrame(docs, "doc_id long, text string")
    queries = spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(map(str, lexical_search.search_documents(table, queries).collect()))
    monkeypatch.setattr(lexical_search, "QUERY_CHARS", 700)
    assert sorted(map(str, lexical_search.search_documents(table, queries).collect())) == whole
    assert lexical_search.search_documents(table.limit(0), queries).count() == 0
    assert lexical_search.search_documents(table, queries.limit(0)).count() == 0


def test_common_terms_make_no_accumulators():
    """One rare term that two documents hold, and a weak one in all: only the two get past it."""
    starts, rows = np.array([0, 2, 1002]), np.concatenate([[3, 8], np.arange(1000)])
    gains, sums = np.concatenate([[900, 900], np.full(1000, 5)]), np.zeros(1000, dtype=np.int64)
    found = lexical_search.search_batch(np.array([0, 1]), starts, rows, gains, np.array([900, 5]), sums, k=2, floor=0)
    assert found.tolist() == [3, 8] and np.count_nonzero(sums) == 2 and sums[3] == 905


SPACE = " \t\n\x0b\x0c\r"


def faults_of(turns):
    seen, out = set(), []
    for _, role, text in turns:
        last = text.rstrip(SPACE)[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns, faults):
    """Search all edits, one state and letter at a time."""
    best = {("", 0): (0, "", ())}
    final = []
    for i in range(len(turns) + 1):
        for _ in range(2):  # insertions
            for (roles, n), (cost, audit, rows) in list(best.items()):
                for role in "ua":
                    offer(best, roles + role, n, cost + 5, audit + "I", (*rows, ({"u": "user", "a": "assistant"}[role], "")))
        if i == len(turns):
            final = [(c, a, r) for (roles, _), (c, a, r) in best.items() if re.fullmatch("(s?(ua)+)?", roles)]
            break
        (_, role, text), fault, then = turns[i], faults[i], {}
        for (roles, n), (cost, audit, rows) in best.items():
            offer(then, roles, n, cost + 2, audit + "D", rows)
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                offer(then, roles + (role[:1] or "?"), n, cost + extra, audit + "K", (*rows, (role, text)))
                for new in ("user", "assistant"):
                    offer(then, roles + new[0], n, cost + extra + 1, audit + "R", (*rows, (new, text)))
        best = then
    return min(final)


def offer(table, roles, n, cost, audit, rows):
    # all lengths of audit are kept apart, as one that starts another may turn out to be less or greater in the end
    if re.fullmatch("s?(ua)*u?", roles):
        key = roles, audit
        if key not in table or (cost, audit) < table[key][:2]:
            table[key] = cost, audit, rows


def made_up_turns(rng, n):
    """Turns invented for the test, with every fault and some roles that no chat has."""
    texts = ["Yes.", "No!", "and then", "  \n", "", "Why?\t", "x"]
    roles = ["user", "assistant", "system", "user", "assistant", "tool", ""]
    return [(int(t), str(rng.choice(roles)), str(rng.choice(texts))) for t in np.sort(rng.integers(0, 9, n))]


def test_repairs_equal_a_search_of_all_edits(spark):
    rng = np.random.default_rng(8)
    convs = {i: sorted(made_up_turns(rng, int(rng.integers(1, 6)))) for i in range(150)}
    convs[None] = [(1, "user", "Ready?"), (2, "assistant", "Yes.")]
    rows = [(i, *turn, "x") for i, turns in convs.items() for turn in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(3)
    ids = spark.createDataFrame([(i,) for i in [*convs, 999, 999]], "conv_id long")
    got = {r.conv_id: r for r in turn_repair.repair_report(table, ids).collect()}
    assert set(got) == {*convs, 999}
    assert tuple(got[999])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    for i, turns in convs.items():
        faults, row = faults_of(turns), got[i]
        numbers = [t for t, *_ in turns]
        cost, audit, repaired = cheapest(turns, faults)
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(Counter(faults).__getitem__, ("blank", "duplicate", "truncated")))
        assert row.gaps == max(numbers) - min(numbers) + 1 - len(set(numbers))
        assert row.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        assert (row.cost, row.audit) == (cost, audit)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()


def test_null_turns_and_an_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string"
    table = spark.createDataFrame([(1, None, None, None), (1, None, "user", "Hi."), (2, 5, "user", "A."), (2, 6, "assistant", None)], schema)
    got = {r.conv_id: r for r in turn_repair.repair_report(table, table).collect()}
    assert (got[1].gaps, got[1].blank, got[1].illegal, got[1].audit) == (0, 1, 1, "DD")
    assert (got[2].gaps, got[2].blank, got[2].audit) == (0, 1, "DD")
    assert turn_repair.repair_report(table.limit(0), table.limit(0)).count() == 0


def test_grammar_repairs_like_turn_by_turn():
    rng = np.random.default_rng(1)
    kinds = list(product("sua?", "-tx"))
    for n in (1, 2, 30, 3000):
        grammar = turn_repair.Grammar()
        symbols = np.array([grammar.turn(*kinds[i]) for i in rng.integers(0, len(kinds), n)])
        symbols[n // 3: n // 2] = symbols[:1]
        short, owner = grammar.compress(symbols, np.zeros(n, dtype=np.int64))
        assert len(short) == len(owner) and (n < 3000 or len(short) < n // 2)
        cost, audit = grammar.repair(short)
        assert (cost, audit) == turn_repair.Grammar.repair(grammar, symbols) and len(audit.replace("I", "")) == n


URLS = ["https://a.example.net/en/1", "https://example.net/en", "HTTP://WWW.Example.NET/de/x?next=/en/", "http://example.com/de/login", "ftp://x.org/fr/",
        "http://notexample.com/de/", "https://example.com/login?x#y", "https://example.com/de", "https://shop.example.com/A/Cart", "example.net/en/", None, "", "://",
        "https://org/fr/é", "http://example.com?q=/login", "http://example.com/img.JPG", "http://example.com/login/casino/history", "http://example.com/logins",
        "x://net://net/", "http://user@host.net:80/", "http://a.b/x_y/old-z"]


def test_addresses_equal_trying_every_rule(spark):
    rng = np.random.default_rng(2)
    parts = ["en", "de", "login", "cart", "x1", "casino", "poker", "porn", "history", "png"]
    urls = URLS + ["http://" + ".".join(rng.choice(["www", "example", "shop", "porn"], 2)) + str(rng.choice([".net", ".com", ".org"])) + "/" +
                   str(rng.choice(["/", ".", "-", "?"])).join(rng.choice(parts, 3)) for _ in range(400)]
    patterns = ("||net/", "@@||example.net/en/", "||example.com/de/", "@@||org/fr/", "||shop.example.com", "x*y/o", "og", *url_filter.PATTERNS)
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judge_addresses(table, patterns).collect()}
    rules = {"": [url_filter.parse_rule(p)._replace(words=()) for p in patterns]}
    for i, url in enumerate(urls):
        host, path, rest = url_filter.split_address(url)
        fits = [*url_filter.fitting_rules(rules, host, path, rest)]
        sites = sorted((r for r in fits if r.of_host), key=lambda r: (-len(r.text), not r.allows))
        allows = sites[0].allows if sites else any(r.allows for r in fits) or not fits
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, sites[0].text if sites else None, "allow" if allows else "block"), url


def test_address_verdicts_by_hand(spark):
    table = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    patterns = ("||net/", "@@||example.net/en/", "||example.com/de/", "@@||org/fr/", *url_filter.PATTERNS)
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_addresses(table, patterns).orderBy("page_id").collect()]
    assert got[:4] == [("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/en", "net/", "block"),
                       ("www.example.net", "/de/x", "net/", "block"), ("example.com", "/de/login", "example.com/de/", "block")]
    assert got[4:9] == [("x.org", "/fr/", "org/fr/", "allow"), ("notexample.com", "/de/", None, "allow"), ("example.com", "/login", None, "block"),
                        ("example.com", "/de", None, "allow"), ("shop.example.com", "/A/Cart", None, "block")]
    assert got[9:13] == [("", "", None, "allow")] * 4
    assert got[15:18] == [("example.com", "/img.JPG", None, "block"), ("example.com", "/login/casino/history", None, "allow"), ("example.com", "/logins", None, "allow")]


def test_long_rule_lists_take_several_passes(spark, monkeypatch):
    table = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    patterns = ("||net/", "@@||example.net/en/", "||example.com/de/", "@@||org/fr/", *url_filter.PATTERNS)
    whole = url_filter.judge_addresses(table, patterns).orderBy("page_id").collect()
    monkeypatch.setattr(url_filter, "RULES_PER_PASS", 3)
    assert url_filter.judge_addresses(table, patterns[:7]).where("page_id < 5").orderBy("page_id").collect() == whole[:5]
    assert url_filter.judge_addresses(table.limit(0), patterns[:2]).count() == 0 and url_filter.judge_addresses(table, ()).count() == len(URLS)


def test_rules_are_filed_under_their_rarest_word():
    rules = [url_filter.parse_rule(p) for p in ("||example.net/en/", "@@/porn/x1^", "og*in")]
    index = url_filter.file_rules(rules, {"example": 90, "net": 50, "en": 70, "porn": 2, "x1": 1})
    assert {word: [r.text for r in own] for word, own in index.items()} == {"net": ["example.net/en/"], "x1": ["/porn/x1^"], "": ["og*in"]}
