"""Lexical search, divergence of sources and url rules against plain Python versions, over made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from termweave.llm import lexical_search, source_divergence, url_rules

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(pattern, text):
    return [w.translate(SMALL) for w in pattern.findall(text or "")]


@pytest.fixture(scope="module")
def rows():
    """Invented documents: doc_id, text, lang, source; with nulls, repeated rows, equal texts and terms of all lengths."""
    rng = random.Random(3)
    words = ["".join(rng.choice(["ba", "Ke", "lo", "né", "tu", "日本", "7"]) for _ in range(rng.randint(1, 12))) for _ in range(150)]
    out = [(0, None, "en", "a"), (1, "", None, None), (2, " \n!?", "xx", "a"), (3, "solo", "xx", "b"), (None, "ba lo ba", "en", "b")]
    for i in range(4, 260):
        text = " ".join(rng.choice(words[: 20 + i % 130]) for _ in range(rng.randint(1, 80)))
        out.append((i, text, rng.choice(["en", "en", "fr", None]), rng.choice("abcdé") if i % 9 else None))
    out += [(300 + i, out[40][1], "en", "a") for i in range(25)]  # more equal scores than are kept
    out += [out[50], out[50]]
    out.append((400, " ".join(rng.choice(words) for _ in range(30000)), "en", "c"))
    return out


@pytest.fixture(scope="module")
def documents(spark, rows):
    schema = "doc_id long, text string, lang string, source string, n int, term string, score int, row int, first int"
    return spark.createDataFrame([(*r, 1, "t", 2, 3, 4) for r in rows], schema).repartition(5)


def ranked(rows, items, best):
    terms = [Counter(words_of(TERM, r[1])) for r in rows]
    lengths = [sum(t.values()) for t in terms]
    n, total = sum(x > 0 for x in lengths), sum(lengths)
    held = Counter(w for t in terms for w in t)
    out = set()
    for name, text in set(items):
        scores = []
        for row, counts, length in zip(rows, terms, lengths):
            m = 25 + 75 * length * n // total
            score = 0
            for w in words_of(TERM, text):
                if counts[w]:
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 8 * m))
            if score:
                scores.append((-score, row[0] is None, row[0] or 0))
        for rank, (score, unknown, doc) in enumerate(sorted(scores)[:best], 1):
            out.add((name, rank, None if unknown else doc, -score))
    return out


def test_best_documents(spark, documents, rows, monkeypatch):
    texts = [r[1] for r in rows]
    items = [(1, texts[40]), (2, texts[60]), (2, texts[60]), (3, None), (4, "?"), (5, "BA, lo"), (None, texts[9]), (7, texts[70] + " Ba" * 5000)]
    table = spark.createDataFrame(items, "item_id int, text string")
    expected = ranked(rows, items, 10)
    for limit, width in ((1 << 20, 4096), (6000, 7)):  # one pass, and several passes over narrow tiles
        monkeypatch.setattr(lexical_search, "TERM_TILE", width)
        found = [tuple(r) for r in lexical_search.best_documents(documents, table, pass_bytes=limit).collect()]
        assert len(found) == len(expected) and set(found) == expected
    nothing = documents.limit(0)
    assert lexical_search.best_documents(nothing, table).count() == 0
    assert lexical_search.best_documents(documents, table.limit(0)).count() == 0


def test_sums_of_a_tile_stay_exact():
    items = lexical_search.ItemSet([b"one " * 90_000 + b"two", b"two"])
    weights = np.array([0, 25_000, 3])
    total = np.zeros((2, 3), dtype=np.int64)
    for first, terms, digits, factor in items.tiles(weights):
        assert digits.max() * 2**20 * lexical_search.TERM_TILE < 2**53
        total[first : first + 2, terms] += (digits.T * factor).astype(np.int64)
    assert total.tolist() == [[0, 90_000 * 25_000, 3], [0, 0, 3]]


def divergence(rows, min_documents, best):
    counts, held, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        terms = words_of(LETTERS, text)
        groups[lang or ""].add(source or "")
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [w for w, n in held[lang].items() if n >= min_documents]

        def shares(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 2) // (total + 2 * len(kept)) for w in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for source in sources:
            p = shares(counts[lang, source])
            pairs = []
            for other in sources - {source}:
                q = shares(counts[lang, other])
                pairs.append((-sum((p[w] - q[w]) ** 2 // (p[w] + q[w]) for w in kept), other.encode()))
            terms = [(-((p[w] - whole[w]) ** 2 // (p[w] + whole[w])), w.encode()) for w in kept if counts[lang, source][w] and p[w] > whole[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:best])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def test_source_divergence(documents, rows, monkeypatch):
    expected = divergence(rows, 10, 10)
    for block_terms, block_sources in ((4096, 128), (11, 2)):  # one block a language, and many
        monkeypatch.setattr(source_divergence, "BLOCK_TERMS", block_terms)
        monkeypatch.setattr(source_divergence, "BLOCK_SOURCES", block_sources)
        found = [tuple(r) for r in source_divergence.source_divergence(documents).collect()]
        assert len(found) == len(expected) and set(found) == expected
    assert source_divergence.source_divergence(documents.limit(0)).count() == 0


def test_radix_order_is_stable():
    rng = np.random.default_rng(1)
    low, high = rng.integers(0, 2**63, 500).astype(np.uint64) >> np.uint64(55), rng.integers(0, 3, 500).astype(np.uint64) << np.uint64(40)
    assert source_divergence.radix_order([low, high]).tolist() == sorted(range(500), key=lambda i: (high[i], low[i]))


RULES = [
    ("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "Example.com", "/de/"), ("allow", "org", "/fr/"),
    ("block", "a.org", "/fr"), ("allow", "same.org", "/x/"), ("block", "same.org", "/x/"), ("allow", "same.org", "/x/"),
    ("block", "whole.info", None), ("block", None, "/"), ("block", "", "/"),
]


def judged(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    before_query = re.split(r"[?#]", rest)[0]
    host, slash, path = before_query.partition("/")
    host, path = host.translate(SMALL), slash + path
    fits = []
    for verdict, name, start in rules:
        name, start = (name or "").translate(SMALL), start or ""
        if name and (host == name or host.endswith("." + name)) and path.startswith(start):
            fits.append((len(name + start), len(name), verdict, name + start))
    best = max(fits, default=None)
    return host, path, best and best[3], best[2] if best else "allow"


def test_url_rules(spark):
    urls = [
        None, "", "no address", "example.net/en/", "://", "http://", "http://NET", "http://net/", "http://a.Example.NET/en/x?q=/#/", "http://example.net/EN/",
        "http://example.net?x=/en/", "http://example.com/de", "https://example.com/de/ü/1", "http://notexample.com/de/", "x://b.a.org/fr.html", "x://b.a.org/fr/",
        "http://b.org/fr/http://net/", "http://same.org/x/1", "http://www.whole.info", "http://whole.info/a#b/c", "http://..net//", "http://net:80/", "http://é.org/fr/",
        "http://" + "a." * 3000 + "net/" + "/" * 5000,
    ]
    pages = spark.createDataFrame([(i % 20, u, "x", "y", 1) for i, u in enumerate([*urls, urls[8], urls[8]])], "page_id int, url string, host string, verdict string, row int")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    found = Counter(tuple(r) for r in url_rules.judge_urls(pages, rules).collect())
    assert found == Counter((i % 20, *judged(u, RULES)) for i, u in enumerate([*urls, urls[8], urls[8]]))
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0), "block").collect()} == {"block"}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_url_rules_use_no_python(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id int, url string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    plan = url_rules.judge_urls(pages, rules)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "BroadcastHashJoin" in plan
