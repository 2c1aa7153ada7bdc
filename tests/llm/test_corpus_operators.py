"""Corpus operators against plain Python versions, over made-up texts with odd rows among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from termweave.llm import (
    decontamination,
    languages,
    licenses,
    line_dedup,
    near_duplicates,
    packing,
    page_text,
    passage_dedup,
    perplexity,
    personal_data,
)

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hit_words int"


def sentence(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def texts():
    """Invented documents: copies, near copies, shared lines and passages, empty, null, long and accented texts."""
    rng = random.Random(5)
    words = ["".join(rng.choice(["ba", "ke", "lo", "mi", "né", "tu", "sa"]) for _ in range(rng.randint(1, 4))) for _ in range(400)]
    line = "A line that Many documents share"
    base = " ".join(sentence(rng, words, 9) for _ in range(20))
    passage = " ".join(sentence(rng, words, 12) for _ in range(5))
    out = [None, "", " \n\t", "one", "Ça va?", base, base, base.upper(), line, f"x\n  {line.upper()}\t", f"{line}\ny\n{line}"]
    out += [base.replace(base.split()[k * 7], "changed", 1) for k in range(12)]
    out += [f"{sentence(rng, words, 6)} {passage} {sentence(rng, words, 6)}" for _ in range(3)]
    out += ["\n".join(sentence(rng, words, rng.randint(1, 30)) for _ in range(rng.randint(1, 9))) for _ in range(40)]
    out.append(" ".join(sentence(rng, words, 20) for _ in range(900)))
    return out, passage


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, "s", 0, i) for i, t in enumerate(texts[0])], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_benchmark_passages(spark, documents, texts):
    words = {i: WORD.findall((t or "").translate(SMALL)) for i, t in enumerate(texts[0])}
    items = [("a", " ".join(words[30][:14]) if len(words[30]) > 14 else "one"), ("b", "Ça, VA"), ("c", None), ("d", "?!"), ("e", " ".join(words[5][4:40])), ("e2", "one"), (None, " ".join(words[45][:12]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = defaultdict(set)
    for name, text in items:
        w = WORD.findall((text or "").translate(SMALL))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add(name)
    expected = {}
    for i, w in words.items():
        hit, found = set(), set()
        for n in {len(x) for x in windows}:
            for at in range(len(w) - n + 1):
                if (names := windows.get(tuple(w[at : at + n]))) is not None:
                    hit.update(range(at, at + n))
                    found |= names - {None}
        expected[i] = (len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))
    got = {r.doc_id: tuple(r)[1:6] for r in decontamination.contamination_report(documents, benchmark).collect()}
    assert got == expected and sum(e[-1] for e in expected.values()) > 5
    parts = decontamination.find_benchmark_passages(documents, benchmark, pass_bytes=60)  # several passes
    assert {r.doc_id: (r.n_words, r.n_hit, len(r["items"])) for r in parts.collect()} == {i: e[:3] for i, e in expected.items()}
    twice = documents.unionByName(documents)  # repeated rows stay repeated in any number of passes
    assert decontamination.find_benchmark_passages(twice, benchmark, pass_bytes=60).count() == 2 * len(expected)


def test_shared_lines(documents, texts, nothing):
    def key(text):
        return text.strip(" \t\n\r\x0b\x0c").translate(SMALL)

    holders = defaultdict(set)
    lines = {i: (t or "").split("\n") for i, t in enumerate(texts[0])}
    for i, of in lines.items():
        for text in of:
            holders[key(text)].add(i)
    expected = {}
    for i, of in lines.items():
        kept = [x for x in of if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        expected[i] = (len(of), len(of) - len(kept), sha("\n".join(kept)))
    assert {r.doc_id: tuple(r)[1:] for r in line_dedup.line_dedup_report(documents).collect()} == expected
    assert line_dedup.drop_repeated_lines(documents).columns[:3] == ["doc_id", "lang", "source"]
    assert line_dedup.line_dedup_report(nothing).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 5000))
    numbering = line_dedup.PerfectHash.from_bytes(line_dedup.PerfectHash.build(keys).to_bytes())
    assert sorted(numbering.numbers(keys)) == list(range(len(keys)))


def test_near_duplicates(documents, texts, nothing):
    sets = {}
    for i, t in enumerate(texts[0]):
        w = WORD.findall((t or "").translate(SMALL))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    parent, links = {i: i for i in sets}, defaultdict(int)

    def find(i):
        return i if parent[i] == i else find(parent[i])

    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and both >= 0.8 * (len(sets[a]) + len(sets[b]) - both):
                links[a] += 1
                links[b] += 1
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicate_classes(documents).collect()}
    assert got == {i: (find(i), links[i]) for i in sets} and max(links.values()) > 8
    assert near_duplicates.near_duplicate_classes(nothing).count() == 0


def test_near_duplicates_in_several_blocks(documents, monkeypatch):
    whole = sorted(map(tuple, near_duplicates.near_duplicate_classes(documents).collect()))
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 700)
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 3)
    assert sorted(map(tuple, near_duplicates.near_duplicate_classes(documents).collect())) == whole
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1 << 20)
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 4)
    assert sorted(map(tuple, near_duplicates.near_duplicate_classes(documents).collect())) == whole


def test_large_families_of_short_documents_are_split(spark):
    members = spark.range(100_000).selectExpr("id as doc_id", "0L as component", "10L as n")
    dealt = near_duplicates._in_blocks(members, "component", near_duplicates._family_blocks(members))
    assert dealt.groupBy("block").count().agg({"count": "max"}).first()[0] < 5000


def test_repeated_passages_are_cut_from_later_documents(documents, texts):
    bodies, passage = texts
    holders = [i for i, t in enumerate(bodies) if t and passage in t]
    rows = [r for r in passage_dedup.repeated_passages(documents).collect() if r.doc_id in holders]
    assert {(r.doc_id, bodies[r.doc_id][r.start : r.end], r.kept_doc_id) for r in rows} == {(i, passage, holders[0]) for i in holders[1:]}
    kept = {r.doc_id: r.text for r in passage_dedup.drop_repeated_passages(documents).collect()}
    assert passage in kept[holders[0]] and kept[holders[1]] == bodies[holders[1]].replace(passage, "")
    assert kept[0] is None and len(kept) == len(bodies)


def test_repeated_passages_are_whole_in_other_surroundings(spark):
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdefghiklmnoprstu") for _ in range(6)) for _ in range(5000)]

    def some(n):
        return " ".join(rng.choice(words) for _ in range(n))

    # invented passages of 51 words that begin and end inside sentences
    passages = [f"{some(17)}. {some(17)}. {some(17)}" for _ in range(60)]
    bodies = [f"{some(30)} {p} {some(30)}" for p in passages * 2]
    rows = passage_dedup.repeated_passages(spark.createDataFrame(list(enumerate(bodies)), "doc_id long, text string")).collect()
    found = {(r.doc_id, bodies[r.doc_id][r.start : r.end], r.n_words, r.kept_doc_id) for r in rows}
    assert found == {(60 + i, p, 51, i) for i, p in enumerate(passages)}


def test_units_inside_every_copied_stretch():
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefghik") for _ in range(5)) for _ in range(3000)]
    for _ in range(300):  # invented stretches of 25 words between other words of the same line
        copied = " ".join(rng.choice(words) for _ in range(25))
        units = []
        for around in range(2):
            text = " ".join(rng.choice(words) for _ in range(30)) + f" {copied} " + " ".join(rng.choice(words) for _ in range(30))
            units.append(set(passage_dedup.text_units(pa.array([text]))[1].tolist()))
        assert units[0] & units[1]


def test_stages_keep_one_of_repeated_rows_and_drop_hit_rows_without_an_id(spark):
    text = " ".join(f"word{i}" for i in range(40))  # made-up rows: repeated ones, and some without an id
    rows = [(1, text), (1, text), (1, "another text"), (None, text), (None, text), (None, "short"), (2, text), (3, "short")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r.doc_id or 0, r.text) for r in near_duplicates.drop_near_duplicates(documents).collect())
    assert kept == [(0, "short"), (0, text), (1, "another text"), (1, text), (3, "short")]
    benchmark = spark.createDataFrame([(None, text)], "item_id long, text string")
    clean = sorted((r.doc_id or 0, r.text) for r in decontamination.drop_contaminated(documents, benchmark).collect())
    assert clean == [(0, "short"), (1, "another text"), (3, "short")]


def test_token_pieces_and_packing(documents, texts, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(documents, path, 512).collect()
    expected = {}
    for i, t in enumerate(texts[0]):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], dtype="<u4")
        for p, at in enumerate(range(0, len(ids), 512)):
            expected[i, p] = (at, len(ids[at : at + 512]), zlib.crc32(ids[at : at + 512].tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    bins = defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
    for places in bins.values():
        ends = [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert len(bins) <= 1.03 * sum(r.length for r in rows) / 512
    assert packing.pack_documents(nothing, path).count() == 0


def test_words_are_encoded_as_in_their_texts():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        model = f.read()
    rng = random.Random(3)
    strange = ["".join(rng.choice("aAeE's.,) é̸́Σσİ1\n\t»-漢t\x00") for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    strange += ["a <|endoftext|> b", "<|startoftext|>", "<|endoftext|", "x<|EndOfText|>", "Word<|endoftext|><|endoftext|>s"]
    ids, begin = packing.WordIds(model).encode(pa.array(strange))
    tokenizer = Tokenizer.from_str(model)
    expected = [[*e.ids, 1] for e in tokenizer.encode_batch(strange, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(begin[:-1], begin[1:])] == expected


def test_personal_data(spark):
    # invented addresses and numbers; the card and account numbers are public examples
    text = (
        "é a.b@c.de_f@g.hi, a@b @c.d 1.2.3.4.5.6.7.8 256.1.1.1, 4111 1111-1111 1111, 4111111111111112, "
        "+1 (551) 555-0826 +12 IBAN GB82 WEST 1234 5698 7654 32 my SSN is 123-45-6789, not 123-45-6780x " + " " * 60 + "987 654 3210"
    )
    row = personal_data.personal_data_report(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")).collect()
    found = [(k, text[int(a) : int(b)]) for k, a, b in (s.split(":") for s in row[0].spans.split(","))]
    assert found[:8] == [
        ("email", "a.b@c.de"), ("email", "_f@g.hi"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
        ("card", "4111 1111-1111 1111"), ("phone", "+1 (551) 555-0826"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("ssn", "123-45-6789"),
    ]
    assert all(kind != "local_phone" for kind, _ in found)
    assert [(r.n_email, r.spans, r.base_sha256) for r in row[1:]] == [(0, "", sha(""))] * 2


def test_personal_data_with_many_matches_and_odd_tables(spark):
    # invented addresses: offsets must equal those of a plain search, over several groups of spans and stretches of text
    text = "é😀 ".join(f"10.0.{i % 250}.{i % 300} or x{i}@y.org" for i in range(3000))
    plain = [f"email:{m.start()}:{m.end()}" for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    ips = re.finditer(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", text)
    plain += [f"ip:{m.start()}:{m.end()}" for m in ips if max(map(int, m.group().split("."))) <= 255]
    rows = spark.createDataFrame([(1, text, "mine")] * 2, "doc_id long, text string, whole_text string")
    assert [r.base_sha256 for r in personal_data.personal_data_report(rows).collect()] == [sha(",".join(plain))] * 2
    found = personal_data.find_personal_data(rows.where("doc_id = 1"))
    assert found.columns == [*rows.columns, "personal_data"] and found.first().whole_text == "mine"
    assert personal_data.personal_data_report(rows.limit(0)).count() == 0


def test_long_runs_do_not_stall_patterns(spark):
    text = "a" * 200_000 + " " + "1" * 200_000 + " " + ".a" * 100_000 + " x@y" + ".z" * 50_000
    row = personal_data.personal_data_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_email, row.n_card) == (1, 0)


def test_languages_of_held_out_documents(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = languages.language_report(documents).join(documents.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.95 * len(rows) > 0


def test_mixed_documents_are_granted_both_languages(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    model = languages.fit_languages(documents)
    long = {lang: documents.where(f"lang = '{lang}' and n_chars > 800").first().text[:800] for lang in ("en", "fr")}
    shares, _ = languages.language_shares(pa.array([long["en"] + " " + long["fr"], long["en"], None, "123"]), model)
    en, fr = model.languages.index("en"), model.languages.index("fr")
    assert min(shares[0, en], shares[0, fr]) > 0.3 and shares[1, en] > 0.95 and not shares[2:].any()
    empty = languages.predict_languages(spark.createDataFrame([(1, None), (2, "12!")], "doc_id long, text string"), model)
    assert [(r.lang_pred, r.score) for r in empty.collect()] == [("und", 0.0)] * 2


def test_text_statistics():
    for text in ("", "a b a b a b a b", "x\nx\n \n \ny", "a b c d e f a b c d e g # $", "Ça  va\x0b été|"):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert perplexity.text_statistics(text) == expected


def test_kneser_ney_probabilities_sum_to_one():
    codes, _ = perplexity.gram_codes(pa.array(["the cat sat on the mat. the dog sat on the cat", "a bad mad dad"]))
    found, n = np.unique(codes, return_counts=True)
    model = perplexity.KneserNey(found, n)
    for context in (found[5] >> perplexity.SYMBOL_BITS, 12345):  # a seen one and an unseen one
        every = (context << perplexity.SYMBOL_BITS) + np.arange(1 << perplexity.SYMBOL_BITS)
        assert abs(np.exp2(model.log2_p(every).astype(float)).sum() - 1) < 1e-3


def test_quality_verdicts(spark, small_dir, nothing):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    rows = perplexity.quality_report(documents).join(labels, "doc_id").where("quality = 1 and not base_failed").collect()
    assert sum(r.kept for r in rows) >= 0.97 * len(rows) > 0
    assert perplexity.quality_report(nothing).count() == 0


def test_main_text_of_pages():
    # invented pages, one with a marked article and one without
    side = '<nav><ul><li><a href="/">Home</a></ul></nav><div class="ad">Buy</div><form>Name</form>'
    body = "<h1>Title</h1><p>One &amp;\n two<p>" + "words of text " * 20 + "<p>End.<script>x</script>"
    expected = "Title\n\nOne & two\n\n" + ("words of text " * 20).strip() + "\n\nEnd."
    assert page_text.main_text(f"{side}<article>{body}</article><div id='comments'>I like it</div><footer>c</footer>") == expected
    assert ("words of text " * 20).strip() in page_text.main_text(f"{side}<div>{body}</div><footer>c</footer>")
    assert page_text.main_text(None) == page_text.main_text("") == page_text.main_text("<p> </p>") == ""


def test_main_text_does_not_depend_on_names(spark):
    # invented pages: layout words in classes, unclosed elements, long comments, no article element
    words = ("words of text " * 20).strip()
    rich = f"<p>{words}</p>"
    pages = {
        f'<div class="content no-sidebar"><div class="post-header"><h1>T</h1></div>{rich}<section id="related-work"><p>R</p></section></div>'
        f'<div class="comments">{rich * 5}</div>': f"T\n\n{words}\n\nR",
        f'<p class="cookie-notice">We use<article><h1>T</h1>{rich}</article>': f"T\n\n{words}",
        f'<div class="sidebar-left">{rich}<p>x</div><footer>f</footer>': f"{words}\n\nx",
        f"<header><h1>Site</h1></header><div><h1>T</h1><div>{rich}{rich}</div></div><form>{rich}</form>": f"T\n\n{words}\n\n{words}",
        f'<ul><li><a href="/">Home</a></ul><div>Buy now</div><h1>T</h1>{rich}<p>End.<footer>f</footer>': f"T\n\n{words}\n\nEnd.",
        "": "", "<div>" * 3000 + "x": "x",
    }
    rows = [(i, None, html) for i, html in enumerate(pages)] + [(99, "u", None)]
    found = page_text.page_text_report(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == dict(enumerate(pages.values())) | {99: ""}
    assert all(r.n_chars == len(r.text) for r in found)


def test_articles_are_found_without_their_element(spark, small_dir):
    for row in spark.read.parquet(f"{small_dir}/pages.parquet").where("html is not null").collect():
        assert page_text.main_text(re.sub(r"<(/?)article\b", r"<\1div", row.html)) == page_text.main_text(row.html)


def test_a_choice_of_licences_is_inherited_whole(spark):
    # invented files
    files = [
        ("d/LICENSE-MIT", "Released under the MIT License.", "mine"), ("d/LICENSE-APACHE", "Licensed under the Apache License, Version 2.0.", None),
        ("d/x/y.py", "print(1)", "too"),
    ]
    rows = licenses.find_licenses(spark.createDataFrame(files, "path string, text string, directory string"))
    last = rows.where("path = 'd/x/y.py'").first()
    assert (last.directory, last.license, last.stated_in) == ("too", "Apache-2.0, MIT", "d/LICENSE-APACHE, d/LICENSE-MIT")
    assert licenses.find_licenses(rows.limit(0)).count() == 0


def test_licenses_are_stated_or_inherited(spark):
    # invented files
    files = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "print(1)"), ("a/b/COPYING", "No known words."),
        ("a/b/y.py", "Licensed under the Apache License, Version 2.0.\ncode"), ("z/q.py", "a license to fish"), (None, None), ("a/n.py", None),
    ]
    rows = licenses.find_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: (r.license, r.stated_in) for r in rows} == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c/x.py": ("MIT", "a/LICENSE"), "a/b/COPYING": ("MIT", "a/LICENSE"),
        "a/b/y.py": ("Apache-2.0", "a/b/y.py"), "z/q.py": (None, None), None: (None, None), "a/n.py": ("MIT", "a/LICENSE"),
    }


def test_full_licence_texts_and_wrapped_headers(spark):
    # real licence texts and headers in invented files
    folder = os.path.join(os.path.dirname(licenses.__file__), "license_texts")
    files, expected = [("none/a.py", "print(1)")], {"none/a.py": None}
    for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "MPL-2.0", "GPL-2.0", "GPL-3.0"):
        with open(os.path.join(folder, f"{name}.txt"), encoding="utf-8") as f:
            files += [(f"{name}/LICENSE", f"Copyright (c) 2020 Some Person\n\n{f.read()}"), (f"{name}/src/x.py", "print(1)")]
        expected |= {f"{name}/LICENSE": name, f"{name}/src/x.py": name}
    headers = {
        "GPL-3.0": "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
        "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\n"
        "file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.',
        "MIT": "SPDX-License-Identifier: MIT",
    }
    for name, header in headers.items():
        for mark in ("# ", " * ", "// "):
            path = f"headers/{name}{mark.strip()[0]}"
            files.append((path, "import x\n" + "\n".join(mark + line for line in header.split("\n")) + "\nvalue = 1\n"))
            expected[path] = name
    found = licenses.find_licenses(spark.createDataFrame(files, "path string, text string"))
    assert {r.path: r.license for r in found.collect()} == expected


def test_pipeline_stages(spark, small_dir):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, small_dir)
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert 0.5 * documents.count() < packed.select("doc_id").distinct().count() <= documents.count()
    stage = corpus_pipeline.keep_known_languages(spark, documents, small_dir)
    assert stage.columns == documents.columns and stage.count() >= 0.98 * documents.count()
