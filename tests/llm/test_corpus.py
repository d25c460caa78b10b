"""Corpus operators against plain Python on small made-up texts, with nulls, repeats, odd columns and empty tables."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm import (byte_bpe, common, fingerprints, licenses, lines, near_duplicates, packing, quality, repeats,
                           urls, warc)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string, word string, count int"


def made_texts(seed: int = 3) -> list[str | None]:
    """Made-up texts: random words with shared lines, copies, edited copies, repeated passages, and odd ones."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdefgéß", k=draw.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n))
    texts: list[str | None] = ["\n".join(prose(draw.randint(5, 40)) for _ in range(4)) for _ in range(30)]
    passage = prose(30)
    texts += [f"{prose(9)} {passage}\n{prose(12)}" for _ in range(6)]
    texts += [texts[0], texts[0], texts[1] + " end", texts[2].replace(" ", "  ", 1), f"{passage} {passage} {prose(3)}"]
    texts += [" Shared LINE\t\n" + prose(25) for _ in range(12)] + ["shared line", "la " * 300, "x" * 5000 + " y"]
    return texts + [None, "", " \n\t ", "one", "one", "日本語 😀 text\r\nwith\x0bodd  spaces "]


@pytest.fixture(scope="module")
def texts():
    return made_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "kept", "also", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_shared_lines(spark, docs, texts):
    key = lambda line: re.sub(r"[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    counts = collections.Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")})
    got = by_id(lines.drop_shared_lines(docs))
    for i, t in enumerate(texts):
        all_lines = (t or "").split("\n")
        kept = [x for x in all_lines if not key(x) or counts[key(x)] < 10]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(all_lines), len(all_lines) - len(kept))
        assert (got[i].n_words, got[i].word) == ("kept", "also")
    assert sum(r.n_dropped for r in got.values()) == 13
    assert lines.drop_shared_lines(empty(spark)).count() == 0
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert lines.drop_shared_lines(nameless).agg(F.sum("n_dropped")).first()[0] == 0


def test_quality_measures_and_verdict(spark, docs, texts):
    got = by_id(quality.judge_quality(docs))
    for i, t in enumerate(texts):
        words = WORDS.findall(t or "")
        windows = collections.Counter(tuple(words[a:a + 8]) for a in range(len(words) - 7))
        repeated = {a + k for a in range(len(words) - 7) if windows[tuple(words[a:a + 8])] > 1 for k in range(8)}
        filled = [x for x in (t or "").split("\n") if WORDS.search(x)]
        assert (got[i].n_words, got[i].n_repeat_words, got[i].n_dup_lines) == (
            len(words), len(repeated), len(filled) - len(set(filled)))
        assert got[i].word_chars == sum(map(len, words))
        if len(words) < 20 or 100 * len(repeated) > 30 * len(words):
            assert not got[i].kept
    assert all(got[i].kept for i in range(30))
    assert set(by_id(quality.keep_good(docs))) == {i for i, r in got.items() if r.kept}
    assert quality.judge_quality(empty(spark)).count() == 0


def test_prose_without_spaces_is_kept(spark):
    draw = random.Random(5)
    line = lambda low, high: "".join(chr(draw.randint(low, high)) for _ in range(50))
    scripts = {"Han": (0x4E00, 0x9FA5), "Kana": (0x3041, 0x3096), "Thai": (0x0E01, 0x0E30), "Latin": (0x61, 0x7A)}
    rows = [(name, "\n".join(line(*ends) for _ in range(40))) for name, ends in scripts.items()]
    got = by_id(quality.judge_quality(spark.createDataFrame(rows, "doc_id string, text string")))
    assert {name: r.rejected_by for name, r in got.items()} == {
        "Han": None, "Kana": None, "Thai": None, "Latin": "word length"}


def test_near_duplicates(spark, docs, texts):
    sets = []
    for t in texts:
        words = WORDS.findall(t or "")
        sets.append(frozenset(tuple(words[a:a + 5]) for a in range(max(1, len(words) - 4))) if words else frozenset())
    first = {}
    for i, s in enumerate(sets):
        first.setdefault(s, i)
    like = lambda a, b: bool(a) and len(a & b) / len(a | b) >= 0.8
    got = by_id(near_duplicates.similar_documents(docs.unionByName(docs.limit(5))).distinct(), "doc")
    assert len(got) == len(texts)
    for i, s in enumerate(sets):
        links = [first[o] for o in first if o != s and like(s, o)]
        assert (got[i].copy_of, got[i].n_links) == (first[s], len(links))
        assert all(got[j].class_id == got[i].class_id for j in links)
    assert near_duplicates.similar_documents(empty(spark)).count() == 0
    kept = by_id(near_duplicates.keep_one_of_each(docs))
    assert 0 in kept and 36 not in kept and 37 not in kept and kept[0].n_words == "kept"


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 8)
    base = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join([*base, f"own{i}"])) for i in range(40)]
    got = near_duplicates.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 39)}


@pytest.mark.parametrize("first_words", [20, 10, 5])
def test_repeated_passages(spark, docs, texts, first_words):
    seen, expected = set(), {}
    for i, t in enumerate(texts):
        words = WORDS.findall(t or "")
        gone = set()
        for a in range(len(words) - 19):
            window = tuple(words[a:a + 20])
            if window in seen:
                gone |= set(range(a, a + 20))
            seen.add(window)
        expected[i] = ([w for k, w in enumerate(words) if k not in gone], len(gone))
    got = by_id(repeats.drop_repeated_passages(docs, first_words=first_words))
    assert {i: (WORDS.findall(r.text or ""), r.n_removed) for i, r in got.items()} == expected
    assert got[3].text == texts[3] and got[3].word == "also"
    assert repeats.drop_repeated_passages(empty(spark)).count() == 0


def test_a_row_that_occurs_twice_keeps_its_text(spark):
    text, other = (" ".join(f"{w}{i}" for i in range(40)) for w in "ab")
    rows = [(1, text), (1, text), (2, other), (2, other), (3, f"{other} end"), (None, text), (None, text)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = repeats.drop_repeated_passages(df.where("doc_id is not null")).collect()
    assert sorted((r.doc_id, r.text, r.n_removed) for r in got) == [
        (1, text, 0), (1, text, 0), (2, other, 0), (2, other, 0), (3, "end", 40)]
    one_each = near_duplicates.keep_one_of_each(df).collect()
    assert sorted((r.doc_id or 0, r.text) for r in one_each) == [(0, text), (0, text), (1, text), (2, other)]


def test_fingerprints(spark, docs, texts):
    got = by_id(fingerprints.edited_fingerprints(docs))
    for i, t in enumerate(texts):
        t, after = t or "", texts[(i + 1) % len(texts)] or ""
        half = len(t) // 2
        assert got[i].n_chars == len(t)
        assert got[i].edited_sha256 == hashlib.sha256((t[:len(t) - half] + after[:half]).encode()).hexdigest()
        assert 0 <= got[i].near_next <= 1 and 0 <= got[i].near_edited <= 1
    assert got[0].fingerprint == got[36].fingerprint != got[1].fingerprint
    assert got[36].near_next == 1.0  # its next document is a copy
    assert fingerprints.edited_fingerprints(empty(spark)).count() == 0


def test_licenses(spark):
    rows = [(1, "Some code.\nReleased under the MIT License."), (2, "Licensed under the Apache License, Version 2.0."),
            (3, "A driving licence."), (4, None), (5, ""),
            (6, "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                "the following conditions are met:\n\nNeither the name of the copyright holder nor the names of its "
                "contributors may be used to endorse or promote products derived from this software without specific "
                "prior written permission.")]
    df = spark.createDataFrame(rows, "doc_id int, text string").withColumn("licenses", F.lit("old"))
    got = by_id(licenses.find_licenses(df))
    assert [got[i].licenses for i in range(1, 7)] == [["MIT"], ["Apache-2.0"], [], [], [], ["BSD-3-Clause"]]


GNU = """This program is free software{0} you can redistribute it and/or modify
it under the terms of the GNU {1}General Public License as published by
the Free Software Foundation{2} either version {3} of the License, or
(at your option) any later version."""
ISC = """Permission to use, copy, modify, and{} distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer."""
NOTICES = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""),
    ("MIT", "Released under the MIT License."), ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0"""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", GNU.format(":", "", ",", "3")), ("GPL-2.0", GNU.format(";", "", ";", "2")),
    ("LGPL-3.0", GNU.format(":", "Lesser ", ",", "3")), ("LGPL-2.1", GNU.format(";", "Lesser ", ";", "2.1")),
    ("AGPL-3.0", GNU.format(":", "Affero ", ",", "3")),
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", BSD + """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("ISC", ISC.format("/or")), ("ISC", ISC.format("")),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"), ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    *[(name, f"This work is licensed under {a} Creative Commons {kind} 4.0 International License.") for a in ("a", "the")
      for name, kind in (("CC-BY-4.0", "Attribution"), ("CC-BY-NC-4.0", "Attribution-NonCommercial"),
                         ("CC-BY-SA-4.0", "Attribution-ShareAlike"))],
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("MIT", "This project is licensed under the MIT License - see the LICENSE file for details"),
    ("MIT", "This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details."),
    ("Apache-2.0", "It is licensed under the Apache License, Version 2.0 - see the LICENSE file for details."),
    ("Apache-2.0", "It is licensed under the Apache License 2.0 - see the LICENSE file for details."),
    ("GPL-2.0-only", """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License version 2 as
published by the Free Software Foundation."""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Apache-2.0", """                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/"""),
    ("GPL-3.0", """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007"""),
    ("GPL-2.0", """                    GNU GENERAL PUBLIC LICENSE
                       Version 2, June 1991"""),
]


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    rows = [(i, f"shared\nown {i}", "s") for i in range(12)] + [(3, "only here\nshared", "t")]
    df = spark.createDataFrame(rows, "doc_id long, text string, `meta.source` string")
    got = sorted((r.doc_id, r.text, r["meta.source"], r.n_dropped) for r in lines.drop_shared_lines(df).collect())
    assert got == sorted((i, text.replace("shared\n", "").replace("\nshared", ""), source, 1) for i, text, source in rows)
    assert repeats.drop_repeated_passages(df).columns == [*df.columns, "n_words", "n_removed"]
    assert repeats.drop_repeated_passages(df).count() == 13


def test_tags_and_mentions_of_licences(spark):
    texts = {"// SPDX-License-Identifier: MIT\nint x;": ["MIT"], "# SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0 OR MIT)": ["GPL-2.0-only", "MIT"],
             "/* SPDX-License-Identifier: BSD-3-Clause */": ["BSD-3-Clause"], "SPDX-License-Identifier:": [],
             "We chose between the MIT License and the GNU General Public License, version 3.": [],
             "The Apache License, version 2.0, dates from January 2004.": [], "His songs are in the public domain.": []}
    got = by_id(licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    assert [got[i].licenses for i in range(len(texts))] == list(texts.values())


def test_each_licence_is_known_by_its_notice(spark):
    wraps = ["{}", "/*\n * Copyright 2020 Some One\n *\n * {}\n */\nint x;", "# Copyright 2020 Some One\n#\n# {}\n\nx = 1"]
    rows, expected = [], {}
    for name, notice in NOTICES:
        for wrap in wraps:
            mark = wrap.split("{}")[0].split("\n")[-1]
            expected[len(rows)] = [name]
            rows.append((len(rows), wrap.format(notice.replace("\n", "\n" + mark))))
    got = by_id(licenses.find_licenses(spark.createDataFrame(rows, "doc_id int, text string")))
    assert {i: r.licenses for i, r in got.items()} == expected
    assert {i for r in got.values() for i in r.sentence_ids} == set(range(1, len(licenses.SENTENCES) + 1))


def test_url_rules_and_aliases(spark):
    link = '<head><link rel="canonical" href="{}"></head>'
    pages = [(1, "http://A.example.com/de/x", None), (2, "http://b.example.org/en/1", link.format("http://a.example.com/de/x")),
             (3, "https://b.example.org/en/1/#top", ""), (4, "http://c.org/en/", link.format("//d.org/fr/y")),
             (5, "http://c.org/other", '<meta http-equiv="refresh" content="0; url=/en/">'), (6, None, ""), (7, "mailto:x", ""),
             (8, "http://x.example.net/en/", ""), (9, "http://x.example.net/fr/", ""), (10, "http://net", ""), (1, "http://A.example.com/de/x", None)]
    df = spark.createDataFrame(pages, "page_id int, url string, html string").withColumn("rule", F.lit("old"))
    rules = spark.createDataFrame(urls.EXAMPLE_RULES, "host string, path string, action string")
    found = urls.judge_urls(df, rules)
    got = by_id(found, "page_id")
    assert found.count() == len(pages)
    assert {i: (r.rule, r.verdict) for i, r in got.items()} == {
        1: ("example.com/de/", "block"), 2: (None, "block"), 3: (None, "block"), 4: (None, "allow"), 5: (None, "allow"),
        6: (None, "allow"), 7: (None, "allow"), 8: ("example.net/en/", "allow"), 9: ("net/", "block"), 10: (None, "allow")}
    redirects = spark.createDataFrame([("http://net", "http://a.example.com/de/x")], "source string, target string")
    assert by_id(urls.judge_urls(df, rules, redirects), "page_id")[10].verdict == "block"
    assert urls.judge_urls(df.limit(0), rules).count() == 0


def test_links_with_escaped_signs(spark):
    link = '<link rel="canonical" href="http://a.com/x?page=2{}ref=x">'
    forms = ["&", "&amp;", "&#38;", "&#038;", "&#x26;", "&#X26;"]
    pages = [(0, "http://a.com/x?page=2&ref=x", '<link rel="canonical" href="http://c.com/">')] + [(i, f"http://b{i}.org/", link.format(a)) for i, a in enumerate(forms, 1)]
    rules = spark.createDataFrame([("c.com", "/", "block")], "host string, path string, action string")
    got = urls.judge_urls(spark.createDataFrame(pages, "page_id int, url string, html string"), rules)
    assert {r.verdict for r in got.collect()} == {"block"}
    texts = {"a&amp;#38;b": "a&#38;b", "&#x1F600;&#233;": "😀é", "&#0;&#xD800;&#99999999999999999999;&no;&": "&#0;&#xD800;&#99999999999999999999;&no;&"}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.u for r in df.select("t", urls.unescaped(F.col("t")).alias("u")).collect()} == texts


def test_components(spark):
    draw = random.Random(1)
    edges = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 240)] + [
        (draw.randint(300, 380), draw.randint(300, 380)) for _ in range(50)] + [(5, 5), (None, 3)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and a != b:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    got = common.components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == {x: find(x) for x in list(root)}


def folder_of_tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_byte_pair_encoding_equals_tiktoken(spark, docs, texts):
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(folder_of_tokenizers(), "byte_bpe_multi_50k.tiktoken"))
    public = tiktoken.Encoding("public", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = byte_bpe.Codec(spark, ranks)
    encoded = byte_bpe.encode_texts(docs, codec)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: public.encode_ordinary(t or "") for i, t in enumerate(texts)}
    decoded = byte_bpe.decode_texts(encoded, codec)
    assert {r.doc_id: bytes(r.text).decode() for r in decoded.collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_packing(spark, docs, texts):
    from tokenizers import Tokenizer

    folder = folder_of_tokenizers()
    public = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ranks = byte_bpe.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    rows = packing.pack_documents(docs, ranks, end_id=2, capacity=128).orderBy("doc_id", "piece").collect()
    ends, places = collections.Counter(), collections.defaultdict(list)
    for r in rows:
        ids = np.array([*public.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert r.start == ends[r.doc_id] and zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
        assert r.length == 128 or r.piece == 0
        ends[r.doc_id] += r.length
        places[r.sequence_id].append((r.offset, r.length))
    for held in places.values():
        assert [o for o, _ in sorted(held)] == np.cumsum([0, *(n for _, n in sorted(held))])[:-1].tolist()
        assert sum(n for _, n in held) <= 128
    assert len(places) <= packing.fewest(collections.Counter(r.length for r in rows), 128) + 1
    assert packing.pack_documents(empty(spark), ranks, end_id=2).count() == 0


def test_bin_completion_beats_best_fit():
    better = 0
    for seed in range(12):
        draw = random.Random(seed)
        counts = collections.Counter(draw.choices(range(200, 600), k=60))
        runs = packing.bin_completion(counts, 1000)
        used = collections.Counter()
        for times, filling in runs:
            assert sum(filling) <= 1000
            for size in filling:
                used[size] += times
        assert used == counts
        n, plain = sum(t for t, _ in runs), sum(t for t, _ in packing.best_fit(counts, 1000))
        assert packing.fewest(counts, 1000) <= n <= plain
        better += n < plain
    assert better


def test_archives_round_trip(spark, tmp_path):
    big = "<p>made-up page</p>" * 20
    pages = [(4, "http://a/1", big), (2, "http://a/2", big), (9, None, big), (3, "http://a/3", "small"), (5, "http://a/4", "small"),
             (6, "http://a/5", None), (7, "http://a/ü 6", "é\r\n\r\n" * 50), (None, "http://a/7", big)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    folder = str(tmp_path / "archives")
    index = warc.write_archives(df, folder)
    got = by_id(warc.read_records(index, folder), "page")
    assert len(got) == 7
    first = {}
    for i, _, html in sorted((p for p in pages if p[0] is not None), key=lambda p: p[0]):
        raw = (html or "").encode()
        original = first.setdefault(raw, i) if len(raw) >= 100 else i
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if original == i else ("revisit", original))
        assert r.payload is None if original != i else bytes(r.payload) == raw
    assert warc.write_archives(df.limit(0), str(tmp_path / "none")).count() == 0
