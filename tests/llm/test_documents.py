"""Operators on documents against brute-force versions, over small odd tables that the tests make up."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barkeep.llm import decontamination, licenses, packing, quality, similarity_join, substring_dedup, suffix_sort, token_counts, tokenizing

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def prose(seed: int, size: int) -> list[str]:
    return [f"w{(seed * 7919 + i * i * 31 + i) % 9973}" for i in range(size)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    base, passage = prose(1, 120), prose(2, 60)
    near = [*base[:50], "changed", *base[51:]]
    return [
        (1, " ".join(base)), (2, " ".join(base)), (3, " ".join(near)), (4, None), (5, ""), (6, " \n\t "),
        (7, " ".join([*prose(3, 40), *passage, *prose(4, 40)])), (8, " ".join([*prose(5, 30), *passage, *prose(6, 9)])),
        (9, "one two three"), (10, "One  two three"), (11, "a b c " * 40), (12, "long " + "x" * 50_000),
        (None, " ".join(base)), (13, " ".join(prose(7, 13))), (14, " ".join([*prose(7, 13), "more"])),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns whose names the operators use themselves."""
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    return frame.withColumns({name: F.lit("other") for name in ("size", "n_words", "version", "start", "node", "key")})


def test_quality_measures(docs, texts):
    found = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    assert len(found) == len(texts)
    for doc_id, text in texts:
        words = WORD.findall(text or "")
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
    assert quality.keep_good(docs).columns == docs.columns


def test_running_text_of_any_language_is_kept(spark):
    polish = (  # made up for the test
        "Rano poszedł do sklepu, bo nie miał już chleba ani mleka. Na ulicy było cicho i zimno, a w oknach paliły się światła. "
        "Sprzedawca znał go od lat, więc od razu podał mu to, co zwykle. Potem wrócił do domu, zjadł śniadanie i usiadł przy "
        "oknie z książką, którą dostał od siostry na urodziny. Czytał aż do obiadu, choć za ścianą ktoś ćwiczył na pianinie."
    )
    names = " ".join(f"Keyword{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80))
    docs = spark.createDataFrame([(1, polish), (2, names)], "doc_id long, text string")
    rows = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    assert rows[1].kept and rows[2].broken_rules == ["stop_words"]


def test_passages_of_earlier_documents_go(docs, texts):
    first: dict[tuple, int] = {}
    for doc_id, text in sorted(t for t in texts if t[0] is not None):
        words = WORD.findall(text or "")
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i : i + 13]), doc_id)
    found = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert len(found) == len(texts)
    for doc_id, text in texts:
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - 12):
            if doc_id is not None and first[tuple(words[i : i + 13])] < doc_id:
                gone.update(range(i, i + 13))
        assert WORD.findall(found[doc_id].text or "") == [w for i, w in enumerate(words) if i not in gone]
        assert gone or found[doc_id].text == text
        assert (found[doc_id].n_words, found[doc_id].n_removed) == (len(words), len(gone))


def test_layout_outside_removed_passages_stays(spark):
    passage = " ".join(prose(20, 13))
    rows = [
        (1, f"Title\n\n  {passage}\n"), (2, f"def f():\n    return  1\n\n{passage} end\n\tlast\n"),
        (3, f"a  b {passage}\n\nc\n"), (4, f"{passage}\nx\n\n{passage}"), (5, " clean\n\n\ttext \n"),
    ]
    found = substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {
        1: rows[0][1], 2: "def f():\n    return  1\n\nend\n\tlast\n", 3: "a  b\n\nc\n", 4: "x\n\n", 5: rows[4][1],
    }


def test_long_shared_passages_are_found_in_all_their_documents(docs):
    found = {(r.doc_id, r.start, r.end) for r in suffix_sort.shared_passages(docs).collect()}
    assert {(7, 40, 100), (8, 30, 90), (1, 0, 120), (2, 0, 120)} <= found
    assert {doc_id for doc_id, *_ in found} == {1, 2, 3, 7, 8}


def test_passages_around_a_common_core_are_all_found(spark):
    core, draw = prose(30, 40), random.Random(1)
    sides = [prose(40 + i, 5) for i in range(20)]
    rows = [(i, [*prose(100 + i, 9), *draw.choice(sides), *core, *draw.choice(sides), *prose(900 + i, 9)]) for i in range(600)]
    holders: dict[tuple, set[int]] = {}
    for doc_id, words in rows:
        for i in range(len(words) - 49):
            holders.setdefault(tuple(words[i : i + 50]), set()).add(doc_id)
    want = {}
    for doc_id, words in rows:
        starts = [i for i in range(len(words) - 49) if len(holders[tuple(words[i : i + 50])]) > 1]
        if starts:
            want[doc_id] = (min(starts), max(starts) + 50)
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id long, text string").repartition(4)
    assert {r.doc_id: (r.start, r.end) for r in suffix_sort.shared_passages(docs).collect()} == want


def test_similar_documents_share_a_component(docs, texts):
    found = {r.doc_id: r for r in similarity_join.link_similar(docs).collect()}
    assert len(found) == len(texts)
    assert {i: found[i].component_id for i, _ in texts} == {i: {2: 1, 3: 1, 10: 9, 14: 13}.get(i, i) for i, _ in texts}
    assert (found[1].n_shingles, found[4].n_shingles, found[6].n_shingles, found[9].n_shingles) == (116, 0, 0, 1)
    kept = similarity_join.keep_one_of_each(docs.unionByName(docs))
    assert Counter(r.doc_id for r in kept.collect()) == {None: 2, **{i: 1 for i in (1, 4, 5, 6, 7, 8, 9, 11, 12, 13)}}


def test_components_equal_those_of_comparing_all_pairs(spark):
    draw, rows = random.Random(3), []
    for family in range(12):
        base = prose(200 + family, draw.choice([9, 30, 80, 200]))
        for _ in range(12):
            words = base[: draw.randint(-(-4 * len(base) // 5), len(base))]
            for _ in range(draw.randint(0, 1 + len(words) // 50)):
                words[draw.randrange(len(words))] = f"new{draw.random()}"
            rows.append((len(rows), words))
    sets = {i: {tuple(words[k : k + 5]) for k in range(len(words) - 4)} for i, words in rows}
    want = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and want[i] != want[j] and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((want[i], want[j]))
                want = {k: low if component == high else component for k, component in want.items()}
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id long, text string").repartition(3)
    assert {r.doc_id: r.component_id for r in similarity_join.link_similar(docs).collect()} == want


def test_whole_sets_are_written_only_for_documents_that_are_much_alike(spark, monkeypatch):
    draw, passages = random.Random(5), [prose(400 + i, 300) for i in range(20)]
    rows = [(i, [word for passage in draw.sample(passages, 8) for word in passage]) for i in range(12)]
    rows.append((12, [*rows[0][1][:-1], "changed"]))
    sizes, written = [], similarity_join.written

    def recorded(table, name, keep=False):
        out = written(table, name, keep)
        if name == "sets":
            sizes.append(out.count())
        return out

    monkeypatch.setattr(similarity_join, "written", recorded)
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in similarity_join.link_similar(docs).collect()}
    assert found == {i: i % 12 for i in range(13)}
    assert sum(sizes) == 2


def test_different_texts_with_one_id_all_stay(spark):
    rows = [(1, " ".join(prose(seed, 40)), seed) for seed in (20, 21, 22, 20)] + [(2, " ".join(prose(21, 40)), 5)]
    kept = similarity_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, source long"))
    assert sorted((r.doc_id, r.source) for r in kept.collect()) == [(1, 20), (1, 21), (1, 22)]


def test_benchmark_items_are_found_with_edits(spark):
    item = prose(9, 30)
    edited = [*item[:10], "edit", *item[11:20], *item[21:]]
    rows = [(1, item), (2, ["before", *edited, "after"]), (3, prose(10, 60)), (4, item[:15]), (5, [])]
    docs = spark.createDataFrame([(i, " ".join(w).upper() + ".") for i, w in rows] + [(6, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None), (None, "x")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.distance) for r in decontamination.find_benchmark_items(docs, items).collect()}
    assert found == {(1, 7, 0), (2, 7, 2)}
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()) == [3, 4, 5, 6]
    assert decontamination.find_benchmark_items(docs, items.limit(0)).count() == 0


def test_short_benchmark_items_must_occur_unchanged():
    index = decontamination.ItemIndex([(1, "Who wrote Hamlet?"), (2, "..."), (3, "why")], error_rate=0.5)
    assert index.search("Q: who wrote Hamlet? A:") == [(1, 0, 4)]
    assert index.search("Who wrote the Hamlet? Anyway") == []


def test_licences_need_their_sentences_in_order(spark):
    grant, notice = licenses.SENTENCES["mit-grant"], licenses.SENTENCES["mit-notice"]
    texts = [
        "Intro\nReleased under the MIT License.\nMore", f"{grant}: {notice}.", f"{notice}. {grant}.", "the mit license", None, "",
        "// Licensed under the Apache License,\n// version 2.0.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()}
    assert found == {(0, "MIT"), (1, "MIT"), (6, "Apache-2.0")}


def test_published_notices_are_recognised(spark):
    gpl = """{0}    This program is free software{1} you can redistribute it and/or modify
{0}    it under the terms of the GNU General Public License as published by
{0}    the Free Software Foundation{2} either version {3} of the License, or
{0}    (at your option) any later version.

{0}    This program is distributed in the hope that it will be useful,"""
    mit = """Copyright (c) <year> <copyright holders>

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software."""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions.

3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software without
   specific prior written permission."""
    apache = """   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at"""
    asf = """# The ASF licenses this file to You under the Apache License, Version 2.0
# (the "License"); you may not use this file except in compliance with
# the License.  You may obtain a copy of the License at"""
    notices = [
        (gpl.format("", ":", ",", 3), "GPL-3.0-or-later"), (gpl.format("#", ";", ";", 2), "GPL-2.0-or-later"),
        (gpl.format(" *", ";", ",", 2), "GPL-2.0-or-later"), (gpl.format("", ",", ",", 3), "GPL-3.0-or-later"),
        (mit, "MIT"), (bsd, "BSD-3-Clause"), (apache, "Apache-2.0"), (asf, "Apache-2.0"),
        ("This project is licensed under the MIT License.", "MIT"), ("The source code is released under the MIT license.", "MIT"),
        ("This software is licensed under the Apache License, Version 2.0.", "Apache-2.0"),
        ("This library is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
        ("This work is licensed under the GNU General Public License version 2.", "GPL-2.0"),
        ("This work is licensed under CC BY 4.0.", "CC-BY-4.0"), ("This work is licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
        ("This work is licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "CC-BY-NC-4.0"),
        ("/* SPDX-License-Identifier: MIT */", "MIT"), ("# SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"), ("MIT License\n\nCopyright", "MIT"),
        ("Distributed under the MIT license. See `LICENSE` for more information.", "MIT"), ('[project]\nlicense: "ISC"', "ISC"),
        ("This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details", "MIT"),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
         "provided that the above\ncopyright notice and this permission notice appear in all copies.", "ISC"),
        (gpl.format("", ";", ";", "2.1").replace("program is free", "library is free").replace("General", "Lesser General"), "LGPL-2.1-or-later"),
        (bsd.split("\n\n3.")[0] + '''\n\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED.''', "BSD-2-Clause"),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL", "MPL-2.0"),
        ("Released under the GNU GPL v3 or later.", "GPL-3.0-or-later"), ("He studied at\nMIT.\nThe licence was old.", None),
        ("This project is not licensed under the MIT License.", None), ("You can redistribute it. This program is free software.", None),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(notices)], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()}
    assert found == {(i, name) for i, (_, name) in enumerate(notices) if name}


def test_best_fit_uses_the_tightest_bin():
    bins = packing.OpenBins(10)
    for room, name in ((3, 0), (7, 1), (5, 2), (10, 3)):
        bins.put(room, name)
    assert [bins.take(n) for n in (4, 4, 4, 4, 3, 1)] == [(5, 2), (7, 1), (10, 3), None, (3, 0), None]


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_pieces_and_counts_equal_those_of_whole_texts(spark, tmp_path):
    from tokenizers import Tokenizer

    texts = ["", "a  b   c \n\n  d", "It's <|endoftext|> here", " x    y ", "tab\t \tend ", "héllo wörld 123 " * 900, "a\0 b", "a" + " " * 9000 + "b"]
    # Made-up strings of few characters, which merge in many ways.
    texts += ["".join(random.Random(n).choices("aaehtin '\n-1é漢", k=300)) for n in range(40)]
    docs = spark.createDataFrame([*enumerate(texts), (None, None), (0, "")], "doc_id long, text string")
    library = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    want = {i: [*library.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    packed = packing.pack_best_fit(packing.token_pieces(docs, f"{TOKENIZERS}/byte_bpe_50k.json")).collect()
    for doc_id in range(1, len(texts)):
        ids = b"".join(r.ids for r in sorted(packed, key=lambda r: r.start) if r.doc_id == doc_id)
        assert ids == b"".join(i.to_bytes(4, "little") for i in want[doc_id])
    ends: dict[int, int] = {}
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= packing.SEQUENCE_TOKENS

    path, cache = f"{TOKENIZERS}/word_bpe_49k.json", str(tmp_path / "cache")
    library = Tokenizer.from_file(path)
    want = Counter((i, len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in [*enumerate(texts), (None, ""), (0, "")])
    for _ in range(2):  # the second time every text is in the cache
        assert Counter((r.doc_id, r.n_tokens) for r in token_counts.count_tokens(docs, path, cache).collect()) == want
    assert spark.read.parquet(cache).count() == len(texts)


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_a_second_count_encodes_nothing(spark, docs, texts, tmp_path):
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    cache = f"{tmp_path}/cache"
    first = token_counts.document_token_counts(spark, str(tmp_path), cache).collect()
    stored = spark.read.parquet(cache).count()
    assert Counter(token_counts.document_token_counts(spark, str(tmp_path), cache).collect()) == Counter(first)
    assert spark.read.parquet(cache).count() == stored == len({text or "" for _, text in texts})


def test_tags_may_name_several_licences(spark):
    docs = spark.createDataFrame([(1, "// SPDX-License-Identifier: (MIT OR Apache-2.0) AND BSD-3-Clause\nint x;")], "doc_id long, text string")
    assert {r.license for r in licenses.find_licenses(docs).collect()} == {"MIT", "Apache-2.0", "BSD-3-Clause"}


def test_merging_by_rank_needs_fitting_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"ab": 256, b"bc": 257, b"abc": 258}
    assert tokenizing.merges_follow_ranks([(b"a", b"b"), (b"b", b"c"), (b"ab", b"c")], ranks)
    assert not tokenizing.merges_follow_ranks([(b"a", b"b"), (b"b", b"c"), (b"a", b"bc")], ranks)


def test_empty_tables(docs):
    none = docs.limit(0)
    for operator in (
        quality.judge_quality, substring_dedup.remove_repeated_passages, suffix_sort.shared_passages,
        similarity_join.link_similar, licenses.find_licenses,
    ):
        assert operator(none).count() == 0
