"""The text operators against brute-force versions on small made-up rows."""

import hashlib
import os
import random
import re
import tempfile
import textwrap
import zlib

import numpy as np
import pandas as pd
import pytest

from terrascreen.llm import decontamination, exact_dedup, licenses, line_dedup, packing, repeated_spans, similarity_join
from terrascreen.llm.tables import stored

WORDS = "alder birch cedar dogwood elm fir ginkgo hazel ivy juniper larch maple oak pine rowan spruce".split()


def sentence(random, n):
    return " ".join(random.choice(WORDS) + random.choice("aeiou") for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, near copies, shared passages, nulls, empty and odd ones."""
    r = random.Random(4)
    base = [sentence(r, r.randrange(20, 120)) for _ in range(25)]
    passage = sentence(r, 40)
    near = [re.sub(r"\w+$", "changed", t) + f" more{i}" for i, t in enumerate(base[:5])]
    odd = [None, "", None, " ", "\n", "one", "One\t\n  word", "one  word", "Ünïcode ÄÖ " * 30, "ab" * 3000, "!!! ???", "　x y"]
    return base + near + base[:8] + [f"{sentence(r, 9)}\n{passage}\n{sentence(r, 7)}" for _ in range(6)] + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The extra columns share names with columns the operators make.
    rows = [(i, t, i, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, group_size long, leaf string, start string")


def empty(docs):
    return docs.where("false")


def test_exact_duplicates(docs, texts):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = {(i, g[0], len(g), i == g[0], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()} == want
    assert exact_dedup.exact_duplicates(empty(docs)).count() == 0


def test_repeated_lines(docs, texts):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    first = {}
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            first.setdefault(key(line), i)
    want = set()
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == i]
        want.add((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    assert {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == want
    assert line_dedup.repeated_lines(empty(docs)).count() == 0


def test_texts_are_stored_small(spark):
    def size(df):
        return sum(os.path.getsize(f.removeprefix("file://")) for f in df.inputFiles())

    r = random.Random(6)
    rows = spark.createDataFrame([(i, sentence(r, 80)) for i in range(1000)], "doc_id long, text string").coalesce(1)
    plain = f"{tempfile.mkdtemp(prefix='terrascreen-test-')}/plain"
    rows.write.parquet(plain)
    kept = stored(rows, "texts")
    assert size(kept) < 0.75 * size(spark.read.parquet(plain))
    assert sorted(kept.collect()) == sorted(rows.collect())


def test_runs_of_stretches_move_in_few_columns():
    r = random.Random(8)
    text = sentence(r, 300)
    (rows,) = repeated_spans._anchor_rows(100)(iter([pd.DataFrame({"doc_id": [7], "text": [text]})]))
    assert list(rows) == ["anchor", "doc_id", "run"]
    begin, count = rows["run"] // 100, rows["run"] % 100
    assert begin[0] == 0 and (begin + count).tolist() == [*begin[1:], len(text) - 99]


@pytest.mark.parametrize("most", [5000, 2])
def test_without_repeats(docs, texts, most):
    seen, want = set(), set()
    for i, t in enumerate(texts):
        raw = (t or "").encode()
        covered = np.zeros(len(raw) + 1, bool)
        for j in range(len(raw) - 99):
            if raw[j : j + 100] in seen:
                covered[j : j + 100] = True
            seen.add(raw[j : j + 100])
        kept = bytes(b for b, c in zip(raw, covered, strict=False) if not c)
        runs = int((covered[1:] & ~covered[:-1]).sum() + covered[0])
        want.add((i, len(raw), len(raw) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
    got = repeated_spans.without_repeats(docs, most=most)
    assert {tuple(r)[:5] for r in got.collect()} == want
    assert repeated_spans.without_repeats(empty(docs)).count() == 0


def test_similar_documents(docs, texts):
    def shingles(t):
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (t or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    linked = lambda a, b: a and b and len(a & b) >= 0.8 * len(a | b)
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if linked(a, b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    links = [len({frozenset(b) for b in sets if b != a and linked(a, b)}) for a in sets]
    got = {r["doc_id"]: (r["class_id"], r["links"]) for r in similarity_join.similar_documents(docs, recall=0.9999).collect()}
    assert got == {i: (group[i], links[i]) for i in range(len(texts))}
    assert similarity_join.similar_documents(empty(docs)).count() == 0


def test_blocks_of_a_large_group_find_every_link(monkeypatch, spark):
    r = random.Random(1)
    words = sentence(r, 300).split()
    near = [" ".join(words[:k] + [f"changed{k}"] + words[k + 1 :]) for k in range(0, 120, 3)]
    monkeypatch.setattr(similarity_join, "SMALL", 4)
    monkeypatch.setattr(similarity_join, "BLOCK", 8)
    rows = spark.createDataFrame(list(enumerate(near)), "doc_id long, text string")
    got = similarity_join.similar_documents(rows, recall=0.9999).collect()
    assert {(r["class_id"], r["links"]) for r in got} == {(0, len(near) - 1)}


def fewest_bins(lengths, size):
    """The bound of Martello and Toth: pieces over half a bin can't share one, whatever room they leave."""
    out = 0
    for k in range(size // 2 + 1):
        large = [n for n in lengths if n > size - k]
        half = [n for n in lengths if size / 2 < n <= size - k]
        small = sum(n for n in lengths if k <= n <= size / 2)
        out = max(out, len(large) + len(half) + max(0, -(-(small - (len(half) * size - sum(half))) // size)))
    return out


def test_packed_sequences_round_trip(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    size = 256
    rows = packing.packed_sequences(docs, path, size=size).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, t in enumerate(texts):
        ids = [*whole.encode(t or "", add_special_tokens=False).ids, 0]
        pieces = sorted(by_doc[i], key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == list(range(-(-len(ids) // size)))
        at = 0
        for r in pieces:
            part = np.array(ids[at : at + r["length"]], "<u4").tobytes()
            assert (r["start"], r["ids_crc32"]) == (at, zlib.crc32(part))
            at += r["length"]
        assert at == len(ids) and all(r["length"] == size for r in pieces[1:])
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= size
    assert len(by_sequence) <= 1.05 * fewest_bins([r["length"] for r in rows], size)
    assert packing.packed_sequences(empty(docs), path).count() == 0


def test_benchmark_passages(spark):
    r = random.Random(9)
    passages = [sentence(r, 20) for _ in range(6)]
    edited = passages[1].replace("a", "o", 3)
    texts = [sentence(r, 30) + ".\n" + passages[0].upper().replace(" ", "  ") + " " + sentence(r, 10), edited, None, "", sentence(r, 400),
             passages[2][: len(passages[2]) // 2]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(passages), (7, None), (8, "short"), (None, "x" * 40)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in decontamination.benchmark_passages(docs, bench).collect()}
    assert set(got) == {(0, 0), (1, 1)}
    assert texts[0][got[0, 0]["start"] : got[0, 0]["end"]].lower().split() == passages[0].split()
    assert got[0, 0]["edits"] == 0 and 0 < got[1, 1]["edits"] <= 3
    assert decontamination.benchmark_passages(docs, bench.where("false")).count() == 0


def test_recognised_licenses(spark):
    s = licenses.SENTENCES
    full = [s["bsd-grant"], "1. " + s["bsd-source"], "2. " + s["bsd-binary"], s["bsd-warranty"]]
    texts = ["Some words\nReleased under the MIT License.\nMore", "\n".join(full).replace(" in ", "\nin "), "\n".join(reversed(full)), None, "",
             "The MIT License was released."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["licenses"] for r in licenses.recognised_licenses(docs).collect()}
    assert got == {0: ["MIT"], 1: ["BSD-2-Clause"], 2: [], 3: [], 4: [], 5: []}


#: The notices that the licences ask for, as far as they are told by.
NOTICES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the
"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the
above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You
may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions
are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER BE LIABLE.""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS
FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "Licensed under CC0 1.0.",
    "all-rights-reserved": "Copyright 2020 Example Ltd. All rights reserved.",
}
NOTICES["BSD-3-Clause"] = NOTICES["BSD-2-Clause"].replace("THIS SOFTWARE", """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific prior written permission.

THIS SOFTWARE""")


def test_every_license_by_its_notice(spark):
    assert set(NOTICES) == set(licenses.RULES)
    rows = []
    for name, notice in NOTICES.items():
        parts = notice.split("\n\n")
        for width in (40, 72, 10000):
            wrapped = "\n\n".join(textwrap.fill(" ".join(p.split()), width) for p in parts)
            rows += [(name, wrapped), (name, "/*\n" + textwrap.indent(wrapped, " * ", lambda line: True) + "\n */\nint main;")]
    docs = spark.createDataFrame([*rows, ("", NOTICES["MPL-2.0"].replace("2.0.", "1.1."))], "doc_id string, text string")
    wrong = [r for r in licenses.recognised_licenses(docs).collect() if r["licenses"] != [r["doc_id"]][: len(r["doc_id"])]]
    assert not wrong
