"""Line dedup, decontamination, pseudonyms, licences, fingerprints and BPE on small made-up rows."""

import math
import os
import random
import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from tickforge.llm import bpe, decontaminate, licences, line_dedup, pseudonyms
from tickforge.llm.fingerprints import combine, with_fingerprint, with_likeness


def _table(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def test_repeated_windows_go_except_at_their_first_place(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\n\nc\nd\ny"), (3, "a\nb\nz"), (4, "a\nb\nc\nd"), (4, "a\nb\nc\nd"), (5, None), (6, ""), (None, "p\nq\nr"), (7, "p\nq\nr"), (8, "q\nq\nq\nq")]
    found = line_dedup.remove_repeated_lines(_table(spark, rows).withColumn("removed_lines", F.lit("old"))).collect()
    assert sorted((r.doc_id or 0, r.text or "", r.removed_lines) for r in found) == [
        (0, "p\nq\nr", 0), (1, "a\nb\nc\nd", 0), (2, "x\n\ny", 4), (3, "a\nb\nz", 0), (4, "", 4), (4, "", 4), (5, "", 0), (6, "", 0), (7, "", 3), (8, "q", 3)]
    assert line_dedup.remove_repeated_lines(_table(spark, [])).count() == 0


def test_a_passage_pasted_into_other_paragraphs_goes(spark):
    passage = "One thing is said here. Then another one came! Does a third one follow? It does so now."
    rows = [(1, f"This is the start. {passage} This is the end."), (2, f"Here are other words. {passage}\nNext line."), (3, f"{passage} There is more here.\n\nLast."),
            (4, "It does so now. One thing is said here.")]
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_repeated_lines(_table(spark, rows)).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("Here are other words.\nNext line.", 4), 3: ("There is more here.\n\nLast.", 4), 4: (rows[3][1], 0)}


def test_names_and_short_phrases_stay(spark):
    phrases = ["We like Mr. J. R. R. Tolkien a lot.", "Yes. I am sure. Thank you.", "No. Why? Go on! Ask J. R. R. Tolkien."]
    rows = [(10 * n + k, text) for n, phrase in enumerate(phrases) for k, text in enumerate((phrase, f"Word {n} comes before. {phrase}", f"{phrase} And {n} comes after it.", phrase))]
    found = line_dedup.remove_repeated_lines(_table(spark, rows)).collect()
    assert {r.doc_id: r.text for r in found} == dict(rows)


def test_a_passage_pasted_into_the_middle_of_a_sentence_goes(spark):
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n))
    two_sentences, no_sentence = [f"{words(25)}. {words(25)}" for _ in range(40)], [words(50) for _ in range(40)]
    passages = two_sentences + no_sentence
    rows = [(n + 100 * copy, f"{words(20)} {passage} {words(20)}") for n, passage in enumerate(passages) for copy in (0, 1)]
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(_table(spark, rows)).collect()}
    texts = dict(rows)
    assert all(found[n] == texts[n] for n in range(len(passages)))
    for n, passage in enumerate(passages):
        own = [w for w in texts[100 + n].split() if w not in passage.split()]
        left = found[100 + n].split()
        assert len(left) <= 90 - 12 and [w for w in left if w not in passage.split()] == own


def test_line_dedup_equals_a_plain_search(spark):
    rng = random.Random(5)
    # Sentences of four to seven words are lines of their own.
    sentences = ["a b c d", "e f g h i", "j k l m n o p"]
    rows = [(k, "".join(rng.choice(sentences) + rng.choice([". ", "\n", "\n\n"]) for _ in range(rng.randint(0, 12)))) for k in range(60)]
    seen, expected = set(), {}
    for doc, text in rows:
        lines = [x.strip() for x in re.split(r"(?<=\.) |\n", text) if x.strip()]
        gone = set()
        for k in range(len(lines) - 2):
            if (window := tuple(lines[k:k + 3])) in seen:
                gone |= {k, k + 1, k + 2}
            seen.add(window)
        expected[doc] = [x for k, x in enumerate(lines) if k not in gone]
    found = line_dedup.remove_repeated_lines(_table(spark, rows).repartition(4)).collect()
    assert {r.doc_id: [x.strip() for x in re.split(r"(?<=\.) |\n", r.text) if x.strip()] for r in found} == expected


def test_benchmark_items_are_found_in_any_dress(spark):
    item = " ".join(f"word{k}" for k in range(60))
    benchmark = _table(spark, [(1, item), (2, "too short"), (3, None), (4, "")], "item_id long, text string")
    changed = item.replace("word30 ", "other ")
    half = " ".join(item.split()[:30])
    rows = [(1, f"before {item} after"), (2, item.upper().replace(" ", ",\n")), (3, f"x {changed} y"), (4, half), (5, None), (6, ""), (7, "this is Too SHORT!"), (8, "filler " * 50_000 + item)]
    leaks = decontaminate.leaks(decontaminate.benchmark_index(benchmark))
    found = {r.doc_id: [x.item_id for x in r.found] for r in _table(spark, rows).select("doc_id", leaks.alias("found")).collect()}
    assert found == {1: [1], 2: [1], 3: [1], 4: [], 5: [], 6: [], 7: [2], 8: [1]}
    for index_chars in (decontaminate.INDEX_CHARS, 100):        # one index, then several
        kept = decontaminate.remove_leaks(_table(spark, rows), benchmark, index_chars)
        assert sorted(r.doc_id for r in kept.collect()) == [4, 5, 6]
        leaks = decontaminate.find_leaks(_table(spark, rows), benchmark, index_chars)
        assert sorted((r.doc_id, r.item_id) for r in leaks.collect()) == [(1, 1), (2, 1), (3, 1), (7, 2), (8, 1)]
    assert decontaminate.remove_leaks(_table(spark, rows), benchmark.limit(0)).count() == len(rows)


def test_items_changed_at_an_end_are_found():
    rng = random.Random(7)
    common = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(400)]
    words = lambda n: [common[int(400 * rng.random() ** 3)] for _ in range(n)]
    items = [words(rng.randint(30, 90)) for _ in range(300)]
    index = decontaminate.BenchmarkIndex((n, " ".join(item)) for n, item in enumerate(items))
    far = 0
    for n, item in enumerate(items):
        size = (len(item) - 4) // 9             # the most words at an end that a similarity of 0.8 lets differ
        for changed in (words(size) + item[size:], item[:-size] + words(size)):
            a, b = decontaminate.shingles(changed), decontaminate.shingles(item)
            assert (a & b).total() / (a | b).total() >= 0.8
            far += (decontaminate.fingerprint(changed) ^ decontaminate.fingerprint(item)).bit_count() > index.radius
            assert n in [found for found, _, _ in index.leaks(" ".join(words(20) + changed + words(20)))]
    assert far > 0


def test_benchmark_search_finds_what_a_search_over_all_windows_finds():
    rng = random.Random(11)
    common = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(400)]
    words = lambda n: [common[int(400 * rng.random() ** 3)] for _ in range(n)]
    items = [words(rng.randint(8, 90)) for _ in range(200)]
    index = decontaminate.BenchmarkIndex((n, " ".join(item)) for n, item in enumerate(items))
    expected, found = set(), set()
    for doc in range(400):
        item = list(items[doc % 200])
        for _ in range(rng.randint(0, 1 + len(item) // 40)):
            place = rng.randrange(len(item))
            item[place:place + rng.randint(0, 2)] = words(rng.randint(0, 2))
        text = words(rng.randint(0, 30)) + item[rng.choice([0, 0, len(item) // 12]):] + words(rng.randint(0, 30))
        found |= {(doc, n) for n, _, _ in index.leaks(" ".join(text))}
        for n in {doc % 200, *rng.sample(range(200), 5)}:
            own, size = decontaminate.shingles(items[n]), len(items[n])
            windows = (decontaminate.shingles(text[k:k + size]) for k in range(max(1, len(text) - size + 1)))
            if any((seen & own).total() >= 0.8 * (seen | own).total() for seen in windows):
                expected.add((doc, n))
    assert len(expected) > 150 and len(expected & found) >= 0.98 * len(expected)
    assert {n for doc, n in found} <= set(range(200)) and all(doc % 200 == n for doc, n in found)
    index.by_block.clear()
    assert not index.leaks(" ".join(items[0]))


def test_a_card_number_is_found_before_other_digits(spark):
    """Made-up card numbers with an expiry date or a security code behind them."""
    card = "4111 1111 1111 1111"
    rows = [(1, card), (2, f"{card} 12/26"), (3, f"{card} 123"), (4, "4111-1111-1111-1111-9"), (5, "4111 1111 1111 1112 12/26")]
    found = {r.doc_id: (r.text, r.replaced) for r in pseudonyms.replace_personal_data(_table(spark, rows), "one").collect()}
    new = found[1][0]
    assert new != card and found[2] == (f"{new} 12/26", 1) and found[3] == (f"{new} 123", 1)
    assert found[4] == (f"{new.replace(' ', '-')}-9", 1) and found[5] == (rows[4][1], 0)


def test_pseudonyms_keep_the_format_and_link_equal_values(spark):
    # Numbers and addresses made up for the test.
    rows = [(1, "Card 4111 1111 1111 1111, 4111111111111111; not 4111111111111112."), (2, "Call +1 (938) 555-6477 or 938-555-6477"),
            (3, "jo.doe7@example.com, 10.0.0.1, 300.1.1.1"), (4, "1984-02-29 31.12.1999 2023-02-31"), (5, None), (6, ""), (7, "123-45-6789 000-12-3456")]
    run = lambda key: {r.doc_id: (r.text, r.replaced) for r in pseudonyms.replace_personal_data(_table(spark, rows), key).collect()}
    found = run("one")
    shape = lambda text: re.sub("[a-z]", "a", re.sub("[0-9]", "9", text))
    assert shape(found[1][0]) == shape(rows[0][1]) and "4111111111111112" in found[1][0] and "4111 1111" not in found[1][0]
    spaced, joined = re.findall(r"\d{4} \d{4} \d{4} \d{4}|\d{16}", found[1][0])[:2]
    assert spaced.replace(" ", "") == joined
    long, short = re.search(r"\+1 (.*) or (.*)", found[2][0]).groups()
    assert re.sub(r"\D", "", long) == re.sub(r"\D", "", short) != "9385556477"
    assert "jo.doe7" not in found[3][0] and found[3][0].endswith("300.1.1.1") and "10.0.0.1" not in found[3][0]
    assert found[4][0].endswith("2023-02-31") and found[4][1] == 2
    assert found[5] == (None, 0) and found[6] == ("", 0) and found[7][0].endswith("000-12-3456")
    assert run("one") == found != run("two")


def test_month_first_dates_and_numbers_abroad_get_pseudonyms(spark):
    # Dates and numbers made up for the test.
    rows = [(1, "12/25/1990"), (2, "25/12/1990"), (3, "1990-12-25"), (4, "13/25/1990"), (5, "+44 20 7946 0958"), (6, "+442079460958"), (7, "+1234567"), (8, "+49 30 1234567 31.12.1999")]
    found = {r.doc_id: (r.text, r.replaced) for r in pseudonyms.replace_personal_data(_table(spark, rows), "key").collect()}
    month, day, year = found[1][0].split("/")
    assert found[1] != (rows[0][1], 0) and int(month) <= 12 < int(day)
    assert found[2] == (f"{day}/{month}/{year}", 1) and found[3] == (f"{year}-{month}-{day}", 1)
    assert found[4] == ("13/25/1990", 0) and found[7] == ("+1234567", 0)
    assert re.fullmatch(r"\+44 \d\d \d{4} \d{4}", found[5][0]) and found[5][0] != rows[4][1]
    assert found[6][0] == found[5][0].replace(" ", "") and found[8][1] == 2


def test_permutation_is_one_to_one(spark):
    values = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("v"))
    assert values.select(pseudonyms.permute(F.col("v"), "key").alias("p")).where(F.length("p") == 3).distinct().count() == 1000


def test_licences_come_from_notices_then_from_the_nearest_directory(spark):
    mit, apache = "# Released under the MIT License.\ncode", "Licensed under the Apache License, Version 2.0"
    rows = [("LICENSE", mit), ("a/LICENSE.txt", apache), ("a/b/c.py", "code"), ("a/own.py", "x\n" * 5000 + mit), ("z/d.py", None), (None, apache), (None, ""), ("z/d.py", None), ("zz/COPYING", "no notice")]
    files = _table(spark, rows, "path string, text string").withColumn("licence", F.lit("old"))
    found = sorted((r.path or "", r.licence or "", r.origin if r.origin is not None else "-") for r in licences.scan_licences(files).collect())
    assert found == [("", "", "-"), ("", "Apache-2.0", "own"), ("LICENSE", "MIT", "own"), ("a/LICENSE.txt", "Apache-2.0", "own"), ("a/b/c.py", "Apache-2.0", "a"),
                     ("a/own.py", "MIT", "own"), ("z/d.py", "MIT", ""), ("z/d.py", "MIT", ""), ("zz/COPYING", "MIT", "")]
    assert licences.scan_licences(files.limit(0)).count() == 0


GNU = """{0} is free software: you can redistribute it and/or modify
it under the terms of the GNU {1} as published by
the Free Software Foundation, either version {2} of the License, or
(at your option) any later version.

{0} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {1} for more details."""
HEADERS = {
    "GPL-3.0": GNU.format("This program", "General Public License", "3"),
    "GPL-2.0": GNU.format("This program", "General Public License", "2").replace("software: you", "software; you"),
    "LGPL-2.1": GNU.format("This library", "Lesser General Public\nLicense", "2.1"),
    "LGPL-3.0": GNU.format("This program", "Lesser General Public License", "3"),
    "AGPL-3.0": GNU.format("This program", "Affero General Public License", "3"),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "Apache-2.0": """Licensed to the Apache Software Foundation (ASF) under one or more
contributor license agreements.  See the NOTICE file distributed with
this work for additional information regarding copyright ownership.
The ASF licenses this file to You under the Apache License, Version 2.0
(the "License"); you may not use this file except in compliance with
the License.  You may obtain a copy of the License at

   http://www.apache.org/licenses/LICENSE-2.0""",
}


@pytest.mark.parametrize("name", HEADERS)
def test_standard_file_headers_are_recognised(name):
    matcher = licences.LicenceMatcher()
    for mark in ("", "# ", " * "):
        header = "\n".join(mark + line for line in f"Copyright (C) 2021 A. Writer\n\n{HEADERS[name]}".split("\n"))
        assert matcher.scan(f"{header}\n\nimport os\n")[1] == name
        assert matcher.scan(header.replace(f"Writer\n{mark}\n", "Writer\n"))[1] == name


def test_spdx_lines_are_recognised():
    scan = licences.LicenceMatcher().scan
    tags = {"MIT": "MIT", "Apache-2.0": "Apache-2.0", "GPL-2.0-or-later": "GPL-2.0", "GPL-3.0-only": "GPL-3.0", "LGPL-2.1-only": "LGPL-2.1", "BSD-3-Clause": "BSD-3-Clause", "CC-BY-SA-4.0": "CC-BY-SA-4.0"}
    for tag, name in tags.items():
        assert scan(f"#!/bin/sh\n# SPDX-License-Identifier: {tag}\necho")[1] == name
    assert scan("// SPDX-License-Identifier: Zlib") == (0.0, None)


def test_cosines_equal_a_plain_computation():
    templates = {"A": ["red green blue", "red red licence"], "B": ["green licence 2"]}
    matcher = licences.LicenceMatcher(templates)
    pairs = lambda text: text.split() + list(zip(text.split(), text.split()[1:]))
    notices = [(name, pairs(text)) for name, texts in templates.items() for text in texts]
    weight = lambda term: 1 + math.log(3 / max(1, sum(term in terms for _, terms in notices)))
    for passage in ("red green", "a red licence 2", "green licence 2", "red red red blue", "nothing here"):
        own, cosines = pairs(passage), []
        for name, terms in notices:
            dot = sum(own.count(t) * terms.count(t) * weight(t) ** 2 for t in set(own) & set(terms))
            norm = lambda side: math.sqrt(sum((side.count(t) * weight(t)) ** 2 for t in set(side)))
            cosines.append((dot / norm(own) / norm(terms), name))
        best = max(cosines, key=lambda pair: pair[0])
        assert matcher.compare(passage) == (pytest.approx(best[0]), best[1] if best[0] else None)


AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_3 = BSD_2 + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""


@pytest.mark.parametrize("licence, title, body", [
    ("MIT", "MIT License", MIT), ("ISC", "ISC License", ISC),
    ("BSD-2-Clause", "BSD 2-Clause License", f"{BSD_2}\n{AS_IS}"), ("BSD-3-Clause", "BSD 3-Clause License", f"{BSD_3}\n{AS_IS}"),
])
def test_complete_licence_files_are_recognised(licence, title, body):
    matcher, holder = licences.LicenceMatcher(), "Copyright (c) 2020, Some Author\nAll rights reserved."
    tight = re.sub(r"\n\n(?=\d\.)", "\n", body)
    for text in (body, f"{holder}\n\n{body}", f"{title}\n\n{holder}\n\n{body}", f"{holder}\n\n{tight}"):
        assert matcher.scan(text)[1] == licence
    assert matcher.scan(holder)[1] == "LicenseRef-Proprietary"


def test_fingerprints_ignore_order_and_add_up(spark):
    rows = [("a one.\nb two. c three.", "b two. c three.\na one."), ("a one.", "b two."), (None, ""), ("same text here. and more", "same text here. but less")]
    table = with_fingerprint(with_fingerprint(_table(spark, rows, "x string, y string"), "x", "fx"), "y", "fy")
    near = [r.near for r in with_likeness(table, {"near": ("fx", "fy")}).collect()]
    assert near[0] == near[2] == 1 and near[1] < 0.4 < near[3] < 1
    parts = _table(spark, [("p one.", "q two.\nr three.", "r three.\np one.\nq two.")], "a string, b string, whole string")
    for c in ("a", "b", "whole"):
        parts = with_fingerprint(parts, c, f"f{c}")
    row = parts.select(combine("fa", "fb").alias("sum"), "fwhole", combine("fwhole", "fb", remove=True).alias("rest"), "fa").first()
    assert row["sum"] == row.fwhole and row.rest == row.fa


def test_likeness_of_very_long_texts(spark):
    text = lambda first: " ".join(f"sentence {k}." for k in range(first, first + 40_000))
    table = _table(spark, [(text(0), text(8_000)), (text(0), text(100_000))], "x string, y string")
    table = with_fingerprint(with_fingerprint(table, "x", "fx"), "y", "fy")
    near = [r.near for r in with_likeness(table, {"near": ("fx", "fy")}).select("near").collect()]
    assert 0.6 < near[0] < 1 and near[1] < 0.4


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)


def test_chunked_encoding_equals_whole_encoding(spark, rank_file):
    texts = ["", None, "Hello world's end  \n\n x", "a" * 900, "word don't stop " * 90 + "\n\n  tail", "é漢字 🙂 " * 200, "   " * 300 + "x", "<|endoftext|> 12345 " * 40, "word don't stop " * 90 + "\n\n  tail"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit(1))
    encoding = bpe._encoding(rank_file)
    encode = partial(bpe.encode, docs, rank_file, chunk=100, overlap=40)
    rows = {r.doc_id: r for r in encode().select("doc_id", "ids", bpe.decode("ids", rank_file).alias("back")).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        assert rows[k].ids == encoding.encode_ordinary(text or "") and bytes(rows[k].back) == (text or "").encode(), k
