"""Every operator against a brute-force version, on small rows that include odd ones."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlake.llm import (
    decontamination, licenses, line_dedup, mixing, near_copies, page_text, personal_data, quality, token_files, token_scan)
from orderlake.llm.encoding import Encoder
from orderlake.llm.queries import tokenizer_file
from tests.llm import brute

PROSE = "the quick brown fox jumps over the lazy dog while seven wizards mix amber potions near quiet harbour lights".split()


def prose(seed: int, words: int) -> str:
    dice = random.Random(seed)
    return " ".join(dice.choice(PROSE) + dice.choice(["", "s", "ed", "er", "ly", "."]) for _ in range(words))


COPY = prose(1, 120)
# Texts made up for the tests, personal data included.
TEXTS = [
    None, "", "  \n\t ", "one", "Two words", COPY, COPY, COPY.replace("fox", "cat", 1), COPY.upper(), prose(2, 40),
    f"{prose(3, 30)}\nThis line is in several texts.\n{prose(4, 9)}", "x\n  THIS LINE is in several texts. \nshort\nshort",
    "This line is in several texts.\nThis line is in several texts.\nÉcole primaire ici\nécole primaire ici",
    "École primaire ici", "### *** | <a> $ % & " * 8, "spin spin spin spin spin " * 9, "9" * 400 + " a" * 300,
    "mail ann.b@example.com, x@y.z@q.example.org or a@b; 10.0.0.255 10.0.0.256 1.2.3.4.5.6.7.8 007.1.1.1",
    "pay 4111 1111 1111 1111 or 4111-1111-1111-1112, call +1 (212) 555-0100 or +12", "a" * 3000 + "@" + "b" * 3000,
    "tail<|endoftext|> id gap  two\r\n\r\n  end ", "日本語のテキスト 🙂 " * 5, prose(5, 3000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, ["a", "b", None][k % 3], "x", k) for k, text in enumerate(TEXTS)]
    # the extra columns have names that the operators use themselves
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING, id STRING, size INT")


def by_id(df, *columns):
    return {row[0]: tuple(row)[1:] for row in df.select(*columns).collect()}


def test_identifiers_match_the_plain_patterns(spark, docs):
    found = by_id(personal_data.find_personal_data(docs), "doc_id", "spans")
    assert {key: [(personal_data.KINDS[kind], a, b) for kind, a, b in spans if kind < 4] for key, (spans,) in found.items()} == {
        key: brute.identifiers(text) for key, text in enumerate(TEXTS)}


def test_words_that_reveal_an_address_are_found_everywhere(spark):
    rows = [(k, f"{prose(k, 9)} Zebulon writes from zeb@example.org {prose(k + 50, 9)}") for k in range(6)]
    rows += [(k, prose(k, 60)) for k in range(6, 700)]
    far = f"zebulon@example.org {prose(900, 80)} ZEBULON, again Zebulon!"
    rows += [(700, f"{rows[0][1]} {prose(901, 40)} {far}"), (701, far), (702, far), (703, None), (None, "")]
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], "doc_id BIGINT, text STRING, terms STRING, doc STRING")
    spans = by_id(personal_data.find_personal_data(docs), "doc_id", "spans")

    # brute force: every place of the three words outside of addresses
    def places(text):
        free = re.sub(r"\S+@\S+", lambda match: "_" * len(match[0]), text or "")
        return [match.span() for match in re.finditer(r"\b(zebulon|writes|from)\b", free, re.I)]

    assert {key: [(a, b) for kind, a, b in own if kind == 4] for key, (own,) in spans.items()} == {
        key: places(text) for key, text in rows}
    clean = personal_data.without_personal_data(docs)
    assert clean.columns == docs.columns and clean.count() == len(rows)
    texts = by_id(clean, "doc_id", "text")
    assert texts[701] == texts[702] == (f"<email> {prose(900, 80)} <term>, again <term>!",) and texts[703] == (None,)
    assert texts[0][0].count("<term> <term> <term> <email>") == 1 and texts[9] == (rows[9][1],)
    removed = by_id(personal_data.without_personal_data(docs, generalise=False), "doc_id", "text")
    assert removed[701] == (f" {prose(900, 80)} , again !",)


def test_quality_measures_and_cascade(spark, docs):
    measured = by_id(quality.measure(docs), "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert measured == {key: brute.quality(text) for key, text in enumerate(TEXTS)}
    good = quality.keep_good(docs)
    assert good.columns == docs.columns
    verdicts = by_id(quality.measure(docs), "doc_id", "failed_rule")
    assert {row.doc_id for row in good.collect()} == {key for key, (rule,) in verdicts.items() if rule is None} >= {5, 9}


def test_the_cascade_stops_at_the_first_failure_and_keeps_its_order(spark, docs):
    broken = quality.Rule("broken", ("n_lines",), lambda lines: F.raise_error(F.lit("evaluated")).cast("boolean"))
    short = docs.where("doc_id IN (1, 3, 4)")
    failed = short.select(quality.first_failure(F.col("text"), [quality.BASE_RULES[0], broken]).alias("rule"))
    assert {row.rule for row in failed.collect()} == {"few_words"}
    orders = [[rule.name for rule in quality.by_rejection_per_cost(rows, sample_rows=15)] for rows in (docs, docs.repartition(7))]
    assert orders[0] == orders[1] and orders[0][0] == "few_words" and len(orders[0]) == len(quality.RULES)


def test_near_copy_groups(spark, docs):
    groups = by_id(near_copies.near_copy_groups(docs), "doc_id", "fingerprint", "group_id")
    prints = {key: brute.simhash(text) for key, text in enumerate(TEXTS)}
    expected = brute.components(prints)
    assert {key: (one % (1 << 64), group) for key, (one, group) in groups.items()} == {
        key: (prints[key], expected[key]) for key in prints}
    assert {row.doc_id for row in near_copies.keep_one_per_group(docs).collect()} == set(expected.values())


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    dice = random.Random(7)
    centre = dice.getrandbits(63)
    values = {centre} | {centre ^ 1 << dice.randrange(63) ^ 1 << dice.randrange(63) ^ 1 << dice.randrange(63) for _ in range(150)}
    for limit in (2, 1000):
        monkeypatch.setattr(near_copies, "PAIRED_BUCKET", limit)
        links = near_copies.close_fingerprints(spark.createDataFrame([(v,) for v in values], "v BIGINT"), 2)
        roots = {row.node: row.root for row in near_copies.connected_components(links).collect()}
        groups = {}
        for value in values:
            groups.setdefault(roots.get(value, value), set()).add(value)
        expected = {}
        for value, least in brute.components({value: value for value in values}).items():
            expected.setdefault(least, set()).add(value)
        assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_repeated_lines(spark, docs):
    kept = line_dedup.drop_repeated_lines(docs, filter_bits=1 << 10)
    assert by_id(kept.withColumn("sha", F.sha2("text", 256)), "doc_id", "n_lines", "n_dropped", "sha") == (
        brute.without_repeated_lines(dict(enumerate(TEXTS))))


def test_filters_lose_no_repeated_line_and_pass_few_others(spark):
    hashes = np.random.default_rng(5).integers(-1 << 63, (1 << 63) - 1, 8000)
    repeated, single = np.split(hashes, 2)
    frames = [pd.DataFrame({"low": part, "again": False}) for part in np.split(np.concatenate([repeated, single, repeated]), 40)]
    rows = spark.createDataFrame(pd.DataFrame({"low": hashes})).withColumn("segment", line_dedup._segment(F.col("low")))
    for bits in (1 << 10, 1 << 20):
        (segments,) = line_dedup._seen_twice(bits)(iter(frames))
        twice = spark.createDataFrame([(int(k), words.tolist()) for k, words in segments.itertuples(index=False)],
                                      "segment INT, words ARRAY<BIGINT>")
        passed = {row.low for row in rows.join(twice, "segment").where(line_dedup._may_be_in(F.col("words"), F.col("low"))).collect()}
        assert passed >= set(repeated.tolist())
    assert len(passed) < 4100


def test_token_files_round_trip(spark, docs, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_IDS", 500)
    path = os.path.join(scratch_dir, "tokens")
    token_files.write_token_files(docs, path, tokenizer_file(), 2)
    tokenizer, start, expected = Encoder(tokenizer_file()).tokenizer, 0, {}
    for key, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected[key] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert by_id(token_files.read_token_files(spark, path), "doc_id", "start", "n_tokens", "ids_crc32") == expected


def test_boundaries_select_any_number():
    dice = random.Random(3)
    for count, step in ((1, 1), (700, 1), (1000, 5000), (5, 10**9)):
        numbers = np.cumsum([dice.randint(1, step) for _ in range(count)])
        packed = token_files.Boundaries.of(numbers)
        assert packed.all().tolist() == numbers.tolist() == [packed.select(k) for k in range(count)]
        assert 8 * (len(packed.low) + len(packed.high)) <= count * (3 + np.log2(numbers[-1] / count)) + 16


def test_separator_scan(spark):
    ids = [5, 6, 9, 9, 7, 7, 7, 7, 7, 9, 4]
    rows = [("f", k, np.array(ids[3 * k:3 * k + 3], "<u2").tobytes()) for k in range(4)] + [("g", 0, None), ("h", 0, b"\x09\x00")]
    found = token_scan.documents_by_separator(spark.createDataFrame(rows, "file STRING, block BIGINT, content BINARY"), 9)
    assert sorted(map(tuple, found.collect())) == [
        ("f", 0, 0, 2, True), ("f", 1, 3, 0, True), ("f", 2, 4, 5, True), ("f", 3, 10, 1, False), ("h", 0, 0, 0, True)]


def test_mix_meets_its_targets(spark, docs):
    plan = mixing.plan_mix(docs, (3.0, 1.0, 2.0)).collect()
    sizes = {key: len(brute.WORD.findall(text or "")) for key, text in enumerate(TEXTS)}
    assert {row.id: row["size"] for row in plan} == sizes
    for source in ("a", "b", None):
        own = [row for row in plan if row.source == source]
        assert abs(sum(row.taken for row in own) - own[0].target) <= 1
        assert all(row.taken <= 2 * row["size"] for row in own)
    assert sorted(map(str, plan)) == sorted(map(str, mixing.plan_mix(docs, (3.0, 1.0, 2.0)).collect()))
    mixed = mixing.mix(docs, (3.0, 1.0, 2.0))
    assert mixed.columns == docs.columns
    assert sum(len(brute.WORD.findall(row.text)) for row in mixed.collect()) == sum(row.taken for row in plan)
    assert mixing.reshare([(10, 3.0), (100, 1.0), (0, 2.0)], 165, 2.0) == [20, 145, 0]


def test_license_notices(spark):
    texts = [None, "", "x", f"{prose(1, 50)} LICENSED under the Apache License, Version 2.0! {prose(2, 50)}",
             "Released under the MIT License.", "released under the license", prose(3, 500)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    found = licenses.find_licenses(rows, licenses.notices(spark)).collect()
    assert {(row.doc_id, row.license) for row in found} == {(3, "Apache-2.0"), (4, "MIT")}


def test_license_texts_and_headers(spark):
    conditions = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:\n1. Redistributions of source code must retain the above copyright notice.\n2. "
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution.\n{}THIS SOFTWARE IS PROVIDED BY "
        "THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\"")
    third = ("3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products "
             "derived from this software without specific prior written permission.\n")
    header = ("# This program is free software{} you can redistribute it and/or modify\n# it under the terms of the GNU {} Public "
              "License as published by\n# the Free Software Foundation{} either version {} of the License, or\n# (at your option) any later version.")
    texts = {
        'Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation '
        'files (the "Software"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, '
        'modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons': {"MIT"},
        "Licensed under the MIT License": {"MIT"}, "// SPDX-License-Identifier: MIT\nint main": {"MIT"},
        "made available under the terms of the Apache License 2.0.": {"Apache-2.0"}, "free under GNU rules": set(),
        conditions.format(""): {"BSD", "BSD-2-Clause"}, conditions.format(third): {"BSD", "BSD-3-Clause"},
        header.format(";", "General", ";", 2): {"GPL-2.0"}, header.format(":", "General", ",", 3): {"GPL-3.0"},
        header.format(":", "Lesser General", ",", 3): {"LGPL-3.0"}, header.format(":", "Affero General", ",", 3): {"AGPL-3.0"},
        "This work is licensed under the GNU General Public License, version 2": {"GPL-2.0"},
        "Licensed under the GNU Lesser General Public License, version 2.1": {"LGPL-2.1"},
        "Shared under the Creative Commons Attribution-ShareAlike 3.0 Unported License": {"CC-BY-SA-3.0"}}
    rows = [(k, f"{prose(k, 70)} {text} {prose(k + 50, 70)}") for k, text in enumerate(texts)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), licenses.notices(spark)).collect()
    assert {k: {row.license for row in found if row.doc_id == k} for k in range(len(rows))} == dict(enumerate(texts.values()))


def test_benchmark_passages(spark, docs):
    item, other = prose(21, 40), prose(22, 25)
    words = item.split()
    texts = [None, "", f"{prose(1, 30)} {item} {prose(2, 30)}", item.upper(), " ".join(words[:20] + ["changed"] + words[21:]),
             " ".join(words[:12]), prose(23, 400), f"{other}\n{item}"]
    rows = spark.createDataFrame([(k, text, "y") for k, text in enumerate(texts)], "doc_id BIGINT, text STRING, item STRING")
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "")], "item_id INT, text STRING")
    found = decontamination.find_benchmark(rows, benchmark, 0.75)
    assert {(row.doc_id, row.item_id) for row in found.collect()} == {(2, 1), (3, 1), (4, 1), (7, 1), (7, 2)}
    left = decontamination.without_benchmark(rows, benchmark, 0.75)
    assert left.columns == rows.columns and {row.doc_id for row in left.collect()} == {0, 1, 5, 6}


def test_benchmark_passages_in_any_order_equal_a_search_of_all_windows(spark):
    dice = random.Random(11)
    items = {k: prose(100 + k, words) for k, words in enumerate((6, 9, 16, 40, 60, 90))}
    items[6] = " ".join(["row", "row", "row", "your", "boat"] * 8)
    items[7] = items[5] + " " + prose(200, 4)
    texts = []
    for words in [item.split() for item in items.values()] * 6:
        half, cut = len(words) // 2, dice.randrange(len(words))
        texts += [" ".join(part) for part in (
            words[half:] + words[:half], words[cut:] + ["then"] + words[:cut], words[:cut] + ["so"] * dice.randint(1, 9) + words[cut:],
            words[dice.randrange(1 + len(words) // 5):], words * 3)]
    texts = [f"{prose(k, dice.choice((0, 3, 50)))} {text} {prose(k + 900, dice.choice((0, 3, 50)))}" for k, text in enumerate(texts)]
    rows = spark.createDataFrame([*enumerate(texts), (None, texts[0]), (0, texts[0])], "doc_id BIGINT, text STRING")
    benchmark = spark.createDataFrame([*items.items(), (3, items[3])], "item_id INT, text STRING")
    found = {(row.doc_id, row.item_id): round(row.similarity, 9) for row in decontamination.find_benchmark(rows, benchmark).collect()}
    expected = {(k, item): round(best, 9) for k, text in [*enumerate(texts), (None, texts[0])]
                for item, own in items.items() if (best := brute.best_passage(text, own)) >= 0.8}
    assert found == expected and len(expected) > 100


def test_page_text(spark):
    article = ("<html><head><title>t</title></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1>"
               "<p>one <b>two<br>three<p>four</p><div class=comments>me too</div><script>x='</p>'</script></article><footer>f</footer>")
    plain = "<body><div>All rights reserved here</div><div><p>Story {0} tells of {0}</p><p>End {0}</p></div></body>"
    rows = [(0, "http://a.example/1", article), (1, None, None), (2, "http://a.example/2", ""), (3, "http://a.example/3", "no tags")]
    rows += [(k, f"http://b.example/{k}", plain.format(k)) for k in range(10, 18)]
    text = by_id(page_text.extract_text(spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")), "page_id", "text")
    assert text[0] == ("A & B\none two three\nfour",) and text[1] == text[2] == ("",) and text[3] == ("no tags",)
    assert text[12] == ("Story 12 tells of 12\nEnd 12",)


def test_templates_inside_articles_and_beside_stubs(spark):
    page = "<body><div>All rights reserved here</div><{0}><p>Story {1}</p><div>Read our new book</div><p>End {1}</p></{0}></body>"
    rows = [(k, f"http://{tag}.example/{k}", page.format(tag, k)) for tag, first in (("article", 0), ("section", 10))
            for k in range(first, first + 8)]
    rows += [(k, "http://section.example/x", stub) for k, stub in ((20, ""), (21, "<p></p>"), (22, "<h1>Not found</h1>"))]
    rows += [(k, f"http://same.example/{k}", "<article><p>One story</p></article>") for k in range(30, 36)]
    text = by_id(page_text.extract_text(spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")), "page_id", "text")
    assert text == {k: (f"Story {k}\nEnd {k}",) for k in (*range(8), *range(10, 18))} | {
        20: ("",), 21: ("",), 22: ("Not found",)} | {k: ("One story",) for k in range(30, 36)}


def test_deeply_nested_pages(spark):
    deep = 2000
    rows = [(k, f"http://deep.example/{k}", "<div>" * deep + f"<p>Same notice</p><p>Story {k}</p>" + "</div>" * deep)
            for k in range(6)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING"))
    assert by_id(found, "page_id", "text") == {k: (f"Story {k}",) for k in range(6)}


def test_words_inside_identifiers_are_no_context():
    stretches = personal_data._merged([(0, 5, 9), (3, 7, 12), (1, 20, 22)])
    assert stretches == [(5, 12), (20, 22)]
    text = "abcd efghijk lmnopqr st uv"
    touching = {match[0] for match in personal_data.TERM.finditer(text) if personal_data._touches(stretches, match)}
    assert touching == {"efghijk", "st"}


def test_empty_tables(spark, docs, scratch_dir):
    none, path = docs.where("false"), os.path.join(scratch_dir, "none")
    token_files.write_token_files(none, path, tokenizer_file(), 2)
    for result in (personal_data.find_personal_data(none), quality.measure(none), quality.keep_good(none),
                   near_copies.keep_one_per_group(none), line_dedup.drop_repeated_lines(none), mixing.mix(none, (1.0,)),
                   licenses.find_licenses(none, licenses.notices(spark)), token_files.read_token_files(spark, path),
                   decontamination.find_benchmark(none, docs.select(F.col("doc_id").alias("item_id"), "text")),
                   decontamination.find_benchmark(docs, docs.where("false").select(F.col("doc_id").alias("item_id"), "text")),
                   page_text.extract_text(none, "doc_id", "source", "text")):
        assert result.count() == 0


def test_repeated_rows_and_missing_ids(spark, docs):
    rows = docs.where("doc_id IN (5, 9)").union(docs.where("doc_id IN (5, 10)")).union(
        docs.where("doc_id = 10").withColumn("doc_id", F.lit(None).cast("bigint")))
    assert quality.measure(rows).count() == personal_data.find_personal_data(rows).count() == 5
    assert sorted(str(row.doc_id) for row in near_copies.keep_one_per_group(rows).collect()) == ["10", "5", "9", "None"]
    assert line_dedup.drop_repeated_lines(rows).count() == 5
    assert sum(row.rows for row in mixing.plan_mix(rows, (1.0,)).collect()) == 5
