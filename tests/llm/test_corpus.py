"""Archives, mixing, licences, fingerprints and token counts."""

from __future__ import annotations

import hashlib
import os
import random
import textwrap
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from retarget.config import fresh_path
from retarget.llm import token_counts
from retarget.llm.archives import merge_runs, merged, read_index, write_archives
from retarget.llm.licenses import NOTICES, license_scan, notices
from retarget.llm.mixing import mix_sources, source_targets
from retarget.llm.order_minhash import likeness, order_fingerprints
from retarget.llm.token_counts import Encoder, TokenTree, apply_edits, count_tokens
from tests.llm.conftest import ODD, frame, prose

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def test_loser_tree_merges_runs():
    pick = random.Random(2)
    for size in range(9):
        keys, runs = [], []
        for _ in range(size):
            part = sorted(pick.choices(range(20), k=pick.randint(0, 6)))
            runs.append(range(len(keys), len(keys) + len(part)))
            keys += part
        order = merged(runs, keys)
        assert sorted(order) == list(range(len(keys))) and [keys[i] for i in order] == sorted(keys)


def test_archives_round_trip(spark):
    big = "<p>é WARC/1.1\r\n\r\n</p>" * 60
    pages = [(1, "http://b.example.com/x", big), (2, "https://a.example.com:80/y?q=1#top", big), (3, None, None), (4, "odd url\n", "small"),
             (5, "http://a.example.com/y?q=1", "small"), (6, "http://a.example.com/", big), (6, "http://a.example.com/", big),
             (None, "http://c.example.org", "no id")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string").repartition(3)
    path = fresh_path(spark, "archives")
    write_archives(df, path, F.timestamp_seconds(F.coalesce("page_id", F.lit(0))), file_records=2)
    rows = merge_runs(read_index(spark, path)).collect()
    assert len(rows) == len(pages)
    keys = [(r["url_key"], r["captured"], r["page_id"] or -1) for r in rows]
    assert keys == sorted(keys) and ("com,example,a)/y?q=1", "1970-01-01T00:00:05Z", 5) in keys
    for r in rows:
        payload = next(h or "" for i, _, h in pages if i == r["page_id"]).encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 6) if r["page_id"] in (1, 2) else ("response", None))
    empty = fresh_path(spark, "archives")
    write_archives(df.where("false"), empty, F.lit(None))
    assert merge_runs(read_index(spark, empty)).collect() == []


def test_targets_fill_sources_by_weight(spark):
    sizes = {"a": 100, "b": 1000, "c": 50, "d": 3000, "e": 0, None: 500}
    found = {r["source"]: r["target"] for r in source_targets(
        spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weights = dict(zip(["a", "b", "c", "d", "e", None], [5, 2, 1, 5, 2, 1], strict=True))
    # Deal out the words round by round until nobody is above the cap.
    target, left = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values())
    while left > 1e-6:
        free = [s for s in sizes if target[s] < 2 * sizes[s] - 1e-9]
        share = left / sum(weights[s] for s in free)
        for s in free:
            given = min(share * weights[s], 2 * sizes[s] - target[s])
            target[s] += given
            left -= given
    assert found == pytest.approx(target)


def test_mix_reaches_its_targets(spark, odd, none):
    docs = frame(spark, {i: prose(i, i % 90) for i in range(1, 600)}).unionByName(odd)
    rows = mix_sources(docs, ranges=16).collect()
    assert rows and sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(5), ranges=16).collect()))
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
        size[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
        assert r["source_size"] == sum(x["size"] for x in rows if x["source"] == r["source"])
    assert len(rows) == docs.count() and all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    assert mix_sources(none).collect() == []


def test_licences_of_lines_files_and_folders(spark):
    files = {
        "a/LICENSE": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                     "associated documentation files (the \"Software\"), to deal in the Software without restriction",
        "a/b/c.txt": "plain", "a/b/d.txt": "x\nLicensed under CC BY-NC 4.0.\ny", "a/e/COPYING": "no notice", "a/e/f.txt": None,
        "g/h.txt": "One may need a driving licence to drive.", "LICENSE-x": "Licensed under the Apache License, Version 2.0.",
        "i/LICENSE": "This work is licensed under the GNU General Public License, version 3.", "i/j/k": "", None: "text"}
    df = spark.createDataFrame([(p, t, "x", 1) for p, t in files.items()] * 2, "path string, text string, license string, term int")
    found = {r["path"]: (r["license"], r["licensed_by"]) for r in license_scan(df, notices(spark)).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c.txt": ("MIT", "a/LICENSE"), "a/b/d.txt": ("CC-BY-NC-4.0", "a/b/d.txt"),
        "a/e/COPYING": ("MIT", "a/LICENSE"), "a/e/f.txt": ("MIT", "a/LICENSE"), "g/h.txt": ("Apache-2.0", "LICENSE-x"),
        "LICENSE-x": ("Apache-2.0", "LICENSE-x"), "i/LICENSE": ("GPL-3.0", "i/LICENSE"), "i/j/k": ("GPL-3.0", "i/LICENSE"),
        None: (None, None)}
    assert license_scan(df.where("false"), notices(spark)).collect() == []


def test_notices_wrapped_over_comment_lines(spark):
    texts = {name: text for name, text in NOTICES if len(text) > 150}
    rows = [(f"{name}/{width}.py", "import os\n" + "\n".join(f"# {line}" for line in textwrap.wrap(text, width)) + "\n\nprint(os.name)")
            for name, text in texts.items() for width in (45, 65, 75)]
    found = license_scan(spark.createDataFrame(rows, "path string, text string"), notices(spark)).collect()
    assert {r["path"]: r["license"] for r in found} == {path: path.split("/")[0] for path, _ in rows}


def test_versions_and_tags_tell_licences_apart(spark):
    gnu = ("This {} is free software; you can redistribute it and/or modify\nit under the terms of the GNU {}General Public License as "
           "published by\nthe Free Software Foundation; either version {} of the License, or\n(at your option) any later version.")
    texts = {"GPL-2.0": gnu.format("program", "", 2), "GPL-3.0": gnu.format("program", "", 3), "LGPL-2.1": gnu.format("library", "Lesser ", 2.1),
             "LGPL-3.0": gnu.format("library", "Lesser ", 3), "AGPL-3.0": gnu.format("program", "Affero ", 3),
             "CC-BY-SA-3.0": "Licensed under CC BY-SA 3.0.", "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
             "MIT OR Apache-2.0": "// SPDX-License-Identifier: MIT OR Apache-2.0\nint main;", "0BSD": "/* SPDX-License-Identifier: 0BSD */"}
    found = license_scan(spark.createDataFrame([(f"{k}/x.c", v) for k, v in texts.items()], "path string, text string"), notices(spark))
    assert {r["path"]: r["license"] for r in found.collect()} == {f"{k}/x.c": k for k in texts}


def test_fingerprints_follow_order_and_edits(spark, odd, none):
    base = prose(8, 400)
    half = len(base) // 2
    texts = {1: base, 2: base, 3: base[half:] + " " + base[:half], 4: base[:-200] + prose(9, 30), 5: prose(10, 400),
             6: " ".join(sorted(base.split()))}
    prints = order_fingerprints(frame(spark, texts), ["doc_id"])
    one = prints.where("doc_id = 1").select(F.col("fingerprint").alias("one"))
    like = {r["doc_id"]: r["like"] for r in prints.crossJoin(one).select(
        "doc_id", likeness(F.col("fingerprint"), F.col("one")).alias("like")).collect()}
    assert like[1] == like[2] == 1 and like[4] > 0.6 and like[4] > like[3] > like[5] and like[5] == like[6] == 0
    rows = order_fingerprints(odd, ["doc_id", "text"]).collect()
    assert len(rows) == len(set(ODD)) and len({r["fingerprint"] for r in rows if not (r["text"] or "").strip()}) == 1
    assert order_fingerprints(none, ["doc_id"]).collect() == []


def test_edited_trees_equal_fresh_ones():
    encoder = Encoder(open(RANKS, "rb").read())
    pick = random.Random(3)
    bits = ["word", " ", "  ", "\n", "'s", "12", " é", "!?", "\t", " don't", "東京", ""]
    for size in (0, 3, 200, 3000):
        text = "".join(pick.choices(bits, k=size))
        tree = TokenTree.of(text, encoder)
        for _ in range(120):
            start, removed, added = pick.randint(0, len(text) + 1), pick.choice([0, 1, 5, 700]), "".join(pick.choices(bits, k=pick.choice([0, 1, 4, 300])))
            text, _ = tree.edit(text, start, removed, added, encoder)
            assert (tree.chars[1], tree.tokens[1]) == (len(text), len(encoder.encoding.encode_ordinary(text)))


def test_edits_beside_the_borders_of_leaves(monkeypatch):
    monkeypatch.setattr(token_counts, "LEAF", 2)
    encoder = Encoder(open(RANKS, "rb").read())
    pick = random.Random(4)
    for _ in range(300):
        text = "".join(pick.choices(["x", " ", "    ", "\n", "'", "l", "ll", "=", "1"], k=60))
        tree = TokenTree.of(text, encoder)
        for _ in range(20):
            text, _ = tree.edit(text, pick.randint(0, len(text)), pick.randint(0, 2), pick.choice(["", " ", "l", "\n", "'"]), encoder)
            assert (tree.chars[1], tree.tokens[1]) == (len(text), len(encoder.encoding.encode_ordinary(text)))


def test_edits_of_a_table(spark, odd, none):
    encoder = Encoder(open(RANKS, "rb").read())
    edits = F.expr("array(struct(3 AS start, 2 AS removed, 'new' AS added), struct(null AS start, null AS removed, null AS added))")
    counted = count_tokens(odd, RANKS)
    rows = apply_edits(counted.withColumn("edits", F.when(F.col("doc_id") != 4, edits)), RANKS).collect()
    assert len(rows) == odd.count()
    for r in rows:
        assert r["token_tree"]["tokens"][1] == len(encoder.encoding.encode_ordinary(r["text"] or ""))
        assert r["doc_id"] != 7 or r["reencoded"] < 2000
    assert count_tokens(none, RANKS).collect() == []
