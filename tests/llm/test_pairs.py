"""Near-duplicates, repeated passages and benchmark items against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from corpus_pipeline import cut_repeats
from retarget.llm.components import connected_components
from retarget.llm.contamination import contaminated, nearest
from retarget.llm.near_duplicates import near_duplicates, probability_jaccard, signatures
from retarget.llm.repeated_passages import _open, _with_sources, alike_stretches, compact_windows, cut_passages, repeated_passages
from retarget.llm.words import split_words
from tests.llm.conftest import frame, prose


def shingle_set(text: str) -> set:
    words = re.findall(r"\w+", text.lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def changed(text: str, every: int, seed: int) -> str:
    words = text.split()
    for i in range(seed % every, len(words), every):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def test_words_match_a_regular_expression():
    texts = ["Hello, World! Été ÉTÉ", None, "", "a–b “c” d e", "end", "Start ÀÉÞ"]
    words = split_words(pa.array(texts))
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        found = [raw[a:b].decode() for a, b in zip(words.starts[words.first[i]:words.first[i + 1]],
                                                  words.ends[words.first[i]:words.first[i + 1]], strict=True)]
        assert found == re.findall(r"\w+", text or "")
    assert words.hashes[2] == words.hashes[3]


def test_signatures_estimate_the_probability_jaccard_similarity():
    rng = np.random.default_rng(1)
    x = rng.integers(1, 2**63, 300).astype(np.uint64)
    y = np.concatenate([x[:250], x[:40], rng.integers(1, 2**63, 60).astype(np.uint64)])
    both = signatures(np.concatenate([x, y]), np.array([0, len(x), len(x) + len(y)]), 1 << 14)
    assert abs((both[0] == both[1]).mean() - probability_jaccard(x, y)) < 0.02
    assert probability_jaccard(x, x) > 0.9999
    a, b = x[:100], np.append(x[20:100], rng.integers(1, 2**63, 20).astype(np.uint64))
    assert abs(probability_jaccard(a, b) - 80 / 120) < 1e-9


def test_components_of_a_chain_a_star_and_a_pair(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 140)] + [(200, 201), (201, 200), (300, 300)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100), 200: 200, 201: 200}


def test_near_duplicates_match_all_pairs(spark):
    texts = {}
    for family in range(12):
        base = prose(family, 300)
        for k in range(6):
            # 0 and 5 are exact copies; the others differ in every 60th to every 15th word.
            texts[family * 10 + k] = base if k in (0, 5) else changed(base, 60 // k, k)
    label = {i: i for i in texts}
    sets = {i: shingle_set(t) for i, t in texts.items()}
    for a in texts:
        for b in texts:
            if a < b and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8 and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates(frame(spark, texts)).collect()} == label


def test_a_large_group_of_near_copies_is_one_class(spark):
    base = prose(5, 200)
    texts = {i: changed(base, 150, i) for i in range(1, 800)} | {i: prose(i, 60) for i in range(1000, 1040)}
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates(frame(spark, texts)).collect()}
    assert found == {i: 1 if i < 1000 else i for i in texts}


def test_near_duplicates_of_odd_rows(odd, none):
    rows = [(r["doc_id"], r["class_id"]) for r in near_duplicates(odd).collect()]
    assert len(rows) == odd.count()
    assert (1, 1) in rows and (2, 1) in rows and rows.count((4, 4)) == 2 and rows.count((9, 9)) == 2
    assert near_duplicates(none).collect() == []


def test_compact_windows_cover_every_long_stretch():
    values = np.random.default_rng(3).integers(0, 2**63, 90).astype(np.uint64)
    windows = list(zip(*compact_windows(values, np.array([0, 40, 90]), 8), strict=True))
    for low, high in ((0, 40), (40, 90)):
        for a in range(low, high):
            for b in range(a + 8, high + 1):
                smallest = a + int(np.argmin(values[a:b] >> np.uint64(32)))
                assert sum(left <= a and b <= right and at == smallest for left, at, right in windows) == 1


def test_stretches_end_where_agreement_ends():
    def spans(*runs: int) -> list[tuple[int, int]]:
        """Of runs that agree and differ in turn."""
        same = np.repeat(np.arange(len(runs)) % 2 == 0, runs)
        return [(a, b) for a, b, _ in alike_stretches(same, 50, 0.8)]

    assert spans(200, 45, 1) == [(0, 200)] and spans(1, 45, 200) == [(46, 246)]
    assert spans(200, 45, 180) == [(0, 200), (245, 425)]
    assert spans(200, 45, 1, 3, 60) == [(0, 200), (249, 309)]
    assert spans(20, 5, 25) == [(0, 50)] and spans(10, 3, 5, 3, 40) == [(0, 61)]
    assert spans(*[9, 1] * 20, 9) == [(0, 209)] and spans(30, 20, 30) == []


def test_shared_passages_are_found_and_cut(spark):
    shared, short = prose(900, 60), prose(901, 45)
    texts = {i: f"{prose(i, 80 + i)}\n{shared if i % 3 == 0 else short}\n{prose(100 + i, 50)}" for i in range(1, 31)}
    texts[40] = prose(40, 90) + "\n" + changed(shared, 20, 3)
    docs = frame(spark, texts)
    passages = repeated_passages(docs)
    found = {r["doc_id"]: r for r in passages.collect()}
    assert sorted(found) == [i for i in range(6, 31) if i % 3 == 0] + [40]
    for i in range(6, 31, 3):
        assert (found[i]["start"], found[i]["end"], found[i]["source_id"]) == (80 + i, 140 + i, 3)
    cut = {r["doc_id"]: r["text"] for r in cut_passages(docs, passages).collect()}
    assert all((shared in text) == (i == 3) for i, text in cut.items())
    assert cut[6] == f"{prose(6, 86)}\n{prose(106, 50)}" and cut[1] == texts[1]


def test_later_copies_meet_when_the_first_document_lacks_the_passage(spark):
    texts = {}
    for k in range(12):
        shared = prose(940 + k, 60).split()
        # The first document holds the words in pieces that are too short.
        pieces = [" ".join(shared[i:i + 20]) + " " + prose(960 + 3 * k + i, 20) for i in (0, 20, 40)]
        texts |= {10 * k + 1: " ".join(pieces), 10 * k + 2: f"{prose(k, 60)} {' '.join(shared)}",
                  10 * k + 3: f"{' '.join(shared)} {prose(20 + k, 60)}"}
    found = {(r["doc_id"], r["start"], r["end"], r["source_id"]) for r in repeated_passages(frame(spark, texts)).collect()}
    assert found == {(10 * k + 3, 0, 60, 10 * k + 2) for k in range(12)}


def test_windows_meet_their_source_in_one_shuffle(spark):
    rows = [(7, 1, 0), (7, 1, 10), (7, 2, 5), (7, 2, 15), (7, 2, 25), (7, 3, 4), (7, 3, 4), (8, 2, 9), (8, 2, 19)]
    windows = spark.createDataFrame([(*r, r[2], 40 + r[1]) for r in rows], "bucket long, id long, at int, before int, after int")
    shared = _with_sources(windows)
    met = {(r["id"], r["at"], r["source_id"], r["source_at"], r["source_before"], r["source_after"]) for r in shared.collect()}
    assert met == {(1, 0, 1, 0, 0, 41), (1, 10, 1, 10, 10, 41), (2, 5, 1, 0, 0, 41), (2, 15, 1, 10, 10, 41),
                   (2, 25, 1, 10, 10, 41), (3, 4, 1, 0, 0, 41)}
    assert shared.count() == len(met)
    assert _with_sources(windows)._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_settled_shingles_are_left_out_before_their_windows_move(spark):
    # Shingle 1 is in a passage of document 5, shingle 2 in none, of shingle 3 only the first window is open.
    rows = [(1, 1, 10), (1, 5, 10), (2, 1, 90), (2, 5, 90), (2, 6, 0), (3, 4, 0), (3, 5, 20)]
    members = spark.createDataFrame([(*r, 30, 30) for r in rows], "bucket long, id long, at int, before int, after int")
    found = spark.createDataFrame([(5, 0, 60)], "id long, start int, end int")
    later = members.where("id > 4")
    plan = _open(members, found, later)
    assert sorted((r["bucket"], r["id"], r["open"]) for r in plan.collect()) == [(2, 1, True), (2, 5, True), (2, 6, True)]
    assert sorted(plan.collect()) == sorted(_open(members, found).collect())
    assert "Aggregate" not in plan._jdf.queryExecution().executedPlan().toString()


def test_passages_with_inserted_and_dropped_words_are_found(spark):
    shared = prose(920, 90).split()
    texts = {1: " ".join(shared), 2: " ".join([*shared[:45], "inserted", *shared[45:]]), 3: " ".join(shared[:40] + shared[42:])}
    docs = frame(spark, {i: f"{prose(i, 70)}\n{text}\n{prose(30 + i, 70)}" for i, text in texts.items()})
    found = {(r["doc_id"], r["start"], r["end"], r["source_id"], r["source_start"]) for r in repeated_passages(docs).collect()}
    assert found == {(2, 70, 161, 1, 70), (3, 70, 158, 1, 70)}


def test_runs_of_one_word_are_covered_whole(spark):
    run = " ".join(["again"] * 70)
    docs = frame(spark, {1: f"{prose(1, 60)} {run} {prose(2, 60)}", 2: f"{prose(3, 60)} {run} {run} {run} {prose(4, 60)}"})
    covered = {k for r in repeated_passages(docs).collect() for k in range(r["start"], r["end"])}
    assert covered >= set(range(60, 270)) and len(covered) < 240


def test_documents_in_any_script_outlive_a_cut(spark):
    cyrillic = str.maketrans("abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщ")
    shared, rest = (prose(k, 60).lower().translate(cyrillic) for k in (910, 911))
    docs = frame(spark, {1: shared, 2: f"{shared}\n{rest}", 3: shared, 4: "…"}).withColumn("n_chars", F.lit(None).cast("long"))
    assert {r["doc_id"]: r["text"] for r in cut_repeats(spark, docs, "").collect()} == {1: shared, 2: rest, 4: "…"}


def test_repeated_passages_of_odd_rows(odd, none):
    assert repeated_passages(odd).collect() == [] and repeated_passages(none).collect() == []
    assert sorted(map(str, cut_passages(odd, repeated_passages(odd)).collect())) == sorted(map(str, odd.collect()))


def distance(item: str, text: str) -> int:
    """The smallest edit distance to any stretch of a text, by the full table."""
    row = list(range(len(item) + 1))
    best = row[-1]
    for c in text:
        last, row[0] = row[:], 0
        for i, d in enumerate(item, 1):
            row[i] = min(last[i] + 1, row[i - 1] + 1, last[i - 1] + (c != d))
        best = min(best, row[-1])
    return best


def test_bit_parallel_distance_matches_the_table():
    pick = random.Random(4)
    for _ in range(300):
        item, text = ("".join(pick.choices("abc", k=pick.randint(1, n))) for n in (12, 40))
        masks = {c: sum(1 << i for i, d in enumerate(item) if c == d) for c in item}
        assert nearest(masks, len(item), text) == distance(item, text)


def test_items_are_found_up_to_the_error_budget(spark):
    items = {k: prose(500 + k, 30) for k in range(6)} | {6: "short", 7: None}
    texts = {k: f"{prose(k, 50)} {items[k].upper() if k % 2 else items[k]} {prose(50 + k, 50)}" for k in range(6)}
    texts |= {10: f"a {items[0][:80]}#q{items[0][83:]} b", 11: prose(77, 300), 12: "Very, short!", 14: "shorter", 13: items[1][: len(items[1]) // 2]}
    found = {(r["doc_id"], r["item_id"]): r["distance"] for r in contaminated(
        frame(spark, texts), spark.createDataFrame(list(items.items()), "item_id long, text string"), block_chars=400).collect()}
    assert found.pop((10, 0)) in (1, 2, 3)
    # A short item counts only as a whole word.
    assert found == {(k, k): 0 for k in range(6)} | {(12, 6): 0}


def test_contamination_of_odd_rows(spark, odd, none):
    items = spark.createDataFrame([(1, prose(2, 120)[200:400]), (1, prose(2, 120)[200:400])], "item_id long, text string")
    assert [tuple(r) for r in contaminated(odd, items).collect()] == [(9, 1, 0)]
    assert contaminated(none, items).collect() == [] and contaminated(odd, items.where("false")).collect() == []
