"""Document-level operators against brute force, on small made-up rows."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cohortlens.llm.lines import drop_repeated_lines, edits_within
from cohortlens.llm.quality import fit_posteriors, keep_good, quality_report
from cohortlens.llm.simhash import drop_near_duplicates, near_duplicate_groups, text_fingerprint

SCHEMA = "doc_id long, text string, row string, doc string, n int"


def frame(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "r", "d", 1) for i, t in rows], SCHEMA)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def components(fps):
    group = {n: n for n in range(len(fps))}
    for a, b in combinations(range(len(fps)), 2):
        if (fps[a] ^ fps[b]).bit_count() <= 2 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {n: low if g == high else g for n, g in group.items()}
    return group


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ("One two THREE four", "a b", "É è a\u00a0b c\td", "", None, "x " * 70):
        assert text_fingerprint(text and text.encode()) == plain_fingerprint(text)


def test_near_duplicate_groups_match_all_pairs(spark):
    draw = random.Random(3)
    words = [f"w{n}" for n in range(400)]
    texts = []
    for _ in range(12):
        base = [draw.choice(words) for _ in range(300)]
        for _ in range(6):
            copy = list(base)
            copy[draw.randrange(300)] = "changed"
            texts.append(" ".join(copy))
    texts += ["", None, "", texts[0], "short"]
    rows = list(enumerate(texts))
    got = {r.doc_id: r for r in near_duplicate_groups(frame(spark, rows)).collect()}
    fps = [plain_fingerprint(t) for t in texts]
    assert {i: r.component_id for i, r in got.items()} == components(fps)
    assert all(r.fingerprint == f"{fps[i]:016x}" for i, r in got.items())
    kept = drop_near_duplicates(frame(spark, rows + rows[:5]))
    assert kept.columns == ["doc_id", "text", "row", "doc", "n"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(components(fps).values()))


def test_documents_without_id_are_grouped_too(spark):
    docs = frame(spark, [(None, "a b c d"), (None, "a b c d"), (7, "e f g h")])
    assert sorted((r.doc_id is None, r.component_id) for r in near_duplicate_groups(docs).collect() if r.doc_id) == [(False, 7)]
    assert drop_near_duplicates(docs).count() == 2


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_banded_distance_matches_the_full_table():
    draw = random.Random(5)
    for _ in range(3000):
        a = "".join(draw.choice("ab") for _ in range(draw.randint(0, 9)))
        b = "".join(draw.choice("ab") for _ in range(draw.randint(0, 9)))
        for limit in (1, 2, 3):
            assert edits_within(a, b, limit) == (plain_distance(a, b) <= limit)


def one_edit(line, draw):
    at = draw.randrange(len(line))
    return draw.choice([line[:at] + line[at + 1 :], line[:at] + "#" + line[at:], line[:at] + "#" + line[at + 1 :]])


@pytest.mark.parametrize("shared", [3, 90])  # 90 lines share a half: too many to pair
def test_repeated_lines_match_all_pairs(spark, shared):
    draw = random.Random(shared)
    start = "a common beginning of many lines "
    lines = [start + "".join(draw.choice("xyz ") for _ in range(30)) + "." for _ in range(shared)]
    lines += [one_edit(draw.choice(lines), draw) for _ in range(25)] + ["short", "short", " " * 30]
    rows = [(n, "\n".join(draw.choice(lines) for _ in range(4))) for n in range(60)] + [(90, None), (91, "")]
    expected, seen = {}, []
    for n, text in rows:
        keep = []
        for line in (text or "").split("\n"):
            if len(line) < 20 or not line.strip() or not any(plain_distance(line, s) <= 1 for s in seen if abs(len(s) - len(line)) < 2):
                keep.append(line)
            if len(line) >= 20 and line.strip():
                seen.append(line)
        expected[n] = None if text is None else "\n".join(keep)
    got = drop_repeated_lines(frame(spark, rows)).select("row.*")
    assert {r.doc_id: r.text for r in got.collect()} == expected


def test_quality_counts_and_verdicts(spark):
    draw = random.Random(4)
    word = lambda: draw.choice(["the", "of", *("".join(draw.choice("aeiourstln") for _ in range(6)) for _ in range(5))])
    good = [" ".join(word() for _ in range(90)) for _ in range(40)]
    junk = ["the&&& of%%% " + " ".join(f"w{k}$$$" for k in range(80))] * 3
    rows = list(enumerate([*good, *junk, "", None, "a b a b a b\nx\nx\n \n "]))
    report = {r.doc_id: r for r in quality_report(frame(spark, rows)).collect()}
    assert [report[n].kept for n in range(45)] == [True] * 40 + [False] * 5
    last = report[45]
    assert (last.n_words, last.word_chars, last.n_symbols, last.n_dup_lines, last.n_repeat_words) == (8, 8, 0, 1, 6)
    assert last.base_failed and not last.kept
    assert {r.doc_id for r in keep_good(frame(spark, rows)).collect()} == set(range(40))
    assert np.isfinite(fit_posteriors({})).all()


def test_distinct_words_count_over_the_whole_text(spark):
    draw = random.Random(6)
    varied = " ".join(f"word{n}" for n in range(500))
    poor = " ".join(draw.choice("abcdefghijklmnopqrst") for _ in range(9500))
    report = quality_report(frame(spark, [(1, f"{varied} {poor}"), (2, f"{varied} " * 20)])).collect()
    assert {r.doc_id: r.against_few_distinct_words for r in report} == {1: True, 2: False}


def test_empty_tables(spark):
    none = frame(spark, [])
    for result in (near_duplicate_groups(none), drop_near_duplicates(none), drop_repeated_lines(none), quality_report(none), keep_good(none)):
        assert result.count() == 0
