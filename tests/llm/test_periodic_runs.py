"""Runs of repeated words, against every period tried at every place."""

import random

import numpy as np

from feedsmith.llm.periodic_runs import find_runs, periodic_runs


def runs_by_trial(words):
    out = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            stretch = words[i : j + q]
            smaller = any(all(a == b for a, b in zip(stretch, stretch[p:])) for p in range(1, q))
            if j > i and length >= max(6, 4 * q) and not smaller:
                out.append((i, length, q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    rng = random.Random(3)
    for k in range(400):
        words = [rng.choice("abcde"[: 1 + k % 5]) for _ in range(rng.randint(0, 60))]
        for _ in range(k % 4):
            period = [rng.choice(["x", "y", "Y", "é", "中文"]) for _ in range(rng.randint(1, 9))]
            at = rng.randint(0, len(words))
            words[at:at] = (period * 9)[: rng.randint(2, 6) * len(period) + rng.randint(0, 3)]
        yield rng.choice(["", " ", "\n"]) + "".join(w + rng.choice([" ", "\t\n", "  "]) for w in words).rstrip() + rng.choice(["", "\r"])


def test_runs_match_trial_of_every_period(spark):
    rows = list(enumerate(made_up_texts())) + [(1000, None), (1001, ""), (1002, " \n"), (None, "a " * 9), (7, "b " * 5)]
    rows += [(2000, "one two three " * 40_000), (2001, " ".join(map(str, range(50_000))))]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    by_text = {}
    for r in found:
        by_text.setdefault(r.doc_id, []).append((r.n_words, [tuple(x) for x in r.runs], r.collapsed))
    for doc, text in rows:
        if doc is not None and doc >= 2000:
            continue
        words = (text or "").split()
        runs = runs_by_trial(words)
        assert (len(words), runs, collapsed(words, runs)) in by_text[doc], text
    assert by_text[2000] == [(120_000, [(0, 120_000, 3)], "one two three")]
    assert by_text[2001] == [(50_000, [], rows[-1][1])]
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string, runs int")).count() == 0


def test_runs_of_words_in_few_forms():
    rng = np.random.default_rng(5)
    for n in (0, 1, 5, 6, 30, 300):
        for letters in (1, 2, 3):
            words = rng.integers(0, letters, n)
            assert [tuple(r) for r in find_runs(words).tolist()] == runs_by_trial(words.tolist())
