from __future__ import annotations

import random

from sensorlake.llm.runs import periodic_runs, runs, text_runs


def brute_force(words, repeats, least):
    found = []
    for period in range(1, len(words) // 2 + 1):
        end = period
        while end < len(words):
            start = end - period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            part = words[start:end]
            smaller = any(part[d:] == part[:-d] for d in range(1, period))
            if len(part) >= max(least, repeats * period) and not smaller:
                found.append((start, len(part), period))
            end += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force():
    rng = random.Random(3)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(0, 70))]
        if rng.random() < 0.5 and len(words) > 10:
            a, p = rng.randrange(len(words)), rng.randint(1, 8)
            words[a:] = [words[a + i % min(p, len(words) - a)] for i in range(len(words) - a)]
        repeats, least = rng.choice([(2, 2), (2, 5), (3, 6), (3, 24)])
        expected = brute_force(words, repeats, least)
        assert runs(words, repeats, least) == expected
        # The texts' parts without any repeated phrase are skipped.
        assert text_runs(" ".join(map(str, words)).encode(), repeats, least)[0] == expected


def test_collapsed_text_keeps_one_period():
    period = [f"w{i}" for i in range(9)]
    text = " ".join(["before", *period * 4, "w0", "after  all"])
    found, collapsed = text_runs(text.encode())
    assert found == [(1, 37, 9)]
    assert collapsed.decode() == " ".join(["before", *period, "after", "all"])


def test_long_periods_in_a_long_text():
    words = [str(i % 4000) for i in range(13000)]
    assert text_runs(" ".join(words).encode())[0] == [(0, 13000, 4000)]


def test_odd_texts(spark):
    rows = [(1, None, "x"), (1, "", "x"), (None, " \t\n ", None), (2, "é a " * 24, "x"), (2, "é a " * 24, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, Runs string").selectExpr("*", "1 as collapsed", "2 as `a.b`")
    found = periodic_runs(df)
    assert found.columns == ["doc_id", "text", "a.b", "runs", "collapsed"]
    result = sorted((r.collapsed, [tuple(x) for x in r.runs]) for r in found.collect())
    # A no-break space belongs to its word.
    assert result == [("", [])] * 3 + [("é a", [(0, 24, 1)])] * 2
    assert periodic_runs(df.limit(0)).count() == 0
