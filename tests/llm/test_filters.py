from __future__ import annotations

import numpy as np
import pytest

from sensorlake.llm.contamination import MAX_EDITS, drop_leaks, leaks
from sensorlake.llm.licenses import common_licenses, license_matches
from sensorlake.llm.personal import pattern_spans, personal_spans, redact, train as train_field
from sensorlake.llm.toxicity import drop_toxic, score, train


def prose(seed: int, words: int) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 3000, words)]


def test_leaked_items(spark):
    item, short = prose(1, 40), prose(2, 4)
    changed = [*item[:10], "new", *item[10:20], *item[21:30], "other", *item[31:]]
    texts = {
        1: prose(3, 500) + item + prose(4, 50), 2: changed, 3: prose(5, 900), 4: item[:25] + prose(6, 50),
        5: prose(7, 9) + short, 6: short[:3], 7: [],
    }
    docs = spark.createDataFrame([(k, " ".join(v), "-") for k, v in texts.items()] + [(8, None, "-")], "doc_id long, text string, leaked string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (3, None), (4, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in leaks(docs, benchmark).collect()}
    assert found == {(1, 1): 0, (2, 1): 3, (5, 2): 0}
    kept = drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 4, 6, 7, 8}
    assert leaks(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("size", [15, 40, 60, 100])
def test_recall_of_copies_with_the_most_edits(spark, size):
    random, texts = np.random.default_rng(size), []
    items = [prose(1000 * size + i, size) for i in range(200)]
    for i, item in enumerate(items):
        copy = list(item)
        for _ in range(int(size * MAX_EDITS)):
            at = int(random.integers(len(copy)))
            copy[at : at + int(random.integers(2))] = ["new"] * int(random.integers(2))
        texts.append(" ".join([*prose(i, 70), *copy, *prose(7000 + i, 70)]))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(4)
    found = leaks(docs, spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string"))
    rows = found.collect()
    assert all(r.doc_id == r.item_id for r in rows)
    assert len(rows) >= 0.97 * len(items)


def least_changes(item: list[str], text: list[str]) -> int:
    """Fewest words to insert, remove or replace to turn the item into some part of the text."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item):
        before, row = row, [i + 1]
        for j, other in enumerate(text):
            row.append(min(before[j] + (word != other), before[j + 1] + 1, row[j] + 1))
    return min(row)


def test_leaks_equal_brute_force(spark):
    random = np.random.default_rng(4)
    items = [prose(i, int(n)) for i, n in enumerate(random.integers(3, 25, 12))]
    texts = []
    for i in range(60):
        text = prose(100 + i, int(random.integers(0, 40)))
        for item in random.choice(12, 2):
            copy = [x if random.random() > 0.15 else "new" for x in items[item]]
            text += copy + prose(200 + i, int(random.integers(0, 9)))
        texts.append(text)
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    expected = {}
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            if (changes := least_changes(item, text)) <= int(len(item) * MAX_EDITS):
                expected[i, j] = changes
    assert {(r.doc_id, r.item_id): r.edits for r in leaks(docs, benchmark).collect()} == expected
    assert {r.doc_id for r in drop_leaks(docs, benchmark).collect()} == {*range(60)} - {i for i, _ in expected}


def test_rows_without_a_key_are_judged_by_their_own_text(spark):
    item = " ".join(prose(1, 20))
    docs = spark.createDataFrame([(None, item), (None, "clean"), (1, item), (1, "clean too"), (2, None)], "doc_id long, text string")
    kept = drop_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(r.text or "" for r in kept.collect()) == ["", "clean", "clean too"]


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults mark the toxic texts.
    random = np.random.default_rng(9)
    rows = []
    for i in range(1500):
        toxic = int(random.random() < 0.3)
        text = prose(i + 10, 60)
        for _ in range(3 * toxic):
            text.insert(int(random.integers(60)), str(random.choice(["dolt", "twerp", "oaf"])))
        rows.append((i, " ".join(text), toxic))
    data = spark.createDataFrame(rows, "key long, text string, label int")
    model = train(data.where("key < 1000"))
    scored = data.where("key >= 1000").select("label", score("text", model).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == (r.label == 1) for r in scored]) > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("oaf " * 100_000,)], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(score("text", model)).collect())
    assert drop_toxic(odd, model).columns == ["text"]
    assert odd.select(score("text", train(data.limit(0)))).distinct().collect()[0][0] == 0.5


def test_personal_data(spark):
    # Addresses and numbers are made up for the test.
    text = "é ann.lee@mail.example.com 10.0.0.1 300.1.1.1 or 4111 1111 1111 1111, +1 (212) 555-0100. @x a@b"
    found = [(k, text[a:b]) for k, a, b in pattern_spans(text)]
    assert found == [(0, "ann.lee@mail.example.com"), (1, "10.0.0.1"), (2, "4111 1111 1111 1111"), (3, "+1 (212) 555-0100")]
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "clean 12 text"), (5, "1" * 200_000)], "doc_id long, text string")
    model = train_field(docs)
    spans = {r.doc_id: r.found for r in docs.select("doc_id", personal_spans("text", model).alias("found")).collect()}
    assert len(spans[1].base) == 4 and {tuple(x) for x in spans[1].base} <= {tuple(x) for x in spans[1].spans}
    assert all(not spans[i].spans for i in (2, 3, 4, 5))
    clean = {r.doc_id: r.text for r in redact(docs, model).collect()}
    assert clean[1].startswith("é [EMAIL] [IP] ") and "555" not in clean[1]
    assert (clean[2], clean[3], clean[4]) == (None, "", "clean 12 text")


def test_license_notices(spark):
    texts = [None, "", "license", "x y. Released under the MIT License. z", "RELEASED under the mit license", "released the license under MIT"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.license, r.start_word) for r in license_matches(docs).collect()}
    assert found == {(3, "MIT", 2), (4, "MIT", 0)}


def test_license_texts_and_usual_notices(spark):
    # Holders and projects are made up for the test.
    full = {name: max(x, key=len) for name, x in common_licenses().items() if len(max(x, key=len)) > 400}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0"} <= set(full)
    texts = [(x, " ".join(["Copyright 2020 Some Holder", *prose(1, 30), text.replace("copyright holder", "Some Company"), *prose(2, 30)])) for x, text in full.items()]
    texts += [
        ("MIT", "The tool is licensed under the MIT License and comes with no promise."),
        ("BSD-3-Clause", "Distributed under the BSD 3-Clause License, see the file beside it."),
        ("LGPL-2.1", "It is released under the GNU Lesser General Public License version 2.1 or later"),
        ("ISC", "// SPDX-License-Identifier: ISC and then code"),
        (None, "The driver needs a license, and the public may use the software of the library in general."),
    ]
    docs = spark.createDataFrame([(i, x) for i, (_, x) in enumerate(texts)], "doc_id long, text string")
    found = sorted((r.doc_id, r.license) for r in license_matches(docs).collect())
    assert found == [(i, x) for i, (x, _) in enumerate(texts) if x]


def test_repeated_names_and_numbers_without_country_code(spark):
    # Addresses and numbers are made up for the test; most numbers and names stand for nothing personal.
    text = "Write to ann.lee@mail.example.com or +1 (212) 555-0100. On the site ann.lee is ann.lee, and (212) 555-0100 is her desk; part 7735550199."
    other = "bo@mail.example.com sells (773) 555-0{0:03d} and 773555{0:04d}, bo does."
    docs = spark.createDataFrame([(text,)] + [(other.format(i % 1000),) for i in range(20_000)], "text string")
    clean = docs.limit(1).select("text").transform(lambda x: redact(x, train_field(docs))).first()[0]
    assert clean == "Write to [EMAIL] or [PHONE]. On the site [EMAIL] is [EMAIL], and ([PHONE] is her desk; part 7735550199."


def test_order_numbers_beside_a_card_stay(spark):
    # Made-up numbers; the second one fails the cards' checksum.
    text = "card 4111 1111 1111 1111, order 9807915762804490, again 4111111111111111"
    docs = spark.createDataFrame([(text,)] * 50, "text string")
    assert redact(docs.limit(1), train_field(docs)).first()[0] == "card [CARD], order 9807915762804490, again [CARD]"
