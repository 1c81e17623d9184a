"""Operators on documents against brute force over small invented texts, odd rows included."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civiclake.llm import decontamination, near_duplicates, privacy, quality, repeats, scoring, sharding
from civiclake.llm.text import Texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile("[^\x20\x09-\x0d]+")


def invented(seed: int, count: int) -> list[tuple]:
    """Made-up documents: random words, copies, near copies, shared passages, and rows with NULLs."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    passage = " ".join(rng.choice(words) for _ in range(90))
    rows = []
    for i in range(count):
        text = " ".join(rng.choice(words) for _ in range(rng.choice([3, 40, 200])))
        if i % 7 == 1:
            text = rows[-1][1]
        elif i % 7 == 3:
            tokens = (rows[-2][1] or "").split(" ")
            tokens[len(tokens) // 2] = "changed"
            text = " ".join(tokens)
        elif i % 7 == 5:
            text = f"{text}\n{passage} {i}"
        rows.append((i, text, "en", f"s{i % 4}" if i % 9 else None, len(text)))
    return [*rows, (1000, None, None, "s0", None), (1001, "", None, None, 0), (None, "no id at all", None, "s1", None), (1002, " \n\t", "en", "s2", 3)]


@pytest.fixture(scope="module")
def rows():
    return invented(5, 60)


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def test_quality_measures(docs, rows):
    found = by_id(quality.with_ledger(docs))
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        again = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == expected


def test_quality_policies_only_read_bits(docs):
    ledger = quality.with_ledger(docs)
    kept = {row.doc_id for row in quality.reject_low_quality(docs).collect()}
    assert kept == {row.doc_id for row in ledger.filter(quality.passes()).collect()}
    for row in quality.ablations(ledger).collect():
        bit = 1 << list(quality.RULES).index(row.rule)
        assert row.failed == ledger.filter(F.col("failures").bitwiseAND(F.lit(bit)) != 0).count()


def test_near_duplicates(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    alike = {
        (a, b) for a in sets for b in sets
        if a != b and sets[a] and sets[b] and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])
    }
    found = by_id(near_duplicates.find_near_duplicates(docs))
    for doc_id in sets:
        assert found[doc_id].n_links == sum(a == doc_id for a, _ in alike)
    for a, b in alike:
        assert found[a].class_id == found[b].class_id
    left = [row.doc_id for row in near_duplicates.drop_near_duplicates(docs).collect()]
    assert sorted(left, key=str) == sorted((i for i in sets if found[i].class_id == i or not found[i].n_links), key=str)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 4)
    words = [f"w{i}" for i in range(300)]
    alike = [(i, " ".join([*words[:150], f"edit{i}", *words[150:]]), None, None, None) for i in range(15)]
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(alike, SCHEMA)).collect()
    assert {(row.class_id, row.n_links) for row in found} == {(0, 14)}


@pytest.mark.parametrize("segments_per_key", [repeats.KEY_SEGMENTS, 1])
def test_repeated_passages(docs, rows, monkeypatch, segments_per_key):
    """Also where keys have more segments than one index takes."""
    monkeypatch.setattr(repeats, "KEY_SEGMENTS", segments_per_key)
    texts = {doc_id: (text or "").encode() for doc_id, text, *_ in rows}
    strings = Counter(text[i : i + 400] for text in texts.values() for i in range(len(text) - 399))
    found = by_id(repeats.remove_repeats(docs))
    assert any(n > 1 for n in strings.values())
    for doc_id, text in texts.items():
        gone = set()
        for i in range(len(text) - 399):
            if strings[text[i : i + 400]] > 1:
                gone.update(range(i, i + 400))
        row = found[doc_id]
        assert bytes(row.kept) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), len(gone), sum(i - 1 not in gone for i in gone))


@pytest.mark.parametrize("size", [399, 400, 401])
def test_passages_count_from_400_bytes_on(spark, size):
    rng = random.Random(size)
    letters = lambda count: "".join(rng.choices("abcdefgh é", k=2 * count)).encode()[:count].decode(errors="replace").replace("\ufffd", "x")
    passage = letters(size)
    texts = [(1, f"{letters(300)}<{passage}>{letters(200)}"), (2, f"({passage}){letters(500)}"), (3, letters(900))]
    found = by_id(repeats.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string")))
    gone = len(passage.encode()) if size >= 400 else 0
    assert [(found[i].n_removed, found[i].n_spans) for i in (1, 2, 3)] == [(gone, gone > 0), (gone, gone > 0), (0, 0)]


def test_passage_repeated_within_one_text(spark):
    text = "made up " * 200
    row = repeats.remove_repeats(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_removed, row.n_spans) == (len(text), 1)


def test_contamination(spark, docs, rows):
    items = [(1, " ".join((rows[5][1]).split()[-40:])), (2, "ABC abc"), (3, None), (4, rows[0][1]), (None, rows[2][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    windows = {}
    for item, text in items:
        words = word.findall((text or "").lower())
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item)
    found = by_id(decontamination.find_contamination(docs, benchmark))
    for doc_id, text, *_ in rows:
        words, hit, named = word.findall((text or "").lower()), set(), set()
        for size in {len(window) for window in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    named |= windows[tuple(words[i : i + size])]
        row = found[doc_id]
        assert (row.n_words, row.n_hit, set(row["items"])) == (len(words), len(hit), named - {None})
    clean = {row.doc_id for row in decontamination.decontaminate(docs, benchmark).collect()}
    assert clean == {i for i, row in found.items() if not row.contaminated}


def test_shards_fit_their_limit(docs, rows):
    found = sharding.assign_shards(docs, 5000).collect()
    assert len(found) == len(rows)
    sizes = Counter()
    for row in found:
        sizes[row.shard] += len((row.text or "").encode())
    assert all(size <= 5000 and size == next(r.shard_bytes for r in found if r.shard == shard) for shard, size in sizes.items())
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)


def test_shard_of_one_large_document(spark):
    docs = spark.createDataFrame([(1, "x" * 900), (2, "y"), (3, "z")], "doc_id long, text string")
    assert {row.doc_id: row.shard_bytes for row in sharding.assign_shards(docs, 100).collect()}[1] == 900


def test_personal_data_by_form():
    """The addresses and numbers are made up for the test."""
    text = "é ann@mail.example.org, 10.0.0.255 or 10.0.0.256; card 4000 0000 0000 0002 call +1 (555) 010-9999."
    assert [(kind, text[a:b]) for a, b, kind in privacy.find_forms(text)] == [
        ("email", "ann@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4000 0000 0000 0002"), ("phone", "+1 (555) 010-9999")
    ]
    assert privacy.find_forms("1" * 50000 + "a" * 50000 + "@") == []


def test_words_that_disclose_an_entity_go_too(spark):
    """The name and address are made up for the test."""
    rows = [(i, f"today Zaphod z@mail.example.org wrote {i}") for i in range(5)] + [(i, f"today somebody wrote {i}") for i in range(10, 60)]
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    clean = {row.doc_id: row.text for row in privacy.sanitise(docs).collect()}
    assert clean[0] == "today  [email] wrote 0" and clean[10] == "today somebody wrote 10" and clean[None] is None


def test_disclosing_words_go_wherever_they_stand(spark):
    """The name and address are made up for the test."""
    rows = [(i, f"é Zaphod wrote today to all of us, and z@mail.example.org answered {i}; zaphod") for i in range(5)]
    rows += [(i, f"é today all of us wrote, and to somebody answered {i}") for i in range(10, 200)] + [(300, "so Zaphod left")]
    clean = {row.doc_id: row.text for row in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[0] == "é  wrote today to all of us, and [email] answered 0; "
    assert clean[300] == "so  left"


def test_copies_do_not_hide_a_disclosure(spark):
    """The name and address are made up for the test."""
    rows = [(i, f"today Zaphod z@mail.example.org wrote {i}") for i in range(5)] + [(i, f"today somebody wrote {i}") for i in range(10, 200)]
    rows += [(1000 + i, rows[0][1]) for i in range(300)]
    clean = {row.doc_id: row.text for row in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[0] == clean[1299] == "today  [email] wrote 0" and clean[10] == "today somebody wrote 10"


def test_scores(docs, rows):
    held = {i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0 for i, *_ in rows}
    tokens = {i: [*WORD.findall((text or "").lower()), None] for i, text, *_ in rows}
    counts = Counter(token for i in tokens if not held[i] for token in tokens[i])
    whole = math.log10(sum(counts.values()) + 0.1 * (len(counts) + 1))
    found = by_id(scoring.score(docs))
    for i, own in tokens.items():
        base = sum(math.log10(counts[token] + 0.1) - whole for token in own)
        assert found[i].base_score == pytest.approx(base)
        assert (found[i].held_out, found[i].n_tokens, found[i].n_known) == (held[i], len(own), sum(token in counts for token in own))
    unseen = [i for i in tokens if held[i]]
    size = sum(len((text or "").encode()) + 1 for i, text, *_ in rows if held[i])
    # Far better on unseen texts than one of the seven letters at random, and a probability in any case.
    assert 0 < -sum(found[i].score for i in unseen) < size * math.log10(7)


def test_scores_depend_on_the_order_of_words(spark):
    texts = ["red fox ran off " * 5] * 40 + ["fox red off ran " * 5]
    found = by_id(scoring.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert found[40].base_score == pytest.approx(found[0].base_score)
    assert found[40].score < found[0].score - 1


def test_scores_follow_the_decisions_of_each_text():
    texts = ["Some words, some more", "", "é", "words words", "Some words, some more"]
    data, bounds = scoring.coded(Texts(pa.array(texts)))
    code = scoring.Code(np.bincount(data, minlength=256))
    rng = np.random.default_rng(1)
    levels = rng.integers(0, scoring.LEVELS, 256 * 256 + scoring.LONG_CONTEXTS * 256 + scoring.WORD_SLOTS).astype(np.uint8)
    model = scoring.Model(code, levels)
    model.costs = np.log10(rng.uniform(0.1, 0.9, len(model.costs))).astype(np.float32)
    together = model.scores(data, bounds)
    for text, found in zip(texts, together, strict=True):
        alone = scoring.coded(Texts(pa.array([text])))
        places, length = model.combinations(*alone)
        assert len(places) == sum(length) == sum(code.length[byte] for byte in [*text.lower().encode(), scoring.END])
        assert found == pytest.approx(sum(float(model.costs[place]) for place in places))
