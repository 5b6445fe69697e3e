from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillroll.llm import phrases
from tillroll.llm.phrases import document_collocations, frequent_prefixes, mine_collocations


def by_hand(rows, least, top, percent=100):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {q[i : i + k] for q in found for k in range(2, len(q)) for i in range(len(q) - k + 1) if 100 * found[q] >= percent * f[q[i : i + k]]}
        rows = []
        for p, a in found.items():
            if p not in hidden:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i, p.decode(), -a, left, right, totals[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)}
    return out


def odd_rows():
    rng = random.Random(8)
    words = ["New", "new", "York", "york", "ÉTÉ", "à", "la", "-", "(x)", "日本"] + [f"w{i}" for i in range(12)]
    rows = []
    for i in range(500):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n"]) for _ in range(rng.randrange(60)))
        rows.append((i, text + " a common phrase of six words" * rng.randrange(2), rng.choice(["en", "fr", None])))
    return rows + [(None, None, "en"), (1, "", None), (2, "x " * 30_000, "fr"), (3, "...", "xx")] + rows[:5]


@pytest.mark.parametrize("options", [{}, {"broadcast_words": 0}])
def test_collocations_equal_brute_force(spark, options, monkeypatch):
    rows = odd_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, word int")
    got = [tuple(r) for r in mine_collocations(docs, least=20, top=150, **options).collect()]
    assert len(got) == len(set(got)) and set(got) == by_hand(rows, 20, 150)
    assert mine_collocations(docs.limit(0)).count() == 0


def test_pairs_in_no_task_of_their_own_are_counted_alike(spark, monkeypatch):
    monkeypatch.setattr(phrases, "ROUTE_SUFFIXES", 5000)
    monkeypatch.setattr(phrases, "HOT_PART", 0.2)
    rows = odd_rows() + [(i, f"one pair w{i % 7} w{i % 3} " * 200, "en") for i in range(100)]
    got = mine_collocations(spark.createDataFrame(rows, "doc_id long, text string, lang string"), least=50, top=90, covered_percent=80).collect()
    assert {tuple(r) for r in got} == by_hand(rows, 50, 90, 80)


def test_sorting_finds_all_frequent_prefixes():
    rng = np.random.default_rng(2)
    suffixes = rng.integers(0, 5, (3000, 4)).astype(np.uint32)
    suffixes[np.logical_or.accumulate(suffixes == 0, axis=1)] = 0
    uses = rng.integers(1, 4, 3000)
    expected = Counter()
    for row, n in zip(suffixes.tolist(), uses.tolist(), strict=True):
        for k in range(2, 5):
            if row[k - 1]:
                expected[tuple(row[:k])] += n
    for least in (1, 40):
        got = {tuple(suffixes[r, :k].tolist()): int(n) for k, rows, counts in frequent_prefixes(suffixes, uses, least) for r, n in zip(rows, counts, strict=True)}
        assert got == {p: n for p, n in expected.items() if n >= least}
    assert list(frequent_prefixes(suffixes[:0], uses[:0], 1)) == []


def test_collocations_of_a_folder_have_the_promised_columns(spark, small_dir):
    got = document_collocations(spark, small_dir)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"] and {t for _, t in got.dtypes} == {"string", "bigint"}
