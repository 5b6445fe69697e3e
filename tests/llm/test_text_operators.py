"""Text operators against plain Python versions, on small made-up texts and odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.decontaminate import find_leaks, remove_leaks
from tillroll.llm.license_scan import NOTICES, RULES, SENTENCES, scan_licenses
from tillroll.llm.quality import score_quality, train_quality
from tillroll.llm.repeated_passages import remove_repeated_passages, string_ranks
from tillroll.llm.similar_documents import keep_one_of_each, link_similar, share_front
from tillroll.llm.token_count import count_tokens

ODD = [(1, None, "a"), (2, "", "a"), (3, " \n ", None), (None, "no id here", "a"), (4, "twice the same", "a"), (4, "twice the same", "a")]


def made_up(seed: int, words: int, known: int = 3000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(known)}" for _ in range(words))


def test_token_counts_equal_the_library(documents):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(3)
    texts = ["it's 'store we'RE\n\n 'll ", "a<|endoftext|>b", "x" * 30_000, " " * 5000 + "a", "日本語 １２ é ü ", "🙂 ok"]
    texts += ["".join(rng.choice("ab'sretlvmd  \n\t.,!12é日") for _ in range(rng.randrange(80))) for _ in range(500)]
    docs = documents([*[(10 + i, t, "a") for i, t in enumerate(texts)], *ODD]).withColumn("n_tokens", F.lit("old"))
    got = count_tokens(docs, path).collect()
    assert len(got) == len(texts) + len(ODD)
    assert all(r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids) for r in got)
    assert count_tokens(documents([]), path).count() == 0


def test_similar_documents_equal_brute_force(documents):
    rows = list(ODD)
    for group in range(12):
        base = made_up(group, 60 + 10 * group).split()
        for copy in range(5):
            text = list(base)
            for _ in range(copy):
                text[random.Random(group * 9 + copy).randrange(len(text))] = f"edit{group}{copy}"
            rows.append((100 * group + copy + 10, " ".join(text).title() if copy == 1 else " ".join(text), "a"))
    docs = documents(rows).withColumn("node", F.lit(1))

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(text) for _, text, _ in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    smallest = defaultdict(list)
    for (doc_id, _, _), r in zip(rows, root, strict=True):
        smallest[r] += [] if doc_id is None else [doc_id]
    expected = [(rows[i][0], len(sets[i]), min(smallest[r], default=None)) for i, r in enumerate(root)]
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in link_similar(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)

    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted({e[2] if e[1] else e[0] for e in expected}, key=str)
    assert link_similar(documents([])).count() == keep_one_of_each(documents([])).count() == 0


def test_similar_sets_always_share_their_front():
    rng = np.random.default_rng(2)
    passed = similar = 0
    for _ in range(3000):
        base = rng.choice(400, rng.integers(1, 60), replace=False).astype(np.uint64)
        other = np.unique(np.where(rng.random(len(base)) < rng.choice([0.02, 0.1, 0.8]), rng.integers(0, 400, len(base)), base)).astype(np.uint64)
        base, both = np.sort(base), len(np.intersect1d(base, other))
        # Shingles without a partner anywhere are left out of the arrays but count in the sizes.
        alone = int(rng.integers(0, 4))
        found = share_front(base, other, len(base) + alone, len(other), 80)
        if 100 * both >= 80 * (len(base) + alone + len(other) - both):
            similar += 1
            assert found
        passed += found
    assert 100 < similar <= passed < 2900


def test_one_of_each_group_stays_also_without_ids(documents):
    text, other = made_up(1, 100), made_up(2, 100)
    rows = [(None, text, "a"), (None, f"{text} end", "a"), (None, f"{text} stop", "a"), (None, other, "a"), (7, f"{other} end", "a"), (None, "", "a")]
    kept = keep_one_of_each(documents(rows)).collect()
    assert len(kept) == 3 and {r.doc_id for r in kept if r.text and r.text.startswith(other)} == {7}


def test_repeated_passages_equal_brute_force(documents):
    passage = made_up(1, 30)
    rows = [(10 + i, f"{made_up(i + 50, 25)} {passage} {made_up(i + 90, 25)}", "a") for i in range(6)]
    rows += [(30, passage + "é" + passage, "a"), (31, "ab" * 400, "a"), (5, passage[3:], "a"), *ODD]
    seen, place = {}, lambda doc_id, i: (-1 if doc_id is None else doc_id, i)
    for doc_id, text, _ in rows:
        data = (text or "").encode()
        for i in range(len(data) - 99):
            seen[data[i : i + 100]] = min(seen.get(data[i : i + 100], (10**9, 0)), place(doc_id, i))
    expected = []
    for doc_id, text, _ in rows:
        data = (text or "").encode()
        gone = {j for i in range(len(data) - 99) if seen[data[i : i + 100]] < place(doc_id, i) for j in range(i, i + 100)}
        expected.append((doc_id, len(data), len(gone), sum(j - 1 not in gone for j in gone), bytes(b for j, b in enumerate(data) if j not in gone)))
    docs = documents(rows).withColumn("runs", F.lit("mine"))
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_passages(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert remove_repeated_passages(documents([])).count() == 0


def test_strings_rank_alphabetically():
    rng = random.Random(8)
    data = bytes(rng.choice(b"ab\xff") for _ in range(300)) + b"ab" * 200
    for length in (8, 33, 100):
        strings = [data[i : i + length] for i in range(len(data) - length + 1)]
        place = {string: rank for rank, string in enumerate(sorted(set(strings)))}
        assert string_ranks(np.frombuffer(data, np.uint8), length).tolist() == [place[string] for string in strings]
    assert len(string_ranks(np.zeros(5, np.uint8), 8)) == 0


def test_reparameterised_items_are_found(documents, spark):
    item = "A train leaves Boston with 40 passengers and arrives after 7 hours with 40 bags on board at noon"
    other = "A train leaves Denver with 95 passengers and arrives after 3 hours with 95 bags on board at noon"
    broken = "A train leaves Denver with 95 passengers and arrives after 3 hours with 12 bags on board at noon"
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "too short")], "item_id long, text string")
    docs = documents([(10, f"so. {item} yes", "a"), (11, f"so. {other} yes", "a"), (12, broken, "a"), (13, made_up(4, 5000), "a"), *ODD])
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(10, 1), (11, 1)}
    assert remove_leaks(docs, items).count() == docs.count() - 2
    assert find_leaks(documents([]), items).count() == find_leaks(docs, items.limit(0)).count() == 0


def test_items_in_other_letter_case_are_found(documents, spark):
    item = "A train leaves Boston with 40 passengers for Salem and arrives there after 7 hours with Anna on board at noon"
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = documents([(10, item.lower(), "a"), (11, item.upper(), "a"), (12, item.upper().replace("40", "95"), "a"), (13, made_up(4, 500), "a")])
    assert {(r.doc_id, r.share) for r in find_leaks(docs, items).collect()} == {(10, 1.0), (11, 1.0), (12, 1.0)}


def test_one_contradiction_does_not_hide_a_copy(documents, spark):
    item = "Each child takes 3 apples from the basket and then gives 5 of them to the old man who waits outside the 3 gates of town"
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    merged = item.replace("3", "4").replace("5", "4")
    nearly = item.replace("3 gates", "9 gates")
    torn = item.replace("3 apples", "8 apples").replace("5", "6").replace("3 gates", "9 gates")
    got = {r.doc_id: r.share for r in find_leaks(documents([(10, merged, "a"), (11, nearly, "a"), (12, torn, "a")]), items).collect()}
    assert got[10] == 1.0 and 0.4 <= got[11] < 1.0 and 12 not in got


def test_items_without_a_window_are_found_whole(documents, spark):
    texts = ["What is 12 + 30?", "Anna Berta Clara Dora Emil Fritz Gustav Hanna Ida Jakob", "1 2 3 4 5 6 7 8 9 10 11", "小明有三个苹果，又买了两个。", "..."]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    # The two long ones may stand anywhere, short ones need a line or sentence of their own.
    rows = [(10 + i, f"so, {text} and more" if i in (1, 2) else f"so.\n{text}\nand more", "a") for i, text in enumerate(texts)]
    docs = documents([*rows, (20, "what is 12 + 31? Anna, Clara, Berta", "a"), (21, "WHAT IS 12 + 30", "a"), *ODD])
    assert {(r.doc_id, r.item_id, r.share) for r in find_leaks(docs, items).collect()} == {(10, 0, 1.0), (11, 1, 1.0), (12, 2, 1.0), (13, 3, 1.0), (21, 0, 1.0)}


def test_licenses_follow_their_sentences_in_order(documents):
    bsd = ["bsd-grant", "bsd-source", "bsd-binary", "bsd-no-endorsement"]
    full = ".\n".join(SENTENCES[s][0] for s in bsd)
    rows = [(10, f"Hello there.\n{full}.", "a"), (11, ". ".join(SENTENCES[s][0] for s in bsd[:3]) + ".", "a"), (12, ". ".join(SENTENCES[s][0] for s in reversed(bsd)), "a")]
    rows += [(13, "Text\nReleased under the MIT License.\nLicensed under the Apache License, Version 2.0.", "a"), *ODD]
    got = {r.doc_id: r.licenses for r in scan_licenses(documents(rows)).collect()}
    assert got == {10: ["BSD-3-Clause"], 11: ["BSD-2-Clause"], 13: ["Apache-2.0", "MIT"]}
    assert scan_licenses(documents([])).count() == 0


def test_every_notice_tag_and_text_is_found(documents):
    texts = [(spdx, f"Some words before it.\n{SENTENCES[notice][0]}.\nAnd after.") for spdx, notice, _ in NOTICES]
    texts += [(spdx, f"#!/bin/sh\n# SPDX-License-Identifier: {spdx}\n\necho a: b") for spdx, _, _ in NOTICES]
    texts += [(name, "Copyright 2026\n\n" + ".\n".join(SENTENCES[s][0] for s in ids) + "\n\nThe rest of the text.") for name, ids in RULES]
    texts += [("GPL-3.0", "// SPDX-License-Identifier: GPL-3.0-or-later\n"), ("LGPL-2.1", "SPDX-License-Identifier: LGPL-2.1-only")]
    rows = [(i, text, "a") for i, (_, text) in enumerate(texts)]
    rows += [(900, "We compare the MIT License with the GPLv3 here.", "a"), (901, "SPDX-License-Identifier: None\nof these", "a")]
    got = {r.doc_id: r.licenses for r in scan_licenses(documents(rows)).collect()}
    assert got == {i: [name] for i, (name, _) in enumerate(texts)} and len({name for name, _ in texts}) >= 30


def test_wrapped_licence_texts_are_found(documents):
    # The holders' names are made up for the test.
    mit = """MIT License

Copyright (c) 2026 Some Holder

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.
"""
    bsd = """Copyright (c) 2026, Some Holder

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    endorsement = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    isc = """Copyright (c) 2026 Some Holder
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
    gpl = """    This program is free software{0} you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation{1} either version {2} of the License, or
    (at your option) any later version.
"""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
"""
    texts = {
        "MIT": [mit, mit.replace("Holder\n\n", "Holder\n"), "".join(f" * {line}\n" for line in mit.split("\n")), mit.replace("\n", "\r\n")],
        "BSD-2-Clause": [bsd], "BSD-3-Clause": [bsd + endorsement], "ISC": [isc], "GPL-2.0": [gpl.format(";", ";", 2)], "GPL-3.0": [gpl.format(":", ",", 3)], "MPL-2.0": [mpl],
    }
    wanted = [(name, text) for name, own in texts.items() for text in own]
    rows = [(i, text, "a") for i, (_, text) in enumerate(wanted)]
    # Parts of a notice that don't follow each other are no notice.
    rows.append((99, "This program is free software: it costs nothing. Version 2.0. Public License, v. 2.0.", "a"))
    got = {r.doc_id: r.licenses for r in scan_licenses(documents(rows)).collect()}
    assert got == {i: [name] for i, (name, _) in enumerate(wanted)}


def test_quality_scores_tell_held_out_texts_apart(documents, spark):
    # Made-up junk: shouted words with exclamation marks.
    rows = [(10 + i, made_up(i, 80) if i % 3 else made_up(i, 80).upper().replace(" ", "!! "), "a") for i in range(240)]
    labels = spark.createDataFrame([(10 + i, int(i % 3 > 0)) for i in range(120)] + [(None, 1), (11, None)], "doc_id long, quality int")
    docs = documents([*rows, *ODD]).withColumn("label", F.lit(1))
    weights = train_quality(docs, labels)
    scores = {r.doc_id: r.score for r in score_quality(docs, weights).collect()}
    assert len(scores) == 240 + 5 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[10 + i] >= 0.3) == (i % 3 > 0) for i in range(120, 240))
    assert {r.score for r in score_quality(docs, train_quality(documents([]), labels)).collect()} == {0.5}


def test_digest_of_kept_bytes_is_that_of_the_text_without_repeats(documents):
    row = remove_repeated_passages(documents([(1, "short", "a")])).select(F.sha2("kept", 256).alias("h")).first()
    assert row.h == hashlib.sha256(b"short").hexdigest()


def test_short_items_count_only_where_they_fill_a_line_or_sentence(documents, spark):
    items = spark.createDataFrame([(1, "Paris"), (2, "What is 12 + 30?"), (3, None), (4, "...")], "item_id long, text string")
    texts = ["We met in Paris last spring.", "Capital:\nPARIS\nRiver: Seine", "I wonder what is 12 30 doing here", "Solve this. What is 12 + 30? Then rest.", "Is it far? paris. Yes", None, ""]
    found = find_leaks(documents([(i, t, "a") for i, t in enumerate(texts)]), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (3, 2), (4, 1)}


def test_verbatim_shares_equal_brute_force(documents, spark):
    rng = random.Random(6)
    words = [f"w{chr(97 + i)}x" for i in range(25)]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(8, 40)))) for i in range(30)]
    texts = []
    for i in range(120):
        own = rng.choice(items)[1].split()
        a, b = sorted(rng.sample(range(len(own) + 1), 2))
        texts.append(" ".join(rng.choices(words, k=rng.randrange(50)) + own[a:b] + rng.choices(words, k=rng.randrange(50))))
    texts.append(" ".join(rng.choices(words, k=100_000)) + " " + items[0][1])
    windows = lambda words: list(zip(*[words[i:] for i in range(8)]))
    inside = [set(windows(t.split())) for t in texts]
    expected = {}
    for item, text in items:
        places = windows(text.split())
        for doc, own in enumerate(inside):
            share = sum(p in own for p in places) / len(places)
            if share >= 0.4:
                expected[doc, item] = share
    got = find_leaks(documents([(i, t, "a") for i, t in enumerate(texts)]), spark.createDataFrame(items, "item_id long, text string"), broadcast_windows=100).collect()
    assert {(r.doc_id, r.item_id): r.share for r in got} == pytest.approx(expected) and len(expected) > 10
