from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tillroll.llm.divergence import audit_sources, source_audit, source_differences, term_shares

DOCS = "doc_id long, text string, lang string, source string, value int"


def by_hand(rows, min_docs, top_terms):
    uses, docs_with = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        uses[lang or "", source or ""].update(words)
        docs_with[lang or ""].update(set(words))
    out = set()
    for lang in docs_with:
        kept = [w for w, n in docs_with[lang].items() if n >= min_docs]
        own = {s: c for (at, s), c in uses.items() if at == lang}

        def shares(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + 1_000_000_000 * (count[w] + 5) // (total + 5 * len(kept)) for w in kept}

        usual = shares(sum(own.values(), Counter()))
        by_source = {s: shares(c) for s, c in own.items()}
        for s, p in by_source.items():
            pairs = sorted((-sum(abs(p[w] - q[w]) for w in kept), o.encode()) for o, q in by_source.items() if o != s)
            out |= {(lang, s, "pair", o.decode(), -v, i) for i, (v, o) in enumerate(pairs, 1)}
            terms = sorted((usual[w] - p[w], w.encode()) for w in kept if own[s][w] and p[w] > usual[w])
            out |= {(lang, s, "term", w.decode(), -v, i) for i, (v, w) in enumerate(terms[:top_terms], 1)}
    return out


def odd_rows():
    rng = random.Random(3)
    words = ["Straße", "the", "The", "ÉTÉ", "été", "a1b", "x-y", "日本", "of", "and"] + [f"w{chr(97 + i)}" for i in range(26)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(30))), rng.choice(["en", "de", None]), f"s{rng.randrange(9)}", 1) for i in range(400)]
    rows += [(None, None, "en", None, 1), (1, "", "en", "only", 1), (2, "12 34", "xx", "a", 1), (2, "rare", "xx", "b", 1), (3, "The " * 50_000, "en", "s1", 1)]
    return rows + rows[:5]


def test_audit_equals_brute_force(spark):
    rows = odd_rows()
    docs = spark.createDataFrame(rows, DOCS)
    got = [tuple(r) for r in audit_sources(docs, min_docs=20, top_terms=7).collect()]
    assert len(got) == len(set(got)) and set(got) == by_hand(rows, 20, 7)
    assert audit_sources(docs.limit(0)).count() == 0


def test_cells_of_any_size_give_the_same_sums(spark):
    shares, groups = term_shares(spark.createDataFrame(odd_rows(), DOCS), 20)
    # Which source of a pair comes first depends on the blocks.
    found = [{(r.lang, *sorted([r.a, r.b]), r.value) for r in source_differences(shares, groups, *sizes).collect()} for sizes in ((32, 50_000), (2, 5), (1, 1))]
    assert found[0] == found[1] == found[2] and len(found[0]) > 50


def test_audit_of_a_folder_has_the_promised_columns(spark, small_dir):
    got = source_audit(spark, small_dir)
    assert got.dtypes == [("lang", "string"), ("source", "string"), ("part", "string"), ("item", "string"), ("value", "bigint"), ("rank", "int")]
    assert got.where("part = 'pair'").count() > 0
