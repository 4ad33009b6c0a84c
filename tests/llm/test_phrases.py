"""Phrases and their filters against plain counting."""

import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tablewise.llm import phrases, queries


def plain_phrases(rows, least=10, keep=2000):
    """The same result by counting every phrase as text."""
    words, longest = defaultdict(Counter), 3
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^ \t]+", piece)
            for size in range(1, longest + 1):
                words[lang or "und"].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    result = set()
    for lang, f in words.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        absorbed = {p[i : i + 2] for p, c in candidates.items() if len(p) == 3 for i in (0, 1) if 100 * c >= 50 * f[p[i : i + 2]]}
        scored = []
        for p, a in candidates.items():
            if p not in absorbed:
                score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:keep]):
            result.add((lang, rank + 1, phrase.decode(), -a, l, r, n, -score))
    return result


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_phrases_equal_plain_counting(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{tables}/documents.parquet").select("text", "lang").collect()
    got = [tuple(r) for r in queries.common_phrases(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_phrases(rows)


def test_many_blocks_and_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "PART", 50)
    texts = [
        ("New York,new\tyork! NEW  YORK\vnew york city ÄÖ ÄÖ", "en"), ("a b a b a b a b", None), (None, "en"), ("", None), (" . ", "de"),
        ("日本 語\x00x 日本 語\x00x\n日本 語\x00x", "ja"), ("one two three " * 3000, "en"), ("x" * 100_000 + " y", "en"),
    ]
    table = spark.createDataFrame([(i, *t, 0, "") for i, t in enumerate(texts * 4)], "doc_id long, text string, lang string, n int, phrase string")
    assert {tuple(r) for r in phrases.find_phrases(table, keep=5).collect()} == plain_phrases(texts * 4, keep=5)
    assert phrases.find_phrases(table.limit(0)).collect() == []


@pytest.mark.parametrize("bits", [1, 7, 21, 32])
def test_packed_phrases_come_back_from_the_filter(bits):
    rng = np.random.default_rng(bits)
    high, low = rng.integers(0, 2**bits, 5000, dtype=np.uint64), rng.integers(0, 2 ** (2 * bits) - 1, 5000, dtype=np.uint64, endpoint=True)
    quotients, remainders = phrases.permuted(high, low, bits)
    assert quotients.max() < 2**bits
    back = phrases.permuted(quotients, remainders, bits, back=True)
    assert (back[0] == high).all() and (back[1] == low).all()
    half = [phrases.merged(quotients[s], remainders[s], np.ones(2500, dtype=np.int64)) for s in (slice(0, 2500), slice(2500, 5000))]
    both = phrases.merged(*phrases.unpacked(pd.DataFrame([phrases.packed_filter(*h) for h in half])))
    expected = Counter(zip(quotients.tolist(), remainders.tolist()))
    assert dict(zip(zip(both[0].tolist(), both[1].tolist()), both[2].tolist())) == expected
