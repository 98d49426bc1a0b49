"""Source distances against a plain computation over every term and pair."""

import random
import re
from collections import Counter, defaultdict

from comanda.llm import divergence

SCHEMA = "lang string, source string, text string, term string, n string"


def plain(rows, min_documents, top):
    """Shares of all terms in all sources, compared one by one."""
    langs = defaultdict(lambda: defaultdict(list))
    for lang, source, text, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        langs[lang or ""][source or ""].append(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered))
    found = set()
    for lang, sources in langs.items():
        documents = Counter(w for texts in sources.values() for t in texts for w in set(t))
        kept = [w for w, n in documents.items() if n >= min_documents]
        counts = {s: Counter(w for t in texts for w in t if w in set(kept)) for s, texts in sources.items()}

        def shares(c):
            return {w: 1 + 10**9 * (c[w] + 5) // (sum(c.values()) + 5 * len(kept)) for w in kept}

        usual = shares(sum(counts.values(), Counter()))
        share = {s: shares(c) for s, c in counts.items()}
        for s in sources:
            pairs = sorted((-sum(abs(share[s][w] - share[o][w]) for w in kept), o.encode(), o) for o in sources if o != s)
            terms = sorted((usual[w] - share[s][w], w.encode(), w) for w in kept if counts[s][w] and share[s][w] > usual[w])
            found |= {(lang, s, "pair", o, -v, i) for i, (v, _, o) in enumerate(pairs, 1)}
            found |= {(lang, s, "term", w, -v, i) for i, (v, _, w) in enumerate(terms[:top], 1)}
    return found


def test_distances_equal_a_plain_computation(spark):
    rng = random.Random(4)
    words = ["the", "The", "É", "é", "naïve", "x1y", "日本", "don't", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [
        (rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", "", None]), " ".join(rng.choices(words, k=rng.randint(0, 12))), "own", "own")
        for _ in range(300)
    ]
    rows += [("en", "s1", "Copied text of many", "", "")] * 40 + [("en", "s2", "Copied text of many", "", "")] * 3
    rows += [("en", "rare", None, "", ""), ("xx", "alone", "too few documents", "", ""), ("xx", "also", None, "", "")]
    rows += [("en", "long", "the cat " * 50_000, "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    for min_documents, top in ((5, 50), (30, 2)):
        found = divergence.source_divergence(docs, min_documents=min_documents, top_terms=top).collect()
        assert len(found) == len(set(found))
        assert {tuple(r) for r in found} == plain(rows, min_documents, top)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_copies_are_collapsed_per_language(spark):
    rows = [("en", "a", "same", "", "")] * 5 + [("en", "b", "same", "", ""), ("de", "a", "same", "", "")]
    texts = divergence.distinct_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    found = {(t.lang, t.text): {(c.source, c.n) for c in t.copies} for t in texts}
    assert len(texts) == 2 and found == {("en", "same"): {("a", 5), ("b", 1)}, ("de", "same"): {("a", 1)}}
