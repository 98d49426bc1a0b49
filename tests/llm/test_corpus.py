"""Filters, counts, mixing, packing and scores against plain Python on small rows."""

import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from comanda.llm import lm_scoring, mixing, packing, quality_rules, token_counts, url_filter
from comanda.llm.bpe import default_vocabulary, encoder
from comanda.llm.rows import ROW, with_row_id

SCHEMA = "doc_id long, text string, source string, n_words string"
ODD = [
    "", " ", "a  b \n c", "don't  stop\n\n  now", "a \u0085 b", "<|endoftext|> hi", "日本 語 😀 a", "tab\t x \x1c y", "x " * 40,
    "The cat and the dog. " * 12, "# # # a b c d e f g h", "one line of five words\none line of five words\nend",
]


@pytest.fixture
def docs(spark, scratch):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "x") for i, t in enumerate([*ODD, None])]
    spark.createDataFrame(rows + rows[-2:], SCHEMA).write.parquet(f"{scratch}/docs")
    return spark.read.parquet(f"{scratch}/docs")


@pytest.fixture
def empty(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/empty")
    return spark.read.parquet(f"{scratch}/empty")


def reference_ids(text):
    return Tokenizer.from_file(default_vocabulary()).encode(text, add_special_tokens=False)


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [l for l in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", l)]
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered),
    )


def test_text_counts(docs):
    for r in quality_rules.text_counts(docs.drop("n_words")).collect():
        assert tuple(r[c] for c in quality_rules.COUNTS) == plain_counts(r.text), r.text


def test_only_good_documents_stay(docs, empty):
    prose = quality_rules.good_documents(docs)
    assert prose.columns == docs.columns
    assert all(r.text and r.n_words == "x" for r in prose.collect())
    assert quality_rules.good_documents(empty).count() == 0


def test_ids_equal_those_of_the_published_tokenizer():
    ids, at = encoder(default_vocabulary()).encode(ODD)
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [reference_ids(t).ids for t in ODD]


@pytest.mark.parametrize("open_windows", [1, 4])
def test_packing_round_trip(docs, empty, open_windows):
    pieces = packing.pack_documents(docs, default_vocabulary(), window=16, open_windows=open_windows).collect()
    fill, known = {}, {i: [*reference_ids(t or "").ids, 0] for i, t in enumerate([*ODD, None])}
    length = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == fill.get(p.sequence_id, 0)
        fill[p.sequence_id] = p.offset + p.length
        ids = np.array(known[p.doc_id][p.start:p.start + p.length], "<u4")
        assert (ids.tobytes(), len(known[p.doc_id])) == (p.ids, p.doc_tokens)
        length[p.doc_id] += p.length
    copies = Counter(r.doc_id for r in docs.collect())
    assert length == {i: len(ids) * copies[i] for i, ids in known.items()}
    assert max(fill.values()) <= 16 and sum(n < 16 for n in fill.values()) <= 1
    assert packing.pack_documents(empty, default_vocabulary()).count() == 0


def test_packed_corpus_has_the_checksum_of_every_piece(spark, scratch, docs):
    docs.write.parquet(f"{scratch}/documents.parquet")
    known = {i: [*reference_ids(t or "").ids, 0] for i, t in enumerate([*ODD, None])}
    pieces = packing.packed_corpus(spark, scratch).collect()
    assert len(pieces) >= docs.count()
    for p in pieces:
        ids = np.array(known[p.doc_id][p.start:p.start + p.length], "<u4")
        assert (zlib.crc32(ids.tobytes()), len(ids)) == (p.ids_crc32, p.length)


def test_field_tokens_follow_the_offsets_of_one_encoding(docs, empty):
    found = {}
    for r in token_counts.field_tokens(docs.dropDuplicates(["doc_id"]), default_vocabulary(), ["source", "text"], separator=" ").collect():
        found[r.doc_id, r.section] = r.n_tokens, r.n_crossing
    for r in docs.collect():
        first = f"{r.source or ''} "
        spans = reference_ids(f"{first}{r.text or ''} ").offsets
        begun = sum(a < len(first) for a, _ in spans)
        crossing = sum(a < len(first) < b for a, b in spans)
        assert found[r.doc_id, "source"] == (begun, crossing)
        assert found[r.doc_id, "text"] == (len(spans) - begun, 0)
    assert token_counts.field_tokens(empty, default_vocabulary(), ["text"]).count() == 0


def test_seats_go_to_the_highest_quotients(spark):
    rng = random.Random(1)
    votes = [rng.randint(1, 500) for _ in range(12)] + [0]
    for seats in (0, 1, 7, 40, 1000):
        want = [0] * len(votes)
        for _ in range(seats):
            best = max(range(len(votes)), key=lambda i: (votes[i] / (2 * want[i] + 1), -i))
            want[best] += 1
        cells = spark.createDataFrame([(i, float(v)) for i, v in enumerate(votes)], "cell long, votes double")
        assert [r.seats for r in mixing.apportion(cells, seats).orderBy("cell").collect()] == want


def test_mix_meets_its_targets(spark, scratch, empty):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 400), f"s{min(i % 9, 3)}" if i % 7 else None, "") for i in range(700)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/mix")
    docs = spark.read.parquet(f"{scratch}/mix")
    options = {"weights": (5, 2, 1), "share": 1.5, "shard_words": 20_000}
    first, again = (sorted(mixing.mix(docs, **options).collect()) for _ in range(2))
    assert first == again and len(first) == 700
    assert all(0 <= r.taken <= 2 * r["size"] for r in first)
    taken, target = Counter(), {}
    for r in first:
        taken[r.target] += r.taken
        target[r.target] = r.source_size
    assert abs(sum(target) - 1.5 * sum(r["size"] for r in first)) < 1
    for t, size in target.items():
        assert t <= 2 * size and abs(taken[t] - t) < 64 * (size / 20_000 + 1)
    assert mixing.mix(empty, **options).count() == 0
    # The same documents in other places of a table cut differently.
    spark.createDataFrame(rows[::-1], SCHEMA).repartition(5).write.parquet(f"{scratch}/moved")
    moved = spark.read.parquet(f"{scratch}/moved")

    def words_taken(table):
        ids = with_row_id(table.select("doc_id"))
        return sorted((r.doc_id, r.taken) for r in ids.join(mixing.mix(table, **options), ROW).collect())

    assert words_taken(docs) == words_taken(moved)


def test_long_documents_are_packed_in_linear_time():
    packer = packing.Packer(1024, 16, 0)
    ids = np.arange(20_000_000, dtype="<u4").tobytes()
    began = time.process_time()
    packer.add("long", 0, 20_000_000, ids)
    assert time.process_time() - began < 5
    assert b"".join(p[6] for p in packer.done) + b"".join(p[6] for ps in packer.pieces.values() for p in ps) == ids


def test_url_rules_and_aliases(spark):
    urls = [
        ("http://Example.com/en/1?x", "example.com", "/en/1", "example.com/en/", "block"),
        ("http://www.example.com/en/1", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("https://a.net/fr/2#top", "a.net", "/fr/2", "net/fr/", "block"),
        ("https://b.org/x", "b.org", "/x", None, "block"),
        ("https://c.org/x", "c.org", "/x", None, "allow"),
        ("https://d.org/x", "d.org", "/x", None, "block"),
        ("http://planet/es/", "planet", "/es/", None, "allow"),
        ("no address", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    html = {
        "https://b.org/x": '<link rel="canonical" href="http://a.net/fr/9">',
        "https://d.org/x": '<link rel="canonical" href="http://a.net/es/">',
        "https://c.org/x": '<meta http-equiv="refresh" content="0; url=/y">',
    }
    pages = spark.createDataFrame([(u[0], html.get(u[0])) for u in urls], "url string, html string")
    links = url_filter.page_links(pages)
    assert ("c.org/x", "c.org/y") in [tuple(r) for r in links.collect()]
    found = url_filter.judge_urls(pages, links).collect()
    key = lambda r: str(r[0])
    assert sorted(((r.url, r.host, r.path, r.rule, r.verdict) for r in found), key=key) == sorted(urls, key=key)


def test_scores_beat_word_counts_on_held_out_texts(spark, scratch, empty):
    rng = random.Random(3)
    # Made-up sentences in which every other word depends on the one before.
    pairs = {"red": "apple", "green": "leaf", "blue": "sea", "old": "house"}
    rows = [(i, " ".join(w for a in rng.choices(list(pairs), k=40) for w in (a, pairs[a])), "", "") for i in range(400)]
    rows += [(900, None, "", ""), (901, "never seen words", "", "")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/lm")
    docs = spark.read.parquet(f"{scratch}/lm")
    found = lm_scoring.score_texts(docs, docs.doc_id % 4 == 1).collect()
    assert len(found) == 402
    held_out = [r for r in found if r.held_out and r.n_tokens > 5]
    assert sum(r.score for r in held_out) > 0.75 * sum(r.base_score for r in held_out)
    train = [lm_scoring.tokens(t) for i, t, *_ in rows if i % 4 != 1]
    counts = Counter(w for t in train for w in t)
    assert {r.train_tokens for r in found} == {sum(counts.values())}
    base = lambda t: sum(math.log10((counts[w] + 1) / (sum(counts.values()) + len(counts) + 1)) for w in lm_scoring.tokens(t))
    assert np.allclose(sorted(r.base_score for r in found), sorted(base(t) for _, t, *_ in rows))
    assert lm_scoring.score_texts(empty, empty.doc_id % 7 == 2).count() == 0
