"""Deduplication operators against brute force on small rows."""

import hashlib
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from comanda.llm import exact_dedup, simhash, suffix_dedup
from comanda.llm.components import connected_components

SCHEMA = "doc_id long, text string, name string, __text string"


@pytest.fixture
def table(spark, scratch):
    """Writes rows of (doc_id, text) as a table with two more columns, one of a clashing name."""
    made = iter(range(100))

    def write(rows):
        path = f"{scratch}/docs-{next(made)}"
        spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA).write.parquet(path)
        return spark.read.parquet(path)

    return write


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


def test_components_follow_chains_and_ignore_direction(spark):
    links = [(i, i + 1) for i in range(40)] + [(60, 50), (60, 55), (7, 7), (None, 3), (60, 50)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {50: 50, 55: 50, 60: 50}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("digest", [F.xxhash64, lambda c: F.octet_length(c) % 3])
def test_block_names_identify_texts_even_when_digests_collide(spark, digest):
    texts = ["", "a", "aaaa", "aaab", "aaaaaaaab", "aaaaaaaaa", "aaaaaaaab", "baaaaaaaa", "é" * 9, "é" * 9, "a" * 33, "a" * 32]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc long, content string")
    found = exact_dedup.text_identity(rows, block_bytes=4, digest=digest).collect()
    names = {r.doc: (r.blocks, r.name) for r in found}
    assert len(found) == len(texts)
    for i, a in enumerate(texts):
        for j, b in enumerate(texts):
            assert (names[i] == names[j]) == (a == b)


def test_exact_copies_keep_the_longest_then_smallest_key(table):
    rows = [(5, "a b"), (2, "ab"), (3, "a  b"), (4, "a\tb "), (7, None), (6, ""), (8, " "), (9, "q"), (9, "q"), (None, "q"), (1, "x" * 9000), (0, "x" * 9000)]
    docs = table(rows)
    kept = sorted(((r.doc_id, r.text) for r in exact_dedup.distinct_documents(docs).collect()))
    assert kept == [(0, "x" * 9000), (3, "a  b"), (8, " "), (9, "q")]
    assert exact_dedup.distinct_documents(docs).columns == docs.columns
    sizes = exact_dedup.duplicate_groups(docs).groupBy("keep").agg(F.first("group_size").alias("n")).collect()
    assert {r.keep: r.n for r in sizes} == {3: 4, 8: 3, 9: 3, 0: 2}
    assert exact_dedup.distinct_documents(table([])).count() == 0


def plain_fingerprint(text):
    tokens = [t for t in text.encode().lower().split()]
    runs = [b" ".join(tokens[i:i + 3]) for i in range(max(1, len(tokens) - 2))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition():
    for text in ["", "One", "a b", "A b\tc  d", "É é Ü a b", words(1, 300), "x " * 50]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("crowded", [1, 64])
def test_links_connect_all_fingerprints_two_bits_apart(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(200):
        prints.append(rng.choice(prints) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    prints = sorted({p - (p >> 63 << 64) for p in prints})
    lowest = {p: p for p in prints}

    def root(p):
        while lowest[p] != p:
            p = lowest[p]
        return p

    for a in prints:
        for b in prints:
            if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2:
                lowest[max(root(a), root(b))] = min(root(a), root(b))
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fp long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == {p: root(p) for p in prints}


def test_one_row_of_each_near_duplicate_group_stays(table):
    text = words(1, 400)
    docs = table([(3, text), (2, text + " "), (2, text), (9, words(2, 50)), (None, None), (11, ""), (12, text.upper())])
    assert sorted(r.doc_id for r in simhash.one_of_each_group(docs).collect()) == [2, 9, 11]
    assert simhash.one_of_each_group(table([])).count() == 0


def covered(texts):
    """Kept bytes, removed bytes and runs per text, by looking at every string."""
    seen, found = set(), []
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - 99):
            string = text[i:i + 100]
            if string in seen:
                gone[i:i + 100] = [True] * 100
            seen.add(string)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        found.append((bytes(b for b, g in zip(text, gone) if not g), sum(gone), runs))
    return found


@pytest.mark.parametrize("crowded", [1, 20_000])
def test_repeated_strings_are_removed_as_by_brute_force(table, monkeypatch, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    a, b, c = words(1, 80), words(2, 60), words(3, 15)
    rows = [
        (7, a), (1, b + a), (2, b[:150] + "é" + a[60:300]), (3, "z" * 350), (4, "zz" * 60), (5, None), (6, ""),
        (8, c), (9, c + b + c), (10, a), (10, a), (11, "ab" * 120), (12, a[:99]), (13, "\0" * 130),
    ]
    docs = table(rows)
    order = sorted(rows, key=lambda r: r[0])
    want = covered([(t or "").encode() for _, t in order])
    left = suffix_dedup.without_repeats(docs).collect()
    got = sorted((bytes(r.kept), r.n_removed, r.n_spans) for r in left)
    assert got == sorted(want)
    assert suffix_dedup.without_repeats(table([])).count() == 0
