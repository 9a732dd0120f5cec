import random
import re

import pytest
import xxhash

from presswork.llm import queries, simhash
from presswork.operators import components
from tests.llm.helpers import documents, groups_of

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def within(values, distance):
    return [(a, b) for a in values for b in values if b < a and ((a ^ b) & (2**64 - 1)).bit_count() <= distance]


def check_groups(rows, texts):
    prints = {i: plain_simhash(t) for i, t in texts.items()}
    near = [(a, b) for a in prints for b in prints if b < a and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = groups_of(near, prints)
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in rows} == {
        i: (prints[i], want[i]) for i in prints}


def test_groups_match_all_pairs(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    check_groups(queries.near_duplicate_groups(spark, sf001).collect(), texts)


def test_odd_texts(spark):
    texts = {1: None, 2: "", 3: " \t\n", 4: "one", 5: "ONE", 6: "Été a b c d", 7: "été a b c d",
             8: "word " * 70_000, 9: "a b c d e"}
    rows = simhash.near_duplicates(documents(spark, list(texts.items()))).collect()
    check_groups(rows, texts)
    assert {r.component_id for r in rows if r.doc_id < 4} == {1}


def test_repeated_and_null_ids_and_clashing_columns(spark):
    rows = [(None, "a b c d e", "x"), (5, "a b c d e", "y"), (5, "a b c d e", "y"), (7, "other words here", "z")]
    got = simhash.near_duplicates(documents(spark, rows, "doc_id bigint, text string, fingerprint string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 5), (5, 5), (5, 5), (7, 7)]
    assert simhash.near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("crowded", [4096, 3])
def test_no_pair_is_missed_in_dense_clusters(spark, crowded):
    draw = random.Random(7)
    values = set()
    for _ in range(12):
        centre = draw.getrandbits(64)
        for _ in range(40):
            x = centre
            for _ in range(draw.randrange(7)):
                x ^= 1 << draw.randrange(64)
            values.add(x - (1 << 64) if x >> 63 else x)
    table = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    found = components.components(simhash.link_fingerprints(table, 4, crowded)).collect()
    roots = {r.node: r.root for r in found}
    assert {v: roots.get(v, v) for v in values} == groups_of(within(values, 4), values)


def test_masks_cover_every_difference():
    masks = simhash.covering_masks(list(range(64)), 4)
    draw = random.Random(1)
    for _ in range(5000):
        changed = sum(1 << b for b in draw.sample(range(64), 4))
        assert any(not m & changed for m in masks)


def test_long_chain_is_one_component(spark):
    chain = spark.range(1, 300).selectExpr("id AS a", "id - 1 AS b")
    assert {r.root for r in components.components(chain).collect()} == {0}
