import random
import re
from itertools import combinations

import xxhash

from tests.llm.corpus import ODD, documents
from tradelens.llm import simhash
from tradelens.operators.components import component_labels


def slow_fingerprint(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] if len(words) >= 3 else [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_brute_force(values, radius):
    """Least member of each value's group, by comparing all pairs."""
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(values, 2):
            if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= radius and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ["", "a", "A b", "a B c", "É x\x0by\x1cz q w", " ".join(map(str, range(300))), "no no no no no no"]:
        assert simhash.fingerprint(text) == slow_fingerprint(text)


def test_masks_cover_every_pair_of_bits():
    masks = simhash.covering_masks(2)
    assert len(masks) == 7
    for a, b in combinations(range(64), 2):
        assert any(not mask >> a & 1 and not mask >> b & 1 for mask in masks)


def test_links_connect_what_brute_force_connects(spark):
    rng = random.Random(4)
    values = set()
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 9)):
            values.add(value - (1 << 64) if value >> 63 else value)
            for _ in range(rng.randint(1, 3)):
                value ^= 1 << rng.randrange(64)
    fps = spark.createDataFrame([(v,) for v in values], "fp bigint")
    found = {r.node: r.label for r in component_labels(simhash.fingerprint_links(fps)).collect()}
    expected = groups_by_brute_force(sorted(values), 2)
    assert {v: found.get(v, v) for v in values} == expected


def test_groups_of_copies_and_odd_rows(spark):
    words = [f"w{i}" for i in range(400)]
    near = words[:200] + ["changed"] + words[201:]
    rows = ODD + [(10, " ".join(words)), (11, " ".join(words).upper()), (12, " ".join(near)), (13, " ".join(reversed(words)))]
    found = {}
    for row in simhash.near_duplicates(documents(spark, rows)).collect():
        found.setdefault(row.doc_id, []).append(row)
    assert {i: len(r) for i, r in found.items()} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 2, 6: 1, None: 1, 10: 1, 11: 1, 12: 1, 13: 1}
    assert [found[i][0].component_id for i in (1, 2, 3)] == [1, 1, 1]
    assert found[1][0].fingerprint == "0" * 16
    assert found[11][0].component_id == 10 and found[13][0].component_id == 13
    distance = (int(found[12][0].fingerprint, 16) ^ int(found[10][0].fingerprint, 16)).bit_count()
    assert found[12][0].component_id == (10 if distance <= 2 else 12)
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_one_row_of_each_group_stays(spark):
    copied, own = " ".join(f"word{i}" for i in range(60)), " ".join(f"other{i}" for i in range(60))
    rows = [(1, copied), (1, copied), (2, copied), (2, own), (3, own), (None, own), (None, "no id but a text"), (4, None), (5, ""), (5, "")]
    table = documents(spark, rows)
    kept = simhash.without_near_duplicates(table)
    assert kept.columns == table.columns
    # Document 2 has two texts: one repeats document 1, the other is the first of its own group.
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(1, copied), (2, own), (None, "no id but a text"), (4, None)], key=str)
    assert simhash.without_near_duplicates(documents(spark, [])).count() == 0
