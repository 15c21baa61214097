import random
from hashlib import sha256

from pyspark.sql import functions as F

from tests.llm.corpus import ODD, documents
from tradelens.llm import merkle


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, **changed):
    values = [changed.get(name, row[name]) for name in merkle.FIELDS]
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(digests):
    """(root, siblings with their sides per leaf) of a binary tree, pair by pair."""
    paths, level, at = [[] for _ in digests], list(digests), list(range(len(digests)))
    while len(level) > 1:
        for path, i in zip(paths, at):
            path.append((level[i - 1] if i % 2 else "", "" if i % 2 else "".join(level[i + 1:i + 2])))
        level, at = [h(*level[i:i + 2]) for i in range(0, len(level), 2)], [i // 2 for i in at]
    return level[0], paths


def expected(rows, tampered=lambda row: {}):
    groups = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append((row["doc_id"] is not None, row["doc_id"] or 0, leaf(row), row))
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([x[2] for x in sorted(groups[lang], key=lambda x: x[:3])]) for lang in langs}
    root, tops = tree([trees[lang][0] for lang in langs])
    found = []
    for lang, top in zip(langs, tops):
        for (_, _, digest, row), path in zip(sorted(groups[lang], key=lambda x: x[:3]), trees[lang][1]):
            folded = leaf(row, **tampered(row))
            for before, after in path + top:
                folded = h(before, folded, after)
            found.append((row["doc_id"], digest, trees[lang][0], root, tuple(path + top), folded))
    return sorted(found, key=str)


def result(frame):
    return sorted(((r[0], r[1], r[2], r[3], tuple(tuple(s) for s in r[4]), r[5]) for r in frame.collect()), key=str)


def test_proofs_equal_a_plain_tree_of_every_size(spark):
    rng = random.Random(5)
    sizes = {None: 1, "": 2, "en": 4200, "de": 64, "fr": 65, "ñ": 130, "z": 7}  # a deep tree, full and nearly full subtrees
    rows, ids = [], rng.sample(range(10_000), sum(sizes.values()))
    for lang, size in sizes.items():
        rows += [(ids.pop(), f"text {rng.random()} ñ", lang, rng.choice(["web", None]), rng.choice([1, None, 20])) for _ in range(size)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int")
    changed = {"n_chars": F.when(F.col("doc_id") % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    plain = expected(table.collect(), lambda r: {"n_chars": r["n_chars"] + 1} if r["doc_id"] % 7 == 0 and r["n_chars"] else {})
    found = result(merkle.manifest(table, changed))
    assert found == plain
    # A changed row misses the root, every other one reaches it.
    broken = {r[0] for r in found if r[5] != r[3]}
    assert broken == {r[0] for r in rows if r[0] % 7 == 0 and r[4] is not None} and broken


def test_odd_rows_single_rows_and_no_rows(spark):
    table = documents(spark, ODD)
    assert result(merkle.manifest(table)) == expected(table.collect())
    one = documents(spark, [(1, "alone")])
    only = merkle.manifest(one).collect()[0]
    assert only.leaf == only.subroot == only.root == only.folded_root and only.path == []
    assert merkle.manifest(one.where("false")).count() == 0


def test_every_change_of_a_field_is_exposed(spark):
    table = documents(spark, [(i, f"text {i}") for i in range(9)])
    for name, value in {"text": F.lit("other"), "source": F.lit(None), "lang": F.lit("EN"), "n_chars": F.lit(0), "doc_id": F.lit(77)}.items():
        assert merkle.manifest(table, {name: value}).where("folded_root = root").count() == 0
