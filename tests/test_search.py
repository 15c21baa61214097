"""Searches that prune: similar descriptions and the explanation of a change, against trying everything."""

import random
from itertools import combinations, product

import pytest

from tests.lines import make_lines
from tradelens.operators import explain, overlap, rule_index


@pytest.mark.parametrize("least", ["0.8", "0.5", "1"])
def test_similar_pairs_equal_brute_force(spark, least):
    rng = random.Random(6)
    # A small vocabulary, so that many texts are made of frequent words only.
    words = [f"P{i}" for i in range(24)]
    texts = {" ".join(rng.choices(words[:rng.choice((6, 24))], k=rng.choice((1, 2, 4, 5, 9, 12, 15)))) for _ in range(500)}
    texts |= {" ".join(rng.sample(t.split(), len(t.split())) + rng.choices(words, k=rng.choice((0, 1)))) for t in rng.sample(sorted(texts), 200)}
    texts |= {"", " -- ", "VINO,TINTO", "tinto/VINO VINO", "AÑEJO 12", "ANEJO 12", "12 AÑEJO."}
    bags = {t: set("".join(c if c.isalnum() else " " for c in t).split()) for t in texts}
    expected = {(a, b, len(bags[a] & bags[b]) / len(bags[a] | bags[b])) for a, b in combinations(sorted(texts), 2)
                if bags[a] and bags[b] and len(bags[a] & bags[b]) / len(bags[a] | bags[b]) >= float(least)}
    found = [tuple(r) for r in overlap.similar_pairs(spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string"), least).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and expected


def test_frequent_words_form_no_large_groups(spark):
    # Made-up texts: six words that all of them have, and two of their own.
    texts = spark.range(3000).selectExpr("concat('BEBIDA ALCOHOLICA PREPARADA SABOR CON GAS A', id, ' B', id) text")
    assert overlap.similar_pairs(texts).count() == 0
    sized = texts.selectExpr("array('A' || text, 'B' || text, 'GAS', 'CON', 'SABOR', 'BEBIDA', 'PREPARADA', 'ALCOHOLICA', '') w", "8 n")
    for shorter in (True, False):
        keys = sized.selectExpr(f"explode({overlap._meetings(overlap.Fraction('0.8'), shorter)}) key")
        assert keys.groupBy("key").count().agg({"count": "max"}).first()[0] <= 3


@pytest.mark.parametrize("rare", [0, 4, 100])
def test_long_texts_meet_on_few_keys_and_lose_no_pair(spark, monkeypatch, rare):
    monkeypatch.setattr(overlap, "RARE", rare)
    rng = random.Random(11)
    # Made-up texts of up to 70 words, half of them frequent, and copies that lack or add some.
    texts = [[*rng.sample(range(40), n // 2), *rng.sample(range(40, 4000), n - n // 2)] for n in rng.choices(range(14, 70), k=60)]
    texts += [rng.sample(t, len(t) - rng.randint(0, len(t) // 5)) + rng.sample(range(4000, 5000), rng.randint(0, 4)) for t in texts for _ in range(3)]
    bags = {" ".join(f"L{w}" for w in t): set(t) for t in texts}
    expected = {(a, b) for a, b in combinations(sorted(bags), 2) if 5 * len(bags[a] & bags[b]) >= 4 * len(bags[a] | bags[b])}
    pairs = overlap.similar_pairs(spark.createDataFrame([(t,) for t in bags], "text string"))
    assert "BroadcastHashJoin [key" not in pairs._jdf.queryExecution().executedPlan().toString()  # keys are many, whatever the texts' size
    found = [(r.text_a, r.text_b) for r in pairs.collect()]
    assert len(found) == len(set(found)) and set(found) == expected and expected


def test_planted_cause_is_found_like_by_trying_all(spark):
    rng = random.Random(8)
    names = {"origin_country": ["ITALIA", "CHILE", "PERU", None], "customs_office": ["A", "B", "NULL"], "tariff_code": ["22060091", "22089003"],
             "importer": [f"I{i}" for i in range(40)]}
    rows = [{"year_raw": year, "fob_usd": rng.choice([10.0, 20.0, None, -5.0]), **{k: rng.choice(v) for k, v in names.items()}}
            for year in (2021, 22, 2024) for _ in range(700)]
    # Made up for the test: one importer's goods from one country through one office double the year's value.
    rows += [{"year_raw": 2022, "fob_usd": 500.0, "origin_country": "JAPON", "customs_office": "B", "tariff_code": "22089003", "importer": "I7"}] * 30
    found = {tuple(r[:5]): r for r in explain.change_explanation(make_lines(spark, rows)).collect()}
    assert found[2022, "JAPON", "B", "Destilados (22.08)", "I7"].value == 15_000
    assert not any(key[1] == "JAPON" and None in key for key in found)  # the same rows, less precisely

    def fact(r):
        category = {"22060091": "Fermentadas (22.06)", "22089003": "Destilados (22.08)"}[r["tariff_code"]]
        office = None if r["customs_office"] == "NULL" else r["customs_office"]
        return r["year_raw"] % 100 + 2000, (r["origin_country"], office, category, r["importer"]), r["fob_usd"] or 0.0

    facts = [fact(r) for r in rows]
    base = sum(v for year, _, v in facts if year == 2021)
    covered = {}
    for i, (year, key, _) in enumerate(facts):
        if year in (2021, 2022):
            for fixed in product((False, True), repeat=4):
                combination = tuple(k if f else None for k, f in zip(key, fixed))
                if any(fixed) and all(k is not None for k, f in zip(key, fixed) if f):
                    covered.setdefault(combination, []).append(i)
    widest, expected = {}, {}
    for combination, covers in covered.items():
        widest[tuple(covers)] = max(widest.get(tuple(covers), combination), combination, key=lambda c: sum(k is not None for k in c))
    for covers, combination in widest.items():
        value, before = (sum(facts[i][2] for i in covers if facts[i][0] == year) for year in (2022, 2021))
        if abs(value - before) / base * 100 >= 2:
            expected[2022, *combination] = (value, before)
    assert {k: (r.value, r.prev_value) for k, r in found.items()} == expected


def test_indexed_rules_fire_like_checking_all_in_order(spark):
    rng = random.Random(12)

    def word():
        return "".join(rng.choice("ABÑ ") for _ in range(rng.choice((1, 2, 3, 5, 7, 13))))

    rules = [(no, f"L{no}", [word() for _ in range(rng.choice((0, 1, 1, 2)))], [word() for _ in range(rng.choice((0, 0, 2)))]) for no in rng.sample(range(900), 300)]
    rules = [r for r in rules if r[2] or r[3]] + [(1000, "any", [], []), (950, "empty word", ["", "AB"], [""])]
    texts = sorted({"".join(rng.choice("ABÑ ") for _ in range(rng.choice((0, 1, 4, 9, 30)))) for _ in range(300)})
    schema = "rule_no int, label string, all_of array<string>, any_of array<string>"

    def first(text, known):
        return min(((no, label) for no, label, every, some in known if all(w in text for w in every) and (not some or any(w in text for w in some))),
                   default=(None, None))

    for known in (rules, rules[:40], []):
        table = spark.createDataFrame(known + known[:3], schema)  # some rules twice
        found = {r.text: (r.rule_no, r.label) for r in rule_index.first_rules(spark.createDataFrame([(t,) for t in texts], "text string"), table).collect()}
        assert found == {t: first(t, known) for t in texts}


def test_a_hundred_thousand_rules_label_like_few(spark):
    # Made-up rules that share their first word; each text fires exactly one of them.
    rules = spark.range(100_000).selectExpr("int(id) rule_no", "concat('L', id) label", "array('BEBIDA', concat('SABOR ', lpad(id, 6, '0'))) all_of",
                                            "cast(array() as array<string>) any_of")
    texts = spark.range(0, 200_000, 500).selectExpr("concat('BEBIDA CON SABOR ', lpad(id, 6, '0')) text")
    found = {r.text[-6:]: r.rule_no for r in rule_index.first_rules(texts, rules).collect()}
    assert found == {f"{i:06}": i if i < 100_000 else None for i in range(0, 200_000, 500)}
