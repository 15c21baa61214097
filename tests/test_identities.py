"""Companies recognised behind mistyped names. All names are made up for the tests."""

import itertools
import random

from tradelens.operators import identities as ids


def one_letter_apart(a, b):
    """Brute force: one letter (no digit) replaced, dropped, added or swapped with its neighbour."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b) + 1:
        return any(a[:i] + a[i + 1:] == b and not a[i].isdigit() for i in range(len(a)))
    if len(a) != len(b) or a == b:
        return False
    at = [i for i in range(len(a)) if a[i] != b[i]]
    if len(at) == 1:
        return not a[at[0]].isdigit() and not b[at[0]].isdigit()
    return len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]] and not (a[at[0]] + a[at[1]]).isdigit()


def test_pairs_equal_brute_force(spark):
    rng = random.Random(5)
    names = sorted({"".join(rng.choice("ABÑ") for _ in range(rng.randint(0, 6))) for _ in range(250)})
    got = {frozenset(r) for r in ids.one_letter_pairs(spark.createDataFrame([(n,) for n in names], "s string")).collect()}
    assert got == {frozenset(p) for p in itertools.combinations(names, 2) if one_letter_apart(*p) and all(p)}


def identity_of(spark, rows):
    return {r.importer: r.identity for r in ids.identities(spark.createDataFrame(rows, "importer string, rows bigint")).collect()}


def test_variants_and_errors_share_an_identity(spark):
    main = "VINOS DEL ZAFIRO SA DE CV"
    same = ["Vinos del Zafiro S.A. de C.V.", "VINOS  DEL ZAFIRO SA DE CV ", "VINOS DEL ZAFRIO SA DE CV", "VINOS DEL ZZAFIRO SA DE CV",
            "VINOS DEL ZAFIR SA DE CV", "VINOS DEL ZAFIRA SA DE CV"]
    others = ["VINOS DEL ZAFIRO SC", "", " ", ".", "ABC SA", "ABD SA", "BODEGAS 21 SA DE CV", "BODEGAS 22 SA DE CV", "BODEGAS 2 SA DE CV"]
    got = identity_of(spark, [(main, 9)] + [(n, 2) for n in same + others])
    assert all(got[n] == main for n in [main, *same])
    assert got[""] == got[" "] == got["."] == ""  # names without letters are one
    assert all(got[n] == n for n in others if n not in (" ", "."))


def test_two_words_in_use_tell_companies_apart(spark):
    kinds = ("CAVAS", "BODEGAS", "LICORES", "GRUPO")
    names = [f"{k} DEL {w} SA DE CV" for k in kinds for w in ("NORTE", "CORTE")]
    got = identity_of(spark, [(n, 3) for n in names] + [("CAVAS DEL NORTW SA DE CV", 1)])
    assert all(got[n] == n for n in names)
    assert got["CAVAS DEL NORTW SA DE CV"] == "CAVAS DEL NORTE SA DE CV"


def test_quality_on_planted_errors(spark, small_dir):
    from tradelens.sources.tables import lines

    for seed in (1, 2):
        quality = ids.identity_quality(ids.importer_names(lines(spark, small_dir)), seed).first()
        assert quality.altered >= 20 and quality.recall >= 0.9 and quality.precision >= 0.95


def test_no_importers(spark):
    empty = spark.createDataFrame([], "importer string, rows bigint")
    assert ids.identities(empty).count() == 0
    assert tuple(ids.identity_quality(empty).first()) == (0, None, None)
