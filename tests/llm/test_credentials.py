import hashlib
import random
import re

from tests.llm.corpus import ODD, documents
from tradelens.llm import credentials

PATTERNS = [
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    ("access", re.compile("(AKIA[A-Z0-9]+)"), 1, 16),
    ("hex", re.compile("([0-9a-f]+)"), 1, 32),
]


def base_spans(text):
    spans = [(m.start(), k, m.end(), name) for k, (name, pattern, group, least) in enumerate(PATTERNS)
             for m in pattern.finditer(text or "") if len(m.group(group)) >= least]
    return [f"{name}:{start}:{end}" for start, _, end, name in sorted(spans)]


def test_base_findings_match_python_regular_expressions(spark):
    # All credentials here are made up for the test.
    parts = ["token", " = ", "=", ": ", "PassWord", "api_key", "abcdefgh", "AKIA", "AKIA1234567890AB", "0123456789abcdef" * 2, '"', "é", "😀",
             " ", "\n", "secret", "x/y+z==", "0" * 31]
    rng = random.Random(8)
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))) for i in range(100, 500)] + ODD
    texts = dict(rows)
    result = credentials.credential_spans(documents(spark, rows)).collect()
    assert len(result) == len(rows)
    for row in result:
        expected = base_spans(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s.startswith(n) for s in expected) for n, *_ in PATTERNS]
        assert set(expected) <= set(row.spans.split(",")) | {""}


def test_weak_parts_need_their_complement_nearby(spark):
    key = "wJalrXUtnFEMIaK7MDENGabPxRfiCYEXAMPLEKEY"  # made up
    assert len(key) == 40
    rows = [(1, f"user=alice {key} https://db.example.org/x"), (2, "see https://db.example.org/x"), (3, f"build {key} done"),
            (4, "user=alice " + "word " * 100 + key), (5, "login: bob, password=hunter2hunter2")]
    found = {r.doc_id: [s.split(":")[0] for s in r.spans.split(",") if s] for r in credentials.credential_spans(documents(spark, rows)).collect()}
    assert found == {1: ["account", "random", "endpoint"], 2: [], 3: [], 4: [], 5: ["account", "assign"]}


def test_scope_is_the_gap_between_parts(spark):
    # All credentials here are made up for the test.
    token, url = "token=" + "aB3_" * 150, "https://db.example.org/" + "x/" * 300
    rows = [(1, f"{token}\nclient_id=alice"), (2, f"client_id=alice\n{token}"), (3, f"{token}{' ' * 200}login=bob"), (4, f"{token}{' ' * 201}login=bob"),
            (5, f"{url}?user=alice&password=abcdefgh1"), (6, f"login=bob{' ' * 201}{token}")]
    found = {r.doc_id: [s.split(":")[0] for s in r.spans.split(",")] for r in credentials.credential_spans(documents(spark, rows)).collect()}
    assert found == {1: ["assign", "account"], 2: ["account", "assign"], 3: ["assign", "account"], 4: ["assign"],
                     5: ["endpoint", "account", "assign"], 6: ["assign"]}
    assert "alice" not in credentials.masked(documents(spark, rows[:1])).first().text


def test_masking_keeps_rows_columns_and_other_text(spark):
    table = documents(spark, [(1, "é password=abcdefgh1 end"), (2, "token=" + "0a" * 20 + "."), (3, None), (3, None), (4, "plain")])
    masked = credentials.masked(table)
    assert masked.columns == table.columns
    assert sorted((r.doc_id, r.text or "-") for r in masked.collect()) == [
        (1, "é [secret] end"), (2, "[secret]"), (3, "-"), (3, "-"), (4, "plain")]


def test_empty_table(spark):
    assert credentials.credential_spans(documents(spark, [])).count() == 0
