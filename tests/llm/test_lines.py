import random

from tests.llm.corpus import ODD, documents
from tradelens.llm import lines


def within_one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_deletion_hashes_tell_variants_apart():
    for text in ["a", "abc", "aab", "é😀x" * 50]:
        hashes = lines.deletions(text).tolist()
        variants = [text[:i] + text[i + 1:] for i in range(len(text))] + [text]
        assert len(set(zip(variants, hashes))) == len(set(variants)) == len(set(hashes))


def test_a_line_goes_exactly_if_an_earlier_one_that_stays_is_within_one_edit(spark):
    rng = random.Random(5)
    stock = ["".join(rng.choice("abé") for _ in range(rng.randint(1, 9))) for _ in range(50)]
    rows = []
    for i in range(120):
        text = []
        for _ in range(rng.randint(1, 6)):
            line = list(rng.choice(stock))
            for _ in range(rng.randint(0, 2)):
                at = rng.randrange(len(line) + 1)
                line[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "😀", "c"])
            text.append("".join(line))
        rows.append((i, "\n".join(text)))
    found = {r.doc_id: (r.n_lines, r.repeated) for r in lines.line_report(documents(spark, rows)).collect()}
    seen, kept = set(), []
    for i, text in rows:
        repeated = []
        for number, line in enumerate(text.split("\n")):
            if line in seen or line and any(within_one_edit(line, other) for other in kept):
                repeated.append(number)
            elif line:
                kept.append(line)
            seen |= {line} - {""}
        assert found[i] == (text.count("\n") + 1, repeated)


def test_chains_keep_every_line_that_no_kept_one_resembles(spark):
    rows = [(i, f"numbered line {n} of a list") for i, n in enumerate((11, 12, 22, 23, 33, 34, 44))]
    assert [r.doc_id for r in lines.line_report(documents(spark, rows)).orderBy("doc_id").collect() if not r.n_repeated] == [0, 2, 4, 6]


def test_one_edit_makes_a_copy_at_every_length(spark):
    rows = [(1, "Read more\n\ncat"), (2, "Read more!\n\ncar\ncat\ncure"), (3, "Read more\n \ncut"), (4, "cup")]
    found = {r.doc_id: r.repeated for r in lines.line_report(documents(spark, rows)).collect()}
    assert found == {1: [], 2: [0, 2, 3], 3: [0, 2], 4: []}
    assert {r.doc_id: r.text for r in lines.without_repeated_lines(documents(spark, rows)).collect()} == {
        1: rows[0][1], 2: "\ncure", 4: "cup"}  # no stub of a copied text


def test_removal_keeps_columns_and_odd_rows(spark):
    line = "a line that is long enough to compare"
    table = documents(spark, ODD + [(20, f"{line}\nshort"), (21, f"{line}!\nshort\nown words of this document"), (22, line)])
    result = lines.without_repeated_lines(table)
    assert result.columns == table.columns
    texts = sorted(((r.doc_id or 0, r.text) for r in result.collect()), key=str)
    assert texts == sorted([(i or 0, t) for i, t in ODD] + [(20, f"{line}\nshort"), (21, "own words of this document")], key=str)
    assert lines.line_report(documents(spark, [])).count() == 0
