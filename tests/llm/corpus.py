"""Small document tables for the tests of the corpus operators."""

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, "
          # Further columns whose names the operators use themselves.
          "score double, spans string, component_id bigint, place int, line int, block int, owner string, length int")


def documents(spark, rows, lang="en", source="web"):
    """A documents table from (doc_id, text) pairs, with extra columns that clash with the operators' own names."""
    return spark.createDataFrame(
        [(i, text, lang, source, None if text is None else len(text), 0.5, "x", 7, 1, 2, 3, "y", 4) for i, text in rows], SCHEMA)


#: Null, empty, blank and very long texts, a repeated row and a null id.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one two three four five six seven eight nine ten eleven " * 3000),
       (5, "the same words here"), (5, "the same words here"), (None, "a text without an id"), (6, "x" * 60_000)]
