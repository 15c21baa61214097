import corpus_pipeline
from tests.llm.corpus import documents


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    clean = " ".join(f"clean{i}" for i in range(80))
    shared = "this line stands in two of the documents"
    # The key is made up.
    rows = [(1, clean), (2, clean), (3, f"{shared}\nand some own words"), (4, f"{shared}\nother own words follow"), (5, "the password=abcdefgh1 leaked"),
            (6, None), (7, ""), (None, "no id but text")]
    table = documents(spark, rows)
    folder = str(tmp_path / "tables")
    table.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs, texts = table, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == table.columns
        texts[name] = {r.doc_id: r.text for r in docs.collect()}
    assert texts["toxicity"] == dict(rows)
    assert 2 not in texts["line_dedup"] and texts["line_dedup"][4] == "other own words follow"
    assert set(texts["near_dedup"]) == {1, 3, 4, 5, 6, None}  # 6 and 7 have no words
    assert texts["secrets"][5] == "the [secret] leaked"
    assert {r.n_chars for r in docs.where("doc_id = 5").collect()} == {len("the [secret] leaked")}
    packed = corpus_pipeline.run(spark, folder).collect()
    assert sorted(str(r.doc_id) for r in packed) == sorted(map(str, texts["secrets"]))


def test_stages_accept_an_empty_table(spark, tmp_path):
    folder = str(tmp_path / "tables")
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
