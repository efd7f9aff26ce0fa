import corpus_pipeline
from tests.llm.texts import ODD, documents, words

# Invented languages, told apart by their letters.
LETTERS = {"aa": "abcdefghij", "kk": "klmnopqrst"}


def test_stages_keep_the_columns_and_their_decisions_take_effect(spark, tmp_path):
    rows = [(100 + i, " ".join(words(i, 50, LETTERS[lang])), lang if i % 4 else None, f"s{i % 3}") for i, lang in enumerate(["aa", "kk"] * 60)]
    rows += [(1000 + i, rows[0][1] + " end", "aa", "s0") for i in range(5)]  # near copies
    rows += [(2000, "mail jo@mail.example.org " + rows[1][1], "kk", "s1")]  # a made-up address
    docs = documents(spark, [*rows, *ODD]).selectExpr("*", "1 AS score", "2 AS lang_pred", "3 AS _copy", "4 AS whole", "5 AS id")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = found[name] = spark.read.parquet(f"{tmp_path}/{name}")
    columns = spark.read.parquet(f"{tmp_path}/documents.parquet").columns
    assert all(found[name].columns == columns for name, _ in corpus_pipeline.STAGES[:-1])
    ids = {name: [r[0] for r in rows.select("doc_id").collect()] for name, rows in found.items()}
    assert set(range(100, 220)) <= set(ids["identify languages"]) and not {1, 2, 3} & set(ids["identify languages"])
    assert found["identify languages"].where("lang is null").count() == 0
    assert not set(range(1000, 1005)) & set(ids["drop near duplicates"]) and set(range(100, 220)) <= set(ids["drop near duplicates"])
    assert not found["mask personal data"].where("text like '%example.org%'").count()
    assert len(ids["pack batches"]) == len(ids["mix sources"])


def test_one_row_of_each_class_stays_whatever_the_ids(spark):
    texts = [" ".join(words(i, 50)) for i in range(4)]
    rows = [(7, texts[0]), (7, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (9, texts[2]), (8, texts[2]), (7, texts[3])]
    left = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), "").collect()
    assert sorted((texts.index(r.text), r.doc_id) for r in left) == [(0, 7), (1, None), (2, 8), (3, 7)]


def test_an_empty_table_passes_through(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
