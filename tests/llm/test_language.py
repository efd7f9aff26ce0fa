from pyspark.sql import functions as F

from coinpulse.llm.language import UNDETERMINED, held_out, identify_language, train_network
from tests.llm.texts import ODD, documents, words

# Invented languages, told apart by their letters.
LETTERS = {"aa": "abcdefghij", "kk": "klmnopqrst", "mx": "aekoqtuéñz"}


def test_held_out_texts_are_recognised(spark):
    rows = [(i, " ".join(words(i, 5 + i % 60, LETTERS[lang])), lang) for i, lang in enumerate(list(LETTERS) * 80)]
    docs = documents(spark, rows).withColumn("held_out", held_out(F.col("doc_id")))
    network = train_network(docs.where("not held_out"))
    found = identify_language(docs.where("held_out"), network, extra=("lang",)).toPandas()
    assert len(found) > 30 and (found.lang == found.lang_pred).mean() > 0.95
    assert found.score.between(0, 1).all()

    odd = identify_language(documents(spark, ODD), network).toPandas()
    assert len(odd) == len(ODD)
    assert (odd.set_index("doc_id").lang_pred[[1, 2, 3]] == UNDETERMINED).all()
    assert odd.set_index("doc_id").lang_pred[5] in LETTERS
    assert identify_language(documents(spark, []), network).count() == 0


def test_without_labels_every_text_is_undetermined(spark):
    docs = documents(spark, [(1, "some text"), (2, None)])
    assert {r.lang_pred for r in identify_language(docs, train_network(docs)).collect()} == {UNDETERMINED}
