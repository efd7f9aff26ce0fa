"""Turn a table of documents into training batches, one stored stage after another.

``run(spark, source_dir)`` reads ``documents`` (and ``labels`` where a stage needs
them), writes every stage as Parquet below ``spark.checkpoint.dir`` and returns
the batches of the last one.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinpulse.llm import language, mixing, near_duplicates, packing, personal_data
from coinpulse.llm.tables import keep, lookup, read_table
from coinpulse.session import work_folder

#: Columns of documents that stages read. Others are carried along.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: A text stays if the network gives its best language at least this probability.
LEAST_LANGUAGE_SCORE = 0.4


def documents_stage(stage):
    """Give a stage's result the columns of its documents, whatever further ones are called."""

    @functools.wraps(stage)
    def run_stage(spark, docs: DataFrame, source_dir: str) -> DataFrame:
        plain = docs.toDF(*[c if c in COLUMNS else f"extra_{i}" for i, c in enumerate(docs.columns)])
        return stage(spark, plain, source_dir).select(*plain.columns).toDF(*docs.columns)

    return run_stage


@documents_stage
def identify_languages(spark, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents in no known language (or without letters) and fill missing languages in."""
    network = language.train_network(docs)
    found = language.identify_language(docs, network, extra=docs.columns)
    found = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred"))


@documents_stage
def drop_near_duplicates(spark, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate class, the one with the smallest id.

    Ids may be missing or repeated, so rows are told apart by a number stored with them.
    """
    path = work_folder(spark, "numbered")
    docs.withColumn("row_id", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    classes = near_duplicates.near_duplicate_classes(rows, "row_id").join(rows.select("row_id", "doc_id"), "row_id")
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_id"))
    kept = keep(classes.groupBy("class_id").agg(first["row_id"].alias("row_id")).select("row_id"))
    return rows.join(lookup(kept), "row_id", "left_semi")


@documents_stage
def mask_personal_data(spark, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


@documents_stage
def mix_sources(spark, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source reaches its target weight."""
    mixed = mixing.mix_sources(docs).where("mix_copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies"))))


def pack_batches(spark, docs: DataFrame, source_dir: str) -> DataFrame:
    """Length bucket and batch of every document that is left, repetitions included."""
    return packing.pack_documents(docs)


STAGES = [
    ("identify languages", identify_languages),
    ("drop near duplicates", drop_near_duplicates),
    ("mask personal data", mask_personal_data),
    ("mix sources", mix_sources),
    ("pack batches", pack_batches),
]


def run(spark, source_dir: str) -> DataFrame:
    folder = work_folder(spark, "corpus")
    docs = read_table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
