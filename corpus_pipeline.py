"""From raw documents to packed training sequences, as stages that each read what the last one wrote.

Run it with ``run(spark, folder)``, where ``folder`` holds documents.parquet.  Every stage is a
function of (spark, docs, folder); all but the last return rows of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import language, mixing, packing, repeats, simhash
from strata.session import new_run_folder
from strata.sources.inputs import read_input
from strata.tables import materialize


#: Documents that Python tasks take at once.
BATCH = 1000


def in_small_batches(spark: SparkSession) -> None:
    """Hand whole texts to Python tasks in batches of at most ``BATCH``, from now on in this session.

    Batches of the default 10,000 texts, held by Spark and by Python, are most of a task's memory.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH:
        spark.conf.set(name, str(BATCH))


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told: texts that are null or hold no letter.

    Without labelled documents no language can be learned, and every text with a letter stays.
    """
    in_small_batches(spark)
    model = language.train(docs.select("doc_id", "text", "lang"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.with_language(docs, model, predicted="_found", score="_sure")
    return found.where(F.col("_found") != language.UNDETERMINED).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group: that with the smallest id, or any if none has an id.

    Rows are told apart by a key of their own, so different texts stay even if they share an id or have none.
    """
    in_small_batches(spark)
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), new_run_folder(spark, "one-of-each") + "/rows")
    groups = simhash.near_duplicates(rows, "_row").select("_row", "component_id")
    first = F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first.alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document already holds; documents that this empties go."""
    in_small_batches(spark)
    return repeats.without_repeats(docs).where("text <> ''")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources so that sources are seen more evenly; every document stays."""
    return mixing.mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences; one row per piece of a document."""
    in_small_batches(spark)
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("language", keep_identified),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents in ``folder``."""
    target = new_run_folder(spark, "corpus-pipeline")
    docs = read_input(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, folder), f"{target}/{i}")
    return docs
