"""From raw documents to a training mix, in five stages.

Toxic documents go, then those in no known language, then all but one of each
group of near duplicates, then documents that hold benchmark passages; the
rest are mixed by source. Every stage's result is written as Parquet and read
again as the next one's documents, so a lost executor never sends work back
past the last table.

Stages name documents by doc_id: rows that share one stay or go together, and
rows without one always stay. The last stage returns for each document how
often the mix takes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm import contamination, languages, mixing, simhash, toxicity
from lakeworks.session import scratch_dir

#: Up to this number, rejected ids are sent to every task (16 MB); beyond it they are joined by shuffle.
SMALL = 2_000_000

#: A text is in no known language if it takes so many bits more than its plain bytes; short texts never do.
FOREIGN_BITS = 1000


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among the rejected ones."""
    path = scratch_dir(docs.sparkSession, "rejected")
    rejected.select("doc_id").write.parquet(path)
    rejected = docs.sparkSession.read.parquet(path)
    return docs.join(F.broadcast(rejected) if rejected.count() <= SMALL else rejected, "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    model = toxicity.fit(toxicity.sample(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return _without(docs, toxicity.score(docs, model).where(F.col("score") >= toxicity.CUT))


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without a letter go, and those that every learned language makes
    longer than their plain bytes, such as other scripts and encoded data. Short
    or mixed ones stay. If no language can be learned, only letters count."""
    trees = languages.fit(languages.sample(docs))
    if not trees.languages:
        return _without(docs, docs.where(~languages.has_letters()))
    found = languages.predict(docs, trees)
    return _without(docs, found.where((F.col("lang_pred") == languages.UNKNOWN) | (F.col("excess") > FOREIGN_BITS)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group the document with the smallest doc_id stays."""
    return _without(docs, simhash.near_duplicates(docs, shingle=3, distance=3).where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    found = contamination.find_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return _without(docs, found.where(F.size("spans") > 0))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
