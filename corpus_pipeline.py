"""From raw documents to a training corpus of token ids, in five stages.

Each stage reads the table that the stage before it wrote.  All but the last
return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waterledger.llm.decontamination import drop_contaminated
from waterledger.llm.language_mix import keep_written
from waterledger.llm.near_duplicates import keep_first
from waterledger.llm.source_mix import mix_texts
from waterledger.llm.token_archive import archive_documents
from waterledger.sources.tables import table_path
from waterledger.sources.workspace import Workspace


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language."""
    return keep_written(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_first(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its target asks for."""
    return mix_texts(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Archive the corpus as token ids, and list what the archive holds."""
    return archive_documents(docs)


STAGES = [
    ("language", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source mix", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    work = Workspace.for_job(spark, "llm/pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        docs = work.write(stage(spark, docs, sf_dir), f"stage_{number}")
    return docs
