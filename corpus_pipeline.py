"""From raw documents to packed training sequences.

``run`` sends the ``documents`` table through all stages.  Every stage's
result is written to the shared folder and read back, so a lost executor never
costs more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import stored
from starloom.llm.mixing import mix_documents
from starloom.llm.near_duplicates import near_duplicates
from starloom.llm.packing import pack_documents
from starloom.llm.personal_data import mask_personal_data
from starloom.llm.quality_rules import good_documents
from starloom.sources.tables import table_path


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are not prose, and documents that fail the quality rules."""
    return good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    surplus = near_duplicates(docs).where("not kept").select("doc_id").distinct().hint("merge")
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents until every source has its share of the words."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("clean_lines", clean_lines),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mask_identifiers", mask_identifiers),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
