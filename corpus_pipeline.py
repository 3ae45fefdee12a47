"""Turn raw documents into packed training sequences.

Rejects text of poor quality, keeps one document of each group of near duplicates, drops
documents that hold benchmark passages, replaces personal data and packs what is left. Each stage
takes the documents that the one before kept, and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from augur.llm import jaccard, packing, pseudonyms, quality, winnowing
from augur.llm.frames import stored
from augur.sources.tables import read_table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity under trusted text is usual for their language."""
    judged = quality.judge_documents(docs, quality.trusted_keys(spark, sf_dir))
    return docs.join(judged.where("not accepted").select("doc_id").distinct(), "doc_id", "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest key of each group; of rows that repeat a key, one stays.

    Documents without a key can't be told apart, so all of them stay.
    """
    keyed = docs.where("doc_id is not null")
    copies = jaccard.similar_documents(keyed).where("component_id <> doc_id").select("doc_id").distinct()
    kept = keyed.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return kept.union(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    found = winnowing.find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data and their new length."""
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return (pseudonyms.pseudonymise(docs, pseudonyms.pseudonym_key(spark))
            .withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(length)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each on the written result of the last."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
