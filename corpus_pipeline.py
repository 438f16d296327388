"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` contains the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last returns the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from bunkhouse.llm import jobs
from bunkhouse.llm.decontamination import drop_contaminated
from bunkhouse.llm.line_dedup import remove_copied_lines
from bunkhouse.llm.simhash import drop_near_duplicates
from bunkhouse.llm.toxicity import drop_toxic
from bunkhouse.sources.scratch import materialize


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled ones. Without labels, none are dropped."""
    return drop_toxic(docs, jobs.toxicity_model(spark, sf_dir))


def delete_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines duplicated from earlier documents and recompute ``n_chars``. Keep all rows, even if left empty."""
    return remove_copied_lines(docs, report=False).withColumn(
        "n_chars", length("text").cast("long")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster. Null and empty texts, even if emptied upstream, form one cluster."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its position in a sequence. A null or empty text yields only its end token."""
    return jobs.sequence_layout(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", delete_copied_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("decontamination", reject_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared checkpoint directory."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
