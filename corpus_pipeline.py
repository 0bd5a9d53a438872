"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quirelake.llm import packing, queries
from quirelake.llm.jaccard_join import cluster_by_jaccard
from quirelake.llm.line_dedup import LineIndex
from quirelake.llm.pseudonyms import pseudonymize
from quirelake.llm.stages import deduplicate_by_component, rewrite_text, run_stages
from quirelake.sources.inputs import repartition_small_scan


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality score threshold. Keep all if there are no labels."""
    model = queries.train_quality_model(spark, docs, sf_dir)
    return docs.filter(model.score("text") >= queries.MIN_QUALITY)


def drop_frequent_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in at least ten documents, and drop documents left blank as a result.

    Documents that were already null or blank pass through unchanged.
    """
    index = LineIndex.empty(spark).insert(docs)
    should_keep = (F.size("dropped") == 0) | F.col("text").rlike(r"\S")
    return rewrite_text(docs, lambda df: index.clean(df).filter(should_keep))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a Jaccard threshold of 0.8 on five-word shingles.

    Keeps the first document per cluster. Documents with no words or no ID pass through unclustered.
    """
    return deduplicate_by_component(
        docs, cluster_by_jaccard(docs, shingle_words=5, threshold=0.8)
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. No rows are dropped, and null text stays null."""
    return rewrite_text(
        docs, lambda df: pseudonymize(df, queries.get_pseudonym_key(spark))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed chunk, with token IDs and position. Empty text yields one token."""
    return packing.pack(
        queries.tokenize_documents(repartition_small_scan(docs)),
        queries.SEQUENCE_LENGTH,
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", drop_frequent_lines),
    ("jaccard_join", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    return run_stages(STAGES, queries.read_table(spark, sf_dir, "documents"), sf_dir)
