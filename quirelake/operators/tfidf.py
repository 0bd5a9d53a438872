"""Text features: tokens, hashed term counts and their TF-IDF weights."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, HashingTF, StopWordsRemover
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quirelake.functions.arrays import term_counts, remove_elements
from quirelake.operators.frames import with_frequency
from quirelake.operators.ranking import order_by_score_desc, top_k_per_group
from quirelake.sources import models
from quirelake.sources.lake import Table
from quirelake.sources.scratch import materialize_with_count

NUM_FEATURES = 2**15
PAPER_TEXT_COLUMNS = ("title", "abstract", "categories")


@cache
def default_stop_words() -> frozenset[str]:
    """Return Spark's default English stop words."""
    return frozenset(StopWordsRemover.loadDefaultStopWords("english"))


def with_tokens(
    df: DataFrame,
    columns: Sequence[str] = PAPER_TEXT_COLUMNS,
    extra_stop_words: Collection[str] = (),
) -> DataFrame:
    """Add `tokens` (lowercase ASCII words without stop words) and the stop word count `n_removed`."""
    words = F.regexp_extract_all(F.lower(F.concat_ws(" ", *columns)), F.lit(r"\w+"), 0)
    return (
        df.withColumn("_words", words)
        .withColumn(
            "tokens",
            remove_elements(
                F.col("_words"), {*default_stop_words(), *extra_stop_words}
            ),
        )
        .withColumn("n_removed", F.size("_words") - F.size("tokens"))
        .drop("_words")
    )


def with_hashed_counts(
    tokenized: DataFrame, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Add `counts`: a sparse vector with the number of `tokens` that hash to each bucket."""
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="counts", numFeatures=num_features
    )
    return hashing_tf.transform(tokenized)


def explode_sparse_vectors(
    df: DataFrame, keep_columns: Sequence[str], **vector_columns: str
) -> DataFrame:
    """Explode sparse vectors with identical indices into one row per stored entry.

    `explode_sparse_vectors(df, ["id"], weight="features")` returns the columns id, bucket and weight.
    """
    indices = F.unwrap_udt(F.col(next(iter(vector_columns.values()))))["indices"].alias(
        "bucket"
    )
    values = (
        F.unwrap_udt(F.col(column))["values"].alias(name)
        for name, column in vector_columns.items()
    )
    arrays = df.select(*keep_columns, indices, *values)
    return arrays.select(
        *keep_columns, F.inline(F.arrays_zip("bucket", *vector_columns))
    )


def explode_feature_weights(features_df: DataFrame, id_column: str) -> DataFrame:
    """Explode the non-zero entries of `features` into (id, bucket, weight) rows."""
    return explode_sparse_vectors(features_df, [id_column], weight="features").filter(
        F.col("weight") != 0
    )


@dataclass(frozen=True, eq=False)
class TfIdfModel:
    """Inverse document frequency and TF-IDF standard deviation for each hash bucket.

    With `with_std`, features are divided by the standard deviation without mean centring. This
    gives every bucket the same variance, which cancels out the IDF.
    """

    idf: np.ndarray
    std: np.ndarray
    with_std: bool = True
    extra_stop_words: Sequence[str] = ()

    @classmethod
    def fit(
        cls,
        counts_df: DataFrame,
        num_features: int = NUM_FEATURES,
        with_std: bool = True,
        extra_stop_words: Collection[str] = (),
    ) -> "TfIdfModel":
        """Fit the model on hashed `counts` in one pass, collecting at most one row per bucket.

        The stop words are only recorded, so that new text can be tokenized in the same way.
        """
        counts = F.unwrap_udt(F.col("counts"))
        # Append a sentinel bucket to every document to get the document count in the same pass.
        entries = counts_df.select(
            F.array_append(counts["indices"], num_features).alias("bucket"),
            F.array_append(counts["values"], 0.0).alias("tf"),
        ).select(F.inline(F.arrays_zip("bucket", "tf")))
        moments = entries.groupBy("bucket").agg(
            F.count("*"), F.sum("tf"), F.sum(F.col("tf") * F.col("tf"))
        )
        buckets, *bucket_stats = (
            column.to_numpy() for column in moments.toArrow().columns
        )
        dense_stats = np.zeros((3, num_features + 1))
        dense_stats[:, buckets] = bucket_stats
        n_documents, (doc_freq, tf_sum, tf_sum_squares) = (
            dense_stats[0, -1],
            dense_stats[:, :-1],
        )

        idf = np.log((n_documents + 1) / (doc_freq + 1))
        variance = (tf_sum_squares - tf_sum**2 / max(n_documents, 1)) / max(
            n_documents - 1, 1
        )
        return cls(
            idf, idf * np.sqrt(variance.clip(0)), with_std, sorted(extra_stop_words)
        )

    @property
    def num_features(self) -> int:
        """The dimension of the feature vectors."""
        return len(self.idf)

    def weigh(self, counts_df: DataFrame) -> DataFrame:
        """Apply the model's weights to `counts` and add the sparse vector column `features`."""
        scaling_factors = self.idf
        if self.with_std:
            scaling_factors = np.divide(
                self.idf, self.std, out=np.zeros_like(self.idf), where=self.std > 0
            )
        scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(scaling_factors),
            inputCol="counts",
            outputCol="features",
        )
        return scaler.transform(counts_df)

    def transform(self, papers: DataFrame) -> DataFrame:
        """Add `features` to papers, including those not seen during fitting."""
        counts_df = count_paper_terms(papers, self.num_features, self.extra_stop_words)
        return self.weigh(counts_df).select(*papers.columns, "features")

    def save(self, table: Table) -> None:
        """Save the model, with its parameters serialized as JSON."""
        parameters = {
            "num_features": self.num_features,
            "with_mean": False,
            "with_std": self.with_std,
            "extra_stop_words": list(self.extra_stop_words),
        }
        models.save_matrix(table, np.stack([self.idf, self.std]), parameters)

    @classmethod
    def load(cls, table: Table) -> "TfIdfModel":
        """Load the latest model version written by `save`."""
        version = table.version().number
        parameters = models.load_parameters(table, version)
        idf, std = models.load_matrix(table, version)
        return cls(idf, std, parameters["with_std"], parameters["extra_stop_words"])


def count_paper_terms(
    papers: DataFrame,
    num_features: int = NUM_FEATURES,
    extra_stop_words: Collection[str] = (),
) -> DataFrame:
    """Add the hashed term `counts` of each paper's title, abstract and categories."""
    tokenized = with_tokens(papers, extra_stop_words=extra_stop_words)
    return with_hashed_counts(tokenized, num_features).drop("tokens", "n_removed")


def get_top_terms(tokenized: DataFrame, id_column: str, k: int = 5) -> DataFrame:
    """Return the top k terms per document by TF-IDF, without feature hashing."""
    counts = term_counts(F.col("tokens")).alias("counts")
    documents, n_documents = materialize_with_count(tokenized.select(id_column, counts))
    terms = with_frequency(
        documents.select(id_column, F.inline("counts")), ["term"], "df"
    )
    idf = smoothed_idf(F.col("df"), F.lit(n_documents))
    scored_terms = terms.withColumn("tfidf", F.col("tf") * idf)
    top_terms = top_k_per_group(
        scored_terms, [id_column], order_by_score_desc("tfidf", "term"), k
    )
    return top_terms.select(id_column, "rank", "term", "tfidf")


def smoothed_idf(doc_freq: Column, n_documents: Column) -> Column:
    """Compute ln((N + 1) / (df + 1)), which is zero for a term that occurs in every document."""
    return F.log((n_documents + 1) / (doc_freq + 1))
