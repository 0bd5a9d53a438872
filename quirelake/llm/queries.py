"""Predefined corpus queries. Each takes a SparkSession and a directory of input tables.

The tables are `documents` (doc_id, text, ...), `labels` (doc_id, quality), `embeddings` (vec_id,
embedding, label) and `conversations` (conv_id, turn, role, text). Where a query can be expressed
in plain SQL, a constant named after it holds the DuckDB equivalent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quirelake.llm import minhash, packing, piece_codec, pseudonyms, quality
from quirelake.llm.embedding_dedup import find_embedding_duplicates
from quirelake.llm.jaccard_join import cluster_by_jaccard
from quirelake.llm.line_dedup import LineIndex
from quirelake.llm.piece_model import PieceModel
from quirelake.llm.quotations import link_quotations
from quirelake.llm.suffix_dedup import remove_duplicate_substrings
from quirelake.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from quirelake.sources.inputs import input_path, repartition_small_scan

MIN_QUALITY = 0.3
SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 2
PSEUDONYM_KEY_SETTING = "spark.quirelake.pseudonyms.secret"
# Anyone can reverse pseudonyms made with this key. Set the config above for real data.
PUBLIC_DEMO_KEY = "trial key, not a secret"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table, repartitioning small scans to use all cores."""
    return repartition_small_scan(spark.read.parquet(input_path(data_dir, table_name)))


def _hex(value: Column | str) -> Column:
    return F.lower(F.hex(value))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats after removing 50-byte substrings seen in earlier documents."""
    deduped = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=50
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near duplicates per label at cosine similarity 0.93, and flag the vectors to keep."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def held_out() -> Column:
    """Return whether a row's `doc_id` is in the 20% holdout set excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Train the quality classifier on the labeled documents outside the holdout set."""
    labels = spark.read.parquet(input_path(data_dir, "labels")).filter(~held_out())
    return quality.train(docs, labels.select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and its prediction at threshold 0.3."""
    docs = read_table(spark, data_dir, "documents")
    score = train_quality_model(spark, docs, data_dir).score("text")
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the key from the session config (redacted in Spark logs), or the demo key if unset."""
    return spark.conf.get(PSEUDONYM_KEY_SETTING, PUBLIC_DEMO_KEY).encode()


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the count and types of PII replaced."""
    docs = pseudonyms.pseudonymize(
        read_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    return docs.select(
        "doc_id",
        "text",
        F.size("replaced").cast("bigint").alias("n_replaced"),
        F.array_join(F.array_sort(F.array_distinct("replaced")), ",").alias("kinds"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's MinHash, its similarity after an edit, and its duplicate cluster."""
    docs = read_table(spark, data_dir, "documents")
    duplicates = minhash.cluster_by_minhash(docs).filter(
        F.col("component_id") != F.col("doc_id")
    )
    return (
        minhash.evaluate_splice_similarity(docs)
        .join(duplicates.select("doc_id", "component_id").distinct(), "doc_id", "left")
        .select(
            "doc_id",
            "n_chars",
            _hex("edited_digest").alias("edited_sha256"),
            _hex("fingerprint").alias("fingerprint"),
            _hex("edited_fingerprint").alias("edited_fingerprint"),
            "near_edited",
            "near_next",
            F.coalesce("component_id", "doc_id").alias("component_id"),
        )
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return cluster_by_jaccard(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def frequent_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats after dropping lines that occur in at least ten documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = (
        LineIndex.empty(spark, min_documents=10, min_chars=1).insert(docs).clean(docs)
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        F.size("dropped").cast("bigint").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


FREQUENT_LINE_REMOVAL_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT doc_id, place, line,
        translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split)
),
frequent AS (
    SELECT key, true AS goes FROM lines WHERE key <> ''
    GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), ''))
        AS kept_sha256
FROM lines LEFT JOIN frequent USING (key)
GROUP BY doc_id
"""


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct reply threads from quoted text, and strip the quotes from each message."""
    return link_quotations(spark.read.parquet(input_path(data_dir, "conversations")))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents with word-level BPE into checksummed pieces that fit in a sequence."""
    path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    pieces = tokenize_into_pieces(docs, path, END_OF_DOCUMENT, SEQUENCE_LENGTH)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return the position of each piece."""
    pieces = tokenize_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return packing.pack(pieces.drop("ids"), SEQUENCE_LENGTH)


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model = PieceModel.load(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return piece_codec.encode(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        (piece_codec.decode("ids", model) == F.col("text")).alias("round_trip"),
    )
