"""Apply a sentence encoder to text columns, encoding each distinct text only once."""

import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quirelake.functions.text import strip
from quirelake.functions.vectors import from_matrix, normalize_rows
from quirelake.operators.frames import join_summary
from quirelake.sources.scratch import materialize

# An encoder returns a matrix with one non-zero row per text. It is pickled and sent to executors.
Encoder = Callable[[Sequence[str]], np.ndarray]

ENCODE_BATCH_SIZE = 256


@dataclass(frozen=True)
class HashingEncoder:
    """A deterministic, model-free encoder using signed feature hashing of byte trigrams.

    It captures lexical similarity in any script, but not semantic similarity.
    """

    width: int = 128

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        encoded = [f" {text} ".encode() for text in texts]
        data = np.frombuffer(b"".join(encoded), np.uint8).astype(np.uint64)
        row_ids = np.repeat(
            np.arange(len(texts)), [len(text_bytes) for text_bytes in encoded]
        )
        trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        hashes = (trigrams * np.uint64(0x9E3779B97F4A7C15) >> 40).astype(np.int64)
        signs = np.where(row_ids[:-2] == row_ids[2:], hashes % 2 * 2 - 1, 0)
        flat_indices = row_ids[:-2] * self.width + hashes // 2 % self.width
        matrix = np.bincount(flat_indices, signs, len(texts) * self.width).reshape(
            len(texts), -1
        )
        # Add 0.5 to the full text's hash bucket so signed counts cannot cancel to a zero vector.
        matrix[
            np.arange(len(texts)),
            [zlib.crc32(text_bytes) % self.width for text_bytes in encoded],
        ] += 0.5
        return matrix


@dataclass
class PretrainedEncoder:
    """An encoder using the optional sentence-transformers package, loaded lazily in each task."""

    model_name: str
    _model: Any = field(default=None, init=False, repr=False)

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        if self._model is None:
            try:
                from sentence_transformers import SentenceTransformer
            except ImportError as error:
                raise ImportError(
                    "install sentence-transformers on the executors"
                ) from error
            self._model = SentenceTransformer(self.model_name)
        return self._model.encode(list(texts))


def with_embeddings(
    df: DataFrame, columns: Mapping[str, str], encoder: Encoder
) -> DataFrame:
    """For each {text column: new column}, add the unit-length embedding of the stripped text.

    Null and blank texts get null. Equal texts get identical embeddings across all columns.
    Embeddings are joined on a digest to avoid using long texts as join keys.
    """
    texts = (
        df.select(
            F.explode(F.array(*(strip(F.col(name)) for name in columns))).alias("text")
        )
        .filter(F.col("text") != "")
        .distinct()
    )
    embeddings = materialize(
        texts.select(
            _digest(F.col("text")).alias("_digest"),
            _encode(encoder).alias("_embedding"),
        )
    )
    for source, target in columns.items():
        with_digest = df.withColumn("_digest", _digest(strip(F.col(source))))
        joined = join_summary(with_digest, embeddings, ["_digest"], "left")
        df = joined.withColumnRenamed("_embedding", target).drop("_digest")
    return df


def embed_fields(
    df: DataFrame, id_column: str, fields: Sequence[str], encoder: Encoder
) -> DataFrame:
    """Return (id, field, n_chars, embedding), with one row per id and text field."""
    texts = df.unpivot(id_column, list(fields), "field", "text")
    with_lengths = texts.withColumn(
        "n_chars", F.coalesce(F.length(strip(F.col("text"))), F.lit(0))
    )
    return with_embeddings(with_lengths, {"text": "embedding"}, encoder).drop("text")


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _encode(encoder: Encoder) -> Column:
    @F.arrow_udf("array<float>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            offsets = range(0, len(texts), ENCODE_BATCH_SIZE)
            matrix = np.vstack(
                [encoder(texts[i : i + ENCODE_BATCH_SIZE].to_pylist()) for i in offsets]
            )
            if not (np.isfinite(matrix).all() and matrix.any(axis=1).all()):
                raise ValueError("the encoder returned a zero or non-finite vector")
            yield from_matrix(normalize_rows(matrix).astype(np.float32))

    return encode("text")
