"""Deterministic sampling for model fitting, based on keys and a seed rather than partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_sample_flag(
    df: DataFrame, key: str, fraction: float = 0.01, cap: int = 5000, seed: int = 42
) -> DataFrame:
    """Flag rows as `sampled` with probability `fraction`, up to `cap` rows. Keys must be unique."""
    draw = uniform_draw(F.col(key), seed)
    # About 2 * cap draws fall below this threshold, which bounds the number of rows to sort.
    threshold = F.try_divide(F.lit(2.0 * cap + 100), df.agg(F.count("*")).scalar())
    candidates = df.select(key).filter((draw < fraction) & (draw < threshold))
    sampled_keys = (
        candidates.orderBy(draw, key).limit(cap).withColumn("sampled", F.lit(True))
    )
    return df.join(sampled_keys, key, "left").fillna({"sampled": False})


def uniform_draw(key: Column, seed: int) -> Column:
    """Hash the key and seed to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(2**53)
