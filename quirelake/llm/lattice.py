"""Segment words into subword pieces using only DataFrame operations.

Every substring up to the maximum piece length is joined to the piece table. The matches form the
edges of the word's lattice, which is Viterbi-decoded with the higher-order `aggregate` function.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quirelake.llm.piece_model import UNKNOWN_PENALTY, Pieces, is_bpe, build_piece_table


def segment(words: DataFrame, pieces: Pieces, first_byte_id: int) -> DataFrame:
    """Add token `ids` to distinct rows with a non-empty `word`. Unknown characters use byte fallback.

    Partition the input by `word` beforehand to avoid shuffling the edges.
    """
    piece_table = words.sparkSession.createDataFrame(build_piece_table(pieces))
    max_piece_length = max(map(len, pieces))
    spans = words.withColumn(
        "end", F.explode(F.sequence(F.lit(1), F.length("word")))
    ).withColumn(
        "size", F.explode(F.sequence(F.least("end", F.lit(max_piece_length)), F.lit(1)))
    )
    substring = F.substring("word", F.col("end") - F.col("size") + 1, "size")
    edges = spans.join(
        F.broadcast(piece_table), substring == F.col("piece"), "left"
    ).filter(F.col("piece").isNotNull() | (F.col("size") == 1))
    if is_bpe(pieces):
        state = F.coalesce("number", F.lit(-1)).alias("state")
        edge_fields = [state, "tail", "low", "high"]
        step_fn = _bpe_step
        initial_state = F.lit(-1)
    else:
        unknown_score = min(score for _, score in pieces.values()) - UNKNOWN_PENALTY
        edge_fields = [F.coalesce("score", F.lit(unknown_score)).alias("score")]
        step_fn = _unigram_step
        initial_state = F.lit(0.0)
    edge = F.struct(
        "end", (F.col("end") - F.col("size")).alias("start"), "id", *edge_fields
    )
    lattices = edges.groupBy(*words.columns).agg(
        F.sort_array(F.collect_list(edge)).alias("edges")
    )
    initial_nodes = F.array(
        _make_node(initial_state, F.lit(0), F.lit(None).cast("int"))
    )
    token_ids = F.aggregate(
        "edges", initial_nodes, step_fn, lambda best: _backtrack(best, first_byte_id)
    )
    return lattices.select(*words.columns, token_ids.alias("ids"))


def _make_node(state: Column, start: Column, piece_id: Column) -> Column:
    """Build a Viterbi node holding the state and last edge of the best path to a position."""
    return F.struct(state.alias("state"), start.alias("start"), piece_id.alias("id"))


def _bpe_step(best: Column, edge: Column) -> Column:
    """Accept the first edge to a position with a valid BPE merge, as edges arrive longest first."""
    split_state = best[edge["end"] - edge["tail"]]["state"]
    is_valid = (edge["end"] - edge["start"] == 1) | split_state.between(
        edge["low"], edge["high"]
    )
    extended = F.concat(
        best, F.array(_make_node(edge["state"], edge["start"], edge["id"]))
    )
    return F.when((F.size(best) == edge["end"]) & is_valid, extended).otherwise(best)


def _unigram_step(best: Column, edge: Column) -> Column:
    """Accept an edge if it is the first to its end position or improves the unigram path score."""
    path_score = best[edge["start"]]["state"] + edge["score"]
    is_better = (F.size(best) == edge["end"]) | (
        path_score > F.get(best, edge["end"])["state"]
    )
    node = _make_node(path_score, edge["start"], edge["id"])
    return F.when(
        is_better, F.concat(F.slice(best, 1, edge["end"]), F.array(node))
    ).otherwise(best)


def _backtrack(best: Column, first_byte_id: int) -> Column:
    def step_back(acc: Column, _: Column) -> Column:
        node = best[acc["at"]]
        hex_digits = F.hex(F.substring(F.col("word"), acc["at"], 1))
        byte_ids = F.transform(
            F.regexp_extract_all(hex_digits, F.lit(".."), 0),
            lambda byte: F.conv(byte, 16, 10).cast("int") + first_byte_id,
        )
        token_ids = F.when(node["id"].isNotNull(), F.array(node["id"])).otherwise(
            byte_ids
        )
        updated = F.struct(
            node["start"].alias("at"), F.concat(token_ids, acc["ids"]).alias("ids")
        )
        return F.when(acc["at"] > 0, updated).otherwise(acc)

    initial = F.struct(
        (F.size(best) - 1).alias("at"), F.array().cast("array<int>").alias("ids")
    )
    return F.aggregate(best, initial, step_back, lambda acc: acc["ids"])
