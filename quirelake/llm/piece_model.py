"""Represent a SentencePiece vocabulary as a lookup table to join with a lattice.

For a unigram model, the best path is the one with the highest total score. BPE can also be
expressed as a best path: the piece ending at a position is the longest candidate whose final merge
BPE would actually apply. That depends only on the piece ending at the merge's split point. The
merge's left half must either be that piece or have been merged into it by lower-priority merges.
Pieces are numbered so that the valid predecessors form a contiguous range, from `low` to `high`.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

Pieces = Mapping[str, tuple[int, float]]

SPACE_MARK = "▁"
# SentencePiece scores an out-of-vocabulary character this far below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class PieceModel:
    """A BPE or unigram model with byte fallback, no normalization and no user-defined symbols.

    Encoding is lossless, except that it does not distinguish a space from SPACE_MARK.
    """

    proto: bytes

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load and validate a model file from the machine that submits the job."""
        model = cls(Path(path).read_bytes())
        processor = model.processor()
        probe_text = " Ａ  ﬁ\t\n"
        if processor.normalize(probe_text) != f" {probe_text}".replace(" ", SPACE_MARK):
            raise ValueError(f"{path} normalises text or adds no leading space")
        if not processor.is_byte(model.first_byte_id()):
            raise ValueError(f"{path} has no byte fallback")
        return model

    def processor(self) -> SentencePieceProcessor:
        """Create a SentencePieceProcessor for this model."""
        return SentencePieceProcessor(model_proto=self.proto)

    def first_byte_id(self) -> int:
        """Return the token id of byte 0. The remaining byte ids follow consecutively."""
        return self.processor().piece_to_id("<0x00>")

    def pieces(self) -> Pieces:
        """Map each text piece to its id and score, replacing SPACE_MARK with a space."""
        processor = self.processor()
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        ids = list(range(len(processor)))
        is_text = ~np.logical_or.reduce([check(ids) for check in special_checks])
        rows = zip(processor.id_to_piece(ids), ids, processor.get_score(ids))
        text_rows = (row for row, keep in zip(rows, is_text) if keep)
        return {
            piece.replace(SPACE_MARK, " "): (piece_id, score)
            for piece, piece_id, score in text_rows
        }

    def spellings(self) -> list[bytes]:
        """Return the decoded bytes for each id. Control ids map to empty bytes."""
        bytes_by_id = [b""] * len(self.processor())
        first_byte_id = self.first_byte_id()
        bytes_by_id[first_byte_id : first_byte_id + 256] = (
            bytes([byte]) for byte in range(256)
        )
        for piece, (piece_id, _) in self.pieces().items():
            bytes_by_id[piece_id] = piece.encode()
        return bytes_by_id


def is_bpe(pieces: Pieces) -> bool:
    """Detect a BPE model by its scores: BPE uses integer ranks, unigram uses log-probabilities."""
    return all(float(score).is_integer() for _, score in pieces.values())


def joinable_bytes(pieces: Pieces) -> np.ndarray:
    """Return a mask of the byte pairs that can be adjacent within a piece or UTF-8 character."""
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        joinable[pair] = True
    return joinable


def build_piece_table(pieces: Pieces) -> pa.Table:
    """Build a lookup table with each usable `piece` and its `id`.

    Unigram models add `score`. BPE models add `number`, `tail`, `low` and `high`, where `tail` is
    the length of the right half of the piece's final merge. For BPE, a character that occurs only
    inside longer pieces gets a row with a null id.
    """
    scores = {piece: score for piece, (_, score) in pieces.items()}
    if not is_bpe(pieces):
        ids = pa.array([piece_id for piece_id, _ in pieces.values()], pa.int32())
        return pa.table(
            {"piece": list(pieces), "id": ids, "score": list(scores.values())}
        )

    final_merges = {
        piece: pair for piece in pieces if (pair := _find_final_merge(piece, scores))
    }
    # Build a forest where each piece's parent is its right half, with siblings in merge order.
    children = defaultdict(list)
    for piece in sorted(final_merges, key=scores.get, reverse=True):
        children[final_merges[piece][1]].append(piece)
    postorder_index, subtree_start = {}, {}

    def visit_postorder(piece: str) -> None:
        subtree_start[piece] = len(postorder_index)
        for child in children[piece]:
            visit_postorder(child)
        postorder_index[piece] = len(postorder_index)

    for char in sorted({char for piece in pieces for char in piece}):
        visit_postorder(char)

    rows = []
    for piece in postorder_index:
        tail = low = high = 0
        if piece in final_merges:
            left, right = final_merges[piece]
            competing_merges = children[left]
            n_earlier = bisect_right(
                competing_merges, -scores[piece], key=lambda merged: -scores[merged]
            )
            tail, high = len(right), postorder_index[left]
            low = (
                subtree_start[competing_merges[n_earlier]]
                if n_earlier < len(competing_merges)
                else high
            )
        rows.append(
            (
                piece,
                pieces.get(piece, [None])[0],
                postorder_index[piece],
                tail,
                low,
                high,
            )
        )
    names = ("piece", "id", "number", "tail", "low", "high")
    types = (pa.string(), *[pa.int32()] * 5)
    return pa.table(dict(zip(names, map(pa.array, zip(*rows), types))))


def _find_final_merge(
    piece: str, scores: Mapping[str, float]
) -> tuple[str, str] | None:
    """Return the last pair that BPE merges to form `piece`, or None if no merge produces it."""
    parts = list(piece)
    while len(parts) > 2:
        merges = enumerate(map("".join, pairwise(parts)))
        candidates = [
            (scores[merged], -index) for index, merged in merges if merged in scores
        ]
        if not candidates:
            return None
        index = -max(candidates)[1]
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return tuple(parts) if len(parts) == 2 else None
