"""Per-task kernels that run one level of a multi-source breadth-first search on a graph block.

Searches run in batches of 64, and each is assigned one bit (its lane) of a bitmask. Each vertex or
arc has a bitmask of its active lanes and stores values for those lanes only. Spark shuffles them
as one row per batch and pair of blocks, instead of one per root and arc.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BITMASK_WIDTH = 64
# Sentinel batch ids for a block's arcs and running totals. They sort before the search batches.
ARCS_BATCH = -2
TOTALS_BATCH = -1

# `arrays` feeds the next level. `kept` is saved for the backward pass, which computes dependencies.
ROW_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "batch": pa.int64(),
        "sender": pa.int32(),
        "n_sent": pa.int64(),
        "arrays": pa.list_(pa.binary()),
        "kept": pa.list_(pa.binary()),
        "vertex": pa.list_(pa.int64()),
        "dependency": pa.list_(pa.float64()),
    }
)


class Message(NamedTuple):
    """Values passed between blocks, with their local arc indices and lane bitmasks."""

    arcs: np.ndarray
    lanes: np.ndarray
    amounts: np.ndarray


class Block(NamedTuple):
    """A graph partition: a subset of the vertices and their outgoing arcs.

    starts: offsets such that the arcs to block b are in the range `starts[b]:starts[b + 1]`.
    owners: for each arc, the index of its source vertex in `vertices`.
    places: for each arc, the index of its reverse among the destination block's arcs to this one.
    """

    number: int
    vertices: np.ndarray
    n_twins: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    places: np.ndarray

    def receive(self, rows: list[dict]) -> tuple[list[np.ndarray], list[Message]]:
        """Deserialize a batch's rows into the block's saved state, if any, and its messages."""
        state, messages = [], []
        for row in rows:
            if row["sender"] is None:
                state = _unpack(row["arrays"])
            else:
                arc_offsets, lanes, values = _unpack(row["arrays"])
                messages.append(
                    Message(self.starts[row["sender"]] + arc_offsets, lanes, values)
                )
        return state, messages

    def add_up(
        self, messages: list[Message], frontier: np.ndarray, lanes: np.ndarray
    ) -> np.ndarray:
        """Sum the incoming values for each active lane of each frontier vertex."""
        slots = self._slots(frontier)
        sums = np.zeros((len(frontier) + 1) * BITMASK_WIDTH)
        for message in messages:
            indices = _flat_indices(slots[self.owners[message.arcs]], message.lanes)
            np.add.at(sums, indices, message.amounts.astype(float, copy=False))
        return sums[_set_bit_indices(lanes)]

    def send(
        self, batch: int, frontier: np.ndarray, lanes: np.ndarray, outgoing: Message
    ) -> list[dict]:
        """Build one message row per destination block.

        `outgoing` must have one value per active lane of the frontier, and arcs in ascending order.
        """
        slots = self._slots(frontier)
        lookup = np.empty(len(frontier) * BITMASK_WIDTH, outgoing.amounts.dtype)
        lookup[_set_bit_indices(lanes)] = outgoing.amounts
        offsets = np.searchsorted(outgoing.arcs, self.starts)
        rows = []
        for receiver in np.flatnonzero(np.diff(offsets)).tolist():
            arc_slice = slice(offsets[receiver], offsets[receiver + 1])
            arcs = outgoing.arcs[arc_slice]
            arc_lanes = outgoing.lanes[arc_slice]
            values = lookup[_flat_indices(slots[self.owners[arcs]], arc_lanes)]
            header = {"block": receiver, "batch": batch, "sender": self.number}
            arrays = _pack(self.places[arcs], arc_lanes, values)
            rows.append({**header, "n_sent": len(values), "arrays": arrays})
        return rows

    def arcs_from(self, frontier: np.ndarray) -> np.ndarray:
        """Return the indices of the frontier's outgoing arcs in ascending order."""
        in_frontier = np.zeros(len(self.vertices), bool)
        in_frontier[frontier] = True
        return np.flatnonzero(in_frontier[self.owners])

    def _slots(self, frontier: np.ndarray) -> np.ndarray:
        """Map each vertex to its index in the frontier, or to `len(frontier)` if it is absent."""
        slots = np.full(len(self.vertices), len(frontier))
        slots[frontier] = np.arange(len(frontier))
        return slots


Batches = Iterator[tuple[int, list[dict]]]
Step = Callable[[Block, Batches], Iterator[list[dict]]]


def pack_block(arcs: pa.Table, n_blocks: int) -> pa.Table:
    """Serialize a block's (block, vertex, n_twins, neighbour, neighbour_block) arcs to one row."""
    columns = ("vertex", "n_twins", "neighbour", "neighbour_block")
    vertex, n_twins, neighbour, neighbour_block = (
        arcs[name].to_numpy() for name in columns
    )
    vertices, first_idx, source_idx = np.unique(
        vertex, return_index=True, return_inverse=True
    )
    order = np.lexsort((neighbour, vertex, neighbour_block))
    starts = np.searchsorted(neighbour_block[order], np.arange(n_blocks + 1))
    reverse_idx = (
        np.argsort(np.lexsort((vertex, neighbour, neighbour_block)))
        - starts[neighbour_block]
    )
    arrays = _pack(
        vertices,
        n_twins[first_idx],
        starts,
        _downcast_counts(source_idx[order]),
        _downcast_counts(reverse_idx[order]),
    )
    row = {"block": arcs["block"][0].as_py(), "batch": ARCS_BATCH, "arrays": arrays}
    return pa.Table.from_pylist([row], ROW_SCHEMA)


def run_step(step: Step, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply a step to rows sorted by block and batch, buffering one search batch at a time."""
    rows = (row for part in parts for row in part.to_pylist())
    for block_id, block_rows in groupby(rows, itemgetter("block")):
        block = Block(block_id, *_unpack(next(block_rows)["arrays"]))
        batches = (
            (batch, list(group))
            for batch, group in groupby(block_rows, itemgetter("batch"))
        )
        for output_rows in step(
            block._replace(owners=block.owners.astype(np.intp)), batches
        ):
            yield pa.RecordBatch.from_pylist(output_rows, ROW_SCHEMA)


def leave_roots(block: Block, batches: Batches) -> Iterator[list[dict]]:
    """Start a search from each `root` in its `lane` with one path, regardless of its twin count."""
    for batch, roots in batches:
        reached = np.zeros(len(block.vertices), np.uint64)
        for row in roots:
            reached[np.searchsorted(block.vertices, row["root"])] |= np.uint64(
                1 << row["lane"]
            )
        frontier = np.flatnonzero(reached)
        arcs = block.arcs_from(frontier)
        outgoing = Message(
            arcs, reached[block.owners[arcs]], np.ones(len(roots), np.uint8)
        )
        yield block.send(batch, frontier, reached[frontier], outgoing)


def advance(block: Block, batches: Batches) -> Iterator[list[dict]]:
    """Count shortest paths to newly reached vertices and propagate them, weighted by twin count.

    Counts are never sent back along their incoming arc. In an undirected graph, a revisited
    vertex can therefore only be in the previous frontier.
    """
    for batch, rows in batches:
        previous_state, messages = block.receive(rows)
        visited, reached = np.zeros((2, len(block.vertices)), np.uint64)
        if previous_state:
            visited[previous_state[0]] = previous_state[1]
        parent_lanes = np.zeros(len(block.owners), np.uint64)
        for message in messages:
            vertex_idx = block.owners[message.arcs]
            parent_lanes[message.arcs] = new_lanes = (
                message.lanes & ~visited[vertex_idx]
            )
            np.bitwise_or.at(reached, vertex_idx, new_lanes)
        frontier = np.flatnonzero(reached)
        if not len(frontier):
            continue
        lanes = reached[frontier]
        arcs = block.arcs_from(frontier)
        path_counts = block.add_up(messages, frontier, lanes)
        weighted_counts = _downcast_counts(
            path_counts * np.repeat(block.n_twins[frontier], np.bitwise_count(lanes))
        )
        out_lanes = reached[block.owners[arcs]] & ~parent_lanes[arcs]
        parent_arcs = arcs[parent_lanes[arcs] != 0]
        outgoing = Message(
            arcs[out_lanes != 0], out_lanes[out_lanes != 0], weighted_counts
        )
        state = _pack(
            _downcast_counts(frontier),
            lanes,
            _downcast_counts(path_counts),
            _downcast_counts(parent_arcs),
            parent_lanes[parent_arcs],
        )
        state_row = {
            "block": block.number,
            "batch": batch,
            "arrays": state[:2],
            "kept": state,
        }
        yield [state_row, *block.send(batch, frontier, lanes, outgoing)]


def settle(block: Block, batches: Batches) -> Iterator[list[dict]]:
    """Add one level's dependencies to the totals and propagate them back to its predecessors."""
    totals = np.zeros(len(block.vertices))
    for batch, rows in batches:
        state, messages = block.receive(rows)
        if batch == TOTALS_BATCH:
            totals += state[0]
            continue
        frontier, lanes, path_counts, parent_arcs, parent_lanes = state
        dependency = path_counts * block.add_up(messages, frontier, lanes)
        vertex_idx = np.repeat(frontier.astype(np.intp), np.bitwise_count(lanes))
        np.add.at(totals, vertex_idx, dependency)
        contribution = block.n_twins[vertex_idx] * (1 + dependency) / path_counts
        yield block.send(
            batch, frontier, lanes, Message(parent_arcs, parent_lanes, contribution)
        )
    is_nonzero = totals != 0
    totals_row = {"block": block.number, "batch": TOTALS_BATCH, "arrays": _pack(totals)}
    yield [
        {
            **totals_row,
            "vertex": block.vertices[is_nonzero],
            "dependency": totals[is_nonzero],
        }
    ]


def _set_bit_indices(lanes: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(lanes.view(np.uint8), bitorder="little").view(bool)
    )


def _flat_indices(slots: np.ndarray, lanes: np.ndarray) -> np.ndarray:
    """Return the indices of the active lanes in a flattened (slot, lane) array."""
    offsets = (slots - np.arange(len(slots))) * BITMASK_WIDTH
    return _set_bit_indices(lanes) + np.repeat(offsets, np.bitwise_count(lanes))


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Downcast non-negative whole numbers to the smallest lossless dtype if they fit in 32 bits."""
    max_count = counts.max(initial=0)
    return (
        counts.astype(np.min_scalar_type(int(max_count)))
        if max_count < 2**32
        else counts
    )


def _pack(*arrays: np.ndarray) -> list[bytes]:
    """Serialize each array as its raw bytes followed by its dtype character code."""
    return [values.tobytes() + values.dtype.char.encode() for values in arrays]


def _unpack(packed: list[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(memoryview(data)[:-1], chr(data[-1])) for data in packed]
