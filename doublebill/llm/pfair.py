"""Phased Pfair scheduling (Baruah et al., "Proportionate progress", 1996).

A source's weight ``w`` is its share divided by the total share of all sources with blocks left.
Relative to the start of a phase, its block ``j`` is released at slot ``floor(j / w)`` and due
before slot ``ceil((j + 1) / w)``. Each slot goes to the released block with the earliest deadline,
with ties broken by the lowest source index (``seat``). This meets every deadline, so after any
``t`` slots of a phase, a source is less than one block away from ``w t``. A phase ends at the
earliest deadline of any source's last block.

Equivalent sources are scheduled together as one ``SourceGroup`` (a lane). Long schedules are split
into slot ranges that are computed in parallel. The result matches a sequential run because the
scheduler state at any slot can be reconstructed from the few releases that precede it.
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from doublebill.llm.corpus import Batches
from doublebill.session import add_library_to_worker_path, get_shuffle_partitions

# Minimum slots per task; smaller ranges do not justify the task overhead.
MIN_STRETCH = 50_000
_BATCH_ROWS = 10_000
_SLOTS = "slot long, seat long, block long, phase long, weight double, release long, deadline long"


class SourceGroup(NamedTuple):
    """A lane of ``members`` equivalent sources with consecutive indices starting at ``seat``.

    Each source has ``n_blocks`` blocks, of which ``done`` are already scheduled. Members have equal
    deadlines and are served round-robin: within a phase, the lane's turn ``n`` schedules block
    ``n // members`` of member ``n % members``.
    """

    seat: int
    members: int
    share: int
    n_blocks: int
    done: int = 0

    @property
    def left(self) -> int:
        return self.n_blocks - self.done


class Slot(NamedTuple):
    """The assignment of a source's ``block`` to a slot. Indices are global, not per phase."""

    slot: int
    seat: int
    block: int
    phase: int
    weight: float
    release: int
    deadline: int


class Phase:
    """A range of ``length`` slots from ``start`` in which the weights of ``lanes`` are constant."""

    def __init__(self, lanes: Sequence[SourceGroup], number: int = 0, start: int = 0):
        self.lanes = lanes
        self.number = number
        self.start = start
        self._total = sum(lane.share * lane.members for lane in lanes)
        self.length = min(
            (self._deadline(lane, lane.left - 1) for lane in lanes), default=0
        )

    def _release(self, lane: SourceGroup, block: int) -> int:
        return block * self._total // lane.share

    def _deadline(self, lane: SourceGroup, block: int) -> int:
        return -(-(block + 1) * self._total // lane.share)

    def slots(self, offset: int = 0) -> Iterator[Slot]:
        """Yield the slots of this phase, skipping the first ``offset``."""
        release_queue, ready_queue = [], []

        def enqueue(lane: SourceGroup, turn: int) -> None:
            if (block := turn // lane.members) < lane.left:
                heapq.heappush(release_queue, (self._release(lane, block), lane, turn))

        for lane, turn in zip(self.lanes, self._turns_after(offset)):
            enqueue(lane, turn)
        for slot in range(offset, self.length):
            while release_queue and release_queue[0][0] <= slot:
                release, lane, turn = heapq.heappop(release_queue)
                deadline = self._deadline(lane, turn // lane.members)
                heapq.heappush(ready_queue, (deadline, lane, turn, release))
            deadline, lane, turn, release = heapq.heappop(ready_queue)
            block, member = divmod(turn, lane.members)
            yield Slot(
                self.start + slot,
                lane.seat + member,
                lane.done + block,
                self.number,
                lane.share / self._total,
                self.start + release,
                self.start + deadline,
            )
            enqueue(lane, turn + 1)

    def _turns_after(self, offset: int) -> list[int]:
        """Return the number of turns each lane has had after ``offset`` slots.

        All blocks due by then have been served, which leaves at most one pending block per source.
        Pending blocks are served, earliest deadline first, only when their count exceeds the
        *backlog*: the total number of blocks released minus the number of slots elapsed.
        """
        lanes, total_share = self.lanes, self._total
        due_counts = [offset * lane.share // total_share for lane in lanes]
        turns = [n * lane.members for n, lane in zip(due_counts, lanes)]
        replay_start = min(map(self._release, lanes, due_counts))
        next_blocks = [
            min(-(-replay_start * lane.share // total_share), lane.left)
            for lane in lanes
        ]
        n_released = sum(n * lane.members for n, lane in zip(next_blocks, lanes))
        release_queue = [(offset, -1)]
        pending_queue = []
        n_pending = 0

        def enqueue_next_release(index: int) -> None:
            if next_blocks[index] < lanes[index].left:
                heapq.heappush(
                    release_queue,
                    (self._release(lanes[index], next_blocks[index]), index),
                )

        for index in range(len(lanes)):
            enqueue_next_release(index)
        while True:
            elapsed, index = heapq.heappop(release_queue)
            while (excess := n_pending - (n_released - elapsed)) > 0:
                deadline, pending_index, n_waiting = heapq.heappop(pending_queue)
                turns[pending_index] += min(excess, n_waiting)
                n_pending -= min(excess, n_waiting)
                if excess < n_waiting:
                    heapq.heappush(
                        pending_queue, (deadline, pending_index, n_waiting - excess)
                    )
            if elapsed == offset:
                return turns
            lane = lanes[index]
            if next_blocks[index] == due_counts[index]:
                heapq.heappush(
                    pending_queue,
                    (self._deadline(lane, due_counts[index]), index, lane.members),
                )
                n_pending += lane.members
            n_released += lane.members
            next_blocks[index] += 1
            enqueue_next_release(index)

    def following(self) -> "Phase":
        """Return the next phase for the sources with blocks left, or an empty phase if none."""
        lanes = []
        for lane, turns in zip(self.lanes, self._turns_after(self.length)):
            n_served, n_ahead = divmod(turns, lane.members)
            lagging_fields = (
                lane.seat + n_ahead,
                lane.members - n_ahead,
                lane.share,
                lane.n_blocks,
            )
            lanes.append(lane._replace(members=n_ahead, done=lane.done + n_served + 1))
            lanes.append(SourceGroup(*lagging_fields, done=lane.done + n_served))
        active_lanes = [lane for lane in lanes if lane.members and lane.left]
        return Phase(active_lanes, self.number + 1, self.start + self.length)


def plan(lanes: Sequence[SourceGroup], first_slot: int = 0) -> Iterator[Slot]:
    """Yield slots starting at ``first_slot`` until every block of every source is scheduled."""
    phase = Phase(sorted(lanes))
    while phase.length:
        if first_slot < phase.start + phase.length:
            yield from phase.slots(max(first_slot - phase.start, 0))
        phase = phase.following()


def build_slot_table(spark: SparkSession, lanes: Sequence[SourceGroup]) -> DataFrame:
    """Return the full output of ``plan`` as a DataFrame, computed with one task per slot range."""
    n_slots = sum(lane.members * lane.n_blocks for lane in lanes)
    slots_per_task = max(MIN_STRETCH, -(-n_slots // get_shuffle_partitions(spark)))

    def generate_slot_batches(batches: Batches) -> Batches:
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            slots = islice(plan(lanes, start), slots_per_task)
            while rows := list(islice(slots, _BATCH_ROWS)):
                yield pa.record_batch(list(map(pa.array, zip(*rows))), Slot._fields)

    add_library_to_worker_path(spark)
    range_starts = spark.range(
        0, n_slots, slots_per_task, numPartitions=max(1, -(-n_slots // slots_per_task))
    )
    return range_starts.mapInArrow(generate_slot_batches, _SLOTS)
