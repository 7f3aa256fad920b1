"""Sweep-line algorithm that resolves overlapping time intervals by keeping the highest priority."""

import heapq
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from math import inf

import pyarrow as pa

DAY_MICROS = 86_400_000_000
# Target maximum number of segments per cell. Also the factor by which cell width shrinks at each level.
CROWD = 32

_BATCH_ROWS = 10_000


def resolve_overlaps(
    intervals: Iterable[tuple[int, int, int]],
) -> Iterator[tuple[int, int, int]]:
    """Yield maximal highest-priority segments from half-open `(start, end, priority)` intervals sorted by start."""
    heap, cursor, pending = [], -inf, None
    for start, end, priority in chain(intervals, [(inf, inf, 0)]):
        while heap and cursor < start:
            top_priority = -heap[0][0]
            segment_end = min(heap[0][1], start)
            if segment_end <= cursor:
                heapq.heappop(heap)
            elif pending and pending[1:] == (cursor, top_priority):
                pending = (pending[0], segment_end, top_priority)
                cursor = segment_end
            else:
                yield from filter(None, [pending])
                pending = (cursor, segment_end, top_priority)
                cursor = segment_end
        cursor = start
        heapq.heappush(heap, (-priority, end))
    yield from filter(None, [pending])


def _assign_cells(
    day_start: int, segments: Iterator[tuple[int, int, int]]
) -> Iterator[tuple[int, ...]]:
    """Yield each of a day's segments once per cell it overlaps, with the cell's width and index.

    On days with more than `CROWD` segments, each uses the narrowest cell width that is at least its length. It then
    overlaps at most two cells, and because segments are disjoint, each cell holds at most about `CROWD` of them.
    """
    head = list(islice(segments, CROWD + 1))
    for start, end, priority in chain(head, segments):
        width = DAY_MICROS
        while len(head) > CROWD and width // CROWD >= end - start:
            width //= CROWD
        for cell in range(
            (start - day_start) // width, (end - 1 - day_start) // width + 1
        ):
            yield start, end, priority, width, cell


def sweep_days(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run `resolve_overlaps` per scope and day on sorted `(scope, day, start, end, priority)` rows and assign cells."""
    rows = chain.from_iterable(
        zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
    )
    segments = (
        (scope, day, *segment)
        for (scope, day), intervals in groupby(rows, key=lambda row: row[:2])
        for segment in _assign_cells(
            day, resolve_overlaps(interval[2:] for interval in intervals)
        )
    )
    while chunk := list(islice(segments, _BATCH_ROWS)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema)
