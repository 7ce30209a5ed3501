"""Per-pool matching steps. See `remitweave.operators.assignment` for terminology."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from typing import NamedTuple


class Queue(NamedTuple):
    """Key for a pool's payments made on a given day, or its invoices due on that day."""

    day: int
    is_payment: bool


def walk(rows: list[dict], last_gap: int | None = None) -> list[dict]:
    """Greedily match payments to invoices by increasing day gap, up to `last_gap` if given.

    `rows` must be in feed order.
    """
    pending: dict[Queue, deque] = defaultdict(deque)
    for row_index, row in enumerate(rows):
        pending[Queue(row["day"], row["is_payment"])].append(row_index)

    pairs = []
    for gap, group in _iter_match_groups(pending):
        if last_gap is not None and gap > last_gap:
            break
        heap = [
            (pending[queue][0], i) for i, queue in enumerate(group) if queue.is_payment
        ]
        heapify(heap)
        while heap:
            _, i = heappop(heap)
            payment_queue = pending[group[i]]
            neighbors = [
                pending[group[j]] for j in (i - 1, i + 1) if 0 <= j < len(group)
            ]
            if invoice_queue := min(filter(None, neighbors), default=None):
                payment_id = rows[payment_queue.popleft()]["id"]
                invoice_id = rows[invoice_queue.popleft()]["id"]
                pairs.append(
                    {
                        "payment_id": payment_id,
                        "invoice_id": invoice_id,
                        "gap_days": gap,
                    }
                )
                if payment_queue:
                    heappush(heap, (payment_queue[0], i))
    return pairs


def plan(queue_sizes: list[dict]) -> list[dict]:
    """Assign rank ranges of a pool's queues to match groups (`contest`) using only queue sizes.

    If sizes cannot determine which rows remain after a group is matched, its queues are unresolved.
    Later groups that involve them are also unresolved and are deferred to the next pass.
    """
    pending = {
        Queue(size["day"], size["is_payment"]): size["count"] for size in queue_sizes
    }
    matched_counts = Counter()
    unresolved = set()
    entries = []
    for group_id, (gap, group) in enumerate(_iter_match_groups(pending)):
        if not unresolved.isdisjoint(group):
            unresolved.update(group)
            continue
        max_pairs = min(
            sum(pending[queue] for queue in group[side::2]) for side in (0, 1)
        )
        candidate_counts = {queue: min(pending[queue], max_pairs) for queue in group}
        is_chain = len(group) > 3
        for queue, count in candidate_counts.items():
            rank_range = {
                "first": matched_counts[queue] + 1,
                "last": matched_counts[queue] + count,
            }
            entries.append(
                {
                    "contest": group_id,
                    "gap": gap,
                    "is_chain": is_chain,
                    **queue._asdict(),
                    **rank_range,
                }
            )
        if is_chain or sum(candidate_counts.values()) > 2 * max_pairs:
            unresolved.update(group)
        else:
            matched_counts.update(candidate_counts)
            pending.update(
                {queue: pending[queue] - candidate_counts[queue] for queue in group}
            )
    return entries


def _iter_match_groups(
    pending: Mapping[Queue, object],
) -> Iterator[tuple[int, list[Queue]]]:
    """Yield `(gap, group)` pairs in order of increasing gap.

    A group is a run of alternating non-empty payment and invoice queues spaced `gap` days apart.
    `pending` is reread for each gap, so queues that the caller has emptied are skipped.
    """
    gap = -1
    while queue_pairs := _find_next_nearest_queues(
        [queue for queue, rows in pending.items() if rows], beyond=gap
    ):
        groups: dict[Queue, list[Queue]] = {}
        for earlier, later in sorted(queue_pairs):
            gap = later.day - earlier.day
            groups[later] = [*groups.pop(earlier, [earlier]), later]
        for group in groups.values():
            yield gap, group


def _find_next_nearest_queues(queues: list[Queue], beyond: int) -> list[list[Queue]]:
    """Return the payment/invoice queue pairs with the smallest gap greater than `beyond` days."""
    due_days = sorted(queue.day for queue in queues if not queue.is_payment)
    pairs_by_gap = defaultdict(list)
    for payment_queue in (queue for queue in queues if queue.is_payment):
        prev_index = bisect_left(due_days, payment_queue.day - beyond) - 1
        next_index = bisect_right(due_days, payment_queue.day + beyond)
        for day in {
            due_days[i] for i in (prev_index, next_index) if 0 <= i < len(due_days)
        }:
            pairs_by_gap[abs(day - payment_queue.day)].append(
                sorted([payment_queue, Queue(day, False)])
            )
    return pairs_by_gap[min(pairs_by_gap)] if pairs_by_gap else []
