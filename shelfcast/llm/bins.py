"""Bin packing for a bounded set of lengths: best-fit decreasing, followed by local search."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement

Bin = list[int]
ItemSubset = tuple[int, ...]

# (items received, items returned) by the fuller bin: one plain move and three kinds of swap.
EXCHANGE_SIZES = ((1, 0), (1, 1), (2, 1), (1, 2))


class _BinIndex:
    """An index of bin ids by small integer key, with a bitset for nearest-key lookups."""

    def __init__(self) -> None:
        self.bins: dict[int, set[int]] = defaultdict(set)
        self.used = 0

    def add(self, bin_id: int, keys: Iterable[int]) -> None:
        for key in keys:
            self.bins[key].add(bin_id)
            self.used |= 1 << key

    def remove(self, bin_id: int, keys: Iterable[int]) -> None:
        for key in keys:
            self.bins[key].remove(bin_id)
            if not self.bins[key]:
                self.used ^= 1 << key

    def any_bin(self, key: int) -> int:
        return next(iter(self.bins[key]))

    def at_most(self, key: int) -> int:
        """Return the largest indexed key <= ``key``, or -1 if there is none."""
        return (self.used & ((2 << key) - 1)).bit_length() - 1

    def at_least(self, key: int) -> int:
        """Return the smallest indexed key >= ``key``, or -1 if there is none."""
        upper_bits = self.used >> key << key
        return (upper_bits & -upper_bits).bit_length() - 1


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each length, longest first, to the fullest bin that can hold it."""
    bins, free_space_index = [], _BinIndex()
    for length in sorted(lengths, reverse=True):
        if free_space_index.at_least(length) < 0:
            free_space_index.add(len(bins), [capacity])
            bins.append([])
        free_space = free_space_index.at_least(length)
        bin_id = free_space_index.any_bin(free_space)
        bins[bin_id].append(length)
        free_space_index.remove(bin_id, [free_space])
        free_space_index.add(bin_id, [free_space - length])
    return bins


def _subsets_by_total(items: Bin) -> list[dict[int, ItemSubset]]:
    """For subset sizes 0, 1 and 2, map each achievable total to one subset with that total."""
    counts = Counter(items)
    pairs = combinations_with_replacement(counts, 2)
    return [
        {0: ()},
        {item: (item,) for item in counts},
        {a + b: (a, b) for a, b in pairs if a != b or counts[a] > 1},
    ]


def _move_items(subset: ItemSubset, source: Bin, target: Bin) -> None:
    for item in subset:
        source.remove(item)
        target.append(item)


def _run_exchange_pass(bins: list[Bin], capacity: int) -> bool:
    """Greedily fill each underfull bin, fullest first, by exchanging items with emptier bins.

    Modifies the bins in place and returns whether any exchange was made.
    """
    underfull = [items for items in bins if 0 < sum(items) < capacity]
    underfull.sort(key=sum, reverse=True)
    subsets = [_subsets_by_total(items) for items in underfull]
    indexes = {1: _BinIndex(), 2: _BinIndex()}

    def index_bin(bin_id: int) -> None:
        for size, index in indexes.items():
            index.add(bin_id, subsets[bin_id][size])

    def unindex_bin(bin_id: int) -> None:
        for size, index in indexes.items():
            index.remove(bin_id, subsets[bin_id][size])

    for bin_id in range(len(underfull)):
        index_bin(bin_id)
    improved = False
    for bin_id, target in enumerate(underfull):
        unindex_bin(bin_id)
        while target and (free_space := capacity - sum(target)):
            gain, n_in, n_out, out_total = max(
                (
                    indexes[n_in].at_most(out_total + free_space) - out_total,
                    n_in,
                    n_out,
                    out_total,
                )
                for n_in, n_out in EXCHANGE_SIZES
                for out_total in subsets[bin_id][n_out]
            )
            if gain <= 0:
                break
            source_id = indexes[n_in].any_bin(out_total + gain)
            unindex_bin(source_id)
            _move_items(
                subsets[source_id][n_in][out_total + gain], underfull[source_id], target
            )
            _move_items(subsets[bin_id][n_out][out_total], target, underfull[source_id])
            subsets[bin_id], subsets[source_id] = _subsets_by_total(
                target
            ), _subsets_by_total(underfull[source_id])
            index_bin(source_id)
            improved = True
    return improved


def improve_by_exchanges(bins: list[Bin], capacity: int) -> list[Bin]:
    """Move and swap items until no exchange with an emptier bin can increase a bin's load.

    Every exchange increases the sum of squared loads, so the search terminates. Free space is
    concentrated in the emptiest bins, and bins that become empty are dropped.
    """
    bins = [list(items) for items in bins]
    while _run_exchange_pass(bins, capacity):
        bins = [items for items in bins if items]
    return bins
