"""BagMinHash signatures (Ertl, 2018): a component's collision probability equals the weighted Jaccard similarity.

Every element has a Poisson process of rate 1 for each unit of its weight, seeded only by the element and the unit.
Each point is assigned to a random component, and each component keeps its earliest point. Two bags keep the same point
if and only if the earliest point of their union comes from a unit present in both.

Instead of being enumerated, units are grouped into dyadic intervals (0,1], (1,2], (2,4], (4,8] and so on, each with one
process whose rate is the interval's width. An interval is bisected only if its first point arrives before the time
horizon by which all components are filled, so the cost is logarithmic in the weight.
"""

from typing import NamedTuple

import numpy as np

from epiframe.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges

# Use integer ticks so that sums of waiting times do not depend on batching.
_TICKS_PER_TIME_UNIT = 2.0**40
_INFINITE_TIME = np.iinfo(np.int64).max
_POINTS_PER_BATCH = 2**15


class Bags(NamedTuple):
    """Non-empty bags (multisets) as a ragged array of distinct elements, integer weights and per-bag offsets."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def totals(self) -> np.ndarray:
        """Total weight of each bag."""
        return np.add.reduceat(self.weights, self.offsets[:-1])


class _Processes(NamedTuple):
    """Poisson processes as parallel arrays of bag index, RNG state and next arrival time."""

    bags: np.ndarray
    states: np.ndarray
    times: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Processes":
        return _Processes(self.bags[indexer], self.states[indexer], self.times[indexer])


def compute_signatures(bags: Bags, size: int) -> np.ndarray:
    """Return one signature of ``size`` components per bag. Each signature is independent of the other bags."""
    min_times = np.full((len(bags.offsets) - 1, size), _INFINITE_TIME)
    # About 90% of signatures are complete by this horizon. The rest are retried with a larger one.
    horizons = (
        _TICKS_PER_TIME_UNIT * size * (np.log(size) + 2.3) / bags.totals
    ).astype(np.int64) + 2
    pending = np.arange(len(min_times))
    while len(pending):
        counts = np.diff(bags.offsets)[pending]
        indices = concat_ranges(bags.offsets[pending], counts)
        units = _find_units_within_horizon(
            np.repeat(pending, counts),
            bags.elements[indices],
            bags.weights[indices],
            horizons,
        )
        _record_points(units, horizons, min_times)
        pending = pending[min_times[pending].max(axis=1) > horizons[pending]]
        horizons += horizons // 2
    return min_times.view(np.uint64)


def _sample_waiting_times(
    rng_states: np.ndarray, rates: np.ndarray | int = 1
) -> np.ndarray:
    """Sample exponential waiting times from the high 48 bits of the RNG states."""
    uniform = ((rng_states >> 16).view(np.int64) + 0.5) * 2.0**-48
    return (np.log(uniform) * (-_TICKS_PER_TIME_UNIT / rates)).astype(np.int64)


def _find_units_within_horizon(
    bag_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, horizons: np.ndarray
) -> _Processes:
    """Return the process for each unit of an element's weight whose first point arrives by its bag's horizon."""
    seeds = mix64(elements)
    first_units = _Processes(bag_ids, seeds, _sample_waiting_times(seeds))
    units = [first_units.take(np.flatnonzero(first_units.times <= horizons[bag_ids]))]

    multi_unit_indices = np.flatnonzero(weights > 1)
    extra_intervals = np.frexp(weights[multi_unit_indices] - 1)[1]
    element_indices = np.repeat(multi_unit_indices, extra_intervals)
    starts = 1 << concat_ranges(0, extra_intervals)
    rng_states = mix64(seeds[element_indices] ^ starts.view(np.uint64))
    widths = starts
    weights = weights[element_indices]
    processes = _Processes(
        bag_ids[element_indices], rng_states, _sample_waiting_times(rng_states, widths)
    )
    while len(starts):
        is_active = (processes.times <= horizons[processes.bags]) & (starts < weights)
        units.append(processes.take(is_active & (widths == 1)))
        to_split = is_active & (widths > 1)
        parents = processes.take(to_split)
        starts = starts[to_split]
        widths = widths[to_split] // 2
        weights = weights[to_split]
        # Assign the point to either half with equal probability. The sibling half's process restarts at that time.
        chosen_states = mix64(parents.states ^ 1)
        sibling_states = mix64(parents.states ^ 3)
        chosen_offsets = (chosen_states & 1).view(np.int64) * widths
        times = np.concatenate(
            [
                parents.times,
                parents.times + _sample_waiting_times(sibling_states, widths),
            ]
        )
        processes = _Processes(
            np.tile(parents.bags, 2),
            np.concatenate([chosen_states, sibling_states]),
            times,
        )
        starts = np.concatenate(
            [starts + chosen_offsets, starts + widths - chosen_offsets]
        )
        widths = np.tile(widths, 2)
        weights = np.tile(weights, 2)
    return _Processes(*map(np.concatenate, zip(*units)))


def _record_points(
    units: _Processes, horizons: np.ndarray, min_times: np.ndarray
) -> None:
    """Advance each unit's process past its horizon, updating the minimum time per bag and component in place."""
    size, num_drawn = min_times.shape[1], 0
    while len(units.bags):
        steps = min(_POINTS_PER_BATCH // len(units.bags) + 1, num_drawn + 1)
        draws = mix64(
            np.arange(num_drawn + 1, num_drawn + steps + 1, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
            + units.states
        )
        waiting_times = _sample_waiting_times(draws)
        next_times = units.times + (
            waiting_times.cumsum(axis=0) if steps > 1 else waiting_times
        )
        components = units.bags * size + ((draws & 0xFFFF).view(np.int64) * size >> 16)
        np.minimum.at(
            min_times.ravel(), components.ravel(), (next_times - waiting_times).ravel()
        )
        units = units._replace(times=next_times[-1]).take(
            np.flatnonzero(next_times[-1] <= horizons[units.bags])
        )
        num_drawn += steps
