"""Vectorized NumPy steps of the journey search that run on executors."""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from trackloom.functions.times import DAY_S

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WEEK_S = 7 * DAY_S

_CANDIDATES_AT_ONCE = 2**19


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_changed = np.ones(len(columns[0]), bool)
    is_changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_changed


def find_pareto_optimal_rows(
    search_ids: np.ndarray, arrivals: np.ndarray, fare_ranks: np.ndarray
) -> np.ndarray:
    """Return the indices of rows that no earlier row of the same search dominates or ties on arrival and fare.

    A lower fare rank has a 0 at the most significant bit where it differs from a higher one. So for each bit, rows
    are grouped by their higher bits, and those with a 1 are compared with the running minimum arrival of those with a 0.
    """
    max_rank = int(fare_ranks.max(initial=0))
    sentinel_arrival = arrivals.max(initial=0) + 1
    ranks = fare_ranks.astype(np.min_scalar_type(max_rank))
    indices = np.arange(len(fare_ranks))
    for shift in range(max_rank.bit_length(), -1, -1):
        sorted_indices = indices[np.argsort(ranks[indices] >> shift, kind="stable")]
        sorted_ranks = ranks[sorted_indices]
        sorted_arrivals = arrivals[sorted_indices]
        is_bit_set = sorted_ranks & (1 << shift >> 1) > 0
        # Offset each group below all previous ones so that a single running minimum resets at every group boundary.
        group_offsets = (sentinel_arrival + 1) * np.cumsum(
            change_mask(sorted_ranks >> shift, search_ids[sorted_indices])
        )
        running_min = np.minimum.accumulate(
            np.where(is_bit_set, sentinel_arrival, sorted_arrivals) - group_offsets
        )
        is_dominated = np.zeros(len(fare_ranks), bool)
        is_dominated[sorted_indices[1:]] = (
            running_min[:-1] <= (sorted_arrivals - group_offsets)[1:]
        ) & (is_bit_set[1:] | (not shift))
        indices = indices[~is_dominated[indices]]
    return indices


class _Journeys(NamedTuple):
    """A columnar batch of journeys. ``origin`` is 7 * station + day; ``ride`` is the leg appended to ``parent``."""

    origin: np.ndarray
    station: np.ndarray
    departure: np.ndarray
    arrival: np.ndarray
    cents: np.ndarray
    ride: np.ndarray
    parent: np.ndarray

    def take(self, rows: np.ndarray | slice) -> _Journeys:
        return _Journeys(*(column[rows] for column in self))

    def followed_by(self, other: _Journeys) -> _Journeys:
        return _Journeys(*map(np.concatenate, zip(self, other)))


class Timetable:
    """One network's weekly rides, with stations and trains encoded as indices in id order."""

    def __init__(self, rides: pa.Table, min_change_s: int) -> None:
        rides = rides.sort_by(
            [(name, "ascending") for name in ("station_id", "next_id", "leaves")]
        )
        self._ids, station_indices = np.unique(
            [rides["station_id"], rides["next_id"]], return_inverse=True
        )
        self._from, self._to = station_indices.reshape(2, -1)
        self._train_numbers = rides["train_no"].unique().sort()
        self._trains = pc.index_in(rides["train_no"], self._train_numbers).to_numpy()
        self._leaves, self._ride_s, self._tickets = (
            rides[name].to_numpy() for name in ("leaves", "ride_s", "ticket")
        )
        self._min_change_s = min_change_s

        # Concatenate two weeks of departures per link on one time axis, dropping rides where a later one arrives no later.
        is_link_start = change_mask(self._from, self._to)
        self._first_links = np.searchsorted(
            self._from[is_link_start], np.arange(len(self._ids) + 1)
        )
        departures = (
            3 * WEEK_S * (np.cumsum(is_link_start) - 1)
            + self._leaves
            + np.array([[0], [WEEK_S]])
        ).ravel()
        time_order = np.argsort(departures)
        arrivals = departures[time_order] + self._ride_s[time_order % len(rides)]
        is_non_dominated = arrivals < np.append(
            np.minimum.accumulate(arrivals[:0:-1])[::-1], arrivals.max() + 1
        )
        self._useful_times = departures[time_order[is_non_dominated]]
        self._useful_rides = time_order[is_non_dominated] % len(rides)

    def journeys(self, lane: int, n_lanes: int) -> pa.Table:
        """Return all Pareto-optimal journeys from the stations whose index modulo ``n_lanes`` equals ``lane``."""
        rides = np.flatnonzero(self._from % n_lanes == lane)
        days, departures = np.divmod(self._leaves[rides], DAY_S)
        endpoints = (7 * self._from[rides] + days, self._to[rides])
        times = (departures, departures + self._ride_s[rides])
        candidates = _Journeys(
            *endpoints, *times, self._tickets[rides], rides, parent=np.zeros_like(rides)
        )
        accepted = candidates.take(slice(0))
        paths = np.empty((1, 0), np.intp)
        frontier = self._unbeaten(accepted, candidates, paths)
        tables = []
        while len(frontier.ride) or not tables:
            accepted = accepted.followed_by(frontier)
            paths = np.column_stack([paths[frontier.parent], frontier.ride])
            tables.append(self._as_table(frontier, paths))
            extended = frontier.take(slice(0))
            cumulative_counts = np.diff(self._first_links)[frontier.station].cumsum()
            for chunk in np.split(
                np.arange(len(paths)),
                np.flatnonzero(change_mask(cumulative_counts // _CANDIDATES_AT_ONCE))[
                    1:
                ],
            ):
                extended = self._unbeaten(
                    accepted,
                    extended.followed_by(self._one_train_further(frontier, chunk)),
                    paths,
                )
            frontier = extended
        return pa.concat_tables(tables)

    def _one_train_further(self, journeys: _Journeys, indices: np.ndarray) -> _Journeys:
        """Extend the journeys at ``indices`` to each neighbour by the earliest-arriving ride, as all rides on a link cost the same."""
        link_starts = self._first_links[journeys.station[indices]]
        link_ends = self._first_links[journeys.station[indices] + 1]
        parents = np.repeat(indices, link_ends - link_starts)
        links = np.arange(len(parents)) + np.repeat(
            link_ends - np.cumsum(link_ends - link_starts), link_ends - link_starts
        )
        origin, _, departure, arrival, cents, *_ = journeys.take(parents)
        ready_times = (
            3 * WEEK_S * links
            + (origin % 7 * DAY_S + arrival + self._min_change_s) % WEEK_S
        )
        next_departure_idx = np.searchsorted(self._useful_times, ready_times)
        rides = self._useful_rides[next_departure_idx]
        arrival += (
            self._min_change_s
            + self._useful_times[next_departure_idx]
            - ready_times
            + self._ride_s[rides]
        )
        extended = _Journeys(
            origin,
            self._to[rides],
            departure,
            arrival,
            cents + self._tickets[rides],
            rides,
            parents,
        )
        return extended.take(extended.station != origin // 7)

    def _unbeaten(
        self, existing: _Journeys, candidates: _Journeys, paths: np.ndarray
    ) -> _Journeys:
        """Return the non-dominated candidates that tie with no existing journey, breaking ties by trains, then stops."""
        combined = existing.followed_by(candidates)
        search_ids = combined.origin * len(self._ids) + combined.station
        fare_ranks = np.unique(combined.cents, return_inverse=True)[1]
        sort_keys = (
            combined.arrival * len(fare_ranks) + fare_ranks,
            (search_ids + 1) * DAY_S - combined.departure,
        )
        order = np.lexsort(sort_keys)
        optimal_rows = find_pareto_optimal_rows(
            search_ids[order], combined.arrival[order], fare_ranks[order]
        )
        tie_groups = np.cumsum(change_mask(*(key[order] for key in sort_keys)))
        is_optimal_candidate = np.isin(
            tie_groups,
            tie_groups[optimal_rows[order[optimal_rows] >= len(existing.ride)]],
            kind="table",
        )
        optimal_candidates = combined.take(order[is_optimal_candidate])
        tie_groups = tie_groups[is_optimal_candidate]
        rides = np.column_stack(
            [paths[optimal_candidates.parent], optimal_candidates.ride]
        ).T[::-1]
        tiebreak_order = np.lexsort(
            [*self._to[rides], *self._trains[rides], tie_groups]
        )
        return optimal_candidates.take(tiebreak_order[change_mask(tie_groups)])

    def _as_table(self, journeys: _Journeys, paths: np.ndarray) -> pa.Table:
        def to_list_array(values: pa.Array, indices: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(
                indices.shape[1] * np.arange(len(indices) + 1),
                values.take(indices.ravel()),
            )

        return pa.table(
            {
                "day_of_week": journeys.origin % 7 + 1,
                "start_id": self._ids[journeys.origin // 7],
                "station_id": self._ids[journeys.station],
                "departure_s": journeys.departure,
                "arrival_s": journeys.arrival,
                "cents": journeys.cents,
                "trains": to_list_array(self._train_numbers, self._trains[paths]),
                "via_ids": to_list_array(pa.array(self._ids), self._to[paths[:, :-1]]),
            }
        )
