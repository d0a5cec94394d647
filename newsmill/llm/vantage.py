"""Vantage-point trees over 64-bit fingerprints under the Hamming distance.

A node holds a vantage fingerprint and a radius: points within the radius go
inside, the others outside. A point looking for partners within ``reach`` bits
must visit a side only if the triangle bound allows a partner there.

Distances between unrelated 64-bit fingerprints lie so close together that
whole-fingerprint balls prune little. Two fingerprints that differ in at most
D bits, however, differ in at most one bit within one of D // 2 + 1 parts of
the 64. So there is one tree per part: its nodes may measure distance within
the part, with reach 1, or over all bits, with reach D. Both bounds are exact.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)
# Pairs of fingerprints compared at once when a node is not split any further.
BLOCK_PAIRS = 1 << 19


class Ball(NamedTuple):
    vantage: np.uint64
    mask: np.uint64
    reach: int
    radius: int


def part_masks(max_distance: int) -> list[np.uint64]:
    """Masks of the parts of which one must hold at most one differing bit."""
    cuts = np.linspace(0, 64, max_distance // 2 + 2).astype(int)
    return [np.uint64(((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1)) for lo, hi in zip(cuts, cuts[1:])]


def _distance(points: np.ndarray, ball: Ball) -> np.ndarray:
    return np.bitwise_count((points ^ ball.vantage) & ball.mask).astype(np.int16)


def choose_ball(points: np.ndarray, part: np.uint64, max_distance: int) -> Ball | None:
    """The ball that leaves the fewest comparisons, judged on up to 256 of the points; None if none helps."""
    few = points[:: max(1, len(points) // 256)][:256]
    best, least = None, 0.85 * len(few) ** 2
    for mask, reach in ((part, min(1, max_distance)), (ALL_BITS, max_distance)):
        for vantage in few[:: max(1, len(few) // 4)][:4]:
            d = _distance(few, Ball(vantage, mask, reach, 0))
            middle = int(np.median(d))
            for radius in (middle - 1, middle):
                near, far = np.count_nonzero(d <= radius), np.count_nonzero(d > radius)
                work = near * np.count_nonzero(d - reach <= radius) + far * np.count_nonzero(d + reach > radius)
                if near and far and work < least:
                    best, least = Ball(vantage, mask, reach, radius), work
    return best


def sides(points: np.ndarray, home: np.ndarray, ball: Ball):
    """For inside and outside: which points must visit it, and which of them live there."""
    d = _distance(points, ball)
    inside = d <= ball.radius
    for visit, lives in ((d - ball.reach <= ball.radius, inside), (d + ball.reach > ball.radius, ~inside)):
        at = np.flatnonzero(visit)
        yield at, home[at] & lives[at]


def build_tree(sample: np.ndarray, part: np.uint64, max_distance: int, shard_sample: int, first_shard: int) -> list:
    """Nodes ``(ball, inside, outside)`` or shard numbers, the root first, with about ``shard_sample`` sampled points a shard."""
    nodes: list = [None]
    todo, shard = [(0, sample)], first_shard
    while todo:
        at, points = todo.pop()
        ball = choose_ball(points, part, max_distance) if len(points) > shard_sample else None
        if ball is None:
            nodes[at] = shard
            shard += 1
            continue
        inside = _distance(points, ball) <= ball.radius
        nodes[at] = (ball, len(nodes), len(nodes) + 1)
        todo += [(len(nodes), points[inside]), (len(nodes) + 1, points[~inside])]
        nodes += [None, None]
    return nodes


def route(nodes: list, points: np.ndarray):
    """``(shard, indices, home)`` for every shard that some point must visit."""
    todo = [(0, np.arange(len(points)), np.ones(len(points), bool))]
    while todo:
        at, index, home = todo.pop()
        if not len(index):
            continue
        if not isinstance(nodes[at], tuple):
            yield nodes[at], index, home
            continue
        ball, *children = nodes[at]
        for child, (visit, lives) in zip(children, sides(points[index], home, ball)):
            todo.append((child, index[visit], lives))


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking ``a`` with ``b``; a label is the index of the smallest member known so far."""
    while True:
        la, lb = label[a], label[b]
        open_ = la != lb
        if not open_.any():
            return label
        a, b = a[open_], b[open_]
        np.minimum.at(label, np.maximum(la, lb)[open_], np.minimum(la, lb)[open_])
        while not np.array_equal(label, up := label[label]):
            label = up


def link_shard(points: np.ndarray, home: np.ndarray, part: np.uint64, max_distance: int) -> np.ndarray:
    """For each point the index of its group's first member, linking visitors and residents of one shard.

    The shard is split by further balls as long as that saves comparisons.
    Links are merged at once, so a dense group costs one link per member.
    """
    label = np.arange(len(points))
    todo = [(np.arange(len(points)), home)]
    while todo:
        index, lives = todo.pop()
        residents = index[lives]
        if not len(residents) or len(index) < 2:
            continue
        ball = choose_ball(points[residents], part, max_distance) if len(index) * len(residents) > BLOCK_PAIRS // 8 else None
        if ball is not None:
            todo += [(index[visit], inner) for visit, inner in sides(points[index], lives, ball)]
            continue
        step = max(1, BLOCK_PAIRS // len(residents))
        for at in range(0, len(index), step):
            some = index[at : at + step]
            x, y = np.nonzero(np.bitwise_count(points[some][:, None] ^ points[residents][None, :]) <= max_distance)
            label = _join(label, some[x], residents[y])
    return label
