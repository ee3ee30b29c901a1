"""Weighted k-means and nearest-point distances (numpy kernels for grouped tasks).

Each call handles the stations of one city, or of one strip of a very large city, inside a
grouped pandas task, with all starts computed together, for several sets of weights or seeds at once.
Neighbouring points form tiles, and a tile only looks at centres that can be nearer than those its
points have.
In a small city every point looks at all centres instead, with the same result.
"""

from __future__ import annotations

import zlib

import numpy as np

EARTH_RADIUS_KM = 6371.0
#: A city is small if all starts of one fit together have at most this many distances from points to centres.
TOGETHER = 200_000
#: Distances on earth that are computed together.
PAIRS = 100_000
#: Neighbouring points that look for their nearest centre together.
TILE = 20
#: Neighbouring points whose odds are summed while centres are drawn.
SMALL_TILE = 32


def stable_seed(*parts) -> int:
    """A process-independent seed from text parts (Python's hash() is salted per process)."""
    return zlib.crc32("|".join(str(p) for p in parts).encode("utf-8"))


def _tiles(points: np.ndarray, size: int = TILE) -> list[np.ndarray]:
    """Neighbouring points in groups of about ``size``: strips of the first coordinate, cut along the second."""
    strips = np.array_split(np.argsort(points[:, 0], kind="stable"), max(round((len(points) / size) ** 0.5), 1))
    return [tile for strip in strips for tile in np.array_split(
        strip[np.argsort(points[strip, 1], kind="stable")], max(round(len(strip) / size), 1)) if len(tile)]


def _nearest(points: np.ndarray, centres: np.ndarray, reach: np.ndarray | None = None,
             tiles: list[np.ndarray] | int = TILE, before: tuple | None = None):
    """The nearest centre of each point (ties to the first one) and its squared distance.

    ``centres`` may hold the centres of several runs, which gives a row of results for each.
    ``reach`` is a distance within which each point is known to have a centre; ``tiles`` are
    groups of neighbouring points, or their size.  Neither changes the result.
    ``before`` are the labels and squared distances, a row for each run, before some centres moved, and
    which ones did.  They are brought up to date in place: most points have no moved centre in reach.
    """
    k, shape = centres.shape[-2], (*centres.shape[:-2], len(points))
    x, y = centres.reshape(-1, 2).T.copy()
    runs = len(x) // k
    owner, rows = np.repeat(np.arange(runs), k), np.arange(runs)
    if before is None:
        labels, squared = np.empty((runs, len(points)), np.int64), np.empty((runs, len(points)))
    else:
        labels, squared, moved = before
        moved = moved.ravel()
    far = None if reach is None else reach.reshape(runs, -1).max(axis=0) * (1 + 1e-9) + 1e-12
    near = np.arange(len(x))
    tiles = _tiles(points, tiles) if isinstance(tiles, int) else tiles
    strip = max(round(len(tiles) ** 0.5), 1)  # as many tiles in a row first share a look at all centres

    def within(some, low, high):
        return some[0][(some[1] >= low[0]) & (some[1] <= high[0]) & (some[2] >= low[1]) & (some[2] <= high[1])]

    for i, tile in enumerate(tiles):
        block = points[tile]
        if far is not None:
            if i % strip == 0:
                row = np.concatenate(tiles[i:i + strip])
                around = far[row].max()
                some = np.flatnonzero((x >= points[row, 0].min() - around) & (x <= points[row, 0].max() + around))
                new = some if before is None else some[moved[some]]
                some, new = ((a, x[a], y[a]) for a in (some, new))
            around = far[tile].max()
            box = block.min(axis=0) - around, block.max(axis=0) + around
            if before is not None:
                changed = np.zeros(runs, bool)
                changed[owner[within(new, *box)]] = True
                rows = np.flatnonzero(changed)
                if not len(rows):
                    continue
            near = within(some, *box)
        run = owner[near]
        if before is not None:
            near = near[changed[run]]
            run = (np.cumsum(changed) - 1)[owner[near]]
        first = np.searchsorted(run, np.arange(len(rows)))
        place = np.arange(len(near)) - first[run]
        found = np.full((2, len(rows), 1, place.max() + 1), np.inf)  # runs with fewer centres here are filled up
        found[0, run, 0, place], found[1, run, 0, place] = x[near], y[near]
        apart = block[:, 0, None] - found[0]
        apart *= apart
        other = block[:, 1, None] - found[1]
        other *= other
        apart += other
        best = apart.argmin(axis=2)
        labels[rows[:, None], tile] = near[first[:, None] + best] - rows[:, None] * k
        squared[rows[:, None], tile] = np.take_along_axis(apart, best[:, :, None], axis=2)[:, :, 0]
    return labels.reshape(shape), squared.reshape(shape)


def _first_centres(points: np.ndarray, weights: np.ndarray, draws: np.ndarray, size: int = SMALL_TILE):
    """Points drawn one after another, each with odds of its weight times its squared distance to those drawn.

    ``points`` are in order of their first coordinate; each row of ``weights`` and ``draws`` is a run.
    Also returns each point's squared distance to the nearest of them.  A new centre only
    changes the tiles that have a point farther from its centre than the tile is from the new one,
    and sums per tile and strip lead to the drawn point, so a draw doesn't look at all points.
    """
    n, runs = len(points), np.arange(len(draws))
    across = max(round((n / size / 3) ** 0.5), 1)  # flat tiles: a draw sums up one strip
    parts = max(round(n / size / across), 1)
    strips = np.array_split(np.arange(n), parts)
    starts, lengths = np.array([s[0] for s in strips]), np.array([len(s) for s in strips])
    tiles = [t for s in strips for t in np.array_split(s[np.argsort(points[s, 1], kind="stable")], across)]
    within = np.arange(max(len(t) for t in tiles))
    lasts = np.array([len(t) - 1 for t in tiles])
    real = np.array([t[np.minimum(within, last)] for t, last in zip(tiles, lasts)])
    spare = n + lengths[0]  # odds of places that fill up a tile go here
    place = np.where(within <= lasts[:, None], real, spare)
    x, y = points.T.copy()
    tile_x, tile_y = x[real], y[real]
    west, east, south, north = tile_x.min(axis=1), tile_x.max(axis=1), tile_y.min(axis=1), tile_y.max(axis=1)
    # from each point to each tile, squared
    away = np.maximum(np.maximum(west - x[:, None], x[:, None] - east), 0) ** 2
    away += np.maximum(np.maximum(south - y[:, None], y[:, None] - north), 0) ** 2
    away *= 1 - 1e-9
    tile_weights = weights.take(real, axis=1) * (within <= lasts[:, None])
    odds = np.zeros((len(runs), spare + 1))
    odds[:, :n] = weights
    sums = tile_weights.sum(axis=2)
    farthest = np.full(sums.shape, np.inf)
    squared = np.full((len(runs), *real.shape), np.inf)
    # the same numbers with one row for each tile of each run
    row_weights, row_squared = (a.reshape(-1, len(within)) for a in (tile_weights, squared))
    all_odds, all_sums, all_farthest = odds.ravel(), sums.ravel(), farthest.ravel()
    chosen = np.empty(draws.shape, np.int64)
    along = runs[:, None] * odds.shape[1] + np.arange(lengths[0])
    for i, draw in enumerate(draws.T):
        steps = np.cumsum(sums.reshape(len(runs), parts, across).sum(axis=2), axis=1)
        rest = draw * steps[:, -1]
        strip = np.minimum((steps <= rest[:, None]).sum(axis=1), parts - 1)
        rest -= np.where(strip > 0, steps[runs, strip - 1], 0)
        inner = np.cumsum(all_odds.take(along + starts[strip][:, None]), axis=1)
        pick = starts[strip] + np.minimum((inner <= rest[:, None]).sum(axis=1), lengths[strip] - 1)
        chosen[:, i] = pick
        row = np.flatnonzero(away.take(pick, axis=0) < farthest)
        run, tile = np.divmod(row, len(tiles))
        px, py = x[pick[run]][:, None], y[pick[run]][:, None]
        nearer = (tile_x.take(tile, axis=0) - px) ** 2
        nearer += (tile_y.take(tile, axis=0) - py) ** 2
        np.minimum(nearer, row_squared.take(row, axis=0), out=nearer)
        row_squared[row] = nearer
        all_farthest[row] = nearer.max(axis=1)
        nearer *= row_weights.take(row, axis=0)
        all_sums[row] = nearer.sum(axis=1)
        all_odds[place.take(tile, axis=0) + (run * odds.shape[1])[:, None]] = nearer
    apart = np.empty((len(runs), n))
    apart[:, real] = squared
    return points[chosen], apart


def _drawn_from_all(points: np.ndarray, weights: np.ndarray, draws: np.ndarray):
    """``_first_centres`` for small cities, where a draw looks at all points."""
    odds, squared, chosen = weights, np.full((len(draws), len(points)), np.inf), []
    for draw in draws.T:
        steps = np.cumsum(odds, axis=1)
        pick = np.minimum((steps <= (draw * steps[:, -1])[:, None]).sum(axis=1), len(points) - 1)
        chosen.append(pick)
        squared = np.minimum(squared, ((points - points[pick][:, None]) ** 2).sum(axis=2))
        odds = weights * squared
    return points[np.stack(chosen, axis=1)], squared


def _all_runs(points: np.ndarray, weights: np.ndarray, k: int, draws: np.ndarray, enough: float, small: bool) -> list[tuple]:
    """Centres, the centre of each point and its squared distance, for each row of ``weights`` and ``draws``.

    All runs go on together, as array operations; in a small city each point is compared with every centre.
    """
    n = len(points)
    tiles = None if small else _tiles(points)

    def nearest(centres, reach, before=None):
        if not small:
            return _nearest(points, centres, reach, tiles, before)
        apart = np.zeros((len(centres), n, k))
        for axis in range(points.shape[1]):
            apart += (points[:, axis, None] - centres[:, None, :, axis]) ** 2
        best = apart.argmin(axis=2)
        return best, np.take_along_axis(apart, best[:, :, None], axis=2)[:, :, 0]

    centres, squared = _drawn_from_all(points, weights, draws) if small else _first_centres(points, weights, draws)
    found, going = [None] * len(draws), np.arange(len(draws))
    labels, squared = nearest(centres, np.sqrt(squared))
    while len(going):
        size = len(going) * k
        bins = (labels + np.arange(len(going))[:, None] * k).ravel()
        mass = np.bincount(bins, weights=weights.ravel(), minlength=size).reshape(-1, k)
        moved = centres.copy()
        for axis in range(points.shape[1]):
            total = np.bincount(bins, weights=(weights * points[:, axis]).ravel(), minlength=size).reshape(-1, k)
            np.divide(total, mass, out=moved[:, :, axis], where=mass > 0)
        shift = ((moved - centres) ** 2).sum(axis=2)
        settled = shift.sum(axis=1) <= enough
        centres = moved
        reach = np.sqrt(squared) + np.take_along_axis(np.sqrt(shift), labels, axis=1)
        labels, squared = nearest(centres, reach, (labels, squared, shift > 0))
        for i in np.flatnonzero(settled):
            found[going[i]] = centres[i], labels[i], squared[i]
        if settled.any():
            centres, labels, squared, going, weights = (a[~settled] for a in (centres, labels, squared, going, weights))
    return found


def weighted_kmeans(points, weights, k: int, seed: int, n_init: int = 10, tol: float = 1e-4):
    """Best of ``n_init`` weighted k-means runs; returns (centres, labels, inertia).

    Each run iterates until the squared shift of all centres is at most ``tol`` times the mean
    variance of a coordinate.  Every run draws from its own random sequence, so the result
    depends on the points, their weights and the seed alone.
    """
    return weighted_kmeans_fits(points, [weights], k, [seed], n_init, tol)[0]


def weighted_kmeans_fits(points, weights, k: int, seeds, n_init: int = 10, tol: float = 1e-4) -> list[tuple]:
    """``weighted_kmeans`` of the same points for each row of ``weights`` with its seed, all computed together."""
    points, weights = np.asarray(points, dtype=float), np.asarray(weights, dtype=float)
    k = max(1, min(k, len(np.unique(points, axis=0))))
    order = np.argsort(points[:, 0], kind="stable")
    points, weights = points[order], np.repeat(weights[:, order], n_init, axis=0)
    enough = tol * float(np.mean(np.var(points, axis=0)))
    draws = np.stack([np.random.default_rng([seed, run]).random(k) for seed in seeds for run in range(n_init)])
    runs = _all_runs(points, weights, k, draws, enough, small=n_init * len(points) * k <= TOGETHER)
    scored = [(c, l, float((w * s).sum())) for (c, l, s), w in zip(runs, weights)]
    fits = []
    for i in range(0, len(scored), n_init):
        centres, labels, inertia = min(scored[i:i + n_init], key=lambda r: r[2])
        given = np.empty(len(order), np.int64)
        given[order] = labels
        fits.append((centres, given, inertia))
    return fits


def nearest_on_earth(lat_a, lon_a, lat_b, lon_b):
    """For each point a, the great-circle km to the nearest point b and its index (ties to the first one)."""
    lat_a, lon_a, lat_b, lon_b = (np.radians(np.asarray(x, float)) for x in (lat_a, lon_a, lat_b, lon_b))
    order = np.argsort(lat_b, kind="stable")
    lats, lons, flat = lat_b[order], lon_b[order], np.cos(lat_b[order])

    def angles(a, b):
        half = np.sin((lats[b] - lat_a[a]) / 2) ** 2 + np.cos(lat_a[a]) * flat[b] * np.sin((lons[b] - lon_a[a]) / 2) ** 2
        return 2 * np.arcsin(np.sqrt(np.minimum(half, 1.0)))

    every = np.arange(len(lat_a))
    around = np.clip(np.searchsorted(lats, lat_a)[:, None] + np.arange(-8, 8), 0, len(lats) - 1)
    bound = angles(every[:, None], around).min(axis=1) + 1e-12  # no nearer point is farther in latitude
    low, high = np.searchsorted(lats, lat_a - bound), np.searchsorted(lats, lat_a + bound, side="right")
    found, index = np.empty(len(lat_a)), np.empty(len(lat_a), np.int64)
    ends = np.cumsum(high - low)
    start = 0
    while start < len(every):  # as many points together as have about PAIRS neighbours
        stop = max(int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PAIRS, side="right")), start + 1)
        a = every[start:stop]
        counts = (high - low)[a]
        firsts = np.cumsum(counts) - counts
        b = np.arange(counts.sum()) + np.repeat(low[a] - firsts, counts)
        apart = angles(np.repeat(a, counts), b)
        found[a] = np.minimum.reduceat(apart, firsts)
        index[a] = np.minimum.reduceat(np.where(apart == np.repeat(found[a], counts), order[b], len(lats)), firsts)
        start = stop
    return EARTH_RADIUS_KM * found, index
