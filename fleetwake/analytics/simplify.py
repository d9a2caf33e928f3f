"""Douglas-Peucker simplification of tracks of any length.

Once a track is split at its farthest fix, the two parts are independent. A track too long for one task is
therefore first split into sections that fit, and each section is then simplified with NumPy. The result is
identical to simplifying the whole track at once.

The track is materialized once, as a table of chunks. The fix in a chunk that is farthest from a segment is a vertex
of the chunk's convex hull, so hulls are enough to locate the next split. In each pass, every pending section gets a
task with the chunks near its endpoints and a single hull for the middle. The task keeps splitting until a split falls
in the middle. That split is found by scanning all of the section's chunks in parallel, and the two parts go to
separate tasks in the next pass.

Most splits roughly halve a segment, so a vectorized scan of all fixes is fastest. On looping tracks each split removes
only one lap, so segments still long after many iterations are searched with a hull tree, whatever the section size.
"""

from __future__ import annotations

import itertools
import sys
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from fleetwake.analytics.basics import fixes, filter_timestamped_events
from fleetwake.functions.geo import METRES_PER_DEGREE
from fleetwake.functions.values import floor_div
from fleetwake.operators.joins import (
    broadcast_if_small,
    join_group_aggregates,
    repartition_by_keys,
)
from fleetwake.operators.sequences import scan_by_time, row_number
from fleetwake.schema import JOURNEY_KEYS
from fleetwake.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Distances within this tolerance of the maximum are treated as ties, and the earliest fix is chosen.
_TIE_M = 1e-6
_MAX_CHUNK_FIXES = 8192
# Number of chunks a task loads from each end of its section: at most 16 MB of coordinates.
_END_CHUNKS = 64
_ROUNDS_BEFORE_HULLS = 24
_FEWEST_FIXES_FOR_HULLS = 256
_HULL_FAN = 32
# Sentinel index for the hull vertices that represent a section's unloaded middle chunks.
_FAR = -1
_SECTION = ["track", "section", "last"]


def simplify_tracks(
    events: DataFrame, tolerance_m: float = 10, max_section_fixes: int = 100_000
) -> DataFrame:
    """Return the fixes that approximate each journey's track within ``tolerance_m``, numbered in time order.

    Each track is projected onto a plane at the latitude of its first fix.
    """
    if max_section_fixes < 2:
        raise ValueError("a section has at least its two ends")
    # A journey's row count is an upper bound on its fix count, and is cheaper to compute.
    row_counts = filter_timestamped_events(events).groupBy(*JOURNEY_KEYS).count()
    long_tracks = materialize(
        row_counts.filter(col("count") > max_section_fixes).drop("count"), "long-tracks"
    )
    if long_tracks.isEmpty():
        return _simplify_short_tracks(fixes(events), tolerance_m)

    points = materialize(fixes(events), "fixes")
    long_tracks = broadcast_if_small(long_tracks)
    sections = _split_long_tracks(
        points.join(long_tracks, list(JOURNEY_KEYS), "left_semi"),
        tolerance_m,
        max_section_fixes,
    )
    simplified_sections = _simplify_groups(
        sections, [*JOURNEY_KEYS, "section", "origin_lat"], "origin_lat", tolerance_m
    )
    simplified_long = scan_by_time(
        simplified_sections.drop("point_no").distinct(),
        JOURNEY_KEYS,
        point_no=row_number(),
    )
    simplified_short = _simplify_short_tracks(
        points.join(long_tracks, list(JOURNEY_KEYS), "left_anti"), tolerance_m
    )
    return simplified_short.union(
        simplified_long.withColumn("point_no", col("point_no").cast("int")).select(
            simplified_short.columns
        )
    )


def _simplify_short_tracks(points: DataFrame, tolerance_m: float) -> DataFrame:
    return _simplify_groups(points, JOURNEY_KEYS, col("track")[0]["lat"], tolerance_m)


def _split_long_tracks(
    points: DataFrame, tolerance_m: float, max_fixes: int
) -> DataFrame:
    """Assign the fixes of long tracks to a ``section``.

    Adjacent sections share an endpoint. A long section already within tolerance keeps only its endpoints.
    """
    chunk_fixes = min(max_fixes // 2, _MAX_CHUNK_FIXES)
    chunks = materialize(_build_chunks(points, chunk_fixes), "chunks")
    endpoints = lit(0).cast("bigint").alias("section"), (F.sum("n_fixes") - 1).alias(
        "last"
    )
    pending = chunks.groupBy("track").agg(*endpoints)
    finished = []
    while True:
        parts = materialize(
            _split_near_endpoints(pending, chunks, chunk_fixes, tolerance_m, max_fixes),
            "sections",
        )
        finished.append(parts.filter(col("segment").isNull()))
        unfinished = parts.filter(col("segment").isNotNull())
        if unfinished.isEmpty():
            break
        pending = _split_at_farthest_fix(unfinished, chunks, chunk_fixes)

    indexes = when(col("is_long"), array("section", "last")).otherwise(
        sequence("section", "last")
    )
    section_indexes = repartition_by_keys(
        reduce(DataFrame.union, finished), "track", "section"
    ).withColumn("index", explode(indexes))
    points = chunks.select(
        "track",
        "track.*",
        "origin_lat",
        "chunk",
        posexplode("fixes").alias("index", "fix"),
    )
    return points.withColumn("index", col("chunk") * chunk_fixes + col("index")).join(
        section_indexes, ["track", "index"]
    )


def _build_chunks(points: DataFrame, chunk_fixes: int) -> DataFrame:
    """Group ``fixes`` into chunks, with projected coordinates as complex numbers (``places``) and a convex ``hull``."""

    @arrow_udf("binary")
    def project_to_plane(
        lats: pa.Array, longs: pa.Array, origin_lats: pa.Array
    ) -> pa.Array:
        rows = zip(lats, longs, np.cos(np.radians(origin_lats)))
        degrees = (
            long.values.to_numpy() * long_scale + 1j * lat.values.to_numpy()
            for lat, long, long_scale in rows
        )
        return pa.array(
            [(METRES_PER_DEGREE * coords).tobytes() for coords in degrees], pa.binary()
        )

    origins = points.groupBy(*JOURNEY_KEYS).agg(
        min_by("fix.lat", "tst").alias("origin_lat")
    )
    chunk = floor_div(col("fix_no") - 1, chunk_fixes).alias("chunk")
    return (
        scan_by_time(points, JOURNEY_KEYS, fix_no=row_number())
        .join(broadcast_if_small(origins), list(JOURNEY_KEYS))
        .groupBy(struct(*JOURNEY_KEYS).alias("track"), "origin_lat", chunk)
        .agg(
            sort_array(collect_list("fix")).alias("fixes"), count("*").alias("n_fixes")
        )
        .withColumn("places", project_to_plane("fixes.lat", "fixes.long", "origin_lat"))
        .withColumn("hull", _merge_hulls(array("places")))
    )


def _join_chunks(sections: DataFrame, chunks: DataFrame, chunk_fixes: int) -> DataFrame:
    chunk_ids = sequence(
        floor_div(col("section"), chunk_fixes), floor_div(col("last"), chunk_fixes)
    )
    section_chunks = broadcast_if_small(
        sections.withColumn("chunk", explode(chunk_ids))
    )
    return chunks.select("track", "chunk", "places", "hull").join(
        section_chunks, ["track", "chunk"]
    )


def _split_near_endpoints(
    sections: DataFrame,
    chunks: DataFrame,
    chunk_fixes: int,
    tolerance_m: float,
    max_fixes: int,
) -> DataFrame:
    """Split each section into parts. Parts that need another split have their endpoint coordinates in ``segment``."""
    schema = sections.select(
        *_SECTION,
        lit(None).cast("boolean").alias("is_long"),
        lit(None).cast("binary").alias("segment"),
    ).schema

    def split_section(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = next(batches)
        types = (pa.int64(), pa.int64(), pa.bool_(), pa.binary())
        section = _PartiallyLoadedSection(
            (row for batch in itertools.chain([head], batches) for row in _rows(batch)),
            chunk_fixes,
        )
        parts = section.parts(
            head["section"][0].as_py(), head["last"][0].as_py(), tolerance_m, max_fixes
        )
        for part_batch in itertools.batched(parts, _MAX_CHUNK_FIXES):
            track = head["track"].take([0] * len(part_batch))
            yield pa.record_batch(
                [track, *map(pa.array, zip(*part_batch), types)], schema.names
            )

    rows = _join_chunks(sections, chunks, chunk_fixes)
    first_middle_chunk = floor_div(col("section"), chunk_fixes) + _END_CHUNKS
    is_middle = col("chunk").between(
        first_middle_chunk, floor_div(col("last"), chunk_fixes) - _END_CHUNKS
    )
    middle_hulls = (
        rows.filter(is_middle)
        .groupBy(*_SECTION, floor_div(col("chunk"), _END_CHUNKS))
        .agg(collect_list("hull").alias("hulls"))
        .select(*_SECTION, first_middle_chunk, _merge_hulls(col("hulls")), lit(True))
    )
    rows = (
        rows.filter(~is_middle)
        .select(*_SECTION, "chunk", "places", lit(False).alias("is_far"))
        .union(middle_hulls)
    )
    return (
        repartition_by_keys(rows, "track", "section")
        .groupBy("track", "section")
        .applyInArrow(split_section, schema)
    )


def _split_at_farthest_fix(
    sections: DataFrame, chunks: DataFrame, chunk_fixes: int
) -> DataFrame:
    """Split each section in two at the fix farthest from its ``segment``."""
    schema = sections.select(
        *_SECTION, col("last").alias("cut"), lit(None).cast("double").alias("offset")
    ).schema

    def find_split_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, row in enumerate(_rows(batch)):
                indexes = row["chunk"] * chunk_fixes + np.arange(
                    len(places := np.frombuffer(row["places"], complex))
                )
                is_interior = (row["section"] < indexes) & (indexes < row["last"])
                distances = np.where(
                    is_interior,
                    _distances_to_segment(
                        *np.frombuffer(row["segment"], complex), places
                    ),
                    -1,
                )
                # Only a fix that sets a new running maximum can be the earliest in a tie.
                running_maxima, positions = np.unique(
                    np.maximum.accumulate(distances), return_index=True
                )
                positions = positions[running_maxima >= running_maxima[-1] - _TIE_M]
                keys = batch.select(_SECTION).take([row_index] * len(positions)).columns
                yield pa.record_batch(
                    [
                        *keys,
                        pa.array(indexes[positions]),
                        pa.array(distances[positions]),
                    ],
                    schema.names,
                )

    candidates = materialize(
        _join_chunks(sections, chunks, chunk_fixes)
        .drop("hull")
        .mapInArrow(find_split_candidates, schema),
        "peaks",
    )
    max_distances = candidates.groupBy(_SECTION).agg(F.max("offset").alias("greatest"))
    tied = join_group_aggregates(candidates, max_distances, _SECTION).filter(
        col("offset") >= col("greatest") - _TIE_M
    )
    splits = tied.groupBy(_SECTION).agg(F.min("cut").alias("cut"))
    return splits.select(
        "track",
        F.stack(lit(2), "section", "cut", "cut", "last").alias("section", "last"),
    )


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    return (
        batch.slice(row_index, 1).drop_columns("track").to_pylist()[0]
        for row_index in range(len(batch))
    )


def _merge_hulls(packed_places: Column) -> Column:
    @arrow_udf("binary")
    def compute_hulls(packed_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                _hull(np.frombuffer(b"".join(row.as_py()), complex)).tobytes()
                for row in packed_lists
            ],
            pa.binary(),
        )

    return compute_hulls(packed_places)


def _hull(places: np.ndarray) -> np.ndarray:
    """Compute the convex hull vertices using Andrew's monotone chain algorithm."""
    sorted_points = np.unique(places).tolist()
    vertices = []
    for sweep in (sorted_points, sorted_points[::-1]):
        chain = []
        for point in sweep:
            while (
                len(chain) > 1
                and ((chain[-1] - chain[-2]).conjugate() * (point - chain[-2])).imag
                <= 0
            ):
                chain.pop()
            chain.append(point)
        vertices += chain
    return np.unique(vertices)


class _PartiallyLoadedSection:
    """A section with only the chunks near its endpoints in memory. The middle is represented by its convex hull."""

    def __init__(self, chunks: Iterable[dict], chunk_fixes: int) -> None:
        places, indexes = {}, {}
        for chunk in chunks:
            chunk_id = chunk["chunk"]
            coords = np.frombuffer(chunk["places"], complex)
            places[chunk_id] = coords = (
                _hull(np.append(places[chunk_id], coords))
                if chunk_id in places
                else coords
            )
            indexes[chunk_id] = (
                np.full(len(coords), _FAR)
                if chunk["is_far"]
                else chunk_id * chunk_fixes + np.arange(len(coords))
            )
        self._places, self._indexes = (
            np.concatenate([by_chunk[n] for n in sorted(by_chunk)])
            for by_chunk in (places, indexes)
        )

    def parts(
        self, first: int, last: int, tolerance_m: float, max_fixes: int
    ) -> Iterator[tuple]:
        """Yield ``(first, last, is_long, segment)`` per part. ``segment`` is set if its split point is not loaded."""
        tree = _HullTree(self._places, rounds_without=_ROUNDS_BEFORE_HULLS)
        stack = [[int(np.argmax(self._indexes == index)) for index in (first, last)]]
        while stack:
            low, high = endpoints = stack.pop()
            first, last = self._indexes[endpoints].tolist()
            is_long = last - first >= max_fixes
            distance_m, split = tree.farthest(low, high) if is_long else (0, None)
            if not (is_long and distance_m > tolerance_m):
                yield first, last, is_long, None
            elif self._indexes[split] == _FAR:
                yield first, last, is_long, self._places[endpoints].tobytes()
            else:
                stack += sorted(
                    [[low, split], [split, high]], key=lambda part: part[0] - part[1]
                )


class _HullTree:
    """A tree of convex hulls with a fan-out of 32. Each level stores its hulls' vertices and their index bounds.

    Building hulls only pays off over many splits, so it is deferred until searches have covered the equivalent
    of ``rounds_without`` full scans of the points.
    """

    def __init__(self, places: np.ndarray, rounds_without: int = 0) -> None:
        self._places = places
        self._levels = [(places, np.arange(len(places) + 1))]
        self._patience = rounds_without * len(places)

    def parts(self, tolerance_m: float) -> Iterator[tuple[int, int, bool]]:
        """Split until every part is short or within tolerance, yielding ``(first, last, is_short)`` for each."""
        stack = [(0, len(self._places) - 1)]
        while stack:
            first, last = stack.pop()
            is_short = last - first < _FEWEST_FIXES_FOR_HULLS
            distance_m, split = (0, None) if is_short else self.farthest(first, last)
            if is_short or distance_m <= tolerance_m:
                yield first, last, is_short
            else:
                stack += [(first, split), (split, last)]

    def farthest(self, first: int, last: int) -> tuple[float, int]:
        """Return the distance and index of the interior point farthest from the segment ``first`` to ``last``.

        Among the hulls covering the interior points, the search descends into the earliest with the maximum distance.
        """
        self._patience -= last - first
        if self._patience < 0:
            self._add_levels()
        spans, max_distance = self._cover(0, first + 1, last), None
        while True:
            vertices = [self._corners(*span) for span in spans]
            distances = _distances_to_segment(
                self._places[first], self._places[last], np.concatenate(vertices)
            )
            max_distance = distances.max() if max_distance is None else max_distance
            vertex_index = int(np.argmax(distances >= max_distance - _TIE_M))
            for (level, low, _), span_vertices in zip(spans, vertices):
                if vertex_index < len(span_vertices):
                    break
                vertex_index -= len(span_vertices)
            if level == 0:
                return max_distance, low + vertex_index
            bounds = self._levels[level][1]
            first_child = _HULL_FAN * (
                int(bounds.searchsorted(bounds[low] + vertex_index, "right")) - 1
            )
            spans = [(level - 1, first_child, first_child + _HULL_FAN)]

    def _add_levels(self) -> None:
        while len(self._levels[-1][1]) > _HULL_FAN:
            vertices, bounds = self._levels[-1]
            hulls = list(map(_hull, np.split(vertices, bounds[_HULL_FAN:-1:_HULL_FAN])))
            self._levels.append(
                (np.concatenate(hulls), np.cumsum([0, *map(len, hulls)]))
            )

    def _cover(self, level: int, low: int, high: int) -> list[tuple[int, int, int]]:
        """Decompose the range ``[low, high)`` of ``level`` into ordered spans, using the highest levels possible."""
        parent_low = -(-low // _HULL_FAN)
        parent_high = high // _HULL_FAN
        if parent_low >= parent_high or level + 1 == len(self._levels):
            return [(level, low, high)]
        parent_spans = self._cover(level + 1, parent_low, parent_high)
        return [
            (level, low, parent_low * _HULL_FAN),
            *parent_spans,
            (level, parent_high * _HULL_FAN, high),
        ]

    def _corners(self, level: int, low: int, high: int) -> np.ndarray:
        vertices, bounds = self._levels[level]
        return vertices[bounds[low] : bounds[high]]


def _distances_to_segment(a: complex, b: complex, places: np.ndarray) -> np.ndarray:
    return _offsets((places - a).real, (places - a).imag, (b - a).real, (b - a).imag)


def _offsets(
    x: np.ndarray, y: np.ndarray, end_x: np.ndarray, end_y: np.ndarray
) -> np.ndarray:
    """Return each point's distance to the segment from the origin to ``(end_x, end_y)``."""
    length_squared = end_x * end_x + end_y * end_y
    projection = np.clip(
        (x * end_x + y * end_y) / np.where(length_squared > 0, length_squared, 1), 0, 1
    )
    return np.hypot(x - projection * end_x, y - projection * end_y)


def _simplify_groups(
    points: DataFrame, keys: Sequence[str], origin_lat: Column | str, tolerance_m: float
) -> DataFrame:
    """Simplify groups that are known to fit in a single task."""

    @arrow_udf("array<int>")
    def find_retained_indexes(
        lats: pa.Array, longs: pa.Array, origin_lats: pa.Array
    ) -> pa.Array:
        sizes = lats.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        x = (
            METRES_PER_DEGREE
            * longs.flatten().to_numpy()
            * np.repeat(np.cos(np.radians(origin_lats)), sizes)
        )
        y = METRES_PER_DEGREE * lats.flatten().to_numpy()
        retained = np.flatnonzero(
            _douglas_peucker(x, y, starts, starts + sizes - 1, tolerance_m)
        )
        bounds = np.append(np.searchsorted(retained, starts), len(retained))
        return pa.ListArray.from_arrays(
            bounds, pa.array(retained - np.repeat(starts, np.diff(bounds)), pa.int32())
        )

    return (
        points.groupBy(*keys)
        .agg(sort_array(collect_list("fix")).alias("track"))
        .withColumn(
            "kept", find_retained_indexes("track.lat", "track.long", origin_lat)
        )
        .select(
            *JOURNEY_KEYS,
            posexplode(transform("kept", lambda i: col("track")[i])).alias(
                "index", "fix"
            ),
        )
        .select(
            *JOURNEY_KEYS,
            "fix.tst",
            (col("index") + 1).alias("point_no"),
            "fix.lat",
            "fix.long",
        )
    )


def _douglas_peucker(
    x: np.ndarray, y: np.ndarray, first: np.ndarray, last: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a boolean mask of the points to keep. Splitting is vectorized over the pending segments of all tracks."""
    keep_mask = np.zeros(len(x), dtype=bool)
    iterations = 0
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        sizes = last - first - 1
        starts = np.cumsum(sizes) - sizes
        a = np.repeat(first, sizes)
        b = np.repeat(last, sizes)
        interior = a + 1 + np.arange(len(a)) - np.repeat(starts, sizes)

        distances = _offsets(
            x[interior] - x[a], y[interior] - y[a], x[b] - x[a], y[b] - y[a]
        )
        max_distances = np.maximum.reduceat(distances, starts)
        splits = np.minimum.reduceat(
            np.where(
                distances >= np.repeat(max_distances, sizes) - _TIE_M, interior, len(x)
            ),
            starts,
        )
        needs_split = max_distances > tolerance
        keep_mask[splits[needs_split]] = True
        first = np.concatenate([first[needs_split], splits[needs_split]])
        last = np.concatenate([splits[needs_split], last[needs_split]])
        if (iterations := iterations + 1) == _ROUNDS_BEFORE_HULLS:
            first, last = _split_with_hull_tree(
                x + 1j * y, first, last, tolerance, keep_mask
            )
    return keep_mask


def _split_with_hull_tree(
    places: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    tolerance: float,
    keep_mask: np.ndarray,
) -> np.ndarray:
    """Split long segments, marking split points in ``keep_mask``. Return the endpoints of segments still pending."""
    is_long = last - first >= _FEWEST_FIXES_FOR_HULLS
    pending = [np.stack([first, last])[:, ~is_long]]
    for start, end in zip(first[is_long], last[is_long]):
        *endpoints, is_short = np.array(
            list(_HullTree(places[start : end + 1]).parts(tolerance))
        ).T
        keep_mask[start + endpoints[0]] = True
        pending.append(start + np.stack(endpoints)[:, is_short > 0])
    return np.hstack(pending)
