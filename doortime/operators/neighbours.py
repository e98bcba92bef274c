"""Exact k-nearest neighbours in up to three dimensions, without comparing all pairs.

1. At most ``k + 1`` of the points at one location can be needed as neighbours, so only those are
   candidates, and each location is queried once for all of its points.
2. Points that are adjacent on a Z-order curve tend to be close. The distances to them give each
   location a *search radius* that is guaranteed to contain enough neighbours.
3. Each location uses the grid whose cells are just wider than twice its radius, and so probes at
   most two cells per dimension. Dense regions use fine grids and isolated points use coarse ones.

The curve only affects performance. The results are always exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doortime.operators.dedup import top_n_per_key
from doortime.operators.frames import explode_variants, null_safe_join
from doortime.sources.workspace import materialize

# Bounds on the search radius; the upper bound represents an unbounded search.
_MIN_REACH, _MAX_REACH = 1e-9, 1e150
_WORD_BITS = 21
_MAX_SHARDS = 1024


def nearest_neighbours(
    points: DataFrame, id_col: str, coordinates: Sequence[str], k: int
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours, as ``peer_no``, ``peer_id`` and ``distance``.

    Distance is Euclidean, and ties go to the smaller ID. Coordinates must be finite. ``points`` is
    read several times, so it should be cheap to scan.
    """
    points = points.select(id_col, *coordinates)
    candidates = top_n_per_key(points, coordinates, [id_col], k + 1, "copy")
    candidates = materialize(
        _with_search_radius(candidates, coordinates, k), "candidates"
    )

    matches = _find_within_radius(candidates, id_col, coordinates)
    nearest = (
        top_n_per_key(matches, coordinates, ["distance", "peer_id"], k + 1, "place")
        .groupBy(*coordinates)
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "peer_id"))).alias(
                "nearest"
            )
        )
    )
    neighbours = F.filter("nearest", lambda peer: peer["peer_id"] != F.col(id_col))
    return (
        null_safe_join(points, nearest, coordinates)
        .select(
            id_col, F.posexplode(F.slice(neighbours, 1, k)).alias("position", "peer")
        )
        .selectExpr(id_col, "position + 1 AS peer_no", "peer.peer_id", "peer.distance")
    )


def _with_search_radius(
    candidates: DataFrame, coordinates: Sequence[str], k: int
) -> DataFrame:
    """Add the search radius (``reach``) and the matching power-of-two grid cell size (``side``)."""
    curve_window = Window.partitionBy("stretch").orderBy("curve")
    offsets = [offset for offset in range(-2 * k, 2 * k + 1) if offset]
    nearby = F.array(
        *[F.lag("location", offset).over(curve_window) for offset in offsets]
    )
    distances = F.transform(
        F.array_compact(nearby), lambda other: _distance(coordinates, other)
    )
    kth_distance = F.get(F.sort_array(distances), k - 1)
    return (
        candidates.withColumns(
            {"curve": _z_order(coordinates), "location": F.struct(*coordinates)}
        )
        .repartitionByRange("curve")
        .withColumn("stretch", F.spark_partition_id())
        .withColumn(
            "reach", F.least(kth_distance * (1 + 1e-9) + _MIN_REACH, F.lit(_MAX_REACH))
        )
        .withColumn("side", F.pow(2, F.floor(F.log2("reach") + 1e-6) + 2))
        .select(*candidates.columns, "reach", "side")
    )


def _find_within_radius(
    candidates: DataFrame, id_col: str, coordinates: Sequence[str]
) -> DataFrame:
    """Return the ``peer_id`` and ``distance`` of all candidates within each location's radius.

    One cell of a coarse grid may hold most candidates, but few locations query such grids. To limit
    skew, cells are salted into shards and probes are replicated to each shard. The fewer probes a
    grid has, the more shards it gets.
    """
    queries = candidates.filter(F.col("copy") == 1)
    queries_per_grid = dict(queries.groupBy("side").count().collect()) or {1.0: 1}
    num_queries = sum(queries_per_grid.values())
    shards_per_grid = {
        side: min(num_queries // (8 * n) + 1, _MAX_SHARDS)
        for side, n in queries_per_grid.items()
    }
    num_shards = F.create_map(
        *[F.lit(item) for pair in shards_per_grid.items() for item in pair]
    )[F.col("side")]

    def to_cell_index(position: Column) -> Column:
        return F.rint(position / F.col("side"))

    grid_variants = explode_variants({"side": side} for side in shards_per_grid)
    grid_index = candidates.select(id_col, *coordinates, grid_variants).select(
        "side",
        *[to_cell_index(F.col(name)).alias(f"cell_{name}") for name in coordinates],
        F.pmod(F.hash(id_col), num_shards).alias("shard"),
        F.col(id_col).alias("peer_id"),
        F.struct(*coordinates).alias("peer"),
    )
    probes = queries.select(*coordinates, "reach", "side")
    for name in coordinates:
        bounds = F.array(
            to_cell_index(F.col(name) - F.col("reach")),
            to_cell_index(F.col(name) + F.col("reach")),
        )
        probe_cells = F.when(bounds[0] == bounds[1], F.slice(bounds, 1, 1)).otherwise(
            bounds
        )
        probes = probes.withColumn(f"cell_{name}", F.explode(probe_cells))
    probes = probes.withColumn("shard", F.explode(F.sequence(F.lit(0), num_shards - 1)))
    return (
        probes.join(
            grid_index, ["side", *[f"cell_{name}" for name in coordinates], "shard"]
        )
        .withColumn("distance", _distance(coordinates, F.col("peer")))
        .filter(F.col("distance") <= F.col("reach"))
        .select(*coordinates, "peer_id", "distance")
    )


def _distance(coordinates: Sequence[str], other: Column) -> Column:
    diffs = [F.col(name) - other[name] for name in coordinates]
    return F.sqrt(sum(diff * diff for diff in diffs))


def _z_order(coordinates: Sequence[str]) -> Column:
    """Build a two-word sort key by interleaving the coordinates' high bits, then their low bits.

    Coordinates are log-scaled, so no extra pass is needed to find their range and outliers cannot
    compress the other points into a narrow key range.
    """
    half_range = 1 << (2 * _WORD_BITS - 1)

    def to_fixed_point(name: str) -> Column:
        scaled = F.signum(name) * F.least(F.log1p(F.abs(name)) / 32, F.lit(0.99))
        return F.floor((scaled + 1) * half_range)

    def interleave_bits(shift: int) -> Column:
        parts = [
            F.shiftright(to_fixed_point(name), shift) % (1 << _WORD_BITS)
            for name in coordinates
        ]
        # Parsing binary digits as octal inserts two zero bits between adjacent digits.
        spread_bits = [F.conv(F.bin(part), 8, 10).cast("bigint") for part in parts]
        return sum(F.shiftleft(bits, index) for index, bits in enumerate(spread_bits))

    return F.array(interleave_bits(_WORD_BITS), interleave_bits(0))
