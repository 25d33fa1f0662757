"""Spatial operators over neighbouring locations.

Neighbours are found by equi-joins on grid cells and then filtered by exact distance. No operator enumerates all pairs
in a dense cluster: each prunes at the cell or bounding box level first.
"""

import math
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    date_sub,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from isohyet.functions import geo
from isohyet.operators.components import connected_components
from isohyet.operators.extremes import hot_days
from isohyet.operators.medians import TILE, medians_of_batches
from isohyet.operators.summaries import compute_daily_means
from isohyet.session import materialize
from isohyet.thresholds import THRESHOLDS, Thresholds

RADIUS_KM = 100.0

# A cube's diagonal is 0.87 of twice its side. At this search radius the margin still exceeds the 1 m rounding error.
_SHORTEST_REACH_KM = 0.01
# A bounding box narrower than this is treated as a point.
_POINT_KM = 1e-9
_CORNERS = {"low": F.min, "high": F.max}


def _with_site(locations: DataFrame) -> DataFrame:
    """Return each location's site, or null if its coordinates are not finite."""
    is_finite = (F.abs("latitude") < math.inf) & (F.abs("longitude") < math.inf)
    return locations.select("location_id", when(is_finite, geo.site()).alias("site"))


def _filter_valid_sites(locations: DataFrame) -> DataFrame:
    return _with_site(locations).filter("site IS NOT NULL")


def _site_grid_cell(cell_size_km: Column | float) -> Column:
    return geo.cell(geo.point(col("site")), cell_size_km)


def _explode_nearby_cells(
    sites: DataFrame, radius_km: Column | float, cell_size_km: Column | float
) -> DataFrame:
    """Return one row per site and grid ``cell`` that may contain a point within ``radius_km`` of the site."""
    cells = sites.withColumn("point", geo.point(col("site")))
    for axis in geo.AXES:
        first, last = (
            floor((col("point")[axis] + offset) / cell_size_km)
            for offset in (-radius_km, radius_km)
        )
        cells = cells.withColumn(axis, explode(sequence(first, last)))
    return cells.select(*sites.columns, struct(*geo.AXES).alias("cell"))


def _distance_km() -> Column:
    return geo.distance_km(col("site"), col("other_site"))


def _chord_km(radius_km: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return (
        2
        * geo.EARTH_RADIUS_KM
        * math.sin(min(radius_km / geo.EARTH_RADIUS_KM, math.pi) / 2)
    )


def find_nearest_locations(
    locations: DataFrame, count: int = 3, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Find each location's exact ``count`` nearest neighbours within the radius, ordered by whole metres, then by id.

    A site's search radius is halved as long as its own cell, half that radius wide, still contains enough locations,
    since nothing farther away can then be among the nearest. A site in a dense cluster is therefore compared only with
    nearby candidates rather than with the whole cluster.
    """
    valid_sites = _filter_valid_sites(locations)
    # Search for one extra because a location matches itself. At a shared site, only the lowest ids can qualify.
    top_k = count + 1
    id_window = Window.partitionBy("site").orderBy("location_id")
    candidates = valid_sites.withColumn("place", row_number().over(id_window)).filter(
        col("place") <= top_k
    )

    max_level = max(int(math.log2(radius_km / _SHORTEST_REACH_KM)), 0)
    search_radius = col("reach")
    search_radii = lit([radius_km / 2**level for level in range(max_level + 1)])
    candidate_radii = materialize(
        candidates.select("location_id", "site", explode(search_radii).alias("reach"))
    )
    candidate_cells = candidate_radii.withColumn(
        "cell", _site_grid_cell(search_radius / 2)
    )
    dense_cells = (
        candidate_cells.groupBy("reach", "cell").count().filter(col("count") >= top_k)
    )
    query_sites = (
        candidate_cells.join(dense_cells, ["reach", "cell"], "left")
        .groupBy("site")
        .agg(
            F.min(when(isnotnull("count"), search_radius).otherwise(radius_km)).alias(
                "reach"
            )
        )
    )

    grid_index = candidate_radii.withColumn(
        "cell", _site_grid_cell(search_radius)
    ).toDF("neighbour_id", "other_site", "reach", "cell")
    distance_window = Window.partitionBy("site").orderBy("distance_m", "neighbour_id")
    nearest = (
        _explode_nearby_cells(query_sites, search_radius, search_radius)
        .join(grid_index, ["reach", "cell"])
        .filter(_distance_km() <= radius_km)
        .withColumn("distance_m", floor(_distance_km() * 1000 + 0.5))
        .withColumn("place", row_number().over(distance_window))
        .filter(col("place") <= top_k)
        .groupBy("site")
        .agg(
            sort_array(collect_list(struct("distance_m", "neighbour_id"))).alias(
                "nearest"
            )
        )
    )
    neighbours = F.slice(
        F.filter("nearest", lambda x: x["neighbour_id"] != col("location_id")), 1, count
    )
    # Materialize first: Spark can split a skewed join partition only if the other side is freshly shuffled.
    ranked = valid_sites.join(materialize(nearest), "site").select(
        "*", posexplode(neighbours).alias("pos", "other")
    )
    return ranked.select(
        "location_id",
        (col("pos") + 1).alias("neighbour_rank"),
        "other.neighbour_id",
        "other.distance_m",
    )


def compare_with_neighbours(
    observations: DataFrame,
    locations: DataFrame,
    radius_km: float = RADIUS_KM,
    min_neighbours: int = 2,
    tolerance_c: float = 3.0,
) -> DataFrame:
    """Compare each location's daily mean with the exact median of its neighbours' means.

    Each daily mean is replicated to the few occupied cells within the radius, so the shuffle scales with the number of
    locations rather than pairs. One task then computes all medians for a tile (a cell and date). Most tiles have only
    a few rows, so they are sent to Python in sorted batches rather than individually.
    """
    valid_sites = _filter_valid_sites(locations)
    occupied_cells = materialize(
        valid_sites.select(_site_grid_cell(radius_km).alias("cell")).distinct()
    )
    nearby_cells = _explode_nearby_cells(valid_sites, radius_km, radius_km).join(
        occupied_cells, "cell", "left_semi"
    )
    nearby_cells = nearby_cells.groupBy("location_id", "site").agg(
        collect_list("cell").alias("cells")
    )
    tiles = (
        compute_daily_means(observations)
        .join(nearby_cells, "location_id")
        .withColumn("cell", explode("cells"))
    )
    id_if_own_cell = when(
        col("cell") == _site_grid_cell(radius_km), col("location_id")
    ).alias("location_id")
    unit_sphere_chord = _chord_km(radius_km) / geo.EARTH_RADIUS_KM
    # Tiles cost more to process than their size suggests, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(
        locations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    medians = (
        tiles.select("cell.*", "date", id_if_own_cell, "site.*", "avg_temp_c")
        .repartition(num_partitions, *TILE)
        .sortWithinPartitions(*TILE)
        .mapInArrow(
            partial(medians_of_batches, unit_sphere_chord),
            "location_id string, date date, avg_temp_c double, neighbours bigint, neighbour_median_c double",
        )
    )
    is_suspect = (
        F.round(F.abs(col("avg_temp_c") - col("neighbour_median_c")), 6) > tolerance_c
    )
    return medians.filter(col("neighbours") >= max(min_neighbours, 1)).withColumn(
        "suspect", is_suspect
    )


def detect_regional_heat_events(
    observations: DataFrame,
    locations: DataFrame,
    radius_km: float = RADIUS_KM,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Group hot days into events, connecting consecutive dates at one location and neighbours on the same date.

    Cells are small enough that all locations in a cell are neighbours, so no edges are needed within a cell and date.
    A cell's consecutive dates form a spell if at least one location stays hot. Only spells become graph nodes.
    """
    cell_size_km = 0.999 * _chord_km(radius_km) / math.sqrt(3)
    was_hot = lag("date").over(
        Window.partitionBy("location_id").orderBy("date")
    ) == date_sub("date", 1)
    # A location without a site has no neighbours, so assign it its own sentinel cell far outside the grid.
    sentinel_cell = struct(
        xxhash64("location_id").alias("x"), lit(2**62).alias("y"), lit(2**62).alias("z")
    )
    cell = when(isnull("site"), sentinel_cell).otherwise(_site_grid_cell(cell_size_km))
    hot_location_days = materialize(
        hot_days(compute_daily_means(observations), thresholds)
        .withColumn("was_hot", was_hot)
        .join(_with_site(locations).withColumn("cell", cell), "location_id")
    )
    cell_days = hot_location_days.groupBy("cell", "date").agg(
        (count_if("was_hot") == 0).alias("starts")
    )
    spell_start = F.max(when(col("starts"), col("date"))).over(
        Window.partitionBy("cell").orderBy("date")
    )
    spell_id = concat_ws(" ", spell_start, *[col("cell")[axis] for axis in geo.AXES])
    spells = materialize(cell_days.select("cell", "date", spell_id.alias("node")))

    components = connected_components(
        _build_spell_edges(
            hot_location_days.filter("site IS NOT NULL"),
            spells,
            radius_km,
            cell_size_km,
        )
    )
    events = spells.join(components, "node", "left").select(
        "cell", "date", coalesce("component", "node").alias("id")
    )
    event_locations = (
        hot_location_days.join(events, ["cell", "date"])
        .groupBy("id", "location_id")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("days"),
            F.max("avg_temp_c").alias("peak_temp_c"),
        )
    )
    return (
        event_locations.groupBy("id")
        .agg(
            F.min("start_date").alias("start_date"),
            F.min(struct("start_date", "location_id"))["location_id"].alias(
                "first_location_id"
            ),
            F.max("end_date").alias("end_date"),
            F.count("*").alias("locations"),
            F.sum("days").alias("location_days"),
            F.max("peak_temp_c").alias("peak_temp_c"),
        )
        .drop("id")
    )


def _compute_bounding_boxes(points: DataFrame) -> DataFrame:
    """Compute the bounding box and a representative ``site`` for each ``box`` of points."""
    corners = {
        name: struct(*[agg(f"point.{axis}").alias(axis) for axis in geo.AXES])
        for name, agg in _CORNERS.items()
    }
    grouped = points.groupBy("parent", "box", "node")
    return materialize(
        grouped.agg(
            F.min("site").alias("site"),
            *[corner.alias(name) for name, corner in corners.items()],
        )
    )


def _octant() -> Column:
    """Return a point's octant within its bounding box as three binary digits."""

    def is_in_upper_half(axis: str) -> Column:
        low = col(f"low.{axis}")
        high = col(f"high.{axis}")
        return (
            (high - low > _POINT_KM) & (col(f"point.{axis}") > (low + high) / 2)
        ).cast("int")

    return concat_ws("", *map(is_in_upper_half, geo.AXES))


def _build_spell_edges(
    hot_location_days: DataFrame,
    spells: DataFrame,
    radius_km: float,
    cell_size_km: float,
) -> DataFrame:
    """Build edges between spells in different cells where two neighbours are hot on the same date.

    The hot sites of each cell and date form a bounding box. Two boxes are connected if their representative sites are
    within the radius, and the pair is pruned if the boxes themselves are farther apart than that. Only the boxes of
    unresolved pairs are split into octants and compared again.
    """

    def build_box_id(cell_col: str) -> Column:
        return concat_ws(
            " ", "date", *[col(cell_col)[axis] for axis in geo.AXES], lit("")
        )

    def get_side_lengths(prefix: str) -> list[Column]:
        return [
            col(f"{prefix}high.{axis}") - col(f"{prefix}low.{axis}")
            for axis in geo.AXES
        ]

    sites = hot_location_days.select("site", "cell").distinct()
    nearby_cells = _explode_nearby_cells(
        sites.toDF("site", "home"), radius_km, cell_size_km
    ).filter("cell > home")
    cell_pairs = (
        nearby_cells.drop("site")
        .distinct()
        .join(spells, "cell")
        .select(build_box_id("home"), build_box_id("cell"))
    )
    point_columns = {
        "parent": build_box_id("cell"),
        "box": build_box_id("cell"),
        "point": geo.point(col("site")),
    }
    points = (
        hot_location_days.join(spells, ["cell", "date"])
        .withColumns(point_columns)
        .select("node", "site", *point_columns)
    )

    gaps = [
        greatest(
            expr(f"low.{axis} - other_high.{axis}"),
            expr(f"other_low.{axis} - high.{axis}"),
            lit(0.0),
        )
        for axis in geo.AXES
    ]
    boxes_in_range = (
        sqrt(sum(gap * gap for gap in gaps)) <= _chord_km(radius_km) + _POINT_KM
    )
    can_split = greatest(*get_side_lengths(""), *get_side_lengths("other_")) > _POINT_KM
    unresolved_pairs, edges_by_level = cell_pairs, []
    while True:
        boxes = _compute_bounding_boxes(points)
        other_boxes = boxes.toDF(*[f"other_{name}" for name in boxes.columns])
        pairs = (
            unresolved_pairs.toDF("parent", "other_parent")
            .join(boxes, "parent")
            .join(other_boxes, "other_parent")
        )
        pairs = pairs.withColumn("linked", _distance_km() <= radius_km).filter(
            col("linked") | (boxes_in_range & can_split)
        )
        pairs = materialize(
            pairs.select("node", "other_node", "box", "other_box", "linked")
        )
        edges_by_level.append(
            pairs.filter("linked").select("node", "other_node").distinct()
        )
        edges = reduce(DataFrame.union, edges_by_level)
        unresolved_pairs = pairs.join(edges, edges.columns, "left_anti").select(
            "box", "other_box"
        )
        if unresolved_pairs.isEmpty():
            return edges
        boxes_to_split = boxes.join(
            unresolved_pairs.select(explode(array("box", "other_box")).alias("box")),
            "box",
            "left_semi",
        )
        points = points.join(boxes_to_split.select("box", *_CORNERS), "box")
        points = materialize(
            points.withColumns(
                {"parent": col("box"), "box": concat("box", _octant())}
            ).drop(*_CORNERS)
        )
