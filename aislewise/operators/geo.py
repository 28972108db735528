"""Store geography: nearest open store per region, territories and the store hierarchy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.geo import EARTH_RADIUS_M, haversine_m

# Grids over the unit ball: cells of grid k are cubes with edges of 4 / 2^k, so grid 0 is one cell
# and the finest has edges of about 1.6 km.
GRIDS = 15
# Stores per array value; a region meets each array of the cells it searches once.
CHUNK_SITES = 10_000


def open_stores(stores: DataFrame) -> DataFrame:
    """Stores with coordinates whose status is present and not ``CLOSED STORES``."""
    return stores.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull() &
                         F.col("status").isNotNull() & (F.col("status") != "CLOSED STORES"))


def _point() -> list[Column]:
    """The place of (lat, lon) on the unit sphere. Distances through the ball know neither date line
    nor poles."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return [(F.cos(lat) * F.cos(lon)).alias("_x"), (F.cos(lat) * F.sin(lon)).alias("_y"), F.sin(lat).alias("_z")]


def _cell(place: Column, grid: Column) -> Column:
    """The cell of a coordinate. Every other grid is shifted by a third of a cell, so a place close to
    an edge in one grid is well inside a cell of the next."""
    return F.floor((place + 4 / 3) * F.pow(F.lit(2.0), grid) / 4 + (grid % 2) / 3)


_CELL = ["_grid", "_cx", "_cy", "_cz"]


def _in_all_grids(points: DataFrame) -> DataFrame:
    """Each point once per grid, with its cell."""
    spread = points.select("*", *_point()).withColumn("_grid", F.explode(F.sequence(F.lit(0), F.lit(GRIDS - 1))))
    return spread.select(*points.columns, "_grid", *(_cell(F.col(f"_{d}"), F.col("_grid")).alias(f"_c{d}") for d in "xyz"))


def _search_cells(regions: DataFrame) -> DataFrame:
    """The cells that come within ``_reach`` metres of each region: at most eight of the finest grid
    whose cells are twice as wide as that."""
    # A chord is shorter than its arc; a little more covers rounding.
    radius = F.col("_reach") / EARTH_RADIUS_M * 1.000001 + 1e-9
    grid = F.greatest(F.lit(0), F.least(F.lit(GRIDS - 1), F.floor(F.log2(2 / radius)))).cast("int")
    cells = regions.select("*", *_point(), radius.alias("_r"), grid.alias("_grid"))
    for d in "xyz":
        low, high = (_cell(F.col(f"_{d}") + side * F.col("_r"), F.col("_grid")) for side in (-1, 1))
        cells = cells.withColumn(f"_c{d}", F.explode(F.sequence(low, high)))
    return cells


def _nearest_by_cells(regions: DataFrame, sites: DataFrame, chunk_sites: int = CHUNK_SITES) -> DataFrame:
    """Exact nearest site of each region, through nested grids of cells.

    Every occupied cell names one of its sites. Looking up a region's own cell in all grids, from the
    finest to the whole globe, gives the distance to some site close by: the nearest is no farther.
    Only cells within that distance are then searched. The sites of a cell lie in arrays of about
    ``chunk_sites``, so no row is made for a region and a single site, and a cell crowded with
    regions is a hot join key that adaptive execution splits.
    """
    placed = _in_all_grids(sites.select("store_id", "lat", "lon"))
    site = F.struct("store_id", "lat", "lon")
    cells = placed.groupBy(*_CELL).agg(F.count(F.lit(1)).alias("_n"), F.min(site).alias("_some"))
    chunk = F.pmod(F.xxhash64("store_id"), F.ceil(F.col("_n") / chunk_sites))
    chunks = (placed.join(cells, _CELL).groupBy(*_CELL, chunk.alias("_chunk"))
              .agg(F.collect_list(site).alias("_sites")))

    def distance(s: Column) -> Column:
        return haversine_m(F.col("lat"), F.col("lon"), s["lat"], s["lon"])

    points = regions.select("geo_id", "lat", "lon")
    reach = (_in_all_grids(points).join(cells, _CELL).groupBy("geo_id", "lat", "lon")
             .agg(F.min(distance(F.col("_some"))).alias("_reach")))
    best = F.array_min(F.transform("_sites", lambda s: F.struct(distance(s).alias("d"), s["store_id"].alias("store_id"))))
    return (_search_cells(reach).join(chunks, _CELL).groupBy("geo_id").agg(F.min(best).alias("_m"))
            .select("geo_id", F.col("_m.store_id").alias("store_id"), F.col("_m.d").alias("distance_m")))


def nearest_site(regions: DataFrame, stores: DataFrame, keep: tuple[str, ...] = (),
                 chunk_sites: int = CHUNK_SITES) -> DataFrame:
    """For each region's internal point, the closest open store by haversine distance (metres,
    radius 6,371,008.8). Ties go to the lower store id; regions without coordinates give no row.

    An exact search through cells near the region keeps every task's input bounded. ``keep`` names
    region columns carried to the output; ``chunk_sites`` sizes the store arrays a region meets.
    """
    sites = open_stores(stores).select("store_id", "lat", "lon")
    pts = regions.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    out = _nearest_by_cells(pts, sites, chunk_sites)
    if keep:
        out = out.join(pts.select("geo_id", *keep), "geo_id", "left")
    return out


def hierarchy_children(df: DataFrame, parent: str = "division_name",
                       level: tuple[str, str] = ("office_name", "office_id"),
                       child: str = "market_name",
                       labels: tuple[str, str, str] = ("Division", "Buying_Office", "Market"),
                       children_col: str = "markets") -> DataFrame:
    """One row per node with its level labels, parent and the JSON array (sorted by code point,
    no spaces) of its distinct non-null children."""
    return (df.groupBy(parent, *level)
            .agg(F.to_json(F.sort_array(F.collect_set(child))).alias(children_col))
            .select(F.lit(labels[0]).alias("parent_level"), parent,
                    F.lit(labels[1]).alias("current_level"), *level,
                    F.lit(labels[2]).alias("child_level"), children_col))


def assign_territories(regions: DataFrame, stores: DataFrame) -> DataFrame:
    """Each region labelled with its nearest store's buying office, the office's division and its
    market list; one row per matching (division, office) group. Shapes pass through."""
    near = nearest_site(regions, stores, keep=("shape",))
    offices = stores.select("store_id", "office_id")
    children = hierarchy_children(stores).select("office_id", "office_name", "division_name",
                                                 "markets")
    return (near.join(offices, "store_id", "left")
            .join(children, "office_id", "left")
            .select("geo_id", "store_id", "office_id", "office_name", "division_name", "markets",
                    "shape"))


def territory_load(nearest: DataFrame, stores: DataFrame) -> DataFrame:
    """Load of each buying office once every region goes to its nearest store: regions served,
    distinct stores serving them, and the total, mean and largest region-to-store distance
    (metres). Feeds the balancing of territories; offices whose stores are nearest to no region
    do not appear. A store listed under two offices counts for both."""
    offices = stores.select("store_id", "office_id").distinct()
    return (nearest.join(offices, "store_id")
            .groupBy("office_id")
            .agg(F.count_distinct("geo_id").alias("n_regions"),
                 F.count_distinct("store_id").alias("n_stores"),
                 F.sum("distance_m").alias("total_distance_m"),
                 F.avg("distance_m").alias("mean_distance_m"),
                 F.max("distance_m").alias("max_distance_m")))
