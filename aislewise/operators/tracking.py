"""Trajectory features for contact detection: lags and deltas along each player's track,
both sides of each candidate contact, and the distances between them.

Lags are taken within blocks of each trajectory and carried over from one block to the next, so no
task ever has to hold a whole trajectory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SIGNALS = ["speed", "distance", "direction", "orientation", "acceleration", "sa"]
POSITIONS = ["x_position", "y_position"]
LAGGED = POSITIONS + SIGNALS
TRACK_KEYS = ["game_play", "entity_id"]
GROUND = "G"
# Steps of a trajectory that are lagged together: an hour and a half of play at ten a second.
BLOCK_STEPS = 50_000


def distinct_tracking(tracking: DataFrame) -> DataFrame:
    """Tracking reduced to distinct rows. The rows are hashed on all their columns, with copies
    combined before the shuffle, so a long trajectory spreads over every task."""
    return tracking.dropDuplicates()


def lag_features(tracking: DataFrame, keys: Sequence[str] = TRACK_KEYS, order_by: str = "step",
                 columns: Sequence[str] = LAGGED, lags: Sequence[int] = (1, 2),
                 block_steps: int = BLOCK_STEPS) -> DataFrame:
    """Adds ``<col>_lag<k>``: the value ``k`` rows earlier along each (play, player) trajectory,
    ordered by step as a number. Lags count rows, not steps, so gaps are skipped over; they are
    NULL on the first rows. Expects one row per (play, player, step).

    Trajectories are cut into blocks of ``block_steps`` steps and lagged block by block, so one that
    holds much of the table still spreads over many tasks. Only the first rows of a block look back
    beyond it. They are lagged again among the first and last rows of all blocks of their
    trajectory, which is where the rows just before them are. Rows are shuffled once, and no row
    is joined to another.
    """
    deepest = max(lags)
    rest = [c for c in tracking.columns if c not in (*keys, order_by)]
    order = [F.col(order_by).cast("long").asc(), *(F.col(c).asc() for c in rest)]

    def lagged(window: WindowSpec) -> list[Column]:
        return [F.lag(c, k).over(window).alias(f"{c}_lag{k}") for c in columns for k in lags]

    blocks = tracking.withColumn("_block", F.floor(F.col(order_by).cast("long") / F.lit(block_steps)))
    in_block = Window.partitionBy(*keys, "_block").orderBy(*order)
    rows = blocks.select(*tracking.columns, *lagged(in_block),
                         (F.row_number().over(in_block) <= deepest).alias("_first"),
                         F.lead(F.lit(1), deepest).over(in_block).isNull().alias("_last"))
    edges = rows.filter(F.col("_first") | F.col("_last")).select(*tracking.columns, "_first")
    mended = edges.select("*", *lagged(Window.partitionBy(*keys).orderBy(*order))).filter("_first")
    return rows.filter(~F.col("_first")).drop("_first", "_last").unionByName(mended.drop("_first"))


def motion_deltas(lagged: DataFrame, columns: Sequence[str] = SIGNALS) -> DataFrame:
    """Adds ``<col>_d1 = now - lag1`` and ``<col>_d2 = lag1 - lag2``; angles are plain
    differences (350 then 10 gives -340); NULL when a term is NULL."""
    deltas = []
    for c in columns:
        deltas += [(F.col(c) - F.col(f"{c}_lag1")).alias(f"{c}_d1"),
                   (F.col(f"{c}_lag1") - F.col(f"{c}_lag2")).alias(f"{c}_d2")]
    return lagged.select("*", *deltas)


def tracking_features(tracking: DataFrame) -> DataFrame:
    """Distinct tracking rows with position and signal lags and signal deltas."""
    return motion_deltas(lag_features(distinct_tracking(tracking)))


def split_pair_id(df: DataFrame, id_col: str = "contact_id") -> DataFrame:
    """Split ``game_play_step_entity1_entity2`` ids: parts 1-2 form the play (leading zeros kept),
    part 3 is the step, parts 4 and 5 the entities as text; ``is_ground`` when entity 2 is 'G'."""
    parts = F.split(F.col(id_col), "_")
    e2 = F.try_element_at(parts, F.lit(5))
    return df.select(
        id_col,
        F.concat_ws("_", F.try_element_at(parts, F.lit(1)), F.try_element_at(parts, F.lit(2)))
        .alias("game_play"),
        F.try_element_at(parts, F.lit(3)).try_cast("int").alias("step"),
        F.try_element_at(parts, F.lit(4)).alias("entity_1"),
        e2.alias("entity_2"),
        (e2 == F.lit(GROUND)).alias("is_ground"))


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """One row per contact id (repeats of an id are exact copies)."""
    return pairs.dropDuplicates(["contact_id"])


def attach_side(pairs: DataFrame, features: DataFrame, side: int,
                columns: Sequence[str]) -> DataFrame:
    """Left-join the tracking row of side ``side`` (entity_<side>) at the pair's step, with its
    columns suffixed ``_<side>``; the ground side never matches."""
    f = features.select(F.col("game_play").alias("_gp"), F.col("entity_id").alias("_e"),
                        F.col("step").alias("_s"), *[F.col(c).alias(f"{c}_{side}") for c in columns])
    ent = F.col(f"entity_{side}")
    cond = ((F.col("game_play") == F.col("_gp")) & (ent == F.col("_e")) &
            (F.col("step") == F.col("_s")) & (ent != F.lit(GROUND)))
    return pairs.join(f, cond, "left").drop("_gp", "_e", "_s")


def attach_tracking(pairs: DataFrame, features: DataFrame, columns: Sequence[str],
                    sides: Sequence[int] = (1, 2)) -> DataFrame:
    """Each candidate contact with both sides' tracking columns (role-playing left joins)."""
    out = pairs
    for side in sides:
        out = attach_side(out, features, side, columns)
    return out


def _dist(sfx: str = "") -> Column:
    return F.hypot(F.col(f"x_position{sfx}_1") - F.col(f"x_position{sfx}_2"),
                   F.col(f"y_position{sfx}_1") - F.col(f"y_position{sfx}_2"))


def pair_distances(attached: DataFrame) -> DataFrame:
    """Planar distance between the two sides now and at both lag rows, with
    ``dist_d_lag = dist_lag1 - dist_lag2`` and ``dist_d_now = dist - dist_lag1``."""
    return (attached.withColumn("dist", _dist())
            .withColumn("dist_lag1", _dist("_lag1")).withColumn("dist_lag2", _dist("_lag2"))
            .withColumn("dist_d_lag", F.col("dist_lag1") - F.col("dist_lag2"))
            .withColumn("dist_d_now", F.col("dist") - F.col("dist_lag1")))


def side_feature_names(side: int) -> list[str]:
    names = [f"{c}_{side}" for c in SIGNALS]
    for c in SIGNALS:
        names += [f"{c}_d1_{side}", f"{c}_d2_{side}"]
    return names


DISTANCE_FEATURES = ["dist", "dist_lag1", "dist_lag2", "dist_d_lag", "dist_d_now"]
PAIR_FEATURES = side_feature_names(1) + side_feature_names(2) + DISTANCE_FEATURES
GROUND_FEATURES = side_feature_names(1)
PAIR_KEY_COLUMNS = ["contact_id", "game_play", "step", "entity_1", "entity_2", "contact"]

_SIDE_COLUMNS = SIGNALS + [f"{c}_{d}" for c in SIGNALS for d in ("d1", "d2")]
_POSITION_COLUMNS = [f"{c}{s}" for s in ("", "_lag1", "_lag2") for c in POSITIONS]


def pair_features(pairs: DataFrame, tracking: DataFrame,
                  features: DataFrame | None = None) -> DataFrame:
    """Player-player candidates with 41 features: per side 6 signals and 12 deltas, plus 5
    distances. One row per distinct contact id with entity 2 not 'G'. ``features`` may pass
    :func:`tracking_features` of ``tracking`` already built."""
    feats = tracking_features(tracking) if features is None else features
    p = distinct_pairs(pairs).filter(F.col("entity_2") != F.lit(GROUND))
    att = attach_tracking(p, feats, _SIDE_COLUMNS + _POSITION_COLUMNS)
    return pair_distances(att).select(*PAIR_KEY_COLUMNS, *PAIR_FEATURES)


def ground_features(pairs: DataFrame, tracking: DataFrame,
                    features: DataFrame | None = None) -> DataFrame:
    """Player-ground candidates with 18 features of side 1: 6 signals and 12 deltas.
    ``features`` may pass :func:`tracking_features` of ``tracking`` already built."""
    feats = tracking_features(tracking) if features is None else features
    p = distinct_pairs(pairs).filter(F.col("entity_2") == F.lit(GROUND))
    return attach_side(p, feats, 1, _SIDE_COLUMNS).select(*PAIR_KEY_COLUMNS, *GROUND_FEATURES)


def pair_distance_table(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """Distances of each distinct player-player candidate (see :func:`pair_distances`). ``features``
    is the result of :func:`tracking_features`, written: both sides read it."""
    p = distinct_pairs(pairs).filter(F.col("entity_2") != F.lit(GROUND))
    return pair_distances(attach_tracking(p, features, _POSITION_COLUMNS))
