"""Exact nearest player seasons without comparing all pairs.

Each player season (10+ regular-season games played) is a point of per-game
points, rebounds and assists. The k nearest other points are found with a
multi-level grid:

* Only the first k + 1 members (by id) of each distinct vector can be anyone's
  neighbour, since equal distances break ties by id; the others are dropped
  from the candidate side, so repeated vectors cannot blow up the search.
* At a level with cube side h a point is compared with the candidates in its
  own and the 26 surrounding cubes. Every candidate within distance h lies
  there, so when the k-th distance found is at most h the answer is exact.
  A first pass uses the finest side for every point. For a point not yet
  settled, the k-th distance found bounds its true k-th distance, so a second
  pass at the level whose side reaches that bound is exact (points with fewer
  than k candidates use the top level, which covers the whole box).
* The starting side is chosen so no cube holds more than ``max_cell``
  candidates, which bounds the comparisons per point in dense regions.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.latest import CURRENT_PLAYER_ROWS_SQL
from courtside.functions.seasons import REGULAR_SEASON
from courtside.session import checkpoint_root

DIMS = ("ppg", "rpg", "apg")
OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))


def season_vectors(rows: DataFrame, min_games: int = 10) -> DataFrame:
    """Per (PLAYER_ID, SEASON_ID) with ``min_games``+ games played: mean PTS, REB, AST (NULL as 0)."""
    played = rows.where((F.col("_SEASON_TYPE") == REGULAR_SEASON) & (F.col("MIN") > 0))
    agg = played.groupBy("PLAYER_ID", "SEASON_ID").agg(
        F.count(F.lit(1)).alias("_games"),
        F.avg(F.coalesce("PTS", F.lit(0))).alias("ppg"),
        F.avg(F.coalesce("REB", F.lit(0))).alias("rpg"),
        F.avg(F.coalesce("AST", F.lit(0))).alias("apg"),
    )
    return agg.where(F.col("_games") >= min_games).drop("_games")


def _cells(h: float, lo: dict[str, float], prefix: str) -> list:
    return [F.floor((F.col(d) - F.lit(lo[d])) / F.lit(h)).cast("bigint").alias(f"{prefix}{d}") for d in DIMS]


def nearest_seasons(vectors: DataFrame, k: int = 5, max_cell: int = 256) -> DataFrame:
    """For each point, its ``k`` nearest other points (ties by PLAYER_ID, then SEASON_ID)."""
    checkpoint_root(vectors.sparkSession)
    points = vectors.select("PLAYER_ID", "SEASON_ID", *DIMS)
    w_dup = Window.partitionBy(*DIMS).orderBy("PLAYER_ID", "SEASON_ID")
    reps = (
        points.withColumn("_m", F.row_number().over(w_dup))
        .where(F.col("_m") <= k + 1)
        .select(*[F.col(c).alias(f"o_{c}") for c in ("PLAYER_ID", "SEASON_ID", *DIMS)])
        .checkpoint()
    )
    stats = reps.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.min(f"o_{d}").alias(f"lo_{d}") for d in DIMS],
        *[F.max(f"o_{d}").alias(f"hi_{d}") for d in DIMS],
    ).first()
    if not stats or stats["n"] == 0:
        return vectors.sparkSession.createDataFrame(
            [], "PLAYER_ID bigint, SEASON_ID string, rank bigint, other_player_id bigint, other_season_id string, distance double"
        )
    lo = {d: float(stats[f"lo_{d}"]) for d in DIMS}
    span = {d: max(float(stats[f"hi_{d}"]) - lo[d], 1e-9) for d in DIMS}
    diameter = math.sqrt(sum(s * s for s in span.values()))
    h = (math.prod(span.values()) * 4.0 / stats["n"]) ** (1.0 / 3.0)
    h = min(max(h, 1e-9), diameter)
    rep_cells = reps.withColumnsRenamed({f"o_{d}": d for d in DIMS})
    for _ in range(20):
        busiest = rep_cells.groupBy(*_cells(h, lo, "c_")).count().agg(F.max("count")).first()[0]
        if busiest <= max_cell or h < 1e-6:
            break
        h /= 2.0

    levels = max(0, math.ceil(math.log2(diameter / h))) if diameter > h else 0
    sizes = [h * 2.0**level for level in range(levels + 1)]

    def cells_at(size: float, prefix: str = "") -> list:
        return [F.floor((F.col(f"{prefix}{d}") - F.lit(lo[d])) / F.lit(size)).cast("bigint") for d in DIMS]

    def cand_at(level: int) -> DataFrame:
        return reps.select(
            "*", F.lit(level).alias("_level"), *[c.alias(f"c_{d}") for c, d in zip(cells_at(sizes[level], "o_"), DIMS)]
        )

    def search(probe_points: DataFrame, cand: DataFrame) -> DataFrame:
        """Top-k candidates of each probe point among the 27 cubes around it at its level."""
        probe = probe_points.select(
            "PLAYER_ID",
            "SEASON_ID",
            "_level",
            *DIMS,
            F.explode(
                F.array(
                    *[
                        F.struct(*[(F.col("_cells")[i] + off).alias(f"c_{d}") for i, (d, off) in enumerate(zip(DIMS, offset))])
                        for offset in OFFSETS
                    ]
                )
            ).alias("_cell"),
        ).select("PLAYER_ID", "SEASON_ID", "_level", *DIMS, *[F.col(f"_cell.c_{d}").alias(f"c_{d}") for d in DIMS])
        pairs = probe.join(cand, ["_level", *[f"c_{d}" for d in DIMS]], "inner").where(
            ~(F.col("PLAYER_ID").eqNullSafe(F.col("o_PLAYER_ID")) & F.col("SEASON_ID").eqNullSafe(F.col("o_SEASON_ID")))
        )
        dist = F.sqrt(sum((F.col(d) - F.col(f"o_{d}")) ** 2 for d in DIMS))
        w = Window.partitionBy("PLAYER_ID", "SEASON_ID").orderBy("distance", "o_PLAYER_ID", "o_SEASON_ID")
        top = (
            pairs.select("PLAYER_ID", "SEASON_ID", "_level", "o_PLAYER_ID", "o_SEASON_ID", dist.alias("distance"))
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
        )
        w_all = Window.partitionBy("PLAYER_ID", "SEASON_ID")
        return top.withColumn("_found", F.count(F.lit(1)).over(w_all)).withColumn("_kth", F.max("distance").over(w_all))

    def with_cells(df: DataFrame, level_col: F.Column) -> DataFrame:
        df = df.withColumn("_level", level_col)
        size = F.element_at(F.array(*[F.lit(x) for x in sizes]), F.col("_level") + 1)
        return df.withColumn(
            "_cells", F.array(*[F.floor((F.col(d) - F.lit(lo[d])) / size).cast("bigint") for d in DIMS])
        )

    # Pass 1: every point at the finest level.
    first = search(with_cells(points, F.lit(0)), cand_at(0)).withColumn(
        "_settled", (F.col("_found") == k) & (F.col("_kth") <= F.lit(sizes[0])) | F.lit(levels == 0)
    ).checkpoint()
    settled = first.where("_settled")
    # Pass 2: the k-th distance found so far bounds the true one, so the level whose
    # cube side reaches it finds the exact answer; points with fewer than k
    # candidates use the top level, which covers the whole box.
    summary = first.groupBy("PLAYER_ID", "SEASON_ID").agg(
        F.max("_settled").alias("_done"), F.max("_found").alias("_f"), F.max("_kth").alias("_d")
    ).withColumnsRenamed({"PLAYER_ID": "_pid", "SEASON_ID": "_sid"})
    rest = points.join(
        summary, points["PLAYER_ID"].eqNullSafe(summary["_pid"]) & points["SEASON_ID"].eqNullSafe(summary["_sid"]), "left"
    ).where(F.col("_done").isNull() | ~F.col("_done"))
    need = F.when(
        F.col("_f").isNull() | (F.col("_f") < k), F.lit(levels)
    ).otherwise(
        F.least(F.lit(levels), F.greatest(F.lit(0), F.ceil(F.log2(F.col("_d") / F.lit(sizes[0]))).cast("int")))
    )
    rest = with_cells(rest, need.cast("int")).drop("_pid", "_sid", "_done", "_f", "_d").checkpoint()
    used = sorted(r[0] for r in rest.select("_level").distinct().collect())
    out = settled
    if used:
        cand = cand_at(used[0])
        for level in used[1:]:
            cand = cand.unionByName(cand_at(level))
        out = settled.unionByName(search(rest, cand).withColumn("_settled", F.lit(True)))
    return out.select(
        "PLAYER_ID",
        "SEASON_ID",
        F.col("rank").cast("bigint").alias("rank"),
        F.col("o_PLAYER_ID").alias("other_player_id"),
        F.col("o_SEASON_ID").alias("other_season_id"),
        "distance",
    )


# Brute-force expected result as DuckDB SQL, for tests on small inputs only.
SIMILAR_PLAYER_SEASONS_SQL = f"""
WITH cur AS ({CURRENT_PLAYER_ROWS_SQL}),
v AS (SELECT PLAYER_ID, SEASON_ID, avg(coalesce(PTS, 0)) AS ppg, avg(coalesce(REB, 0)) AS rpg,
             avg(coalesce(AST, 0)) AS apg
      FROM cur WHERE _SEASON_TYPE = 'Regular Season' AND MIN > 0
      GROUP BY PLAYER_ID, SEASON_ID HAVING count(*) >= 10),
p AS (SELECT a.PLAYER_ID, a.SEASON_ID, b.PLAYER_ID AS other_player_id, b.SEASON_ID AS other_season_id,
             sqrt(power(a.ppg - b.ppg, 2) + power(a.rpg - b.rpg, 2) + power(a.apg - b.apg, 2)) AS distance
      FROM v a JOIN v b ON NOT (a.PLAYER_ID IS NOT DISTINCT FROM b.PLAYER_ID AND a.SEASON_ID IS NOT DISTINCT FROM b.SEASON_ID))
SELECT PLAYER_ID, SEASON_ID, rank, other_player_id, other_season_id, distance FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY PLAYER_ID, SEASON_ID
                                    ORDER BY distance, other_player_id, other_season_id) AS BIGINT) AS rank FROM p)
WHERE rank <= 5
"""
