"""Exact k-nearest-neighbour imputation of segment times.

Distance between two rows over the checkpoints both have (C), with p
checkpoints in all: sqrt(p / |C| * sum over C of (x - y)^2), undefined when C
is empty.  The donors of a cell (row r, checkpoint s) are the other rows of
the same scope (a race, or any other column) with s present and a defined
distance; the k nearest are kept, squared distances equal to nine decimals tying
and ties going to the smaller donor key.

Comparing every cell with every donor would grow with the square of a race.
Donors are therefore grouped into blocks of similar times, each with the range of
its values.  A cell is first compared with the nearest block that holds enough
donors, which bounds the distance of its k-th neighbour (its reach).  Only blocks
whose range comes closer than that can hold a nearer one, so the others are skipped
without changing the result.  Rows that stopped early have few values, and blocks of
donors alike at every checkpoint tell little about those: for such rows the donors are
also laid out in blocks by the values that these rows have (a view).  The joins drop
every donor beyond the reach of a cell as it is met, so what is sorted, shuffled and
written grows with the cells and not with the pairs compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronosplit.config import MODEL_SPLITS, PARTICIPATION, keyed
from chronosplit.operators.per_key import saved_per_key
from chronosplit.operators.ranking import bucketed_rank
from chronosplit.session import cut_lineage

# Scopes of fewer rows are one block for each pattern of gaps.
ONE_BLOCK_ROWS = 250

DONOR_KEY = ["donor_athlete_id", "donor_race_id", "donor_event_id"]
DONOR_COLUMNS = ["rank", *DONOR_KEY, "distance", "donor_value"]


def _split_value(prefix: str, splits) -> F.Column:
    expr = None
    for s in splits:
        cond = F.col("split") == s
        val = F.col(f"`{prefix}{s}`")
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def _sum(columns) -> F.Column:
    return reduce(lambda a, b: a + b, columns)


def _known(prefix: str, splits) -> F.Column:
    """The checkpoints with a value, one bit each."""
    return _sum([F.when(F.col(f"`{prefix}{s}`").isNotNull(), 1 << i).otherwise(0) for i, s in enumerate(splits)])


def _along_curve(matrix: DataFrame, view: int, splits) -> DataFrame:
    """``matrix`` with the place of each row on a Z-order curve through the values of ``view``."""
    seen = [s for i, s in enumerate(splits) if view >> i & 1]
    depth = max(5, 20 // len(seen))
    steps = [F.coalesce(F.least(F.floor(2**depth / (1 + F.exp(-1.7 * F.col(f"`{s}`")))), F.lit(2**depth - 1)), F.lit(0)) for s in seen]
    bits = [F.shiftright(step, bit).bitwiseAND(F.lit(1)) for bit in reversed(range(depth)) for step in steps]
    curve = reduce(lambda high, low: high * 2 + low, bits)
    return matrix.withColumns({"view": F.lit(view), "_curve": curve, "_coarse": F.shiftright(curve, max(depth * len(seen) - 15, 0))})


def donor_blocks(matrix: DataFrame, scope: str = "race_id", splits=MODEL_SPLITS,
                 one_block_rows: int = ONE_BLOCK_ROWS, views: tuple[int, ...] = ()) -> DataFrame:
    """``matrix`` with ``block``: rows of one scope with similar values and the same gaps.

    Rows with the same gaps are ranked along a Z-order curve, which interleaves the bits of
    all values so that rows close on it are alike at every checkpoint, and the curve is cut
    into stretches of ``one_block_rows`` rows, or the square root of the rows of the scope if
    that is more: a cell then meets about as many blocks as a block has donors.  Values that
    are not standardised only make blocks wider.

    All rows come once more for each of ``views`` (bits of ``splits``), in blocks that are
    alike at these checkpoints only.
    """
    rows = F.greatest(F.sqrt(F.count(F.lit(1))), F.lit(max(one_block_rows, 1)))
    sizes = saved_per_key(matrix.groupBy(scope).agg(F.ceil(rows).alias("_rows"))
                          .withColumn("_scope", F.row_number().over(Window.orderBy(scope))))
    placed = reduce(DataFrame.unionByName, [_along_curve(matrix, view, splits) for view in (2**len(splits) - 1, *views)])
    ranked = bucketed_rank(placed.withColumn("_known", _known("", splits)).join(sizes, scope), [scope, "view", "_known"],
                           [F.col("_curve"), *[F.col(c) for c in PARTICIPATION]],
                           F.col("_coarse"), name="_place", method="row_number")
    stretch = F.floor((F.col("_place") - 1) / F.col("_rows"))
    number = (stretch * (1 << len(splits)) + F.col("view")) * (1 << len(splits)) + F.col("_known")
    return (ranked.withColumn("block", F.col("_scope") * (1 << 42) + number)
            .drop("_known", "_curve", "_coarse", "_place", "_rows", "_scope"))


def short_views(receivers: DataFrame, splits=MODEL_SPLITS) -> tuple[int, ...]:
    """Sets of at most half the checkpoints that are all the values of one cell in a hundred or more."""
    found = {row["known"]: row["count"] for row in receivers.groupBy(_known("r_", splits).alias("known")).count().collect()}
    return tuple(sorted(known for known, n in found.items()
                        if 0 < 2 * known.bit_count() <= len(splits) and 100 * n >= sum(found.values())))


def candidate_blocks(donors: DataFrame, receivers: DataFrame, k: int, scope: str = "race_id",
                     splits=MODEL_SPLITS) -> DataFrame:
    """Every receiver with each ``block`` that may hold one of its ``k`` nearest donors.

    A receiver meets the blocks of the view of its own values, if there is one.  The rows
    returned hold what a comparison needs, not the key of the cell.
    ``donors`` comes from ``donor_blocks``, ``receivers`` from ``_receivers``.  ``reach`` is a
    squared distance within which the receiver has ``k`` donors, or infinite.
    """
    ranges = saved_per_key(donors.groupBy(scope, "view", "block").agg(
        F.count(F.lit(1)).alias("rows"), *[F.min(f"`{s}`").alias(f"lo_{s}") for s in splits],
        *[F.max(f"`{s}`").alias(f"hi_{s}") for s in splits], *[F.avg(f"`{s}`").alias(f"mid_{s}") for s in splits]))
    shared = [F.col(f"lo_{s}").isNotNull() & F.col(f"r_{s}").isNotNull() for s in splits]

    scale = F.lit(float(len(splits))) / _sum([both.cast("int") for both in shared])

    def squares(gaps: list[F.Column]) -> F.Column:
        total = _sum([F.when(both, gap * gap).otherwise(0.0) for both, gap in zip(shared, gaps)])
        return scale * total

    bound = squares([F.greatest(F.col(f"lo_{s}") - F.col(f"r_{s}"), F.col(f"r_{s}") - F.col(f"hi_{s}"), F.lit(0.0))
                     for s in splits])
    usable = _split_value("lo_", splits).isNotNull() & reduce(lambda a, b: a | b, shared)
    views, known = [row["view"] for row in ranges.select("view").distinct().collect()], _known("r_", splits)
    receivers = receivers.select("cell", scope, "split", "own", *[f"r_{s}" for s in splits],
                                 F.when(known.isin(views), known).otherwise(2**len(splits) - 1).alias("view"))
    # One row stands for a whole block of donors, so the ranges are small beside any other table.
    ranges = F.broadcast(ranges)
    # A cell's own row may be in the block, so it takes more than k rows to bound the k-th neighbour.
    home = (receivers.join(ranges, [scope, "view"]).where(usable & (F.col("rows") > k))
            .select("cell", "block", squares([F.col(f"r_{s}") - F.col(f"mid_{s}") for s in splits]).alias("off"))
            .groupBy("cell").agg(F.min_by("block", "off").alias("block")))
    near = (receivers.join(home, "cell").join(ranges, [scope, "view", "block"])
            .select(*receivers.columns, "block", scale.alias("scale"), F.lit(float("inf")).alias("reach")))
    # The second round counts the donors of all blocks that the first one leaves, for a closer reach.
    for _ in range(2):
        reaching = cut_lineage(receivers.join(_reach(donors, near, k, scope, splits), "cell", "left")
                               .fillna(float("inf"), ["reach"]), "reach")
        near = (reaching.join(ranges, [scope, "view"]).where(usable & (bound <= F.col("reach")))
                .select(*[c for c in reaching.columns if c not in (scope, "view")], "block", scale.alias("scale")))
    return near


def _reach(donors: DataFrame, near: DataFrame, k: int, scope: str, splits) -> DataFrame:
    """(``cell``, ``reach``): a squared distance within which the cell has ``k`` donors in its blocks ``near``.

    Donors are counted in steps of distance, a quarter power of two each, so no pair is
    sorted or kept.  One more is counted, as the cell's own row may be among them.
    """
    step = F.ceil(4 * F.log2(F.greatest("_d2", F.lit(1e-12)))).alias("step")
    steps = _donors_in_reach(donors, near, scope, splits).groupBy("cell", step).count()
    nearer = F.sum("count").over(Window.partitionBy("cell").orderBy("step"))
    return (steps.withColumn("nearer", nearer).where(F.col("nearer") > k).groupBy("cell")
            .agg((F.pow(F.lit(2.0), F.min("step") / 4) * (1 + 1e-9) + 1e-8).alias("reach")))


def _donors_in_reach(donors: DataFrame, near: DataFrame, scope: str, splits) -> DataFrame:
    """The donors of the blocks ``near`` within the reach of each cell, with ``_d2``, the squared distance.

    All donors of a block have the same gaps, so ``near`` knows the ``scale`` of the distance.  Few
    operations are left for each pair: Java does not compile the loop over all pairs if it grows long.
    """
    return (_pairs(donors, near, ["block"], splits).withColumn("_d2", F.col("scale") * _squares(splits))
            .where(F.col("_d2") <= F.col("reach")))


def _squares(splits) -> F.Column:
    gaps = [F.col(f"r_{s}") - F.col(f"d_{s}") for s in splits]
    return _sum([F.coalesce(gap * gap, F.lit(0.0)) for gap in gaps])


def _others(pairs: DataFrame) -> DataFrame:
    """``pairs`` without those of a row with itself."""
    return pairs.where(reduce(lambda a, b: a | b, [F.col(f"donor_{c}") != F.col(f"own.{c}") for c in PARTICIPATION],
                              F.col("own").isNull()))


def _pairs(donors: DataFrame, receivers: DataFrame, match: list[str], splits) -> DataFrame:
    """Every receiver with every donor that is equal in the columns ``match``."""
    return receivers.join(donors.select(
        *match, *[F.col(name.removeprefix("donor_")).alias(name) for name in DONOR_KEY],
        *[F.col(f"`{s}`").alias(f"d_{s}") for s in splits]), match)


def _receivers(matrix: DataFrame, cells: DataFrame, scope: str, splits, *more: str) -> DataFrame:
    """Saved table of the cells with the values of their rows and a number, ``cell``.

    ``own`` is the key of a row that has a value at the cell's checkpoint and so could be its own donor.
    """
    key = keyed(scope)
    own = F.when(_split_value("r_", splits).isNotNull(), F.struct(*PARTICIPATION))
    return cut_lineage(cells.select(*key, "split", *more).join(
        matrix.select(*key, *[F.col(f"`{s}`").alias(f"r_{s}") for s in splits]), key)
        .withColumns({"cell": F.monotonically_increasing_id(), "own": own}), "receivers")


def nearest_donors(matrix: DataFrame, cells: DataFrame, k: int, splits=MODEL_SPLITS,
                   scope: str = "race_id", one_block_rows: int = ONE_BLOCK_ROWS) -> DataFrame:
    """The ``k`` nearest donors of every cell.

    ``matrix``: participation key, scope and one (standardised) column per checkpoint,
    null where missing; it is the donor pool.  ``cells``: participation key, scope and
    ``split`` of the cells to fill.  Returns the cell key, ``rank`` (1-based),
    the donor key, ``distance`` and ``donor_value`` (the donor's value at the
    cell's checkpoint).
    """
    receivers = _receivers(matrix, cells, scope, splits)
    donors = cut_lineage(donor_blocks(matrix, scope, splits, one_block_rows, short_views(receivers, splits)), "donor_blocks")
    near = candidate_blocks(donors, receivers, k, scope, splits)
    key = [*keyed(scope), "split"]
    return (_top_donors(_others(_donors_in_reach(donors, near, scope, splits)), k, ["cell", "split"], splits).drop("split")
            .join(receivers.select("cell", *key), "cell").select(*key, *DONOR_COLUMNS))


def _distances(pairs: DataFrame, splits) -> DataFrame:
    """(cell, donor) pairs with ``_d2``, the squared distance, where both are defined."""
    cnt = _sum([(F.col(f"r_{s}").isNotNull() & F.col(f"d_{s}").isNotNull()).cast("int") for s in splits])
    return (_others(pairs).where(_split_value("d_", splits).isNotNull() & (cnt > 0))
            .withColumn("_d2", F.lit(float(len(splits))) / cnt * _squares(splits)))


def _top_donors(scored: DataFrame, k: int, cell: list[str], splits) -> DataFrame:
    """The ``k`` nearest donors of each cell, which the columns ``cell`` tell apart."""
    w = Window.partitionBy(*cell).orderBy(F.round("_d2", 9), *[F.col(c) for c in DONOR_KEY])
    return (scored.select(*cell, *DONOR_KEY, "_d2", *[f"d_{s}" for s in splits])
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .withColumns({"distance": F.sqrt("_d2"), "donor_value": _split_value("d_", splits)}).select(*cell, *DONOR_COLUMNS))


def weighted_estimate(weights: F.Column) -> dict[str, F.Column]:
    """Aggregates over a cell's chosen donors for both weightings."""
    d, v = F.col("distance"), F.col("donor_value")
    return {
        "uniform": F.avg(v),
        "distance": F.when(F.max((d == 0).cast("int")) == 1,
                           F.avg(F.when(d == 0, v)))
        .otherwise(F.sum(F.when(d > 0, v / d)) / F.sum(F.when(d > 0, F.lit(1.0) / d))),
    }


def impute_settings(neighbours: DataFrame, settings: list[tuple[int, str]], scope: str = "race_id") -> DataFrame:
    """Imputed value (standardised) per cell and (k, weights) setting.

    Each neighbour row is fanned out to the settings whose k covers its rank
    (a generator over a literal array, not a join), then one aggregate serves
    every setting.  Cells without donors produce no row here.
    """
    grid = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(w).alias("weights"))
                     for k, w in settings])
    key = keyed(scope)
    fanned = neighbours.select(*key, "split", "distance", "donor_value",
                               F.explode(F.filter(grid, lambda g: g["k"] >= F.col("rank"))).alias("g"))
    est = weighted_estimate(F.col("g.weights"))
    return (fanned.groupBy(*key, "split", F.col("g.k").alias("k"),
                           F.col("g.weights").alias("weights"))
            .agg(est["uniform"].alias("_u"), est["distance"].alias("_d"))
            .select(*key, "split", "k", "weights",
                    F.when(F.col("weights") == "uniform", F.col("_u")).otherwise(F.col("_d"))
                    .alias("imputed_z")))


def split_means(matrix: DataFrame, splits=MODEL_SPLITS, scope: str = "race_id") -> DataFrame:
    """Per scope and checkpoint, the mean of the non-null values: the no-donor fallback."""
    wide = matrix.groupBy(scope).agg(*[F.avg(f"`{s}`").alias(s) for s in splits])
    return wide.select(scope, F.inline(F.array(*[
        F.struct(F.lit(s).alias("split"), F.col(f"`{s}`").alias("fallback_z")) for s in splits])))


def impute_cells(matrix: DataFrame, cells: DataFrame, settings: list[tuple[int, str]],
                 neighbours: DataFrame | None = None, splits=MODEL_SPLITS, scope: str = "race_id") -> DataFrame:
    """Every cell under every setting, with the checkpoint mean when no donor exists."""
    kmax = max(k for k, _ in settings)
    neighbours = neighbours if neighbours is not None else nearest_donors(matrix, cells, kmax, splits, scope)
    grid = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(w).alias("weights")) for k, w in settings])
    key = keyed(scope)
    all_cells = cells.select(*key, "split", F.inline(grid))
    est = impute_settings(neighbours, settings, scope)
    return (all_cells.join(est, [*key, "split", "k", "weights"], "left")
            .join(saved_per_key(split_means(matrix, splits, scope)), [scope, "split"], "left")
            .select(*key, "split", "k", "weights",
                    F.coalesce("imputed_z", "fallback_z").alias("imputed_z")))


def pace_bands(matrix: DataFrame, band_rows: int, splits=MODEL_SPLITS) -> DataFrame:
    """Band of every row along its mean standardised value (an overall pace index).

    Rows of a race are ranked by the index (a bucketed rank, so a large race is
    ranked by many tasks) and cut into bands of ``band_rows`` rows.
    """
    vals = F.array_compact(F.array(*[F.col(f"`{s}`") for s in splits]))
    pace = F.aggregate(vals, F.lit(0.0), lambda a, x: a + x) / F.size(vals)
    rows = matrix.select(*PARTICIPATION, F.coalesce(pace, F.lit(0.0)).alias("_pace"))
    ranked = bucketed_rank(rows, ["race_id"], [F.col("_pace"), F.col("athlete_id"), F.col("event_id")],
                           F.floor(F.col("_pace") * 50), name="_r", method="row_number")
    return ranked.select(*PARTICIPATION, ((F.col("_r") - 1) / F.lit(band_rows)).cast("int").alias("_band"))


def approximate_donors(matrix: DataFrame, cells: DataFrame, k: int, band_rows: int = 200,
                       reach: int = 1, splits=MODEL_SPLITS) -> DataFrame:
    """Nearest donors searched only among rows of similar overall pace.

    Each cell looks in its own pace band and ``reach`` bands on either side, so
    the work per cell is bounded by ``(2 * reach + 1) * band_rows`` candidates
    however large the race.  Segment times of one runner are strongly
    correlated, so the true neighbours almost always share the band.
    """
    bands = pace_bands(matrix, band_rows, splits)
    donors = matrix.join(bands, list(PARTICIPATION))
    offsets = F.sequence(F.lit(-reach), F.lit(reach))
    cells_b = (cells.join(bands, list(PARTICIPATION))
               .select(*PARTICIPATION, "split",
                       F.explode(F.transform(offsets, lambda o: F.col("_band") + o)).alias("_band")))
    receivers = _receivers(matrix, cells_b, "race_id", splits, "_band")
    return _top_donors(_distances(_pairs(donors, receivers, ["race_id", "_band"], splits), splits), k,
                       [*PARTICIPATION, "split"], splits)
