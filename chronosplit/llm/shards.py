"""Shards of near-equal bytes by histogram sort, with DataFrame functions only.

Rows are ordered by a hash of their text, then of their id.  The cuts between shards
are found by counting: each round sums the exact bytes between candidate boundaries
and narrows every cut to the interval that holds it, until the bytes before it are
within tolerance.  Only then are the rows exchanged, once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronosplit.session import cut_lineage

PROBES = 32
WHOLE = 0.25
"""Equal texts stay together up to this share of a shard."""
LOWEST, HIGHEST = -2**63, 2**63 - 1


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text and one more for its end; 1 for null."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _narrow(keys: DataFrame, column: str, targets: list[float], slack: float) -> list[tuple[int, int, int]]:
    """For each target (first, bytes before first, bytes of first).

    ``first`` is the key at which the bytes before it come within ``slack`` of the
    target (its own bytes are then given as 0), or the single key that spans the target.
    A round tells for every interval between probes its bytes and its lowest and highest
    key, so the next round searches only where keys are.
    """
    low, high, done = [LOWEST] * len(targets), [HIGHEST] * len(targets), [None] * len(targets)
    while not all(done):
        probes = sorted({low[i] + (high[i] - low[i]) * k // PROBES
                         for i in range(len(targets)) if not done[i] for k in range(PROBES + 1)})
        marks = F.expr(f"array({', '.join(f'{p}L' if p > LOWEST else f'({p + 1}L - 1L)' for p in probes)})")
        place = F.size(F.filter(marks, lambda p: p <= F.col(column)))
        found = keys.groupBy(place.alias("k")).agg(F.sum("size"), F.min(column), F.max(column)).collect()
        spans, before = [], 0
        for _, size, first, last in sorted(found):
            spans.append((before, before + size, first, last))
            before += size
        for i, target in enumerate(targets):
            if done[i]:
                continue
            start, end, first, last = next(x for x in spans if x[1] >= target)
            if target - start <= slack:
                done[i] = (first, start, 0)
            elif first == last:
                done[i] = (first, start, end - start)
            elif end - target <= slack:
                done[i] = (last + 1, end, 0)
            low[i], high[i] = first, last
    return done


def byte_cuts(keys: DataFrame, shards: int, tolerance: float = 0.01) -> list[tuple[int, int]]:
    """The (group, row) key at which each shard but the first begins.

    ``keys`` has ``group_key``, ``row_key`` and ``size``.  Bytes before a cut differ
    from the ideal by at most ``tolerance`` of a shard, or by half a group that spans the
    ideal.  A cut falls inside a group only when the group outweighs ``WHOLE`` of a shard.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    if not total:
        return [(HIGHEST, HIGHEST)] * (shards - 1)
    ideal = [total * k / shards for k in range(1, shards)]
    slack = tolerance * total / shards
    outer = _narrow(keys, "group_key", ideal, slack)
    cuts = [(group + (size > 0 and goal - before > size / 2), LOWEST)
            for goal, (group, before, size) in zip(ideal, outer, strict=True)]
    for group in {g for g, _, size in outer if size > WHOLE * total / shards}:
        within = [i for i, (g, _, size) in enumerate(outer) if g == group and size]
        inner = _narrow(keys.where(F.col("group_key") == group), "row_key",
                        [ideal[i] - outer[i][1] for i in within], slack)
        for i, (row, before, size) in zip(within, inner, strict=True):
            after = ideal[i] - outer[i][1] - before > size / 2 > 0
            cuts[i] = (group, row + 1 if after else row)
    return sorted(cuts)


def _keys(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"group_key": F.xxhash64(F.lit(1), "text"),
                             "row_key": F.xxhash64(F.lit(2), "doc_id"), "size": text_size(F.col("text"))})


def _shard(cuts: list[tuple[int, int]]) -> Column:
    group, row = F.col("group_key"), F.col("row_key")
    past = [((group > g) | ((group == g) & (row >= r))).cast("int") for g, r in cuts]
    return sum(past, F.lit(0)).cast("int")


def shard_by_bytes(docs: DataFrame, shards: int = 8, tolerance: float = 0.01) -> DataFrame:
    """Rows of ``docs`` laid out so that each shard holds nearly the same bytes of text.

    The rows are exchanged once, by shard and a slice of the shard's keys, and lie in
    key order within a partition.  Equal texts lie in one shard unless they outweigh
    a quarter of it; null texts count one byte.  Adds ``shard``, from 0, in place of any
    column of that name, so that the shards can be told apart wherever the rows go; other
    columns are unchanged.
    """
    keyed = docs.select(F.struct(*docs.columns).alias("row"),
                        *[F.col(c) for c in ("doc_id", "text")])
    keyed = _keys(keyed).drop("doc_id", "text")
    cuts = byte_cuts(keyed.drop("row"), shards, tolerance)
    slices = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards)
    return (keyed.withColumn("shard", _shard(cuts))
            .repartition(shards * slices, "shard", F.pmod(F.hash("group_key", "row_key"), F.lit(slices)))
            .sortWithinPartitions("shard", "group_key", "row_key")
            .select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() != "shard"], "shard"))


def shard_table(docs: DataFrame, shards: int = 8, tolerance: float = 0.01) -> DataFrame:
    """Where each row of ``docs`` goes: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    ``slot`` numbers the rows of a shard from 0 without gaps.  Repeated rows are rows of
    their own; an empty table gives an empty result.
    """
    line = F.monotonically_increasing_id()
    rows = (_keys(docs.select("doc_id", "text", line.alias("line")))
            .withColumn("row_key", F.xxhash64("row_key", "line"))
            .select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                    "group_key", "row_key", "line"))
    saved = cut_lineage(rows, "sizes")
    part = F.shiftright("group_key", 54) * 4096 + F.shiftright("row_key", 52) + 2048
    placed = saved.select("*", _shard(byte_cuts(saved, shards, tolerance)).alias("shard"), part.alias("part"))
    sizes = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "part").orderBy("row_key", "group_key", "line")
    return (placed.join(offsets, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("offset") + F.row_number().over(within) - 1).alias("slot")))
