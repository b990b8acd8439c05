"""Mixing sources to target weights by capped water-filling.

The word budget is shared by weight. A source whose share would repeat it too often is clamped, and its excess is
shared among the rest, until no source is above its cap. Each source is then taken a whole number of times, and once
more in a seeded order until its target is reached. All of it is built-in functions, and the plan has one row per
source, so applying it shuffles no text unless the sources are too many to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.llm.corpus import WORD_PATTERN, text, pack_row_struct
from tierhouse.operators.joins import lookup
from tierhouse.operators.ordered import OrderedGroups, sum_before
from tierhouse.scratch import save


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """`source` and `weight`: the sources take the weights of `cycle` in turn, by code point and with null last."""
    sources = docs.select("source").distinct().withColumn("unnamed", F.isnull("source"))
    ranked = (
        OrderedGroups.of(sources, [], ["unnamed", "source"])
        .scan(rank=sum_before(F.lit(1)))
        .rows
    )
    return ranked.select(
        "source",
        F.get(F.lit(list(cycle)), (F.col("rank") % len(cycle)).cast("int")).alias(
            "weight"
        ),
    )


@dataclass(frozen=True)
class CorpusMixture:
    """How often each document of a corpus with a `source` column is taken. Sizes are counted in words."""

    sizes: DataFrame
    sources: DataFrame
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        budget_share: float = 1.0,
        max_epochs: float = 3,
        seed: int = 0,
    ) -> CorpusMixture:
        """Share `budget_share` of all words among the sources by their `weights` (source, weight).

        Null is a source like any other. One without a positive weight or without words gets nothing, and one with
        several weights has the greatest. If all sources reach their cap, the rest of the budget stays unused. A source
        misses its target by at most half a document; rows that share an id are taken or left as one document.
        """
        size = F.regexp_count(text(), F.lit(WORD_PATTERN)).cast("long")
        sized = save(
            docs.select("doc_id", "source", size.alias("size")),
            {"words": F.sum("size")},
        )
        # Decimals add up alike in any order, which keeps reruns equal.
        weights = weights.groupBy("source").agg(
            F.max(F.col("weight").try_cast("decimal(28,14)")).alias("weight")
        )
        totals = sized.rows.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("documents")
        )
        sources = save(_join_on_source(totals, weights.where("weight > 0"))).rows

        level = _compute_words_per_weight(
            sources, budget_share * (sized.measured["words"] or 0), max_epochs
        )
        source_size = F.col("source_size")
        target = F.col("target")
        share = level * F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
        whole_epochs = F.floor(target / F.greatest(source_size, F.lit(1)))
        sources = sources.withColumn(
            "target", F.least(share, source_size * float(max_epochs))
        ).withColumns(
            {
                "whole_epochs": whole_epochs,
                "remainder": target - whole_epochs * source_size,
                "slices": F.ceil(F.sqrt("documents")),
            }
        )
        return cls(
            sized.rows,
            save(
                _join_on_source(
                    sources, _find_partial_epoch_cutoffs(sized.rows, sources, seed)
                )
            ).rows,
            seed,
        )

    def repetitions(self) -> DataFrame:
        """For each row: its `size`, its source's size and `target`, the words `taken` from it, and its `copies`."""
        counted = _join_on_source(self.sizes, self.sources).withColumn(
            "copies", self._copies()
        )
        return counted.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "copies",
            "source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Each row of the planned corpus as often as the mix takes it, which may be never. Copies keep their id."""
        planned = _join_on_source(
            docs.select(pack_row_struct(), "doc_id", "source"), self.sources
        )
        return planned.select(
            "row", F.explode(F.array_repeat(F.lit(0), self._copies()))
        ).select("row.*")

    def _copies(self) -> Column:
        draw, own_slice = _place(self.seed)
        in_last_slice = (own_slice == F.col("last_slice")) & (
            draw <= F.col("last_draw")
        )
        once_more = F.when(
            (own_slice < F.col("last_slice")) | in_last_slice, 1
        ).otherwise(0)
        return (F.col("whole_epochs") + once_more).cast("int")


def _compute_words_per_weight(
    sources: DataFrame, budget: float, max_epochs: float
) -> float:
    """The words per unit of weight that the unclamped sources get. Each pass clamps more sources, or is the last."""
    weighted = sources.where("weight IS NOT NULL")
    level = 0.0
    while True:
        clamped = F.col("source_size") * float(max_epochs) <= level * F.col(
            "weight"
        ).cast("double")
        sums = F.sum(F.when(clamped, F.col("source_size"))), F.sum(
            F.when(~clamped, F.col("weight"))
        )
        clamped_size, free_weight = weighted.agg(*sums).first()
        raised = (
            (budget - max_epochs * (clamped_size or 0)) / float(free_weight)
            if free_weight
            else level
        )
        if raised <= level:
            return level
        level = raised


def _find_partial_epoch_cutoffs(
    sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Where the fractional epoch of each source stops: its `last_slice`, and the `last_draw` taken from that.

    A source of n documents has √n slices of about √n each. One running sum over the slices finds the last, and one
    within it finds the document, so no task sorts more than √n rows of even the largest source.
    """
    draw, own_slice = _place(seed)
    placed = _join_on_source(sizes, sources).select(
        "source", "remainder", "size", own_slice, draw
    )
    slices = _compute_cumulative_sizes(placed, "slice").where("before < remainder")
    last = slices.groupBy("source").agg(
        F.max("slice").alias("slice"), F.max("before").alias("earlier")
    )
    within = lookup(
        placed, save(last).rows, ["source", "slice"], "inner", match_nulls=True
    )
    taken = F.col("earlier") + F.col("before") + F.col("size") / 2 < F.col("remainder")
    draws = _compute_cumulative_sizes(within, "draw", "slice", "earlier").groupBy(
        "source", F.col("slice").alias("last_slice")
    )
    return draws.agg(F.max(F.when(taken, F.col("draw"))).alias("last_draw"))


def _compute_cumulative_sizes(rows: DataFrame, order: str, *carried: str) -> DataFrame:
    steps = rows.groupBy("source", "remainder", order, *carried).agg(
        F.sum("size").alias("size")
    )
    return steps.withColumn(
        "before",
        F.sum("size").over(Window.partitionBy("source").orderBy(order)) - F.col("size"),
    )


def _place(seed: int) -> tuple[Column, Column]:
    """A document's draw and slice. The seeded order of a source is by slice, and then by draw."""
    draw = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"))
    return draw.alias("draw"), F.pmod(draw, "slices").alias("slice")


def _join_on_source(rows: DataFrame, table: DataFrame) -> DataFrame:
    return lookup(rows, table, ["source"], match_nulls=True)
