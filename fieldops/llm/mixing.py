"""Mix sources to target weights by drawing document copies.

Every source gets a target number of words.  Its documents first get the whole copies that the
target pays for; the rest is filled by Pareto order sampling: documents are ranked by random odds
``u / (1 - u)`` divided by their inclusion odds ``p / (1 - p)``, and the first ones are taken until
the source's words are used up.  That draws a sample of fixed size with unequal probabilities, and
the same seed draws the same sample again.  A document that is larger than what is left is passed over, and one that the
others can't make up for is taken first.

No source is ever sorted in one task.  The cut in the ranking is found by summing words in bins of
the rank, then in finer bins of the one bin where the target is reached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.session import checkpoint_root

MAX_COPIES = 2
_BINS = 4096
#: So often the ranking is followed on below documents that are too large for what is left.
TURNS = 2


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5) -> DataFrame:
    """``source, source_size, target`` for each source of ``sized`` (``source, size``).

    Sources in code point order, null last, take the weights in turn and share ``share`` times all
    words.  No target exceeds ``MAX_COPIES`` times its source; what is cut off there is shared
    again among the others by weight.

    The windows below run over one row per source, not over documents.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = sources.select(
        "source", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")).alias("_weight"),
        (F.col("source_size") * float(MAX_COPIES)).alias("_most"),
    )
    # Sources reach their limit in this order as the common level (words per weight) rises.
    order = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    ) / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
    levelled = weighted.select("*", F.row_number().over(order).alias("_place"), level.alias("_level"))
    free = F.col("_level") * F.col("_weight") < F.col("_most")
    common = F.min(F.when(free, F.struct("_place", "_level"))).over(everything)["_level"]
    reached = F.coalesce(common * F.col("_weight"), F.col("_most"))
    return levelled.select("source", "source_size", F.least(F.col("_most"), reached).alias("target"))


def _find_cut(ranked: DataFrame, budget: DataFrame) -> DataFrame:
    """Per source, the rank up to which documents fit the budget: ``source, _cut, _left``.

    ``ranked`` has ``source, size, _rank`` with ranks in [0, 1) and ``budget`` has ``source, _left``.
    A source without a cut takes all its documents.
    """
    bounds = budget.select("source", "_left", F.lit(0.0).alias("_from"))
    for width in (1 / _BINS, 1 / _BINS**2):
        inside = ranked.alias("r").join(
            bounds.alias("b"), F.col("r.source").eqNullSafe(F.col("b.source")) & (F.col("_rank") >= F.col("_from"))
            & (F.col("_rank") < F.col("_from") + width * _BINS), "inner",
        )
        bins = inside.groupBy(
            F.col("b.source").alias("source"), F.floor(F.col("_rank") / width).alias("_bin")
        ).agg(F.sum("size").alias("_size"), F.first("_left").alias("_left"))
        # At most ``_BINS`` rows for each source.
        running = F.sum("_size").over(Window.partitionBy("source").orderBy("_bin"))
        over = bins.withColumn("_running", running).where(F.col("_running") > F.col("_left"))
        bounds = over.groupBy("source").agg(F.min(F.struct("_bin", "_size", "_running", "_left")).alias("_x")).select(
            "source",
            (F.col("_x._left") - (F.col("_x._running") - F.col("_x._size"))).alias("_left"),
            (F.col("_x._bin") * width).alias("_from"),
        )
    return bounds.withColumnRenamed("_from", "_cut")


def mix_sources(
    documents: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5,
    priority: str | None = None, seed: int = 7,
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, copies, taken``.

    ``size`` counts words and ``taken`` is ``copies * size``, with 0, 1 or 2 copies.  Documents of a
    source have equal chances, unless ``priority`` names a column of positive numbers: then the
    expected copies are in proportion to it, up to ``MAX_COPIES``.  The taken words of a source
    differ from its target by less than the size of one document; one last document, the one whose
    size fits best, closes most of the gap that the ranking leaves.

    A null text has size 0.  Null sources form one source.  Rows with the same ``doc_id`` and text
    are drawn alike.  An empty table gives an empty result.  Other columns are ignored.
    """
    return _mixed(documents, weights, share, priority, seed).drop("_key")


def draw_mix(documents: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, seed: int = 7) -> DataFrame:
    """The rows of the mix itself, with all their columns: none, one or two copies of each."""
    copies = _mixed(documents, weights, share, None, seed).where("copies > 0").select(
        F.col("doc_id").alias("_id"), "_key", "copies"
    ).distinct()
    # As one column, the row can't clash with the names used here.
    keyed = documents.select(F.struct("*").alias("_row"), _text_key().alias("_text_key"))
    drawn = keyed.join(copies, (F.col("_text_key") == F.col("_key")) & F.col("_row.doc_id").eqNullSafe(F.col("_id")))
    return drawn.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_row.*")


def _beside(rows: DataFrame, of_source: DataFrame) -> DataFrame:
    """The rows with what a table has for their source, or nulls."""
    added = [f"s.{c}" for c in of_source.columns if c != "source"]
    return rows.alias("r").join(of_source.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")), "left").select("r.*", *added)


def _text_key() -> Column:
    return F.md5(F.coalesce("text", F.lit("")))


def _mixed(documents: DataFrame, weights: Sequence[int], share: float, priority: str | None, seed: int) -> DataFrame:
    checkpoint_root(documents.sparkSession)
    chance = F.col(priority).cast("double") if priority else F.lit(1.0)
    sized = documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), chance.alias("_priority"), _text_key().alias("_key"),
        # 52 bits of a hash, off 0 and 1: the same row gets the same number in every run.
        ((F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", _text_key()), 12) + 0.5) / float(2**52)).alias("_u"),
    ).checkpoint()

    targets = source_targets(sized, weights, share)
    preferred = sized.groupBy("source").agg(F.sum(F.col("size") * F.col("_priority")).alias("_preferred"))
    shares = targets.alias("t").join(
        preferred.alias("p"), F.col("t.source").eqNullSafe(F.col("p.source"))
    ).select("t.source", "source_size", "target", "_preferred").checkpoint()

    expected = F.least(
        F.lit(float(MAX_COPIES)),
        F.when(F.col("_preferred") > 0, F.col("target") * F.col("_priority") / F.col("_preferred")).otherwise(0.0),
    )
    p = F.col("_expected") - F.col("_whole")
    odds = F.col("_u") / (1 - F.col("_u")) * (1 - p) / p
    drawn = (
        sized.alias("d").join(shares.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
        .select("doc_id", "_key", "d.source", "size", "source_size", "target", "_u", expected.alias("_expected"))
        .withColumn("_whole", F.floor("_expected"))
        # odds / (1 + odds) keeps the order of the odds and lies between 0 and 1.
        .withColumn("_rank", F.when(p > 0, odds / (1 + odds)))
        .drop("_expected").checkpoint()
    )
    chosen = drawn.withColumn("_in", F.lit(False))
    spent = (F.col("_whole") + F.col("_in").cast("long")) * F.col("size")
    undecided = F.col("_rank").isNotNull() & ~F.col("_in")

    def with_budget(rows: DataFrame) -> DataFrame:
        """Words left of each source's target, and words of all documents that may still be taken."""
        budget = rows.groupBy("source").agg(
            F.greatest(F.first("target") - F.sum(spent), F.lit(0.0)).alias("_left"),
            F.coalesce(F.sum(F.when(undecided, F.col("size"))), F.lit(0)).alias("_room"),
        )
        return _beside(rows, budget)

    for _ in range(TURNS):
        chosen = with_budget(chosen)
        # Without such a document, all others together would not reach the target.
        size, left, room = (F.col(c) for c in ("size", "_left", "_room"))
        needed = undecided & (left > 0) & (size > room - left) & ((size <= left) | (room < 2 * left))
        first = chosen.where(needed).groupBy("source").agg(F.min(F.struct("_rank", "_key", "size")).alias("_need"))
        chosen = _beside(chosen, first).withColumn("_left", left - F.coalesce("_need.size", F.lit(0)))
        is_first = F.coalesce((F.col("_rank") == F.col("_need._rank")) & (F.col("_key") == F.col("_need._key")), F.lit(False))
        chosen = chosen.withColumn("_in", F.col("_in") | is_first).drop("_need", "_room").checkpoint()
        # Documents that are larger than what is left are passed over, and the ranking goes on below them.
        fits = undecided & (size <= left)
        budget = chosen.groupBy("source").agg(F.first("_left").alias("_left"))
        cuts = _find_cut(chosen.where(fits).select("source", "size", "_rank"), budget).select("source", "_cut")
        chosen = _beside(chosen, cuts).withColumn("_in", F.col("_in") | (fits & (F.col("_cut").isNull() | (F.col("_rank") < F.col("_cut")))))
        chosen = chosen.drop("_cut", "_left").checkpoint()
    chosen = with_budget(chosen)
    # The document that brings the source nearest to its target, if one does.
    miss = F.abs(F.col("_left") - F.col("size"))
    last = (
        chosen.where(~F.col("_in") & F.col("_rank").isNotNull() & (miss < F.col("_left")))
        .groupBy("source").agg(F.min(F.struct(miss.alias("miss"), "_rank", "doc_id")).alias("_last"))
    )
    extra = F.col("_in") | F.coalesce(
        (F.col("_rank") == F.col("_last._rank")) & F.col("doc_id").eqNullSafe(F.col("_last.doc_id")), F.lit(False)
    )
    copies = (F.col("_whole") + extra.cast("long")).alias("copies")
    return (
        chosen.alias("d").join(last.alias("l"), F.col("d.source").eqNullSafe(F.col("l.source")), "left")
        .select("doc_id", "size", "source_size", "target", copies, "_key")
        .withColumn("taken", F.col("copies") * F.col("size"))
    )
