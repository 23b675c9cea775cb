"""What the history of a household's gifts tells: when it is lost, and when its giving changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorscore.config import DEFAULT_CONFIG, ScoreConfig
from donorscore.functions.text import equals_text
from donorscore.operators import segments

WON_STAGE = "Closed Won"
_WHOLE = "decimal(38,0)"


def household_gifts(accounts: DataFrame, opportunities: DataFrame, current_year: int, cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """``account_id, year, amount`` of each won gift of the eligible accounts, up to ``current_year``.

    Rows with the same gift id count once; a null amount counts as 0.
    """
    won = equals_text(F.col("stage"), WON_STAGE) & F.col("account_id").isNotNull() & (F.year("close_date") <= current_year)
    gifts = opportunities.where(won).select(
        "opportunity_id", "account_id", F.year("close_date").alias("year"), F.coalesce("amount", F.lit(0).cast("decimal(18,2)")).alias("amount")
    )
    eligible = segments.eligible_accounts(accounts, cfg).select("account_id")
    return gifts.dropDuplicates(["opportunity_id"]).join(eligible, "account_id", "left_semi").drop("opportunity_id")


def lapse_risk(gifts: DataFrame, current_year: int) -> DataFrame:
    """``years_since_gift, at_risk, gave_again, still_lapsed``: the chance that no gift follows within so many years.

    Every year with a gift begins a gap, which the household's next such year ends. A gap that is still open
    counts for as long as it has been watched, so recent donors don't make the risk look smaller than it is.
    """
    years = gifts.select("account_id", "year").distinct()
    # A household has one row per calendar year at most.
    following = F.lead("year").over(Window.partitionBy("account_id").orderBy("year"))
    gaps = years.select((F.coalesce(following, F.lit(current_year)) - F.col("year")).alias("length"), following.isNotNull().alias("ended"))
    by_length = gaps.where("length > 0").groupBy("length").agg(F.count(F.lit(1)).alias("gaps"), F.count_if("ended").alias("ended"))
    # From here on there are as many rows as calendar years.
    all_lengths = by_length.agg(F.max("length").alias("most")).where("most IS NOT NULL").select(F.explode(F.sequence(F.lit(1), "most")).alias("length"))
    counts = all_lengths.join(by_length, "length", "left").fillna(0, ["gaps", "ended"])
    longest_first = Window.orderBy(F.desc("length"))
    shortest_first = Window.orderBy("years_since_gift")
    return (
        counts.select(F.col("length").alias("years_since_gift"), F.sum("gaps").over(longest_first).alias("at_risk"), F.col("ended").alias("gave_again"))
        .withColumn("still_lapsed", F.product(1 - F.col("gave_again") / F.col("at_risk")).over(shortest_first))
    )


def giving_shifts(gifts: DataFrame, current_year: int) -> DataFrame:
    """``account_id, shift_year, yearly_before, yearly_after``: the year from which a household gave differently.

    Years without a gift count as 0. Households that gave for the first time this year, or the same every
    year, have no such year.

    The cut with the least squared differences from the means of both sides has the largest
    ``(sum_before * n - total * n_before)^2 / (n_before * n_after)``. Along years without a gift this has no
    peak, so only the years with a gift and those right after one are tried.
    """
    yearly = gifts.groupBy("account_id", "year").agg((F.sum("amount") * 100).cast(_WHOLE).alias("cents"))
    # A household has one row per calendar year at most.
    household = Window.partitionBy("account_id")
    sums = yearly.select(
        "account_id", "year", "cents",
        F.sum("cents").over(household.orderBy("year")).cast(_WHOLE).alias("so_far"),
        F.sum("cents").over(household).cast(_WHOLE).alias("total"),
        F.min("year").over(household).alias("first_year"),
    )
    at_gift = F.struct(F.col("year").alias("shift_year"), (F.col("so_far") - F.col("cents")).cast(_WHOLE).alias("sum_before"))
    after_gift = F.struct((F.col("year") + 1).alias("shift_year"), F.col("so_far").alias("sum_before"))
    cuts = sums.select("account_id", "total", "first_year", F.inline(F.array(at_gift, after_gift)))
    cuts = cuts.where((F.col("shift_year") > F.col("first_year")) & (F.col("shift_year") <= current_year)).select(
        "account_id", "total", "shift_year", "sum_before",
        (F.col("shift_year") - F.col("first_year")).cast("long").alias("n_before"),
        (F.lit(current_year + 1) - F.col("shift_year")).cast("long").alias("n_after"),
    )
    difference = F.col("sum_before") * F.col("n_after") - (F.col("total") - F.col("sum_before")) * F.col("n_before")
    cuts = cuts.withColumn("difference", difference.cast(_WHOLE)).where("difference <> 0")
    best = cuts.groupBy("account_id").agg(
        F.max(F.struct(*_fraction(F.col("difference"), F.col("n_before") * F.col("n_after")), (-F.col("shift_year")).alias("earliest"), "sum_before", "total", "n_before", "n_after")).alias("best")
    ).select("account_id", "best.*")
    mean = lambda cents, n: cents.cast("double") / (100 * n)
    return best.select(
        "account_id",
        (-F.col("earliest")).alias("shift_year"),
        mean(F.col("sum_before"), F.col("n_before")).alias("yearly_before"),
        mean(F.col("total") - F.col("sum_before"), F.col("n_after")).alias("yearly_after"),
    )


def _fraction(root: Column, parts: Column) -> list[Column]:
    """``root^2 / parts`` as two whole numbers that sort like the exact fraction, so equal cuts are equal.

    Fractions with parts up to ``p`` differ by ``1 / p^2`` at least, and no household has more than ``2^20`` parts
    (2,048 years).
    """
    square = (root * root).cast(_WHOLE)
    rest = (square % parts).cast(_WHOLE)
    return [((square - rest) / parts).cast(_WHOLE).alias("gain"), F.floor(rest * F.lit(2**40) / parts).cast(_WHOLE).alias("gain_rest")]
