"""One continuous price series per futures product from its delivery months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_settlements(raw: DataFrame, contracts: DataFrame) -> DataFrame:
    """The latest settlement of each contract and day, ties to the larger id, beside its contract's
    product and expiry.  Unknown contracts, days after the expiry and closes that are missing or not
    positive are left out."""
    known = contracts.select("contract_id", "product", "expires_on").dropDuplicates(["contract_id"])
    close = F.col("close")
    valid = raw.join(known, "contract_id").where((F.col("trade_date") <= F.col("expires_on")) & (close > 0) & ~F.isnan(close))
    newest = F.max_by(F.struct("close", "volume", "open_interest"), F.struct("received_at", "settlement_id"))
    return valid.groupBy("product", "contract_id", "expires_on", "trade_date").agg(newest.alias("row")).select(
        "product", "contract_id", "expires_on", "trade_date", "row.*")


def front_periods(contracts: DataFrame) -> DataFrame:
    """Each contract that is ever the next to expire, ties to the smaller id, with the expiry after
    which it is in front (NULL for a product's first)."""
    earlier = F.lag("expires_on").over(Window.partitionBy("product").orderBy("expires_on"))
    return contracts.groupBy("product", "expires_on").agg(F.min("contract_id").alias("contract_id")).select(
        "contract_id", earlier.alias("front_after"))


def continuous_front_month(settled: DataFrame, contracts: DataFrame) -> DataFrame:
    """The settlements of each product's front contract, and ``adj_close`` without jumps at the rolls.

    ``settled`` comes from :func:`current_settlements` and is read twice.  At a roll, the closes of the
    new and the old contract are compared on the last day that has both; all earlier closes are
    multiplied by that ratio, or by 1 without such a day.  Every contract takes part in two rolls at
    most, so the work grows with the settlements, and only one row per contract is put in sequence."""
    front = settled.join(front_periods(contracts), "contract_id").where(
        F.col("front_after").isNull() | (F.col("trade_date") > F.col("front_after")))
    # Contracts that never traded in front take no part in a roll.
    order = Window.partitionBy("product").orderBy("expires_on")
    traded = front.select("product", "contract_id", "expires_on").distinct().withColumn("next_id", F.lead("contract_id").over(order))
    # A roll is named by its old contract; a contract's closes go to the roll it leaves by and the one it enters by.
    leaves = traded.select("contract_id", F.col("contract_id").alias("roll"), F.lit(True).alias("is_old"))
    enters = traded.where("next_id IS NOT NULL").select(
        F.col("next_id").alias("contract_id"), F.col("contract_id").alias("roll"), F.lit(False).alias("is_old"))
    both = (settled.join(leaves.unionByName(enters), "contract_id").groupBy("roll", "trade_date")
            .agg(F.max(F.when(F.col("is_old"), F.col("close"))).alias("old"), F.max(F.when(~F.col("is_old"), F.col("close"))).alias("new"))
            .where("old IS NOT NULL AND new IS NOT NULL"))
    ratios = both.groupBy(F.col("roll").alias("contract_id")).agg(F.max_by(F.col("new") / F.col("old"), "trade_date").alias("ratio"))
    from_last = Window.partitionBy("product").orderBy(F.col("expires_on").desc())
    factors = traded.join(ratios, "contract_id", "left").select(
        "contract_id", F.product(F.coalesce("ratio", F.lit(1.0))).over(from_last).alias("factor"))
    return front.join(factors, "contract_id").select(
        "product", "trade_date", "contract_id", "close", (F.col("close") * F.col("factor")).alias("adj_close"), "volume", "open_interest")
