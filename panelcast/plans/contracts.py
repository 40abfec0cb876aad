"""Jobs over the delivery months of futures products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import front_month
from panelcast.session import materialize
from panelcast.sources.tables import read_table


def continuous_front_month(spark: SparkSession, root: str) -> DataFrame:
    """One price series per product, always of the contract that expires next, for studies that need
    more history than a single delivery month has."""
    contracts = read_table(spark, root, "futures_contracts")
    settled = front_month.current_settlements(read_table(spark, root, "contract_settlements"), contracts)
    return front_month.continuous_front_month(materialize(settled), contracts)


CONTINUOUS_FRONT_MONTH_SQL = """
WITH contract AS (SELECT DISTINCT contract_id, product, expires_on FROM futures_contracts),
settled AS (
  SELECT product, contract_id, trade_date, close, volume, open_interest
  FROM contract_settlements JOIN contract USING (contract_id)
  WHERE trade_date <= expires_on AND close > 0 AND NOT isnan(close)
  QUALIFY row_number() OVER (PARTITION BY contract_id, trade_date ORDER BY received_at DESC, settlement_id DESC) = 1),
in_front AS (
  SELECT d.product, d.trade_date, arg_min(c.contract_id, (c.expires_on, c.contract_id)) AS contract_id
  FROM (SELECT DISTINCT product, trade_date FROM settled) d
  JOIN contract c ON c.product = d.product AND c.expires_on >= d.trade_date
  GROUP BY ALL),
series AS (SELECT * FROM settled JOIN in_front USING (product, trade_date, contract_id)),
roll AS (
  SELECT product, trade_date, contract_id AS new_id, lag(contract_id) OVER w AS old_id, lag(trade_date) OVER w AS old_date
  FROM series WINDOW w AS (PARTITION BY product ORDER BY trade_date)
  QUALIFY old_id <> new_id),
ratio AS (
  SELECT r.product, r.trade_date, arg_max(n.close / o.close, o.trade_date) AS ratio
  FROM roll r JOIN settled o ON o.contract_id = r.old_id AND o.trade_date <= r.old_date
  JOIN settled n ON n.contract_id = r.new_id AND n.trade_date = o.trade_date
  GROUP BY ALL)
SELECT s.product, s.trade_date, s.contract_id, s.close, s.close * coalesce(
    (SELECT product(r.ratio) FROM ratio r WHERE r.product = s.product AND r.trade_date > s.trade_date), 1) AS adj_close,
  s.volume, s.open_interest
FROM series s
"""
