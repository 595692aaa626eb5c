"""What the purchase lines tell about products: catalogue, price history, returns and demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buyerlens.sources import tables


def product_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """One clean entry per product, from descriptions that differ in case and white space.

    The description on most lines wins, then the shortest.  Lines are counted per spelling
    first, so that every spelling is cleaned once, however many lines have it.
    """
    lines = tables.purchases(spark, source_dir).where("stock_code is not null")
    day = F.to_date("invoice_date")
    counts = [F.sum("lines").alias("lines"), F.min("first_sold").alias("first_sold"), F.max("last_sold").alias("last_sold")]
    spellings = lines.select("stock_code", "detail", F.lit(1).alias("lines"), day.alias("first_sold"), day.alias("last_sold"))
    spellings = spellings.groupBy("stock_code", "detail").agg(*counts)
    cleaned = F.upper(F.trim(F.regexp_replace("detail", "[ \\t\\n\\r]+", " ")))
    details = spellings.groupBy("stock_code", F.nullif(cleaned, F.lit("")).alias("detail")).agg(F.count("*").alias("spellings"), *counts)
    order = F.struct((-F.col("lines")).alias("lines"), F.length("detail").alias("length"), "detail", "spellings")
    products = details.groupBy("stock_code").agg(F.min(F.when(F.col("detail").isNotNull(), order)).alias("usual"), *counts)
    return products.select(
        "stock_code", "usual.detail", F.coalesce("usual.spellings", F.lit(0)).alias("spellings"), "lines", "first_sold", "last_sold"
    )


PRODUCT_CATALOGUE_SQL = r"""
WITH l AS (SELECT *, nullif(upper(trim(regexp_replace(detail, '[ \t\n\r]+', ' ', 'g'), ' ')), '') AS d
           FROM user_purchase WHERE stock_code IS NOT NULL),
n AS (SELECT stock_code, d, COUNT(DISTINCT detail) AS spellings,
             row_number() OVER (PARTITION BY stock_code ORDER BY COUNT(*) DESC, length(d), d) AS place
      FROM l WHERE d IS NOT NULL GROUP BY stock_code, d)
SELECT l.stock_code, any_value(n.d) AS detail, coalesce(any_value(n.spellings), 0) AS spellings, COUNT(*) AS lines,
       CAST(min(invoice_date) AS DATE) AS first_sold, CAST(max(invoice_date) AS DATE) AS last_sold
FROM l LEFT JOIN n ON n.stock_code = l.stock_code AND n.place = 1
GROUP BY l.stock_code
"""


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The periods in which each product had one usual price, without gaps or overlaps.

    The usual price of a day is that of most sales lines, the higher one on a tie.  Lines are
    reduced to one row per product and day before they are put in order.
    """
    lines = tables.purchases(spark, source_dir).where("stock_code is not null and unit_price is not null and quantity > 0")
    day = F.to_date("invoice_date").alias("day")
    prices = lines.where("invoice_date is not null").groupBy("stock_code", day, "unit_price").agg(F.count("*").alias("lines"))
    days = prices.groupBy("stock_code", "day").agg(
        F.max(F.struct("lines", "unit_price"))["unit_price"].alias("unit_price"), F.sum("lines").alias("lines")
    )
    in_order = Window.partitionBy("stock_code").orderBy("day")
    changed = F.coalesce(F.col("unit_price") != F.lag("unit_price").over(in_order), F.lit(True))
    days = days.withColumn("changed", changed).withColumn("period", F.count_if("changed").over(in_order))
    periods = days.groupBy("stock_code", "period", "unit_price").agg(
        F.min("day").alias("valid_from"), F.count("*").alias("days_sold"), F.sum("lines").alias("lines")
    )
    following = F.lead("valid_from").over(Window.partitionBy("stock_code").orderBy("valid_from"))
    valid_to = F.date_sub(following, 1).alias("valid_to")
    return periods.select("stock_code", "valid_from", valid_to, "unit_price", "days_sold", "lines")


PRODUCT_PRICE_HISTORY_SQL = """
WITH s AS (SELECT stock_code AS k, CAST(invoice_date AS DATE) AS day, unit_price AS price FROM user_purchase
           WHERE stock_code IS NOT NULL AND invoice_date IS NOT NULL AND unit_price IS NOT NULL AND quantity > 0),
d AS (SELECT DISTINCT ON (k, day) k, day, price, SUM(COUNT(*)) OVER (PARTITION BY k, day) AS n
      FROM s GROUP BY k, day, price ORDER BY k, day, COUNT(*) DESC, price DESC),
c AS (SELECT k, day, price FROM d QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY k ORDER BY day)),
p AS (SELECT *, lead(day) OVER (PARTITION BY k ORDER BY day) AS following FROM c)
SELECT p.k AS stock_code, p.day AS valid_from, CAST(following - INTERVAL 1 DAY AS DATE) AS valid_to, p.price AS unit_price,
       COUNT(*) AS days_sold, CAST(SUM(d.n) AS BIGINT) AS lines
FROM p JOIN d ON d.k = p.k AND d.day >= p.day AND (following IS NULL OR d.day < following)
GROUP BY ALL
"""


def returns_without_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned units that their customer had never bought, or had already returned.

    Units bought at the same time count before those returned.  A customer's balance of a product
    never falls below 0.  If it could, its lowest value so far would show how many units were not
    covered up to then; so two running values replace a walk through the lines.
    """
    lines = tables.purchases(spark, source_dir).where("customer_id is not null and stock_code is not null")
    units = F.col("quantity").cast("long")
    times = lines.where("invoice_date is not null and quantity is not null").groupBy("customer_id", "stock_code", "invoice_date")
    times = times.agg(F.sum(units).alias("units"), F.sum(F.greatest(-units, F.lit(0))).alias("returned_units"))
    in_order = Window.partitionBy("customer_id", "stock_code").orderBy("invoice_date")
    times = times.withColumn("balance", F.sum("units").over(in_order))
    times = times.withColumn("missing", F.greatest(-F.min("balance").over(in_order), F.lit(0)))
    uncovered = F.col("missing") - F.lag("missing", 1, 0).over(in_order)
    times = times.withColumn("uncovered_units", uncovered).where("returned_units > 0")
    return times.select("customer_id", "stock_code", "invoice_date", "returned_units", "uncovered_units")


RETURNS_WITHOUT_PURCHASE_SQL = """
WITH RECURSIVE t AS (
  SELECT customer_id AS c, stock_code AS k, invoice_date AS t, CAST(SUM(greatest(quantity, 0)) AS BIGINT) AS bought,
         CAST(SUM(greatest(-quantity, 0)) AS BIGINT) AS returned, row_number() OVER (PARTITION BY c, k ORDER BY t) AS i
  FROM user_purchase
  WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL AND invoice_date IS NOT NULL AND quantity IS NOT NULL
  GROUP BY c, k, t),
walk AS (
  SELECT *, greatest(bought - returned, 0) AS balance, greatest(returned - bought, 0) AS uncovered FROM t WHERE i = 1
  UNION ALL
  SELECT t.*, greatest(balance + t.bought - t.returned, 0), greatest(t.returned - t.bought - balance, 0)
  FROM walk JOIN t ON t.c = walk.c AND t.k = walk.k AND t.i = walk.i + 1)
SELECT c AS customer_id, k AS stock_code, t AS invoice_date, returned AS returned_units, uncovered AS uncovered_units
FROM walk WHERE returned > 0
"""


def product_demand_forecast(spark: SparkSession, source_dir: str, period_days: int = 28, periods: int = 12) -> DataFrame:
    """A forecast of each product's units in the last ``period_days``, beside what was sold.

    The forecast is the median of the product's units in up to ``periods`` earlier periods of the
    same length, those without sales included.  So single huge orders hardly move it.  Nothing of
    the last period enters it.
    """
    lines = tables.purchases(spark, source_dir).where("stock_code is not null and invoice_date is not null and quantity > 0")
    lines = lines.select("stock_code", F.col("quantity").cast("long").alias("units"), F.to_date("invoice_date").alias("day"))
    first, last = lines.agg(F.min("day"), F.max("day")).first()
    known = ((last - first).days + 1) // period_days - 1 if last else 0
    known = min(max(known, 1), periods)
    ago = F.floor(F.date_diff(F.lit(last).cast("date"), "day") / period_days)
    sums = [F.sum(F.when(F.col("ago") == k, F.col("units")).otherwise(0)).alias(f"units_{k}") for k in range(known + 1)]
    products = lines.withColumn("ago", ago).groupBy("stock_code").agg(F.max("ago").alias("oldest"), *sums)
    earlier = F.array_sort(F.array(*[f"units_{k}" for k in range(1, known + 1)]))
    # The middle between two values is taken on a logarithmic scale, like the spread of the units.
    forecast = F.sqrt((earlier[(known - 1) // 2] + 1.0) * (earlier[known // 2] + 1.0)) - 1
    return products.where("oldest > 0").select(
        "stock_code", F.col("units_1").alias("units_before"), F.col("units_0").alias("units_sold"), forecast.alias("units_forecast")
    )
