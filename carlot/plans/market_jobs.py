"""Named jobs on the market over time, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carlot.operators import features as fe
from carlot.operators import market as mk
from carlot.plans import _sql as q
from carlot.plans.feature_jobs import TRAINING_SET_SQL
from carlot.sources.tables import read_table


def listing_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods of equal asking price of every listing across all crawls."""
    return mk.price_history(read_table(spark, root, "raw_listings", ["external_id", "scraped_at", "price"]))


def comparable_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every modelling row's price beside the median of similar cars."""
    cars = read_table(spark, root, "cars", ["id", "price", "brand", "model", "model_year", "year", "mileage"])
    return mk.comparable_prices(fe.modelling_rows(cars))


def market_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly index of the prices of cars advertised in consecutive months."""
    return mk.market_price_index(read_table(spark, root, "raw_listings", ["external_id", "scraped_at", "price"]))


def time_on_market(spark: SparkSession, root: str) -> DataFrame:
    """Share of each brand's listings that are still online after so many days."""
    return mk.time_on_market(read_table(spark, root, "raw_listings", ["external_id", "scraped_at", "brand"]))


# Reference SQL (DuckDB) ----------------------------------------------------

_ID = f"regexp_replace({q.trim('external_id')}, '\\.0$', '')"
_HAS_ID = f"external_id IS NOT NULL AND lower({q.trim('external_id')}) NOT IN ('', '-', 'nan', 'none')"
_SEEN = f"""WITH seen AS (
  SELECT {_ID} AS id, scraped_at AS t, min({q.parse_price('price')}) AS price FROM raw_listings
  WHERE {_HAS_ID} AND {q.parse_price('price')} > 0 GROUP BY 1, 2)"""

LISTING_PRICE_HISTORY_SQL = f"""{_SEEN},
a AS (SELECT *, lag(price) OVER (PARTITION BY id ORDER BY t) AS before FROM seen),
b AS (SELECT *, sum(CASE WHEN before IS NULL OR before <> price THEN 1 ELSE 0 END)
                  OVER (PARTITION BY id ORDER BY t) AS period FROM a),
p AS (SELECT id, period, min(price) AS price, min(t) AS t, count(*) AS n FROM b GROUP BY id, period)
SELECT id AS external_id, CAST(period AS INTEGER) AS period, price, t AS valid_from,
  lead(t) OVER w AS valid_to, n AS observations,
  100 * (price - lag(price) OVER w) / lag(price) OVER w AS change_pct
FROM p WINDOW w AS (PARTITION BY id ORDER BY period)"""

COMPARABLE_PRICES_SQL = f"""WITH ts AS ({TRAINING_SET_SQL})
SELECT a.id, a.price, count(b.id) AS comparables, median(b.price) AS median_price,
  100 * a.price / median(b.price) AS pct_of_median
FROM ts a LEFT JOIN ts b ON a.id <> b.id AND a.brand = b.brand AND a.model = b.model
  AND abs(a.year - b.year) <= 1 AND abs(a.mileage - b.mileage) <= 20000
GROUP BY a.id, a.price"""

MARKET_PRICE_INDEX_SQL = f"""{_SEEN},
m AS (SELECT id, CAST(date_trunc('month', t) AS DATE) AS month, arg_max(price, t) AS price FROM seen GROUP BY 1, 2),
g AS (SELECT a.month, count(*) AS listings, count(b.id) AS matched, avg(ln(a.price / b.price)) AS growth
      FROM m a LEFT JOIN m b ON a.id = b.id AND b.month = a.month - INTERVAL 1 MONTH GROUP BY a.month),
every AS (SELECT CAST(unnest(generate_series((SELECT min(month) FROM m), (SELECT max(month) FROM m), INTERVAL 1 MONTH))
                      AS DATE) AS month)
SELECT month, coalesce(listings, 0) AS listings, coalesce(matched, 0) AS matched, 100 * (exp(growth) - 1) AS change_pct,
  100 * exp(sum(coalesce(growth, 0)) OVER (ORDER BY month)) AS price_index
FROM every LEFT JOIN g USING (month)"""

TIME_ON_MARKET_SQL = f"""WITH l AS (
  SELECT {_ID} AS id, min({q.clean_text('brand')}) AS brand, min(scraped_at) AS a, max(scraped_at) AS b
  FROM raw_listings WHERE {_HAS_ID} GROUP BY 1),
d AS (SELECT brand, CAST(floor((epoch_us(b) - epoch_us(a)) / 86400000000) AS INTEGER) AS days,
        b < (SELECT max(b) FROM l) - INTERVAL 720 HOUR AS gone FROM l),
n AS (SELECT brand, days, count(*) AS n, count(*) FILTER (gone) AS gone FROM d GROUP BY brand, days),
r AS (SELECT x.brand, x.days, x.gone, (SELECT sum(n) FROM n y WHERE y.brand IS NOT DISTINCT FROM x.brand AND y.days >= x.days)
        AS at_risk FROM n x)
SELECT brand, days, CAST(at_risk AS BIGINT) AS at_risk, gone,
  product(1 - gone / at_risk) OVER (PARTITION BY brand ORDER BY days) AS share_online
FROM r WHERE gone > 0"""
