"""Reports on the course of giving, for gift officers.

``lapse_risk`` tells from how many years after the last gift on a household is lost, and
``giving_shifts`` who stepped up or dropped off, and when. ``score_backtest`` tests the score against what
households did in past years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from donorscore.config import DEFAULT_CONFIG
from donorscore.operators import backtest, giving
from donorscore.plans.care import CURRENT_YEAR
from donorscore.sources.tables import read_source

CFG = DEFAULT_CONFIG

_GIFTS_SQL = f"""
SELECT DISTINCT ON (opportunity_id) account_id, year(close_date) AS y, coalesce(amount, 0) AS amount
FROM opportunities JOIN accounts USING (account_id)
WHERE lower(rtrim(stage, ' ')) = 'closed won' AND year(close_date) <= {CURRENT_YEAR}
  AND lower(rtrim(account_type, ' ')) = 'household' AND lower(rtrim(billing_country_code, ' ')) IN ('us', 'ca')
"""

LAPSE_RISK_SQL = f"""
WITH years AS (SELECT DISTINCT account_id, y FROM ({_GIFTS_SQL})),
     gaps AS (SELECT y, lead(y) OVER (PARTITION BY account_id ORDER BY y) AS next_y FROM years),
     risks AS (
         SELECT n, count(*) AS at_risk, count(*) FILTER (next_y - y = n) AS gave_again
         FROM gaps, range(1, 200) r(n) WHERE y <= {CURRENT_YEAR} - n AND (next_y IS NULL OR next_y - y >= n) GROUP BY n
     )
SELECT CAST(n AS INT) AS years_since_gift, at_risk, gave_again, product(1 - gave_again / at_risk) OVER (ORDER BY n) AS still_lapsed FROM risks
"""


def lapse_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chance of no further gift, by years since the last one."""
    return giving.lapse_risk(_gifts(spark, source_dir), CURRENT_YEAR)


GIVING_SHIFTS_SQL = f"""
WITH gifts AS ({_GIFTS_SQL}),
     firsts AS (SELECT account_id, min(y) AS first_y FROM gifts GROUP BY account_id),
     totals AS (
         SELECT account_id, r.y, coalesce(sum(amount), 0) AS total
         FROM (SELECT account_id, unnest(range(first_y, {CURRENT_YEAR + 1})) AS y FROM firsts) r LEFT JOIN gifts USING (account_id, y)
         GROUP BY account_id, r.y
     ),
     splits AS (
         SELECT a.account_id, a.y, avg(b.total) FILTER (b.y < a.y) AS yearly_before, avg(b.total) FILTER (b.y >= a.y) AS yearly_after,
                var_pop(b.total) FILTER (b.y < a.y) * count(*) FILTER (b.y < a.y) + var_pop(b.total) FILTER (b.y >= a.y) * count(*) FILTER (b.y >= a.y) AS rest,
                min(b.total) < max(b.total) AS differs
         FROM totals a JOIN totals b USING (account_id) GROUP BY a.account_id, a.y
     )
SELECT account_id, CAST(y AS INT) AS shift_year, yearly_before, yearly_after FROM splits WHERE yearly_before IS NOT NULL AND differs
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY round(rest, 3), y) = 1
"""


def giving_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The year in which each household's giving changed most."""
    return giving.giving_shifts(_gifts(spark, source_dir), CURRENT_YEAR)


BACKTEST_YEARS = (2012, 2023)

SCORE_BACKTEST_SQL = f"""
WITH eligible AS (
    SELECT account_id FROM accounts
    WHERE lower(rtrim(account_type, ' ')) = 'household' AND lower(rtrim(billing_country_code, ' ')) IN ('us', 'ca')
), gifts AS (
    SELECT account_id, close_date, year(close_date) AS y FROM opportunities WHERE lower(rtrim(stage, ' ')) = 'closed won' AND close_date IS NOT NULL
), kinds AS (
    SELECT account_id, lower(rtrim(gift_type, ' ')) AS kind, year(close_date) AS closed, year(created_at) AS created, amount FROM opportunities
), spine AS (
    SELECT account_id, CAST(r.year AS INT) AS year, min(close_date) AS first_gift, count(DISTINCT y) AS n_years,
           count(DISTINCT y) FILTER (y > r.year - 6) AS recent
    FROM gifts JOIN eligible USING (account_id) JOIN range({BACKTEST_YEARS[0]}, {BACKTEST_YEARS[1] + 1}) r(year) ON y <= r.year
    GROUP BY account_id, r.year
), runs AS (
    SELECT account_id, min(y) AS first_y, max(y) AS last_y FROM (
        SELECT account_id, y, y - row_number() OVER (PARTITION BY account_id ORDER BY y) AS run FROM (SELECT DISTINCT account_id, y FROM gifts)
    ) GROUP BY account_id, run
), unbroken AS (
    SELECT s.account_id, s.year, max(least(last_y, s.year) - first_y + 1) AS n
    FROM spine s JOIN runs r ON r.account_id = s.account_id AND first_y <= s.year AND last_y >= s.year - 1 GROUP BY ALL
), ever AS (
    SELECT s.account_id, s.year, coalesce(bool_or(kind = 'stock gift' AND closed <= s.year), false) AS stock,
           coalesce(bool_or(kind = 'donor advised fund' AND closed <= s.year), false) AS daf,
           coalesce(bool_or(kind = 'planned gift' AND amount > 0 AND created <= s.year), false) AS planned_before,
           coalesce(bool_or(kind = 'planned gift' AND amount > 0 AND created BETWEEN s.year + 1 AND s.year + 3), false) AS planned_after
    FROM spine s JOIN kinds k USING (account_id) GROUP BY ALL
)
SELECT year,
       CAST(CASE WHEN n >= 15 THEN 25 WHEN n >= 11 THEN 20 WHEN n >= 8 THEN 15 ELSE 0 END + CASE WHEN recent >= 3 THEN 5 ELSE 0 END
            + CASE WHEN first_gift <= DATE '2004-12-31' THEN 5 ELSE 0 END + CASE WHEN n_years >= 10 THEN 13 WHEN n_years >= 8 THEN 10 ELSE 0 END
            + CASE WHEN stock THEN 7 ELSE 0 END + CASE WHEN daf THEN 10 ELSE 0 END AS INT) AS past_score,
       count(*) AS households, count(*) FILTER (planned_after) AS planned_givers
FROM spine LEFT JOIN unbroken USING (account_id, year) JOIN ever USING (account_id, year)
WHERE NOT planned_before GROUP BY 1, 2
"""


def score_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many households of each past score went on to plan a gift, for every year of the test."""
    return backtest.score_backtest(read_source(spark, source_dir, "accounts"), read_source(spark, source_dir, "opportunities"), *BACKTEST_YEARS, cfg=CFG)


def _gifts(spark: SparkSession, source_dir: str) -> DataFrame:
    return giving.household_gifts(read_source(spark, source_dir, "accounts"), read_source(spark, source_dir, "opportunities"), CURRENT_YEAR, CFG)
