"""Jobs for the staff who look after the CRM's data and the scorecard's weights.

``broken_signal_links`` lists records whose points are lost because they lead to no account,
``duplicate_households`` groups accounts that share email addresses, ``giving_history`` rebuilds from
the gifts what the account rows say, ``planned_gift_likelihood`` checks the hand-set points against
what the data show, and ``score_changes`` publishes only the scores that changed since the last export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from donorscore import schemas
from donorscore.config import ALL_COMPONENTS, DEFAULT_CONFIG
from donorscore.operators import care, likelihood, reports, scorecard
from donorscore.plans import scoring
from donorscore.session import job_dir
from donorscore.sources.export import read_score_export, write_score_export
from donorscore.sources.tables import conform, read_source, read_sources, source_path

CFG = DEFAULT_CONFIG
CURRENT_YEAR = 2026

BROKEN_SIGNAL_LINKS_SQL = """
WITH gifts AS (
    SELECT opportunity_id AS record_id, account_id, lower(rtrim(gift_type, ' ')) AS kind, amount, lower(rtrim(stage, ' ')) AS stage
    FROM opportunities
), own AS (
    SELECT 'stock_gift' AS signal, record_id, account_id FROM gifts WHERE kind = 'stock gift'
    UNION ALL SELECT 'daf_gift', record_id, account_id FROM gifts WHERE kind = 'donor advised fund'
    UNION ALL SELECT 'planned_gift', record_id, account_id FROM gifts
    WHERE kind = 'planned gift' AND amount > 0 AND stage NOT IN ({closed})
    UNION ALL SELECT 'alumni', contact_id, account_id FROM contacts
    WHERE alumni = 'Yes' AND lower(rtrim(mailing_country, ' ')) IN ({countries})
    UNION ALL SELECT 'business_owner', contact_id, account_id FROM contacts
    WHERE lower(rtrim(business_owner, ' ')) <> 'unknown'
), events AS (
    SELECT 'board_member' AS signal, affiliation_id AS record_id, contact_id FROM affiliations
    WHERE organization_id = '{board}' AND record_type_id = '{board_type}'
      AND lower(rtrim(title, ' ')) = 'board member' AND lower(rtrim(status, ' ')) = 'former'
    UNION ALL SELECT 'volunteer', member_id, contact_id FROM memberships
    WHERE program_id IN (SELECT program_id FROM programs WHERE lower(program_name) LIKE '%volunteer%')
    UNION ALL SELECT 'survey', submission_id, contact_id FROM form_submissions
    WHERE contact_id IS NOT NULL AND ({included}) AND NOT ({excluded})
), ends AS (
    SELECT signal, record_id, account_id, 'account' AS missing_link FROM own
    UNION ALL SELECT e.signal, e.record_id, c.account_id, CASE WHEN c.contact_id IS NULL THEN 'contact' ELSE 'account' END
    FROM events e LEFT JOIN contacts c ON e.contact_id = c.contact_id
)
SELECT DISTINCT signal, record_id, missing_link FROM ends
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = ends.account_id)
""".format(
    closed=", ".join(f"'{stage.lower().rstrip()}'" for stage in CFG.closed_stages),
    countries=", ".join(f"'{country.lower()}'" for country in CFG.regional_mailing_countries),
    board=CFG.board_organization_id,
    board_type=CFG.board_record_type_id,
    included=" OR ".join(f"contains(lower(answer), '{text.lower()}')" for text in CFG.survey_include),
    excluded=" OR ".join(f"contains(lower(answer), '{text.lower()}')" for text in CFG.survey_exclude),
)


def broken_signal_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records that qualify for points but lead to no account."""
    return care.broken_signal_links(read_sources(spark, source_dir), CFG)


DUPLICATE_HOUSEHOLDS_SQL = """
WITH RECURSIVE held AS (
    SELECT DISTINCT a.account_id, lower(trim(c.email, ' ')) AS email
    FROM contacts c JOIN accounts a ON a.account_id = c.account_id
    WHERE trim(c.email, ' ') <> ''
      AND lower(rtrim(account_type, ' ')) = 'household' AND lower(rtrim(billing_country_code, ' ')) IN ('us', 'ca')
), links AS (
    SELECT DISTINCT x.account_id AS a, y.account_id AS b FROM held x JOIN held y ON x.email = y.email AND x.account_id <> y.account_id
), reached AS (
    SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
)
SELECT a AS account_id, min(b) AS group_id FROM reached GROUP BY a
"""


def duplicate_households(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of eligible households that share email addresses."""
    return care.duplicate_households(read_source(spark, source_dir, "accounts"), read_source(spark, source_dir, "contacts"), CFG)


GIVING_HISTORY_SQL = f"""
WITH gifts AS (
    SELECT DISTINCT opportunity_id, account_id, close_date, year(close_date) AS y FROM opportunities
    WHERE lower(rtrim(stage, ' ')) = 'closed won' AND account_id IS NOT NULL AND close_date IS NOT NULL
), years AS (
    SELECT DISTINCT account_id, y FROM gifts
), runs AS (
    SELECT account_id, y, y - row_number() OVER (PARTITION BY account_id ORDER BY y) AS run FROM years WHERE y <= {CURRENT_YEAR}
), last_runs AS (
    SELECT account_id, count(*) AS n FROM runs GROUP BY account_id, run HAVING max(y) >= {CURRENT_YEAR - 1}
)
SELECT g.account_id, min(close_date) AS first_gift_date, max(close_date) AS last_gift_date, count(*) AS gift_count,
       {", ".join(f"count(*) FILTER (y = {CURRENT_YEAR - k}) AS gifts_y{k}" for k in range(care.HISTORY_YEARS))},
       string_agg(DISTINCT CAST(y AS VARCHAR), ';' ORDER BY CAST(y AS VARCHAR)) AS years_donated,
       coalesce(any_value(n), 0) AS consecutive_years
FROM gifts g LEFT JOIN last_runs r ON g.account_id = r.account_id GROUP BY g.account_id
"""


def giving_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's giving history, rebuilt from its gifts."""
    return care.giving_history(read_source(spark, source_dir, "opportunities"), CURRENT_YEAR)


def planned_gift_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """The learned likelihood of an open planned gift, per eligible household."""
    return likelihood.planned_gift_likelihood(scorecard.score_components(read_sources(spark, source_dir), CFG, ALL_COMPONENTS))


SCORE_CHANGES_SQL = f"""
SELECT account_id, score FROM ({scoring.DONOR_SCORE_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM published_scores p WHERE p.account_id = s.account_id AND p.score = s.score)
"""


def score_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the scores that differ from the previous export."""
    published = conform(spark.read.parquet(source_path(source_dir, "published_scores")), "published_scores", schemas.PUBLISHED_SCORES)
    changes = reports.score_changes(scorecard.scores(read_sources(spark, source_dir), CFG), published)
    return read_score_export(spark, write_score_export(changes, job_dir(spark, "score_changes", source_dir), CFG), CFG)
