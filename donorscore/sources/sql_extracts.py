"""Named SQL extracts.

The scoring job's inputs can also be produced the way an analyst writes them: one SQL file per
extract in ``sql/``, run with ``spark.sql`` over the sources registered as ``crm_<table>`` views.
Every literal comes from the ``ScoreConfig`` as a named parameter, and each result is registered
as a temporary view under its extract name so later SQL can read it by name. Text tests go through
two SQL functions, ``crm_value`` for whole values and ``crm_text`` for parts of a text. They ignore
case, and the first also trailing spaces, as the CRM database's collation does, unless the config
asks for exact text.
"""

from __future__ import annotations

from collections.abc import Mapping
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscore.config import DEFAULT_CONFIG, ScoreConfig

# The nine extracts the scoring job runs, in run order.
EXTRACT_NAMES = (
    "contacts",
    "accounts",
    "board_members",
    "programs",
    "daf",
    "stock",
    "planned_gift",
    "survey_response",
    "business_owner",
)


def extract_sql(name: str) -> str:
    """The SQL text of extract ``name``."""
    return resources.files("donorscore.sources").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def extract_args(cfg: ScoreConfig = DEFAULT_CONFIG) -> dict[str, object]:
    """Named parameters of the extract SQL, in the form that its text tests compare."""

    def _key(value: str) -> str:
        return value.rstrip(" ").lower() if cfg.ignore_case else value

    def _part(value: str) -> str:
        return value.lower() if cfg.ignore_case else value

    return {
        "regional_countries": [_key(v) for v in cfg.regional_mailing_countries],
        "account_types": [_key(v) for v in cfg.eligible_account_types],
        "billing_countries": [_key(v) for v in cfg.eligible_billing_countries],
        "board_organization_id": cfg.board_organization_id,
        "board_record_type_id": cfg.board_record_type_id,
        "board_title": _key(cfg.board_title),
        "board_status": _key(cfg.board_status),
        "daf_gift_type": _key(cfg.daf_gift_type),
        "stock_gift_type": _key(cfg.stock_gift_type),
        "planned_gift_type": _key(cfg.planned_gift_type),
        "closed_stages": [_key(v) for v in cfg.closed_stages],
        "survey_include": [_part(v) for v in cfg.survey_include],
        "survey_exclude": [_part(v) for v in cfg.survey_exclude],
        "business_owner_unknown": [_key(v) for v in cfg.business_owner_unknown],
    }


def _used_args(sql: str, args: Mapping[str, object]) -> dict[str, object]:
    return {k: v for k, v in args.items() if f":{k}" in sql}


def register_sources(sources: Mapping[str, DataFrame]) -> None:
    """Expose each source as the temporary view ``crm_<name>``."""
    for name, df in sources.items():
        df.createOrReplaceTempView(f"crm_{name}")


def run_extracts(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    cfg: ScoreConfig = DEFAULT_CONFIG,
    names: tuple[str, ...] = EXTRACT_NAMES,
    view_prefix: str = "",
) -> dict[str, DataFrame]:
    """Run each named extract from its SQL file; each result is also the view ``<prefix><name>``."""
    register_sources(sources)
    for name, body in (("crm_value", "lower(rtrim(value))"), ("crm_text", "lower(value)")):
        body = body if cfg.ignore_case else "value"
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(value STRING) RETURNS STRING RETURN {body}")
    args = extract_args(cfg)
    results = {}
    for name in names:
        sql = extract_sql(name)
        df = spark.sql(sql, args=_used_args(sql, args))
        df.createOrReplaceTempView(f"{view_prefix}{name}")
        results[name] = df
    return results


def extract_row_counts(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """``(extract_name, row_count)``: one row per extract, repeats and NULL keys counted."""
    counts = [df.groupBy().count().select(F.lit(name).alias("extract_name"), F.col("count").alias("row_count")) for name, df in extracts.items()]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out
