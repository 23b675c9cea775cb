"""Per-account signals in as few shuffles as possible.

Instead of one extract, one dedup and one spine join per signal, the signals are built as rows
``(account_id, <one nullable column per signal>)`` and reduced by a single group-by on the
account:

* gift signals come from one pass over opportunities, keeping only gifts of the three kinds;
* board, volunteer and survey rows are keyed by contact, pre-reduced per contact, and joined to
  the contacts once to find their account; alumni and business-owner flags come from the same
  contacts rows.

A signal column is NULL when the account has no qualifying row, its points otherwise. ``max``
of a constant and ``min`` of ``(submission_id, points)`` are both partial aggregates, so a hot
account or contact is reduced inside each task before anything is shuffled. Only the signals
asked for are built: a source no requested signal reads is not scanned at all.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorscore.config import DEFAULT_CONFIG, ScoreConfig
from donorscore.functions.text import in_texts
from donorscore.operators import segments
from donorscore.operators.rules import answer_points

GIFT_SIGNALS = ("planned_gift_points", "stock_gift_points", "daf_points")
CONTACT_SIGNALS = (
    "board_member_points",
    "alumni_points",
    "survey_points",
    "business_owner_points",
    "volunteer_points",
)
# Signals found through a contact-keyed table other than contacts.
_EVENT_SIGNALS = ("board_member_points", "volunteer_points", "survey_points")
# The survey signal travels as (submission_id, points) until its account's first answer is known.
_SURVEY_PICK = "survey_pick"


def _points_when(cond: Column, points: int) -> Column:
    return F.when(cond, F.lit(points).cast("int"))


def gift_signal_rows(
    opportunities: DataFrame, cfg: ScoreConfig, wanted: Iterable[str], carry: Iterable[Column] = ()
) -> DataFrame:
    """One row per gift of a wanted type with a known account: NULL or points per gift signal, then ``carry``.

    The scan keeps only gifts of the wanted types (one normalized ``IN`` test per row); the
    per-signal tests then run in one projection, where the normalized gift type is computed once.
    A planned gift that is not open passes with all signals NULL; ``signal_table`` drops accounts
    left without any signal after grouping, where the rows are few.
    """
    tests = {
        "planned_gift_points": (segments.is_open_planned_gift(cfg), cfg.planned_gift_points, cfg.planned_gift_type),
        "stock_gift_points": (segments.is_stock_gift(cfg), cfg.stock_gift_points, cfg.stock_gift_type),
        "daf_points": (segments.is_daf_gift(cfg), cfg.daf_points, cfg.daf_gift_type),
    }
    wanted = [name for name in GIFT_SIGNALS if name in set(wanted)]
    types = [tests[name][2] for name in wanted]
    kept = opportunities.where(
        F.col("account_id").isNotNull() & in_texts(F.col("gift_type"), types, ignore_case=cfg.ignore_case)
    )
    return kept.select("account_id", *[_points_when(tests[n][0], tests[n][1]).alias(n) for n in wanted], *carry)


def any_signal(names: Iterable[str]) -> Column:
    """True when at least one of the named signal columns is set."""
    out = None
    for name in names:
        test = F.col(name).isNotNull()
        out = test if out is None else (out | test)
    return out


def _contact_events(sources: Mapping[str, DataFrame], cfg: ScoreConfig, wanted: set[str]) -> DataFrame:
    """Board, volunteer and survey rows keyed by contact, reduced to one row per contact."""
    parts = []
    if "board_member_points" in wanted:
        board = sources["affiliations"].where(
            F.col("contact_id").isNotNull() & segments.is_former_board_affiliation(cfg)
        )
        parts.append(board.select("contact_id", F.lit(cfg.board_member_points).cast("int").alias("board_member_points")))
    if "volunteer_points" in wanted:
        programs = sources["programs"].where(segments.is_volunteer_program(cfg)).select("program_id")
        volunteer = sources["memberships"].where(F.col("contact_id").isNotNull()).join(
            programs, "program_id", "left_semi"
        )
        parts.append(volunteer.select("contact_id", F.lit(cfg.volunteer_points).cast("int").alias("volunteer_points")))
    if "survey_points" in wanted:
        survey = sources["form_submissions"].where(segments.is_positive_response(cfg))
        parts.append(
            survey.select(
                "contact_id",
                F.struct(F.col("submission_id"), answer_points(cfg).alias("points")).alias(_SURVEY_PICK),
            )
        )
    events = parts[0]
    for part in parts[1:]:
        events = events.unionByName(part, allowMissingColumns=True)
    reducers = []
    if "board_member_points" in wanted:
        reducers.append(F.max("board_member_points").alias("board_member_points"))
    if "volunteer_points" in wanted:
        reducers.append(F.max("volunteer_points").alias("volunteer_points"))
    if "survey_points" in wanted:
        reducers.append(F.min(_SURVEY_PICK).alias(_SURVEY_PICK))
    return events.groupBy("contact_id").agg(*reducers)


def contact_signal_rows(sources: Mapping[str, DataFrame], cfg: ScoreConfig, wanted: Iterable[str]) -> DataFrame:
    """One row per contact with a known account and at least one contact signal."""
    wanted = set(wanted) & set(CONTACT_SIGNALS)
    people_cols = [F.col("contact_id"), F.col("account_id")]
    if "alumni_points" in wanted:
        alumni = segments.is_regional_contact(cfg) & segments.is_alumni(cfg)
        people_cols.append(_points_when(alumni, cfg.alumni_points).alias("alumni_points"))
    if "business_owner_points" in wanted:
        people_cols.append(
            _points_when(segments.is_known_business_owner(cfg), cfg.business_owner_points).alias("business_owner_points")
        )
    known = sources["contacts"].where(F.col("account_id").isNotNull())
    people = known.select(*people_cols)
    if wanted & set(_EVENT_SIGNALS) == {"board_member_points"}:
        # Few contacts were board members: look only these up, and take the rest from their own row.
        board = sources["affiliations"].where(segments.is_former_board_affiliation(cfg)).select("contact_id")
        members = known.join(board, "contact_id", "left_semi").select(
            "account_id", F.lit(cfg.board_member_points).cast("int").alias("board_member_points")
        )
        own = [c for c in people.columns if c not in ("contact_id", "account_id")]
        if not own:
            return members
        return people.where(any_signal(own)).drop("contact_id").unionByName(members, allowMissingColumns=True)
    if wanted & set(_EVENT_SIGNALS):
        people = people.join(_contact_events(sources, cfg, wanted), "contact_id", "left")
    value_cols = [c for c in people.columns if c not in ("contact_id", "account_id")]
    return people.where(any_signal(value_cols)).drop("contact_id")


def signal_table(
    sources: Mapping[str, DataFrame], cfg: ScoreConfig = DEFAULT_CONFIG, wanted: Iterable[str] = GIFT_SIGNALS + CONTACT_SIGNALS
) -> DataFrame:
    """``(account_id, <wanted signals>)``, one row per account with at least one signal.

    Each column holds the signal's points, or NULL when the account does not earn it.
    """
    wanted = list(wanted)
    rows = []
    if set(wanted) & set(GIFT_SIGNALS):
        rows.append(gift_signal_rows(sources["opportunities"], cfg, wanted))
    if set(wanted) & set(CONTACT_SIGNALS):
        rows.append(contact_signal_rows(sources, cfg, wanted))
    union = rows[0]
    for part in rows[1:]:
        union = union.unionByName(part, allowMissingColumns=True)
    reducers = []
    for name in wanted:
        if name == "survey_points":
            reducers.append(F.min(_SURVEY_PICK).alias(_SURVEY_PICK))
        else:
            reducers.append(F.max(name).alias(name))
    reduced = union.groupBy("account_id").agg(*reducers).where(
        any_signal(_SURVEY_PICK if name == "survey_points" else name for name in wanted)
    )
    return reduced.select(
        "account_id",
        *[
            (F.col(f"{_SURVEY_PICK}.points") if name == "survey_points" else F.col(name)).alias(name)
            for name in wanted
        ],
    )
