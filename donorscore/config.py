"""Scorecard settings.

Every literal that decides who is scored and how many points a fact is worth lives in one frozen
``ScoreConfig``. The defaults are the production scorecard; a caller changes a weight, a list or a
cutoff by building a new config with ``dataclasses.replace`` instead of editing code.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date
from decimal import Decimal

# The twelve components added into the default score, in output order.
DEFAULT_SUMMED = (
    "rolling_status_points",
    "recurring_status_points",
    "consecutive_years_points",
    "recent_giving_points",
    "early_donor_points",
    "family_foundation_points",
    "giving_years_points",
    "board_member_points",
    "alumni_points",
    "planned_gift_points",
    "stock_gift_points",
    "daf_points",
)

# The seven components read from the account row itself.
ACCOUNT_COMPONENTS = DEFAULT_SUMMED[:7]

# The eight signal components, in the order the spine join shows them.
SIGNAL_COMPONENTS = (
    "board_member_points",
    "alumni_points",
    "daf_points",
    "planned_gift_points",
    "stock_gift_points",
    "survey_points",
    "business_owner_points",
    "volunteer_points",
)

# All fifteen components, in the order the component report shows them.
ALL_COMPONENTS = DEFAULT_SUMMED + ("survey_points", "business_owner_points", "volunteer_points")


@dataclass(frozen=True)
class ScoreConfig:
    """Who is eligible, which rows count as signals, and what each component is worth."""

    # Text tests in the source extracts ignore case and trailing spaces when True; exact when False.
    ignore_case: bool = True

    # Account spine: household accounts billed in the United States or Canada.
    eligible_account_types: tuple[str, ...] = ("Household",)
    eligible_billing_countries: tuple[str, ...] = ("US", "CA")

    # Contacts whose mailing address is in the United States or Canada (alumni only).
    regional_mailing_countries: tuple[str, ...] = ("United States", "Canada")

    # The organization's own board: its account id and the board/staff affiliation record type.
    board_organization_id: str = "0018W000JMAIjoYpHe"
    board_record_type_id: str = "0128W000000BoRdQA1"
    board_title: str = "Board Member"
    board_status: str = "Former"

    # Former-staff flag value; compared exactly.
    alumni_value: str = "Yes"

    # Business-owner answers that mean "not known"; a contact with any other non-null value counts.
    business_owner_unknown: tuple[str, ...] = ("Unknown",)

    # Program names containing this text, in any case, are volunteer programs.
    volunteer_text: str = "volunteer"

    # Gift types and the stages that close or cancel a planned gift.
    daf_gift_type: str = "Donor Advised Fund"
    stock_gift_type: str = "Stock Gift"
    planned_gift_type: str = "Planned Gift"
    closed_stages: tuple[str, ...] = (
        "Withdrawn",
        "Closed Lost",
        "Closed Won",
        "Pledge Completed",
        "Contractual Posted",
        "refunded",
        "voided",
        "To Be Deleted",
    )

    # Survey answers: a positive answer contains one of the include words and none of the
    # exclude words (ignoring case); a strong answer contains the strong word (case matters).
    survey_include: tuple[str, ...] = ("have", "consider")
    survey_exclude: tuple[str, ...] = ("not",)
    survey_strong_text: str = "have"

    # Account-row rules.
    rolling_status_points: tuple[tuple[str, int], ...] = (("Active", 5), ("Lapsed", 3))
    recurring_active_value: str = "Active"
    recurring_active_points: int = 5
    recurring_other_points: int = 1
    # Closed bands (low, high or None for open, points); the first matching band wins.
    consecutive_year_bands: tuple[tuple[int, int | None, int], ...] = (
        (8, 10, 15),
        (11, 14, 20),
        (15, None, 25),
    )
    recent_gift_columns: tuple[str, ...] = (
        "gifts_y0",
        "gifts_y1",
        "gifts_y2",
        "gifts_y3",
        "gifts_y4",
        "gifts_y5",
    )
    recent_gift_min_count: int = 1
    recent_giving_min_years: int = 3
    recent_giving_points: int = 5
    early_donor_cutoff: date = date(2004, 12, 31)
    early_donor_points: int = 5
    family_foundation_points: int = -15
    # Giving years are estimated as length(years_donated) / divisor + offset.
    giving_years_divisor: int = 5
    giving_years_offset: Decimal = Decimal("0.2")
    # (minimum estimated years, points); the first tier reached wins.
    giving_years_tiers: tuple[tuple[int, int], ...] = ((10, 13), (8, 10))

    # Signal points: earned once per account however many rows match.
    board_member_points: int = 5
    alumni_points: int = 5
    planned_gift_points: int = 25
    stock_gift_points: int = 7
    daf_points: int = 10
    survey_strong_points: int = 20
    survey_other_points: int = 10
    business_owner_points: int = 10
    volunteer_points: int = 5

    # Components added into the score.
    summed_components: tuple[str, ...] = field(default=DEFAULT_SUMMED)

    # Export layout.
    export_id_heading: str = "AccountId"
    export_score_heading: str = "Score"

    def with_all_components(self) -> "ScoreConfig":
        """The variant that also adds survey, business-owner and volunteer points."""
        return replace(self, summed_components=ALL_COMPONENTS)


DEFAULT_CONFIG = ScoreConfig()
