"""Business rules that define the study's metrics."""

from dataclasses import dataclass

from reelgauge.functions.numbers import Rounding

# Company identifiers for the two sources, as they appear in every table and report.
REVIEW_COMPANY = "amazon"
BLOCK_COMPANY = "netflix"

# Widths of the warehouse's varchar columns.
TITLE_WIDTH = 60
COMPANY_WIDTH = 40


@dataclass(frozen=True)
class StudyRules:
    """Configuration for matching titles and averaging ratings.

    Attributes:
        profile: the title normalization profile, one of ``KEY_PROFILES``.
        keep_unrated: whether to include catalogue films that have no ratings.
        keep_commas: whether catalogue titles keep the text after an unquoted comma.
        title_width: maximum length of a title key in the warehouse; None disables truncation.
        rounding: the mode used to round averages to two decimal places.
    """

    profile: str = "sequel"
    keep_unrated: bool = False
    keep_commas: bool = False
    title_width: int | None = TITLE_WIDTH
    rounding: Rounding = Rounding.HALF_UP


INSTALMENT_RULES = StudyRules()
FRANCHISE_RULES = StudyRules(profile="franchise", keep_unrated=True)
CORRECTED_RULES = StudyRules(
    profile="sequel_strict", keep_commas=True, title_width=None
)
