"""Parameters of the cohort report.

Every literal the report relies on is a field here, with the report's
defaults, so the same plan serves other cohorts (see the statewide report).
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class CohortSpec:
    # Cohort: standard diploma, public schools of two counties, May/June
    # graduations in four years.
    credential_code: str = "HC"
    county_prefixes: tuple[str, ...] | None = ("16", "45")
    sector: str = "S"
    grad_months: tuple[str, ...] = ("05", "06")
    grad_years: tuple[str, ...] = ("2013", "2014", "2015", "2016")
    # Award ranks come from the award-level code table, slot 0 type, slot 7 rank.
    award_table: str = "AWARD-LVL"
    award_type_slot: int = 0
    award_rank_slot: int = 7
    # Credit types counting as college credit: CRED-TYPE slot 7 = Y.
    credit_table: str = "CRED-TYPE"
    credit_flag_slot: int = 7
    credit_flag_value: str = "Y"
    # State reporting term to local term crosswalk.
    crosswalk_table: str = "TERM-XWALK"
    submitted_batch: str = "S"
    build_batch: str = "B"
    # Placement results that exempt a student from developmental education.
    placement_areas: tuple[str, ...] = ("REA", "MAT", "ENG")
    placement_statuses: tuple[str, ...] = ("F", "Z")
    # Aid years for which applications are looked up.
    aid_years: tuple[int, ...] = (2014, 2015, 2016, 2017)
    # Dual-enrolment fee exemptions: matriculation fee, and exemption codes
    # whose first two characters (trailing spaces removed) or first four match.
    exemption_fee_type: str = "MATR"
    dual_codes_2: tuple[str, ...] = ("D", "DL", "DF", "E")
    dual_codes_4: tuple[str, ...] = ("VOCD",)
    # Term digit marking the boundary of the no-show window (fall).
    boundary_term_digit: str = "3"
    # Dual-enrolment programme, ignored when looking for later objectives.
    dual_program_id: str = "3408"
    active_status: str = "A"

    def with_cohort(self, **changes) -> "CohortSpec":
        return replace(self, **changes)


DEFAULT_SPEC = CohortSpec()

# Statewide variant: any county, graduation years 2010-2019.
STATEWIDE_SPEC = CohortSpec(
    county_prefixes=None,
    grad_years=tuple(str(y) for y in range(2010, 2020)),
)

# Labels of the state dev-ed exemption eligibility codes.
DEV_ED_LABELS = {
    "Y": "Eligible",
    "N": "Not Eligible",
    "D": "Eligible, already completed some Dev-Ed Courses",
    "W": "Unknown",
    "X": "Not Applicable",
}
# Code used when the state record holds a blank eligibility code.
PRE_SB1720 = "Pre-SB1720"
NEVER = "Never"
