"""Codes, cutoffs and ranges used by the plans, gathered in one place.

Every plan takes these as parameters with the values below as defaults, so
a different utility or study period only changes arguments, not code.
"""

from __future__ import annotations

from dataclasses import dataclass

# Rate classes billed from a meter reading; any other non-null class on the
# ledger is a flat-rate (unmetered) class.  Compared as exact text.
METERED_CLASSES: tuple[str, ...] = (
    "COM", "FSPR", "GMWD", "GMWS", "GOV", "IWSC", "LVS", "MIS", "MISD",
    "MISG", "MMWD", "MMWS", "NPST", "NPSU", "RMWD", "RMWG", "RMWS", "TMWA",
)

# Premise status codes that keep a premise out of the service-line inventory
# (duplicate, pending and vacant-lot premises).
EXCLUDED_PREMISE_STATUS: tuple[str, ...] = ("DU", "PN", "VC")

# Premise types treated as residential; the empty string is a residential
# premise whose type was never filled in.
RESIDENTIAL_TYPES: tuple[str, ...] = ("RES", "")

# Current-system premise ids are the legacy premise id times this factor.
PREMISE_SCALE = 10000

# Ledger utility code of unmetered water service.
UNMETERED_UTILITY = "U"

# Bill header code of a real bill.
BILL_CODE = 99

# Charge line type codes.
FIXED_CHARGE_TYPE = 24
USAGE_CHARGE_TYPE = 2
OTHER_CHARGE_TYPE = 34
WORK_ORDER_TYPE = 4

# Meter-read transaction code of a billed read.
BILLED_READ_CODE = 102

# Rate-master application code of current rates.
CURRENT_RATE_APPLICATION = 3


@dataclass(frozen=True)
class EarlyScreenRules:
    """Cutoffs of the earlier (stage two) classifier."""

    built_after: int = 19900101
    built_before: int = 19891231
    connected_after: str = "1990-01-01"
    large_pipe_hundredths: int = 200


@dataclass(frozen=True)
class ClassificationRules:
    """Rules of the final classifier.

    ``as_written`` reproduces the rules as the classification code computes
    them; ``as_documented`` follows the written description of the method:
    the retired overlay only fills gaps, a premise unknown to the archive is
    decisive, and a retrofit must fall after ``retrofit_after``.
    """

    date_cutoff: int = 19900000
    retrofit_after: int = 199001
    overlay_fills_only: bool = False
    archive_absence_decides: bool = False
    retrofit_month_checked: bool = False


AS_WRITTEN = ClassificationRules()
AS_DOCUMENTED = ClassificationRules(
    overlay_fills_only=True,
    archive_absence_decides=True,
    retrofit_month_checked=True,
)


@dataclass(frozen=True)
class BillingPeriod:
    """Bill-date window of the charge summary, as ``yyyyMMdd`` day keys."""

    start: int = 20210301
    end: int = 20210430


# Month the current billing system takes over the ledger (yyyyMM).
CUTOVER_MONTH = 202103

# Years of the cohort usage report.
USAGE_YEARS: tuple[int, ...] = (2016, 2017, 2018, 2019, 2020)

# Price tiers shown side by side in the tier pivot.
TIERS: tuple[int, ...] = (1, 2, 3, 4, 5)
