"""Reporting period parameters for ledger reports."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class ReportParams:
    """The report month for each metric and the cutoff date for bonus settlement."""

    revenue_month: date = date(2021, 7, 1)
    ranking_month: date = date(2021, 9, 1)
    deal_mix_month: date = date(2021, 10, 1)
    documents_month: date = date(2021, 6, 1)
    cutoff: date = date(2021, 7, 1)
