"""Dates and options that configure a publication."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Parameters:
    """Configuration for a publication. The defaults match the publication of 19 August 2023.

    Attributes:
        start_date: First day of state hospital data; earlier reporting is too incomplete to show.
        posting_date: Posting date of the lab test feed snapshot to use.
        legacy_cutover: Last week for which the legacy county hospital feed is used.
        as_of: Reference date of the publication, up to which calendars are extended.
        previous_load: Wastewater data received before this date was in the previous publication.
        previous_posting: Posting date, and therefore as-of date, of the baseline state extract for change detection.
        networks: Respiratory surveillance networks to pivot into columns, in column order.
            ``None`` includes every network in the feed.
    """

    start_date: dt.date = dt.date(2020, 7, 31)
    posting_date: dt.date = dt.date(2023, 8, 9)
    legacy_cutover: dt.date = dt.date(2023, 5, 5)
    as_of: dt.date = dt.date(2023, 8, 19)
    previous_load: dt.date = dt.date(2023, 8, 1)
    previous_posting: dt.date = dt.date(2023, 5, 17)
    networks: tuple[str, ...] | None = (
        "net_combined",
        "net_covid",
        "net_flu",
        "net_rsv",
    )


DEFAULTS = Parameters()
