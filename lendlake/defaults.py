"""Default job parameters.

Reports and dry runs default to a fixed timestamp, so their results are reproducible. Jobs that publish to a target
never default to it, since it would be written to real loan records. Scheduled runs pass ``as_of`` explicitly.
"""

from datetime import date, datetime

from lendlake.functions.clock import TimestampLike

AS_OF = datetime(2025, 4, 15, 12, 0)

# Default filter values for the standard reports.
LIBRARIAN_ID = 2005
LIBRARIAN_ROLE = "Senior Librarian"
MEMBER_ID = 1027
LARGEST_ACCOUNT_ID = 1030
MEMBER_NAME = "Orvane Teskerill"
BOOK_ID = 101
BESTSELLER_ID = 105
STOCKED_TITLE = "The Lanterns of Veskarra"
RESERVED_TITLE = "Practical Quorvelling"
CATEGORY_NAME = "Comedy"

# Models are trained on data from before these dates.
HISTORY_END = date(2025, 1, 1)
FORECAST_START = date(2025, 2, 17)

# Settled loans returned before this date are archived.
ARCHIVE_CUTOFF = date(2025, 1, 1)


def present() -> datetime:
    """Return the current local time."""
    return datetime.now()


def resolve_as_of(as_of: TimestampLike | None, target: object) -> TimestampLike:
    """Return ``as_of`` if given, otherwise the current time when ``target`` is set and ``AS_OF`` when it is not."""
    return as_of or (AS_OF if target is None else present())
