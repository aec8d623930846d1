"""Structured Streaming jobs that incrementally update stored tables from a feed.

Each job reads a feed's Parquet files, at most ``files_per_batch`` per micro-batch, or a streaming DataFrame with the
feed's schema. It stores its tables and checkpoint in ``target``, and resumes from there on restart.
It returns its main table once it has caught up, or keeps running if an ``interval`` such as '5 minutes' is given.
"""

from lendlake.streaming.alerts import stream_overdue_alerts
from lendlake.streaming.boards import stream_availability, stream_reservation_queues
from lendlake.streaming.circulation import stream_circulation
from lendlake.streaming.fees import stream_late_fees
from lendlake.streaming.screening import stream_checkout_screening
from lendlake.streaming.workload import stream_desk_workload

__all__ = [
    "stream_availability",
    "stream_checkout_screening",
    "stream_circulation",
    "stream_desk_workload",
    "stream_late_fees",
    "stream_overdue_alerts",
    "stream_reservation_queues",
]
