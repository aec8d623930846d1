"""Replay desk events in event-time order, for example after an outage."""

from lendlake.replay.circulation import circulation_replay

__all__ = ["circulation_replay"]
