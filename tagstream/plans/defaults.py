"""Default times and periods of the deployed system (all UTC)."""

import datetime as _dt

_UTC = _dt.timezone.utc

#: Launch of the speed layer: arrival periods are counted from here.
LAUNCH = _dt.datetime(2025, 3, 10, 0, 0, 0, tzinfo=_UTC)
#: Cutoff between batch and realtime counts, and default batch-view time.
CUTOFF = _dt.datetime(2025, 3, 10, 6, 0, 0, tzinfo=_UTC)
#: Horizon of the batch view and its refresh period.
HORIZON = "3 hours"
REFRESH = "30 minutes"
#: Realtime reset period.
PERIOD = "3 minutes"
#: Leading tags shown and served.
TOP_K = 20
#: Tags looked up by the default serving query, typed in different cases.
LOOKUP_QUERIES = ("Skyfair", "SKYFAIR", "null", "no_such_tag")


def epoch_millis(ts: _dt.datetime) -> int:
    """Milliseconds since the epoch of an aware datetime."""
    return int(ts.timestamp() * 1000)
