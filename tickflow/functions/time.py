"""Event-time parsing and calendar labels (all UTC).

An event time is ISO 8601 text: ``yyyy-MM-ddTHH:mm:ss``, an optional fraction
and an optional zone, ``Z`` or ``+HH:mm``/``-HH:mm``; without a zone it is
UTC. Anything else, including impossible dates, empty text and white space,
has no instant. The session must run in UTC (see ``tickflow.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an accepted event time: date 'T' time, optional fraction, optional zone.
ISO_INSTANT_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"

HOUR_LABEL_FORMAT = "yyyy-MM-dd HH"
TIME_OF_DAY_FORMAT = "HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_instant(text: Column | str) -> Column:
    """True when ``text`` has the accepted shape and names a real instant."""
    return parse_event_time(text).isNotNull()


def parse_event_time(text: Column | str) -> Column:
    """Text to a timestamp; null for any text outside the accepted shape."""
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT_REGEX), F.try_to_timestamp(t))


def arrival_instant(text: Column | str) -> Column:
    """The broker time of a raw row, kept as text in the raw layer."""
    return F.try_to_timestamp(_col(text))


def event_date(ts: Column | str) -> Column:
    """Calendar date of an instant."""
    return F.to_date(_col(ts))


def event_time_of_day(ts: Column | str) -> Column:
    """24-hour time of day, fraction cut."""
    return F.date_format(_col(ts), TIME_OF_DAY_FORMAT)


def hour_label(ts: Column | str) -> Column:
    """The hour of an instant as text that sorts chronologically."""
    return F.date_format(_col(ts), HOUR_LABEL_FORMAT)


def hour_start(label: Column | str) -> Column:
    """Inverse of :func:`hour_label`: the first instant of a labelled hour."""
    return F.to_timestamp(_col(label), HOUR_LABEL_FORMAT)
