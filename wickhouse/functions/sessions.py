"""Trading sessions and killzones, defined by fixed UTC hours with no daylight saving adjustment."""

from pyspark.sql import Column

from wickhouse.functions.arithmetic import ColumnOrName, as_column, first_match

# Inclusive UTC hour range of each trading session; the remaining hours are off session.
SESSION_HOURS = {"ASIA": (0, 7), "LONDON": (8, 12), "NEW_YORK": (13, 21)}
OFF_SESSION = "OFF"

# Inclusive UTC hour range of each zone. Zones can overlap and cross session boundaries.
ZONE_HOURS = {
    "london_killzone": (7, 9),
    "ny_killzone": (12, 14),
    "london_ny_overlap": (13, 15),
}


def trading_session(hour: ColumnOrName) -> Column:
    """Map a UTC hour to its trading session label."""
    hour = as_column(hour)
    cases = [
        (hour.between(*hour_range), session)
        for session, hour_range in SESSION_HOURS.items()
    ]
    return first_match(cases).otherwise(OFF_SESSION)


def in_zone(hour: ColumnOrName, zone: str) -> Column:
    """Check whether a UTC hour is in the named zone."""
    return as_column(hour).between(*ZONE_HOURS[zone])


def zone_flags(hour: ColumnOrName) -> list[Column]:
    """Return one boolean ``is_<zone>`` column per zone."""
    return [in_zone(hour, zone).alias(f"is_{zone}") for zone in ZONE_HOURS]
