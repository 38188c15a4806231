"""Per-launch metrics. The functions take column names or SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from missionlake.functions.instants import elapsed, instant_sql, same_timezone_awareness


def launch_mass_sql(payloads: str) -> str:
    """Return ``launch_mass`` as a SQL string, for use inside larger SQL expressions."""
    return f"aggregate({payloads}.mass_kg, double(NULL), (mass, more) -> coalesce(mass + more, mass, more))"


def launch_mass(payloads: str = "payloads") -> Column:
    """Return the sum of the non-null payload masses, or null if there are none.

    The array is summed within its row, so reports avoid a shuffle to group by launch.
    """
    return F.expr(launch_mass_sql(payloads))


def launch_delay(
    fire_text: str = "static_fire_date_utc",
    launch_text: str = "date_utc",
    instants: tuple[str, str] | None = None,
) -> Column:
    """Return the seconds from static fire to launch, truncated toward zero and possibly negative.

    The result is null if either date string is invalid, or if only one has a time zone: the other may then be
    a local time, and the difference would be off by an unknown offset. If both strings are already parsed,
    pass their timestamp columns as ``instants``.
    """
    fire_time, launch_time = instants or map(instant_sql, (fire_text, launch_text))
    return F.when(
        same_timezone_awareness(fire_text, launch_text), elapsed(fire_time, launch_time)
    )


def delay_status(fire_text: str, launch_text: str, instants: tuple[str, str]) -> Column:
    """Return the reason ``launch_delay`` is null (``absent``, ``unreadable`` or ``mixed_zones``), otherwise ``ok``."""
    return (
        F.when(
            F.expr(
                f"coalesce({fire_text}, '') = '' OR coalesce({launch_text}, '') = ''"
            ),
            "absent",
        )
        .when(F.isnull(instants[0]) | F.isnull(instants[1]), "unreadable")
        .when(~same_timezone_awareness(fire_text, launch_text), "mixed_zones")
        .otherwise("ok")
    )
