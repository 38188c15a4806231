"""Settings for the load command, resolved from arguments or environment variables."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass

_ENV_PREFIX = "MISSIONLAKE_"
_REQUIRED_SETTINGS = ("pages", "store")


class MissingSettings(ValueError):
    """Raised before any work starts, listing all missing settings."""


@dataclass(frozen=True)
class LoadSettings:
    """Source and destination settings for a load.

    ``pages`` is the landing folder and ``store`` is the store's root folder. If ``api_url`` is set, pages are
    fetched first. If ``database`` is set, the two main tables are registered in it. ``keep_late`` also stores
    late-arriving launches, dated at or before the high-water mark.
    """

    pages: str
    store: str
    api_url: str | None = None
    database: str | None = None
    keep_late: bool = False

    @classmethod
    def resolve(
        cls,
        environment: Mapping[str, str] = os.environ,
        keep_late: bool = False,
        **overrides: str | None,
    ) -> LoadSettings:
        """Resolve each location from the arguments, falling back to ``MISSIONLAKE_<NAME>``."""
        values = {
            name: overrides.get(name)
            or environment.get(_ENV_PREFIX + name.upper())
            or None
            for name in (*_REQUIRED_SETTINGS, "api_url", "database")
        }
        missing = [
            f"--{name} or {_ENV_PREFIX}{name.upper()}"
            for name in _REQUIRED_SETTINGS
            if not values[name]
        ]
        if missing:
            raise MissingSettings(f"Missing settings: {'; '.join(missing)}")
        return cls(**values, keep_late=keep_late)
