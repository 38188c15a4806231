"""Sequence and graph analyses of launchpads, hardware, crews and launch versions over time."""
