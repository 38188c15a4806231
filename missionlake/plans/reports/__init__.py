"""Reporting on the launch store: headline reports, summary metrics and breakdowns."""
