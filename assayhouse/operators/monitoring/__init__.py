"""Alerts, stage durations, event routing and the release gate."""
