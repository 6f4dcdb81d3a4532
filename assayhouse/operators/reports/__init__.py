"""Leaderboards, scoreboards and listings over run history."""
