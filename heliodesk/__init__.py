"""heliodesk: a Spark library for solar fleet maintenance reporting.

It joins intervention notes with plants, analysts, categories, plant groups and daily plant
telemetry, and reports irradiation, capacity, performance ratio and energy per intervention for
a date range, a trailing window or a calendar selection. Around that report it offers lookups
for the dashboard's dropdowns, data-quality checks, roll-ups, batch backfills, snapshot jobs,
streaming maintenance and export.
"""

__version__ = "0.1.0"
