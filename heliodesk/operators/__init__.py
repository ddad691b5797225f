"""Operators: filters, joins, telemetry reductions, options, views, checks and roll-ups."""
