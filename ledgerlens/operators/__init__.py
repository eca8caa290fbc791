"""Reusable DataFrame operators: event-time windows, range counts, duplicate tallies, arg-max."""
