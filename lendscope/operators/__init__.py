"""Reusable DataFrame operators: version merge, calendars, paging, stored tables."""
