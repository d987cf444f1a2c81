"""DataFrame operators: staging, calendar, dimensions, mart, reports, run log, pages."""
