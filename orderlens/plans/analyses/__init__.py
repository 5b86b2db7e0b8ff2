"""Read-only reports beyond the standard questions: service, supply, risk, calendars and the order feed."""
