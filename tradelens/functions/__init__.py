"""Column expressions shared by every job: cleaning, calendar, tariff and text rules."""
