"""Column expressions: activity codes, time zones, record markers, attempts and flags."""
