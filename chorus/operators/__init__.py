"""DataFrame operators: normalising, validating, deduplicating, trends,
schedules, user profiles, submission lookups and comment trees."""
