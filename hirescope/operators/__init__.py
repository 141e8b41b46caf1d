"""DataFrame operators of the clean, skill, field, salary and summary jobs."""
