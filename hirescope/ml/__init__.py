"""Feature preparation and salary models on Spark MLlib."""
