"""Readers and writers: posting files, stored board pages and API responses."""
