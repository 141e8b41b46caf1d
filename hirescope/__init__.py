"""Job-posting analytics on Spark: collect, clean, report and model postings."""
