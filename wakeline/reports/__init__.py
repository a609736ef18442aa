"""Transform raw text reports into typed broadcasts, the daily index and data quality reports."""
