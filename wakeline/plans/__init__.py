"""End-to-end jobs that fetch archives and build, refresh and repair the lake."""
