"""End-to-end jobs: load the tables of a data folder, derive, report and export."""
