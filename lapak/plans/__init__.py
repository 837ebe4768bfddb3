"""Jobs: reports, loads, exports and audits run against a data folder or store."""
