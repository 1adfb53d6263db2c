"""Data quality reports on the raw records and the effects of cleaning."""
