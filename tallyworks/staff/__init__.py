"""Employee salary analytics by sector and faculty."""
