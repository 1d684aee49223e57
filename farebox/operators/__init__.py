"""DataFrame operators: cleaning, rollups, joins, reports and analytics."""
