"""DataFrame operators: source extracts, joins, scoring rules, signals and the scorecard."""
