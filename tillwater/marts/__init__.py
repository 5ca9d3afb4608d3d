"""Business reports and fact tables, built from current-state records."""
