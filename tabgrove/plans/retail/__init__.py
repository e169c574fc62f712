"""Features, reports and regression models for item sales by outlet, built on the retail tables."""
