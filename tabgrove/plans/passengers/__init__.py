"""Passenger survival prediction: features, reports and random forest models."""
