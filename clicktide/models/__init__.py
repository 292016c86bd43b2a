"""Predictive models that are fitted with aggregations and applied with joins."""
