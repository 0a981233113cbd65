"""Pluggable embedders and answer generators, and predictive models trained on the logs."""
