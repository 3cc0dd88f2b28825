"""Analyses of the counters, samples and ledger for optimisation and operations teams.

These analyses do not need to stay comparable with legacy reports, so they treat null counts as 0
and count each cell once per county, even if the inventory has duplicate rows for it.
"""
