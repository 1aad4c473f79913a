"""Warehouse reports: analytical queries and the tables behind each dashboard page.

Unless stated otherwise, reports average raw scores across percentages, minutes and rates, regardless
of whether higher is better. `wardlight.analytics.index` normalises them to a common scale.
"""
