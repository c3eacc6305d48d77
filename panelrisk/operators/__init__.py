"""Generic DataFrame operators for entity-year panels and model scores.

All operators allow for data skew: a single entity, year or score may account for most of the rows.
"""
