"""Lazy DataFrame transformations for the college study, with no reads or writes."""
