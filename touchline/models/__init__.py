"""Warehouse models, defined as pure DataFrame transformations with no I/O.

Staging models reshape data without filtering or joining, intermediate models build one keyed table per
entity, and marts aggregate.
"""
