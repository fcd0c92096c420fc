"""Household-survey income microdata analysis on Spark.

The library reads linked person and household survey files, keeps the latest
delivery of every record, joins them into one row per person, labels coded
answers from versioned codebooks, attaches survey weights, profiles and
imputes gaps, and fits weighted random forests for income targets with
hold-out metrics and permutation importance.  Every step is a DataFrame or
Spark ML transformation; nothing is collected to the driver except small,
size-checked dimension tables and a handful of scalars.
"""

__all__ = ["layout", "session"]
