"""Composable DataFrame transformations.

A *report* is a typed row of the feed and a *fix* is a report with a valid ``mmsi``, ``ts``, ``lat``
and ``lon``. Vessel-pair rows hold each vessel's columns with the suffixes ``_a`` and ``_b``.

Operators that scan an input more than once document this; pass them a materialized DataFrame (see
``seatrack.sources.scratch.materialize``) to avoid recomputing an expensive plan.
"""
