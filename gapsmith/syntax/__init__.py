"""Syntax analysis as a Spark job.

``literals`` masks comments and literals. ``outline`` explodes the masked code into tokens and
regroups them by bracket depth. ``script`` and ``java`` find constructs in that outline using the
pattern language defined in ``notation``, which callers can also use for custom searches.
"""
