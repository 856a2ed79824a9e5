"""DataFrame-to-DataFrame transformations.

``lines`` is any DataFrame with a non-null string column ``line``. Operators that report on files,
feeds or arrival also require the corresponding line table columns (:mod:`linework.sources.tables`).
Duplicate rows are counted separately unless an operator documents otherwise.
"""
