"""scrubjay: audit and clean raw shop exports with Spark.

Layers:

* :mod:`scrubjay.functions` - Column expressions (predicates, parsers, repairs).
* :mod:`scrubjay.operators` - DataFrame operators built from them.
* :mod:`scrubjay.sources`   - readers, row identity and versioned writes.
* :mod:`scrubjay.plans`     - the audit and cleaning jobs over the shop tables.
* :mod:`scrubjay.streaming` - the same checks over the order feed as a stream.
"""

__version__ = "0.1.0"
