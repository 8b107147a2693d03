"""DataFrame transformations shared by batch and streaming jobs.

``groups``, ``ordering`` and ``trailing`` are skew-resistant building blocks that spread a hot key
across multiple tasks. The other modules use them to process transactions.
"""
