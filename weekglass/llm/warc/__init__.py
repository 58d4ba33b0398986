"""Web archives (WARC 1.1): `writer` writes them, `reader` parses records, and `captures` groups records by capture.

Executors open files directly through PyArrow file systems, so directories must be accessible from every executor.
"""
