"""skumend: keyed ingest of product CSV feeds on Apache Spark.

The library loads product feeds ``(name, sku, description)``, repairs
repeated SKUs by giving later records a deterministic ``-dup-N`` suffix
instead of dropping them, upserts each batch into a keyed ``products``
table, and keeps a per-buyer count summary up to date.  Every step is a
DataFrame function built from Spark's own operators, so Catalyst plans and
distributes the work.
"""

from skumend.schemas import PRODUCT, SUMMARY

__all__ = ["PRODUCT", "SUMMARY"]
