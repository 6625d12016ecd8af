"""Product master data on Spark: staging, keys, survivorship, prices, checks and reports.

Start with ``shelfline.plans.core`` for the layer jobs, ``shelfline.plans.refresh`` for the whole
refresh with its checks, and ``shelfline.session.get_session`` for the settings the jobs assume.
"""

__version__ = "0.1.0"
