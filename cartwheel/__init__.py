"""cartwheel: customer and sales analytics as Spark DataFrame jobs.

Five business areas are covered, each as a module of DataFrame-to-DataFrame
analyses plus runnable jobs that read raw Parquet tables:

* ``cartwheel.plans.loyalty``       restaurant spend and loyalty points
* ``cartwheel.plans.subscriptions`` subscription lifecycle, churn and plan mix
* ``cartwheel.plans.bank``          data-node allocation and the account ledger
* ``cartwheel.plans.retail``        weekly sales cleaning and before/after impact
* ``cartwheel.plans.clickstream``   funnels, campaigns and sessions

Streaming jobs (ingest, running summaries, keyed upserts) live in
``cartwheel.streaming``.  Reusable building blocks (exact ratios, as-of pairs,
interval joins, two-level ordered windows) live in ``cartwheel.operators`` and
``cartwheel.functions``.
"""

__version__ = "0.1.0"
