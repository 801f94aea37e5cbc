"""tallyframe: financial and operational-risk analytics as Spark DataFrame jobs.

Five analyses share one set of building blocks:

* working capital: cash-conversion-cycle metrics from annual statements or filings;
* complaint risk: a ranked review queue of companies from a complaint export;
* behavioural segments: k-means segments and a weighted well-being regression;
* payment risk: a late-payment model, backtested on later invoices;
* spend anomalies: audit rules, an isolation forest and an explainable review queue;

plus sources, sinks and provenance checks (manifests, digests, finite-value gates).

Every operator takes and returns a ``pyspark.sql.DataFrame`` and never collects a
table to the driver; only bounded results (boundaries, model coefficients, trees)
travel between driver and executors.
"""

__version__ = "0.1.0"
