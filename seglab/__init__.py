"""seglab: customer feature building and segmentation on Spark.

The package turns raw purchase, loyalty-point, app-visit and reading-event
tables into per-customer features, derives segment centroids from labelled
profiles, assigns every customer to the nearest segment and writes dated
datasets. Everything is expressed as DataFrame transformations so Catalyst
plans it and the work scales with the cluster.

Layout:

* ``seglab.functions``  column expressions (date parsing, calendar
  differences, parameter extraction, numeric parsing)
* ``seglab.sources``    table loading with input checks, labelled CSV scan,
  JDBC warehouse scan and dated output sinks
* ``seglab.operators``  reusable relational and segmentation operators
* ``seglab.plans``      the feature, segmentation, ingest and report jobs
* ``seglab.streaming``  Structured Streaming versions of the feature jobs
"""

from datetime import date

DEFAULT_AS_OF = date(2024, 8, 12)

__all__ = ["DEFAULT_AS_OF"]
