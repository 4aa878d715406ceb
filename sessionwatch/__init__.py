"""sessionwatch: anomaly detection over robot command telemetry on Spark.

The package turns raw client and server logs into per-session features,
splits and scales them without leaking sessions, trains autoencoder
detectors across a cluster, calibrates thresholds, scores events in batch
or with Structured Streaming, and reports detection quality per scenario
class.  Every stage is a function from DataFrame to DataFrame.

Subpackages:

* ``sources``   -- readers and writers with explicit schemas.
* ``functions`` -- column expressions (parsing, geometry, labels).
* ``operators`` -- relational building blocks (features, splits, scaling,
  the scoring network, evaluation, script analysis, quantiles).
* ``plans``     -- the named jobs, each a function of (spark, data_dir).
* ``streaming`` -- the same jobs over a telemetry or score stream.
"""

__version__ = "0.1.0"
