"""tessera: tabular and time-to-event analytics as Spark jobs.

The library is a set of functions that take DataFrames (or input paths) and
return DataFrames.  Nothing is collected to the driver except results that
are small by construction: model coefficients, a p-by-p information matrix,
or a one-row metric.

Sub-packages:

* ``sources``   - readers and writers with declared schemas (Parquet, CSV,
  text lines, JDBC).
* ``functions`` - column-level helpers (field splitting, numeric text
  parsing, rounding, normal and chi-square tail probabilities).
* ``operators`` - reusable DataFrame operators: gap-free row numbering in
  storage order, exact partition placement and audit, group arg-min,
  pivots, reconciliation, profiles, validation with first-failing reason.
* ``survival``  - Kaplan-Meier, log-rank, Cox proportional hazards (Efron
  ties), Harrell's concordance and log-logistic AFT regression, each as
  distributed aggregations with a small driver-side Newton update.
* ``plans``     - the business jobs built from the above: flights
  placement, course catalogue, debit-card segments, health survey,
  telecom churn, online retail and immune-repertoire gene usage.
* ``streaming`` - Structured Streaming versions of the incremental jobs,
  checkpointed and exactly-once.
"""

__version__ = "0.1.0"
