"""apportion: allocation analysis on Spark.

Measures how money and supplies were shared among jurisdictions relative to
their population and need: cleaning and scoping of award, delivery and
case-count tables, breakdowns by any dimension, per-person and per-case
scorecards with ranks and rank gaps, and map-ready tables.

Packages:

* :mod:`apportion.functions` - column expressions (keys, money, dates, ratios);
* :mod:`apportion.operators` - DataFrame operators (totals, ranks, joins, ...);
* :mod:`apportion.sources` - tables, CSV files, workbooks and reports;
* :mod:`apportion.plans` - the analyses as jobs of ``(spark, base_dir)``;
* :mod:`apportion.streaming` - continuously updated state totals.
"""

__version__ = "0.1.0"
