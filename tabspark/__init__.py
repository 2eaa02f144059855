"""tabspark: a PySpark library for studying a labelled table at scale.

It profiles a table, derives, bins, imputes and encodes features, measures the
association between columns, selects features by cross-validated backward
elimination, tunes tree classifiers and scores new rows.  Stateless steps are
functions from DataFrame to DataFrame; anything learned is a ``pyspark.ml``
Estimator/Model so it can be saved, reloaded and applied to any table.
"""

__version__ = "0.1.0"
