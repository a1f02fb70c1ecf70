"""carepanel: turn irregular intensive-care event and interval records into hourly
state and action tables with Spark DataFrames.

The package is organised by role:

* ``sources``   - declared input schemas, dictionary loading, stored tables and exports
* ``functions`` - column expressions (time arithmetic, scaling, dose levels)
* ``operators`` - DataFrame -> DataFrame building blocks (cohort rules, window
  extracts, interval-to-hour aggregation, resampling, imputation, factorisation)
* ``plans``     - the named end-to-end jobs, each a function of (spark, data_dir)
* ``streaming`` - incremental versions of the extracts and hourly aggregates
"""

from carepanel.config import Preset, SEPSIS_PRESET

__all__ = ["Preset", "SEPSIS_PRESET"]
