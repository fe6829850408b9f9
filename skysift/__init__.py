"""skysift: selection studies on very large galaxy catalogues with Spark.

The library is a set of Column builders and DataFrame -> DataFrame
operators. Catalyst plans every step and executors do the work; only
bin-sized results (histogram bins, a few counts) ever reach the driver.

Subpackages:
    functions  - Column builders: magnitudes, colour cuts, binning, boundaries
    sources    - reading catalogue tables and composed loads
    operators  - joins, histograms, survival grids, statistics, ordered samples
    sinks      - versioned Parquet datasets, CSV results, the histogram store
    streaming  - restartable jobs over catalogue files that keep arriving
    plans      - the end-to-end jobs, one function per job
"""

__version__ = "0.1.0"
