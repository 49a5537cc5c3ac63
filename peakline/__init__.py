"""peakline: calibration of targeted mass-spectrometry assays on Spark.

Given peak areas exported per experiment and each experiment's concentration
sheet, peakline detects the experimental design, computes heavy/light isotope
ratios or per-condition precursor intensities, fits a calibration line for every
peptide fragment and reports quality-control statistics (R², coefficient of
variation, Dixon's Q). Every step is a function from DataFrames to DataFrames
built from Spark's built-in expressions.
"""

__version__ = "0.1.0"
