"""specflow: Spark-native feature engineering and model validation for tables,
text and large collections of measured curves (spectra, sensor traces).

Layout:
  sources/    reading and writing tables, delimited text, series files, feature blocks
  functions/  column-expression helpers (keyed randomness, safe arithmetic)
  operators/  DataFrame -> DataFrame building blocks (series features, peaks, splits,
              metrics, encoders, column pruning, augmentation, training)
  plans/      end-to-end jobs over a folder of input tables
  streaming/  Structured Streaming jobs over the point log and upload log
"""

__version__ = "0.1.0"
