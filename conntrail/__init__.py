"""Clean, profile, featurise and classify network connection logs on Spark.

Every operator takes and returns DataFrames and composes with
``DataFrame.transform``; the caller owns the session.
"""

__version__ = "0.1.0"
