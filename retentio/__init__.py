"""Subscriber-retention analytics on Spark.

From a raw music-streaming activity log, the package profiles and validates
records, recovers missing user identities from reused sessions, summarises
daily activity, builds point-in-time behavioural features and cancellation
labels, trains and tunes class-balanced MLlib classifiers with walk-forward
validation, and measures distribution drift between periods.

Every operator is a function from DataFrames to a DataFrame so that Catalyst
plans the whole job; jobs that write tables take their locations as
arguments.
"""

__version__ = "0.1.0"
