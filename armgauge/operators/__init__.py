"""DataFrame-to-DataFrame transformations.

The log is heavily skewed: one shared account can produce a third of it. No operator therefore
groups, sorts or joins raw events by learner alone. Events are first pre-aggregated or bucketed by
time (see `timeline` and `joins`).

Only bounded lists and size-checked lookup tables are broadcast. The join strategy for the learner
table is left to Spark.
"""
