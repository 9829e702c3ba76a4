"""tipoff: head-to-head competition analytics on Spark.

Raw game results, seeds, bracket slots, external rankings and betting-feed
payloads go in as DataFrames; validated team facts, ratings, matchup
features, calibrated win probabilities and bracket odds come out.  Every
operator is a function from DataFrames to a DataFrame, so Catalyst plans
each job as a whole.
"""

__version__ = "0.1.0"
